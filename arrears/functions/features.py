"""Derived feature expressions, applied after aggregation and merging.

Each is a plain ``Column``; any NULL operand gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_gap(loan: str = "loan_time", bill_time: str = "tm_encode_3") -> Column:
    """``time``: loan time minus the bill time; may be negative."""
    return (F.col(loan) - F.col(bill_time)).alias("time")


def net_balance() -> Column:
    """``f3``: available balance minus last bill, adjustment and bill amount."""
    return (
        F.col("avaliable_balance") - F.col("prior_account") - F.col("adjust_account") - F.col("account")
    ).alias("f3")


def browse_minus_balance() -> Column:
    """``f4``: summed browsing activity minus the available balance."""
    return (F.col("browse_data") - F.col("avaliable_balance")).alias("f4")


def browse_minus_repay() -> Column:
    """``f4_alt``: summed browsing activity minus the largest minimum repayment."""
    return (F.col("browse_data") - F.col("minimun_repay")).alias("f4_alt")


def bank_time_gap() -> Column:
    """``f2``: mean income and outcome trade times against twice the loan time."""
    return (F.col("income_tm") + F.col("outcome_tm") - F.lit(2) * F.col("loan_time")).alias("f2")
