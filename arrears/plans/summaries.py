"""Per-user and per-bank summaries of the event tables.

All are single ``groupBy`` jobs with partial aggregation; joins to per-user
rows (loan times) go through ``salted_join`` so that a heavy account does not
end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears import schemas as S
from arrears.functions import features
from arrears.operators import aggregate as A
from arrears.operators.join import merge_by_key, salted_join, union_all
from arrears.operators.order import first_rows
from arrears.operators.sketches import heavy_hitters
from arrears.sources.tables import load_tables


def browse_sums_of(browse: DataFrame) -> DataFrame:
    return A.sum_by_key(browse, S.KEY, ["browse_data", "browse_tag"], count_col="browse_rows").select(
        S.KEY, "browse_rows", "browse_data", "browse_tag"
    )


def bill_max_of(bill: DataFrame) -> DataFrame:
    return A.max_by_key(bill, S.KEY, S.BILL_COLUMNS)


def bill_floored_max_of(bill: DataFrame) -> DataFrame:
    return A.floored_max_by_key(bill, S.KEY, S.BILL_COLUMNS, time_col="tm_encode_3")


def bank_means_of(bank: DataFrame) -> DataFrame:
    means = A.mean_by_keys(
        bank.where(F.col("trade_type").isNotNull()), [S.KEY, "trade_type"], ["trade_amount", "tm_encode"], "trades"
    )
    return means.select(
        S.KEY,
        "trade_type",
        "trades",
        F.col("trade_amount").alias("mean_amount"),
        F.col("tm_encode").alias("mean_tm"),
    )


def loan_per_user(loan: DataFrame) -> DataFrame:
    """The greatest non-null loan time of each user that has one."""
    return loan.where(F.col("loan_time").isNotNull()).groupBy(S.KEY).agg(F.max("loan_time").alias("loan_time"))


def bank_income_outcome_of(bank: DataFrame, loan: DataFrame) -> DataFrame:
    means = bank_means_of(bank)
    names = {
        (0, "mean_amount"): "income",
        (1, "mean_amount"): "outcome",
        (0, "mean_tm"): "income_tm",
        (1, "mean_tm"): "outcome_tm",
    }
    wide = A.pivot_by_type(means, S.KEY, "trade_type", [0, 1], names, ["mean_amount", "mean_tm"])
    lt = loan.groupBy(S.KEY).agg(F.max("loan_time").alias("loan_time"))
    out = wide.join(lt, S.KEY, "left")
    return out.select(S.KEY, "income", "outcome", "income_tm", "outcome_tm", "loan_time", features.bank_time_gap())


def bill_counts_of(bill: DataFrame) -> DataFrame:
    """Bill volume per user; distinct rows counted after a map-side de-duplication."""
    all_cols = bill.columns
    per_row = bill.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("_n"))
    tm = F.col("tm_encode_3")
    return per_row.groupBy(S.KEY).agg(
        F.sum("_n").alias("bills"),
        F.count(F.lit(1)).alias("distinct_bills"),
        F.count_distinct("bank_id").alias("banks"),
        F.min(F.when(tm > 0, tm)).alias("first_tm"),
        F.max(F.when(tm > 0, tm)).alias("last_tm"),
        F.coalesce(F.sum(F.when(tm == 0, F.col("_n"))), F.lit(0)).cast("bigint").alias("unknown_tm_bills"),
    ).select(S.KEY, F.col("bills").cast("bigint"), "distinct_bills", "banks", "first_tm", "last_tm", "unknown_tm_bills")


def browse_tag_counts_of(browse: DataFrame) -> DataFrame:
    return A.sum_by_key(
        browse.where(F.col("browse_tag").isNotNull()), [S.KEY, "browse_tag"], ["browse_data"], count_col="browse_rows"
    ).select(S.KEY, "browse_tag", "browse_rows", "browse_data")


def repay_state_share_of(bill: DataFrame) -> DataFrame:
    g = bill.groupBy(S.KEY).agg(
        F.count("repay_state").alias("known_bills"),
        A.count_where(F.col("repay_state") == 1).alias("state1_bills"),
    )
    return g.select(S.KEY, "known_bills", "state1_bills", F.try_divide("state1_bills", "known_bills").cast("double").alias("share"))


def bank_bill_stats_of(bill: DataFrame) -> DataFrame:
    """Per bank; one bank may hold a large share of bills, which the partial
    aggregate absorbs, and distinct users are counted over (bank, user) pairs."""
    b = bill.where(F.col("bank_id").isNotNull())
    per_user = b.groupBy("bank_id", S.KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("credit_limit").alias("_max"),
        F.sum("credit_limit").alias("_sum"),
        F.count("credit_limit").alias("_cnt"),
        A.count_where(F.col("repay_state") == 1).alias("_s1"),
        F.count("repay_state").alias("_known"),
    )
    g = per_user.groupBy("bank_id").agg(
        F.sum("_n").cast("bigint").alias("bills"),
        F.count(F.lit(1)).alias("users"),
        F.max("_max").alias("max_credit_limit"),
        F.try_divide(F.sum("_sum"), F.sum("_cnt")).alias("mean_credit_limit"),
        F.try_divide(F.sum("_s1"), F.sum("_known")).cast("double").alias("state1_share"),
    )
    return g


def bank_summary_of(bank: DataFrame) -> DataFrame:
    t = F.col("trade_type")
    return bank.groupBy(S.KEY).agg(
        F.count(F.lit(1)).alias("trades"),
        F.coalesce(F.sum(F.when(t == 0, F.col("trade_amount"))), F.lit(0.0)).alias("income_total"),
        F.coalesce(F.sum(F.when(t == 1, F.col("trade_amount"))), F.lit(0.0)).alias("outcome_total"),
        A.count_where(F.col("salary_tag") == 1).alias("salary_trades"),
        A.latest_positive("tm_encode").alias("last_tm"),
    )


def top_browsers_of(browse: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` users with the most browse rows (top-k kept per task, then merged)."""
    counts = browse.groupBy(S.KEY).agg(F.count(F.lit(1)).alias("browse_rows"))
    total = browse.agg(F.count(F.lit(1)).alias("_total"))
    top = first_rows(counts, [F.col("browse_rows").desc(), F.col(S.KEY).asc()], n, row_col="rank")
    # ``total`` is one row: a constant-key lookup.
    return top.withColumn("_k", F.lit(0)).join(total.withColumn("_k", F.lit(0)), "_k").select(
        "rank", S.KEY, "browse_rows", (F.col("browse_rows") / F.col("_total")).alias("share")
    )


def approx_top_browsers_of(browse: DataFrame, n: int = 100, k: int = 2000) -> DataFrame:
    """The heaviest browsing accounts from a Misra-Gries pass (error at most rows / (k+1))."""
    hh = heavy_hitters(browse, S.KEY, k)
    top = first_rows(hh, [F.col("est").desc(), F.col(S.KEY).asc()], n, row_col="rank")
    return top.select("rank", S.KEY, F.col("est").alias("est_rows"))


def preview_user_info_of(user_info: DataFrame, n: int = 5) -> DataFrame:
    order = [F.col(c).asc_nulls_first() for c in [S.KEY] + S.PROFILE_CODES + [S.SPLIT]]
    return first_rows(user_info.select(S.KEY, *S.PROFILE_CODES, S.SPLIT), order, n)


def events_after_loan_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Per user with a loan time: events in each table, and those dated after it.

    Event rows meet the loan time through a salted join; the per-table counts
    are then merged by one ``groupBy``.
    """
    loan = loan_per_user(tables["loan_time"])
    frames = [loan.select(S.KEY, F.lit(1).alias("_has_loan"))]
    for name, out in (("bill_detail", "bills"), ("browse_history", "browse"), ("bank_detail", "bank")):
        tcol = S.TIME_COLUMN[name]
        ev = tables[name].select(S.KEY, F.col(tcol).alias("_t"))
        joined = salted_join(ev, loan, S.KEY, "inner")
        after = (F.col("_t") > 0) & (F.col("_t") > F.col("loan_time"))
        frames.append(joined.select(S.KEY, F.lit(1).alias(out), F.when(after, 1).otherwise(0).alias(f"{out}_after")))
    cols = ["bills", "bills_after", "browse", "browse_after", "bank", "bank_after"]
    merged = merge_by_key(frames, S.KEY, [F.max("_has_loan").alias("_has_loan")] + [
        F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols
    ])
    return merged.where(F.col("_has_loan") == 1).select(S.KEY, *cols)


def features_before_loan_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Distributed-path summaries restricted to events up to each user's loan time."""
    loan = loan_per_user(tables["loan_time"])
    bill = salted_join(
        tables["bill_detail"].select(S.KEY, "tm_encode_3", "credit_limit", "avaliable_balance", "minimun_repay"),
        loan,
        S.KEY,
    ).where((F.col("tm_encode_3") > 0) & (F.col("tm_encode_3") <= F.col("loan_time")))
    browse = salted_join(tables["browse_history"].select(S.KEY, "tm_encode_2", "browse_data"), loan, S.KEY).where(
        F.col("tm_encode_2") <= F.col("loan_time")
    )
    frames = [
        loan,
        bill.select(S.KEY, "tm_encode_3", "credit_limit", "avaliable_balance", "minimun_repay"),
        browse.select(S.KEY, "browse_data"),
    ]
    aggs = [
        F.max("loan_time").alias("loan_time"),
        F.max("tm_encode_3").alias("tm_encode_3"),
        *[A.floored_max(c, S.spark_type(c)).alias(c) for c in ("credit_limit", "avaliable_balance", "minimun_repay")],
        A.long_sum("browse_data").alias("browse_data"),
    ]
    m = merge_by_key(frames, S.KEY, aggs)
    return m.select(
        S.KEY, "loan_time", "tm_encode_3", "credit_limit", "avaliable_balance", "minimun_repay", "browse_data",
        features.time_gap(),
    )


def user_source_coverage_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Users per combination of sources; one union, one groupBy by user."""
    flags = [
        ("user_info", "in_profile"),
        ("bill_detail", "in_bill"),
        ("browse_history", "in_browse"),
        ("bank_detail", "in_bank"),
        ("loan_time", "in_loan"),
        ("overdue", "labelled"),
    ]
    bits = union_all(
        [tables[t].select(S.KEY, F.lit(1 << i).alias("_bit")) for i, (t, _) in enumerate(flags)]
    )
    per_user = bits.groupBy(S.KEY).agg(F.bit_or("_bit").alias("_mask"))
    g = per_user.groupBy("_mask").agg(F.count(F.lit(1)).alias("users"))
    return g.select(
        *[((F.col("_mask").bitwiseAND(F.lit(1 << i))) != 0).alias(name) for i, (_, name) in enumerate(flags)],
        "users",
    )


# ---------------------------------------------------------------- jobs


def browse_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: browse row count and 64-bit sums of browse_data and browse_tag."""
    return browse_sums_of(load_tables(spark, folder, ["browse_history"])["browse_history"])


def bill_max_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: the maximum of every bill column taken separately."""
    return bill_max_of(load_tables(spark, folder, ["bill_detail"])["bill_detail"])


def bill_floored_max_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: bill maxima floored at 0 and the latest positive bill time."""
    return bill_floored_max_of(load_tables(spark, folder, ["bill_detail"])["bill_detail"])


def bank_means_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and trade type: trades, mean amount and mean time."""
    return bank_means_of(load_tables(spark, folder, ["bank_detail"])["bank_detail"])


def bank_income_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Bank means pivoted to income/outcome columns, with the bank time gap f2."""
    t = load_tables(spark, folder, ["bank_detail", "loan_time"])
    return bank_income_outcome_of(t["bank_detail"], t["loan_time"])


def bill_counts_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: bills, distinct bills, distinct banks and the span of known bill times."""
    return bill_counts_of(load_tables(spark, folder, ["bill_detail"])["bill_detail"])


def browse_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and browse tag: rows and summed activity."""
    return browse_tag_counts_of(load_tables(spark, folder, ["browse_history"])["browse_history"])


def repay_state_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: bills with repay_state 1 and their share of known states."""
    return repay_state_share_of(load_tables(spark, folder, ["bill_detail"])["bill_detail"])


def bank_bill_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per issuing bank: bills, users, credit limits and repay_state 1 share."""
    return bank_bill_stats_of(load_tables(spark, folder, ["bill_detail"])["bill_detail"])


def bank_summary_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: trades, income and outcome totals, salary trades, last trade time."""
    return bank_summary_of(load_tables(spark, folder, ["bank_detail"])["bank_detail"])


def top_browsers(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 heaviest browsing accounts and their share of all browse rows."""
    return top_browsers_of(load_tables(spark, folder, ["browse_history"])["browse_history"])


def approx_top_browsers(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy browsing accounts found in one bounded-memory pass."""
    return approx_top_browsers_of(load_tables(spark, folder, ["browse_history"])["browse_history"])


def preview_user_info(spark: SparkSession, folder: str) -> DataFrame:
    """The first five profile rows in key order."""
    return preview_user_info_of(load_tables(spark, folder, ["user_info"])["user_info"])


def events_after_loan(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: bill, browse and bank events, and those dated after the loan time."""
    return events_after_loan_of(load_tables(spark, folder, ["loan_time", "bill_detail", "browse_history", "bank_detail"]))


def features_before_loan(spark: SparkSession, folder: str) -> DataFrame:
    """Leak-free summaries from events up to each user's loan time."""
    return features_before_loan_of(load_tables(spark, folder, ["loan_time", "bill_detail", "browse_history"]))


def user_source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Users per combination of input tables they appear in."""
    return user_source_coverage_of(
        load_tables(spark, folder, ["user_info", "bill_detail", "browse_history", "bank_detail", "loan_time", "overdue"])
    )
