"""arrears: per-user feature engineering and overdue-repayment scoring on Spark.

The package reads profile, bill, browse, bank and loan records, reduces them to
one row per user, derives and one-hot encodes features, trains boosted-tree and
logistic models and scores every unlabelled user, all as DataFrame jobs.
"""

__all__ = [
    "schemas",
    "session",
]
