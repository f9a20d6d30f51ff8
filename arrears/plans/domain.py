"""Jobs beyond the original scripts' outputs, in their own domain.

* ``bank_feature_table``: the bank branch the serial script left commented
  out (mean income and outcome amounts and times, the bank time gap ``f2``)
  and per-user bank totals, beside the gap features of every user.
* ``leakage_auc_gap``: how much the per-feature AUC rises when bill and
  browse events after the loan time are counted, which the original features
  do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears import schemas as S
from arrears.functions import features as X
from arrears.models.metrics import exact_auc
from arrears.operators import aggregate as A
from arrears.operators.join import distinct_labels, merge_by_key
from arrears.plans import features as P
from arrears.plans.summaries import bank_income_outcome_of, bank_summary_of, features_before_loan_of, loan_per_user
from arrears.session import materialize
from arrears.sources.tables import load_tables

BANK_COLUMNS = ["income", "outcome", "income_tm", "outcome_tm", "f2", "trades", "income_total", "outcome_total", "salary_trades"]


def bank_feature_table_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Zeros-rule gaps of every user with the bank block; NULL bank values for users without trades."""
    wide = P.merge_sources_wide(tables)
    gaps = wide.select(S.KEY, X.time_gap(), X.net_balance(), X.browse_minus_balance())
    means = bank_income_outcome_of(tables["bank_detail"], tables["loan_time"]).drop("loan_time")
    totals = bank_summary_of(tables["bank_detail"]).drop("last_tm")
    out = gaps.join(means, S.KEY, "left").join(totals, S.KEY, "left")
    return out.select(S.KEY, "time", "f3", "f4", *BANK_COLUMNS)


LEAKAGE_FEATURES = ["credit_limit", "avaliable_balance", "minimun_repay", "browse_data", "time"]


def leakage_auc_gap_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Per feature: AUC over all events, AUC over events up to the loan time, and the gap.

    Rows: labelled users with a loan time.  Both feature sets are computed
    with the distributed path's rules (maxima floored at 0, browse sums).
    """
    loan = loan_per_user(tables["loan_time"])
    all_frames = [
        loan,
        tables["bill_detail"].select(S.KEY, "tm_encode_3", "credit_limit", "avaliable_balance", "minimun_repay"),
        tables["browse_history"].select(S.KEY, "browse_data"),
    ]
    every = merge_by_key(
        all_frames,
        S.KEY,
        [
            F.max("loan_time").alias("loan_time"),
            A.latest_positive("tm_encode_3").alias("tm_encode_3"),
            *[A.floored_max(c, S.spark_type(c)).alias(c) for c in ("credit_limit", "avaliable_balance", "minimun_repay")],
            A.long_sum("browse_data").alias("browse_data"),
        ],
    ).where(F.col("loan_time").isNotNull()).select(S.KEY, *LEAKAGE_FEATURES[:-1], X.time_gap())
    before = features_before_loan_of(tables).select(S.KEY, *LEAKAGE_FEATURES)
    labels = distinct_labels(tables["overdue"])

    def stacked(df: DataFrame, variant: str) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in LEAKAGE_FEATURES])
        return df.join(labels, S.KEY).select(S.KEY, F.lit(variant).alias("variant"), "label", F.explode(entries).alias("e")).select(
            S.KEY, "variant", "label", "e.feature", "e.value"
        )

    # A user without a value before the loan counts in neither variant, so both compare the same users.
    values = stacked(every, "all").unionByName(stacked(before, "before_loan")).where(F.col("value").isNotNull())
    known = Window.partitionBy(S.KEY, "feature")
    long = materialize(values.withColumn("variants", F.count("*").over(known)).where("variants = 2").drop("variants"))
    auc = exact_auc(long, ["feature", "variant"], "value", groups_hint=2 * len(LEAKAGE_FEATURES))
    g = auc.groupBy("feature").agg(
        F.max(F.when(F.col("variant") == "all", F.col("auc"))).alias("auc_all"),
        F.max(F.when(F.col("variant") == "before_loan", F.col("auc"))).alias("auc_before_loan"),
        F.max(F.when(F.col("variant") == "all", F.col("users"))).alias("users"),
    )
    return g.select("feature", "users", "auc_all", "auc_before_loan", (F.col("auc_all") - F.col("auc_before_loan")).alias("gap"))


def bank_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Gap features of every user with the bank income/outcome block and bank totals."""
    return bank_feature_table_of(load_tables(spark, folder, P.FEATURE_SOURCES + ["bank_detail"]))


def leakage_auc_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per-feature AUC with and without events after the loan time."""
    return leakage_auc_gap_of(load_tables(spark, folder, ["loan_time", "bill_detail", "browse_history", "overdue"]))
