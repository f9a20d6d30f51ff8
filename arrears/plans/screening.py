"""Feature screens: per-feature AUC (exact and binned), drift, quantile bins.

Features are stacked into long form (feature, value) with one ``explode`` of
an array of structs, so every screen is one grouped aggregation keyed by the
feature, whatever the number of features.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears import schemas as S
from arrears.models.metrics import binned_auc, exact_auc
from arrears.operators.join import distinct_labels
from arrears.plans import features as P
from arrears.session import materialize
from arrears.sources.tables import load_tables

NUMERIC = S.ZEROS_NUMERIC


def stacked(df: DataFrame, columns: list[str], keep: list[str]) -> DataFrame:
    """Long form: one row per (row, feature) with the value as double."""
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    return df.select(*keep, F.explode(entries).alias("e")).select(*keep, "e.feature", "e.value")


def labelled_zeros(tables: dict[str, DataFrame]) -> DataFrame:
    """Zeros-rule feature rows of labelled users, materialised (read by several actions)."""
    feats, _ = P.features_zeros(tables)
    return materialize(feats.join(distinct_labels(tables["overdue"]), S.KEY, "inner"))


def feature_auc_of(tables: dict[str, DataFrame]) -> DataFrame:
    rows = labelled_zeros(tables)
    long = stacked(rows, NUMERIC, ["label"])
    return exact_auc(long, ["feature"], "value", groups_hint=len(NUMERIC)).select("feature", "users", "positives", "auc")


def quantile_edges(df: DataFrame, columns: list[str], probs: list[float], accuracy: int = 10000) -> dict[str, list[float]]:
    """Approximate quantiles of each column in one aggregation (a bounded result)."""
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c) for c in columns]).collect()[0]
    return {c: list(row[c] or []) for c in columns}


def binned_feature_auc_of(tables: dict[str, DataFrame], bins: int = 200) -> DataFrame:
    """AUC from equal-frequency bins (``Bucketizer`` on quantile edges), one bin = one value tie.

    The error is at most half the share of (positive, negative) pairs that
    share a bin.  With ``bins`` equal-frequency bins that share is about
    ``1/bins`` (0.005 for 200), so the error stays well below 0.01; a heavily
    repeated value gets a bin of its own, where ties are exact anyway.
    """
    rows = labelled_zeros(tables)
    probs = [i / bins for i in range(1, bins)]
    edges = quantile_edges(rows, NUMERIC, probs, accuracy=20 * bins)
    splits = []
    for c in NUMERIC:
        e = sorted({float(v) for v in edges[c] if v is not None})
        splits.append([float("-inf")] + e + [float("inf")])
    filled = rows.select("label", *[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))).alias(c) for c in NUMERIC])
    bucketed = Bucketizer(
        splitsArray=splits, inputCols=NUMERIC, outputCols=[f"{c}__bin" for c in NUMERIC], handleInvalid="keep"
    ).transform(filled)
    nan_bin = {c: float(len(s) - 1) for c, s in zip(NUMERIC, splits)}
    long = bucketed.select(
        "label",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.when(F.col(f"{c}__bin") != F.lit(nan_bin[c]), F.col(f"{c}__bin")).alias("bin"),
                    )
                    for c in NUMERIC
                ]
            )
        ).alias("e"),
    ).select("label", "e.feature", "e.bin")
    return binned_auc(long, ["feature"], "bin").select("feature", "users", "positives", "approx_auc")


def feature_drift_of(tables: dict[str, DataFrame]) -> DataFrame:
    feats, _ = P.features_zeros(tables)
    labelled = tables["overdue"].select(S.KEY).distinct().withColumn("_lab", F.lit(True))
    rows = feats.join(labelled, S.KEY, "left").withColumn(
        "grp", F.when(F.col("_lab"), F.lit("labelled")).otherwise(F.lit("score"))
    )
    long = stacked(rows, NUMERIC, ["grp"])
    return long.groupBy("feature", "grp").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
    )


def feature_quantile_bins_of(tables: dict[str, DataFrame]) -> DataFrame:
    feats, _ = P.features_zeros(tables)
    long = stacked(feats, NUMERIC, [])
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    g = long.groupBy("feature").agg(
        F.count("value").alias("n"), F.percentile_approx("value", qs, 10000).alias("_edges")
    )
    return g.select(
        "feature",
        F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("_i", "q"),
        "n",
        "_edges",
    ).select("feature", "q", "n", F.when(F.col("n") > 0, F.element_at("_edges", F.col("_i") + 1)).alias("edge"))


def bank_credit_limit_quantiles_of(bill: DataFrame) -> DataFrame:
    g = bill.where(F.col("bank_id").isNotNull()).groupBy("bank_id").agg(
        F.count("credit_limit").alias("n"), F.percentile_approx("credit_limit", [0.5, 0.9], 10000).alias("_q")
    )
    return g.select(
        "bank_id", "n",
        F.when(F.col("n") > 0, F.col("_q")[0]).alias("p50"),
        F.when(F.col("n") > 0, F.col("_q")[1]).alias("p90"),
    )


# ---------------------------------------------------------------- jobs


def feature_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact AUC of every numeric feature against the overdue label."""
    return feature_auc_of(load_tables(spark, folder, P.LABELLED_SOURCES))


def binned_feature_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Per-feature AUC estimated from value bins."""
    return binned_feature_auc_of(load_tables(spark, folder, P.LABELLED_SOURCES))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature: labelled users against users to score."""
    return feature_drift_of(load_tables(spark, folder, P.LABELLED_SOURCES))


def feature_quantile_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate decile edges of every numeric feature."""
    return feature_quantile_bins_of(load_tables(spark, folder, P.FEATURE_SOURCES))


def bank_credit_limit_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of credit limits per bank."""
    return bank_credit_limit_quantiles_of(load_tables(spark, folder, ["bill_detail"])["bill_detail"])
