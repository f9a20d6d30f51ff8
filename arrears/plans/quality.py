"""Data-quality and label reports over the typed input tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears import schemas as S
from arrears.operators import aggregate as A
from arrears.operators.join import distinct_labels, label_per_user, union_all
from arrears.operators.order import global_rank, text_order_key
from arrears.operators.rows import split_by_position as split_rows_by_position
from arrears.plans.features import FEATURE_SOURCES, LABELLED_SOURCES, feature_users
from arrears.sources.tables import TYPED_TABLES, load_tables


def _is_missing(df: DataFrame, c: str):
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def column_null_counts_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows and null (or NaN) cells; one pass per table."""
    parts = []
    for name in TYPED_TABLES:
        df = tables[name]
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[A.count_where(_is_missing(df, c)).alias(f"_n_{i}") for i, c in enumerate(df.columns)],
        )
        stacked = counts.select(
            F.lit(name).alias("table_name"),
            F.explode(
                F.array(
                    *[F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{i}").alias("nulls")) for i, c in enumerate(df.columns)]
                )
            ).alias("e"),
            F.col("_rows").alias("rows"),
        )
        parts.append(stacked.select("table_name", "e.column_name", "rows", "e.nulls"))
    return union_all(parts)


def label_balance_of(overdue: DataFrame) -> DataFrame:
    pairs = distinct_labels(overdue)
    g = pairs.groupBy("label").agg(F.count(F.lit(1)).alias("users"))
    # One row per label value: a window over this tiny result is bounded.
    total = F.sum("users").over(Window.partitionBy())
    return g.select("label", "users", (F.col("users") / total).alias("share"))


def overdue_rate_by_level_of(tables: dict[str, DataFrame]) -> DataFrame:
    ui = tables["user_info"]
    pairs = ui.select(
        S.KEY,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in S.PROFILE_CODES])).alias("p"),
    ).select(S.KEY, "p.column_name", "p.level").where(F.col("level").isNotNull()).distinct()
    labels = label_per_user(tables["overdue"])
    j = pairs.join(labels, S.KEY, "left")
    g = j.groupBy("column_name", "level").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("label").alias("labelled"),
        A.count_where(F.col("label") == 1).alias("positives"),
    )
    return g.select("column_name", "level", "users", "labelled", "positives",
                    F.try_divide("positives", "labelled").cast("double").alias("rate"))


def split_conflicts_of(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [
        tables[n].select(
            S.KEY,
            (F.col(S.SPLIT) == "train").cast("int").alias("_tr"),
            (F.col(S.SPLIT) == "test").cast("int").alias("_te"),
        )
        for n in S.SPLIT_TABLES
    ] + [tables["overdue"].select(S.KEY, F.lit(1).alias("_lab"))]
    g = union_all(frames).groupBy(S.KEY).agg(
        F.coalesce(F.sum("_tr"), F.lit(0)).cast("bigint").alias("train_rows"),
        F.coalesce(F.sum("_te"), F.lit(0)).cast("bigint").alias("test_rows"),
        F.coalesce(F.max("_lab"), F.lit(0)).alias("_lab"),
    )
    return g.where((F.col("test_rows") > 0) & ((F.col("train_rows") > 0) | (F.col("_lab") == 1))).select(
        S.KEY, "train_rows", "test_rows", (F.col("_lab") == 1).alias("labelled")
    )


def orphan_labels_of(tables: dict[str, DataFrame]) -> DataFrame:
    sources = feature_users(tables, S.SPLIT_TABLES)
    return distinct_labels(tables["overdue"]).join(sources, S.KEY, "left_anti")


def negative_amounts_of(bill: DataFrame) -> DataFrame:
    """Negative cells per amount column, and users whose values are all negative.

    Per user the minimum-free test is ``max < 0``; per-user rows are combined
    map-side, then summed over users.
    """
    per_user = bill.groupBy(S.KEY).agg(
        *[A.count_where(F.col(c) < 0).alias(f"_neg_{i}") for i, c in enumerate(S.BILL_AMOUNTS)],
        *[F.max(c).alias(f"_max_{i}") for i, c in enumerate(S.BILL_AMOUNTS)],
    )
    tot = per_user.agg(
        *[F.coalesce(F.sum(f"_neg_{i}"), F.lit(0)).cast("bigint").alias(f"_neg_{i}") for i in range(len(S.BILL_AMOUNTS))],
        *[A.count_where(F.col(f"_max_{i}") < 0).alias(f"_all_{i}") for i in range(len(S.BILL_AMOUNTS))],
    )
    return tot.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"_neg_{i}").alias("negative_rows"),
                        F.col(f"_all_{i}").alias("users_all_negative"),
                    )
                    for i, c in enumerate(S.BILL_AMOUNTS)
                ]
            )
        ).alias("e")
    ).select("e.*")


def _row_profile(df: DataFrame) -> DataFrame:
    """Distinct rows of a table with their multiplicity and null-cell count."""
    null_cells = reduce(lambda a, b: a + b, [_is_missing(df, c).cast("bigint") for c in df.columns])
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).withColumn("_nulls", null_cells * F.col("_n"))


def duplicate_user_keys_of(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name in ("user_info", "loan_time", "overdue"):
        per_user = _row_profile(tables[name]).groupBy(S.KEY).agg(
            F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        )
        parts.append(per_user.where(F.col("rows") >= 2).select(F.lit(name).alias("table_name"), S.KEY, "rows", "distinct_rows"))
    return union_all(parts)


def input_quality_report_of(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name in TYPED_TABLES:
        per_user = _row_profile(tables[name]).groupBy(S.KEY).agg(
            F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"), F.sum("_nulls").alias("_nulls")
        )
        tot = per_user.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
            F.count(F.lit(1)).alias("distinct_userids"),
            A.count_where(F.col("_distinct") >= 2).alias("conflicting_users"),
            F.coalesce(F.sum("_nulls"), F.lit(0)).cast("bigint").alias("null_cells"),
        )
        parts.append(tot.select(F.lit(name).alias("table_name"), "*"))
    return union_all(parts)


def approx_distinct_users_of(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct users per table (relative error about ``rsd``)."""
    parts = [
        tables[n].agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(S.KEY, rsd).alias("approx_users"))
        .select(F.lit(n).alias("table_name"), "rows", F.col("approx_users").cast("bigint"))
        for n in TYPED_TABLES
    ]
    return union_all(parts)


def split_by_position_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Position of every user in key order, and which side of the labelled count it falls."""
    users = feature_users(tables)
    n = tables["overdue"].select(S.KEY).distinct().count()
    return split_rows_by_position(users, n, S.KEY).select(S.KEY, F.col("position").cast("bigint"), "part")


def users_in_text_order_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Rank of every user's decimal key text in character order."""
    users = feature_users(tables).withColumn("_text", F.abs(F.col(S.KEY)).cast("string"))
    ranked = global_rank(users, ["_text"], rank_col="text_rank", bucket_key=text_order_key(S.KEY))
    return ranked.select(S.KEY, F.col("text_rank").cast("bigint"))


# ---------------------------------------------------------------- jobs

ALL = TYPED_TABLES


def column_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Null cells per column of every typed input table."""
    return column_null_counts_of(load_tables(spark, folder, ALL))


def label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled users per class and their share."""
    return label_balance_of(load_tables(spark, folder, ["overdue"])["overdue"])


def overdue_rate_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Overdue rate per level of each profile code."""
    return overdue_rate_by_level_of(load_tables(spark, folder, ["user_info", "overdue"]))


def split_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Users with rows in both train and test files, or labelled yet in test files."""
    return split_conflicts_of(load_tables(spark, folder, ALL))


def orphan_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled users with no record in any feature source."""
    return orphan_labels_of(load_tables(spark, folder, ALL))


def negative_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Negative bill cells per amount column and users whose values are all negative."""
    return negative_amounts_of(load_tables(spark, folder, ["bill_detail"])["bill_detail"])


def duplicate_user_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Users occurring more than once in the per-user tables, with distinct row counts."""
    return duplicate_user_keys_of(load_tables(spark, folder, ["user_info", "loan_time", "overdue"]))


def input_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, repeats, distinct users, conflicting users and null cells per table."""
    return input_quality_report_of(load_tables(spark, folder, ALL))


def approx_distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct users and exact rows per table."""
    return approx_distinct_users_of(load_tables(spark, folder, ALL))


def split_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Users split into labelled-set and scoring-set positions by key order."""
    return split_by_position_of(load_tables(spark, folder, LABELLED_SOURCES))


def users_in_text_order(spark: SparkSession, folder: str) -> DataFrame:
    """Users ranked by their key read as text."""
    return users_in_text_order_of(load_tables(spark, folder, FEATURE_SOURCES))
