"""Feature jobs: per-user summaries merged into one encoded row per user.

Two rule sets are supported, as the two original pipelines computed them:

* ``nulls`` (single-script path): true per-column maxima, NULL where a user
  has no rows, and profile x loan rows multiplied as an outer join does;
* ``zeros`` (distributed path): one row per key, maxima floored at 0, absent
  values 0 (times stay NULL), the greatest profile row kept.

Bill and browse rows of a user are reduced by one ``groupBy`` over their
tagged union (one exchange, combined map-side), never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears import schemas as S
from arrears.functions import encoding, features
from arrears.operators import aggregate as A
from arrears.operators.join import attach_labels as pair_with_labels
from arrears.operators.join import label_per_user, merge_by_key, union_all
from arrears.session import materialize
from arrears.session import run_path
from arrears.sources.tables import load_tables

FEATURE_SOURCES = ["user_info", "bill_detail", "browse_history", "loan_time"]
LABELLED_SOURCES = FEATURE_SOURCES + ["overdue"]


def feature_users(tables: dict[str, DataFrame], names: list[str] = FEATURE_SOURCES) -> DataFrame:
    """Distinct userids over the given tables (map-side de-duplicated)."""
    return union_all([tables[n].select(S.KEY) for n in names]).distinct()


# ---------------------------------------------------------------- zeros path


def wide_aggregates(profile_rows: Column | None = None) -> list[Column]:
    """Aggregates of the distributed path's per-user merge, in wide-table order."""
    aggs: list[Column] = [A.latest_positive("tm_encode_3").alias("tm_encode_3")]
    for c in S.BILL_COLUMNS[1:]:
        aggs.append(A.floored_max(c, S.spark_type(c)).alias(c))
    aggs += [A.long_sum("browse_data").alias("browse_data"), A.long_sum("browse_tag").alias("browse_tag")]
    aggs.append(F.max("_profile").alias("_profile"))
    aggs.append(F.max("loan_time").alias("loan_time"))
    return aggs


def profile_struct_zero() -> Column:
    """The profile codes as one comparable struct, NULL codes read as 0."""
    return F.struct(*[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in S.PROFILE_CODES]).alias("_profile")


#: Codes up to this size, either side of 0, take 7 digits once it is added; a decimal holds five of them.
PACKED_CODE = 4_999_999


def profile_number_zero() -> Column:
    """The profile codes as one number that compares like their struct, NULL codes read as 0."""
    digits = [F.lpad((F.coalesce(F.col(c), F.lit(0)) + PACKED_CODE).cast("string"), 7, "0") for c in S.PROFILE_CODES]
    return F.concat(*digits).cast("decimal(38,0)").alias("_profile")


def profile_of_number(column: str) -> Column:
    """The struct of codes that ``profile_number_zero`` made a number of."""
    digits = F.lpad(F.col(column).cast("string"), 7 * len(S.PROFILE_CODES), "0")
    codes = [(F.substring(digits, 7 * i + 1, 7).cast("int") - PACKED_CODE).alias(c) for i, c in enumerate(S.PROFILE_CODES)]
    return F.struct(*codes)


def codes_fit_number(profiles: DataFrame) -> bool:
    largest = F.greatest(*[F.max(F.abs(F.col(c).cast("long"))) for c in S.PROFILE_CODES])
    return (profiles.agg(largest).first()[0] or 0) <= PACKED_CODE


def finish_wide(merged: DataFrame) -> DataFrame:
    """Unpack the merged profile struct; users without a profile row get 0 codes."""
    return merged.select(
        S.KEY,
        *S.BILL_COLUMNS,
        "browse_data",
        "browse_tag",
        *[F.coalesce(F.col(f"_profile.{c}"), F.lit(0)).alias(c) for c in S.PROFILE_CODES],
        "loan_time",
    )


def merge_sources_wide(tables: dict[str, DataFrame]) -> DataFrame:
    """The 23-column wide table from the typed tables: one zero-filled row per user.

    Spark can keep the greatest number in a hash table, but sorts all rows, bills
    and browsing included, to keep the greatest struct.  So profiles are compared
    as numbers, unless a code is too large for that.
    """
    packed = codes_fit_number(tables["user_info"])
    frames = [
        tables["user_info"].select(S.KEY, profile_number_zero() if packed else profile_struct_zero()),
        tables["bill_detail"].select(S.KEY, *S.BILL_COLUMNS),
        tables["browse_history"].select(S.KEY, "browse_data", "browse_tag"),
        tables["loan_time"].select(S.KEY, "loan_time"),
    ]
    merged = merge_by_key(frames, S.KEY, wide_aggregates())
    return finish_wide(merged.withColumn("_profile", profile_of_number("_profile")) if packed else merged)


def features_from_wide(wide: DataFrame, levels: dict[str, list[int]] | None = None) -> tuple[DataFrame, dict]:
    """Derive gaps and one-hot indicators from a wide table (zeros rules).

    Returns the feature table (one ``dummies`` map column) and the fitted levels.
    """
    derived = wide.select(
        S.KEY,
        *[c for c in S.BILL_COLUMNS],
        "browse_data",
        "browse_tag",
        *S.PROFILE_CODES,
        "loan_time",
        features.time_gap(),
        features.net_balance(),
        features.browse_minus_balance(),
    )
    if levels is None:
        levels = encoding.fit_levels([(derived, S.CATEGORICAL)], S.CATEGORICAL)
    out = derived.select(
        S.KEY,
        *[c for c in S.BILL_COLUMNS if c != "repay_state"],
        "browse_data",
        "browse_tag",
        "loan_time",
        "time",
        "f3",
        "f4",
        encoding.one_hot_map(levels, S.CATEGORICAL).alias("dummies"),
    )
    return out, levels


def features_zeros(tables: dict[str, DataFrame]) -> tuple[DataFrame, dict]:
    """Zeros-rule features; the merged per-user table is materialised once, then
    fitting the levels and deriving the output both read it."""
    return features_from_wide(materialize(merge_sources_wide(tables)))


# ---------------------------------------------------------------- nulls path


def bill_browse_nulls(bill: DataFrame, browse: DataFrame) -> DataFrame:
    """Per user: true bill maxima and browse sums, NULL where the user has no rows."""
    frames = [
        bill.select(S.KEY, *S.BILL_COLUMNS),
        browse.select(S.KEY, "browse_data", "browse_tag", F.lit(1).alias("_browse")),
    ]
    has_browse = F.count("_browse") > 0
    aggs = [F.max(c).alias(c) for c in S.BILL_COLUMNS] + [
        F.when(has_browse, A.long_sum(c)).alias(c) for c in ("browse_data", "browse_tag")
    ]
    return merge_by_key(frames, S.KEY, aggs)


def nulls_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Outer-join rows of profile, per-user summaries and loan rows.

    A user with p profile rows and l loan rows gets max(p,1) * max(l,1) rows.
    The joins are left joins from the distinct user keys, so every join keeps
    the keys' hash partitioning on userid and only the right sides shuffle.
    """
    summ = bill_browse_nulls(tables["bill_detail"], tables["browse_history"])
    prof = tables["user_info"].select(S.KEY, *S.PROFILE_CODES)
    loan = tables["loan_time"].select(S.KEY, "loan_time")
    keys = feature_users(tables)
    rows = keys.join(prof, S.KEY, "left").join(summ, S.KEY, "left").join(loan, S.KEY, "left")
    return rows.select(
        S.KEY,
        *S.PROFILE_CODES,
        *S.BILL_COLUMNS,
        "browse_data",
        "browse_tag",
        "loan_time",
        features.time_gap(),
        features.net_balance(),
        features.browse_minus_balance(),
    )


def features_nulls(tables: dict[str, DataFrame], levels: dict[str, list[int]] | None = None) -> tuple[DataFrame, dict]:
    """Feature rows of the single-script path with a ``dummies`` map column.

    Levels that were fitted before can be given; others then have 0 in all indicators.
    """
    rows = nulls_rows(tables)
    if levels is None:
        rows = materialize(rows)
        levels = encoding.fit_levels([(rows, S.CATEGORICAL)], S.CATEGORICAL)
    out = rows.select(
        S.KEY,
        *S.NULLS_NUMERIC,
        encoding.one_hot_map(levels, S.CATEGORICAL).alias("dummies"),
    )
    return out, levels


def build_features(tables: dict[str, DataFrame], profile: str = "nulls") -> tuple[DataFrame, dict]:
    """Raw tables to the encoded feature table under the chosen rule set."""
    if profile == "nulls":
        return features_nulls(tables)
    if profile == "zeros":
        return features_zeros(tables)
    raise ValueError(f"unknown profile {profile!r}")


def write_features(df: DataFrame, path: str) -> None:
    """Write a feature table as Parquet, replacing an earlier run's output."""
    df.write.mode("overwrite").parquet(path)


def run_build_features(spark: SparkSession, folder: str, output: str, profile: str = "nulls") -> DataFrame:
    """Read both splits of each source with declared schemas and write the feature table."""
    df, _ = build_features(load_tables(spark, folder, FEATURE_SOURCES), profile)
    write_features(df, output)
    return spark.read.parquet(output)


def with_label_split(rows: DataFrame, overdue: DataFrame) -> DataFrame:
    """Add ``split``: 'train' for users with an overdue label, 'test' for those to score.  A null userid has no label."""
    labelled = overdue.select(S.KEY).distinct().withColumn("_labelled", F.lit(True))
    split = F.when(F.col("_labelled"), "train").otherwise("test").alias(S.SPLIT)
    return rows.join(labelled, S.KEY, "left").select(*rows.columns, split)


def write_features_by_split(df: DataFrame, path: str) -> None:
    """Write a feature table with a folder for each split, replacing an earlier run's output.

    A reader that filters on ``split`` opens the files of that split alone.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(S.SPLIT).parquet(path)


def read_features_by_split(spark: SparkSession, path: str, split: str | None = None) -> DataFrame:
    """The feature table at ``path``, or only its ``split``."""
    df = spark.read.parquet(path)
    return df if split is None else df.where(F.col(S.SPLIT) == split)


# ---------------------------------------------------------------- small slices


def user_gap_features_of(tables: dict[str, DataFrame]) -> DataFrame:
    return nulls_rows(tables).select(S.KEY, "time", "f3", "f4")


def browse_minus_repay_of(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [
        tables["browse_history"].select(S.KEY, "browse_data", F.lit(1).alias("_browse")),
        tables["bill_detail"].select(S.KEY, "minimun_repay"),
    ]
    aggs = [
        F.when(F.count("_browse") > 0, A.long_sum("browse_data")).alias("browse_data"),
        F.max("minimun_repay").alias("minimun_repay"),
    ]
    m = merge_by_key(frames, S.KEY, aggs)
    return m.select(S.KEY, "browse_data", "minimun_repay", features.browse_minus_repay())


def resolve_profiles_of(user_info: DataFrame) -> DataFrame:
    """One profile per user: the greatest row by the codes in order, NULL lowest."""
    codes = F.struct(*S.PROFILE_CODES)
    g = user_info.groupBy(S.KEY).agg(
        F.max(codes).alias("_hi"),
        F.min(codes).alias("_lo"),
        F.count(F.lit(1)).alias("profile_rows"),
    )
    return g.select(
        S.KEY,
        *[F.col(f"_hi.{c}").alias(c) for c in S.PROFILE_CODES],
        "profile_rows",
        (~F.col("_hi").eqNullSafe(F.col("_lo"))).alias("conflicting"),
    )


def category_levels_of(tables: dict[str, DataFrame]) -> DataFrame:
    return encoding.category_levels(
        [(tables["user_info"], S.PROFILE_CODES), (tables["bill_detail"], ["repay_state"])]
    )


def one_hot_profile_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Long-form indicators: one row per (user, level) of every categorical column.

    A user's codes are gathered as small per-user sets (a user has few distinct
    profile codes), then compared with the literal level list; no join is
    needed to pair users with levels.
    """
    levels = encoding.fit_levels(
        [(tables["user_info"], S.PROFILE_CODES), (tables["bill_detail"], ["repay_state"])], S.CATEGORICAL
    )
    frames = [
        tables["user_info"].select(S.KEY, *S.PROFILE_CODES),
        tables["bill_detail"].select(S.KEY, F.col("repay_state").alias("_rs")),
    ]
    aggs = [F.collect_set(c).alias(c) for c in S.PROFILE_CODES] + [F.max("_rs").alias("repay_state")]
    per_user = merge_by_key(frames, S.KEY, aggs)
    entries = []
    for c in S.CATEGORICAL:
        for v in levels[c]:
            if c == "repay_state":
                hit = F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0))
            else:
                hit = F.array_contains(F.col(c), F.lit(v)).cast("int")
            entries.append(F.struct(F.lit(encoding.dummy_name(c, v)).alias("dummy_name"), hit.alias("value")))
    if not entries:
        return per_user.select(S.KEY, F.lit(None).cast("string").alias("dummy_name"), F.lit(None).cast("int").alias("value")).limit(0)
    return per_user.select(S.KEY, F.explode(F.array(*entries)).alias("e")).select(S.KEY, "e.dummy_name", "e.value")


def assemble_features_of(tables: dict[str, DataFrame]) -> DataFrame:
    """Feature vectors of the nulls rows: numeric columns then dummies, nulls kept."""
    feats, levels = features_nulls(tables)
    vec = assemble_vector(feats, S.NULLS_NUMERIC, levels)
    labels = label_per_user(tables["overdue"])
    return vec.join(labels, S.KEY, "left").select(S.KEY, "features", "label")


def dummy_order(levels: dict[str, list[int]]) -> list[str]:
    return [encoding.dummy_name(c, v) for c in S.CATEGORICAL for v in levels.get(c, [])]


def assemble_vector(feats: DataFrame, numeric: list[str], levels: dict[str, list[int]]) -> DataFrame:
    """``features``: array<double> of the numeric columns, then dummies in level order."""
    parts = [F.col(c).cast("double") for c in numeric] + [
        F.col("dummies")[d].cast("double") for d in dummy_order(levels)
    ]
    return feats.select(S.KEY, F.array(*parts).alias("features"))


def feature_names(numeric: list[str], levels: dict[str, list[int]]) -> list[str]:
    return list(numeric) + dummy_order(levels)


def users_to_score_of(tables: dict[str, DataFrame]) -> DataFrame:
    users = union_all(
        [tables[n].select(S.KEY, (F.col(S.SPLIT) == "test").alias("_t")) for n in FEATURE_SOURCES]
    ).groupBy(S.KEY).agg(F.coalesce(F.max("_t"), F.lit(False)).alias("in_test_file"))
    return users.join(tables["overdue"].select(S.KEY), S.KEY, "left_anti")


def training_weights_of(tables: dict[str, DataFrame], positive_weight: float = 0.1) -> DataFrame:
    users = feature_users(tables)
    lab = label_per_user(tables["overdue"]).join(users, S.KEY, "left_semi")
    return lab.select(S.KEY, "label", class_weight("label", positive_weight).alias("weight"))


def class_weight(label: str = "label", positive_weight: float = 0.1) -> Column:
    """Instance weight lowering positives to ``positive_weight``."""
    return F.when(F.col(label) == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0))


# ---------------------------------------------------------------- jobs


def build_features_nulls(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Encoded feature rows, gaps left NULL, profile x loan rows multiplied; written, and read back."""
    return run_build_features(spark, folder, output or run_path(spark, "features-nulls"), "nulls")


def build_features_zeros(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Encoded feature rows, one per user, absent values 0 and maxima floored at 0; written, and read back."""
    return run_build_features(spark, folder, output or run_path(spark, "features-zeros"), "zeros")


def feature_table_by_split(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Encoded feature rows kept apart for training and scoring; written, and read back.

    Indicators cover the levels of both splits, so that a model trained on one reads the other.
    """
    output = output or run_path(spark, "features-by-split")
    tables = load_tables(spark, folder, LABELLED_SOURCES)
    rows, _ = features_nulls(tables)
    write_features_by_split(with_label_split(rows, tables["overdue"]), output)
    return read_features_by_split(spark, output)


def merge_user_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The 23-column wide table merged from the typed tables."""
    return merge_sources_wide(load_tables(spark, folder, FEATURE_SOURCES))


def user_gap_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: loan-to-bill time gap, net balance and browsing gap."""
    return user_gap_features_of(load_tables(spark, folder, FEATURE_SOURCES))


def browse_minus_repay(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: summed browsing minus the largest minimum repayment."""
    return browse_minus_repay_of(load_tables(spark, folder, ["browse_history", "bill_detail"]))


def resolve_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """One profile per user, repeated and conflicting rows resolved."""
    return resolve_profiles_of(load_tables(spark, folder, ["user_info"])["user_info"])


def category_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Level list of every categorical column over train and test together."""
    return category_levels_of(load_tables(spark, folder, ["user_info", "bill_detail"]))


def one_hot_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form one-hot indicators of the profile codes and the repay state."""
    return one_hot_profile_of(load_tables(spark, folder, ["user_info", "bill_detail"]))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user feature vectors with missing cells kept, plus the label."""
    return assemble_features_of(load_tables(spark, folder, LABELLED_SOURCES))


def users_to_score(spark: SparkSession, folder: str) -> DataFrame:
    """Users present in a feature source without any overdue label."""
    return users_to_score_of(load_tables(spark, folder, LABELLED_SOURCES))


def training_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled users with the weight that lowers positives to one tenth."""
    return training_weights_of(load_tables(spark, folder, LABELLED_SOURCES))


def attach_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Zeros-rule gap features paired with labels by userid, never by position."""
    tables = load_tables(spark, folder, LABELLED_SOURCES)
    wide = merge_sources_wide(tables)
    gaps = wide.select(S.KEY, features.time_gap(), features.net_balance(), features.browse_minus_balance())
    return pair_with_labels(gaps, tables["overdue"]).select(S.KEY, "label", "time", "f3", "f4")
