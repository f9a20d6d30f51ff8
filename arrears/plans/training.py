"""Training, scoring and evaluation jobs.

Training sets join features to labels by userid (never by row position);
about 5% of labelled users are held out by a seeded hash of the key; positives
are weighted 0.1.  Scores are the probability of label 1 for every user
without a label.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears import schemas as S
from arrears.models import boosting as B
from arrears.models import mllib
from arrears.models.metrics import classification_report, exact_auc
from arrears.models.split import holdout_set
from arrears.models.stump import first_split
from arrears.operators.join import label_per_user
from arrears.plans import features as P
from arrears.plans.wide import build_wide
from arrears.session import checkpoint_root, run_path
from arrears.sources import sinks
from arrears.sources.tables import load_tables, read_csv_table, union_splits

log = logging.getLogger(__name__)

HOLDOUT = 0.05
SEED = 0
POSITIVE_WEIGHT = 0.1

def labelled_frame(vectors: DataFrame, overdue: DataFrame, fraction: float = HOLDOUT, seed: int = SEED) -> DataFrame:
    """Vectors with label (0 when unknown), weight and set: train, validation or score."""
    labels = label_per_user(overdue)
    j = vectors.join(labels, S.KEY, "left")
    return j.select(
        S.KEY,
        "features",
        F.coalesce(F.col("label"), F.lit(0)).alias("label"),
        F.when(F.col("label").isNull(), F.lit("score")).otherwise(holdout_set(S.KEY, fraction, seed)).alias("set"),
        P.class_weight("label", POSITIVE_WEIGHT).alias("weight"),
    )


def holdout_split_of(tables: dict[str, DataFrame], fraction: float = HOLDOUT, seed: int = SEED) -> DataFrame:
    users = P.feature_users(tables)
    lab = tables["overdue"].select(S.KEY).distinct().join(users, S.KEY, "left_semi")
    return lab.select(S.KEY, holdout_set(S.KEY, fraction, seed).alias("set"))


# ---------------------------------------------------------------- regularised boosting


@dataclass
class FitResult:
    model: B.BoostedModel
    table: DataFrame
    scores: DataFrame


_FITS: dict[tuple, tuple[tuple, FitResult]] = {}


def serial_training_data(tables: dict[str, DataFrame]) -> tuple[DataFrame, list[str], dict[str, list[int]]]:
    """The serial job's training input (nulls-rule feature vectors, nulls kept), the features' names, and the fitted levels."""
    feats, levels = P.features_nulls(tables)
    vec = P.assemble_vector(feats, S.NULLS_NUMERIC, levels)
    return labelled_frame(vec, tables["overdue"]), P.feature_names(S.NULLS_NUMERIC, levels), levels


def wide_training_data(wide: DataFrame, overdue: DataFrame) -> tuple[DataFrame, list[str]]:
    feats, levels = P.features_from_wide(wide)
    vec = P.assemble_vector(feats, S.ZEROS_NUMERIC, levels)
    return labelled_frame(vec, overdue), P.feature_names(S.ZEROS_NUMERIC, levels)


def fit_and_score(data: DataFrame, names: list[str], params: B.BoostParams) -> FitResult:
    model, table = B.train_boosted(data, names, params)
    per_row = table.where(F.col("set") == "score").select(S.KEY, B.probability())
    # A user with several feature rows (repeated profile or loan rows) gets their mean.
    scores = per_row.groupBy(S.KEY).agg(F.avg("probability").alias("probability"))
    return FitResult(model, table, scores)


def _input_state(spark: SparkSession, folder: str) -> tuple:
    """Names, sizes and times of the tables' files, so that a fit is used again only for the same input."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files))


def _fit_cached(spark: SparkSession, folder: str, key: tuple, build) -> FitResult:
    """The session's last fit for this key, or a new one if the tables have changed since."""
    k = (spark.sparkContext.applicationId, folder, *key)
    state = _input_state(spark, folder)
    if k in _FITS and _FITS[k][0] != state:
        _FITS.pop(k)[1].table.unpersist()
    if k not in _FITS:
        data, names, params = build()
        _FITS[k] = state, fit_and_score(data, names, params)
    return _FITS[k][1]


def serial_fit(spark: SparkSession, folder: str, params: B.BoostParams = B.REFERENCE_PARAMS) -> FitResult:
    """One fit of the serial scoring job per session, folder and settings."""

    def build():
        data, names, _ = serial_training_data(load_tables(spark, folder, P.LABELLED_SOURCES))
        return data, names, params

    return _fit_cached(spark, folder, ("serial", params), build)


def wide_fit(spark: SparkSession, folder: str, params: B.BoostParams = B.REFERENCE_PARAMS) -> FitResult:
    def build():
        wide = build_wide(spark, f"{folder.rstrip('/')}/raw_records.parquet", run_path(spark, "wide"))
        overdue = load_tables(spark, folder, ["overdue"])["overdue"]
        data, names = wide_training_data(wide, overdue)
        return data, names, params

    return _fit_cached(spark, folder, ("wide", params), build)


def score_wide(wide: DataFrame, overdue: DataFrame, params: B.BoostParams = B.REFERENCE_PARAMS) -> FitResult:
    """Score any wide table (e.g. one read back with ``sinks.read_wide``) against labels by userid."""
    data, names = wide_training_data(wide, overdue)
    return fit_and_score(data, names, params)


def result_path(spark: SparkSession, name: str) -> str:
    """Where a job writes its result unless told otherwise; a rerun writes to the same place."""
    return f"{checkpoint_root(spark)}/results/{name}"


def write_and_read_scores(spark: SparkSession, scores: DataFrame, output: str) -> DataFrame:
    sinks.write_scores(scores, output)
    return sinks.read_scores(spark, output)


def report(rows: DataFrame, output: str) -> None:
    """Log a small table of quality figures, and write it as CSV beside a job's result."""
    sinks.write_table(rows.coalesce(1), f"{output}-report")
    for r in rows.collect():
        log.info("%s", r.asDict())


def report_rounds(fit: FitResult, output: str) -> None:
    """Report train and validation AUC after every round."""
    report(B.auc_by_round_report(fit.model, fit.table).orderBy("round"), output)


def score_from_raw(
    spark: SparkSession, folder: str, output: str | None = None, params: B.BoostParams = B.REFERENCE_PARAMS
) -> DataFrame:
    """Whole serial job: features, boosted trees, AUC of each round, scores written as CSV and read back."""
    fit, output = serial_fit(spark, folder, params), output or result_path(spark, "scores")
    report_rounds(fit, output)
    return write_and_read_scores(spark, fit.scores, output)


def read_text_files(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The labelled sources from headerless ``train/NAME_train.txt`` and ``test/NAME_test.txt``, both splits united."""
    tables = {}
    for name in P.LABELLED_SOURCES:
        splits = ("train", "test") if name in S.SPLIT_TABLES else ("train",)
        parts = [read_csv_table(spark, f"{folder}/{s}/{name}_{s}.txt", name, s) for s in splits]
        tables[name] = union_splits(*parts)
    return tables


def score_from_text_files(
    spark: SparkSession, folder: str, output: str, params: B.BoostParams = B.REFERENCE_PARAMS
) -> DataFrame:
    """The serial job on headerless text files: AUC of each round, scores written as CSV and read back."""
    data, names, _ = serial_training_data(read_text_files(spark, folder))
    fit = fit_and_score(data, names, params)
    report_rounds(fit, output)
    return write_and_read_scores(spark, fit.scores, output)


def train_regularized_gbt_scores(
    spark: SparkSession, folder: str, output: str | None = None, params: B.BoostParams = B.REFERENCE_PARAMS
) -> DataFrame:
    """Regularised second-order boosting with every original setting; unlabelled users scored."""
    return score_from_raw(spark, folder, output or result_path(spark, "regularized-scores"), params)


def auc_by_round(spark: SparkSession, folder: str) -> DataFrame:
    """Train and validation AUC after every round of the serial job's training."""
    fit = serial_fit(spark, folder)
    return B.auc_by_round_report(fit.model, fit.table).select("round", "train_auc", "validation_auc")


def write_scores(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The serial job's scores written as the result CSV (header userid,probability), read back."""
    return write_and_read_scores(spark, serial_fit(spark, folder).scores, output or result_path(spark, "result"))


def score_from_wide(
    spark: SparkSession, folder: str, output: str | None = None, params: B.BoostParams = B.REFERENCE_PARAMS
) -> DataFrame:
    """Scores from the wide table built out of the raw lines."""
    fit, output = wide_fit(spark, folder, params), output or result_path(spark, "wide-scores")
    report_rounds(fit, output)
    return write_and_read_scores(spark, fit.scores, output)


FIXED_ROUNDS = replace(B.REFERENCE_PARAMS, colsample_bytree=1.0)


def gbt_fixed_rounds_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Margins of every user after a fixed number of fully deterministic rounds (no sampling)."""
    tables = load_tables(spark, folder, P.LABELLED_SOURCES)
    feats, levels = P.features_zeros(tables)
    vec = P.assemble_vector(feats, S.NULLS_NUMERIC, levels)
    data = labelled_frame(vec, tables["overdue"])
    model, table = B.train_boosted(data, P.feature_names(S.NULLS_NUMERIC, levels), FIXED_ROUNDS)
    return table.select(S.KEY, F.lit(len(model.trees)).alias("rounds"), "margin")


def regularized_gbt_stump(spark: SparkSession, folder: str) -> DataFrame:
    """The first split that counts in regularised boosting on all labelled users, and its round."""
    tables = load_tables(spark, folder, P.LABELLED_SOURCES)
    feats, levels = P.features_zeros(tables)
    vec = P.assemble_vector(feats, S.ZEROS_NUMERIC, levels)
    labels = label_per_user(tables["overdue"])
    rows = vec.join(labels, S.KEY, "inner").select(
        "features", "label", P.class_weight("label", POSITIVE_WEIGHT).alias("weight")
    )
    p = B.REFERENCE_PARAMS
    return first_split(
        rows, P.feature_names(S.ZEROS_NUMERIC, levels), p.reg_lambda, p.gamma, p.min_child_weight, p.eta, rounds=p.rounds
    )


# ---------------------------------------------------------------- MLlib models


def _ml_frame(tables: dict[str, DataFrame]) -> tuple[DataFrame, list[str]]:
    """Zeros-rule features with dummies as columns, missing cells filled and flagged."""
    feats, levels = P.features_zeros(tables)
    dummies = P.dummy_order(levels)
    wide = feats.select(S.KEY, *S.ZEROS_NUMERIC, *[F.col("dummies")[d].alias(d) for d in dummies])
    filled, cols = mllib.filled_columns(wide, S.ZEROS_NUMERIC + dummies, ["tm_encode_3", "loan_time", "time"])
    vec = mllib.assemble(filled, cols)
    labels = label_per_user(tables["overdue"])
    out = vec.join(labels, S.KEY, "left").select(
        S.KEY,
        "vec",
        F.coalesce(F.col("label"), F.lit(0)).alias("label"),
        F.when(F.col("label").isNull(), F.lit("score")).otherwise(holdout_set(S.KEY, HOLDOUT, SEED)).alias("set"),
        P.class_weight("label", POSITIVE_WEIGHT).alias("weight"),
    )
    return out.checkpoint(eager=True), cols


def train_gbt_scores(
    spark: SparkSession, folder: str, output: str | None = None, params: B.BoostParams = B.REFERENCE_PARAMS
) -> DataFrame:
    """Boosted trees on the one-row-per-user features, with down-weighted positives; unlabelled users scored."""

    def build():
        tables = load_tables(spark, folder, P.LABELLED_SOURCES)
        feats, levels = P.features_zeros(tables)
        vec = P.assemble_vector(feats, S.ZEROS_NUMERIC, levels)
        return labelled_frame(vec, tables["overdue"]), P.feature_names(S.ZEROS_NUMERIC, levels), params

    fit = _fit_cached(spark, folder, ("zeros", params), build)
    output = output or result_path(spark, "gbt-scores")
    report(exact_auc(fit.table.where(F.col("set") == "validation"), ["set"], "margin"), output)
    return write_and_read_scores(spark, fit.scores, output)


_LR: dict[tuple, tuple] = {}


def _logistic(spark: SparkSession, folder: str):
    k = (spark.sparkContext.applicationId, folder)
    if k not in _LR:
        tables = load_tables(spark, folder, P.LABELLED_SOURCES)
        data, cols = _ml_frame(tables)
        train = data.where(F.col("set") == "train")
        model = mllib.train_logistic(train, C=1.0)
        scored = model.transform(data).select(S.KEY, "set", "label", mllib.positive_probability())
        _LR[k] = (model, cols, scored)
    return _LR[k]


def train_logistic_scores(spark: SparkSession, folder: str) -> DataFrame:
    """L2 logistic regression (C = 1) on the filled features; unlabelled users scored."""
    _, _, scored = _logistic(spark, folder)
    return scored.where(F.col("set") == "score").select(S.KEY, "probability")


def logistic_l2_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients and intercept of the L2 logistic regression."""
    model, cols, _ = _logistic(spark, folder)
    coef = [float(x) for x in model.coefficients.toArray()]
    rows = [(c, v) for c, v in zip(cols, coef)] + [("(intercept)", float(model.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def predict_labels(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Held-out users' logistic probabilities turned into 0/1 predictions."""
    _, _, scored = _logistic(spark, folder)
    return scored.where(F.col("set") == "validation").select(
        S.KEY, "label", "probability", (F.col("probability") > threshold).cast("int").alias("prediction")
    )


def classification_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the held-out predictions."""
    return classification_report(predict_labels(spark, folder))


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled user with features assigned to train or validation (about 5%)."""
    return holdout_split_of(load_tables(spark, folder, P.LABELLED_SOURCES))
