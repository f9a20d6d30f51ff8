"""Scoring jobs: every unlabelled user once, whatever the settings allow."""

import pytest

from arrears import schemas as S
from arrears.plans import features as P
from arrears.plans import screening, training
from arrears.streaming.keyed_table import GATHER_AFTER, read_keyed, upsert

from .conftest import data_path


def _check(scores, users):
    rows = scores.collect()
    assert sorted(r["userid"] for r in rows) == users
    assert all(0 <= r["probability"] <= 1 for r in rows)
    return rows


@pytest.fixture(scope="module")
def users(spark):
    return sorted(r["userid"] for r in P.users_to_score(spark, data_path("sf0.01")).collect())


@pytest.mark.parametrize(
    "job", [training.score_from_raw, training.train_regularized_gbt_scores, training.write_scores, training.train_gbt_scores]
)
def test_all_rounds_score_every_unlabelled_user_once(spark, users, job):
    _check(job(spark, data_path("sf0.01")), users)
    _check(job(spark, data_path("sf0.01")), users)  # a rerun replaces the result


def test_logistic_jobs(spark, users):
    folder = data_path("sf0.01")
    assert len({r["probability"] for r in _check(training.train_logistic_scores(spark, folder), users)}) > 100
    assert training.logistic_l2_coefficients(spark, folder).filter("coefficient IS NULL").count() == 0
    held_out = {r["userid"] for r in training.holdout_split(spark, folder).filter("set = 'validation'").collect()}
    rows = training.predict_labels(spark, folder).collect()
    assert {r["userid"] for r in rows} == held_out
    assert all(r["prediction"] == (r["probability"] > 0.5) for r in rows)


def test_auc_by_round_has_all_rounds(spark):
    rows = training.auc_by_round(spark, data_path("sf0.01")).orderBy("round").collect()
    assert [r["round"] for r in rows] == list(range(1, 1001))
    assert all(0 <= r["train_auc"] <= 1 and 0 <= r["validation_auc"] <= 1 for r in rows)


def test_binned_auc_is_close_to_the_exact_one(spark):
    exact = {r["feature"]: r for r in screening.feature_auc(spark, data_path("sf0.01")).collect()}
    for r in screening.binned_feature_auc(spark, data_path("sf0.01")).collect():
        assert r["approx_auc"] == pytest.approx(exact[r["feature"]]["auc"], abs=0.01)


def test_a_half_written_batch_loses_no_user(spark, scratch):
    schema = S.struct([S.KEY, "browse_data"])

    def rows(pairs):
        return spark.createDataFrame(pairs, schema)

    table = f"{scratch}/table"
    upsert(rows([(1, 1), (2, 2), (3, 3)]), table, 0)
    upsert(rows([(2, 20)]), table, 1)
    (spark.range(0).write.mode("overwrite").parquet(f"{table}/batch=1"))  # the batch's files are gone
    assert {tuple(r) for r in read_keyed(spark, table, schema).collect()} >= {(1, 1), (3, 3)}
    upsert(rows([(2, 20)]), table, 1)
    assert {tuple(r) for r in read_keyed(spark, table, schema).collect()} == {(1, 1), (2, 20), (3, 3)}
    for n in range(2, GATHER_AFTER + 4):
        upsert(rows([(4, n)]), table, n)
    assert {tuple(r) for r in read_keyed(spark, table, schema).collect()} == {(1, 1), (2, 20), (3, 3), (4, n)}
