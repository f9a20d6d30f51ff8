"""Approximate jobs keep their stated error bounds against exact answers."""

import pytest
from pyspark.sql import functions as F

from arrears import schemas as S
from arrears.plans import features as P
from arrears.plans import quality, screening, summaries, training
from arrears.sources.tables import load_tables

from .conftest import data_path

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_users_within_five_percent(spark, folder):
    t = load_tables(spark, data_path(folder))
    got = {r.table_name: r for r in quality.approx_distinct_users_of(t).collect()}
    for name, df in t.items():
        exact = df.select(S.KEY).distinct().count()
        assert abs(got[name].approx_users - exact) <= 0.05 * exact
        assert got[name].rows == df.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_browsers(spark, folder):
    browse = load_tables(spark, data_path(folder), ["browse_history"])["browse_history"]
    n = browse.count()
    exact = {r[S.KEY]: r["c"] for r in browse.groupBy(S.KEY).agg(F.count(F.lit(1)).alias("c")).collect()}
    got = summaries.approx_top_browsers_of(browse).collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.est_rows - exact[r[S.KEY]]) <= 0.001 * n
    claimed = {r[S.KEY] for r in got}
    assert {u for u, c in exact.items() if c > 0.01 * n} <= claimed


def _rank_ok(values, q, edge):
    n = len(values)
    below = sum(1 for v in values if v < edge)
    upto = sum(1 for v in values if v <= edge)
    return below - 0.01 * n <= q * n <= upto + 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_decile_edges(spark, folder):
    t = load_tables(spark, data_path(folder), P.FEATURE_SOURCES)
    feats, _ = P.features_zeros(t)
    got = screening.feature_quantile_bins_of(t).collect()
    cols = {f: [r[f] for r in feats.select(f).collect() if r[f] is not None] for f in screening.NUMERIC}
    last = {}
    for r in sorted(got, key=lambda r: (r.feature, r.q)):
        vals = cols[r.feature]
        assert r.n == len(vals)
        assert _rank_ok(vals, r.q, r.edge)
        assert r.edge >= last.get(r.feature, float("-inf"))
        last[r.feature] = r.edge


def test_bank_quantiles(spark):
    bill = load_tables(spark, data_path("sf0.01"), ["bill_detail"])["bill_detail"]
    got = screening.bank_credit_limit_quantiles_of(bill).collect()
    for r in got:
        vals = [x.credit_limit for x in bill.where(F.col("bank_id") == r.bank_id).where(F.col("credit_limit").isNotNull()).collect()]
        assert r.n == len(vals)
        assert _rank_ok(vals, 0.5, r.p50) and _rank_ok(vals, 0.9, r.p90) and r.p50 <= r.p90


def test_holdout_share_near_five_percent(spark):
    t = load_tables(spark, data_path("sf0.1"), P.LABELLED_SOURCES)
    rows = training.holdout_split_of(t)
    counts = {r["set"]: r["count"] for r in rows.groupBy("set").count().collect()}
    total = sum(counts.values())
    assert total >= 2000
    assert abs(counts["validation"] / total - 0.05) <= 0.01
