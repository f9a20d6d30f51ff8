"""The leakage report: its AUCs equal an all-pairs count on the same feature rows."""

import itertools

import pytest

from arrears import schemas as S
from arrears.operators.join import distinct_labels
from arrears.plans import domain
from arrears.plans.summaries import features_before_loan_of
from arrears.sources.tables import load_tables

from .conftest import data_path


def brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1 and s is not None]
    neg = [s for y, s in pairs if y == 0 and s is not None]
    tot = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return tot / (len(pos) * len(neg))


def test_leakage_gap_matches_all_pairs(spark):
    t = load_tables(spark, data_path("sf0.01"), ["loan_time", "bill_detail", "browse_history", "overdue"])
    got = {r.feature: r for r in domain.leakage_auc_gap_of(t).collect()}
    assert set(got) == set(domain.LEAKAGE_FEATURES)
    before = features_before_loan_of(t).join(distinct_labels(t["overdue"]), S.KEY).collect()
    for f in ("credit_limit", "time"):
        exp = brute_auc([(r.label, r[f]) for r in before])
        assert got[f].auc_before_loan == pytest.approx(exp)
        assert got[f].gap == pytest.approx(got[f].auc_all - got[f].auc_before_loan)
