"""The hand-derived golden case for both rule sets, the wide table and the bank features."""

import pytest
from pyspark.sql import functions as F

from arrears import schemas as S
from arrears.operators.join import attach_labels
from arrears.plans import features as P
from arrears.plans import summaries
from arrears.plans import wide as W
from arrears.sources import raw

from . import golden


@pytest.fixture(scope="module")
def gt(spark):
    return golden.tables(spark)


def test_wide_table_from_raw_lines(spark):
    checked = raw.checked_records(raw.split_records(golden.raw_lines(spark)))
    got = sorted(tuple(r) for r in W.wide_from_records(checked).collect())
    assert got == sorted(golden.parse_wide_line(x) for x in golden.WIDE_CSV)


def test_wide_table_job_writes_text_order_csv(spark, scratch):
    lines = golden.raw_lines(spark)
    W.run_wide_job(spark, lines, scratch)
    text = spark.read.text(f"{scratch}/result").collect()
    assert sorted(r.value for r in text) == sorted(golden.WIDE_CSV)
    q = spark.read.parquet(f"{scratch}/quarantine")
    assert q.count() == 0


def test_merge_of_typed_tables_equals_raw_build(spark, gt):
    checked = raw.checked_records(raw.split_records(golden.raw_lines(spark)))
    a = P.merge_sources_wide(gt)
    b = W.wide_from_records(checked)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


NULLS = {
    1: (100, 8.0, 120.0, 0, 0),
    2: (310, 1.5, None, 0, 1),
    10: (None, None, None, 0, 0),
    11: (None, None, None, 1, 0),
    12: (None, 5.0, None, 0, 1),
}
ZEROS = {
    1: (100, 8.0, 120.0, 0, 0),
    2: (None, 0.0, 0.0, 0, 1),
    10: (None, 0.0, 7.0, 0, 1),
    11: (None, 0.0, 5.0, 1, 1),
    12: (None, 5.0, -8.0, 1, 1),
}


@pytest.mark.parametrize("profile,expected", [("nulls", NULLS), ("zeros", ZEROS)])
def test_feature_rules(gt, profile, expected):
    df, _ = P.build_features(gt, profile)
    got = {
        r[S.KEY]: (r["time"], r["f3"], r["f4"], r["s0"], r["r0"])
        for r in df.select(S.KEY, "time", "f3", "f4", golden.dummy("sex#0").alias("s0"), golden.dummy("repay_state#0").alias("r0")).collect()
    }
    assert set(got) == set(expected)
    for u, exp in expected.items():
        assert got[u] == pytest.approx(exp), u


def test_bank_features(gt):
    df = summaries.bank_income_outcome_of(gt["bank_detail"], gt["loan_time"])
    got = golden.by_user(df)
    assert (got[1]["income"], got[1]["outcome"], got[1]["income_tm"], got[1]["outcome_tm"], got[1]["f2"]) == (
        13.0, 5.0, 20.0, 50.0, -530.0,
    )
    assert got[2]["income"] is None and got[2]["outcome"] == 7.5 and got[2]["outcome_tm"] == 40.0 and got[2]["f2"] is None


def test_labels_by_key(gt):
    wide = P.merge_sources_wide(gt)
    labelled = attach_labels(wide.select(S.KEY), gt["overdue"])
    assert sorted(r[S.KEY] for r in labelled.collect()) == [1, 2, 10]
    to_score = P.users_to_score_of(gt)
    assert sorted(r[S.KEY] for r in to_score.collect()) == [11, 12]


def test_each_indicator_group_sums_to_one(gt):
    long = P.one_hot_profile_of(gt)
    sums = long.withColumn("col", F.substring_index("dummy_name", "#", 1)).groupBy(S.KEY, "col").agg(F.sum("value").alias("s"))
    values = {(r[S.KEY], r["col"], r["s"]) for r in sums.collect()}
    # Users without profile rows (12) or without bills (10, 11) have all-zero indicators there.
    for u, c, s in values:
        absent = (u == 12 and c != "repay_state") or (u in (10, 11) and c == "repay_state")
        assert s == (0 if absent else 1), (u, c)


def test_wide_job_rerun_replaces_output(spark, scratch):
    lines = golden.raw_lines(spark)
    W.run_wide_job(spark, lines, scratch)
    again = W.run_wide_job(spark, lines, scratch)
    assert again.count() == len(golden.WIDE_CSV)
    assert spark.read.text(f"{scratch}/result").count() == len(golden.WIDE_CSV)
    assert spark.read.parquet(f"{scratch}/buf").groupBy("userid", "source").count().where("count > 1").count() == 0


def test_wide_job_from_a_text_directory(spark, scratch):
    import os

    folder = f"{scratch}/in"
    os.makedirs(folder)
    for name, lines in golden.FILES.items():
        with open(f"{folder}/{name}", "w") as fh:
            fh.write("\n".join(lines) + "\n")
    W.build_wide(spark, folder, f"{scratch}/out", text_files=True)
    assert sorted(r.value for r in spark.read.text(f"{scratch}/out/result").collect()) == sorted(golden.WIDE_CSV)
