"""Written feature tables: one folder a split, no rows lost, reruns replace."""

import pytest
from pyspark.sql import functions as F

from arrears import schemas as S
from arrears.plans import features as P
from arrears.sources.tables import load_tables

from .conftest import data_path


def _rows(df):
    return sorted(repr(r) for r in df.withColumn("dummies", F.sort_array(F.map_entries("dummies"))).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feature_table_by_split_keeps_every_row(spark, scratch, folder):
    first = P.feature_table_by_split(spark, data_path(folder), scratch)
    assert _rows(first.drop("split")) == _rows(P.build_features_nulls(spark, data_path(folder)))
    before = _rows(first)
    assert _rows(P.feature_table_by_split(spark, data_path(folder), scratch)) == before
    tables = load_tables(spark, data_path(folder), P.LABELLED_SOURCES)
    labelled = {r[0] for r in tables["overdue"].select(S.KEY).collect()} - {None}
    for split in ("train", "test"):
        users = {r[0] for r in P.read_features_by_split(spark, scratch, split).select(S.KEY).collect()}
        assert users and all((u in labelled) == (split == "train") for u in users)


def test_reading_one_split_leaves_the_other_unread(spark, scratch):
    P.feature_table_by_split(spark, data_path("sf0.001"), scratch)
    for split in ("train", "test"):
        df = P.read_features_by_split(spark, scratch, split)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(split" in plan
        files = {r[0] for r in df.select(F.input_file_name()).distinct().collect()}
        assert files and all(f"/split={split}/" in f for f in files)


def test_assembled_vectors_hold_each_cell_in_order(spark):
    folder = data_path("odd")
    numeric = (
        "tm_encode_3 prior_account prior_repay credit_limit account_balance minimun_repay consume_count account adjust_account "
        "circulated_interest avaliable_balance cash_limit browse_data browse_tag loan_time time f3 f4"
    ).split()
    codes = ["sex", "occupation", "education", "marriage", "household", "repay_state"]
    labels = {}
    for user, label in load_tables(spark, folder, ["overdue"])["overdue"].select(S.KEY, "label").collect():
        if user is not None and label is not None:
            labels[user] = max(label, labels.get(user, label))

    def place(name):
        column, level = name.split("#")
        return codes.index(column), int(level)

    wanted = []
    for row in P.build_features_nulls(spark, folder).collect():
        cells = [row[c] for c in numeric] + [row["dummies"][d] for d in sorted(row["dummies"], key=place)]
        wanted.append((row[S.KEY], [None if x is None else float(x) for x in cells], labels.get(row[S.KEY])))
    got = [(r[S.KEY], r["features"], r["label"]) for r in P.assemble_features(spark, folder).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, wanted))


def test_merging_sources_keeps_the_greatest_profile_whole(spark):
    tables = load_tables(spark, data_path("sf0.001"), P.FEATURE_SOURCES)
    # Made-up profiles: the greatest row is kept whole, and no code counts as 0.
    profiles = [(1, 1, None, 9, 9, 9), (1, 1, 2, 0, None, 3), (2, None, None, None, None, None)]
    tables["user_info"] = spark.createDataFrame([(*r, "train") for r in profiles], tables["user_info"].schema)
    merged = P.merge_sources_wide(tables)
    found = {r[0]: tuple(r)[1:] for r in merged.filter("userid IN (1, 2)").select(S.KEY, *S.PROFILE_CODES).collect()}
    assert found == {1: (1, 2, 0, 0, 3), 2: (0, 0, 0, 0, 0)}


@pytest.mark.parametrize("largest", [3, 4_999_999, 2**31 - 1])
def test_merging_sources_keeps_the_greatest_profile_and_sorts_no_event_rows(spark, largest):
    tables = load_tables(spark, data_path("sf0.001"), P.FEATURE_SOURCES)
    # Made-up profiles: the greatest row is kept whole, and no code counts as 0.
    profiles = [(1, 1, None, 9, 9, 9), (1, 1, 2, 0, None, largest), (2, None, None, None, None, None), (3, -largest, 1, 1, 1, 1), (3, -largest, 1, 1, 2, -7)]
    tables["user_info"] = spark.createDataFrame([(*r, "train") for r in profiles], tables["user_info"].schema)
    merged = P.merge_sources_wide(tables)
    found = {r[0]: tuple(r)[1:] for r in merged.filter("userid IN (1, 2, 3)").select(S.KEY, *S.PROFILE_CODES).collect()}
    assert found == {1: (1, 2, 0, 0, largest), 2: (0, 0, 0, 0, 0), 3: (-largest, 1, 1, 2, -7)}
    if largest < 2**31 - 1:
        assert "SortAggregate" not in merged._jdf.queryExecution().executedPlan().toString()
