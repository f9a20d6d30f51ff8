"""Edge cases of parsing, merging and evaluation (all input rows are made up for the tests)."""

import math

import pytest
from pyspark.sql import functions as F

from arrears import schemas as S
from arrears.models.stump import first_split
from arrears.operators.join import join_outer, merge_by_key
from arrears.plans import features as P
from arrears.plans import wide as W
from arrears.plans.summaries import browse_sums_of
from arrears.sources import raw
from arrears.sources.tables import read_csv_table

from . import golden


def _checked(spark, files):
    return raw.checked_records(raw.split_records(golden.raw_lines(spark, files)))


def test_several_records_per_line_and_blank_lines(spark):
    recs = raw.split_records(golden.raw_lines(spark, {"browse_history_train.txt": ["1,90,100,1 1,95,50,4", "", " \t "]}))
    assert recs.count() == 2
    assert [r.rec_no for r in recs.orderBy("rec_no").collect()] == [1, 2]


def test_bad_numbers_and_field_counts_are_rejected(spark):
    files = {
        "browse_history_train.txt": ["1,90,x,1", "1,90,1,1,1", "1O,90,1,1", "1,1e5,1,1", "1,,,"],
        "misc_train.txt": ["99,1", "98,n/a"],
    }
    rej = {(r.line_no, r.reason) for r in raw.rejects(_checked(spark, files)).collect() if r.source == "browse"}
    assert rej == {(1, "bad_number"), (2, "field_count"), (3, "bad_key"), (4, "bad_number")}
    parsed = raw.parse_source(_checked(spark, files), "browse").collect()
    assert len(parsed) == 1 and parsed[0].browse_data is None


def test_strict_csv_reader_fails_on_bad_rows(spark, scratch):
    for i, bad in enumerate(["1,90,x,1", "1,90,1,1,1"]):
        path = f"{scratch}/t{i}"
        spark.createDataFrame([(bad,)], "value string").write.text(path)
        with pytest.raises(Exception):
            read_csv_table(spark, path, "browse_history", split="train").collect()


def test_browse_sums_do_not_wrap(spark):
    df = spark.createDataFrame([(1, 1, 2147483647, 1, "train"), (1, 2, 1, 1, "train")], S.table_schema("browse_history"))
    assert browse_sums_of(df).collect()[0].browse_data == 2147483648


def test_duplicate_loan_rows(spark):
    loan = spark.createDataFrame([(1, 300, "train"), (1, 305, "train")], S.table_schema("loan_time"))
    users = spark.createDataFrame([(1,)], "userid bigint")
    assert join_outer([users, loan.select(S.KEY, "loan_time")], S.KEY).count() == 2
    merged = merge_by_key([loan.select(S.KEY, "loan_time")], S.KEY, [F.max("loan_time").alias("loan_time")]).collect()
    assert [(r.userid, r.loan_time) for r in merged] == [(1, 305)]


def test_unknown_source_adds_zero_user(spark):
    files = dict(golden.FILES)
    files["misc_train.txt"] = ["99,1"]
    got = golden.by_user(W.wide_from_records(_checked(spark, files)))
    r = got[99]
    assert r.tm_encode_3 is None and r.loan_time is None and r.browse_data == 0 and r.sex == 0 and r.credit_limit == 0.0


def test_label_order_does_not_matter(spark):
    t = golden.tables(spark)
    a = P.training_weights_of(t).collect()
    t2 = dict(t)
    t2["overdue"] = t["overdue"].orderBy(F.rand(7)).repartition(3)
    b = P.training_weights_of(t2).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


SCORES = [(1, 0.9), (0, 0.8), (1, 0.6), (0, 0.6), (1, 0.4), (0, 0.2), (0, 0.1)]


def test_one_stump(spark):
    xs = [1.0, 2.0, 3.0, 4.0, None, None]
    ys = [0, 0, 1, 1, 1, 1]
    rows = spark.createDataFrame([([x], y, 1.0) for x, y in zip(xs, ys)], "features array<double>, label int, weight double")
    got = first_split(rows, ["x"], reg_lambda=1.0, gamma=0.0, min_child_weight=0.0, eta=0.1).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.feature, r.threshold, r.nulls_left) == ("x", 2.0, False)
    assert r.gain == pytest.approx(2.266667, abs=1e-6)
    assert (r.left_weight, r.right_weight) == pytest.approx((-0.066667, 0.1), abs=1e-6)


def test_stump_of_a_later_round(spark):
    # Few positives: the shared margin must fall before a split counts.
    data = [(float(i % 4), None if i % 7 == 0 else float(i % 5), int(i * i % 11 < (2 if i % 4 == 3 else 1))) for i in range(400)]
    rows = spark.createDataFrame([([a, b], y, 1.0) for a, b, y in data], "features array<double>, label int, weight double")

    def plain(lam, gamma, child, eta):
        m = 0.0
        for r in range(1, 1001):
            p = 1 / (1 + math.exp(-m))
            g, h = [p - y for *_, y in data], p * (1 - p)
            G, H = sum(g), h * len(data)
            found = []
            for f in (0, 1):
                for t in sorted({d[f] for d in data if d[f] is not None})[:-1]:
                    for nulls_left in (True, False):
                        left = [x for x, d in zip(g, data) if (nulls_left if d[f] is None else d[f] <= t)]
                        GL, HL = sum(left), h * len(left)
                        gain = GL**2 / (HL + lam) + (G - GL) ** 2 / (H - HL + lam) - G**2 / (H + lam)
                        if HL >= child and H - HL >= child and gain > gamma:
                            found.append((r, "ab"[f], t, nulls_left, gain, -eta * GL / (HL + lam), -eta * (G - GL) / (H - HL + lam)))
            if found:
                top = max(x[4] for x in found)
                return next(x for x in found if x[4] >= top * (1 - 1e-9))
            m -= eta * G / (H + lam)

    wanted = plain(300.0, 0.2, 5.0, 0.1)
    assert wanted[0] > 1
    (got,) = first_split(rows, ["a", "b"]).collect()
    assert tuple(got)[:4] == wanted[:4]
    assert tuple(got)[4:] == pytest.approx(wanted[4:])
    assert first_split(rows, ["a", "b"], rounds=wanted[0] - 1).count() == 0
    assert first_split(rows.limit(0), ["a", "b"]).count() == 0


def test_salted_join_equals_plain_join(spark):
    from arrears.operators.join import salted_join

    events = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 1), (3, 2)], "userid bigint, t bigint")
    users = spark.createDataFrame([(1, 100), (2, 200)], "userid bigint, loan_time bigint")
    for how in ("inner", "left"):
        got = sorted(map(tuple, salted_join(events, users, "userid", how, hot_rows=7).collect()))
        exp = sorted(map(tuple, events.join(users, "userid", how).collect()))
        assert got == exp


def test_row_operators(spark):
    from arrears.operators import rows as R

    df = spark.createDataFrame([(3, 1, None), (1, 2, 5), (3, 4, 6), (20, 0, None)], "userid bigint, a int, b int")
    assert R.project(df, ["userid", "a", "b"], ["b"]).columns == ["userid", "a"]
    assert [(r.userid, r.rows) for r in R.duplicate_keys(df).collect()] == [(3, 2)]
    assert R.fill_defaults(df, ["b"]).where("b IS NULL").count() == 0
    pos = R.split_by_position(df.select("userid").distinct(), 2, "userid", as_text=True)
    assert [(r.userid, r.part) for r in pos.orderBy("position").collect()] == [(1, "train"), (20, "train"), (3, "score")]
    recs = spark.createDataFrame([("bill",), ("bank",), ("misc",), ("user",)], "source string")
    assert [r.source for r in R.exclude_sources(recs, ["bank"]).collect()] == ["bill", "misc", "user"]
    assert [r.a for r in recs.select(R.route().alias("a")).collect()] == ["aggregated", "ignored", "unknown", "passed"]
