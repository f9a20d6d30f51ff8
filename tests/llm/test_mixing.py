import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from arrears.llm.mixing import cyclic_weights, mix, mix_documents, repeated, water_filled
from tests.conftest import data_path


def plain_targets(sizes, weights, cap=3.0):
    """Pour again and again: what full sources can't take goes to the others by weight."""
    target, full, left = dict.fromkeys(sizes, 0.0), set(), float(sum(sizes.values()))
    while left > 1e-9 and len(full) < len(sizes):
        total = sum(weights[s] for s in sizes if s not in full)
        shares = {s: left * weights[s] / total for s in sizes if s not in full}
        left = 0.0
        for s, share in shares.items():
            target[s] += share
            if target[s] >= cap * sizes[s]:
                left += target[s] - cap * sizes[s]
                target[s] = cap * sizes[s]
                full.add(s)
    return target


@pytest.mark.parametrize(
    "sizes", [{"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 2, "c": 1000}, {"a": 0, "b": 5, "c": 1}, {"a": 500, "b": 1, "c": 0, "d": 7}]
)
def test_targets_match_repeated_pouring(spark, sizes):
    weights = {s: float(i % 3 + 1) for i, s in enumerate(sorted(sizes))}
    rows = spark.createDataFrame([(s, weights[s], n) for s, n in sizes.items()], "source string, weight double, source_size long")
    found = {r["source"]: r["target"] for r in water_filled(rows).collect()}
    assert found == pytest.approx(plain_targets(sizes, weights))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_the_mix_of_all_documents_meets_its_targets(spark, scale):
    docs = [(r["doc_id"], r["text"], r["source"]) for r in spark.read.parquet(data_path(f"{scale}/documents.parquet")).collect()]
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in docs}
    total = Counter()
    for i, _, s in docs:
        total[s] += size[i]
    order = sorted(total, key=lambda s: (s is None, s or ""))
    targets = plain_targets(total, {s: i % 3 + 1 for i, s in enumerate(order)})
    rows = {r["doc_id"]: r for r in mix_documents(spark, data_path(scale)).collect()}
    assert rows.keys() == size.keys()
    taken, longest = Counter(), Counter()
    for i, _, s in docs:
        r = rows[i]
        assert (r["size"], r["source_size"], r["target"]) == (size[i], total[s], pytest.approx(targets[s]))
        assert r["taken"] <= 3 * size[i] and r["taken"] % max(1, size[i]) == 0
        taken[s] += r["taken"]
        longest[s] = max(longest[s], size[i])
    assert all(abs(taken[s] - targets[s]) <= longest[s] / 2 + 1e-6 for s in total)
    assert {r["doc_id"]: r["taken"] for r in mix_documents(spark, data_path(scale)).collect()} == {i: r["taken"] for i, r in rows.items()}


def test_odd_tables(spark):
    docs = spark.createDataFrame(
        [(1, None, 4, "x"), (1, None, 4, "x"), (2, "a", 0, "y"), (3, "b", 10, None)], "doc_id long, source string, words int, target string"
    )
    found = mix(docs, F.col("words"), cyclic_weights(docs))
    rows = found.collect()
    assert len(rows) == 4 and all(r["repeats"] in range(4) for r in rows)
    assert repeated(found).count() == sum(r["repeats"] for r in rows)
    lacking = mix(docs, F.col("words"), cyclic_weights(docs).filter("source = 'b'")).collect()
    assert {r["doc_id"]: r["repeats"] for r in lacking} == {1: 0, 2: 0, 3: 2}
    assert mix(docs.limit(0), F.col("words"), cyclic_weights(docs.limit(0))).count() == 0


def test_no_python_runs(spark):
    plan = mix_documents(spark, data_path("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
