import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from arrears.llm.binary_codes import nearest_codes, nearest_sign_codes, sign_code
from arrears.llm.permutation_index import nearest, nearest_embeddings
from tests.conftest import data_path


def _ranked(rows, *columns):
    found = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append(tuple(r[c] for c in columns))
    return found


def _plain_codes(queries, codes, k):
    return {
        q: sorted((((x ^ c) % 2**64).bit_count(), i) for i, c in codes if c is not None)[:k] for q, x in queries if x is not None
    }


def test_codes_are_found_exactly_with_ties_and_copies(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(63)
    codes = [(i, centre) for i in range(300)]
    codes += [(i, centre ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63))) for i in range(300, 500)]
    codes += [(i, rng.getrandbits(63)) for i in range(500, 700)] + [(700, None), (701, 0), (702, 0)]
    queries = [(0, centre), (1, codes[400][1]), (2, codes[600][1]), (3, None), (4, 0)]
    schema = "id long, code long"
    for k in (1, 20):
        found = nearest_codes(spark.createDataFrame(queries, schema), spark.createDataFrame(codes, schema), k).collect()
        wanted = _plain_codes([q for q in queries if q[1] is not None], codes, k)
        assert _ranked(found, "distance", "id") == wanted


def test_few_or_no_codes(spark):
    schema = "id long, code long"
    one = spark.createDataFrame([(1, -1)], schema)
    assert [tuple(r) for r in nearest_codes(one, one, 5).collect()] == [(1, 1, 1, 0)]
    assert nearest_codes(one, one.limit(0), 5).count() == 0
    assert nearest_codes(one.limit(0), one, 5).count() == 0


def test_sign_codes(spark):
    rows = [([1.0] + [-1.0] * 62 + [0.5],), ([1.0] * 63,), (None,), ([None] + [1.0] * 63,)]
    found = spark.createDataFrame(rows, "v array<float>").select(sign_code(F.col("v"))).collect()
    assert [r[0] for r in found] == [1 - 2**63, None, None, None]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_sign_codes_of_all_embeddings(spark, scale):
    table = spark.read.parquet(data_path(f"{scale}/embeddings.parquet"))
    codes = [(r[0], r[1]) for r in table.select("vec_id", sign_code(F.col("embedding"))).collect() if r[1] is not None]
    wanted = {q: [x for x in _plain_codes([(q, c)], codes, 11)[q] if x[1] != q][:10] for q, c in codes if q % 50 == 0}
    assert _ranked(nearest_sign_codes(spark, data_path(scale)).collect(), "distance", "vec_id") == wanted


def _plain_products(rows, step, k):
    usable = [(i, np.array(v, float)) for i, v in rows if v and None not in v and all(map(math.isfinite, v)) and any(v)]
    return {
        q: sorted((-(v @ x), i) for i, v in usable if i != q)[:k] for q, x in usable if q % step == 0
    }


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recall_over_all_embeddings(spark, scale):
    rows = [tuple(r) for r in spark.read.parquet(data_path(f"{scale}/embeddings.parquet")).select("vec_id", "embedding").collect()]
    wanted = _plain_products(rows, 20, 20)
    found = _ranked(nearest_embeddings(spark, data_path(scale)).collect(), "vec_id", "score")
    assert found.keys() == wanted.keys()
    vectors = dict(rows)
    hits = 0
    for q, answers in found.items():
        assert len(answers) == len(wanted[q]) and q not in dict(answers)
        assert answers == sorted(answers, key=lambda x: (-x[1], x[0]))
        for i, score in answers:
            assert score == pytest.approx(np.dot(np.array(vectors[q], float), np.array(vectors[i], float)), abs=1e-12)
        hits += len(dict(answers).keys() & {i for _, i in wanted[q]})
    assert hits >= 0.9 * sum(map(len, wanted.values()))


def test_many_copies_hide_no_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(9_000, 16))
    vectors[rng.permutation(9_000)[:3_000]] = vectors[0]
    vectors[20] = vectors[0] + 0.01
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "id long, v array<double>")
    asked = [0, 20] + [i for i in range(21, 9_000, 450)]
    found = _ranked(nearest(table.filter(F.col("id").isin(asked)), table, 20, "id", "v").collect(), "id", "score")
    copies = np.flatnonzero((vectors == vectors[0]).all(1))
    hits = 0
    for q in asked:
        scores = (vectors * vectors[q]).sum(1)
        wanted = [i for i in np.lexsort((np.arange(9_000), -scores)) if i != q][:20]
        answers = [i for i, _ in found[q]]
        met = [i for i in answers if i in copies]
        assert met == [i for i in copies if i != q][: len(met)]
        hits += len(set(answers) & set(wanted))
    assert hits >= 0.9 * 20 * len(asked)


def test_recall_over_several_full_blocks(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(14_000, 64))
    vectors[:1_400] = vectors[0] + 0.1 * rng.normal(size=(1_400, 64))
    vectors = rng.permutation(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, v array<double>")
    found = _ranked(nearest(table.filter("id % 70 = 0"), table, 20, "id", "v").collect(), "id")
    assert len(found) == 200
    hits = 0
    for q, answers in found.items():
        wanted = [i for i in np.argsort(-(vectors @ vectors[q])) if i != q][:20]
        hits += len({i for i, in answers} & set(wanted))
    assert hits >= 0.9 * 20 * len(found)


def test_vectors_that_take_no_part(spark):
    good = [(i, [float(i), 1.0]) for i in range(1, 6)]
    odd = [(10, None), (11, []), (12, [0.0, 0.0]), (13, [None, 1.0]), (14, [math.nan, 1.0]), (15, [math.inf, 1.0]), (16, [1.0])]
    table = spark.createDataFrame([(*r, 0) for r in good + odd], "id long, v array<float>, score int")
    found = _ranked(nearest(table, table, 3, "id", "v").collect(), "id", "score")
    assert found.keys() == {1, 2, 3, 4, 5}
    assert found[5] == [(4, 21.0), (3, 16.0), (2, 11.0)]
    assert nearest(table.limit(0), table.limit(0), 3, "id", "v").count() == 0


def test_repeated_rows_hide_no_code(spark):
    codes = spark.createDataFrame([(1, 7)] * 6 + [(2, 7), (3, 7)], "id long, code long")
    found = nearest_codes(codes.filter("id = 2"), codes, 3).orderBy("rank").collect()
    assert [(r["id"], r["distance"]) for r in found] == [(1, 0), (2, 0), (3, 0)]
