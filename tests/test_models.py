"""Splits, metrics, sketches and trainers (inputs are made up for the tests)."""

import itertools
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from arrears.models.split import holdout_set
from arrears.operators.sketches import heavy_hitters
from arrears.plans.training import FIXED_ROUNDS, regularized_gbt_stump
from tests.conftest import data_path


def brute_auc(pairs):
    pos = [s for y, s in pairs if y == 1]
    neg = [s for y, s in pairs if y == 0]
    if not pos or not neg:
        return None
    tot = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return tot / (len(pos) * len(neg))


def test_holdout_ignores_partitioning(spark):
    df = spark.range(5000).select(F.col("id").alias("userid"))
    a = sorted(map(tuple, df.select("userid", holdout_set().alias("s")).collect()))
    b = sorted(map(tuple, df.repartition(7).orderBy(F.rand(1)).select("userid", holdout_set().alias("s")).collect()))
    assert a == b
    share = sum(1 for _, s in a if s == "validation") / len(a)
    assert 0.04 <= share <= 0.06


def test_heavy_hitters_bounds(spark):
    rows = [(1,)] * 3000 + [(2,)] * 500 + [(i,) for i in range(10, 6010)]
    df = spark.createDataFrame(rows, "userid bigint").repartition(4)
    got = {r.userid: r.est for r in heavy_hitters(df, "userid", k=50).collect()}
    n = len(rows)
    assert 1 in got and 2 in got
    assert 3000 - n / 51 <= got[1] <= 3000
    assert 500 - n / 51 <= got[2] <= 500


def test_fixed_rounds_reach_the_first_split(spark):
    (first,) = regularized_gbt_stump(spark, data_path("sf0.1")).collect()
    assert 1 < first["round"] <= FIXED_ROUNDS.rounds
