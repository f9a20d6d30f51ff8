"""Saved models, explanations and honest quality figures (small inputs are made up for the tests)."""

import os
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from arrears.plans import features as P
from arrears.plans import training
from arrears.sources.tables import load_tables

from .conftest import data_path


@pytest.fixture(scope="module")
def tables(spark):
    return load_tables(spark, data_path("sf0.01"), P.LABELLED_SOURCES)


@pytest.fixture(scope="module")
def made_up(spark):
    rng, rows = random.Random(4), []
    for i in range(900):
        x, z = rng.random(), None if i % 7 == 0 else rng.random()
        rows.append((i, [x, z, rng.random()], int(rng.random() < (0.7 if x > 0.5 and (z or 0) > 0.3 else 0.1)), 1.0, "train", i % 3))
    return spark.createDataFrame(rows, "userid bigint, features array<double>, label int, weight double, set string, fold int")


def _splits(model):
    return [sorted((n, s.feature, s.bin, s.missing_left) for n, s in t.splits.items()) for t in model.trees]


def test_any_csv_reader_returns_every_score(spark, scratch):
    scores = spark.range(100, numPartitions=5).select(F.col("id").alias("userid"), (F.col("id") / 300).alias("probability"))
    found = training.write_and_read_scores(spark, scores, f"{scratch}/scores")
    plain = spark.read.csv(f"{scratch}/scores", header=True, inferSchema=True)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, plain.collect())) == sorted(map(tuple, scores.collect()))
