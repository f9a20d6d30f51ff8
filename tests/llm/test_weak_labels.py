import random

import numpy as np
from pyspark.sql import functions as F

from arrears.llm import weak_labels
from arrears.llm.common import fraction
from arrears.llm.weak_labels import REJECTED, classify, classify_documents, fit_label_model
from tests.conftest import data_path


def test_expectation_maximisation_recovers_the_heuristics_accuracies():
    rng = np.random.default_rng(3)
    poor = rng.random(40_000) < 0.2
    right, cast = np.array([0.95, 0.8, 0.7, 0.9]), np.array([0.5, 0.9, 1.0, 0.8])
    votes = np.where(rng.random((len(poor), 4)) < right, poor[:, None], ~poor[:, None]).astype(int)
    votes[rng.random(votes.shape) > cast] = -1
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts.astype(float))
    assert abs(model.share - 0.2) < 0.03
    accuracy = model.chances[:, 2, 1] / model.chances[:, 1:, 1].sum(1)
    assert np.abs(accuracy - right).max() < 0.05


def test_held_out_labels(spark):
    """No label was used for training."""
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(data_path("sf0.1/labels.parquet")).collect()}
    rows = {r["doc_id"]: r["keep"] for r in classify_documents(spark, data_path("sf0.1")).collect()}
    good = [rows[i] for i, q in labels.items() if q == 1]
    poor = [not rows[i] for i, q in labels.items() if q == 0]
    assert sum(good) / len(good) >= 0.98
    assert sum(poor) / len(poor) >= 0.9


def test_odd_tables(spark):
    rows = [(None, "a"), ("", "b"), (" ", None), ("x", "c"), ("x", "c"), ("The end of the day. " * 5000, "d"), ("y" * 200_000, "e")]
    docs = spark.createDataFrame(rows, "text string, poor string")
    found = classify(docs).collect()
    assert len(found) == len(rows)
    assert all(0 <= r["poor"] <= 1 and r["keep"] == (r["poor"] <= REJECTED) for r in found)
    assert all(r["keep"] for r in found if not (r["text"] or "").strip())
    assert classify(docs.limit(0)).columns == ["text", "poor", "keep"]


def test_copies_do_not_fill_the_training_sample(spark, monkeypatch):
    texts = spark.range(3_000).select(F.concat(F.lit("text number "), "id").alias("text"))
    drawn = texts.filter(fraction(F.col("text"), F.lit("sample")) < 0.01).limit(1)
    docs = texts.union(drawn.crossJoin(spark.range(1_500)).select("text"))
    sizes = []

    def counted(df, name, write=weak_labels.staged):
        sizes.append(df.count())
        return write(df, name)

    monkeypatch.setattr(weak_labels, "staged", counted)
    weak_labels.fit(docs, training_rows=300)
    assert 200 < sizes[0] < 400


def test_texts_in_other_scripts_stay(spark):
    """The texts are made up for the test: random sentences of common characters and words."""
    rng = random.Random(5)
    chinese = "的一是在不了有和人这中大为上个国我以要他时来用们生到作地于出就分对成会可主发年动同工也能下过子说产种面而方后多定行学法所民得经"
    russian = "дом город утром человек работа быстро новый время после дорога вечером книга читать старый".split()

    def sentence(kind):
        if kind == "chinese":
            return "".join(rng.choices(chinese, k=rng.randint(8, 20))) + "，" + "".join(rng.choices(chinese, k=9)) + "。"
        return " ".join(rng.choices(russian, k=rng.randint(6, 14))).capitalize() + "."

    kinds = {"chinese": "", "russian": " "}
    texts = [(k, between.join(sentence(k) for _ in range(12))) for k, between in kinds.items() for _ in range(60)]
    more = spark.createDataFrame(texts, "kind string, text string")
    docs = spark.read.parquet(data_path("sf0.01/documents.parquet")).select(F.lit("given").alias("kind"), "text")
    kept = {r["kind"]: r["kept"] for r in classify(docs.union(more)).groupBy("kind").agg(F.avg(F.col("keep").cast("int")).alias("kept")).collect()}
    assert kept["chinese"] == kept["russian"] == 1
    assert kept["given"] < 1
