"""Approximate nearest neighbours by a permutation index.

A vector is represented by the order in which its nearest pivots follow each other.
Each pivot has an inverted file with the place that it takes in the order of every
vector.  A query reads the files of its own nearest pivots, adds up how far their
places are apart (Spearman's footrule), and compares exactly only with the vectors
whose sums are smallest.  Equal vectors are held once, with their smallest ids, so that
copies take no places from other neighbours.

The index is cut into blocks of vectors with their own inverted files, and queries
into blocks as well.  A task works on one block of each, so memory stays bounded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.llm.common import read_table


@dataclass(frozen=True)
class Settings:
    """``pivots`` is the size of the sample that the index is fitted on.

    ``order`` is how many nearest pivots represent a vector, and ``compared``
    the share of each block's distinct vectors that is compared exactly, 20
    for each wanted neighbour at least.
    """

    pivots: int = 96
    order: int = 96
    compared: float = 0.4
    block: int = 5_000
    query_block: int = 5_000


def _lifted(vectors: np.ndarray, largest: float) -> np.ndarray:
    """One more component gives all vectors the length of the longest, so that the largest product is the nearest."""
    rest = np.sqrt(np.maximum(0, largest - (vectors**2).sum(1)))
    return np.column_stack([vectors, rest])


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, order: int) -> np.ndarray:
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :order]


def _distinct(vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct vector once, the ``k`` smallest ids of all in turn, and where each vector's ids start and how many it has."""
    held, own = np.unique(vectors, axis=0, return_inverse=True)
    pairs = np.unique(np.rec.fromarrays([own.ravel(), ids], names="own,id"))
    place = np.arange(len(pairs)) - np.searchsorted(pairs["own"], pairs["own"])
    pairs = pairs[place < k]
    counts = np.bincount(pairs["own"], minlength=len(held))
    return held, pairs["id"], np.cumsum(counts) - counts, counts


def search_block(
    queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, pivots: np.ndarray, largest: float, k: int, settings: Settings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows of a block for each query, and others that may tie with the last: query row, id, score."""
    vectors, ids, starts, counts = _distinct(vectors, ids, k)
    order = min(settings.order, len(pivots))
    lifted = _lifted(pivots, largest)
    files = np.full((len(pivots), len(vectors)), order, np.int16)
    nearest = _nearest_pivots(_lifted(vectors, largest), lifted, order)
    files[nearest, np.arange(len(vectors))[:, None]] = np.arange(order, dtype=np.int16)
    places = np.arange(order, dtype=np.int16)[:, None]
    wanted = min(len(vectors), max(20 * k, int(settings.compared * len(vectors))))
    rows, found, scores = [], [], []
    for i, own in enumerate(_nearest_pivots(np.column_stack([queries, np.zeros(len(queries))]), lifted, order)):
        footrule = np.abs(files[own] - places).sum(0, dtype=np.int32)
        near = np.argpartition(footrule, wanted - 1)[:wanted]
        # Unlike a matrix product, this rounds equal vectors equally in every block, so their ids decide.
        products = (vectors[near] * queries[i]).sum(1)
        best = products >= (np.partition(products, -k)[-k] if len(products) > k else -np.inf)
        rows.append(np.full(best.sum(), i))
        found.append(near[best])
        scores.append(products[best])
    found = np.concatenate(found)
    copies = counts[found]
    place = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    return (
        np.repeat(np.concatenate(rows), copies),
        ids[np.repeat(starts[found], copies) + place],
        np.repeat(np.concatenate(scores), copies),
    )


def _usable(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector, norm): vectors that aren't null or zero and have only finite components."""
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.withColumn("norm", norm).filter("norm > 0 AND norm < double('infinity')")


def _pivots(vectors: DataFrame, number: int) -> list[list[float]]:
    """Distinct vectors, drawn by their hashes."""
    hashed = vectors.select("vector", F.xxhash64("vector").alias("hash"))
    drawn = [r["hash"] for r in hashed.select("hash").distinct().orderBy("hash").limit(number).collect()]
    sample = hashed.filter(F.col("hash") <= max(drawn, default=0)).groupBy("hash").agg(F.min("vector").alias("vector"))
    return [r["vector"] for r in sample.orderBy("hash").collect()]


def nearest(
    queries: DataFrame, vectors: DataFrame, k: int, id_col: str, vector_col: str, settings: Settings | None = None
) -> DataFrame:
    """The ``k`` vectors found with the largest inner product for each query: query_id, rank, id, score.

    Equal scores are ranked by the smaller id.  A query's own row, known by its
    id, is no answer; a query with fewer candidates gets all that were found.
    Vectors that are null, zero, or hold null or non-finite components take no
    part, nor do those that aren't as long as most.  A row that repeats both an
    id and its vector counts once.  Other columns aren't read.  The index is
    fitted on ``settings.pivots`` distinct vectors and holds all.
    """
    settings = settings or Settings()
    all_vectors, asked = _usable(vectors, id_col, vector_col), _usable(queries, id_col, vector_col)
    width = all_vectors.agg(F.mode(F.size("vector"), True)).first()[0]
    if width is None:
        width = 0
    all_vectors, asked = (t.filter(F.size("vector") == width) for t in (all_vectors, asked))
    largest, rows = all_vectors.agg(F.max("norm"), F.count("*")).first()
    sample = _pivots(all_vectors, settings.pivots)
    pivots = np.array(sample).reshape(len(sample), width)
    blocks, query_blocks = 1 + rows // settings.block, 1 + asked.count() // settings.query_block

    def dealt(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in one block of its own kind, once for every block of the other kind."""
        copies = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        placed = table.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int").alias(own))
        return placed.select("*", copies.alias(other)).select("block", "query_block", "id", "vector")

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        found = search_block(
            np.stack(asked["vector"]), np.stack(held["vector"]), held["id"].to_numpy(), pivots, largest, k + 1, settings
        )
        return pd.DataFrame({"query_id": asked["id"].to_numpy()[found[0]], "id": found[1], "score": found[2]})

    pairs = (
        dealt(asked, "query_block", query_blocks, "block", blocks)
        .groupBy("block", "query_block")
        .cogroup(dealt(all_vectors, "block", blocks, "query_block", query_blocks).groupBy("block", "query_block"))
        .applyInPandas(search, "query_id long, id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = pairs.filter("query_id != id").withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every one whose id is divisible by 20."""
    table = read_table(spark, folder, "embeddings")
    found = nearest(table.filter("vec_id % 20 = 0"), table, 20, "vec_id", "embedding")
    return found.withColumnRenamed("id", "vec_id")
