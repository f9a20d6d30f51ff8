"""Mixing sources to target weights, with a cap on how often a source may repeat.

The wanted total is shared out like water poured over the sources: each gets its
weight's share, none more than ``max_epochs`` times its own size, and what a full
source can't take goes to the others in proportion to their weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.llm.common import blocks_for, fraction, read_table, running_totals, staged, unused, word_count

SEED = 17


def cyclic_weights(sources: DataFrame, column: str = "source", weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """(source, weight): the distinct sources by code point, null last, with the weights in turn.

    The table has one row for each source, not for each document.
    """
    names = sources.select(F.col(column).alias("source")).distinct()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return names.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1).cast("double"))


def water_filled(sources: DataFrame, max_epochs: float = 3.0, total: float | None = None) -> DataFrame:
    """Add each source's ``target`` to a table of (source, weight, source_size).

    ``total`` defaults to the sum of all sizes.  A source is full once the
    water level, target over weight, reaches its cap over weight.  In order of
    that ratio the full sources come first, so running sums give the level at
    which the rest is shared.  Sources without a positive weight get 0.
    """
    everything = Window.partitionBy()
    ratio, cap = F.col("cap") / F.col("weight"), F.col("source_size") * F.lit(float(max_epochs))
    in_order = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(everything) if total is None else F.lit(float(total))
    pourable = (
        sources.withColumn("wanted", wanted.cast("double"))
        .filter("weight > 0")
        .withColumn("cap", cap)
        .withColumn("ratio", ratio)
        .withColumn("level", (F.col("wanted") - before) / left)
    )
    level = F.min(F.when(F.col("level") < F.col("ratio"), F.struct("ratio", "level"))).over(everything)["level"]
    filled = pourable.select("source", F.least("cap", F.coalesce(F.col("weight") * level, "cap")).alias("target"))
    joined = sources.alias("s").join(filled.alias("f"), F.expr("s.source <=> f.source"), "left")
    return joined.select("s.*", F.coalesce("f.target", F.lit(0.0)).alias("target"))


def mix(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    max_epochs: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Add how often the mix takes each document: ``repeats``, with ``size``, ``source_size`` and ``target``.

    A source that needs 2.4 times its size takes every document twice and 40%
    of its words a third time.  The documents taken once more are the first in
    a seeded random order, up to the one at which the target is met; so a
    source misses its target by half a document at most, and reruns agree.

    ``weights`` holds (source, weight); sources that it lacks are not taken.
    Null is a source like any other.  Columns of ``docs`` named like the added
    ones are replaced.  Repeated rows each count.
    """
    weights = weights.select("source", "weight").dropDuplicates(["source"])
    docs = docs.withColumn("size", size).drop("source_size", "target", "repeats")
    lot, block, number, name = (unused(docs, n) for n in ("_lot", "_block", "_number", "_source"))
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.sum("size").alias("source_size"))
    weighed = sizes.alias("z").join(weights.alias("w"), F.expr("z.source <=> w.source"), "left")
    weighed = weighed.select("z.*", F.coalesce("w.weight", F.lit(0.0)).alias("weight"))
    numbered = water_filled(weighed, max_epochs).select(
        F.col("source").alias(name),
        "source_size",
        "target",
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias(number),
    )
    numbered = staged(numbered, "sources")
    blocks = blocks_for(docs.count())
    drawn = (
        docs.join(numbered, docs[source_col].eqNullSafe(numbered[name]))
        .drop(name)
        .withColumn(lot, fraction(F.lit(seed), F.col(id_col)))
        .withColumn(block, F.floor(F.col(lot) * blocks))
    )
    before = unused(drawn, "_before")
    placed = running_totals(drawn, number, block, [lot, id_col, "size"], F.col("size"), before)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    once_more = F.col(before) + F.col("size") / 2 <= (rate - F.floor(rate)) * F.col("source_size")
    part = (rate > F.floor(rate)) & once_more
    return placed.withColumn("repeats", (F.floor(rate) + part.cast("int")).cast("int")).drop(lot, block, number, before)


def repeated(mixed: DataFrame) -> DataFrame:
    """Each row as many times as its ``repeats`` say."""
    copy = unused(mixed, "_copy")
    times = F.array_repeat(F.lit(0), F.col("repeats"))
    return mixed.withColumn(copy, F.explode(times)).drop(copy)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents at weights 1, 2, 3 in turn, no source above three times its words.

    Columns: doc_id, size (words), source_size, target (both of its source),
    taken (words that the mix takes, repeats counted).
    """
    docs = read_table(spark, folder, "documents")
    sizes = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    mixed = mix(sizes, F.col("size"), cyclic_weights(sizes))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")
    )
