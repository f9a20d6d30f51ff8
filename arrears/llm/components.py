"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.llm.common import staged


def _lowest(links: DataFrame) -> DataFrame:
    """Each node of the first column with its smallest neighbour, or itself if that is smaller."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node below the smallest node around it."""
    both = links.union(links.select("b", "a"))
    return both.filter("b > a").join(_lowest(both), "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours below the smallest of them."""
    below = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = _lowest(below)
    moved = below.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node of its component, as (node, root).

    ``links`` has two columns of integers; repeated links, loops and null ends
    do no harm.  Large and small star steps alternate until nothing moves,
    which takes a number of rounds logarithmic in the longest chain.  No step
    gathers a node's neighbours: minima are combined before the shuffle, and
    each round's links are staged in the shared folder.
    """
    a, b = links.columns
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a != b").distinct()
    links, before = staged(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = staged(_small_star(_large_star(links)).filter("a != b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct()
    )
