"""Sharding by a weighted hash tree of regions, racks and shards.

Every row descends the tree.  At each level the children draw lots from a hash
of the row's key and their own path, scaled by their weights, and the best draw
wins.  A child's draw depends on nothing but the key, its path and its weight.
So when weights change, rows move only into or out of the subtrees whose
weights changed; everything below the other nodes stays where it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.common import blocks_for, fraction, read_table, running_totals, unused

#: Weights of shards by region and rack: {region: {rack: {shard: weight}}}.
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int, shards_per_rack: int = 2, racks_per_region: int = 2) -> Tree:
    """A tree of equally weighted shards 0, 1, 2 ..."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        tree.setdefault(f"region{rack // racks_per_region}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def grown(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, which opens a region of its own.

    Only the new region's draw is new at the top level, so every row that
    moves goes to the new shard.
    """
    return tree | {f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else float(node)


def _children(node: dict, path: str) -> Column:
    """The node's children with positive weight, as an array of (path, weight, children or shard)."""
    out = []
    for name, child in node.items():
        if _weight(child) > 0:
            own = f"{path}/{name}"
            below = _children(child, own) if isinstance(child, dict) else F.lit(int(name))
            out.append(F.struct(F.lit(own).alias("path"), F.lit(_weight(child)).alias("weight"), below.alias("below")))
    return F.array(*out)


def _winner(children: Column, key: Column) -> Column:
    """What lies below the child with the smallest draw: exponential lots, slower for smaller weights."""
    lots = F.transform(children, lambda c: F.struct(-F.log(fraction(c["path"], key)) / c["weight"], c["below"]))
    return F.array_min(lots)["below"]


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of each key.  Null is a key like any other."""
    if _weight(tree) <= 0:
        raise ValueError("no shard has a positive weight")
    return _winner(_winner(_winner(_children(tree, ""), key), key), key)


def shard_rows(df: DataFrame, key: str, tree: Tree) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` there, counted from 0 without gaps.

    Slots follow blocks of hashed keys, then the keys; a null key comes first.
    Rows with equal keys share a shard and take neighbouring slots.  All other
    columns are kept; columns already named ``shard`` or ``slot`` are replaced.
    An empty table gives an empty table.
    """
    block = unused(df, "_block")
    blocks = blocks_for(df.count())
    placed = df.drop("slot").withColumns(
        {"shard": shard_of(F.col(key), tree), block: F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(blocks))}
    )
    return running_totals(placed, "shard", block, [key], F.lit(1).cast("long"), "slot").drop(block)


def shard_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """All documents in ``shards`` shards, with the shard each would have after one more is added.

    Columns: doc_id, size (UTF-8 bytes of the text and 1), text_crc32, law
    ('key': the id and the number of shards decide), shard, slot, grown_shard.
    """
    tree = even_tree(shards)
    placed = shard_rows(read_table(spark, folder, "documents").select("doc_id", "text"), "doc_id", tree)
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("doc_id"), grown(tree, shards)).alias("grown_shard"),
    )
