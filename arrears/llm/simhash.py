"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints that differ in at most d bits have a common variant within d/2
bits of both.  So every distinct fingerprint emits all its variants within half
the distance, the variants are shuffled, and fingerprints that meet at one are
linked.  Only few fingerprints can meet at a variant (65 for a distance of 2),
however many documents share them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.llm.common import read_table, staged
from arrears.llm.components import components

SEED = 42


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of a text, as a signed integer; 0 for a text without words.

    Words are split at ASCII white space, with A-Z lower-cased.  A bit is set if
    more than half the shingles' hashes have it; repeated shingles count
    again.  A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], SEED) for i, j in spans], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        counts += np.unpackbits(hashes[at : at + 65_536].view(np.uint8)).reshape(-1, 64).sum(0, np.int64)
    return int(np.packbits(counts * 2 > len(hashes)).view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """``simhash`` of a text column."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def near_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) that join all distinct ``fingerprint`` values within ``distance`` bits.

    Those that meet at a variant are linked to the smallest of them, not to
    each other: their components are the same as those of all close pairs.
    ``distance`` must be even, so that half of it is whole.
    """
    if distance < 0 or distance % 2:
        raise ValueError("distance must be an even number of bits")
    masks = [
        sum(1 << b for b in bits) for n in range(distance // 2 + 1) for bits in combinations(range(64), n)
    ]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    variants = prints.select("fingerprint", F.explode(F.lit(signed).cast("array<bigint>")).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant")
    )
    met = variants.select(
        F.col("fingerprint").alias("a"), F.min("fingerprint").over(Window.partitionBy("variant")).alias("b")
    )
    return met.filter((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Each document's ``fingerprint`` and ``component_id``, the smallest id it is linked to over any steps.

    Documents link if their fingerprints differ in at most ``distance`` bits.
    Null and empty texts have fingerprint 0.  Only the id and the text are
    read, so other columns can't clash.  Repeated rows stay repeated.  Null ids
    are no component's smallest, so a component of them alone has a null one.
    """
    marked = staged(
        docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    prints = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    roots = components(near_links(prints, distance)).withColumnRenamed("node", "fingerprint")
    rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with their 3-word SimHash fingerprint in hex and the component of those within 2 bits."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
