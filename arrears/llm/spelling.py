"""Spelling variants: words that one inserted, deleted or replaced letter turns into each other.

The words form a trie that lies in a table of edges, each with a few letters.  A search
is a table of states (word, position, node, edits), which one join with the edges takes a
level further.  A state without an edit meets every edge of its node; one with an edit
needs the edge that has exactly the word's next letters, so it ends at a neighbour or dies.

Of two neighbours, either the first or the last half is the same.  So each word is in the
trie forwards and backwards, and a search starts where its own first half ends.  Edges grow
with their depth, so that words of any length are searched in a handful of levels.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.common import read_table, staged

LETTERS = r"A-Za-zÀ-ÿ"
UPPER_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")

#: Depth of the first nodes at which a search can start: a mark and three letters.
FIRST_DEPTH = 4

#: A form's count has fewer digits than this, so chains of forms, each 10 times as frequent, are shorter.
COUNT_DIGITS = 19


def word_counts(docs: DataFrame, misspelt: int = 31, shortest: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(word, n): how often each word of at least ``shortest`` letters occurs in all texts, A-Z lower-cased.

    To give a clean corpus some misspellings, a word loses one letter in the
    documents where ``misspelt`` divides the CRC-32 of ``<id>:<word>``.  Null
    texts have no words; a null id counts as an empty one.
    """
    words = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total: Counter[str] = Counter()
            for i, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                start = zlib.crc32(f"{'' if i is None else i}:".encode())
                lowered = (text or "").encode().translate(UPPER_TO_LOWER).decode()
                for word, n in Counter(words.findall(lowered)).items():
                    check = zlib.crc32(word.encode(), start)
                    if not check % misspelt:
                        at = check % len(word)
                        word = word[:at] + word[at + 1 :]
                    total[word] += n
            kept = [(w, n) for w, n in total.items() if len(w) >= shortest]
            yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in kept], pa.string()), "n": pa.array([n for _, n in kept], pa.int64())})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _depths(longest: int) -> list[int]:
    """Depths of the nodes on the way to a word's end.  An edge has a quarter of its depth in letters, one at least."""
    depths = [FIRST_DEPTH]
    while depths[-1] < longest:
        depths.append(depths[-1] + max(1, depths[-1] // 4))
    return depths


def _both_ways(word: Column) -> Column:
    """A word as it stands in the trie, forwards and backwards: a mark for the direction, the letters, and an end mark."""
    return F.array(F.concat(F.lit(">"), word, F.lit("$")), F.concat(F.lit("<"), F.reverse(word), F.lit("$")))


def neighbours(words: DataFrame) -> DataFrame:
    """(word, near): all pairs of ``word`` values that differ by exactly one inserted, deleted or replaced letter.

    Each pair is there in both directions.  Words need at least 6 letters, which
    can be any but ``$``; null ones have no neighbours, and repeated ones count once.
    """
    words = words.select("word").filter("word IS NOT NULL").distinct()
    held = staged(words.select(F.explode(_both_ways(F.col("word"))).alias("word")), "words")
    longest = held.agg(F.max(F.length("word"))).first()[0] or 0
    depths = F.lit(_depths(longest)).cast("array<int>")
    size = F.length("word")
    steps = F.filter(depths, lambda d: d < size)
    paths = held.select("word", F.posexplode(steps).alias("level", "depth"))
    next_depth = F.least(F.element_at(depths, F.col("level") + 2), size)
    edges = paths.select(
        "level",
        F.left("word", "depth").alias("node"),
        F.substring("word", F.col("depth") + 1, next_depth - F.col("depth")).alias("label"),
        F.left("word", next_depth).alias("child"),
    )
    edges = staged(edges.distinct(), "edges")
    # The half that must agree: searches in both directions together allow an edit at any letter.
    half = F.floor((size - 2) / 2) + F.when(F.left("word", F.lit(1)) == "<", (size - 2) % 2).otherwise(0) + 1
    start = F.greatest(F.size(F.filter(depths, lambda d: d <= half)) - 1, F.lit(0))
    states = held.select("word", start.alias("level")).withColumn("at", F.element_at(depths, F.col("level") + 1))
    states = states.select("word", "at", "level", F.left("word", "at").alias("node"), F.lit(0).alias("edits"))
    found = None
    while not states.isEmpty():
        states = staged(_next_level(states, edges, depths), "states")
        ended = F.col("node").endswith("$")
        met = states.filter(ended & (F.col("edits") == 1) & (F.col("at") == F.length("word"))).select("word", "node")
        found = met if found is None else found.union(met)
        states = states.filter(~ended)
    if found is None:
        return words.select("word", F.col("word").alias("near")).limit(0)
    backwards = F.left("word", F.lit(1)) == "<"
    pair = [F.expr(f"substring({c}, 2, length({c}) - 2)") for c in ("word", "node")]
    pairs = found.select(*[F.when(backwards, F.reverse(p)).otherwise(p).alias(n) for p, n in zip(pair, ("word", "near"), strict=True)])
    # A search only replaces and deletes: what it would insert, the other word's search deletes.
    return pairs.union(pairs.select("near", "word")).distinct()


def _next_level(states: DataFrame, edges: DataFrame, depths: Column) -> DataFrame:
    """All states one edge further."""
    size = F.length("label")
    ahead = F.substring(F.col("word"), F.col("at") + 1, size)
    longer = F.substring(F.col("word"), F.col("at") + 1, size + 1)
    moves = F.array(
        F.when(ahead == F.col("label"), F.struct(size.alias("by"), F.lit(0).alias("edits"))),
        # Of two words that differ in one letter, only the lesser one's search goes on.
        F.when(
            (ahead < F.col("label")) & (F.length(ahead) == size) & (F.levenshtein(ahead, "label", 1) == 1),
            F.struct(size.alias("by"), F.lit(1).alias("edits")),
        ),
        F.when(
            (F.length(longer) == size + 1) & (F.levenshtein(longer, "label", 1) == 1),
            F.struct((size + 1).alias("by"), F.lit(1).alias("edits")),
        ),
    )
    fresh = states.filter("edits = 0").drop("edits").join(edges, ["level", "node"])
    fresh = fresh.select("word", "at", "level", "child", F.explode(moves).alias("move")).filter("move IS NOT NULL")
    fresh = fresh.select("word", F.col("at") + F.col("move.by"), F.col("level") + 1, "child", "move.edits")
    width = F.element_at(depths, F.col("level") + 2) - F.element_at(depths, F.col("level") + 1)
    only = F.concat("node", F.substring(F.col("word"), F.col("at") + 1, width))
    edited = states.filter("edits = 1").withColumn("child", only).join(edges.select("level", "child", "label"), ["level", "child"])
    edited = edited.select("word", F.col("at") + size, F.col("level") + 1, "child", "edits")
    return fresh.union(edited).toDF("word", "at", "level", "node", "edits")


def variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Each word's usual spelling: word, form, root, n, n_near, form_n.

    ``words`` has distinct words and their counts (word, n).  A word's ``form``
    is its most frequent neighbour, of equal ones the first in code-point order,
    if that is at least ``times`` as frequent; else null.  ``root`` is the end of
    the chain of forms, the word itself if it has none.  ``n_near`` counts all neighbours.
    """
    if times < 10:
        raise ValueError("times must be at least 10, so that chains are short")
    words = staged(words.select("word", "n"), "counts")
    near = neighbours(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form")))
    usual = words.join(near.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")), "word", "left")
    chosen = -F.col("best.minus_n") >= F.col("n") * times
    usual = usual.select(
        "word",
        F.when(chosen, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, -F.col("best.minus_n")).alias("form_n"),
    )
    usual = staged(usual, "forms")
    roots = usual.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(COUNT_DIGITS.bit_length()):
        # Each step doubles how far a root lies up the chain.
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
        if roots.join(usual.filter("form IS NOT NULL").select(F.col("word").alias("root")), "root", "left_semi").isEmpty():
            break
    joined = usual.join(roots, "word", "left")
    return joined.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents that have 7 letters and occur twice at least."""
    return variants(word_counts(read_table(spark, folder, "documents")).filter("n >= 2"))
