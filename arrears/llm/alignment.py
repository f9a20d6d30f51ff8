"""Which tokens of two tokenizers stand for each other, counted over a whole corpus.

Two tokens are linked where their bytes overlap.  The links of a few megabytes of text
form a run: its pairs of ids in order, compressed, and which document has which of them.
The pairs are cut by the second tokenizer's id into radix partitions.  There a heap merges
all runs and counts each pair.  As all pairs of one id follow each other, their largest
count is known at once, and each run gets back what its own pairs amount to.

Only a run's distinct pairs travel, so a pair that every document has costs one entry a run.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from heapq import merge
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from arrears.llm.common import blocks_for, read_table, staged
from arrears.llm.pieces import TextEncoder, gathered, parts
from arrears.llm.token_files import text_encoder

COUNTS = ("n_a", "n_b", "n_groups", "n_links")

#: Bits of a pair's number that hold one id.
ID_BITS = 24


@dataclass
class Side:
    """One tokenizer: its encoder, and its tokens' bytes behind each other with the end of each."""

    encoder: TextEncoder
    raw: np.ndarray
    ends: np.ndarray


def _side(encoder: TextEncoder, tokens: list[bytes]) -> Side:
    return Side(encoder, np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(list(map(len, tokens))))


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if it is visible, else one from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def byte_level_side(tokenizer_file: str) -> Side:
    """A byte-level BPE tokenizer file."""
    known, letters = Tokenizer.from_file(tokenizer_file).get_vocab(with_added_tokens=False), byte_alphabet()
    tokens = [b""] * (max(known.values()) + 1)
    for token, i in known.items():
        tokens[i] = bytes(map(letters.__getitem__, token))
    return _side(text_encoder(tokenizer_file), tokens)


@lru_cache(maxsize=2)
def piece_side(model_file: str) -> Side:
    """A SentencePiece model that puts a space before each text and has no piece that reaches from a word into the next."""
    model = SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    if any("▁" in p.lstrip("▁") for p in pieces):
        raise ValueError("the model has pieces that reach over a space")
    tokens = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(words: list[str]) -> list[bytes]:
        # The model adds the space that most words start with.  The others get one too many.
        found = model.encode([w.removeprefix(" ") for w in words], num_threads=1)
        return [np.array(i if w[:1] in ("", " ") else i[1:], "<i4").tobytes() for w, i in zip(words, found, strict=True)]

    return _side(TextEncoder(encode, split_endings=False), tokens)


@dataclass
class Aligned:
    """Tokens of both sides over a number of texts, by the ends of their bytes.

    ``links`` holds the index of both tokens for each overlap.  All ``*_texts``
    tell how many tokens, links or groups lie up to each text's end.
    """

    a: np.ndarray
    b: np.ndarray
    links: tuple[np.ndarray, np.ndarray]
    a_groups: np.ndarray
    b_groups: np.ndarray
    a_texts: np.ndarray
    b_texts: np.ndarray
    group_texts: np.ndarray
    link_texts: np.ndarray


def _same_bytes(side: Side, ids: np.ndarray, ends: np.ndarray, raw: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """For each text, whether its tokens' bytes are the text's own."""
    joined, token_ends = gathered(side.raw, side.ends, ids)
    bounds = np.concatenate([[0], token_ends])[np.concatenate([[0], ends])]
    if np.array_equal(bounds[1:], text_ends) and np.array_equal(joined, raw):
        return np.ones(len(ends), bool)
    spans = zip(pairwise(bounds.tolist()), pairwise([0, *text_ends.tolist()]), strict=True)
    return np.array([np.array_equal(joined[i:j], raw[k:m]) for (i, j), (k, m) in spans], bool)


def align(texts: pa.Array, first: Side, second: Side) -> Aligned:
    """Align both sides' tokens of each text with a space before it.

    Texts that are null, empty, or that either side doesn't give back byte for byte, have no tokens.
    """
    filled = pc.fill_null(texts, "")
    spaced = pc.binary_join_element_wise("", filled, " ")
    text_ends = np.cumsum(pc.binary_length(spaced).to_numpy(zero_copy_only=False), dtype=np.int64)
    raw = np.frombuffer(b"".join(spaced.cast(pa.binary()).to_pylist()), np.uint8)
    usable = pc.not_equal(filled, "").to_numpy(zero_copy_only=False)
    sides = [(s, *s.encoder.ids(spaced)) for s in (first, second)]
    for side, ids, ends in sides:
        usable = usable & _same_bytes(side, ids, ends, raw, text_ends)
    rows = np.flatnonzero(usable)
    tokens, token_texts, places = [], [], []
    for side, ids, ends in sides:
        kept, bounds = gathered(ids, ends, rows)
        tokens.append(kept)
        places.append(np.cumsum(np.diff(side.ends, prepend=0)[kept]))
        token_texts.append(np.concatenate([[0], bounds])[np.cumsum(usable)])
    (a, b), (a_ends, b_ends) = tokens, places
    # Between two neighbouring ends of either side lies exactly one overlap.
    cuts = np.union1d(a_ends, b_ends)
    shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
    limits = np.concatenate([[0], np.cumsum(np.diff(text_ends, prepend=0)[rows])])[np.cumsum(usable)]
    return Aligned(
        a,
        b,
        (np.searchsorted(a_ends, cuts), np.searchsorted(b_ends, cuts)),
        np.searchsorted(shared, a_ends),
        np.searchsorted(shared, b_ends),
        *token_texts,
        np.searchsorted(shared, limits, side="right"),
        np.searchsorted(cuts, limits, side="right"),
    )


@lru_cache(maxsize=4)
def _numerals(number: int, inside: str, last: str) -> tuple[np.ndarray, np.ndarray]:
    """Each id in decimal digits, followed by one of two separators: a table of two rows for each id."""
    rows = [f"{i}{mark}".encode() for i in range(number) for mark in (inside, last)]
    return np.frombuffer(b"".join(rows), np.uint8), np.cumsum(list(map(len, rows)))


def groups_as_text(found: Aligned, sizes: tuple[int, int]) -> Iterator[memoryview]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``; ``sizes`` are those of the vocabularies."""
    (a_raw, a_ends), (b_raw, b_ends) = _numerals(sizes[0], ",", "|"), _numerals(sizes[1], ",", ";")
    a_last, b_last = (np.diff(g, append=-1) != 0 for g in (found.a_groups, found.b_groups))
    # In each group, the first side's ids come before the second's.
    a_places = np.arange(len(found.a)) + np.searchsorted(found.b_groups, found.a_groups)
    b_places = np.arange(len(found.b)) + np.searchsorted(found.a_groups, found.b_groups, side="right")
    rows = np.empty(len(found.a) + len(found.b), np.int64)
    rows[a_places] = 2 * found.a + a_last
    rows[b_places] = 2 * found.b + b_last + 2 * sizes[0]
    digits, ends = gathered(np.concatenate([a_raw, b_raw]), np.concatenate([a_ends, b_ends + len(a_raw)]), rows)
    bounds = np.concatenate([[0], ends])[found.a_texts + found.b_texts].tolist()
    raw = memoryview(digits)
    for i, j in pairwise([0, *bounds]):
        yield raw[i : max(i, j - 1)]


def _packed(numbers: np.ndarray) -> bytes:
    return zstandard.compress(np.diff(numbers, prepend=0).astype(np.int64).tobytes())


def _unpacked(raw: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(raw), np.int64))


def make_run(texts: pa.Array, first: Side, second: Side, radixes: int) -> dict:
    """One run: each text's own figures, the distinct pairs by radix, and how often each text has which pair."""
    found = align(texts, first, second)
    a, b = (ids.astype(np.int64)[links] for ids, links in zip((found.a, found.b), found.links, strict=True))
    links = (b * 40_503 % 65_521 % radixes) << 2 * ID_BITS | b << ID_BITS | a
    pairs, own, counts = np.unique(links, return_inverse=True, return_counts=True)
    text = np.repeat(np.arange(len(texts)), np.diff(found.link_texts, prepend=0))
    records, times = np.unique(text * len(pairs) + own, return_counts=True)
    radix = pairs >> 2 * ID_BITS
    cuts = [0, *(np.flatnonzero(np.diff(radix)) + 1).tolist(), len(pairs)] if len(pairs) else []
    groups = groups_as_text(found, (len(first.ends), len(second.ends)))
    ends = (found.a_texts, found.b_texts, found.group_texts, found.link_texts)
    return {name: np.diff(e, prepend=0) for name, e in zip(COUNTS, ends, strict=True)} | {
        "groups_sha256": [hashlib.sha256(g).hexdigest() if len(g) else "" for g in groups],
        "records": _packed(records),
        "times": _packed(times),
        "parts": [
            {"radix": int(radix[i]), "pairs": _packed(pairs[i:j]), "counts": _packed(counts[i:j])} for i, j in pairwise(cuts)
        ],
    }


def merge_runs(runs: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """For each run's (pairs, counts), the pairs' counts over all runs, negative where an id of the second side has no larger one."""

    def by_id(number: int) -> Iterator[tuple[int, int, int, int]]:
        ids = runs[number][0] >> ID_BITS
        cuts = [0, *(np.flatnonzero(np.diff(ids)) + 1).tolist(), len(ids)]
        return ((int(ids[i]), number, i, j) for i, j in pairwise(cuts))

    totals = [np.empty(len(pairs), np.int64) for pairs, _ in runs]
    for _, spans in groupby(merge(*map(by_id, range(len(runs)))), key=itemgetter(0)):
        spans = [s[1:] for s in spans]
        _, own = np.unique(np.concatenate([runs[r][0][i:j] for r, i, j in spans]), return_inverse=True)
        total = np.zeros(own.max() + 1, np.int64)
        np.add.at(total, own, np.concatenate([runs[r][1][i:j] for r, i, j in spans]))
        signed = np.where(total == total.max(), -total, total)[own]
        at = 0
        for r, i, j in spans:
            totals[r][i:j] = signed[at : at + j - i]
            at += j - i
    return totals


def align_tokenizers(
    docs: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How a byte-level BPE tokenizer (A) and a SentencePiece model (B) cut each document, and how usual its links are.

    Columns beside the id: n_a and n_b (tokens), n_groups (stretches between
    ends that both share), n_links (overlapping tokens), n_best (links whose
    pair is the most frequent of its B id, ties included), count_sum (corpus-wide
    counts of the pairs of all links) and groups_sha256 (of ``groups_as_text``).
    Texts that ``align`` leaves without tokens have zeros and an empty digest.
    Null and repeated ids are kept.  Only the two named columns are read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type, radixes = rows.schema["id"].dataType.simpleString(), blocks_for(rows.count())

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second, number = byte_level_side(byte_level_file), piece_side(piece_file), TaskContext.get().partitionId() << 32
        for batch in batches:
            at = 0
            for texts in parts(pc.fill_null(batch["text"], "")) if len(batch) else ():
                run = make_run(texts, first, second, radixes) | {"run": number, "ids": batch["id"][at : at + len(texts)]}
                yield pa.RecordBatch.from_pylist([{k: v.tolist() if hasattr(v, "tolist") else v for k, v in run.items()}], schema)
                number, at = number + 1, at + len(texts)

    counts = ", ".join(f"{c} array<bigint>" for c in COUNTS)
    ddl = f"run bigint, ids array<{id_type}>, {counts}, groups_sha256 array<string>, records binary, times binary"
    ddl += ", parts array<struct<radix:int,pairs:binary,counts:binary>>"
    schema = _arrow_schema(docs.sparkSession, ddl)
    made = staged(rows.mapInArrow(runs, ddl), "runs")

    def count(table: pa.Table) -> pa.Table:
        held = [tuple(map(_unpacked, r)) for r in zip(table["pairs"].to_pylist(), table["counts"].to_pylist(), strict=True)]
        totals = pa.array(map(_packed, merge_runs(held)), pa.binary())
        return pa.table({"run": table["run"], "radix": table["radix"], "totals": totals})

    counted = made.select("run", F.inline("parts")).groupBy("radix").applyInArrow(count, "run bigint, radix int, totals binary")

    def contribute(own: pa.Table, back: pa.Table) -> pa.Table:
        run = own.drop(["records", "times"]).to_pylist()[0]
        texts = len(run["ids"])
        totals = [np.zeros(0, np.int64), *map(_unpacked, back.sort_by("radix")["totals"].to_pylist())]
        totals = np.concatenate(totals)
        records, times = (_unpacked(own[c][0].as_py()) for c in ("records", "times"))
        text, pair = np.divmod(records, max(1, len(totals)))
        ends = np.searchsorted(text, np.arange(texts), side="right")
        sums = [np.concatenate([[0], np.cumsum(x)])[ends] for x in (times * (totals[pair] < 0), times * np.abs(totals[pair]))]
        best, total = (np.diff(s, prepend=0) for s in sums)
        columns = {"id": own["ids"].combine_chunks().flatten()} | {c: run[c] for c in COUNTS}
        return pa.table(columns | {"n_best": best, "count_sum": total, "groups_sha256": pa.array(run["groups_sha256"], pa.string())})

    out = f"id {id_type}, {', '.join(f'{c} bigint' for c in (*COUNTS, 'n_best', 'count_sum'))}, groups_sha256 string"
    joined = made.drop("parts").groupBy("run").cogroup(counted.groupBy("run")).applyInArrow(contribute, out)
    return joined.withColumnRenamed("id", id_col)


def _arrow_schema(spark: SparkSession, ddl: str) -> pa.Schema:
    return spark.createDataFrame([], ddl).toArrow().schema


def align_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' links between the 50,257 byte-level tokens and the 32,000 pieces."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(read_table(spark, folder, "documents"), *files)
