"""Packing documents into training sequences by their histogram of lengths.

Shortest pack first: lengths are placed from the longest to the shortest, each into the
pack with the most room, and a pack is a pattern of lengths with a count, not a row.  So
the plan depends on the histogram alone, however many documents there are, and each
document finds its place by its rank among those of equal length.

Packs that would still waste room are cut up once more: their documents fall into
pieces whose lengths are powers of two.  Laid out by size, these fill sequences without a gap.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.llm.common import blocks_for, read_table, running_totals, staged, unused
from arrears.llm.token_files import text_encoder

CAPACITY = 2048

#: A sequence may be padded by this share of its capacity.
PADDING = 1 / 128

PIECES = "array<struct<start:bigint,length:int,crc:bigint,part_crcs:array<bigint>>>"
PARTS = "array<struct<start:int,length:int,sequence_id:bigint,offset:int>>"


def shortest_pack_first(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns of lengths that fit into ``capacity``, with how many packs follow each."""
    packs: list[tuple[int, tuple[int, ...], int]] = []  # most room first: (minus room, lengths, packs)
    full: list[tuple[int, tuple[int, ...]]] = []
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if packs and -packs[0][0] >= length:
                room, lengths, count = heappop(packs)
            else:
                room, lengths, count = -capacity, (), left
            used = min(left, count)
            if used < count:
                heappush(packs, (room, lengths, count - used))
            left -= used
            if room + length:
                heappush(packs, (room + length, (*lengths, length), used))
            else:
                full.append((used, (*lengths, length)))
    return full + [(count, lengths) for _, lengths, count in packs]


def _bits(number: int) -> list[int]:
    """The powers of two that a number is the sum of, largest first."""
    return [1 << k for k in reversed(range(number.bit_length())) if number >> k & 1]


class Plan:
    """Where the piece with a given length and rank among its equals goes.

    ``capacity`` must be a power of two.  A sequence is padded to it unless its own
    length is a power of two, and by no more than ``padding`` of it.
    """

    def __init__(self, histogram: dict[int, int], capacity: int = CAPACITY, padding: float = PADDING):
        if capacity & (capacity - 1):
            raise ValueError("capacity must be a power of two")
        self.capacity, rows = capacity, []
        ranks, self.sequences, parts = Counter(), 0, Counter()
        for count, lengths in shortest_pack_first(histogram, capacity):
            filled = sum(lengths)
            whole = capacity - filled <= padding * capacity or not filled & (filled - 1)
            offset = 0
            for length in lengths:
                first_parts = [0] * capacity.bit_length()
                if not whole:
                    for size in _bits(length):
                        first_parts[size.bit_length() - 1] = parts[size]
                        parts[size] += count
                rows.append((length, ranks[length], self.sequences if whole else -1, offset, first_parts))
                ranks[length] += count
                offset += length
            self.sequences += count if whole else 0
        rows.sort()
        self.longest_run = max(ranks.values(), default=0) + 1
        length, first, self.sequence, self.offset = (np.array([r[i] for r in rows], np.int64) for i in range(4))
        self.first, self.keys = first, length * self.longest_run + first
        self.first_parts = np.array([r[4] for r in rows], np.int64).reshape(len(rows), capacity.bit_length())
        # Parts lie behind each other, the largest first; what is left at the end is cut where its own bits are.
        total, self.begins = 0, {}
        for size in sorted(parts, reverse=True):
            self.begins[size] = total
            total += size * parts[size]
        last = total // capacity * capacity
        self.ends = last + np.cumsum([0, *_bits(total - last)])

    def place(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, ...]:
        """The parts of all pieces in turn: piece, start in it, length, sequence and offset there."""
        rows = np.searchsorted(self.keys, lengths * self.longest_run + ranks, side="right") - 1
        kept = np.flatnonzero(self.sequence[rows] >= 0)
        after = ranks - self.first[rows]
        found = [(kept, 0 * kept, lengths[kept], (self.sequence[rows] + after)[kept], self.offset[rows[kept]])]
        for size, begin in self.begins.items():
            k = size.bit_length() - 1
            cut = np.flatnonzero((self.sequence[rows] < 0) & (lengths >> k & 1 == 1))
            at = begin + size * (self.first_parts[rows[cut], k] + after[cut])
            tail = np.searchsorted(self.ends, at, side="right") - 1
            late = tail >= 0
            sequence = np.where(late, self.ends[0] // self.capacity + tail, at // self.capacity)
            offset = np.where(late, at - self.ends[tail], at % self.capacity)
            starts = lengths[cut] >> (k + 1) << (k + 1)
            found.append((cut, starts, np.full(len(cut), size), self.sequences + sequence, offset))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        order = np.argsort(columns[0], kind="stable")
        return tuple(c[order] for c in columns)


def _lists(rows: np.ndarray, number: int, columns: dict[str, np.ndarray]) -> pa.Array:
    """A list of structs for each row, from columns in the order of ``rows``."""
    offsets = np.searchsorted(rows, np.arange(number + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([*map(pa.array, columns.values())], [*columns]))


def pack(pieces: DataFrame, length_col: str = "length", capacity: int = CAPACITY, padding: float = PADDING) -> DataFrame:
    """Add ``parts`` to each piece: (start in the piece, length, sequence_id, offset), mostly a single one.

    Pieces are between 1 and ``capacity`` long.  Every unit of every piece lies
    in exactly one part, and the parts fill each sequence from 0 on.  Rows that
    repeat each get a place of their own.  ``pieces`` is read twice and must give
    the same rows each time.  A column named ``parts`` is replaced.
    """
    counts = pieces.groupBy(F.col(length_col).cast("int")).count().collect()  # one row for each length at most
    plan = Plan({r[0]: r[1] for r in counts}, capacity, padding)
    block, rank = unused(pieces, "_block"), unused(pieces, "_rank")
    keys = [c for c, kind in pieces.dtypes if "map<" not in kind]
    dealt = F.pmod(F.xxhash64(*keys), F.lit(blocks_for(sum(r[1] for r in counts))))
    ranked = running_totals(pieces.withColumn(block, dealt), length_col, block, keys, F.lit(1), rank)

    @F.arrow_udf(PARTS)
    def placed(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        rows, *columns = plan.place(*(x.to_numpy(zero_copy_only=False).astype(np.int64) for x in (lengths, ranks)))
        start, length, sequence, offset = columns
        names = {"start": start.astype(np.int32), "length": length.astype(np.int32)}
        return _lists(rows, len(lengths), names | {"sequence_id": sequence, "offset": offset.astype(np.int32)})

    return ranked.withColumn("parts", placed(length_col, rank)).drop(block, rank)


def token_pieces(text: Column, tokenizer_file: str, end_id: int, capacity: int = CAPACITY) -> Column:
    """A text's ids and ``end_id``, cut into pieces of at most ``capacity``: start, length and CRC-32 of the ids.

    ``part_crcs`` has the checksums of the parts into which packing may cut the piece.
    """

    @F.arrow_udf(PIECES)
    def cut(texts: pa.Array) -> pa.Array:
        tokens = text_encoder(tokenizer_file).array(texts, end_id)
        raw = memoryview(np.ascontiguousarray(tokens.values.to_numpy(), "<i4")).cast("B")
        ends = tokens.offsets.to_numpy().astype(np.int64)
        rows, starts, lengths, crcs, parts = [], [], [], [], []
        for row, (i, j) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
            for start in range(i, j, capacity):
                length = min(capacity, j - start)
                at = np.cumsum([start, *_bits(length)]).tolist()
                rows.append(row)
                starts.append(start - i)
                lengths.append(length)
                crcs.append(zlib.crc32(raw[4 * start : 4 * (start + length)]))
                parts.append([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at, at[1:])])
        columns = {"start": np.array(starts, np.int64), "length": np.array(lengths, np.int32), "crc": np.array(crcs, np.int64)}
        return _lists(np.array(rows, np.int64), len(texts), columns | {"part_crcs": pa.array(parts, pa.list_(pa.int64()))})

    return cut.asNondeterministic()(text)


def pack_texts(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    padding: float = PADDING,
) -> DataFrame:
    """Where each document's ids go: id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    There is one row for each piece; ``start`` counts the document's ids before
    it.  A null or empty text is ``end_id`` alone.  Null and repeated ids are kept.
    Only the two named columns are read.
    """
    pieces = docs.select(F.col(id_col).alias("id"), token_pieces(F.col(text_col), tokenizer_file, end_id, capacity).alias("pieces"))
    last = F.element_at("pieces", -1)
    sized = pieces.select("id", "pieces", (last["start"] + last["length"]).alias("doc_tokens"))
    placed = pack(staged(sized.select("id", "doc_tokens", F.inline("pieces")), "pieces"), "length", capacity, padding)
    parts = placed.select("id", "doc_tokens", F.col("start").alias("from"), "crc", "part_crcs", F.size("parts").alias("n"), F.posexplode("parts"))
    return parts.select(
        F.col("id").alias(id_col),
        (F.col("from") + F.col("col.start")).alias("start"),
        F.col("col.length").cast("long").alias("length"),
        F.when(F.col("n") == 1, F.col("crc")).otherwise(F.get("part_crcs", "pos")).alias("ids_crc32"),
        "doc_tokens",
        "col.sequence_id",
        F.col("col.offset").cast("long").alias("offset"),
    )


def sequences(placed: DataFrame, tokens: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The packed sequences themselves: sequence_id, ``tokens``, and ``lengths`` of the documents' pieces in them.

    ``tokens`` holds each document's ids with the end id in a column of that
    name; its documents' ids must be distinct and not null.
    """
    parts = placed.join(tokens.select(id_col, "tokens"), id_col).select(
        "sequence_id",
        F.struct("offset", "length", F.slice("tokens", F.col("start").cast("int") + 1, F.col("length").cast("int")).alias("ids")).alias("part"),
    )
    rows = parts.groupBy("sequence_id").agg(F.sort_array(F.collect_list("part")).alias("parts"))
    return rows.select("sequence_id", F.flatten("parts.ids").alias("tokens"), F.col("parts.length").alias("lengths"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: one row for each piece, with its place and checksum."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_texts(read_table(spark, folder, "documents"), tokenizer_file, end_id=1)
