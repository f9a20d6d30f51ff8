"""Token ids in Parquet: list columns, dictionary-encoded, in small row groups with page indexes.

Rows are in ascending order of their document's id, over and within the files.
So a reader that filters on the id skips row groups and pages, and one that asks
only for the lengths reads no ids.
"""

from __future__ import annotations

import os
import zlib
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from arrears.llm.common import read_table
from arrears.llm.pieces import TextEncoder, id_bytes
from arrears.session import run_path

#: Layout of the files: bytes in a row group, and rows in a page at most.
ROW_GROUP_BYTES, PAGE_ROWS = 32 << 20, 2_000


class _Words:
    """Encodes many words with one call, and cuts the ids apart by the lengths of their tokens."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        tokens = self.tokenizer.get_vocab(with_added_tokens=False)
        self.lengths = np.zeros(max(tokens.values(), default=0) + 1, np.int64)
        self.lengths[list(tokens.values())] = list(map(len, tokens))  # one character stands for one byte

    def _separate(self, words: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(x.ids, "<i4").tobytes() for x in found]

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word.  Those between white space and no white space can stand side by side."""
        apart = [w for w in words if w[:1] not in (" ", "\n") or w[-1].isspace()]
        found = dict(zip(apart, self._separate(apart), strict=True))
        joined = [w for w in words if w not in found]
        if joined:
            ids = np.frombuffer(self._separate(["".join(joined)])[0], "<i4")
            ends = np.cumsum([len(w.encode()) for w in joined])
            places = (4 * (np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1)).tolist()
            raw = ids.tobytes()
            found.update(zip(joined, (raw[i:j] for i, j in pairwise([0, *places])), strict=True))
        return [found[w] for w in words]


@lru_cache(maxsize=2)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """This worker's encoder for a byte-level BPE tokenizer file."""
    return TextEncoder(_Words(tokenizer_file).encode)


def encoded(text: Column, tokenizer_file: str, end_id: int | None = None) -> Column:
    """A text column's ids by a byte-level BPE tokenizer file, each text followed by ``end_id``."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return text_encoder(tokenizer_file).array(texts, end_id)

    # Else Spark may run it again for every use of its result.
    return encode.asNondeterministic()(text)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 0,
    metadata: tuple[str, ...] = (),
) -> None:
    """Write each document's ``tokens`` and ``n_tokens``, with the ``metadata`` columns, to a new folder.

    A null text counts as empty and holds the end id alone.  Repeated ids stay
    repeated; null ids come first.  Only the named columns are read.
    """
    ordered = (
        docs.select(id_col, F.col(text_col).alias("tokens"), *metadata).repartitionByRange(id_col).sortWithinPartitions(id_col)
    )
    rows = ordered.withColumn("tokens", encoded(F.col("tokens"), tokenizer_file, end_id))
    rows = rows.select(id_col, F.size("tokens").cast("long").alias("n_tokens"), *metadata, "tokens")
    (
        rows.write.option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.row.count.limit", PAGE_ROWS)
        .option("parquet.enable.dictionary", "true")
        .option("compression", "zstd")
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The files' rows, with the ``file`` that holds each.  Select what you need: the rest is not read."""
    return spark.read.parquet(path).select("*", F.col("_metadata.file_path").alias("file"))


def with_starts(rows: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Add ``start``, the number of ids in all rows before, to rows with ``file`` and ``n_tokens``.

    Sums run within each file, and a table with one row for each file carries
    them on.  Call it on all rows, but without their ids, so that they aren't
    shuffled.
    """
    before = Window.partitionBy("file").orderBy(id_col).rowsBetween(Window.unboundedPreceding, -1)
    files_before = Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").agg(F.min(id_col).alias("first"), F.sum("n_tokens").alias("total"))
    offsets = files.select("file", F.coalesce(F.sum("total").over(files_before), F.lit(0)).alias("offset"))
    inside = rows.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return inside.join(offsets, "file").withColumn("start", F.col("start") + F.col("offset")).drop("file", "offset")


@F.arrow_udf(LongType())
def ids_crc32(tokens: pa.Array) -> pa.Array:
    """CRC-32 of each row's ids as little-endian 32-bit integers."""
    return pa.array([zlib.crc32(x) for x in id_bytes(tokens)], pa.int64())


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in the token files written from all texts, and the checksum of its ids there."""
    path = run_path(spark, "tokens")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_tokens(read_table(spark, folder, "documents"), path, tokenizer_file)
    rows = read_tokens(spark, path).select("doc_id", "file", "n_tokens", ids_crc32("tokens").alias("ids_crc32"))
    return with_starts(rows).select("doc_id", "start", "n_tokens", "ids_crc32")
