"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a piece of text has one valid encoding, and that one is the
encoding of a shorter prefix plus a last token.  So the last token of each prefix
holds the encodings of all of them: the piece's own is read off backwards, more
bytes are appended without touching what is there, and time grows with the length
alone, also for very long pieces.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from arrears.llm.common import read_table
from arrears.llm.pieces import TextEncoder, id_bytes

#: Splits a text into the pieces that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Token pairs whose results a worker remembers.
REMEMBERED_PAIRS = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with one base64 token and its rank in a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Vocabulary:
    """The tokens of a byte-level BPE, whose ids are the ranks of the merges that make them."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks, self.split = ranks, regex.compile(split)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._halves: dict[int, tuple[int, int]] = {}
        self.borders: dict[int, bool] = {}

    @cached_property
    def finder(self) -> ahocorasick.Automaton:
        """Finds all tokens in a text of one character for each byte."""
        finder = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            finder.add_word(token.decode("latin-1"), (rank, len(token)))
        finder.make_automaton()
        return finder

    def halves(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes this one."""
        if token not in self._halves:
            whole, get = self.tokens[token], self.ranks.get
            pairs = ((get(whole[:i]), get(whole[i:])) for i in range(1, len(whole)))
            self._halves[token] = next(
                (a, b) for a, b in pairs if a is not None and b is not None and a < token > b and self._apart(a, b, token)
            )
        return self._halves[token]

    def _apart(self, left: int, right: int, until: float) -> bool:
        """Whether no merge of a rank below ``until`` crosses the border of two tokens.

        Undoes the merges on both sides, the last first.  Whatever two tokens
        touch at the border must not merge before the merge that was undone;
        of equal merges the left one comes first.
        """
        tokens, get = self.tokens, self.ranks.get
        while True:
            a, b = tokens[left], tokens[right]
            if get(a + b, until) < until:
                return False
            if len(a) == len(b) == 1:
                return True
            if len(b) == 1 or (len(a) > 1 and left > right):
                left, until = self.halves(left)[1], left
            else:
                right, until = self.halves(right)[0], right + 1

    def follows(self, left: int, right: int) -> bool:
        """Whether ``right`` can stand after ``left`` in a valid encoding."""
        pair = left << 32 | right
        if (known := self.borders.get(pair)) is None:
            if len(self.borders) >= REMEMBERED_PAIRS:
                self.borders.clear()
            known = self.borders[pair] = self._apart(left, right, float("inf"))
        return known

    def encode(self, text: str) -> list[int]:
        """The ids of a text, each split piece encoded separately."""
        out: list[int] = []
        for piece in self.split.findall(text):
            raw = piece.encode()
            token = self.ranks.get(raw)
            out += Prefixes(self, raw).ids() if token is None else [token]
        return out

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class Prefixes:
    """The last token of every prefix of one piece."""

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b""):
        self.vocabulary, self.piece, self.last = vocabulary, b"", [-1]
        self.append(piece)

    def append(self, more: bytes) -> None:
        """Extend the piece.  The entries of earlier prefixes stay as they are."""
        piece, last, vocabulary = self.piece + more, self.last, self.vocabulary
        follows, borders = vocabulary.follows, vocabulary.borders.get
        wanted = len(last)
        # At each end, the finder yields the longest token first.
        for end, (token, size) in vocabulary.finder.iter(piece.decode("latin-1"), max(0, wanted - vocabulary.longest)):
            if end + 1 != wanted:
                continue
            start = wanted - size
            if not start or ((known := borders(last[start] << 32 | token)) is None and follows(last[start], token)) or known:
                last.append(token)
                wanted += 1
        if wanted <= len(piece):
            raise ValueError(f"no token ends at byte {wanted}")
        self.piece = piece

    def ids(self) -> list[int]:
        """The encoding of the whole piece, read backwards."""
        out, end = [], len(self.piece)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class EncodedText:
    """A text with its ids, which edits encode anew only near the change."""

    def __init__(self, vocabulary: Vocabulary, text: str = ""):
        self.vocabulary, self.text = vocabulary, text
        self.pieces = [Prefixes(vocabulary, p.encode()) for p in vocabulary.split.findall(text)]

    def ids(self) -> list[int]:
        return [i for p in self.pieces for i in p.ids()]

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``end``.

        A split piece depends on its own characters and at most two after it.
        So pieces that end two characters before the change stay.  After it,
        splitting stops as soon as an old piece begins where a new one would.
        """
        old, lengths = self.pieces, [len(p.piece.decode()) for p in self.pieces]
        self.text = self.text[:start] + new + self.text[end:]
        keep = at = 0
        while keep < len(old) and at + lengths[keep] <= start - 2:
            at += lengths[keep]
            keep += 1
        shift, tail, begins = len(new) - (end - start), keep, at
        fresh: list[Prefixes] = []
        for found in self.vocabulary.split.finditer(self.text, at):
            while tail < len(old) and (begins < end or begins + shift < found.start()):
                begins += lengths[tail]
                tail += 1
            if tail < len(old) and begins + shift == found.start():
                break
            raw = found[0].encode()
            if not fresh and keep < len(old) and at + lengths[keep] <= start and raw.startswith(old[keep].piece):
                old[keep].append(raw[len(old[keep].piece) :])
                fresh.append(old[keep])
            else:
                fresh.append(Prefixes(self.vocabulary, raw))
        else:
            tail = len(old)
        self.pieces = old[:keep] + fresh + old[tail:]


@lru_cache(maxsize=2)
def vocabulary(ranks_file: str) -> Vocabulary:
    return Vocabulary(read_ranks(ranks_file))


@lru_cache(maxsize=2)
def text_encoder(ranks_file: str) -> TextEncoder:
    """This worker's encoder for a file of ranks."""
    encode = vocabulary(ranks_file).encode
    return TextEncoder(lambda texts: [np.array(encode(t), "<i4").tobytes() for t in texts])


def encoded(text: Column, ranks_file: str) -> Column:
    """The ids of a text column; an empty array for null or empty texts."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return text_encoder(ranks_file).array(texts)

    # Else Spark may run it again for every use of its result.
    return encode.asNondeterministic()(text)


def decoded(tokens: Column, ranks_file: str) -> Column:
    """The bytes that a column of ids stands for."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        known = vocabulary(ranks_file)
        return pa.array([known.decode(np.frombuffer(ids, "<i4").tolist()) for ids in id_bytes(rows)], pa.binary())

    return decode(tokens)


@F.arrow_udf(StringType())
def ids_sha256(tokens: pa.Array) -> pa.Array:
    """SHA-256 of each row's ids as little-endian 32-bit integers."""
    return pa.array([hashlib.sha256(ids).hexdigest() for ids in id_bytes(tokens)], pa.string())


def encode_documents(docs: DataFrame, ranks_file: str, text_col: str = "text") -> DataFrame:
    """Add the ids of each document's whole text as ``tokens``, replacing a column of that name."""
    return docs.withColumn("tokens", encoded(F.col(text_col), ranks_file))


def round_trip_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ids and the bytes they decode to, as digests."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), ranks_file)
    return rows.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        ids_sha256("tokens").alias("ids_sha256"),
        F.sha2(decoded(F.col("tokens"), ranks_file), 256).alias("decoded_sha256"),
    )
