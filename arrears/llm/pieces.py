"""Encoding long texts word by word.

Byte-level BPE tokenizers split a text at fixed patterns before they encode it.  No
piece of theirs reaches over a single space or line end between two other characters,
nor from a letter into punctuation.  A single space belongs to what follows; a line end
is a piece of its own.  So texts are cut there, and a worker encodes a word only when it
doesn't remember its ids.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = r"[\t-\r\x1c-\x20\x{85}\p{Z}]"
_ROUGH = f"{_SPACE}$|{_SPACE}{_SPACE}|\\x00"
_CUT = re.compile(r"(?<=\S)(?= \S|\n\S)")

#: A letter and the punctuation after it.  An apostrophe can belong to the letters that follow.
_ENDING = r"""(\p{L})([.,;:!?&$#*|)"-])"""

#: Words that a worker remembers before it forgets those not met for longest.
REMEMBERED = 250_000

#: Bytes of the texts that are cut up at a time.
PART_BYTES = 2_000_000


def gathered(values: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given rows of a table of lists in turn, and where each of them ends; ``ends`` are those of the table's lists."""
    sizes = np.diff(ends, prepend=0)[rows]
    new_ends = np.cumsum(sizes)
    places = np.repeat(ends[rows] - new_ends, sizes) + np.arange(new_ends[-1] if len(rows) else 0)
    return values[places], new_ends


def parts(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of about ``PART_BYTES``, each of one text at least."""
    number = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // PART_BYTES
    for i, j in pairwise([0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(texts)]):
        yield texts[i:j]


class TextEncoder:
    """Encodes texts into ids.

    ``encode`` gets a list of words, each as it stands in its text with the white
    space before it, and returns the ids of each as little-endian 32-bit integers.
    ``split_endings`` tells that no token holds a letter and punctuation after it.
    """

    def __init__(
        self, encode: Callable[[list[str]], list[bytes]], split_endings: bool = True, remembered: int = REMEMBERED
    ):
        self.encode, self.split_endings, self.remembered = encode, split_endings, remembered
        self.words = pa.array([], pa.string())
        self.values, self.ends, self.met = np.zeros(0, "<i4"), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.part = 0

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where the ids of distinct words lie in the table, after adding those that it lacks."""
        self.part += 1
        if len(self.words) > self.remembered:
            kept = np.flatnonzero(self.met > np.median(self.met))
            self.words, self.met = self.words.take(pa.array(kept)), self.met[kept]
            self.values, self.ends = gathered(self.values, self.ends, kept)
        found = pc.index_in(words, value_set=self.words)
        new = words.filter(found.is_null())
        places = found.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        places[places < 0] = len(self.words) + np.arange(len(new))
        ids = self.encode(new.to_pylist())
        ends = np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids)) // 4) + len(self.values)
        self.words = pa.concat_arrays([self.words, new])
        self.values = np.concatenate([self.values, np.frombuffer(b"".join(ids), "<i4")])
        self.ends = np.concatenate([self.ends, ends])
        self.met = np.concatenate([self.met, np.zeros(len(new), np.int64)])
        self.met[places] = self.part
        return places

    def _of_words(self, words: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of texts given as their words, and where each text's end."""
        coded = words.flatten().dictionary_encode()
        places = self._places(coded.dictionary)
        ids, ends = gathered(self.values, self.ends, places[coded.indices.to_numpy()])
        bounds = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)
        return ids, np.concatenate([[0], ends])[bounds]

    def _plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        marked = pc.replace_substring(pc.replace_substring(texts, " ", "\0 "), "\n", "\0\n")
        if self.split_endings:
            marked = pc.replace_substring_regex(marked, _ENDING, "\\1\0\\2")
        return self._of_words(pc.split_pattern(marked, "\0"))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many texts in turn, and where each text's end.  A null or empty text has none."""
        found, ends, total = [np.zeros(0, "<i4")], [np.zeros(0, np.int64)], 0
        for part in parts(pc.fill_null(texts, "")) if len(texts) else ():
            rough = pc.match_substring_regex(part, _ROUGH).to_numpy(zero_copy_only=False)
            ids, bounds = self._plain(part.filter(pa.array(~rough)) if rough.any() else part)
            if rough.any():
                words = [_CUT.split(t) for t in part.filter(pa.array(rough)).to_pylist()]
                more, more_bounds = self._of_words(pa.array(words, pa.list_(pa.string())))
                order = np.argsort(np.concatenate([np.flatnonzero(~rough), np.flatnonzero(rough)]))
                ids, bounds = gathered(np.concatenate([ids, more]), np.concatenate([bounds, more_bounds + len(ids)]), order)
            found.append(ids)
            ends.append(bounds + total)
            total += len(ids)
        return np.concatenate(found), np.concatenate(ends)

    def array(self, texts: pa.Array, end_id: int | None = None) -> pa.Array:
        """The ids of many texts as an Arrow list array, each followed by ``end_id`` if there is one."""
        ids, ends = self.ids(texts)
        if end_id is not None:
            ids, ends = np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(ids))


def id_bytes(tokens: pa.Array) -> list[memoryview]:
    """Each row's ids in a list array, as little-endian 32-bit integers."""
    ids = memoryview(np.ascontiguousarray(tokens.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
    return [ids[4 * i : 4 * j] for i, j in pairwise(tokens.offsets.to_pylist())]
