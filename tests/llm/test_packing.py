import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arrears.llm.packing import Plan, pack, pack_documents, pack_texts, sequences, shortest_pack_first
from arrears.llm.token_files import encoded
from tests.conftest import data_path

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _padding(fills, capacity):
    return sum(0 if f & (f - 1) == 0 else capacity - f for f in fills)


def test_patterns_hold_every_length_once():
    rng = random.Random(1)
    for _ in range(50):
        histogram = Counter(rng.randint(1, 64) for _ in range(rng.randrange(300)))
        patterns = shortest_pack_first(histogram, 64)
        assert all(sum(lengths) <= 64 for _, lengths in patterns)
        assert sum((Counter({x: n * c for x, c in Counter(lengths).items()}) for n, lengths in patterns), Counter()) == histogram


def test_the_emptiest_pack_is_filled_first():
    assert sorted(shortest_pack_first({6: 1, 5: 1, 2: 1}, 8)) == [(1, (5, 2)), (1, (6,))]


@pytest.mark.parametrize("lengths", [[], [1], [7], [40] * 9, [64, 63, 62, 1], [3, 50] * 20])
def test_parts_leave_no_gap_and_little_padding(spark, lengths):
    rows = spark.createDataFrame([(i, n, {"a": n}) for i, n in enumerate(lengths)], "id long, length int, other map<string,int>")
    found = pack(rows, capacity=64, padding=0.05).select("id", "length", F.inline("parts").alias("start", "size", "seq", "at")).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r["id"]].append((r["start"], r["size"]))
        places[r["seq"]].append((r["at"], r["size"]))
    assert {i: n for i, n in enumerate(lengths)} == {i: sum(n for _, n in p) for i, p in pieces.items()}
    for spans in [*pieces.values(), *places.values()]:
        end = 0
        for start, size in sorted(spans):
            assert start == end
            end += size
    fills = [sum(n for _, n in p) for p in places.values()]
    assert max(fills, default=0) <= 64 and _padding(fills, 64) <= 0.05 * 64 * len(fills)


def test_capacity_must_be_a_power_of_two():
    with pytest.raises(ValueError):
        Plan({1: 1}, 100)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_all_documents_are_packed_whole(spark, scale):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    rows = spark.read.parquet(data_path(f"{scale}/documents.parquet")).collect()
    ids = {r["doc_id"]: [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1] for r in rows}
    found, fills, covered = pack_documents(spark, data_path(scale)).collect(), Counter(), Counter()
    for r in found:
        own = ids[r["doc_id"]]
        piece = own[r["start"] : r["start"] + r["length"]]
        assert len(piece) == r["length"] and len(own) == r["doc_tokens"]
        assert zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)) == r["ids_crc32"]
        fills[r["sequence_id"]] += r["length"]
        covered[r["doc_id"]] += r["length"]
    assert covered == {i: len(x) for i, x in ids.items()}
    assert max(fills.values()) <= 2048 and _padding(fills.values(), 2048) <= sum(fills.values()) / 100


def test_sequences_hold_the_tokens(spark):
    texts = [None, "", "a b c", "word " * 300, "word " * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("parts", F.lit(1))
    placed = pack_texts(docs, TOKENIZER, 1, capacity=64)
    tokens = docs.select("doc_id", encoded(F.col("text"), TOKENIZER, 1).alias("tokens"))
    rows = sequences(placed, tokens).collect()
    assert all(len(r["tokens"]) == sum(r["lengths"]) <= 64 for r in rows)
    assert Counter(t for r in rows for t in r["tokens"]) == Counter(t for r in tokens.collect() for t in r["tokens"])


def test_an_empty_table_has_no_pieces(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_texts(docs, TOKENIZER, 1).count() == 0
