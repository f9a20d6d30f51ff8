import hashlib
import os
import random
import struct
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from arrears.llm import byte_pairs, token_files
from arrears.llm.byte_pairs import SPLIT, EncodedText, Prefixes, encode_documents, round_trip_digests, vocabulary
from arrears.llm.token_files import read_tokens, token_file_digests, with_starts, write_tokens
from arrears.llm.pieces import id_bytes
from tests.conftest import data_path

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LETTERS = [*" \n\taAbéß1²ll.,!ü日😀\x1c\x85  ", "'s", "the", "  ", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tiktoken_encoding():
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=vocabulary(RANKS).ranks, special_tokens={})


def _texts(seed, n):
    """Made-up texts full of white space, contractions and symbols."""
    rng = random.Random(seed)
    return ["".join(rng.choices(LETTERS, k=rng.randrange(20))) for _ in range(n)] + [None, "", "x" * 3000, "a b " * 30_000]


def test_both_encoders_match_their_libraries(tiktoken_encoding):
    texts, tokenizer = _texts(1, 5000), Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    found = [id_bytes(m.text_encoder(f).array(pa.array(texts))) for m, f in ((byte_pairs, RANKS), (token_files, TOKENIZER))]
    for text, a, b in zip(texts, *found, strict=True):
        ids = tiktoken_encoding.encode_ordinary(text or "")
        assert a == b == struct.pack(f"<{len(ids)}I", *ids), text
        if len(text or "") < 100:
            assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_appending_bytes_is_exact(tiktoken_encoding):
    piece = "Donaudampfschifffahrtsgesellschaft"
    prefixes = Prefixes(vocabulary(RANKS))
    for i, letter in enumerate(piece, 1):
        prefixes.append(letter.encode())
        assert prefixes.ids() == tiktoken_encoding.encode_ordinary(piece[:i])


def test_edits_encode_like_the_whole_text(tiktoken_encoding):
    rng = random.Random(2)
    for text in _texts(3, 500)[:500]:
        edited = EncodedText(vocabulary(RANKS), text)
        for _ in range(4):
            start = rng.randint(0, len(edited.text))
            edited.replace(start, min(len(edited.text), start + rng.randrange(4)), "".join(rng.choices(LETTERS, k=rng.randrange(3))))
            assert edited.ids() == tiktoken_encoding.encode_ordinary(edited.text)
        edited.append("'s end")
        assert edited.ids() == tiktoken_encoding.encode_ordinary(edited.text)


def test_an_edit_leaves_distant_pieces_alone():
    edited = EncodedText(vocabulary(RANKS), "one two three four five six")
    before = edited.pieces[:]
    edited.replace(14, 18, "4")
    assert [p for p in edited.pieces if any(p is q for q in before)] == [before[i] for i in (0, 1, 2, 4, 5)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_round_trip_of_all_documents(spark, scale, tiktoken_encoding):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(data_path(f"{scale}/documents.parquet")).collect()}
    rows = round_trip_digests(spark, data_path(scale)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = tiktoken_encoding.encode_ordinary(texts[r["doc_id"]])
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_token_files_of_all_documents(spark, scale, tiktoken_encoding):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(data_path(f"{scale}/documents.parquet")).collect()}
    rows = {r["doc_id"]: r for r in token_file_digests(spark, data_path(scale)).collect()}
    assert rows.keys() == texts.keys()
    start = 0
    for i in sorted(texts):
        ids = [*tiktoken_encoding.encode_ordinary(texts[i]), 0]
        assert (rows[i]["start"], rows[i]["n_tokens"]) == (start, len(ids))
        assert rows[i]["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)


def test_file_layout_and_selective_reads(spark, scratch):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 7).alias("text"), F.lit("en").alias("lang"))
    path = f"{scratch}/tokens"
    write_tokens(docs, path, TOKENIZER, metadata=("lang",))
    files = spark.read.parquet(path).inputFiles()
    column = pq.ParquetFile(files[0].removeprefix("file://")).metadata.row_group(0).column(3)
    assert column.path_in_schema.startswith("tokens") and column.has_offset_index and column.has_column_index
    assert any("DICTIONARY" in e for e in column.encodings)
    lengths = read_tokens(spark, path).filter("doc_id = 5").select("n_tokens")
    plan = lengths._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,5)" in plan and "tokens:array" not in plan
    assert [r[0] for r in lengths.collect()] == [3]


def test_odd_tables(spark, scratch):
    docs = spark.createDataFrame([(2, None, "a"), (1, "", "b"), (1, "", "b"), (3, "hi", "c")], "doc_id long, text string, tokens string")
    assert [r["tokens"] for r in encode_documents(docs, RANKS).orderBy("doc_id").collect()] == [[], [], [], [5303]]
    write_tokens(docs, f"{scratch}/t", TOKENIZER)
    rows = with_starts(read_tokens(spark, f"{scratch}/t").drop("tokens")).orderBy("start").collect()
    assert [(r["doc_id"], r["start"], r["n_tokens"]) for r in rows] == [(1, 0, 1), (1, 1, 1), (2, 2, 1), (3, 3, 2)]
    write_tokens(docs.limit(0), f"{scratch}/none", TOKENIZER)
    assert with_starts(read_tokens(spark, f"{scratch}/none").drop("tokens")).count() == 0
