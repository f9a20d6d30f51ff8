import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter
from itertools import groupby

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from arrears.llm.alignment import align_documents, align_tokenizers, byte_alphabet
from tests.conftest import data_path

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _spans(ids, tokens):
    """(id, start, end) of each token."""
    end, out = 0, []
    for i in ids:
        out.append((i, end, end + len(tokens(i))))
        end = out[-1][2]
    return out


def expected(texts):
    """The figures of each text by comparing all its tokens, as align_tokenizers returns them."""
    first, second, letters = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1]), byte_alphabet()
    first.encode_special_tokens = True

    def a_bytes(i):
        return bytes(letters[c] for c in first.id_to_token(i))

    def b_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    links, groups = [], []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = _spans(first.encode(" " + (text or ""), add_special_tokens=False).ids, a_bytes)
        b = _spans(second.encode(text or ""), b_bytes)
        if not text or any(b"".join(f(i) for i, _, _ in s) != whole for s, f in ((a, a_bytes), (b, b_bytes))):
            a = b = []
        near, at = [], 0
        for i, start, end in a:
            while at and b[at - 1][2] > start:
                at -= 1
            while at < len(b) and b[at][1] < end:
                near += [(i, b[at][0])] if b[at][2] > start else []
                at += 1
        links.append(near)
        cuts = sorted({x[2] for x in a} & {x[2] for x in b})
        sides = [[",".join(str(i) for i, _, _ in g) for _, g in groupby(s, lambda x: bisect_left(cuts, x[2]))] for s in (a, b)]
        groups.append((len(a), len(b), len(cuts), ";".join(map("|".join, zip(*sides)))))
    count = Counter(x for near in links for x in near)
    top = Counter()
    for (_, b), n in count.items():
        top[b] = max(top[b], n)
    return [
        (a, b, n, len(near), sum(count[x] == top[x[1]] for x in near), sum(count[x] for x in near), hashlib.sha256(g.encode()).hexdigest() if g else "")
        for near, (a, b, n, g) in zip(links, groups)
    ]


def test_links_of_odd_texts(spark):
    rng = random.Random(1)
    letters = [*" \n\taAbéß1²ll.,!ü日😀\x00\x85", "'s", " the", " under", "  ", "<s>", "<0x41>", "<|endoftext|>", "▁", " of", " house"]
    texts = ["".join(rng.choices(letters, k=rng.randrange(30))) for _ in range(400)] + [None, "", " ", "a" * 3000, "a b " * 3000]
    texts += texts[:40]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, run int").repartition(3)
    rows = sorted(map(tuple, align_tokenizers(docs, *FILES).collect()))
    assert [r[1:] for r in rows] == expected(texts)


def test_null_and_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b")], "doc_id long, text string")
    rows = align_tokenizers(docs, *FILES).collect()
    assert Counter(r["doc_id"] for r in rows) == {None: 1, 1: 2}
    assert {(r["n_links"], r["n_best"], r["count_sum"]) for r in rows} == {(2, 2, 6)}
    assert align_tokenizers(docs.limit(0), *FILES).count() == 0


@pytest.mark.parametrize("scale", ["odd"])
def test_links_of_all_documents(spark, scale):
    docs = spark.read.parquet(data_path(f"{scale}/documents.parquet")).orderBy("doc_id").collect()
    rows = sorted(map(tuple, align_documents(spark, data_path(scale)).collect()))
    assert [r[0] for r in rows] == [r["doc_id"] for r in docs]
    assert [r[1:] for r in rows] == expected([r["text"] for r in docs])
