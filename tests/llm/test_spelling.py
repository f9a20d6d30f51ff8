import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from arrears.llm.spelling import document_variants, neighbours, variants, word_counts
from tests.conftest import data_path


def brute_pairs(words):
    """All pairs one edit apart, by way of the words with one letter taken out or hidden."""
    by_form = defaultdict(set)
    for w in words:
        by_form[w].add((w, "whole"))
        for i in range(len(w)):
            by_form[w[:i] + w[i + 1 :]].add((w, "short"))
            by_form[w[:i] + "\0" + w[i + 1 :]].add((w, "hidden"))
    out = set()
    for group in by_form.values():
        for a, kind in group:
            out |= {(a, b) for b, other in group if a != b and {kind, other} in ({"whole", "short"}, {"hidden"})}
    return out


def test_neighbours_of_random_words(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(6, 9))) for _ in range(600)}
    words |= {"x" * n for n in (6, 7, 8, 300, 301, 302, 304)} | {"x" * 150 + "y" + "x" * 150, "pneumonoultramicroscopic", "pneumonoultramicoscopic"}
    rows = spark.createDataFrame([(w,) for w in [*words, None, "xxxxxx"]], "word string")
    found = [tuple(r) for r in neighbours(rows).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_pairs(words)


def test_forms_and_roots(spark):
    counts = {"spelling": 5000, "speling": 300, "spelin": 20, "spellings": 500, "spellinh": 501, "another": 3}
    rows = {r["word"]: tuple(r)[1:] for r in variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert rows == {
        "spelling": (None, "spelling", 5000, 3, None),
        "speling": ("spelling", "spelling", 300, 2, 5000),
        "spelin": ("speling", "spelling", 20, 1, 300),
        "spellings": ("spelling", "spelling", 500, 1, 5000),
        "spellinh": (None, "spellinh", 501, 1, None),
        "another": (None, "another", 3, 0, None),
    }


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (None, "", 1), (None, "Übermut übermut ÜBERMUT", 1)], "doc_id long, text string, n int")
    found = {r["word"]: r["n"] for r in word_counts(docs, misspelt=1 << 33).collect()}
    assert found == {"Übermut": 2, "übermut": 1}
    assert variants(word_counts(docs.limit(0))).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_all_documents(spark, scale):
    counts = Counter()
    for r in spark.read.parquet(data_path(f"{scale}/documents.parquet")).collect():
        for run in re.findall("[A-Za-zÀ-ÿ]+", r["text"] or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{r['doc_id']}:{run}".encode())
            counts[run if h % 31 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = defaultdict(set)
    for a, b in brute_pairs(counts):
        near[a].add(b)
    forms = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    forms = {w: f for w, f in forms.items() if counts[f] >= 10 * counts[w]}

    def root(word):
        while word in forms:
            word = forms[word]
        return word

    expected = {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}
    rows = [tuple(r) for r in document_variants(spark, data_path(scale)).collect()]
    assert len(rows) == len(expected) and set(rows) == expected
