import pytest
import xxhash

import corpus_pipeline
from arrears.llm.components import components
from arrears.llm.simhash import near_duplicate_documents, near_duplicates, simhash
from tests.conftest import data_path


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id reachable from each id over pairs within 2 bits."""
    low = {i: i for i in prints}
    values = {}
    for i, p in prints.items():
        values.setdefault(p, []).append(i)
    links = [(a, b) for a in values for b in values if (a ^ b).bit_count() <= 2]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[i] for i in values[a] + values[b])
            for i in values[a] + values[b]:
                if low[i] != least:
                    low[i], changed = least, True
    return low


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "Ä b c d", "a b c a b c a b c", "\x1cx y\x85z w", "w " * 70_000])
def test_fingerprints_match_the_definition(text):
    assert simhash(text, 3) % (1 << 64) == plain_simhash(text)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_all_documents_match_a_comparison_of_all_pairs(spark, scale):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(data_path(f"{scale}/documents.parquet")).collect()}
    prints = {i: plain_simhash(t) for i, t in texts.items()}
    groups = plain_groups(prints)
    rows = near_duplicate_documents(spark, data_path(scale)).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows} == {
        i: (f"{prints[i]:016x}", groups[i]) for i in texts
    }
    assert len(rows) == len(texts)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(5, None, 1), (3, "", 2), (3, "", 2), (9, "a b c d", 3)], "doc_id long, text string, fingerprint int")
    found = sorted((r["doc_id"], r["component_id"]) for r in near_duplicates(docs).collect())
    assert found == [(3, 3), (3, 3), (5, 3), (9, 9)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_a_star_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 3), (160, 101), (160, 101)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 161)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_of_each_group_is_kept_without_ids_or_with_repeated_ones(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(None, a), (None, a), (None, b), (5, b), (3, b), (3, b), (7, c), (7, c), (7, d), (8, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, a), (3, b), (7, c), (7, d), (8, None)], key=str)


def test_stages_leave_the_documents_own_columns_alone(spark):
    names = ["doc_id", "text", "source", "size", "source_size", "target", "repeats", "poor", "keep", "row"]
    rows = [(i, f"The report of the year is number {i} and it was read by all of us.", "web", *"abcdefg") for i in range(40)]
    docs = spark.createDataFrame(rows, names)
    for stage in (corpus_pipeline.drop_poor, corpus_pipeline.mix_sources):
        found = stage(spark, docs, "")
        assert found.columns == names
        assert {tuple(r) for r in found.collect()} == set(rows)
