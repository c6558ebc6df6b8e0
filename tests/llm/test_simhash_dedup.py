"""Fingerprints and groups against plain loops over all pairs."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from visitlens.llm import simhash_dedup as sh
from visitlens.operators.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks: dict, max_bits: int) -> dict:
    root = {k: k for k in marks}
    find = lambda x: x if root[x] == x else find(root[x])
    for a in marks:
        for b in marks:
            if a < b and (marks[a] ^ marks[b]).bit_count() <= max_bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: find(k) for k in marks}


def test_fingerprints_match_a_plain_loop():
    rng = random.Random(3)
    texts = [None, "", " \n", "One", "One two", "A É b c", "x\x0by\x0cz w"]
    texts += [" ".join(rng.choice(["Ab", "cd", "é", "Zz!", "\t"]) for _ in range(rng.randint(1, 60))) for _ in range(60)]
    assert [sh.fingerprint(t) & (1 << 64) - 1 for t in texts] == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("crowded", [500, 1])
@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_links_connect_what_all_pairs_connect(spark, max_bits, crowded):
    rng = random.Random(max_bits)
    marks = set()
    for _ in range(12):
        mark = rng.getrandbits(64)
        for _ in range(6):
            marks.add(mark)
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                mark ^= 1 << bit
    marks = dict(enumerate(sorted(marks)))
    signed = {m - (1 << 64) if m >> 63 else m: i for i, m in marks.items()}
    frame = spark.createDataFrame([(m,) for m in signed], "fingerprint long")
    links = sh.close_fingerprints(frame, max_bits, crowded).collect()
    assert all((signed[r.a] != signed[r.b]) and bin((r.a ^ r.b) & (1 << 64) - 1).count("1") <= max_bits for r in links)
    ids = spark.createDataFrame([(signed[r.a], signed[r.b]) for r in links], "a long, b long")
    got = {r.node: r.component for r in connected_components(ids, "a", "b").collect()}
    assert {i: got.get(i, i) for i in marks} == plain_groups(marks, max_bits)


def test_documents_with_odd_rows(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (5, "A B C D"), (3, None), (2, ""), (None, "e f g h i"), (9, "q r s t u v w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("own"))
    got = sorted((r.doc_id or 0, r.component_id) for r in sh.near_duplicate_groups(docs).collect())
    assert got == [(0, None), (1, 1), (1, 1), (2, 2), (3, 2), (5, 1), (9, 9)]


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d", 1), (1, "A b c d", 2), (1, "A b c d", 2), (None, "a b c d", 3), (None, "p q r s t", 4), (2, None, 5), (3, "", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component int")
    kept = sh.remove_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.component for r in kept.collect()) == [2, 4, 5]


def test_empty_table(spark):
    assert sh.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
