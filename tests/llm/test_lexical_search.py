"""Ranked search against a plain loop over texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tests.compare import data_dir
from visitlens.llm import lexical_search

TERM = re.compile(r"[0-9A-Za-z\u0080-\U0010ffff]+")


def _terms(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def _plain(docs, items, top):
    """Ranked rows by scoring every document for every item."""
    counts = [(doc, _terms(text)) for doc, text in docs]
    n_docs, n_terms = sum(c.total() > 0 for _, c in counts), sum(c.total() for _, c in counts)
    held = Counter(t for _, c in counts for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in held.items()}
    rows = []
    for item in sorted({i for i, _ in items if i is not None}):
        asked = sum((_terms(t) for i, t in set(items) if i == item), Counter())
        found = []
        for doc, count in counts:
            m = 75 + 25 * count.total() * n_docs // max(1, n_terms)
            score = sum(k * weight[t] * (10**9 * count[t] // (1000 * count[t] + 12 * m)) for t, k in asked.items() if t in count)
            if score > 0 and doc is not None:
                found.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:top], 1)]
    return rows


def _corpus(n):
    """Documents whose words follow a steep distribution, with copies, ties and odd rows."""
    draw = random.Random(3)
    words = [f"w{int(1.01 ** draw.uniform(0, 700))}" for _ in range(400)]
    docs = [(i, " ".join(draw.choices(words, k=draw.randint(1, 60)))) for i in range(n)]
    docs += [(n + i, "Same rare copy w1") for i in range(60)]
    return docs + [(9000, None), (9001, ""), (9002, "-- !"), (3, docs[3][1]), (None, "rare w1"), (9003, "rare " + "w2 " * 20000)]


@pytest.mark.parametrize("small", [False, True])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(lexical_search, "SLOT_POSTINGS", 400)
        monkeypatch.setattr(lexical_search, "BUNDLE_TERMS", 10)
    docs = _corpus(300)
    items = [(1, "W1 w2 w2 rare"), (2, docs[5][1]), (3, "unknown words"), (4, None), (5, "copy"), (5, "w3 w1"), (1, "W1 w2 w2 rare"), (None, "w1"), (6, "w1")]
    # Other columns may have any name.
    corpus = spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, row long, score string").repartition(6)
    asked = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, term string")
    got = lexical_search.search(corpus, asked, top=7)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == _plain(docs, items, 7)


def test_registered_columns_and_empty_tables(spark):
    out = lexical_search.documents_per_item(spark, data_dir("odd"))
    assert dict(out.dtypes) == {"item_id": "bigint", "rank": "int", "doc_id": "bigint", "score": "bigint"}
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b")], none.schema)
    for docs, items in [(none, none), (none, some), (some, none)]:
        assert lexical_search.search(docs, items).collect() == []
