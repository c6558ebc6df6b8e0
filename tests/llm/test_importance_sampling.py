"""Importance resampling against a plain loop over texts made up for the test."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from tests.compare import data_dir
from visitlens.llm import importance_sampling

WORD = re.compile(r"[0-9a-z\u0080-\U0010ffff]+")


def _grams(text, max_n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, max_n + 1) for i in range(len(words) - n + 1)]


def _plain(docs, target, max_n, buckets, min_words, percent, seed):
    """(n_features, weight, score, rank) per place in ``docs``."""
    def bucket(gram):
        return zlib.crc32(gram.encode()) % buckets

    raw = Counter(bucket(g) for _, t in docs for g in _grams(t, max_n)[1])
    aim = Counter(bucket(g) for t in target for g in _grams(t, max_n)[1])
    gain = [
        math.floor(1000 * math.log((aim[b] + 1) * (raw.total() + buckets) / ((raw[b] + 1) * (aim.total() + buckets)))) for b in range(buckets)
    ]
    rows, fit = [], []
    for at, (doc, text) in enumerate(docs):
        size, found = _grams(text, max_n)
        draw = int(hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(g)] for g in found)
        rows.append([doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), None])
        if size >= min_words:
            fit.append(at)
    fit.sort(key=lambda at: (-rows[at][3], rows[at][0]))
    for rank, at in enumerate(fit[: percent * len(fit) // 100], 1):
        rows[at][4] = rank
    return Counter(map(tuple, rows))


LINES = ["The cat sat on the mat.", "the cat, SAT", "", "one two three four", "É été 12a", "a b c d e f g"]
DOCS = [(i, "\n".join(LINES[(i * k) % 6] for k in range(1, 2 + i % 5))) for i in range(40)]
DOCS += [(100, None), (101, ""), (102, "\n\n--\n"), (7, DOCS[7][1]), (103, "one two\n" * 3000)]


@pytest.mark.parametrize("max_n", [1, 3])
def test_draw_equals_a_plain_loop(spark, max_n):
    target = ["one two three", None, "the mat\nfour"]
    docs = spark.createDataFrame([(*d, 1, "x") for d in DOCS], "doc_id long, text string, weight long, place string").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance_sampling.draw_like_target(docs, wanted, max_n=max_n, buckets=50, min_words=4, percent=40, seed="s")
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert Counter(map(tuple, got.collect())) == _plain(DOCS, target, max_n, 50, 4, 40, "s")


def test_few_remembered_grams_change_nothing(spark, monkeypatch):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    counts = importance_sampling.bucket_counts(docs, max_n=2, buckets=20).tolist()
    monkeypatch.setattr(importance_sampling, "CACHED", 2)
    assert importance_sampling.bucket_counts(docs, max_n=2, buckets=20).tolist() == counts
    table = importance_sampling.Buckets(range(20))
    assert [table[b"%d" % i] for i in range(9)] == [zlib.crc32(b"%d" % i) % 20 for i in range(9)] and len(table) <= 2


def test_registered_columns_and_empty_tables(spark):
    out = importance_sampling.benchmark_like_documents(spark, data_dir("odd"))
    assert {t for _, t in out.dtypes} == {"bigint"}
    drawn = sorted(r["rank"] for r in out.where("rank is not null").collect())
    fit = out.where("n_features >= 20").count()
    assert drawn == list(range(1, 10 * fit // 100 + 1))
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance_sampling.draw_like_target(none, none).collect() == []
