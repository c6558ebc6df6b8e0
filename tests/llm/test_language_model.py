"""The byte model against a plain walk over the same counts."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from visitlens.llm import language_model as lm


def texts() -> list:
    rng = random.Random(9)
    return [" ".join(rng.choice(["Ab", "abc", "cab", "ba", "É"]) for _ in range(rng.randint(0, 40))) for _ in range(80)]


def counts(training: list) -> dict:
    """How often each byte follows each context of up to ORDER bytes."""
    after = defaultdict(Counter)
    for text in training:
        body = bytes([lm.END] * lm.ORDER) + text + bytes([lm.END])
        for i in range(lm.ORDER, len(body)):
            for k in range(lm.ORDER + 1):
                after[body[i - k : i]][body[i]] += 1
    return after


def plain_score(after: dict, text: bytes) -> float:
    body, total = bytes([lm.END] * lm.ORDER) + text + bytes([lm.END]), 0.0
    for i in range(lm.ORDER, len(body)):
        out = set()
        for k in range(lm.ORDER, -1, -1):
            seen = {b: n for b, n in after.get(body[i - k : i], {}).items() if b not in out}
            if not seen:
                continue
            size = sum(seen.values()) + len(seen)
            if body[i] in seen:
                total += math.log10(seen[body[i]] / size)
                break
            total += math.log10(len(seen) / size)
            out |= set(seen)
        else:
            total -= math.log10(256 - len(after[b""]))
    return total


def check_scores(spark, rows: list, training: list):
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").repartition(3)
    taught = spark.createDataFrame([(t,) for t in training], "text string").repartition(3)
    got = {r.doc_id: r.score for r in lm.score_texts(docs, taught, ["doc_id"]).collect()}
    after = counts([lm._normal(t)[0].tobytes() for t in training])
    assert [got[i] for i in range(len(rows))] == pytest.approx([plain_score(after, lm._normal(t)[0].tobytes()) for t in rows], rel=1e-5)


def test_scores_match_a_plain_walk(spark, monkeypatch):
    monkeypatch.setattr(lm, "TOGETHER", 700)
    rows = texts()
    check_scores(spark, [*rows, None, "zzz new bytes", "ab"], rows[:60])


def test_rare_contexts_predict_in_a_large_corpus(spark):
    """A context seen once among 300,000 bytes counts like any other."""
    check_scores(spark, ["quartz vexed the jumbo", "quartz vexes", "the same line"], ["the same line again " * 500] * 30 + ["quartz vexed the jumbo"])


def test_word_scores_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lm, "WORD_SHARE", 0.05)
    rows = [(i, t) for i, t in enumerate(texts())] + [(3, texts()[3]), (500, None), (None, "unseen words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    training = docs.where("doc_id < 60")
    got = sorted(lm.score_texts(docs, training, ["doc_id"]).toPandas().fillna(-1).itertuples(index=False))
    words = lambda t: [*("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "").split()), None]
    seen = Counter(w for i, t in rows if i is not None and i < 60 for w in words(t))
    n = sum(seen.values())
    assert len(got) == len(rows)
    for (i, text), row in zip(sorted(rows, key=lambda r: -1 if r[0] is None else r[0]), got, strict=True):
        own = words(text)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in seen for w in own), n), i
        assert row.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (n + len(seen) + 1)) for w in own))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    row = lm.score_texts(docs, docs.limit(0), ["doc_id"]).first()
    assert row.train_tokens == 0 and row.n_known == 0 and np.isfinite(row.score)
    assert lm.score_texts(docs.limit(0), docs, ["doc_id"]).count() == 0


def test_parts_grow_with_the_corpus_and_kept_columns_have_any_name(spark, monkeypatch):
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts())], "doc_id long, text string, body string, row_id long")
    few = {r.doc_id: r.score for r in lm.score_texts(docs, docs, ["doc_id"]).collect()}
    monkeypatch.setattr(lm, "PARTS", 2)
    monkeypatch.setattr(lm, "PART_BYTES", 500)
    assert lm.parts_for(docs) > 2
    got = lm.score_texts(docs, docs, ["doc_id", "body", "row_id"]).collect()
    assert {r.doc_id: r.score for r in got} == pytest.approx(few)
    assert {(r.body, r.row_id) for r in got} == {("x", 7)}
