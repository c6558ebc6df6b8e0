"""Text counts by brute force; both quality operators on held-out made-up texts."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from visitlens.llm import ngram_quality, quality_classifier, text_stats


def plain_counts(text: str | None) -> tuple:
    body = (text or "").encode()
    words = body.split()
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    again = [False] * len(words)
    for i in range(len(words) - 4):
        if windows[tuple(words[i : i + 5])] > 1:
            again[i : i + 5] = [True] * 5
    lines = [x for x in body.split(b"\n") if x.split()]
    return len(words), sum(len(w.decode()) for w in words), sum(c in b"#*$%&|<>" for c in body), len(lines) - len(set(lines)), sum(again)


def texts(n: int) -> list:
    """Prose, and three kinds of junk, labelled 1 and 0."""
    rng = random.Random(n)
    prose = lambda: " ".join(rng.choice(["the", "and", "éa", "thing", "ready", "open", "or"]) + rng.choice(["", "", "er", "ly", "."]) for _ in range(rng.randint(12, 80)))
    kinds = [lambda: prose(), lambda: prose().upper() + "!!", lambda: prose().replace(" ", "### "), lambda: (prose() + "\n") * 4]
    return [(i, kinds[k](), int(k == 0)) for i in range(n) for k in [rng.choice([0, 0, 0, 1, 2, 3])]]


def test_counts_match_plain_loops():
    cases = [None, "", " \n ", "a", "a b c d e a b c d e", "x x x x x x x", "<é>|\n|\n<é>|", "l\n\nl\n l\r\nl"] + [t for _, t, _ in texts(60)]
    for text in cases:
        assert text_stats.describe(text)[:5] == plain_counts(text), text


def test_junk_is_told_from_prose(spark):
    rows = texts(1500) + [(5000, None, None), (5001, "", 0), (5002, "word " * 30_000, 0), (None, "no id here", None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i is not None], "doc_id long, quality int")
    model = quality_classifier.fit_quality(quality_classifier.labelled_statistics(docs, labels))
    scored = quality_classifier.score_quality(docs, model, ["doc_id"]).withColumn("held_out", quality_classifier.held_out("doc_id"))
    got = scored.join(labels, "doc_id").where("held_out and quality is not null").toPandas()
    assert len(got) > 200 and ((got.score >= 0.3) == (got.quality == 1)).mean() > 0.98
    assert scored.count() == len(rows) and scored.where("score between 0 and 1").count() == len(rows)
    kept = quality_classifier.remove_low_quality(docs, labels)
    assert kept.columns == docs.columns and kept.where("score != 'x'").count() == 0

    verdict = ngram_quality.judge_quality(docs, labels.where("quality = 1"), ["doc_id"]).join(labels, "doc_id").where("quality is not null").toPandas()
    assert (verdict.kept == (verdict.quality == 1)).mean() > 0.95


def test_ngram_score_equals_a_plain_count(spark):
    rows = [(i, t) for i, t, _ in texts(60)] + [(900, None), (901, ""), (902, "é"), (903, "same same"), (903, "same same")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    trusted = {i for i, _ in rows if i % 3 == 0}

    def buckets(text):
        raw = (text or "").encode() + b"\n" * 4
        return [(int.from_bytes(raw[i : i + 4], "little") * 0x9E3779B1 % 2**32) >> 16 for i in range(len(raw) - 3)]

    good, all_ = np.zeros(1 << 16), np.zeros(1 << 16)
    for i, text in rows:
        for bucket in buckets(text):
            all_[bucket] += 1
            good[bucket] += i in trusted
    share = (all_ + 1) / (all_.sum() + len(all_))
    pull = max(0.001 * good.sum(), 0.001 * len(all_))
    ids = spark.createDataFrame([(i,) for i in trusted], "doc_id long")
    got = {r.doc_id: r.ngram_score for r in ngram_quality.judge_quality(docs, ids, ["doc_id"]).collect()}
    for i, text in rows:
        ratios = [math.log((good[b] + pull * share[b]) / (good.sum() + pull) / share[b]) for b in buckets(text)]
        assert got[i] == pytest.approx(sum(ratios) / len(ratios), abs=1e-4), i


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_classifier.remove_low_quality(docs, none).count() == 1
    assert quality_classifier.remove_low_quality(docs.limit(0), none).count() == 0
    assert ngram_quality.judge_quality(docs.limit(0), docs.limit(0), ["doc_id"]).count() == 0
    assert ngram_quality.judge_quality(docs, docs.limit(0), ["doc_id"]).first().ngram_score == pytest.approx(0)


def test_fit_equals_ridge_regression_on_all_rows(spark):
    """The summed equations give what a single least-squares problem gives."""
    rng = np.random.default_rng(3)
    stats = rng.normal(size=(400, 10)) * np.arange(1, 11) + 5
    label = (stats[:, 0] + rng.normal(size=400) > 5).astype(int)
    rows = [(s.tolist(), int(y)) for s, y in zip(stats, label, strict=True)]
    rows += rows[:50]  # repeated rows count each time
    stats, label = np.array([s for s, _ in rows]), np.array([y for _, y in rows])
    model = quality_classifier.fit_quality(spark.createDataFrame(rows, "stats array<double>, label int").repartition(7))
    assert model.mean == pytest.approx(stats.mean(axis=0)) and model.scale == pytest.approx(stats.std(axis=0))

    z = model.cosines(stats)
    penalty = np.sqrt(quality_classifier.RIDGE * len(z) / quality_classifier.FEATURES) * np.eye(z.shape[1])
    weights = np.linalg.lstsq(np.vstack([z, penalty]), np.append(label, np.zeros(z.shape[1])), rcond=None)[0]
    assert z @ model.weights == pytest.approx(z @ weights, abs=1e-6)
    assert (np.diff(model.share) >= 0).all()


def test_cosines_approximate_the_gaussian_kernel():
    model = quality_classifier.QualityModel(np.zeros(10), np.ones(10), np.zeros(1), np.zeros(1), np.zeros(1))
    points = np.random.default_rng(5).normal(size=(40, 10))
    z = model.cosines(points)[:, :-1]
    apart = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    assert np.abs(z @ z.T - np.exp(-apart / (2 * quality_classifier.WIDTH**2))).mean() < 0.06


def test_calibration_is_the_best_rising_fit():
    """Brute force: the value at i is the largest, over starts up to i, of the smallest mean over ends from i."""
    rng = random.Random(6)
    for size in (1, 2, 9, 30):
        n = [rng.randint(1, 9) for _ in range(size)]
        good = [rng.randint(0, c) for c in n]
        best = [max(min(sum(good[a:b]) / sum(n[a:b]) for b in range(i + 1, size + 1)) for a in range(i + 1)) for i in range(size)]
        _, share = quality_classifier.isotonic(np.arange(size), np.array(good), np.array(n))
        assert sorted({round(x, 9) for x in best}) == pytest.approx([round(x, 9) for x in share.tolist()])


def test_scores_per_document(spark, tmp_path):
    """The scores from kept statistics are those of the texts."""
    rows = texts(400) + [(5000, None, 0), (5001, "", 1)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    got = {r.doc_id: r for r in quality_classifier.quality_scores(spark, str(tmp_path)).collect()}
    model = quality_classifier.fit_quality(quality_classifier.labelled_statistics(docs, labels))
    want = model.score(quality_classifier.statistics([t for _, t, _ in rows]))
    assert len(got) == len(rows)
    for (doc_id, _, _), score in zip(rows, want, strict=True):
        assert got[doc_id].score == pytest.approx(score, abs=1e-6)
        assert got[doc_id].predicted == int(got[doc_id].score >= 0.3)
        assert got[doc_id].held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
