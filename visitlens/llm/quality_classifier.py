"""Score text quality with random Fourier features over document statistics.

Random cosines of the statistics approximate a Gaussian kernel, so ridge
regression on them is a smooth non-linear fit that needs one pass: each task
sums its part of the normal equations. Isotonic regression then turns raw
scores into shares of good documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import text_stats
from visitlens.llm.rows import map_texts
from visitlens.llm.stored import stored

FEATURES = 256
RIDGE = 1e-3
#: Width of the Gaussian kernel in standard deviations of the statistics.
WIDTH = 3.0
#: Bins of the raw score between which calibration tells.
BINS = 2000
THRESHOLD = 0.3


def statistics(texts: list) -> np.ndarray:
    """Shares and logarithms of a text's counts, one row per text."""
    if not texts:
        return np.zeros((0, 10))
    words, chars, signs, same, again, size, upper, digits, marks, lines, distinct = np.array([text_stats.describe(x) for x in texts], dtype=np.float64).T
    per_word, per_char = np.maximum(words, 1), np.maximum(size, 1)
    parts = (
        np.log1p(words), chars / per_word, np.sqrt(signs / per_char), np.sqrt(same / np.maximum(lines, 1)), again / per_word,
        np.sqrt(upper / per_char), np.sqrt(digits / per_char), np.sqrt(marks / per_char), np.log1p(lines), distinct / per_word,
    )
    return np.stack(parts, axis=1)


@dataclass
class QualityModel:
    """Fitted scores: standardised statistics, random cosines, weights, calibration."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    share: np.ndarray

    def cosines(self, stats: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(0)
        turn = rng.normal(size=(stats.shape[1], FEATURES)) / WIDTH
        shift = rng.uniform(0, 2 * np.pi, FEATURES)
        # Statistics far outside the training range are held at its edge.
        near = np.clip((stats - self.mean) / self.scale, -8, 8)
        return np.hstack([np.cos(near @ turn + shift) * np.sqrt(2 / FEATURES), np.ones((len(stats), 1))])

    def raw_score(self, stats: np.ndarray) -> np.ndarray:
        return self.cosines(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_score(stats), self.raw, self.share)


def _sums(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Add up ``part`` of all rows (stats, label); each task sends one array."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for whole in frames:
            for at in range(0, len(whole), 2000):
                frame = whole.iloc[at : at + 2000]
                made = part(np.array(frame["stats"].tolist()), frame["label"].to_numpy(dtype=np.float64))
                total = made if total is None else total + made
        if total is not None:
            yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    sums = rows.mapInPandas(run, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    found = sums.orderBy("place").toPandas()["value"].to_numpy()
    return found if len(found) else None


def isotonic(raw: np.ndarray, good: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbouring bins until the share of good rows never falls."""
    pools: list[list[float]] = []
    for x, g, c in zip(raw, good, n, strict=True):
        pools.append([x * c, g, c])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    sums = np.array(pools)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def fit_quality(rows: DataFrame) -> QualityModel:
    """Fit on rows of ``stats`` (array) and ``label`` (0 or 1), which are read three times.

    All rows count, repeated ones each time; the driver only sees sums of fixed
    size. Without rows, or with one label only, every text gets the same score.
    """
    moments = _sums(rows, lambda x, y: np.vstack([x.sum(axis=0), (x**2).sum(axis=0), np.full(x.shape[1], len(x))]))
    size = statistics([""]).shape[1]
    if moments is None:
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))
    total, squares, n = moments.reshape(3, size)
    mean = total / n
    model = QualityModel(mean, np.sqrt(np.maximum(squares / n - mean**2, 1e-6)), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.cosines(x)
        return np.vstack([z.T @ z, z.T @ y])

    both = _sums(rows, equations).reshape(FEATURES + 2, FEATURES + 1)
    model.weights = np.linalg.solve(both[:-1] + RIDGE * n[0] / FEATURES * np.eye(FEATURES + 1), both[-1])

    def bins(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        at = np.clip((model.raw_score(x) + 0.5) * BINS / 2, 0, BINS - 1).astype(int)
        return np.vstack([np.bincount(at, y, BINS), np.bincount(at, minlength=BINS)])

    good, count = _sums(rows, bins).reshape(2, BINS)
    used = np.flatnonzero(count)
    model.raw, model.share = isotonic((used + 0.5) * 2 / BINS - 0.5, good[used], count[used])
    return model


def text_statistics(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Return the ``keep`` columns and ``stats``, the numbers that describe a text."""
    return map_texts(docs, text, keep, "stats array<double>", lambda: lambda texts: [statistics(texts).tolist()])


def with_labels(stats: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and labels of documents outside the held-out fifth, by ``doc_id``."""
    marks = labels.select("doc_id", F.col("quality").alias("label")).where("label is not null").where(~held_out("doc_id"))
    return stats.join(marks, "doc_id").select("stats", "label")


def labelled_statistics(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Statistics of labelled documents outside the held-out fifth, computed once and kept."""
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return stored(with_labels(text_statistics(plain, ["doc_id"]), labels))


def held_out(doc_id: str) -> F.Column:
    """A fifth of the documents, by a checksum of the id, never teaches the model."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``score``: how likely a text is good, from 0 to 1. Null texts score as empty ones."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, text, keep, "score double", lambda: lambda texts: [sent.value.score(statistics(texts)).tolist()])


def score_statistics(stats: DataFrame, model: QualityModel, keep: list[str]) -> DataFrame:
    """Like :func:`score_quality`, from the ``stats`` of each text."""
    sent = stats.sparkSession.sparkContext.broadcast(model)
    return map_texts(stats, "stats", keep, "score double", lambda: lambda rows: [sent.value.score(np.array(rows).reshape(len(rows), -1)).tolist()])


def remove_low_quality(docs: DataFrame, labels: DataFrame, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Drop documents that score below the threshold; the others keep all columns."""
    model = fit_quality(labelled_statistics(docs, labels, text=text))
    own = [f"own_{i}" for i in range(len(docs.columns))]
    scored = score_quality(docs.toDF(*own), model, own, own[docs.columns.index(text)])
    return scored.where(F.col("score") >= threshold).select(*own).toDF(*docs.columns)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: whether it was held out, its quality score and the prediction."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    stats = stored(text_statistics(docs, ["doc_id"]))
    model = fit_quality(stored(with_labels(stats, spark.read.parquet(f"{source_dir}/labels.parquet"))))
    scored = score_statistics(stats, model, ["doc_id"])
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
