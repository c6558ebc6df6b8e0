"""Draw documents that resemble a target, by importance resampling on hashed n-grams.

N-grams of words are hashed into buckets, which are counted over the corpus and
over the target. A document weighs as much as the log ratios of its n-grams add
up to; random Gumbel noise on the weights turns "take the highest" into a draw
without replacement.

Corpora repeat many lines. A newline always ends a word, so texts are cut into
lines, each distinct line is counted once and multiplied by its occurrences.
N-grams that reach over the end of a line are counted separately.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.decontamination import words_of
from visitlens.llm.rows import map_texts, slices
from visitlens.llm.stored import stored
from visitlens.operators.prefix import global_row_number

BUCKETS = 10_000
#: Longest n-gram, in words.
MAX_N = 1
#: Words of the shortest document that can be drawn.
MIN_WORDS = 20
#: Percentage of those documents that is drawn.
PERCENT = 10
SEED = "2024"
#: N-grams that a task remembers at once.
CACHED = 300_000


class Buckets(dict):
    """Value of an n-gram's bucket, or the bucket itself; hashed once and remembered."""

    def __init__(self, values: list[int] | range) -> None:
        super().__init__()
        self.values_of = values

    def __missing__(self, gram: bytes) -> int:
        value = self.values_of[zlib.crc32(gram) % len(self.values_of)]
        if len(self) >= CACHED:
            self.clear()
        self[gram] = value
        return value


def grams(words: list[bytes], max_n: int) -> list[bytes]:
    """All runs of 1 to ``max_n`` words, joined by one space."""
    return words + [b" ".join(words[i : i + n]) for n in range(2, max_n + 1) for i in range(len(words) - n + 1)]


def crossing_grams(text: str | None, max_n: int) -> list[bytes]:
    """Runs of 2 to ``max_n`` words that begin in one line and end in another."""
    lines = [words_of(line) for line in (text or "").split("\n")]
    words = [w for line in lines for w in line]
    line_of = [i for i, line in enumerate(lines) for _ in line]
    return [
        b" ".join(words[i : i + n])
        for n in range(2, max_n + 1)
        for i in range(len(words) - n + 1)
        if line_of[i] != line_of[i + n - 1]
    ]


def _add_up(rows: DataFrame, find: Callable[[str | None], list[bytes]], buckets: int) -> np.ndarray:
    """N-grams per bucket over rows of (text, times), each text counted ``times`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Buckets(range(buckets))
        totals = np.zeros(buckets, dtype=np.int64)
        for batch in slices(batches):
            for body, times in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = np.fromiter(map(code.__getitem__, find(body)), dtype=np.int64)
                if len(found) < 200:
                    np.add.at(totals, found, times)
                else:
                    totals += times * np.bincount(found, minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    found = rows.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    totals = np.zeros(buckets, dtype=np.int64)
    totals[found["bucket"]] = found["n"]
    return totals


def bucket_counts(docs: DataFrame, text: str = "text", max_n: int = MAX_N, buckets: int = BUCKETS) -> np.ndarray:
    """Number of n-grams of all texts in each bucket.

    Equal lines are brought together after tasks have counted their own, so a
    very common line costs a row per task.
    """
    lines = docs.select(F.explode(F.split(F.col(text), "\n")).alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("times"))
    totals = _add_up(lines, lambda line: grams(words_of(line), max_n), buckets)
    if max_n > 1:
        totals += _add_up(docs.select(F.col(text).alias("body"), F.lit(1).cast("long")), lambda body: crossing_grams(body, max_n), buckets)
    return totals


def gains(target: np.ndarray, raw: np.ndarray) -> list[int]:
    """Thousandfold log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    size, all_target, all_raw = len(raw), int(target.sum()), int(raw.sum())
    return [math.floor(1000 * math.log((t + 1) * (all_raw + size) / ((s + 1) * (all_target + size)))) for t, s in zip(target.tolist(), raw.tolist(), strict=True)]


def weigh_documents(docs: DataFrame, table: list[int], keep: list[str], text: str = "text", max_n: int = MAX_N) -> DataFrame:
    """Return the ``keep`` columns, ``n_words``, ``n_features`` and ``weight``, the sum of the n-grams' gains."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def make() -> Callable[[list], list]:
        gain = Buckets(shared.value)

        def compute(texts: list) -> list:
            sizes, counts, weights = [], [], []
            for body in texts:
                words = words_of(body)
                found = grams(words, max_n)
                sizes.append(len(words))
                counts.append(len(found))
                weights.append(sum(map(gain.__getitem__, found)))
            return [sizes, counts, weights]

        return compute

    return map_texts(docs, text, keep, "n_words long, n_features long, weight long", make)


def draw_like_target(
    docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", target_text: str = "text",
    max_n: int = MAX_N, buckets: int = BUCKETS, min_words: int = MIN_WORDS, percent: int = PERCENT, seed: str = SEED,
) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words, likelier the more they resemble ``target``.

    Returns per document its id, ``n_features``, ``weight``, ``score`` (weight plus
    noise that depends on the seed and the id alone, so reruns agree) and
    ``rank``, from 1 for the highest score, ties to the smaller id; null if not
    drawn. Null and empty texts weigh 0 and are never drawn. Repeated rows have
    equal scores and ranks of their own. A null id takes part with the noise of the
    text ``null`` and comes last among ties. Without any target text, the most
    unusual n-grams of the corpus weigh most.
    """
    table = gains(bucket_counts(target, target_text, max_n, buckets), bucket_counts(docs, text, max_n, buckets))
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    weighed = weigh_documents(plain, table, ["doc_id"], max_n=max_n)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise).withColumn("fit", F.col("n_words") >= min_words))
    number = percent * scored.where("fit").count() // 100
    order = [F.desc("fit"), F.desc("score"), F.asc_nulls_last("doc_id")]
    ranked = global_row_number(scored, order, "place")
    place = F.when(F.col("fit") & (F.col("place") <= number), F.col("place"))
    return ranked.select(F.col("doc_id").alias(doc_id), "n_features", "weight", "score", place.alias("rank"))


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its weight and score against the benchmark's wording, and its rank if drawn."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return draw_like_target(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
