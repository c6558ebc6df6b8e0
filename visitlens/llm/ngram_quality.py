"""Keep documents whose n-grams look more like trusted text than like the raw corpus.

Character n-grams are hashed into a fixed number of buckets. One multinomial is
counted over trusted documents, one over all. A document's score is the mean
log-likelihood ratio of its n-grams, so length does not matter, and every
document is compared with the same threshold. Plain counts of words, symbols and
repetition reject hopeless texts first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import symbols, text_stats
from visitlens.llm.rows import map_texts, slices

#: Bytes of an n-gram, and buckets (a power of two) that they are hashed into.
NGRAM = 4
BUCKET_BITS = 16
#: Lowest mean log ratio of a kept document.
MIN_SCORE = -0.1
MIN_WORDS = 10
#: Trusted documents that the target is counted over.
MAX_TRUSTED = 50_000
MAX_REPEAT_PERCENT = 20


def _buckets(texts: list) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all n-grams in chunks of whole texts, and each text's number of n-grams."""

    def chunk() -> tuple[np.ndarray, np.ndarray]:
        raw = np.frombuffer(b"".join(part), dtype=np.uint8).astype(np.uint32)
        code = raw[:-3] | raw[1:-2] << np.uint32(8) | raw[2:-1] << np.uint32(16) | raw[3:] << np.uint32(24)
        code = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)
        sizes = np.array([len(x) for x in part])
        inside = np.ones(len(raw), dtype=bool)
        for back in range(1, NGRAM):
            inside[np.cumsum(sizes) - back] = False
        return code[inside[: len(code)]], sizes - NGRAM + 1

    part, size = [], 0
    for text in texts:
        part.append(symbols.as_bytes(text) + b"\n\n\n\n")
        size += len(part[-1])
        if size >= symbols.CHUNK:
            yield chunk()
            part, size = [], 0
    if part:
        yield chunk()


def bucket_counts(docs: DataFrame, text: str, trusted: str) -> tuple[np.ndarray, np.ndarray]:
    """Number of n-grams in each bucket: over trusted documents and over all, in one pass."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
        for batch in slices(batches):
            texts, marks = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for kind in (0, 1):
                for codes, _ in _buckets([t for t, m in zip(texts, marks, strict=True) if bool(m) == (kind == 0)]):
                    totals[kind] += np.bincount(codes, minlength=1 << BUCKET_BITS)
        used = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, totals[0][used], totals[1][used])], names=["bucket", "good", "other"])

    rows = docs.select(F.col(text).alias("body"), F.col(trusted).alias("trusted"))
    sums = rows.mapInArrow(count, "bucket long, good long, other long").groupBy("bucket").agg(F.sum("good").alias("good"), F.sum("other").alias("other"))
    found = sums.toPandas()
    good, everything = np.zeros(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    good[found["bucket"]] = found["good"]
    everything[found["bucket"]] = found["good"] + found["other"]
    return good, everything


def log_ratios(trusted: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio per bucket; trusted counts are smoothed towards the raw shares."""
    share = (raw + 1) / (raw + 1).sum()
    strength = 0.001 * max(trusted.sum(), len(raw))
    return np.log((trusted + strength * share) / (trusted.sum() + strength) / share)


def score_ngrams(docs: DataFrame, ratios: np.ndarray, keep: list[str], text: str = "text") -> DataFrame:
    """Add each text's counts (:data:`text_stats.FIELDS`) and its mean log ratio."""
    table = docs.sparkSession.sparkContext.broadcast(ratios.astype(np.float32))

    def make() -> Callable[[list], list]:
        def compute(texts: list) -> list:
            means: list = []
            for codes, sizes in _buckets(texts):
                sums = np.append(0.0, np.cumsum(table.value[codes], dtype=np.float64))
                ends = np.cumsum(sizes)
                means += ((sums[ends] - sums[ends - sizes]) / sizes).tolist()
            stats = [text_stats.describe(x)[:5] for x in texts]
            return [*(list(c) for c in zip(*stats, strict=True)), means] if texts else [[]] * 6

        return compute

    return map_texts(docs, text, keep, f"{text_stats.FIELDS}, ngram_score double", make)


def judge_quality(
    docs: DataFrame, trusted: DataFrame, keep: list[str], doc_id: str = "doc_id", text: str = "text", min_score: float = MIN_SCORE, max_trusted: int = MAX_TRUSTED
) -> DataFrame:
    """Return the ``keep`` columns, the text's counts, its score and the verdict.

    ``trusted`` lists the ``doc_id`` of documents known to be good. At most
    ``max_trusted`` of them, picked by a checksum, teach the target: this many
    ids fit into every task, so no text is shuffled. The raw counts cover every
    document.

    ``base_failed``: fewer than ten words, or more than a fifth of the words in
    passages that the text repeats. ``kept``: not failed, and the score reaches
    ``min_score``. Null and empty texts fail. Without trusted texts all ratios
    are zero and the counts alone decide.
    """
    some = trusted.select(F.col("doc_id").alias("trusted_id")).where("trusted_id is not null").distinct()
    some = some.orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(max_trusted).withColumn("trusted", F.lit(True))
    plain = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    marked = plain.join(F.broadcast(some), F.col("id") == F.col("trusted_id"), "left")
    ratios = log_ratios(*bucket_counts(marked, "text", "trusted"))
    scored = score_ngrams(docs, ratios, keep, text)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("ngram_score") >= min_score))


def ngram_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: counts of words, symbols and repetition, and whether it is kept.

    Documents labelled as good are the trusted text.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return judge_quality(docs, spark.read.parquet(f"{source_dir}/labels.parquet").where("quality = 1"), ["doc_id"])
