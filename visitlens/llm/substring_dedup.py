"""Remove passages of words that a corpus repeats.

Neighbouring windows that share an anchor, a string of a quarter of their
length, are compared as one block. Blocks whose anchor occurs once are done;
those that are partly repeated are cut into single windows of the full length
and compared again (see :mod:`visitlens.llm.repeats`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import repeats, symbols
from visitlens.llm.rows import map_slices

WINDOW = 35
RESULT = "key_a long, key_b long, n_words long, n_removed long, kept_text string, kept_sha256 string"


def _strip(window: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for key_a, key_b, body, copies, spans in zip(*(frame[c] for c in ("key_a", "key_b", "body", "copies", "spans")), strict=True):
                starts, ends = symbols.word_spans(np.frombuffer(body, dtype=np.uint8))
                size = len(starts)
                if copies > 1 and size >= window:
                    gone = np.ones(size, dtype=bool)
                else:
                    gone = repeats.covered(spans, size, window)
                kept = b" ".join([body[a:b] for a, b in zip(starts[~gone].tolist(), ends[~gone].tolist(), strict=True)])
                # A removed run takes the space behind it along.
                edge = np.flatnonzero(np.diff(np.append(False, gone)))
                at = [0, *starts[edge].tolist(), len(body)] if len(edge) % 2 == 0 else [0, *starts[edge].tolist()]
                left = b"".join([body[a:b] for a, b in zip(at[::2], at[1::2], strict=True)])
                rows.append((key_a, key_b, size, int(gone.sum()), left.decode("utf-8", "replace"), repeats.hexdigest(kept)))
            yield pd.DataFrame(rows, columns=["key_a", "key_b", "n_words", "n_removed", "kept_text", "kept_sha256"])

    return run


def remove_repeated_words(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Strip every word covered by a ``window``-word passage that also starts elsewhere.

    Returns one row per different text, keyed by :data:`repeats.KEY`: its words,
    those removed, the text that stays as it was written, and the hash of the
    remaining words joined by single spaces.

    A null text has no words; texts shorter than a window stay whole; a text
    that occurs twice loses everything if it is as long as a window, in each of
    its copies. Repeats within one text count. Other columns are ignored.
    """
    texts = repeats.distinct_texts(docs, text)
    found = repeats.repeated_blocks(texts, repeats.word_codes, window, max(1, (window + 3) // 4), (1,))
    return map_slices(repeats.with_spans(texts, found), _strip(window), RESULT)


def remove_repeated_passages(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Documents without their repeated passages, all other columns unchanged.

    Documents that consist of such passages alone are dropped; those without
    any, null and empty texts included, stay as they are.
    """
    own = [f"own_{i}" for i in range(len(docs.columns))]
    body = own[docs.columns.index(text)]
    rows = repeats.with_key(docs.toDF(*own), body).withColumn("is_null", F.isnull(body)).drop(body)
    left = remove_repeated_words(docs, text, window).where("n_removed = 0 or n_removed < n_words").select(*repeats.KEY, "kept_text")
    kept = F.when(~F.col("is_null"), F.col("kept_text"))
    return rows.join(left, repeats.KEY).select(*[(kept if c == body else F.col(c)).alias(name) for c, name in zip(own, docs.columns, strict=True)])


def repeated_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words, those removed as repeats, and the hash of the rest."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    result = remove_repeated_words(docs).drop("kept_text")
    keyed = repeats.with_key(docs.select("doc_id", "text"), "text").select("doc_id", *repeats.KEY)
    return keyed.join(result, repeats.KEY).select("doc_id", "n_words", "n_removed", "kept_sha256")
