"""Remove long byte strings that a corpus repeats.

Neighbouring positions that share an anchor are compared as one block, by the
string common to all of them, and cut into smaller blocks only while they are
partly repeated (see :mod:`visitlens.llm.repeats`), so far fewer rows than bytes
are shuffled. Inside a task, strings are named by doubling: the name of 2k bytes
pairs the names of k bytes at a position and k further on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import repeats
from visitlens.llm.rows import map_slices

WINDOW = 200
#: Length of the first string that is compared across the corpus.
SEED = 32
#: Positions that one block holds when undecided ones are compared again.
BLOCKS = (16, 1)
RESULT = "key_a long, key_b long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"


def _strip(window: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for key_a, key_b, body, copies, spans in zip(*(frame[c] for c in ("key_a", "key_b", "body", "copies", "spans")), strict=True):
                size = len(body)
                if copies > 1 and size >= window:
                    gone = np.ones(size, dtype=bool)
                else:
                    gone = repeats.covered(spans, size, window)
                kept = np.frombuffer(body, dtype=np.uint8)[~gone].tobytes()
                runs = int(np.count_nonzero(np.diff(np.append(0, gone.astype(np.int8))) == 1))
                rows.append((key_a, key_b, size, size - len(kept), runs, kept, repeats.hexdigest(kept)))
            yield pd.DataFrame(rows, columns=["key_a", "key_b", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    return run


def remove_repeated_bytes(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Strip every byte covered by a ``window``-byte string that also starts elsewhere.

    Returns one row per different text, keyed by :data:`repeats.KEY`: its size,
    the bytes and maximal runs removed, and the bytes that stay. Attach them to
    documents with :func:`repeats.with_key`.

    A null text counts as empty; texts shorter than a window stay whole; a text
    that occurs twice loses everything if it is as long as a window, in each of
    its copies. Repeats within one text count. Other columns are ignored.
    """
    texts = repeats.distinct_texts(docs, text)
    found = repeats.repeated_blocks(texts, repeats.byte_codes, window, min(SEED, window), BLOCKS)
    return map_slices(repeats.with_spans(texts, found), _strip(window), RESULT)


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its bytes, those removed as repeats, and the hash of the rest."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    result = remove_repeated_bytes(docs).drop("kept")
    keyed = repeats.with_key(docs.select("doc_id", "text"), "text").select("doc_id", *repeats.KEY)
    return keyed.join(result, repeats.KEY).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
