"""Group documents whose SimHash fingerprints differ in few bits.

Candidates come from pigeonring filtering. Split 64 bits into a ring of eight
bytes: if two fingerprints differ in at most t bits, some byte starts a chain
in which the first n bytes differ in at most n*t/8 bits, for every n. For t of
three or less this makes two neighbouring bytes equal and leaves at most one
differing bit in the next three, so two of those are equal as well. Each
fingerprint is therefore joined on four of its bytes, in 24 ways, and a pair
must pass the whole chain of budgets; the last budget is the full bit distance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import repeats, symbols
from visitlens.llm.rows import map_texts
from visitlens.llm.stored import stored
from visitlens.operators.components import connected_components

SHINGLE = 3
MAX_BITS = 3
HASH_SEED = 42
#: Fingerprints sharing one join key beyond which they are linked without forming pairs.
CROWDED = 500


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number.

    A bit is set if more than half of the shingles' hashes have it. A text
    shorter than a shingle hashes as a whole; without words the result is 0.
    """
    raw = symbols.lowered(np.frombuffer(symbols.as_bytes(text), dtype=np.uint8))
    begin, end = symbols.word_spans(raw)
    if not len(begin):
        return 0
    body = raw.tobytes()
    words = b" ".join([body[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)])
    stops = np.cumsum(end - begin + 1) - 1
    starts = stops - (end - begin)
    n = max(1, len(begin) - shingle + 1)
    stops = stops[min(shingle, len(begin)) - 1 :]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for at in range(0, n, 1 << 16):
        spans = zip(starts[at : min(n, at + (1 << 16))].tolist(), stops[at : at + (1 << 16)].tolist(), strict=True)
        hashes = np.array([digest(words[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """One row per document: doc_id, content key, fingerprint."""

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    marks = lambda texts: [[fingerprint(x, shingle) for x in texts]]
    return map_texts(repeats.with_key(rows, "text"), "text", ["doc_id", *repeats.KEY], "fingerprint long", lambda: marks)


def _ring_keys() -> list:
    """Two neighbouring bytes and two of the next three, from each start on the ring."""
    byte = lambda i: F.shiftrightunsigned("fingerprint", 8 * (i % 8)).bitwiseAND(F.lit(255))
    keys = []
    for start in range(8):
        for way, (a, b) in enumerate(combinations((2, 3, 4), 2)):
            key = F.lit((start * 3 + way) << 32)
            for place, i in enumerate((0, 1, a, b)):
                key = key.bitwiseOR(F.shiftleft(byte(start + i), 8 * place))
            keys.append(key)
    return keys


def _flips(bits: int) -> list[int]:
    """All masks with at most ``bits`` of 64 bits set, as signed numbers."""
    masks = [sum(1 << i for i in c) for n in range(bits + 1) for c in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _crowded_links(marks: DataFrame, max_bits: int) -> DataFrame:
    """Link fingerprints of crowded keys through the values between them.

    Two fingerprints differ in at most t bits if and only if some value lies
    within t//2 bits of one and t - t//2 of the other. All that reach a value
    link to one that reaches it within t//2, so no pairs are formed.
    """
    near = marks.select("fingerprint", F.explode(F.lit(_flips(max_bits // 2))).alias("m")).select("fingerprint", F.expr("fingerprint ^ m").alias("value"))
    hubs = near.groupBy("value").agg(F.min("fingerprint").alias("b"))
    far = marks.select("fingerprint", F.explode(F.lit(_flips(max_bits - max_bits // 2))).alias("m"))
    return far.select(F.col("fingerprint").alias("a"), F.expr("fingerprint ^ m").alias("value")).join(hubs, "value").where("a != b").select("a", "b")


def close_fingerprints(marks: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect all different fingerprints within ``max_bits`` bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3")
    keyed = marks.select("fingerprint", F.explode(F.array(*_ring_keys())).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = keyed.join(sizes, "key")
    few = shared.where(F.col("n") <= crowded)
    pairs = few.select("key", F.col("fingerprint").alias("a")).join(few.select("key", F.col("fingerprint").alias("b")), "key").where("a < b")
    start = F.floor(F.shiftright("key", 32) / 3).cast("int") * 8
    differ = F.expr("a ^ b")
    turned = pairs.withColumn("start", start).withColumn("differ", differ)
    turned = turned.withColumn("ring", F.expr("shiftrightunsigned(differ, start) | if(start = 0, 0L, shiftleft(differ, 64 - start))"))
    for n in range(1, 9):
        mask = (1 << 8 * n) - 1 if n < 8 else -1
        turned = turned.where(F.bit_count(F.col("ring").bitwiseAND(F.lit(mask))) <= n * max_bits // 8)
    many = shared.where(F.col("n") > crowded).select("fingerprint").distinct()
    return turned.select("a", "b").unionByName(_crowded_links(many, max_bits))


def near_duplicate_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS, crowded: int = CROWDED
) -> DataFrame:
    """Per document: doc_id, content key, fingerprint, component and component_id.

    ``component_id`` is the smallest doc_id reachable over links between
    fingerprints within ``max_bits`` bits, ``component`` the smallest fingerprint. Null and empty texts share
    fingerprint 0 and link like others. A null doc_id never names a component;
    a component with null ids only has a null one. Repeated rows come back as
    often as they came in. Equal fingerprints are folded before any join.
    """
    rows = stored(fingerprints(docs, doc_id, text, shingle))
    marks = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_fingerprints(marks, max_bits, crowded), "a", "b").withColumnRenamed("node", "fingerprint")
    linked = marks.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.select("fingerprint", "component").join(lowest, "component").select("fingerprint", "component", "component_id")
    return rows.join(named, "fingerprint")


def remove_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each group: the one with the smallest id, null last."""
    groups = near_duplicate_groups(docs, doc_id, text, shingle, max_bits)
    first = groups.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", *repeats.KEY)).alias("first")).select("first.*")
    return repeats.pick_rows(docs, first.select(*repeats.row_key("doc_id", (F.col("key_a"), F.col("key_b")))), doc_id, text)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its fingerprint in hex and the component it belongs to."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    groups = near_duplicate_groups(docs)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
