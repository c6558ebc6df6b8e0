"""Mix sources to target shares of words by balanced sampling (the cube method).

Each document should appear ``target / source size`` times. The whole part of
that number is certain; the fraction is a probability that must become 0 or 1.
The cube method moves the probabilities of three documents at a time along the
one direction that changes neither their expected words nor their expected
number, until one of them is decided. Two undecided documents remain in each
cell of a source; they meet in a second round, and what is left of that is a
landing problem of two documents per source.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, product

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import repeats
from visitlens.llm.stored import stored

#: Relative weights, given to the sources in order again and again.
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
#: Documents that one cell of the first round holds on average.
CELL = 2_000
WORD = r"[^\x20\x09-\x0D]+"
CLOSE = 1e-9


def source_targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> list[float]:
    """Share all words among sources by weight.

    No target exceeds ``max_repeats`` times the source's own size; what is cut
    is shared again by weight among the others until none is above.
    """
    own = [weights[i % len(weights)] for i in range(len(sizes))]
    targets, open_, rest = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        per_weight = rest / sum(own[i] for i in open_)
        full = {i for i in open_ if own[i] * per_weight > max_repeats * sizes[i]}
        for i in full or open_:
            targets[i] = float(max_repeats * sizes[i]) if full else own[i] * per_weight
        rest -= sum(targets[i] for i in full)
        open_ = open_ - full if full else set()
    return targets


def _move(units: list[list]) -> None:
    """Change three probabilities without changing their words and number until one is 0 or 1."""
    a, b, c = (u[1] for u in units)
    way = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
    up = min((1 - u[0]) / w if w > 0 else -u[0] / w for u, w in zip(units, way, strict=True) if w)
    down = min(u[0] / w if w > 0 else (u[0] - 1) / w for u, w in zip(units, way, strict=True) if w)
    step = up if units[-1][2] * (up + down) < down else -down
    for unit, w in zip(units, way, strict=True):
        unit[0] += step * w
        if unit[0] < CLOSE or unit[0] > 1 - CLOSE:
            unit[0] = round(unit[0])


def _land(units: list[list]) -> None:
    """Decide the last documents so that the words taken miss the expected ones least."""
    wanted = sum(u[0] * u[1] for u in units)
    best = min(product((0, 1), repeat=len(units)), key=lambda c: abs(sum(x * u[1] for x, u in zip(c, units, strict=True)) - wanted))
    for unit, x in zip(units, best, strict=True):
        unit[0] = x


def _flight(landing: bool):
    """Decide the documents of each (source, cell), which arrive together."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, units = None, []
        for frame in chain(frames, [None]):
            done = []
            rows = [] if frame is None else frame.itertuples(index=False, name=None)
            for row in chain(rows, [None] if frame is None else []):
                if row is None or row[:2] != group:
                    if landing:
                        _land(units)
                    done += units
                    if row is None:
                        break
                    group, units = row[:2], []
                unit = [row[2], row[3], row[4], row]
                if not CLOSE < unit[0] < 1 - CLOSE:
                    unit[0] = round(unit[0])
                    done.append(unit)
                    continue
                units.append(unit)
                if len(units) == 3:
                    _move(units)
                    done += [u for u in units if u[0] in (0, 1)]
                    units = [u for u in units if u[0] not in (0, 1)]
            yield pd.DataFrame([(*u[3][:2], float(u[0]), *u[3][3:]) for u in done], columns=COLUMNS)

    return run


COLUMNS = ["place", "cell", "chance", "size", "luck", "certain", "target", "source_size", "id", *repeats.KEY]
ROW = "place int, cell long, chance double, size long, luck double, certain long, target double, source_size long, id string, key_a long, key_b long"


def mix_sources(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """How often the mix takes each document, so that sources meet their target words.

    Sources are ordered by code point, null last, and get the weights in turn.
    Returns one row per document: id (as text), content key, ``size`` in words,
    ``source_size``, ``target`` (both of its source) and ``copies``, at most
    ``max_repeats``.

    A null text has no words; a source without words gets none and its
    documents no copies. Chance comes from checksums of id and text, so reruns
    agree; of equal rows any may be taken. Cells of one source are decided in
    parallel, whatever its share.
    """
    rows = docs.select(F.col(doc_id).cast("string").alias("id"), F.col(source).alias("source"), F.col(text).alias("text"))
    rows = repeats.with_key(rows, "text").withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")).drop("text")
    rows = stored(rows)
    sources = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).orderBy(F.col("source").asc_nulls_last()).collect()
    targets = source_targets([r["size"] for r in sources], weights, max_repeats)
    plan = [(i, r["source"], r["size"], t, t / r["size"] if r["size"] else 0.0, -(-r["n"] // CELL)) for i, (r, t) in enumerate(zip(sources, targets, strict=True))]
    plan = docs.sparkSession.createDataFrame(plan, "place int, source string, source_size long, target double, times double, cells long")
    mark = F.xxhash64("id", *repeats.KEY)
    spread = rows.join(plan.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        "place", F.pmod(F.xxhash64(mark), "cells").alias("cell"), (F.col("times") - F.floor("times")).alias("chance"), "size",
        (F.shiftrightunsigned(mark, 11) / float(1 << 53)).alias("luck"), F.floor("times").alias("certain"), "target", "source_size", "id", *repeats.KEY,
    )
    order = ["place", "cell", "luck", "id"]
    first = stored(spread.repartition("place", "cell").sortWithinPartitions(*order).mapInPandas(_flight(False), ROW))
    undecided = first.where("chance > 0 and chance < 1").withColumn("cell", F.lit(0).cast("long"))
    last = undecided.repartition("place").sortWithinPartitions(*order).mapInPandas(_flight(True), ROW)
    decided = first.where("chance = 0 or chance = 1").unionByName(last)
    return decided.select("id", *repeats.KEY, "size", "source_size", "target", (F.col("certain") + F.col("chance").cast("long")).alias("copies"))


def take_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Documents that the mix takes, with the number of ``copies`` as a last column.

    Equal rows come back as one, with their copies added up.
    """
    taken = mix_sources(docs, doc_id, text, source).where("copies > 0")
    taken = taken.select(*repeats.row_key("id", (F.col("key_a"), F.col("key_b"))), "copies").groupBy(*repeats.ROW).agg(F.sum("copies").alias("copies"))
    return repeats.pick_rows(docs.drop("copies"), taken, doc_id, text)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words taken."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    mix = mix_sources(docs)
    return mix.select(F.col("id").cast("long").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
