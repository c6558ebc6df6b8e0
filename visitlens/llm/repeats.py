"""Find every window of symbols that occurs more than once in a corpus.

Comparing all windows would shuffle a row per symbol. Instead, consecutive
windows that share an anchor (the lowest-named short substring inside them)
travel as one block. Equal windows have equal anchors at equal places, so:

* a block whose core (the substring common to all its windows) occurs once
  holds no repeated window;
* a block whose whole text occurs twice holds repeated windows only;
* any other block is cut into smaller blocks and compared again, down to
  single windows.

Exact copies are folded into one text first, and equal blocks within each chunk
of text into one row, so what meets in one task for a very frequent passage is a
row per chunk, not a row per occurrence. Each level is shuffled once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm import symbols
from visitlens.llm.rows import map_slices

#: Identify a row by its id and content; equal rows are one.
ROW = ["__row_id", "__row_a", "__row_b"]
#: Identify a text by its content: 96 bits.
KEY = ["key_a", "key_b"]
BLOCK = "core long, whole long, key_a long, key_b long, anchor int, first int, n int, weight int"

Encoder = Callable[[bytes], np.ndarray]


def byte_codes(raw: bytes) -> np.ndarray:
    """One symbol per byte."""
    return np.frombuffer(raw, dtype=np.uint8).astype(np.uint64) + np.uint64(1)


def word_codes(raw: bytes) -> np.ndarray:
    """One symbol per word."""
    data = np.frombuffer(raw, dtype=np.uint8)
    return symbols.word_names(data, *symbols.word_spans(data))


def content_key(text: str) -> tuple[Column, Column]:
    """Two checksums of a text; null counts as empty."""
    value = F.coalesce(F.col(text), F.lit(""))
    return F.xxhash64(value), F.crc32(value.cast("binary"))


def with_key(docs: DataFrame, text: str) -> DataFrame:
    """Add the content key of a text column as :data:`KEY`."""
    return docs.withColumns(dict(zip(KEY, content_key(text), strict=True)))


def row_key(doc_id: str, text: tuple[Column, Column]) -> list[Column]:
    """Columns :data:`ROW`, without nulls; a null id differs from an empty one."""
    known = F.coalesce(F.concat(F.lit("="), F.col(doc_id).cast("string")), F.lit(""))
    return [c.alias(n) for n, c in zip(ROW, (known, *text), strict=True)]


def pick_rows(docs: DataFrame, picked: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Join documents with a table keyed by :data:`ROW`; equal rows come back as one."""
    keyed = docs.select("*", *row_key(doc_id, content_key(text)))
    return keyed.dropDuplicates(ROW).join(picked, ROW).drop(*ROW)


def distinct_texts(docs: DataFrame, text: str) -> DataFrame:
    """One row per different text: key, body (binary) and number of copies."""
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    keyed = with_key(docs.select(F.col(text)), text).select(*KEY, body.alias("body"))
    return keyed.groupBy(*KEY).agg(F.first("body").alias("body"), F.count(F.lit(1)).alias("copies"))


def _whole(names: np.ndarray, size: int, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Name substrings of ``size`` to ``3 * size`` symbols by three overlapping parts."""
    last = end - size
    return symbols.paired(symbols.paired(names[first], names[(first + last) // 2]), names[last])


def _folded(rows: pd.DataFrame) -> pd.DataFrame:
    """Let one of several equal blocks stand for all.

    It carries their number as its weight. The others are known to be repeated
    and get weight 0 and a core of their own, which spreads them evenly.
    """
    core, whole = rows["core"].to_numpy(), rows["whole"].to_numpy()
    order = np.lexsort((whole, core))
    new = np.append(True, (np.diff(core[order]) != 0) | (np.diff(whole[order]) != 0))
    weight = np.zeros(len(rows), dtype=np.int32)
    weight[order[new]] = np.diff(np.append(np.flatnonzero(new), len(rows)))
    place = symbols.paired(rows["key_a"].to_numpy().view(np.uint64), (rows["anchor"].to_numpy().astype(np.int64) << 32 | rows["first"].to_numpy()).view(np.uint64))
    return rows.assign(core=np.where(weight > 0, core, place.view(np.int64)), weight=weight)


def _runs(encode: Encoder, window: int, seed: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Blocks of consecutive windows with the same anchor."""
    size = 1 << (window.bit_length() - 1)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            key_a, key_b = frame["key_a"].to_numpy(), frame["key_b"].to_numpy()
            for codes, owner, offset, begin in symbols.pieces((encode(x) for x in frame["body"]), window):
                names = symbols.names_at(codes, [seed, size])
                anchor = symbols.lowest(symbols.mixed(names[seed]), window - seed + 1)
                piece = np.repeat(np.arange(len(owner)), np.diff(begin))[: len(anchor)]
                inside = np.arange(len(anchor)) + window <= begin[piece + 1]
                new = np.append(True, (anchor[1:] != anchor[:-1]) | (piece[1:] != piece[:-1]))
                first = np.flatnonzero(new & inside)
                stops = np.flatnonzero(np.append(new | ~inside, True))
                n = stops[np.searchsorted(stops, first, side="right")] - first
                at = anchor[first]
                place = (n * (4 * window) + at - first).astype(np.uint64)
                whole = symbols.paired(_whole(names[size], size, first, first + n - 1 + window), place)
                of, moved = owner[piece[first]], (offset - begin[:-1])[piece[first]]
                yield _folded(pd.DataFrame({
                    "core": names[seed][at].view(np.int64), "whole": whole.view(np.int64),
                    "key_a": key_a[of], "key_b": key_b[of],
                    "anchor": (at + moved).astype(np.int32), "first": (first + moved).astype(np.int32), "n": n.astype(np.int32),
                }))

    return run


def _cut(encode: Encoder, window: int, block: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Cut open blocks into blocks of ``block`` windows, aligned to the anchor."""
    size = 1 << (window.bit_length() - 1)

    def one(body: bytes, opened: list) -> pd.DataFrame:
        codes = encode(body)
        core, anchor, first, n = (np.array(x, dtype=np.int64) for x in zip(*((o["core"], o["anchor"], o["first"], o["n"]) for o in opened), strict=True))
        low = (anchor - first - n + 1) // block
        count = (anchor - first) // block - low + 1
        row = np.repeat(np.arange(len(anchor)), count)
        step = low[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        last = anchor[row] - step * block
        begin = last - block + 1
        # Only the neighbourhood of open blocks is named, not the whole text.
        used = np.zeros(len(codes) + 1, dtype=np.int32)
        np.add.at(used, np.maximum(begin, 0), 1)
        np.add.at(used, np.minimum(last + window, len(codes)), -1)
        kept = np.flatnonzero(np.cumsum(used[:-1]) > 0)
        moved = np.zeros(len(codes) + 1, dtype=np.int64)
        moved[kept] = np.arange(len(kept))
        names = symbols.names_at(codes[kept], [size, window - block + 1])
        common = names[window - block + 1][moved[last]]
        origin = core[row].view(np.uint64)
        deeper = symbols.paired(symbols.paired(origin, step.astype(np.uint64)), common)
        begin, last = np.maximum(begin, 0), np.minimum(last, len(codes) - window)
        if block == 1:
            whole = origin
        else:
            whole = symbols.paired(_whole(names[size], size, moved[begin], moved[last + window - 1] + 1), (last - begin).astype(np.uint64))
        return pd.DataFrame({
            "core": deeper.view(np.int64), "whole": whole.view(np.int64), "anchor": anchor[row].astype(np.int32),
            "first": begin.astype(np.int32), "n": (last - begin + 1).astype(np.int32),
        })

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            parts, rows = [], 0
            for key_a, key_b, body, opened in zip(frame["key_a"], frame["key_b"], frame["body"], frame["opened"], strict=True):
                parts.append(one(body, opened).assign(key_a=key_a, key_b=key_b))
                rows += len(parts[-1])
                if rows > 200_000:
                    yield _folded(pd.concat(parts))
                    parts, rows = [], 0
            if parts:
                yield _folded(pd.concat(parts))

    return run


def repeated_blocks(texts: DataFrame, encode: Encoder, window: int, seed: int, blocks: tuple[int, ...]) -> DataFrame:
    """Blocks (key, first, n) of windows that occur more than once among different texts.

    ``seed`` is the anchor's length; ``blocks`` lists the sizes into which
    undecided blocks are cut, ending in 1.
    """
    found: DataFrame | None = None
    level = map_slices(texts, _runs(encode, window, seed), BLOCK)
    for block in (*blocks, 0):
        same_core, same_whole = Window.partitionBy("core"), Window.partitionBy("core", "whole")
        place = F.struct(*KEY, "first")
        judged = level.repartition("core").withColumns({"low": F.min("whole").over(same_core), "high": F.max("whole").over(same_core)})
        judged = judged.withColumns({"times": F.sum("weight").over(same_whole), "one": F.min(F.when(F.col("weight") > 0, place)).over(same_whole)})
        twice = judged.where("weight = 0 or times > 1").select(*KEY, "anchor", "first", "n")
        found = twice if found is None else found.unionByName(twice)
        if block:
            opened = judged.where((F.col("weight") > 0) & (F.col("low") != F.col("high")) & (F.col("one") == place))
            opened = opened.groupBy(*KEY).agg(F.collect_list(F.struct("core", "anchor", "first", "n")).alias("opened"))
            level = map_slices(texts.join(opened.hint("shuffle_hash"), KEY), _cut(encode, window, block), BLOCK)
    return found


def covered(spans: list | None, size: int, window: int) -> np.ndarray:
    """Mark the symbols inside repeated windows."""
    edge = np.zeros(size + 1, dtype=np.int64)
    if spans is not None and len(spans):
        first = np.array([s["first"] for s in spans], dtype=np.int64)
        n = np.array([s["n"] for s in spans], dtype=np.int64)
        np.add.at(edge, first, 1)
        np.add.at(edge, first + n - 1 + window, -1)
    return np.cumsum(edge[:-1]) > 0


def with_spans(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Attach each text's repeated blocks as a list; null where it has none.

    The anchor stays in the list so that both readers of a level want the same
    columns, and Spark shuffles the level once for both.
    """
    spans = found.groupBy(*KEY).agg(F.collect_list(F.struct("anchor", "first", "n")).alias("spans"))
    return texts.join(spans.hint("shuffle_hash"), KEY, "left")


def hexdigest(data: bytes) -> str:
    """SHA-256 in lowercase hex."""
    return hashlib.sha256(data).hexdigest()
