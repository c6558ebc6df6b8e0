"""Score texts with prediction by partial matching (PPM) over byte contexts.

It is counted which byte follows which context of up to ``ORDER`` bytes in the
training texts. The longest known context predicts; a byte it never saw costs an
escape to the next shorter context, where bytes already ruled out are excluded.

These costs depend on the context and the byte alone, so they are looked up once
per chunk of text. All counts take part, however rare; no task holds them all:
they are dealt out by the last bytes of the context, and each chunk's contexts
meet them there.

Word counts give a second, simple score: words drawn independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import symbols
from visitlens.llm.rows import ROWS, map_texts, release, slices
from visitlens.llm.stored import stored

#: Longest context in bytes.
ORDER = 6
#: Contexts are dealt out by their last ``NEAR`` bytes. Counts of shorter ones
#: are few and sent to every task.
NEAR = 3
#: Parts that the contexts are dealt into, at least, and bytes of training text per part, at most.
PARTS = 1024
PART_BYTES = 1 << 24
#: Words with at least this share of all words are sent to the tasks; the
#: counts of all others are joined.
WORD_SHARE = 1 / 1_000_000
#: Ends a text and stands before it; never occurs in UTF-8.
END = 0xFF
#: Bytes of text whose contexts are looked up together.
TOGETHER = 16 * symbols.CHUNK
END_WORD = -1
#: Stands for the part that holds word counts.
WORDS = -1


def _normal(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased words joined by single spaces, and the words' names."""
    raw = symbols.lowered(np.frombuffer(symbols.as_bytes(text), dtype=np.uint8))
    begin, end = symbols.word_spans(raw)
    names = symbols.word_names(raw, begin, end).view(np.int64)
    return np.frombuffer(b" ".join(raw.tobytes().split()), dtype=np.uint8), names


def _padded(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All texts with ``ORDER`` marks before and one after each; where each begins."""
    lead, last = np.full(ORDER, END, dtype=np.uint8), np.full(1, END, dtype=np.uint8)
    joined = np.concatenate([part for text in texts for part in (lead, text, last)])
    return joined, np.cumsum([0] + [len(t) + ORDER + 1 for t in texts])


def _chunks(texts: list) -> Iterator[tuple[list[np.ndarray], list[np.ndarray]]]:
    """Normalised texts and their words in chunks of bounded size."""
    bodies, words, size = [], [], 0
    for text in texts:
        body, names = _normal(text)
        bodies.append(body)
        words.append(names)
        size += len(body)
        if size >= 4 * symbols.CHUNK:
            yield bodies, words
            bodies, words, size = [], [], 0
    if bodies:
        yield bodies, words


def _grams(bodies: list[np.ndarray]) -> np.ndarray:
    """Every byte, lowest, below the ``ORDER`` bytes before it, the nearest highest."""
    joined, begin = _padded(bodies)
    size = len(joined) - ORDER
    code = joined[ORDER:].astype(np.int64)
    for i in range(ORDER):
        code |= joined[i : i + size].astype(np.int64) << 8 * (i + 1)
    inside = np.ones(size, dtype=bool)
    for i in range(ORDER):
        inside[begin[1:-1] - ORDER + i] = False
    return code[inside]


def _distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different codes in order of appearance, and which of them stands at each place."""
    found = pa.array(codes).dictionary_encode()
    return found.dictionary.to_numpy(), found.indices.to_numpy()


def _starts(codes: np.ndarray) -> np.ndarray:
    """Where each different code begins in a sorted array."""
    return np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else np.zeros(0, dtype=np.int64)


def _sorted(codes: np.ndarray) -> np.ndarray:
    """Different codes in ascending order."""
    codes = np.sort(codes)
    return codes[_starts(codes)]


def _counted(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different codes and how often each occurs."""
    codes = np.sort(codes)
    first = _starts(codes)
    return codes[first], np.diff(np.append(first, len(codes)))


def _summed(codes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different codes with the sum of their counts; fast if the codes consist of sorted runs."""
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = _starts(codes)
    return codes[first], np.add.reduceat(times[order], first) if len(first) else times[:0]


def _dealt(codes: np.ndarray, n_parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of different codes by part, the parts that occur, and where each begins."""
    part = (symbols.mixed((codes >> 8 * (ORDER + 1 - NEAR)).view(np.uint64)) % np.uint64(n_parts)).astype(np.min_scalar_type(n_parts))
    order = np.lexsort((codes, part))
    parts, begin = np.unique(part[order], return_index=True)
    return order, parts, np.append(begin, len(codes))


def _packed(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on: sorted codes compress well so."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _opened(packed: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(size, len(planes) // size).T).view(kind).ravel()


def _unpacked(column: pa.ChunkedArray | pa.Array, kind: type = np.int64) -> np.ndarray:
    """Values of all rows of a packed column, one after the other."""
    return np.concatenate([np.zeros(0, dtype=kind), *(_opened(x, kind) for x in column.to_pylist())])


def parts_for(docs: DataFrame, text: str = "text") -> int:
    """Number of parts that keeps each one's size when the training text grows."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
    return max(PARTS, -(-size // PART_BYTES))


def count_training(docs: DataFrame, n_parts: int, text: str = "text") -> DataFrame:
    """Packed counts of all words (part ``WORDS``) and of all bytes after their contexts."""

    def merged(counts: list) -> list:
        return [_summed(*(np.concatenate(x) for x in zip(*counts, strict=True)))]

    def rows(grams: list, words: list) -> pa.RecordBatch:
        [(codes, times)], [(names, uses)] = merged(grams), merged(words)
        order, parts, begin = _dealt(codes, n_parts)
        spans = [order[a:b] for a, b in zip(begin[:-1], begin[1:], strict=True)]
        return pa.RecordBatch.from_arrays([
            pa.array([WORDS, *parts.tolist()], pa.int32()),
            pa.array([_packed(names), *(_packed(codes[x]) for x in spans)], pa.binary()),
            pa.array([_packed(uses), *(_packed(times[x]) for x in spans)], pa.binary()),
        ], names=["part", "codes", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, words, size = [], [], 0
        for batch in slices(batches):
            for bodies, own in _chunks(batch.column(0).to_pylist()):
                for kept, codes in ((grams, _grams(bodies)), (words, np.concatenate([*own, np.full(len(own), END_WORD)]))):
                    kept.append(_counted(codes))
                    size += len(kept[-1][0])
            if size >= 6 * symbols.CHUNK:
                grams, words = merged(grams), merged(words)
                size = len(grams[0][0]) + len(words[0][0])
                if size >= 3 * symbols.CHUNK:
                    yield rows(grams, words)
                    grams, words, size = [], [], 0
        if grams:
            yield rows(grams, words)

    return docs.select(F.col(text).alias("body")).mapInArrow(run, "part int, codes binary, times binary")


def _total(packed: DataFrame, mask: int = -1) -> DataFrame:
    """Sum packed counts by code, of which only the bits in ``mask`` count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            codes, times = (_unpacked(batch.column(i)) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in _summed(codes & mask, times)], names=["code", "n"])

    return packed.select("codes", "times").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def _context(order: int) -> int:
    """Bits of a code that hold the nearest ``order`` bytes of the context."""
    return -1 << 8 * (ORDER + 1 - order)


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of wanted values in a sorted array, and whether they are there."""
    if not len(known):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


def byte_costs(near: tuple[np.ndarray, np.ndarray], far: tuple[np.ndarray, np.ndarray], asked: np.ndarray) -> np.ndarray:
    """log10 probability of each asked code's byte after its context.

    ``far`` has the codes and counts of the part to which the asked codes
    belong, ``near`` those of all parts, cut to contexts shorter than ``NEAR``.
    Escapes follow method C: with d different bytes after t in all, a known byte
    seen n times gets n/(t+d) and an escape d/(t+d), both after exclusion.
    """
    known = {ORDER: _summed(*far), NEAR - 1: _summed(*near)}
    for k in range(ORDER - 1, -1, -1):
        if k not in known:
            codes, times = known[k + 1]
            known[k] = _summed(codes & (_context(k) | 255), times)
    levels, below = [], None
    for k in range(ORDER + 1):
        pairs, n = known[k]
        contexts = pairs & _context(k)
        first = _starts(contexts)
        contexts = contexts[first]
        sums, kinds = (np.add.reduceat(n, first) if len(n) else n), np.diff(np.append(first, len(pairs)))
        # What the next shorter context knows of the bytes that this one rules out.
        ruled = np.zeros(len(first), dtype=np.int64)
        if k and len(n):
            ruled = np.add.reduceat(below[1][np.searchsorted(below[0], pairs & (_context(k - 1) | 255))], first)
        below = pairs, n
        levels.append((pairs, n, contexts, sums, kinds, ruled))
    cost = np.zeros(len(asked))
    left, out, kinds_out = np.arange(len(asked)), np.zeros(len(asked), dtype=np.int64), np.zeros(len(asked), dtype=np.int64)
    for k in range(ORDER, -1, -1):
        pairs, n, contexts, sums, kinds, ruled = levels[k]
        at, known = _find(contexts, asked[left] & _context(k))
        here, at = left[known], at[known]
        rest, others = sums[at] - out[here], kinds[at] - kinds_out[here]
        place, hit = _find(pairs, asked[here] & (_context(k) | 255))
        cost[here[hit]] += np.log10(n[place[hit]] / (rest + others)[hit])
        escaped = ~hit & (others > 0)
        cost[here[escaped]] += np.log10(others[escaped] / (rest + others)[escaped])
        out[here], kinds_out[here] = ruled[at], kinds[at]
        done = np.zeros(len(asked), dtype=bool)
        done[here[hit]] = True
        left = left[~done[left]]
    cost[left] -= np.log10(max(1, 256 - len(levels[0][0])))
    return cost


def score_bytes(texts: DataFrame, trained: DataFrame, n_parts: int) -> DataFrame:
    """log10 probability of each text and its end, by ``row_id``.

    ``texts`` has packed normalised bodies in chunks; ``trained`` comes from
    :func:`count_training` with the same number of parts.
    """
    trained = trained.where(F.col("part") != WORDS)
    few = _total(trained, _context(NEAR - 1) | 255).toPandas()
    sent = texts.sparkSession.sparkContext.broadcast((few["code"].to_numpy(dtype=np.int64), few["n"].to_numpy(dtype=np.int64)))

    def grams(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The codes of all bytes of some texts, and where each text begins."""
        for part in table.select(["body"]).combine_chunks().to_batches(2 * ROWS):
            own = [_opened(x, np.uint8) for x in part.column(0).to_pylist()]
            yield _grams(own), np.cumsum([0] + [len(x) + 1 for x in own[:-1]])

    def ask(table: pa.Table) -> pa.Table:
        codes = _sorted(np.concatenate([_sorted(codes) for codes, _ in grams(table)]))
        order, parts, begin = _dealt(codes, n_parts)
        packed = [_packed(codes[order[a:b]]) for a, b in zip(begin[:-1], begin[1:], strict=True)]
        chunk = [table.column("chunk")[0].as_py()] * len(parts)
        release()
        return pa.table({"part": pa.array(parts, pa.int32()), "chunk": pa.array(chunk, pa.int64()), "codes": pa.array(packed, pa.binary())})

    def answer(known: pa.Table, asked: pa.Table) -> pa.Table:
        codes = [_unpacked(asked.column("codes").slice(i, 1)) for i in range(len(asked))]
        found = _sorted(np.concatenate([np.zeros(0, dtype=np.int64), *codes]))
        costs = byte_costs(sent.value, (_unpacked(known.column("codes")), _unpacked(known.column("times"))), found).astype(np.float32)
        packed = [_packed(costs[np.searchsorted(found, x)]) for x in codes]
        release()
        return pa.table({"chunk": asked.column("chunk"), "part": asked.column("part"), "costs": pa.array(packed, pa.binary())})

    def add_up(table: pa.Table, answers: pa.Table) -> pa.Table:
        own = [(*_distinct(codes), begin) for codes, begin in grams(table)]
        known = _sorted(np.concatenate([codes for codes, _, _ in own]))
        costs = np.zeros(len(known))
        costs[_dealt(known, n_parts)[0]] = _unpacked(answers.sort_by("part").column("costs"), np.float32)
        scores = []
        for codes, at, begin in own:
            # Looking codes up in ascending order is many times faster.
            order = np.argsort(codes)
            cost = np.zeros(len(codes))
            cost[order] = costs[np.searchsorted(known, codes[order])]
            scores.append(np.add.reduceat(cost[at], begin))
        release()
        return pa.table({"row_id": table.column("row_id"), "score": pa.array(np.concatenate(scores))})

    texts = texts.select("chunk", "row_id", "body")
    asked = texts.groupBy("chunk").applyInArrow(ask, "part int, chunk long, codes binary")
    answers = trained.groupBy("part").cogroup(asked.groupBy("part")).applyInArrow(answer, "chunk long, part int, costs binary")
    return texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(add_up, "row_id long, score double")


def held_out(doc_id: str) -> F.Column:
    """A seventh of the documents, by a checksum of the id, never teaches the model."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 7 == 2


def score_texts(docs: DataFrame, training: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Score every text with a byte model and word counts learnt from ``training``.

    Returns the ``keep`` columns, ``n_tokens`` (words and one end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability if words were independent, with one added to each count) and
    ``score`` (log10 probability under the byte model).

    Texts are taken as lower-cased words joined by single spaces; a null is
    empty and consists of its end alone. Repeated rows are scored each. Kept
    columns may have any name but those of the new ones.
    """
    spark = docs.sparkSession
    n_parts = parts_for(training, text)
    trained = stored(count_training(training, n_parts, text))
    own = [f"own_{i}" for i in range(len(keep))]
    docs = docs.select(*[F.col(f"`{c}`").alias(name) for c, name in zip(keep, own, strict=True)], F.col(text).alias("text"))
    counts = stored(_total(trained.where(F.col("part") == WORDS)))
    n_all, n_kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    often = counts.where(F.col("n") >= max(1.0, n_all * WORD_SHARE)).toPandas().sort_values("code")
    names, times = often["code"].to_numpy(dtype=np.int64), often["n"].to_numpy(dtype=np.float64)
    sent = spark.sparkContext.broadcast((names, np.log10(times + 1)))

    def make() -> Callable[[list], list]:
        known, logs = sent.value
        task, size = TaskContext.get().partitionId() << 32, 0

        def compute(texts: list) -> list:
            nonlocal size
            tokens, found, base, rare, chunk, clean = [], [], [], [], [], []
            for bodies, words in _chunks(texts):
                for body in bodies:
                    chunk.append(task + size // TOGETHER)
                    clean.append(_packed(body))
                    size += len(body) + 1
                for own in words:
                    own = np.append(own, END_WORD)
                    at = np.minimum(np.searchsorted(known, own), max(0, len(known) - 1))
                    hit = known[at] == own if len(known) else np.zeros(len(own), dtype=bool)
                    tokens.append(len(own))
                    found.append(int(hit.sum()))
                    base.append(float(logs[at[hit]].sum()))
                    rare.append(own[~hit])
            return [tokens, found, base, rare, chunk, clean]

        return compute

    fields = "n_tokens long, n_often long, often_score double, rare array<long>, chunk long, body binary"
    scored = map_texts(docs, "text", own, fields, make)
    # Rows are numbered once and written, so a lost executor can't renumber them.
    scored = stored(scored.withColumn("row_id", F.monotonically_increasing_id()))
    seldom = counts.where(F.col("n") < max(1.0, n_all * WORD_SHARE))
    rare = scored.select("row_id", F.explode("rare").alias("code")).join(seldom, "code")
    rare = rare.groupBy("row_id").agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_score"))
    whole = F.coalesce("often_score", F.lit(0.0)) + F.coalesce("rare_score", F.lit(0.0)) - F.col("n_tokens") * float(np.log10(n_all + n_kinds + 1))
    return scored.drop("rare", "chunk", "body").join(rare, "row_id", "left").join(score_bytes(scored, trained, n_parts), "row_id").select(
        *[F.col(name).alias(c) for name, c in zip(own, keep, strict=True)], "n_tokens", (F.col("n_often") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(n_all).cast("long").alias("train_tokens"), whole.alias("base_score"), "score",
    )


def text_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: whether it was held out, its known words and both scores."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text").withColumn("held_out", held_out("doc_id"))
    return score_texts(docs, docs.where("not held_out"), ["doc_id", "held_out"])
