"""Count the tokens of texts without encoding them whole.

A sentencepiece model whose pieces hold white space only at their start never
joins symbols across the start of a word. A text therefore has as many tokens as
its pre-tokens (a word with the spaces before it) one by one. Most are frequent
ones, whose lengths every task gets as a small table; a task encodes any other
pre-token once and remembers it. Texts stay where they are.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import symbols
from visitlens.llm.rows import map_texts, slices
from visitlens.llm.stored import stored

#: A pre-token is frequent if it is at least one in this many; there are at most as many of them.
FREQUENT = 200_000
#: Pre-tokens that a task counts or remembers at once.
CACHED = 300_000
#: Characters of the longest pre-token worth remembering.
LONGEST = 64
#: Tokens beyond which a text is over the limit.
LIMIT = 4096

#: The character that stands for a space in pieces; in a text it acts like one.
_SPACE = "▁"
_SPACED = re.compile(r" ( *[^ ]*)")


def pre_tokens(text: str) -> list[str]:
    """Cut a text before each run of spaces; the first space of a run is left out.

    The model puts a space before every text, so each part, encoded by itself,
    gets its first space back.
    """
    text = text.replace(_SPACE, " ")
    if text.startswith(" ") or "  " in text:
        return _SPACED.findall(" " + text)
    return text.split(" ")


class PieceLengths(dict):
    """Tokens per pre-token: known ones by lookup, others encoded once and remembered."""

    def __init__(self, model: bytes, known: dict[str, int] | None = None) -> None:
        super().__init__(known or {})
        self.encode = sentencepiece.SentencePieceProcessor(model_proto=model).encode
        self.known = known or {}

    def __missing__(self, part: str) -> int:
        # A space at the end of a text has nothing behind it, which encodes to no tokens.
        n = len(self.encode(part)) if part else 1
        if len(part) <= LONGEST:
            if len(self) >= CACHED:
                self.clear()
                self.update(self.known)
            self[part] = n
        return n

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; none for a null."""
        return sum(map(self.__getitem__, pre_tokens(text))) if text else 0


def check_model(model: bytes) -> None:
    """Raise unless texts may be cut before spaces without changing their tokens."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    sample = " a  b ﬁ é "
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    if processor.normalize(sample) != (" " + sample).replace(" ", _SPACE) or any(_SPACE in p.lstrip(_SPACE) for p in pieces):
        raise ValueError("the model changes texts or has pieces that span words")


def frequent_pre_tokens(docs: DataFrame, text: str = "text", size: int = FREQUENT) -> list[str]:
    """Pre-tokens that are at least one in ``size`` over all texts, nearly.

    A task counts its pre-tokens in a table of bounded size, dropping rare ones
    when it is full, and hands on only those that are frequent in its own texts.
    What is missed here costs time later, never a right count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        total = 0
        for batch in slices(batches):
            for body in batch.column(0).to_pylist():
                parts = pre_tokens(body) if body else []
                total += len(parts)
                seen.update(parts)
            if len(seen) > CACHED:
                seen = Counter(dict(seen.most_common(CACHED // 2)))
        top = {part: n for part, n in seen.items() if len(part) <= LONGEST and 4 * n * size >= total}
        # The row without a pre-token carries the total.
        yield pa.RecordBatch.from_arrays([pa.array([*top, None], pa.string()), pa.array([*top.values(), total], pa.int64())], names=["part", "n"])

    found = docs.select(F.col(text).alias("body")).mapInArrow(count, "part string, n long")
    sums = stored(found.groupBy("part").agg(F.sum("n").alias("n")))
    total = sums.where("part is null").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    return [r.part for r in sums.where(F.col("part").isNotNull() & (F.col("n") * size >= total)).collect()]


def count_tokens(docs: DataFrame, model_path: str, keep: list[str], text: str = "text") -> DataFrame:
    """Return the ``keep`` columns, ``n_bytes`` (UTF-8) and ``n_tokens`` of each text.

    ``model_path`` names a sentencepiece model, which only the driver reads. Counts equal those of
    encoding each whole text without begin or end tokens; strings that look like
    special tokens are ordinary text. Null and empty texts have none. Every row
    comes back, repeated ones too.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    check_model(model)
    lengths = PieceLengths(model)
    known = {part: lengths[part] for part in frequent_pre_tokens(docs, text)}
    shared = docs.sparkSession.sparkContext.broadcast((model, known))

    def make() -> Callable[[list], list]:
        lengths = PieceLengths(*shared.value)

        def compute(texts: list) -> list:
            return [[len(symbols.as_bytes(x)) for x in texts], [lengths.count(x) for x in texts]]

        return compute

    return map_texts(docs, text, keep, "n_bytes long, n_tokens long", make)


def document_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its bytes, its tokens, and whether they exceed :data:`LIMIT`.

    ``tokenizer_dir`` defaults to the folder that ``TOKENIZER_DIR`` names.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(docs, model, ["doc_id"]).withColumn("over_limit", F.col("n_tokens") > LIMIT)
