"""Find and cut benchmark passages in training documents with a suffix automaton.

One automaton recognises every run of words of the benchmark items. Documents
stream through it word by word; the state tells how many of the last words form
such a run. Whenever the run is long enough, its words are marked.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import symbols
from visitlens.llm.rows import map_texts

WINDOW = 10
#: Share of a document's words beyond which it goes as a whole.
MAX_COVERAGE = 0.5
#: Benchmark words in one automaton; larger benchmarks are matched in blocks.
BLOCK_WORDS = 100_000
#: Largest benchmark, in words, that is sent to the tasks.
MAX_WORDS = 20_000_000

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
# Letters, digits and everything beyond ASCII are word bytes; A-Z in lower case.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of a text without punctuation; none for a null."""
    return symbols.as_bytes(text).translate(_WORDS).split()


class ItemAutomaton:
    """Suffix automaton over the word sequences of several items."""

    def __init__(self, items: list[tuple[object, list[bytes]]], window: int) -> None:
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: list[set] = [set()]
        self.ends: list[set] = [set()]
        for item, words in items:
            last = 0
            path = []
            for word in words:
                last = self._extend(last, word)
                path.append(last)
            if words and len(words) < window:
                self.ends[last].add((len(words), item))
            for state in path:
                while state > 0 and item not in self.items[state]:
                    self.items[state].add(item)
                    state = self.link[state]
        self.seen: dict[tuple[int, int], tuple[int, frozenset]] = {}

    def _add(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        self.items.append(set())
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, onto: int) -> int:
        """Give the shorter strings of ``onto`` a state of their own."""
        copy = self._add(self.length[state] + 1, dict(self.next[onto]), self.link[onto])
        self.items[copy] |= self.items[onto]
        # A short item ends in the state that holds its full length.
        self.ends[copy] = {e for e in self.ends[onto] if e[0] <= self.length[copy]}
        self.ends[onto] -= self.ends[copy]
        self.link[onto] = copy
        while state >= 0 and self.next[state].get(word) == onto:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new, state = self._add(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            onto = self.next[state][word]
            self.link[new] = onto if self.length[onto] == self.length[state] + 1 else self._split(state, word, onto)
        return new

    def _matched(self, state: int, length: int) -> tuple[int, frozenset]:
        """Words covered by windows that end here, and the items they belong to."""
        covered, items = 0, set()
        while state > 0:
            if length >= self.window > self.length[self.link[state]]:
                covered, items = self.window, items | self.items[state]
            for size, item in self.ends[state]:
                if size <= length:
                    covered = max(covered, size)
                    items.add(item)
            state = self.link[state]
            length = min(length, self.length[state])
        return covered, frozenset(items)

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Spans of hit words, in order and apart, and the items found."""
        spans: list[tuple[int, int]] = []
        items: set = set()
        state = length = 0
        following, links, lengths, seen, window = self.next, self.link, self.length, self.seen, self.window
        for at, word in enumerate(words, 1):
            to = following[state].get(word)
            while to is None and state:
                state = links[state]
                length = lengths[state]
                to = following[state].get(word)
            if to is None:
                continue
            state, length = to, length + 1
            key = (state, min(length, window))
            found = seen.get(key)
            if found is None:
                found = seen[key] = self._matched(state, length)
            if found[0]:
                begin = at - found[0]
                while spans and begin <= spans[-1][1]:
                    begin = min(begin, spans.pop()[0])
                spans.append((begin, at))
                items |= found[1]
        return spans, items


def _blocks(benchmark: DataFrame, item_id: str, text: str, window: int) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Benchmark items in blocks of bounded size."""
    block, size, total = [], 0, 0
    for item, body in benchmark.select(item_id, text).distinct().toLocalIterator():
        words = words_of(body)
        total += len(words)
        if total > MAX_WORDS:
            raise ValueError(f"the benchmark has more than {MAX_WORDS} words; match it in parts")
        # An item longer than a block is cut with an overlap, which keeps its windows.
        for at in range(0, max(1, len(words) - window + 1), BLOCK_WORDS):
            part = words[at : at + BLOCK_WORDS + window - 1]
            block.append((item, part))
            size += len(part)
            if size >= BLOCK_WORDS:
                yield block
                block, size = [], 0
    if block:
        yield block


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sort spans and merge those that meet."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def _cut(text: str, spans: list[tuple[int, int]]) -> str:
    """Text without the words of the spans and what stands between them."""
    raw = symbols.as_bytes(text)
    places = [m.span() for m in _WORD.finditer(raw)]
    at, parts = 0, []
    for begin, end in spans:
        parts.append(raw[at : places[begin][0]])
        at = places[end - 1][1]
    return b"".join([*parts, raw[at:]]).decode("utf-8", "surrogatepass")


def _scanner(blocks: list, window: int) -> Callable[[], Callable[[list], list]]:
    """Per text: words, hit words, item ids, and the text without the hit spans."""

    def make() -> Callable[[list], list]:
        only = ItemAutomaton(blocks[0].value, window) if len(blocks) == 1 else None

        def compute(texts: list) -> list:
            split = [words_of(x) for x in texts]
            spans: list[list] = [[] for _ in texts]
            items: list[set] = [set() for _ in texts]
            for block in blocks:
                automaton = only or ItemAutomaton(block.value, window)
                for i, words in enumerate(split):
                    found, named = automaton.scan(words)
                    if found:
                        spans[i] += found
                        items[i] |= named
            spans = [_joined(s) if len(blocks) > 1 else s for s in spans]
            hit = [sum(b - a for a, b in s) for s in spans]
            named = [sorted(str(x) for x in i if x is not None) for i in items]
            clean = [_cut(x, s) if s else x for x, s in zip(texts, spans, strict=True)]
            return [[len(w) for w in split], hit, named, clean]

        return compute

    return make


def find_benchmark_words(
    docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = WINDOW
) -> DataFrame:
    """Mark the words of documents that stand in a ``window``-word run of a benchmark item.

    Returns the ``keep`` columns, ``n_words``, ``n_hit``, ``item_ids`` (sorted
    as strings) and ``clean_text`` (the text without the hit spans).

    Items shorter than a window count as one window; items without words and
    null texts match nothing. A null item id marks words but is not listed;
    repeated items count once. Documents stay in place: only the benchmark,
    whose size is checked, is sent to the tasks, in blocks of bounded size.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(b) for b in _blocks(benchmark, item_id, item_text, window)]
    return map_texts(docs, text, keep, "n_words long, n_hit long, item_ids array<string>, clean_text string", _scanner(blocks, window))


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", max_coverage: float = MAX_COVERAGE, window: int = WINDOW) -> DataFrame:
    """Cut benchmark passages out of documents; drop those that mostly consist of them.

    A span goes when it is as long as a window (or a whole shorter item); a
    document goes when such spans cover more than ``max_coverage`` of its words.
    All columns of ``docs`` come back, all other rows unchanged.
    """
    own = [f"own_{i}" for i in range(len(docs.columns))]
    marked = find_benchmark_words(docs.toDF(*own), benchmark, own, own[docs.columns.index(text)], window=window)
    kept = marked.where(F.col("n_hit") <= max_coverage * F.col("n_words"))
    return kept.select(*[F.col("clean_text" if c == text else name).alias(c) for name, c in zip(own, docs.columns, strict=True)])


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words, those found in benchmark items, and which items."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    marked = find_benchmark_words(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"), ["doc_id"])
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
