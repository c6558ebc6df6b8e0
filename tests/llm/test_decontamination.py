"""Benchmark words against a plain search for every window."""

import random

import pytest

from visitlens.llm import decontamination as dc


def plain(items: dict, words: list, window: int) -> tuple[int, list]:
    hit, found = [False] * len(words), set()
    for item, body in items.items():
        size = min(window, len(body))
        for j in range(len(body) - size + 1 if size else 0):
            for i in range(len(words) - size + 1):
                if words[i : i + size] == body[j : j + size]:
                    hit[i : i + size] = [True] * size
                    found.add(item)
    return sum(hit), sorted(map(str, found))


@pytest.mark.parametrize("block_words", [100_000, 12])
def test_hits_match_a_plain_search(spark, monkeypatch, block_words):
    monkeypatch.setattr(dc, "BLOCK_WORDS", block_words)
    rng = random.Random(5)
    prose = lambda n: [rng.choice("abc") if rng.random() < 0.9 else rng.choice(["É", "x9"]) for _ in range(n)]
    items = {i: prose(rng.choice([1, 2, 3, 4, 5, 9, 14])) for i in range(1, 14)} | {20: []}
    docs = [prose(rng.randint(0, 60)) for _ in range(60)]
    frame = spark.createDataFrame([(i, ", ".join(d) + "!", "x") for i, d in enumerate(docs)] + [(99, None, "y")], "doc_id long, text string, n_hit string")
    bench = spark.createDataFrame([(i, " ".join(t).upper()) for i, t in items.items()] * 2 + [(50, None)], "item_id long, text string")
    got = {r.doc_id: r for r in dc.find_benchmark_words(frame, bench, ["doc_id"], window=5).collect()}
    for i, words in enumerate(docs):
        assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == (len(words), *plain(items, words, 5)), i
        assert len(dc.words_of(got[i].clean_text)) == got[i].n_words - got[i].n_hit
    assert got[99].n_words == 0 and got[99].clean_text is None


def test_passages_are_cut_and_clean_rows_stay(spark):
    item = "one two three four five six seven eight nine ten eleven"
    rows = [(1, "Nothing here.", 5), (2, f"Before, {item.title()}; after it all of these words stay in place as they were.", 6), (3, f"{item}.", 7), (4, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, clean_text int")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = {r.doc_id: (r.text, r.clean_text) for r in dc.remove_benchmark_passages(docs, bench).collect()}
    assert got == {1: ("Nothing here.", 5), 2: ("Before, ; after it all of these words stay in place as they were.", 6), 4: (None, None)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert dc.find_benchmark_words(docs, none, ["doc_id"]).first().n_hit == 0
    assert dc.remove_benchmark_passages(docs.limit(0), none).count() == 0
