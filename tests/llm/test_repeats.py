"""Repeated bytes and words against a plain count of all windows."""

import hashlib
import random
from collections import Counter

import pytest

from visitlens.llm import repeats, substring_dedup, suffix_dedup


def texts() -> list:
    """Made-up documents: shared passages, copies, near copies, periods, edges."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared, other = prose(60), prose(45)
    out = [prose(120) for _ in range(6)]
    out += [f"{prose(30)} {shared} {prose(40)}" for _ in range(4)] + [f"{shared} {other}", other, other, f"x{other}"]
    near = prose(150).split(" ")
    for i in range(6):
        changed = list(near)
        changed[rng.randrange(150)] = f"q{i}"
        out.append("\n".join(changed))
    out += ["", None, " \t\n", "a", "ab " * 200, "ab " * 200, "z" * 900, "y" * 200, prose(5), prose(5) + " " + shared[:230], f"{other} {other}"]
    return out


def covered(sequence, counts: Counter, window: int) -> list[bool]:
    gone = [False] * len(sequence)
    for i in range(len(sequence) - window + 1):
        if counts[tuple(sequence[i : i + window])] > 1:
            gone[i : i + window] = [True] * window
    return gone


def windows(sequences, window: int) -> Counter:
    return Counter(tuple(s[i : i + window]) for s in sequences for i in range(len(s) - window + 1))


@pytest.mark.parametrize("window", [200, 64, 33])
def test_bytes_match_a_count_of_all_windows(spark, window):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, core string").repartition(3)
    got = repeats.with_key(docs, "text").join(suffix_dedup.remove_repeated_bytes(docs, window=window), repeats.KEY)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got.collect()}
    raw = [(t or "").encode() for _, t in rows]
    counts = windows(raw, window)
    for (i, _), body in zip(rows, raw, strict=True):
        gone = covered(body, counts, window)
        kept = bytes(b for b, g in zip(body, gone, strict=True) if not g)
        spans = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        assert got[i] == (len(body), sum(gone), spans, hashlib.sha256(kept).hexdigest()), i


@pytest.mark.parametrize("window", [35, 8, 3])
def test_words_match_a_count_of_all_windows(spark, window):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = repeats.with_key(docs, "text").join(substring_dedup.remove_repeated_words(docs, window=window), repeats.KEY)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text, r.kept_sha256) for r in got.collect()}
    split = [(t or "").encode().split() for _, t in rows]
    counts = windows(split, window)
    for (i, _), words in zip(rows, split, strict=True):
        gone = covered(words, counts, window)
        kept = b" ".join(w for w, g in zip(words, gone, strict=True) if not g)
        assert got[i][:2] == (len(words), sum(gone)) and got[i][3] == hashlib.sha256(kept).hexdigest(), i
        assert got[i][2].encode().split() == kept.split(), i


def test_documents_without_repeats_stay_as_written(spark):
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [(1, "Own\n\n text.  ", 3), (2, f"One\t{passage} two\n three", 4), (3, f"{passage}\n", 5), (4, None, 6), (5, "", None)]
    docs = spark.createDataFrame(rows, "key_a long, text string, kept_text int")
    got = {r.key_a: (r.text, r.kept_text) for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert got == {1: ("Own\n\n text.  ", 3), 2: ("One\ttwo\n three", 4), 4: (None, 6), 5: ("", None)}


def test_long_texts_are_cut_without_losing_windows(spark, monkeypatch):
    """Pieces far shorter than a text give the same answer."""
    import visitlens.llm.symbols as symbols

    shared = "".join(random.Random(1).choice("abcdef ") for _ in range(3000))
    codes = [repeats.byte_codes(x.encode()) for x in ("p" + shared, shared + "s")]
    monkeypatch.setattr(symbols, "CHUNK", 100)
    starts = [(o, f + i) for _, owner, offset, begin in symbols.pieces(codes, 50) for o, f, a, b in zip(owner, offset, begin[:-1], begin[1:], strict=True) for i in range(b - a - 49)]
    assert sorted(starts) == [(o, i) for o in (0, 1) for i in range(2952)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_dedup.remove_repeated_bytes(docs).count() == 0
    assert substring_dedup.remove_repeated_words(docs).count() == 0
