"""Counts that describe a text: words, symbols, repeated lines and passages."""

from __future__ import annotations

import numpy as np

from visitlens.llm import symbols

#: Words of a window whose recurrence within one text counts as repetition.
REPEAT_WINDOW = 5

FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
SHAPE_FIELDS = "n_chars long, n_upper long, n_digits long, n_marks long, n_lines long, n_distinct long"

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True
_IS_MARK = np.zeros(256, dtype=bool)
_IS_MARK[list(b"!?.,;:")] = True


def _duplicate_lines(body: bytes) -> tuple[int, int]:
    """Lines with a word, and how many of them equal an earlier one."""
    lines = [x for x in body.split(b"\n") if x.strip(b" \t\n\v\f\r")]
    return len(lines), len(lines) - len(set(lines))


def _repeated_words(names: np.ndarray) -> int:
    """Words inside windows that the text holds twice or more."""
    if len(names) <= REPEAT_WINDOW:
        return 0
    windows = symbols.names_at(names, [REPEAT_WINDOW])[REPEAT_WINDOW]
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order].view(np.int64)) == 0
    if not same.any():
        return 0
    first = order[np.append(same, False) | np.append(False, same)]
    edge = np.zeros(len(names) + 1, dtype=np.int64)
    np.add.at(edge, first, 1)
    np.add.at(edge, first + REPEAT_WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edge[:-1])))


def describe(text: str | None) -> tuple[int, ...]:
    """The counts named in :data:`FIELDS` and :data:`SHAPE_FIELDS`; zeros for a null."""
    body = symbols.as_bytes(text)
    if not body:
        return (0,) * 11
    raw = np.frombuffer(body, dtype=np.uint8)
    begin, end = symbols.word_spans(raw)
    names = symbols.word_names(raw, begin, end)
    counts = np.bincount(raw, minlength=256)
    later = int(counts[0x80:0xC0].sum())
    n_lines, n_same = _duplicate_lines(body)
    return (
        len(begin), len(body) - later - int(counts[list(symbols.SPACES)].sum()), int(counts[_IS_SYMBOL].sum()), n_same, _repeated_words(names),
        len(body) - later, int(counts[65:91].sum()), int(counts[48:58].sum()), int(counts[_IS_MARK].sum()), n_lines, len(np.unique(names)),
    )
