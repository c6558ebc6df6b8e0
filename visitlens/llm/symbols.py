"""Vectorised helpers over texts inside tasks: words, 64-bit names, repeated-window runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes that separate words.
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
#: Symbols handled at once; bounds a task's memory whatever the length of a text.
CHUNK = 1 << 20

_ODD_1 = np.uint64(0x9E3779B97F4A7C15)
_ODD_2 = np.uint64(0xBF58476D1CE4E5B9)
_ODD_3 = np.uint64(0x94D049BB133111EB)
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _ODD_2
    x ^= x >> np.uint64(27)
    x *= _ODD_3
    x ^= x >> np.uint64(31)
    return x


def paired(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Name of each ordered pair of names."""
    return mixed(a * _ODD_1 + (b ^ (b >> np.uint64(32))) * _ODD_3 + _ODD_2)


def as_bytes(text: str | None) -> bytes:
    """UTF-8 bytes of a text; a null is empty."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def lowered(raw: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case; all others, accented letters included, stay."""
    return _LOWER[raw]


def word_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in a byte array."""
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~_IS_SPACE[raw]
    edge = np.diff(inside)
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


def word_names(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit name per word: the sum over its bytes of a random value for (byte, place)."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    place = np.arange(len(raw), dtype=np.uint64)
    place[starts[0] :] -= np.repeat(starts, np.diff(np.append(starts, len(raw)))).astype(np.uint64)
    place <<= np.uint64(8)
    place |= raw
    values = mixed((place + np.uint64(1)) * _ODD_1)
    values[_IS_SPACE[raw]] = 0
    return mixed(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64))


def names_at(codes: np.ndarray, lengths: list[int]) -> dict[int, np.ndarray]:
    """Names of all substrings of the given lengths, built by doubling.

    The name of 2k symbols pairs the names of two neighbouring runs of k; a
    length between two powers of two pairs two overlapping runs. Entry i of a
    result names the substring that starts at i.
    """
    found, size, names = {}, 1, codes
    wanted = sorted(lengths)
    while wanted:
        while wanted and wanted[0] < 2 * size:
            n = wanted.pop(0)
            found[n] = names if n == size else paired(names[: len(codes) - n + 1], names[n - size :])
        if wanted:
            names = paired(names[:-size], names[size:]) if len(names) > size else names[:0]
            size *= 2
    return found


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the lowest value in every window of ``width``; the leftmost if equal.

    Values are compared by their upper 40 bits, positions fill the lower 24.
    """
    best = (values & ~np.uint64(0xFFFFFF)) | np.arange(len(values), dtype=np.uint64)
    size = 1
    while 2 * size <= width:
        best = np.minimum(best[:-size], best[size:])
        size *= 2
    if size < width:
        best = np.minimum(best[: len(values) - width + 1], best[width - size :])
    return (best & np.uint64(0xFFFFFF)).astype(np.int64)


def pieces(sequences: list[np.ndarray], window: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Join sequences into chunks of bounded length, cutting long ones with an overlap.

    Yields (codes, owner, offset, begin) per chunk: piece j starts at
    ``begin[j]`` in the chunk and at ``offset[j]`` in sequence ``owner[j]``.
    Every window of ``window`` symbols lies in exactly one piece; sequences
    shorter than a window yield none.
    """
    parts: list[np.ndarray] = []
    owner: list[int] = []
    offset: list[int] = []
    size = 0

    def chunk() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.array([len(p) for p in parts], dtype=np.int64)
        return np.concatenate(parts), np.array(owner), np.array(offset, dtype=np.int64), np.append(0, np.cumsum(lengths))

    for i, codes in enumerate(sequences):
        for at in range(0, len(codes) - window + 1, CHUNK):
            part = codes[at : at + CHUNK + window - 1]
            parts.append(part)
            owner.append(i)
            offset.append(at)
            size += len(part)
            if size >= CHUNK:
                yield chunk()
                parts, owner, offset, size = [], [], [], 0
    if parts:
        yield chunk()
