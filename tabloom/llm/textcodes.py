"""Texts as flat numpy arrays: code points, words and hashes of whole batches.

Spark hands a task its texts in Arrow batches. The functions here turn a batch into
one array of code points with the offset of each text, so that work per character is
a few vectorised passes instead of a Python loop. White space is ``[\\x20\\x09-\\x0D]``
everywhere; a word is a run of anything else.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_U = np.uint64
#: Odd 64-bit multipliers for hashing; any odd numbers with well-spread bits will do.
_M1, _M2, _M3 = _U(0x9E3779B97F4A7C15), _U(0xBF58476D1CE4E5B9), _U(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each 64-bit number over all 64 (a bijection)."""
    x = x.astype(_U, copy=True)
    x ^= x >> _U(30)
    x *= _M2
    x ^= x >> _U(27)
    x *= _M3
    x ^= x >> _U(31)
    return x


def slices(texts: Sequence[str | None], chars: int = 2_000_000) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs ``[a, b)`` of about ``chars`` characters, so that the
    arrays made for a run stay small; a single longer text is a run of its own."""
    a = size = 0
    for i, t in enumerate(texts):
        n = len(t) if t else 0
        if size and size + n > chars:
            yield a, i
            a, size = i, 0
        size += n
    if a < len(texts):
        yield a, len(texts)


def code_points(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts in a row, and the offsets where texts start (one
    more than texts). A missing text is an empty one."""
    texts = [t or "" for t in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)), out=starts[1:])
    return codes, starts


def lower_ascii(codes: np.ndarray) -> np.ndarray:
    """A-Z to a-z; everything else stays."""
    return np.where((codes >= 65) & (codes <= 90), codes + np.uint32(32), codes)


def word_spans(inside: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end offsets of the runs of True in ``inside``; no run crosses the
    start of a text."""
    n = len(inside)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.zeros(n + 1, bool)
    cut[starts] = True
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    begin = np.flatnonzero(inside & (~before | cut[:-1]))
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (~after | cut[1:])) + 1
    return begin, end


def not_space(codes: np.ndarray) -> np.ndarray:
    return (codes != 32) & ((codes < 9) | (codes > 13))


def span_hashes(codes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``codes[begin:end]``; spans are disjoint and in order."""
    if not len(begin):
        return np.zeros(0, _U)
    length = end - begin
    where = np.arange(int(length.sum())) - np.repeat(np.cumsum(length) - length, length)
    power = np.full(int(length.max()), _M1, _U)
    power[0] = 1
    power = np.multiply.accumulate(power)
    chars = codes[np.repeat(begin, length) + where]
    value = (chars.astype(_U) + _U(1)) * _M3
    value ^= value >> _U(29)
    total = np.add.reduceat(value * power[where], np.cumsum(length) - length)
    return mix(total + length.astype(_U))


def ngram_hashes(words: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a text, with the text of each.
    ``words`` are word hashes in reading order and ``doc`` their texts."""
    if len(words) < n:
        return np.zeros(0, _U), np.zeros(0, doc.dtype)
    m = len(words) - n + 1
    h = words[:m].copy()
    for k in range(1, n):
        h = mix(h * _M1 + words[k : k + m])
    same = doc[:m] == doc[n - 1 :]
    return h[same], doc[:m][same]
