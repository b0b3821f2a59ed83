"""Hashes of words and word shingles, computed with numpy over the bytes of an Arrow text column.

A word is a run of bytes other than ``\\x20`` and ``\\x09`` to ``\\x0D``; A-Z
count as a-z. UTF-8 never uses those bytes inside a longer character, so this
equals splitting the decoded text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUE = np.random.default_rng(20260101).integers(1, 2**63, 256, np.uint64)
_VALUE[ord("A") : ord("Z") + 1] = _VALUE[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, BLOCK), _powers(_INVERSE, BLOCK)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column back to back, and where each text starts and ends; null counts as empty.

    A slice of a longer column gives its own bytes only, so work and memory follow the slice.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    text = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return text[bounds[0] : bounds[-1]], bounds - bounds[0]


def portions(batch: pa.RecordBatch, column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``size`` bytes of text each, one row at least, so that memory stays bounded."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for lo, hi in zip(cuts, cuts[1:]):
        if hi > lo:
            yield batch.slice(lo, hi - lo)


def _block_end(gap: np.ndarray, bounds: np.ndarray, lo: int) -> int:
    """End of a block from ``lo`` that cuts no word: at a text boundary or after a gap."""
    end, hi = int(bounds[-1]), lo + BLOCK
    if hi >= end:
        return end
    cut = int(bounds[np.searchsorted(bounds, hi, "right") - 1])
    spaces = np.flatnonzero(gap[lo:hi])
    cut = max(cut, lo + int(spaces[-1]) + 1 if len(spaces) else lo)
    while cut <= lo:  # one word longer than a block
        spaces = np.flatnonzero(gap[hi : hi + BLOCK])
        after = int(bounds[np.searchsorted(bounds, hi, "left")])
        cut = min(after, hi + int(spaces[0]) + 1 if len(spaces) else after)
        if cut > hi + BLOCK:
            hi, cut = hi + BLOCK, lo
    return cut


def word_spans(data: np.ndarray, bounds: np.ndarray, gap: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every word in order: a 64-bit hash, its first byte, the byte after it; then the index of each text's first word (with the total at the end).

    ``gap`` says which bytes stand between words, white space by default.
    """
    gap = _SPACE[data] if gap is None else gap
    hashes, starts, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    lo = int(bounds[0])
    while lo < bounds[-1]:
        hi = _block_end(gap, bounds, lo)
        block = data[lo:hi]
        up, down = (_UP, _DOWN) if len(block) <= BLOCK else (_powers(_BASE, len(block)), _powers(_INVERSE, len(block)))
        word = ~gap[lo:hi]
        edges = bounds[np.searchsorted(bounds, lo, "right") : np.searchsorted(bounds, hi, "left")] - lo
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        first[edges] = word[edges]
        last[edges - 1] = word[edges - 1]
        s, e = np.flatnonzero(first), np.flatnonzero(last)
        term = _VALUE[block] * up[: len(block)]
        total = np.cumsum(term, dtype=np.uint64)
        hashes.append(mix((total[e] - total[s] + term[s]) * down[s]))
        starts.append(s + lo)
        ends.append(e + lo + 1)
        lo = hi
    starts = np.concatenate(starts)
    return np.concatenate(hashes), starts, np.concatenate(ends), np.searchsorted(starts, bounds)


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive words; of the whole sequence if it is shorter; none without words."""
    if not len(words):
        return words
    width = min(width, len(words))
    n = len(words) - width + 1
    out = np.full(n, width, np.uint64)
    for i in range(width):
        out = mix(out + words[i : i + n])
    return out


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words (see :func:`windows`)."""
    hashes, _, _, first = word_spans(*text_bytes(column))
    runs = windows(hashes, width)
    return [np.unique(runs[a : b - width + 1] if b - a >= width else windows(hashes[a:b], width)) for a, b in zip(first, first[1:])]
