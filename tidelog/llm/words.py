"""Words of whole texts as 64-bit hashes, computed on Arrow columns with numpy.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  Hashing a whole column at once
keeps Python loops to one step per text, so every operator that works on words
can afford to read texts whole.  Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; one longer text is worked on alone.
SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
FOLD = np.arange(256, dtype=np.uint8)
FOLD[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(FOLD.astype(np.uint64) + np.uint64(1))


def _power_table(base: np.uint64, size: int) -> np.ndarray:
    """The first powers of ``base``; kept for the next slice, unless a very long text needs more of them."""
    if len(_powers[base]) >= size:
        return _powers[base][:size]
    steps = np.full(max(size, SLICE_BYTES), base, np.uint64)
    steps[0] = 1
    table = np.cumprod(steps, dtype=np.uint64)
    if size <= SLICE_BYTES:
        _powers[base] = table
    return table[:size]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (plus the end)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[starts[0]:starts[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, starts - starts[0]


def slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Neighbouring texts of at most ``limit`` bytes together, with the row each slice starts at."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield at, texts.slice(at, stop - at)
        at = stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text, in order, and the number of words of each text."""
    raw, offsets = text_bytes(texts)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    inside = ~IS_SPACE[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[raw] * _power_table(_BASE, len(raw)), out=sums[1:])
    words = (sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(raw))[starts]
    words = mix(words + (ends - starts).astype(np.uint64))
    return words, np.diff(np.searchsorted(starts, offsets))


def shingles(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words; a shorter text's whole word sequence is its only run."""
    if not len(words):
        return words, counts
    text_end = np.repeat(np.cumsum(counts), counts)
    at = np.arange(len(words))
    first = np.zeros(len(words), bool)
    first[(np.cumsum(counts) - counts)[counts > 0]] = True
    at = at[(at + size <= text_end) | first]
    stop = text_end[at]
    runs = np.zeros(len(at), np.uint64)
    for step in range(size):
        here = np.minimum(at + step, len(words) - 1)
        runs = np.where(at + step < stop, mix(runs * _BASE + words[here]), runs)
    ends = np.cumsum(counts)
    return runs, np.diff(np.searchsorted(at, np.concatenate([[0], ends])))


def distinct(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values sorted and without repeats."""
    if not len(values):
        return values, counts
    values = values.copy()
    ends = np.cumsum(counts)
    keep = np.ones(len(values), bool)
    for start, end in zip((ends - counts).tolist(), ends.tolist()):
        values[start:end].sort()
    keep[1:] = values[1:] != values[:-1]
    keep[(ends - counts)[counts > 0]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return values[keep], kept[ends] - kept[ends - counts]


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each text's values; integer sums wrap, texts without values give 0."""
    sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=sums[1:])
    ends = np.cumsum(counts)
    return sums[ends] - sums[ends - counts]
