"""Vectorised word hashing over Arrow text columns.

Words are maximal runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z count as a-z.  Texts are handled in
slices of a few megabytes (a longer text is a slice of its own), so memory
does not grow with the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
BLANKS = b" \t\n\x0b\x0c\r"

_rng = np.random.default_rng(20240229)
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_IS_BLANK = np.zeros(256, bool)
_IS_BLANK[list(BLANKS)] = True
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if len(known) <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins (one more entry for the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, starts, data = texts.buffers()
    if starts is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about SLICE_BYTES: first row, bytes, and each text's start in them."""
    data, starts = utf8(texts)
    row, n = 0, len(starts) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[starts[row] : starts[end]], starts[row : end + 1] - starts[row]
        row = end


def prefix_sums(data: np.ndarray, table: np.ndarray = _BYTE) -> np.ndarray:
    """Running polynomial sums; ``span_hash`` takes the hash of any stretch from them."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the stretches [start, end); equal bytes give equal hashes anywhere."""
    inverse = powers(_INVERSE, len(sums))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_spans(data: np.ndarray, starts: np.ndarray, is_blank: np.ndarray = _IS_BLANK) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word; words do not cross the text starts.

    ``is_blank`` says for each byte value whether it separates words.
    """
    blank = np.ones(len(data) + 2, bool)
    blank[1:-1] = is_blank[data]
    inner = starts[1:-1]
    begins = ~blank[1:-1] & blank[:-2]
    ends = ~blank[1:-1] & blank[2:]
    begins[inner[inner < len(data)]] |= ~blank[1:-1][inner[inner < len(data)]]
    before = inner[(inner > 0) & (inner < len(data))] - 1
    ends[before] |= ~blank[1:-1][before]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of each text's first word (one more entry for the end)."""
    begins, ends = word_spans(data, starts)
    return span_hash(prefix_sums(data, _FOLDED), begins, ends), np.searchsorted(begins, starts)


def shingles(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words of a text, with each text's first index.

    A text of fewer words has its whole sequence as its one shingle; a text without words has none.
    """
    counts = np.diff(firsts)
    out = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(out)])
    at = np.arange(offsets[-1]) + np.repeat(firsts[:-1] - offsets[:-1], out)
    end = np.repeat(firsts[1:], out)
    total = np.zeros(len(at), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        value = padded[at + k]
        if len(at) and (counts < size).any():
            value = np.where(at + k < end, value, np.uint64(0))
        total = mix(total + value + np.uint64(k + 1))
    return total, offsets


def grouped_unique(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of every group, and the groups' new offsets."""
    groups = [np.unique(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    sizes = [len(g) for g in groups]
    flat = np.concatenate(groups) if groups else np.zeros(0, np.uint64)
    return flat, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
