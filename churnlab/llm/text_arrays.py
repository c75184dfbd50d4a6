"""Words and shingles of many texts at once, as arrays of 64-bit hashes.

A batch of texts is one array of UTF-8 bytes with offsets. Word hashes come
from running sums of a polynomial over the bytes, so no step loops over words.
Equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text turned into arrays at a time; a longer text is taken alone.
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_ODD = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F], dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        _powers[base] = np.cumprod(np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64), dtype=np.uint64)
    return _powers[base][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * _ODD[0]
    values = (values ^ (values >> np.uint64(27))) * _ODD[1]
    return values ^ (values >> np.uint64(31))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into slices: first row, offsets of its texts, and their bytes.

    Null texts are empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        last = min(last, len(texts))
        yield first, offsets[first: last + 1] - offsets[first], data[offsets[first]: offsets[last]]
        first = last


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


# Bytes that words are made of: all but space and 0x09 to 0x0D.
NOT_SPACE = ~np.isin(np.arange(256), [32, *range(9, 14)])


def word_spans(data: np.ndarray, offsets: np.ndarray,
               word_bytes: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and for each text the number of its first word (plus the total).

    Words are runs, within one text, of bytes that ``word_bytes`` marks.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span, whatever its place in ``data``."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(data)), out=sums[1:])
    back = _powers_of(pow(_BASE, -1, 1 << 64), len(data) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts])


def word_shingles(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of each text.

    Letters A-Z count as lower-case. A text of fewer than ``width`` words has one
    shingle, all its words; one without words has none.
    """
    for first, offsets, data in text_slices(texts):
        data = lower_ascii(data)
        starts, ends, words = word_spans(data, offsets)
        hashes = span_hashes(data, starts, ends)
        full = np.zeros(max(len(hashes) - width + 1, 0), dtype=np.uint64)
        for i in range(width):
            full += hashes[i: i + len(full)] * _ODD[i]
        full = mix(full)
        for row in range(len(offsets) - 1):
            a, b = words[row], words[row + 1]
            if b - a >= width:
                yield first + row, np.unique(full[a: b - width + 1])
            else:
                short = (hashes[a:b] * _ODD[: b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)
                yield first + row, mix(short)[: min(b - a, 1)]
