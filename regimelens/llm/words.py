"""Word codes of whole texts, computed over Arrow batches with array operations.

A word is a maximal run of characters other than space and the five ASCII
controls from tab to carriage return.  Each word gets a 64-bit code that
depends on its UTF-8 bytes only, so equal words have equal codes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\x0b\x0c\r"
#: Text handled at once; the working arrays take about 40 bytes for each byte of text.
SLICE_BYTES = 2 << 20

_IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES, np.uint8))
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256).astype(np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse for ``n`` positions; only the usual size is kept."""
    usual = n <= SLICE_BYTES
    size = SLICE_BYTES + 1 if usual else n + 1
    if size in _powers:
        return _powers[size]
    made = tuple(
        np.concatenate(([np.uint64(1)], np.cumprod(np.full(size - 1, base, np.uint64)))) for base in (_BASE, _BASE_INVERSE)
    )
    if usual:
        _powers[size] = made
    return made


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of rows of about ``limit`` bytes: (first row, texts).  A longer text stands alone."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, "right")) - 1)
        yield first, texts.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a large-string array, and the offset of each text in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return raw, offsets - offsets[0]


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words in order, and the index of each text's first word (one more entry than texts)."""
    raw, offsets = text_bytes(texts)
    if not len(raw):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = _IS_SPACE[raw]
    begins, ends = ~space, ~space
    begins[1:] &= space[:-1]
    ends[:-1] &= space[1:]
    filled = offsets[1:] > offsets[:-1]
    firsts, lasts = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[firsts] = ~space[firsts]
    ends[lasts] = ~space[lasts]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    powers, inverses = _power_table(len(raw))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE_CODES[raw] * powers[: len(raw)])))
    return mix((sums[stops] - sums[starts]) * inverses[starts]), np.searchsorted(starts, offsets)


def gram_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """Codes of the ``n`` consecutive words from each position; positions too near the end are left out."""
    size = max(0, len(codes) - n + 1)
    total, power = np.zeros(size, np.uint64), 1
    for i in range(n):
        total += codes[i : i + size] * np.uint64(power)
        power = power * 0xD6E8FEB86659FD93 % 2**64
    return mix(total)


def inside(firsts: np.ndarray, n: int) -> np.ndarray:
    """Whether the ``n`` words from each position, as in :func:`gram_codes`, lie in one text."""
    size = max(0, int(firsts[-1]) - n + 1)
    ok = np.ones(size, bool)
    for back in range(1, n):
        at = firsts[1:-1] - back
        ok[at[(at >= 0) & (at < size)]] = False
    return ok
