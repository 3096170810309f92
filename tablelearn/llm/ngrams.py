"""Hashed character n-grams of many texts at once, as flat NumPy arrays."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np

#: Characters whose n-grams one array holds; a longer text continues in the next one.
CHUNK = 1 << 20


@functools.cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space where it is no letter."""
    table = np.full(0x110000, 32, dtype=np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def _codes(text: str) -> np.ndarray:
    """The text's letters in lower case, every run of other characters one space, with a space at both ends."""
    raw = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = _letters()[raw]
    return codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]


def hashed_grams(texts: list[str | None], orders: range, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, list]]:
    """Yield (rows, starts, grams): ``grams`` has one array of bucket numbers for each order.

    The windows of text ``rows[k]`` begin at ``starts[k]``.  Windows that would
    run into the next text are in bucket 0, which holds nothing else.  Texts
    without a letter are left out.
    """
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        codes = _codes(text or "")
        for at in range(0, len(codes) if len(codes) > 1 else 0, CHUNK):
            # The next characters complete the n-grams that begin here.
            part = codes[at:at + CHUNK + orders.stop - 2]
            rows.append(row)
            parts.append(part)
            size += len(part)
            if size >= CHUNK:
                yield _hashed(rows, parts, orders, bits)
                rows, parts, size = [], [], 0
    if rows:
        yield _hashed(rows, parts, orders, bits)


def _hashed(rows: list[int], parts: list[np.ndarray], orders: range, bits: int):
    lengths = np.array([len(x) for x in parts])
    ends, borrowed = np.cumsum(lengths), lengths - CHUNK
    codes = np.concatenate(parts).astype(np.uint64)
    grams, mixed = [], np.zeros(len(codes), dtype=np.uint64)
    for n in range(1, orders.stop):
        fit = max(len(codes) - n + 1, 0)
        mixed[:fit] = (mixed[:fit] ^ codes[len(codes) - fit:]) * np.uint64(0x9E3779B97F4A7C15)
        if n in orders:
            bucket = ((mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - bits)).astype(np.int32)
            bucket[bucket == 0] = 1
            for k in range(1, orders.stop - 1):
                bucket[np.maximum((ends if k < n else ends[borrowed >= k]) - k, 0)] = 0
            grams.append(bucket)
    return np.array(rows), ends - lengths, grams
