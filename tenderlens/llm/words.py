"""Word hashes of many texts at once, computed with numpy inside Spark tasks.

A batch of texts is joined into one byte array; a 256-entry table says which
bytes separate words and what each other byte adds to its word's hash. All
later steps (windows, seeds, minimisers) work on the resulting arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_MASK = (1 << 64) - 1
_STEP = 0x9E3779B97F4A7C15
#: Text bytes handled at once in a task; bounds its memory whatever the batch size.
SLICE_BYTES = 2 << 20


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def byte_values(separators: bytes, fold_case: bool = False) -> np.ndarray:
    """Hash value of each byte within a word; zero for the bytes that separate words."""
    source = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        source[65:91] = source[97:123]
    values = _mixed(source * np.uint64(_STEP)) | np.uint64(1)
    values[np.frombuffer(separators, np.uint8)] = 0
    return values


#: Words as runs of anything but ASCII white space.
SPACED = byte_values(b" \t\n\r\x0b\x0c")
#: Words as runs of letters and digits, ASCII case ignored.
FOLDED = byte_values(bytes(c for c in range(128) if not chr(c).isalnum()), fold_case=True)


@dataclass
class Words:
    """The words of several texts in order: byte range, hash and text number of each."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray  # number of the first word of each text, then the number of words

    def __len__(self) -> int:
        return len(self.starts)


def read_words(texts: list[bytes], values: np.ndarray) -> Words:
    """Split texts into words and hash each word."""
    data = b"\n".join(texts)
    codes = values[np.frombuffer(data, np.uint8)] if data else np.zeros(0, np.uint64)
    edges = np.flatnonzero(np.diff(codes != 0, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    bounds = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
    first = np.concatenate(([0], np.searchsorted(starts, bounds))).astype(np.int64)
    if len(starts):
        reach = np.diff(starts, append=len(codes))
        place = np.arange(starts[0], len(codes)) - np.repeat(starts, reach)
        powers = np.cumprod(np.full(int(reach.max()), _STEP, np.uint64))
        hashes = _mixed(np.add.reduceat(codes[starts[0]:] * powers[place], starts - starts[0]))
    else:
        hashes = np.zeros(0, np.uint64)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(data, starts, ends, hashes, text, first)


def rolling(hashes: np.ndarray, size: int, seed: int = 1) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, by doubling the run length."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    power, width, done, out = (_STEP * (2 * seed + 1)) & _MASK, 1, 0, None
    block = hashes
    while True:
        if size & width:
            part = block[done:done + count]
            out = part if out is None else out * np.uint64(power) + part
            done += width
        if width * 2 > size:
            return _mixed(out)
        block = block[:-width] * np.uint64(power) + block[width:]
        power, width = power * power & _MASK, width * 2


def sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Smallest value of every run of ``size`` consecutive values."""
    count, width = len(values) - size + 1, 1
    if count <= 0:
        return values[:0]
    while width * 2 <= size:
        values, width = np.minimum(values[:-width], values[width:]), width * 2
    return np.minimum(values[:count], values[size - width:size - width + count])


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a text column; a null counts as an empty text."""
    return [value or b"" for value in column.cast(pa.large_binary()).to_pylist()]


def slices(texts: list[bytes], limit: int = SLICE_BYTES):
    """Consecutive (from, to) ranges of texts that hold at most ``limit`` bytes, or one text."""
    start = size = 0
    for at, text in enumerate(texts):
        if at > start and size + len(text) > limit:
            yield start, at
            start, size = at, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)
