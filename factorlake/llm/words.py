"""Words of whole texts as NumPy arrays, for use inside Spark tasks.

A block is a run of texts from one Arrow batch. Its words are found and hashed
for all texts at once, so the cost per word does not depend on how the text is
split into rows. Blocks are bounded in bytes; one text longer than the bound
forms a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4_000_000

_STEP = 0x9E3779B97F4A7C15
_UNSTEP = pow(_STEP, -1, 1 << 64)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Table of 256 booleans, true for the byte values in the closed ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
NOT_ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
AS_IS = np.arange(256, dtype=np.uint8)
LOWER = AS_IS.copy()
LOWER[ord("A") : ord("Z") + 1] += 32


@dataclass
class Block:
    """Words of consecutive rows ``first_row`` .. ``first_row + len(offsets) - 2`` of a batch.

    ``bounds`` are the rows' byte positions in ``data``. ``offsets[i]`` is the index of
    row i's first word, ``starts`` and ``ends`` are the words' byte positions and
    ``hashes`` their 64-bit hashes.
    """

    first_row: int
    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.offsets))

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()

    def kept_text(self, row: int, keep: np.ndarray) -> bytes:
        """The row's words where ``keep`` (over the whole block) is true, joined by one space."""
        first, last = self.offsets[row], self.offsets[row + 1]
        data, starts, ends = self.data, self.starts, self.ends
        return b" ".join(data[starts[i] : ends[i]].tobytes() for i in first + np.flatnonzero(keep[first:last]))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Order-sensitive hash of ``values[start:end]`` for each pair of bounds."""
    bits = max(22, int(len(values)).bit_length())
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_STEP, bits)[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_UNSTEP, bits)[starts] + (ends - starts).astype(np.uint64))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_STEP))


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes between each pair of bounds."""
    return _run_hashes(_BYTE_VALUES[data], starts, ends)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; the i-th starts at word i."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    starts = np.arange(len(hashes) - size + 1)
    return _run_hashes(hashes, starts, starts + size)


def in_one_row(block: Block, size: int) -> np.ndarray:
    """For each window of ``window_hashes``, whether all its words belong to one row."""
    rows = block.row_of_word()
    return rows[: len(rows) - size + 1] == rows[size - 1 :] if len(rows) >= size else np.zeros(0, dtype=bool)


def byte_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and row bounds of each run of texts (null counts as empty)."""
    texts = pc.fill_null(texts, "" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    texts = texts.cast(pa.large_binary())
    if len(texts) == 0:
        return
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    everything = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + block_bytes, side="right")) - 1)
        yield first, everything[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first]
        first = last


def blocks(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, fold: np.ndarray = AS_IS, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split the texts (null counts as empty) into words, block by block.

    ``separators`` says which bytes end a word; ``fold`` maps each byte before hashing.
    """
    for first, raw, bounds in byte_blocks(texts, block_bytes):
        yield _block(first, raw, bounds, separators, fold)


def _block(first_row: int, raw: np.ndarray, bounds: np.ndarray, separators: np.ndarray, fold: np.ndarray) -> Block:
    data = raw if fold is AS_IS else fold[raw]
    inside = ~separators[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]  # a word never runs on into the next row
    begins[edges] |= inside[edges]
    stops[edges - 1] |= inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Block(first_row, data, bounds, starts, ends, np.searchsorted(starts, bounds), byte_hashes(data, starts, ends))
