"""Store a block of texts in one contiguous byte array for vectorized word splitting and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallystar.llm.arrays import (
    GOLDEN_GAMMA,
    counts_to_offsets,
    run_start_mask,
    sliding_uint64,
    mix64,
    hash_with_index,
    concat_ranges,
)

# Approximate bytes of text that a task processes at a time. A longer text is processed whole.
BLOCK_BYTES = 2 << 20

# Word delimiters, for use inside a regex character class: space, and tab through carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

_IS_WORD_BYTE = bytes(not bytes([value]).isspace() for value in range(256))
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordOffsets(NamedTuple):
    """The start offset and byte length of each word in a block, and the word count of each text."""

    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


class TextBlock:
    """Concatenated UTF-8 texts, each terminated by a line feed. Null texts are treated as empty."""

    def __init__(self, column: pa.Array | pa.ChunkedArray) -> None:
        empty = pa.scalar(b"", pa.large_binary())
        line_feed = pa.scalar(b"\n", pa.large_binary())
        filled = combine_chunks(column).cast(pa.large_binary()).fill_null(empty)
        terminated = pc.binary_join_element_wise(filled, empty, line_feed)
        self.lengths = pc.binary_length(filled).to_numpy()
        self.bounds = counts_to_offsets(self.lengths + 1)
        self.starts = self.bounds[:-1]
        self.data = np.frombuffer(
            terminated.buffers()[2] or b"", np.uint8, self.bounds[-1]
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def translated(self, table: bytes) -> np.ndarray:
        """Map each byte through a 256-byte lookup ``table``."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def counts_of(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte ``positions`` that fall in each text. Positions must be in ascending order."""
        return np.diff(np.searchsorted(positions, self.bounds))

    def words(self, is_word_byte: bytes = _IS_WORD_BYTE) -> WordOffsets:
        """Find the maximal runs of word bytes (by default, any byte not in ``WHITESPACE_CHARS``)."""
        edges = np.flatnonzero(
            np.diff(self.translated(is_word_byte).view(bool), prepend=False)
        )
        starts = np.ascontiguousarray(edges[::2])
        return WordOffsets(starts, edges[1::2] - starts, self.counts_of(starts))

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each given byte range."""
        uint64_view = sliding_uint64(self.data)
        hashes = mix64(uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        long_ranges = np.flatnonzero(lengths > 8)
        if len(long_ranges):
            counts = (lengths[long_ranges] - 1) // 8
            offsets = 8 * concat_ranges(1, counts)
            remaining = np.repeat(lengths[long_ranges], counts) - offsets
            tails = (
                uint64_view[np.repeat(starts[long_ranges], counts) + offsets]
                & _LOW_BYTES[np.minimum(remaining, 8)]
            )
            hashes[long_ranges] += np.add.reduceat(
                hash_with_index(mix64(tails), offsets), counts_to_offsets(counts)[:-1]
            )
        return hash_with_index(hashes, lengths)


def window_hashes(
    tokens: np.ndarray,
    starts: np.ndarray,
    size: np.ndarray | int,
    base: int = GOLDEN_GAMMA,
) -> np.ndarray:
    """Compute the Rabin-Karp hash, modulo 2**64, of the ``size`` token hashes at each start. ``base`` must be odd.

    A window's polynomial is the difference of two prefix sums, rescaled with the modular inverse of ``base`` so
    that it does not depend on the window's position.
    """
    powers = np.cumprod(np.full(len(tokens), base, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(tokens), pow(int(base), -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * powers, out=prefix_sums[1:])
    return (prefix_sums[starts + size] - prefix_sums[starts]) * inverse_powers[starts]


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return row slices that split a column into consecutive blocks of about ``block_bytes``."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        run_start_mask(counts_to_offsets(sizes)[:-1] // block_bytes)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of ``batches`` in blocks with about ``block_bytes`` in their ``text`` column."""
    for batch in batches:
        for row_slice in block_slices(batch["text"], block_bytes):
            yield batch[row_slice]
