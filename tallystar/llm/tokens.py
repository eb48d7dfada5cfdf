"""Encode texts as token ids using a ``tokenizers`` file, caching the ids of each distinct word.

A byte-level tokenizer never merges across the start of a word or line, or between a letter and punctuation. Texts
are split into chunks at these boundaries, and only chunks missing from the worker's cache are tokenized. The ids
match those from encoding the full text. Other tokenizer types fall back to encoding full texts.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Encoding, Tokenizer, pre_tokenizers

from tallystar.llm.arrays import counts_to_offsets, concat_ranges, segment_sums
from tallystar.llm.texts import TextBlock

# Each worker clears its token id cache once it exceeds this many chunks (about 75 MB).
MAX_CACHED_CHUNKS = 500_000

_CHUNKS_PER_CALL = 256
_PUNCTUATION = ".,;:!?#$%&*"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_VISIBLE_LEAD_BYTES = bytes(
    value
    for value in [*range(0x21, 0x7F), *range(0xC2, 0xF5)]
    if value not in _MULTIBYTE_SPACE_LEAD_BYTES
)


class Encoder:
    """Encodes blocks of texts without special tokens, padding or truncation."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._token_bytes = (
            _bytes_per_token(self._tokenizer)
            if _can_be_chunked(self._tokenizer)
            else None
        )
        self._known: dict[str, bytes] = {}

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each. Null texts have no tokens."""
        if self._token_bytes is None:
            encodings = self._tokenizer.encode_batch_fast(
                column.fill_null("").to_pylist(), add_special_tokens=False
            )
            return _flatten_token_ids(encodings), np.array(
                [len(encoding) for encoding in encodings], np.int64
            )
        texts = TextBlock(column)
        split_points = _find_safe_split_points(texts)
        buffers = [
            None,
            pa.py_buffer(np.append(split_points, len(texts.data))),
            pa.py_buffer(texts.data),
        ]
        chunks = pa.Array.from_buffers(
            pa.large_string(), len(split_points), buffers
        ).dictionary_encode()
        encoded = self._look_up(
            chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        chunk_ids = chunks.indices.to_numpy()
        chunk_counts = texts.counts_of(split_points)
        token_counts = sizes[chunk_ids]
        # Skip the last chunk of each text, which is the line feed appended by ``TextBlock``.
        token_counts[np.cumsum(chunk_counts) - 1] = 0
        token_ids = np.frombuffer(b"".join(encoded), np.uint32)[
            concat_ranges(counts_to_offsets(sizes)[chunk_ids], token_counts)
        ]
        return token_ids, segment_sums(token_counts, chunk_counts)

    def _look_up(self, chunks: list[str]) -> list[bytes]:
        if len(self._known) > MAX_CACHED_CHUNKS:
            self._known.clear()
        uncached = [chunk for chunk in chunks if chunk not in self._known]
        batches = [
            uncached[start : start + _CHUNKS_PER_CALL]
            for start in range(0, len(uncached), _CHUNKS_PER_CALL)
        ]
        token_ids = _flatten_token_ids(
            self._tokenizer.encode_batch_fast(
                batches, is_pretokenized=True, add_special_tokens=False
            )
        )
        chunk_bytes = np.array([len(chunk.encode()) for chunk in uncached], np.int64)
        offsets = 4 * np.searchsorted(
            counts_to_offsets(self._token_bytes[token_ids]),
            counts_to_offsets(chunk_bytes),
        )
        packed = token_ids.tobytes()
        self._known.update(
            zip(
                uncached,
                [packed[start:end] for start, end in pairwise(offsets.tolist())],
            )
        )
        return list(map(self._known.__getitem__, chunks))


def _flatten_token_ids(encodings: Sequence[Encoding]) -> np.ndarray:
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
    )


def _find_safe_split_points(texts: TextBlock) -> np.ndarray:
    """Return the offsets where the byte-level pre-tokenizer regex starts a new match, regardless of wider context."""

    def byte_mask(byte_values: bytes) -> np.ndarray:
        return texts.translated(
            bytes(value in byte_values for value in range(256))
        ).view(bool)

    next_is_visible = byte_mask(_VISIBLE_LEAD_BYTES)[1:]
    ends_line = (texts.data[:-1] == ord("\n")) & next_is_visible
    is_split = np.zeros(len(texts.data), bool)
    is_split[:-1] = (texts.data[:-1] == ord(" ")) & next_is_visible | ends_line
    is_split[1:] |= (
        ends_line
        | byte_mask(string.ascii_letters.encode())[:-1]
        & byte_mask(_PUNCTUATION.encode())[1:]
    )
    is_split[texts.starts] = is_split[texts.bounds[1:] - 1] = True
    return np.flatnonzero(is_split)


def _can_be_chunked(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) and pre_tokenizer.use_regex
    )
    may_span_chunks = any(
        token.lstrip
        or token.rstrip
        or token.single_word
        or set(token.content) & set(f" \n{_PUNCTUATION}")
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    return (
        is_byte_level
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not may_span_chunks
    )


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray:
    """Return token byte lengths, indexed by token id. A byte-level vocabulary uses one character per byte."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    table = np.zeros(max(lengths) + 1, np.int64)
    table[list(lengths)] = list(lengths.values())
    return table
