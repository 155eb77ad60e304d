"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmart.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
    find_true_runs,
)

SPACE = ord(" ")
# Target bytes of text that a task processes per batch. A single longer text may exceed it.
BATCH_BYTES = 4 << 20

_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
# Translation tables that map word delimiters to spaces. The second also lowercases ASCII letters.
WHITESPACE_TRANSLATION = bytes.maketrans(b"\t\n\v\f\r", b" " * 5)
PUNCTUATION_TRANSLATION = bytes.maketrans(
    _NOT_ALPHANUMERIC + string.ascii_uppercase.encode(),
    b" " * len(_NOT_ALPHANUMERIC) + string.ascii_lowercase.encode(),
)
# The mask at index n keeps the first n bytes of a little-endian 64-bit integer.
BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def batch_texts(texts: pa.Array) -> list[pa.Array]:
    """Split ``texts`` into consecutive batches of about ``BATCH_BYTES``."""
    return [
        texts[batch_slice]
        for batch_slice in slice_by_size(byte_lengths(texts), BATCH_BYTES)
    ]


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated, newline-terminated texts and their offsets. Nulls count as empty."""
    byte_strings = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return b"\n".join([*byte_strings, b""]), sizes_to_offsets(byte_lengths(texts) + 1)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at every byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data`` and ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def gram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine every ``width`` consecutive hashes into an n-gram hash."""
    num_grams = max(len(hashes) - width + 1, 0)
    grams = np.zeros(num_grams, np.uint64)
    for offset in range(width):
        grams *= GOLDEN_GAMMA
        grams += hashes[offset : offset + num_grams]
    return mix64(grams)


@dataclass
class Words:
    """A tokenized batch of texts, with words indexed across the whole batch.

    ``data`` holds every word followed by one space, at ``offsets``. Text ``i`` contains the words
    from ``bounds[i]`` up to ``bounds[i + 1]``. ``source`` is the output of ``concat_texts``, where
    text ``i`` starts at ``text_starts[i]`` and word ``j`` spans ``starts[j]`` to ``ends[j]``.
    """

    data: np.ndarray
    source: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation: bytes) -> "Words":
        """Tokenize texts by applying ``translation`` and splitting on spaces."""
        source, text_starts = concat_texts(texts)
        translated = np.frombuffer(source.translate(translation), np.uint8)
        in_word = translated != SPACE
        starts, ends = find_true_runs(in_word)
        in_word[ends] = True
        return cls(translated[in_word], source, text_starts, starts, ends)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def offsets(self) -> np.ndarray:
        return sizes_to_offsets(self.ends - self.starts + 1)

    @cached_property
    def bounds(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.text_starts)

    def array(self) -> pa.Array:
        """Return the words as an Arrow array, each with its trailing space."""
        return binary_array(self.data, self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        view = sliding_uint64(self.data)
        lengths = self.ends - self.starts + 1
        hashes = mix64(
            view[self.offsets[:-1]] & BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        )

        long_words = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_words] - 1) // 8
        block_offsets = 8 * concat_ranges(np.ones_like(block_counts), block_counts)
        word_idx = np.repeat(long_words, block_counts)
        tail_blocks = view[self.offsets[word_idx] + block_offsets]
        tail_blocks &= BYTE_PREFIX_MASKS[
            np.minimum(lengths[word_idx] - block_offsets, 8)
        ]
        tail_blocks += block_offsets.astype(np.uint64) * GOLDEN_GAMMA
        hashes[long_words] += np.add.reduceat(
            mix64(tail_blocks), sizes_to_offsets(block_counts)[:-1]
        )
        return hashes
