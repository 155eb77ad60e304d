"""Sentence splitting, tokenization and word feature extraction."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmart.llm.arrays import sizes_to_offsets, is_run_start, segment_ids
from tripmart.llm.text import (
    PUNCTUATION_TRANSLATION,
    BYTE_PREFIX_MASKS,
    SPACE,
    Words,
    sliding_uint64,
)

NGRAM_LENGTHS = range(4, 9)
_IS_SENTENCE_END = bytes(code in b".!?\n" for code in range(256))
_WORD_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class Sentences:
    """Tokenized sentences of a batch of texts, delimited by ``.``, ``!``, ``?`` or a newline.

    Sentence ``i`` belongs to text ``text[i]`` and covers the non-empty word range
    ``bounds[i]:bounds[i + 1]``. ``codes`` holds each word's index in ``vocabulary``.
    """

    words: Words
    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Split texts into sentences. A null text has none."""
        words = Words.of(texts, PUNCTUATION_TRANSLATION)
        encoded = words.array().dictionary_encode()
        delimiter_offsets = np.flatnonzero(
            np.frombuffer(words.source.translate(_IS_SENTENCE_END), bool)
        )
        bounds = np.concatenate([[0], np.searchsorted(words.starts, delimiter_offsets)])
        bounds = bounds[is_run_start(bounds)]
        text_ids = np.searchsorted(words.bounds, bounds[:-1], "right") - 1
        return cls(
            words, encoded.dictionary, encoded.indices.to_numpy(), bounds, text_ids
        )

    def extent(self, sentence_id: int) -> tuple[int, int, str]:
        """Return a sentence's start and end byte offsets within its text, and its content."""
        start = self.words.starts[self.bounds[sentence_id]]
        end = self.words.ends[self.bounds[sentence_id + 1] - 1]
        text_start = self.words.text_starts[self.text[sentence_id]]
        return (
            start - text_start,
            end - text_start,
            self.words.source[start:end].decode(errors="replace"),
        )


def iter_word_features(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of word indices and their 64-bit feature keys as parallel arrays.

    A word's features are the lowercased word and its byte n-grams, taken with a space on either
    side. N-grams let the model generalize to other inflections and spellings of a word.
    """
    for batch_start in range(0, len(vocabulary), _WORD_BATCH_SIZE):
        words = Words.of(
            _lowercase_words(vocabulary[batch_start : batch_start + _WORD_BATCH_SIZE]),
            PUNCTUATION_TRANSLATION,
        )
        lengths = np.diff(words.offsets)
        yield batch_start + np.arange(len(words)), words.hashes()

        windows = sliding_uint64(np.insert(words.data, 0, SPACE))[:-1].copy()
        word_ids = segment_ids(lengths)
        remaining_bytes = (
            sizes_to_offsets(lengths)[word_ids + 1] + 1 - np.arange(len(word_ids))
        )
        for ngram_length in NGRAM_LENGTHS:
            in_bounds = remaining_bytes >= ngram_length
            windows = windows[in_bounds]
            word_ids = word_ids[in_bounds]
            remaining_bytes = remaining_bytes[in_bounds]
            yield batch_start + word_ids, windows & BYTE_PREFIX_MASKS[ngram_length]


def iter_known_features(vocabulary: pa.Array, keys: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of (word index, index into ``keys``) pairs, skipping unknown features."""
    known_keys = pa.array(keys, pa.uint64())
    for word_ids, batch_keys in iter_word_features(vocabulary):
        feature_ids = pc.index_in(batch_keys, known_keys).fill_null(-1).to_numpy()
        yield np.stack([word_ids[feature_ids >= 0], feature_ids[feature_ids >= 0]])


def collect_known_features(vocabulary: pa.Array, keys: np.ndarray) -> np.ndarray:
    """Concatenate all batches from ``iter_known_features`` into one array."""
    return np.hstack(
        [np.empty((2, 0), np.int64), *iter_known_features(vocabulary, keys)]
    )


def _lowercase_words(words: pa.Array) -> pa.Array:
    """Concatenate words into one lowercase text, delimited by their existing trailing spaces."""
    return pa.array(
        [b"".join(words.to_pylist()).decode(errors="replace").lower().encode()]
    )
