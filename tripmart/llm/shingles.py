"""Compute exact TF-IDF weights for the word shingles of a corpus.

Texts are grouped into chunks. Each chunk pre-aggregates its document frequencies and
hash-partitions them into buckets, so even a very common shingle is shuffled only once per chunk.
Buckets sum the partial counts and return only shingles that occur in multiple texts; any shingle
missing from the result has a document frequency of 1.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import (
    sizes_to_offsets,
    is_run_start,
    segment_ids,
    concat_ranges,
    find_runs,
)
from tripmart.llm.parcels import PARCEL_SCHEMA, PayloadLayout
from tripmart.llm.text import (
    BATCH_BYTES,
    PUNCTUATION_TRANSLATION,
    Words,
    byte_lengths,
    gram_hashes,
)

# Header (chunk id, shingle count), then the shingles and their document frequencies in the chunk.
_COUNTS_LAYOUT = PayloadLayout(np.int64, np.uint64, np.uint32)
# Shingles and their corpus-wide document frequencies.
_DOC_FREQUENCY_LAYOUT = PayloadLayout(np.uint64, np.int64)


@dataclass(frozen=True)
class ShingleVector:
    """A text's sorted distinct shingles, their weights, and a mask of those in other texts."""

    shingles: np.ndarray
    weights: np.ndarray
    is_shared: np.ndarray

    def packed(self) -> bytes:
        """Serialize the shared shingles, then their weights, which repeat and compress together."""
        return (
            self.shingles[self.is_shared].tobytes()
            + self.weights[self.is_shared].tobytes()
        )


def weighted_overlap(packed: bytes, other_packed: bytes) -> float:
    """Return the sum of the per-shingle minimum weights of two packed vectors."""
    (shingles, weights), (other_shingles, other_weights) = map(
        _unpack_vector, (packed, other_packed)
    )
    match_idx = np.searchsorted(other_shingles, shingles) % len(other_shingles)
    return np.minimum(weights, other_weights[match_idx])[
        shingles == other_shingles[match_idx]
    ].sum(dtype=float)


def assign_chunks(texts: DataFrame) -> DataFrame:
    """Add a ``chunk`` id that groups consecutive rows into about ``BATCH_BYTES`` of ``text``.

    Chunk ids depend on row order, so the result must be materialized before use.
    """

    def assign_chunk_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bytes_seen = 0
        for batch in batches:
            offsets = bytes_seen + sizes_to_offsets(byte_lengths(batch["text"]))
            bytes_seen = offsets[-1]
            chunk_ids = batch["chunk"].to_numpy() << 32 | offsets[:-1] // BATCH_BYTES
            yield batch.set_column(0, "chunk", pa.array(chunk_ids))

    with_partition_id = texts.select(
        F.spark_partition_id().cast("long").alias("chunk"), "*"
    )
    return with_partition_id.mapInArrow(assign_chunk_ids, with_partition_id.schema)


def find_shared_shingles(chunks: DataFrame, width: int, num_buckets: int) -> DataFrame:
    """Return per-``chunk`` payloads of document frequencies for shingles in multiple texts."""

    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_id, start, end in find_runs(batch["chunk"].to_numpy()):
                shingles, _, _ = _term_counts(batch["text"][start:end], width)
                shingles, doc_freqs = np.unique(shingles, return_counts=True)
                bucket_ids = (shingles >> np.uint64(32)) * np.uint64(
                    num_buckets
                ) >> np.uint64(32)
                yield _COUNTS_LAYOUT.pack(
                    (bucket_id, [chunk_id, hi - lo], shingles[lo:hi], doc_freqs[lo:hi])
                    for bucket_id, lo, hi in find_runs(bucket_ids)
                )

    def merge_counts(payloads: pa.Table) -> pa.Table:
        headers, shingles, counts = _COUNTS_LAYOUT.unpack(payloads)
        _, inverse = np.unique(shingles, return_inverse=True)
        doc_freqs = np.bincount(inverse, counts).astype(np.int64)[inverse]
        chunk_ids = np.repeat(headers[::2], headers[1::2])[doc_freqs > 1]
        shingles, doc_freqs = shingles[doc_freqs > 1], doc_freqs[doc_freqs > 1]
        results = (
            (chunk_id, shingles[lo:hi], doc_freqs[lo:hi])
            for chunk_id, lo, hi in find_runs(chunk_ids)
        )
        return pa.Table.from_batches([_DOC_FREQUENCY_LAYOUT.pack(results)])

    partial_counts = chunks.select("chunk", "text").mapInArrow(
        count_per_chunk, PARCEL_SCHEMA
    )
    return (
        partial_counts.groupBy("bucket")
        .applyInArrow(merge_counts, PARCEL_SCHEMA)
        .toDF("chunk", "parcel")
    )


def compute_tfidf_vectors(
    texts: pa.Array, payloads: pa.Table, width: int, corpus_size: int, idf_power: float
) -> Iterator[ShingleVector]:
    """Yield a vector per text in a chunk, given its payloads from ``find_shared_shingles``.

    A shingle's weight is its count in the text times ``idf ** idf_power``, where ``idf`` is
    ``1 + ln((1 + corpus_size) / (1 + document_frequency))``.
    """
    shingles, counts, bounds = _term_counts(texts, width)
    shared_shingles, shared_freqs = _DOC_FREQUENCY_LAYOUT.unpack(payloads)
    lookup_idx = (
        pc.index_in(shingles, pa.array(shared_shingles))
        .fill_null(len(shared_shingles))
        .to_numpy()
    )
    doc_freqs = np.append(shared_freqs, 1)[lookup_idx]
    idf = 1 + np.log((1 + corpus_size) / (1 + doc_freqs))
    weights = (counts * idf**idf_power).astype(np.float32)
    for start, end in zip(bounds, bounds[1:]):
        yield ShingleVector(
            shingles[start:end], weights[start:end], doc_freqs[start:end] > 1
        )


def _unpack_vector(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    shingles = np.frombuffer(packed, np.uint64, len(packed) // 12)
    return shingles, np.frombuffer(packed, np.float32, offset=shingles.nbytes)


def _term_counts(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles, their counts, and the per-text offsets.

    A text with at least one word but fewer than ``width`` produces a single shingle.
    """
    words = Words.of(texts, PUNCTUATION_TRANSLATION)
    word_counts = np.diff(words.bounds)
    padded_starts = sizes_to_offsets(np.maximum(word_counts, width))
    padded = np.zeros(padded_starts[-1], np.uint64)
    padded[concat_ranges(padded_starts[:-1], word_counts)] = words.hashes()

    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    shingles = gram_hashes(padded, width)[
        concat_ranges(padded_starts[:-1], shingle_counts)
    ]
    bounds = sizes_to_offsets(shingle_counts)
    for start, end in zip(bounds, bounds[1:]):
        shingles[start:end].sort()
    run_starts = np.flatnonzero(is_run_start(shingles, segment_ids(shingle_counts)))
    return (
        shingles[run_starts],
        np.diff(run_starts, append=len(shingles)),
        np.searchsorted(run_starts, bounds),
    )
