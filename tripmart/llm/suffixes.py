"""Deduplicate byte sequences using a distributed merge sort of sparse suffixes.

Only suffixes that start at a minimiser are sorted, about one in forty. Every window contains a
minimiser, at the same offset in identical windows, so no duplicate is missed. Each task sorts its
suffixes, range-partitions the run and front-codes each partition. Each bucket merges its runs with
a loser tree that also yields the longest common prefix (LCP) of adjacent suffixes (Bingmann,
Sanders and Schimek, 2020). The LCP gives the match length to the right; a few bytes of left context
are shuffled with each suffix to extend the match to the left.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tripmart.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    is_run_start,
    find_runs,
)
from tripmart.llm.frames import pack_documents
from tripmart.llm.loser_tree import merge_sorted_runs
from tripmart.llm.minimisers import Minimisers
from tripmart.llm.parcels import PayloadLayout
from tripmart.llm.repeats import (
    SPAN_LIST_TYPE,
    DocumentBatch,
    SpanColumns,
    remove_spans,
    profile_corpus,
    apply_span_removal,
    with_repeated_spans,
)
from tripmart.llm.text import BYTE_PREFIX_MASKS, sliding_uint64, concat_texts

ANCHOR_BYTES = 20
MAX_WINDOW_BYTES = 2**15 - 1
SAMPLES_PER_SPLITTER = 32

# Run size. Per suffix: LCP with the previous suffix, length, left context length, document key and
# offset in the document. Then the front-coded tails and the reversed left contexts.
_RUN_LAYOUT = PayloadLayout(
    np.int32,
    np.int16,
    np.int16,
    np.int16,
    np.int64,
    np.int32,
    np.int32,
    np.uint8,
    np.uint8,
)
_RESULT_TYPE = pa.struct(
    {
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": SPAN_LIST_TYPE,
        "kept_bytes": pa.binary(),
    }
)


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every run of ``length`` UTF-8 bytes that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id, or at a smaller offset in the
    same document, even if the two overlap. Matches are found in the original input and never cross
    document boundaries. All rows are returned, with ``n_bytes``, ``n_removed``, ``removed_spans``
    (maximal, half-open, zero-based) and ``kept_bytes``, which is binary because a span may end
    inside a character.

    Null texts are treated as empty, and null ids sort last. Rows with the same id and text count as
    one document and get identical results; different texts with the same id are ordered by
    checksum. Long texts are not truncated.
    """
    if not 1 <= length <= MAX_WINDOW_BYTES:
        raise ValueError(f"length must lie between 1 and {MAX_WINDOW_BYTES}")
    packed_docs = pack_documents(docs, id_column, text_column)
    num_buckets, sample = profile_corpus(packed_docs)
    corpus = _Corpus(sample, min(ANCHOR_BYTES, length))
    minimisers = Minimisers(length, corpus.gram, corpus.gram_hashes(slice(None)))
    partitioner = _RangePartitioner(corpus, minimisers, num_buckets)

    docs_with_spans = with_repeated_spans(
        packed_docs,
        lambda batch: _partition_sorted_runs(batch, minimisers, partitioner),
        lambda payloads: _search_bucket(payloads, length, minimisers.gram),
    )
    return apply_span_removal(docs_with_spans, _remove_byte_spans, _RESULT_TYPE)


class _Corpus:
    """A batch of texts concatenated into one byte array."""

    def __init__(self, texts: pa.Array, gram_size: int):
        joined, self.offsets = concat_texts(texts)
        self.data = np.frombuffer(joined, np.uint8)
        self.gram = gram_size
        self._eights = sliding_uint64(np.pad(self.data, (0, gram_size)))

    def gram_hashes(self, positions: slice | np.ndarray) -> np.ndarray:
        hashes = np.uint64(0)
        for offset in range(0, self.gram, 8):
            block = self._eights[offset : offset + len(self.data)][positions]
            hashes = (block & BYTE_PREFIX_MASKS[min(self.gram - offset, 8)]) + hashes
            hashes *= GOLDEN_GAMMA
        return hashes

    def heads(self, positions: np.ndarray) -> np.ndarray:
        """Return integer sort keys for the leading bytes of the suffixes at ``positions``."""
        return (
            self._eights[positions] & BYTE_PREFIX_MASKS[min(self.gram, 8)]
        ).byteswap()

    def stretches(self, minimisers: Minimisers):
        return minimisers.stretches(
            self.gram_hashes, self.offsets[:-1], self.offsets[1:] - 1
        )


class _RangePartitioner:
    """Range-partitions suffixes, keeping those that start with the same n-gram in one bucket.

    If the sample is too small to provide a range per bucket, each range is subpartitioned by a
    hash of that n-gram.
    """

    def __init__(self, sample: _Corpus, minimisers: Minimisers, num_buckets: int):
        sort_keys = [
            sample.heads(super_kmers.anchor)
            for super_kmers in sample.stretches(minimisers)
        ]
        sort_keys = np.unique(np.concatenate([np.zeros(1, np.uint64), *sort_keys]))
        num_ranges = min(num_buckets, ceil(len(sort_keys) / SAMPLES_PER_SPLITTER))
        self._cuts = sort_keys[np.arange(1, num_ranges) * len(sort_keys) // num_ranges]
        self._parts = ceil(num_buckets / num_ranges)

    def buckets(self, corpus: _Corpus, positions: np.ndarray) -> np.ndarray:
        subpartition = (
            mix64(corpus.gram_hashes(positions)) % np.uint64(self._parts)
        ).astype(np.int64)
        return (
            np.searchsorted(self._cuts, corpus.heads(positions)) * self._parts
            + subpartition
        )


def _partition_sorted_runs(
    batch: DocumentBatch, minimisers: Minimisers, partitioner: _RangePartitioner
) -> Iterator[pa.RecordBatch]:
    corpus = _Corpus(batch.texts, minimisers.gram)
    for super_kmers in corpus.stretches(minimisers):
        bucket_ids = partitioner.buckets(corpus, super_kmers.anchor)
        suffixes = _Strings.cut(
            corpus.data, super_kmers.anchor, super_kmers.end - super_kmers.anchor
        )
        left_contexts = _Strings.cut(
            corpus.data[::-1],
            len(corpus.data) - super_kmers.anchor,
            super_kmers.anchor - super_kmers.start,
        )
        order = _argsort_keys(suffixes, left_contexts)

        # The sort is stable, so among identical super-k-mers all but the first are duplicates.
        is_first = suffixes[order].differ() | left_contexts[order].differ()
        yield batch.settle(super_kmers[order[~is_first]], corpus.offsets)
        order = order[is_first]
        order = order[np.argsort(bucket_ids[order], kind="stable")]
        super_kmers, bucket_ids, suffixes, left_contexts = (
            super_kmers[order],
            bucket_ids[order],
            suffixes[order],
            left_contexts[order],
        )

        lcp = np.where(is_run_start(bucket_ids), 0, suffixes.common_prefixes())
        positions = super_kmers.anchor - corpus.offsets[super_kmers.text]
        doc_key = batch.doc[super_kmers.text], batch.checksum[super_kmers.text]
        columns = lcp, suffixes.lengths, left_contexts.lengths, *doc_key, positions
        strings = suffixes.tails(lcp), left_contexts.tails(np.zeros_like(lcp))
        yield _RUN_LAYOUT.pack(
            (
                bucket_id,
                [stop - start],
                *(column[start:stop] for column in columns),
                *(data[offsets[start] : offsets[stop]] for data, offsets in strings),
            )
            for bucket_id, start, stop in find_runs(bucket_ids)
        )


def _search_bucket(payloads: pa.Table, length: int, gram_size: int) -> SpanColumns:
    (
        run_sizes,
        lcp,
        right_lengths,
        left_lengths,
        doc_ids,
        checksums,
        positions,
        tails,
        left_bytes,
    ) = _RUN_LAYOUT.unpack(payloads)
    order, right_lcp = merge_sorted_runs(run_sizes, lcp, right_lengths, tails.tobytes())

    # A suffix can be part of a duplicate only if an adjacent suffix starts with the same n-gram.
    matches_previous = right_lcp >= gram_size
    is_candidate = matches_previous | np.roll(matches_previous, -1)
    order = order[is_candidate]
    right_lcp = right_lcp[is_candidate]
    left_contexts = _Strings.cut(
        left_bytes, sizes_to_offsets(left_lengths)[order], left_lengths[order]
    )
    doc_ids = doc_ids[order]
    checksums = checksums[order]
    positions = positions[order]
    right_lengths = right_lengths[order]

    left_order = _argsort_keys(left_contexts)
    left_lcp = left_contexts[left_order].common_prefixes()
    left_rank = np.argsort(left_order)
    corpus_order = np.lexsort((positions, checksums, doc_ids))
    corpus_rank = np.empty(len(order), np.int64)
    corpus_rank[corpus_order] = np.cumsum(
        is_run_start(
            doc_ids[corpus_order], checksums[corpus_order], positions[corpus_order]
        )
    )

    # Two windows that start `shift` bytes before their suffixes are equal if they match for `shift`
    # bytes to the left and for the remainder to the right. A suffix's windows all overlap, so its
    # first and last duplicate windows define the whole span.
    starts, ends = np.zeros((2, len(order)), np.int64)
    for shift in range(length - gram_size + 1):
        eligible = corpus_order[
            ((left_contexts.lengths >= shift) & (right_lengths >= length - shift))[
                corpus_order
            ]
        ]
        right_class = np.cumsum(right_lcp < length - shift)[eligible]
        left_class = np.cumsum(left_lcp < shift)[left_rank[eligible]]
        _, first_idx, window_ids = np.unique(right_class << 32 | left_class, True, True)
        duplicates = eligible[
            corpus_rank[eligible] > corpus_rank[eligible[first_idx]][window_ids]
        ]
        starts[duplicates] = positions[duplicates] - shift
        ends[duplicates] = np.maximum(ends[duplicates], starts[duplicates] + length)
    has_span = ends > starts
    return doc_ids[has_span], checksums[has_span], starts[has_span], ends[has_span]


class _Strings:
    """Short byte strings stored as the rows of a zero-padded matrix."""

    def __init__(self, rows: np.ndarray, lengths: np.ndarray):
        self.rows = rows
        self.lengths = lengths.astype(np.int16)
        self._columns = np.arange(rows.shape[1], dtype=np.int16)

    @classmethod
    def cut(
        cls, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "_Strings":
        width = int(lengths.max(initial=0)) + 1
        strings = cls(
            sliding_window_view(np.pad(data, (0, width)), width)[starts], lengths
        )
        strings.rows *= strings._filled()
        return strings

    def __getitem__(self, indices: np.ndarray) -> "_Strings":
        return _Strings(self.rows[indices], self.lengths[indices])

    def common_prefixes(self) -> np.ndarray:
        """Return the length of each string's longest common prefix with the previous string."""
        mismatches = self.rows[1:] != self.rows[:-1]
        mismatches[:, -1] = True
        min_lengths = np.minimum(self.lengths[1:], self.lengths[:-1])
        lcp = np.zeros_like(self.lengths)
        lcp[1:] = np.minimum(mismatches.argmax(axis=1), min_lengths)
        return lcp

    def differ(self) -> np.ndarray:
        """Return a mask of the strings that differ from the previous string."""
        return is_run_start(self.lengths) | (self.common_prefixes() < self.lengths)

    def tails(self, prefix_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strip each string's prefix and return the concatenated remainders and their offsets."""
        tail_mask = self._filled() & (self._columns >= prefix_lengths[:, None])
        return self.rows[tail_mask], sizes_to_offsets(self.lengths - prefix_lengths)

    def _filled(self) -> np.ndarray:
        return self._columns < self.lengths[:, None]


def _argsort_keys(*keys: _Strings) -> np.ndarray:
    # Append the length after the padded bytes to distinguish trailing zero bytes from padding.
    parts = [
        (key.rows, key.lengths.astype(">u2")[:, None].view(np.uint8)) for key in keys
    ]
    rows = np.hstack([columns for part in parts for columns in part])
    return np.argsort(rows.view(f"S{rows.shape[1]}")[:, 0], kind="stable")


def _remove_byte_spans(text: bytes, spans: list[dict] | None) -> tuple:
    removed_spans, segments = remove_spans(text, spans)
    kept_bytes = b"".join(segments)
    return len(text), len(text) - len(kept_bytes), removed_spans, kept_bytes
