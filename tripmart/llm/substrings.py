"""Deduplicate word sequences across documents using super-k-mer partitioning.

Shuffling every 50-word window would move 50 times the corpus size. Consecutive windows that share a
minimiser overlap in all but one word, so they are merged into one string, a super-k-mer, which cuts
the shuffle to about three times the corpus size (Li et al., 2013). Identical windows have the same
minimiser and land in the same bucket, where they are sorted by their words rather than by a hash,
so the result is exact.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripmart.llm.arrays import sizes_to_offsets, find_runs
from tripmart.llm.frames import MAX_ID, pack_documents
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
from tripmart.llm.text import WHITESPACE_TRANSLATION, Words, binary_array, gram_hashes

MINIMISER_WORDS = 5

# Per super-k-mer: minimiser, byte length, word count and occurrence count. Then the concatenated
# text. Then per occurrence: the document key (id, checksum) and the starting word offset.
_SUPER_KMER_LAYOUT = PayloadLayout(
    np.uint32, np.int32, np.int32, np.int32, np.uint8, np.int64, np.int32, np.int32
)
_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": SPAN_LIST_TYPE,
        "kept_text": pa.string(),
    }
)


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text"
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input, and repeats within a single document are kept. All rows are
    returned, with ``n_words``, ``n_removed``, ``removed_spans`` (half-open, zero-based word
    offsets) and ``kept_text`` (the remaining words, joined by single spaces).

    A null or empty text has no words and an empty ``kept_text``. Null ids sort last. Rows with the
    same id are not deduplicated against each other, so duplicate rows get identical results. Long
    texts are not truncated.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    packed_docs = pack_documents(docs, id_column, text_column)
    num_buckets, sample = profile_corpus(packed_docs)
    gram_size = min(MINIMISER_WORDS, window)
    sample_grams = gram_hashes(
        Words.of(sample, WHITESPACE_TRANSLATION).hashes(), gram_size
    )
    minimisers = Minimisers(window, gram_size, sample_grams)

    docs_with_spans = with_repeated_spans(
        packed_docs,
        lambda batch: _partition_super_kmers(batch, minimisers, num_buckets),
        lambda payloads: _search_bucket(payloads, window),
    )
    return apply_span_removal(docs_with_spans, _remove_word_spans, _RESULT_TYPE)


def _partition_super_kmers(
    batch: DocumentBatch, minimisers: Minimisers, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    words = Words.of(batch.texts, WHITESPACE_TRANSLATION)
    grams = gram_hashes(words.hashes(), minimisers.gram)
    word_bytes = words.data.tobytes()
    for super_kmers in minimisers.stretches(
        grams.__getitem__, words.bounds[:-1], words.bounds[1:]
    ):
        byte_starts, byte_ends = (
            words.offsets[super_kmers.start],
            words.offsets[super_kmers.end],
        )
        strings = [
            word_bytes[a:b] for a, b in zip(byte_starts.tolist(), byte_ends.tolist())
        ]
        first_seen: dict[bytes, int] = {}
        first_idx = np.array(
            [first_seen.setdefault(string, i) for i, string in enumerate(strings)]
        )

        # Copies after the batch's earliest document are known duplicates and need no bucket search.
        doc_ids = batch.doc[super_kmers.text]
        checksums = batch.checksum[super_kmers.text]
        is_duplicate = doc_ids > doc_ids[first_idx]
        yield batch.settle(super_kmers[is_duplicate], words.bounds)

        minimiser_hashes = grams[super_kmers.anchor]
        bucket_ids = minimiser_hashes % np.uint64(num_buckets)
        pending = np.flatnonzero(~is_duplicate)
        pending = pending[np.lexsort((first_idx[pending], bucket_ids[pending]))]
        per_string = (
            minimiser_hashes,
            byte_ends - byte_starts,
            super_kmers.end - super_kmers.start,
            np.bincount(first_idx[pending]),
        )
        per_occurrence = (
            doc_ids,
            checksums,
            super_kmers.start - words.bounds[super_kmers.text],
        )

        payloads = []
        for bucket_id, start, stop in find_runs(bucket_ids[pending]):
            occurrences = pending[start:stop]
            distinct = occurrences[first_idx[occurrences] == occurrences]
            packed = np.frombuffer(
                b"".join([strings[i] for i in distinct.tolist()]), np.uint8
            )
            string_columns = (column[distinct] for column in per_string)
            occurrence_columns = (column[occurrences] for column in per_occurrence)
            payloads.append((bucket_id, *string_columns, packed, *occurrence_columns))
        yield _SUPER_KMER_LAYOUT.pack(payloads)


def _search_bucket(payloads: pa.Table, window: int) -> SpanColumns:
    minimiser_hashes, sizes, word_counts, copies, text, doc_ids, checksums, offsets = (
        _SUPER_KMER_LAYOUT.unpack(payloads)
    )
    encoded = binary_array(text, sizes_to_offsets(sizes)).dictionary_encode()
    strings = encoded.dictionary
    codes = encoded.indices.to_numpy()
    string_ids = np.repeat(codes, copies)
    min_doc_ids = _min_by_group(string_ids, doc_ids, len(strings))

    # A super-k-mer with a unique minimiser cannot share a window with a different super-k-mer.
    minimiser_by_string = np.empty(len(strings), np.uint32)
    minimiser_by_string[codes] = minimiser_hashes
    _, group_ids, group_sizes = np.unique(
        minimiser_by_string, return_inverse=True, return_counts=True
    )
    candidates = np.flatnonzero(group_sizes[group_ids] > 1)
    duplicate_spans = np.zeros((2, len(strings)), np.int64)
    duplicate_spans[:, candidates] = _find_duplicate_spans(
        strings.take(candidates), min_doc_ids[candidates], window
    )

    is_full_duplicate = doc_ids > min_doc_ids[string_ids]
    starts = np.where(is_full_duplicate, 0, duplicate_spans[0, string_ids])
    ends = np.where(
        is_full_duplicate,
        np.repeat(word_counts, copies),
        duplicate_spans[1, string_ids],
    )
    has_span = ends > starts
    return (
        doc_ids[has_span],
        checksums[has_span],
        (offsets + starts)[has_span],
        (offsets + ends)[has_span],
    )


def _find_duplicate_spans(
    strings: pa.Array, doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per super-k-mer, the span of its windows that also occur in an earlier document.

    All of its windows contain the minimiser, so they overlap and their union is a single span.
    """
    words = Words.of(strings, WHITESPACE_TRANSLATION)
    ranks, counts = _rank_windows(
        words.array().dictionary_encode().indices.to_numpy(), window
    )
    positions = np.flatnonzero(counts[ranks] > 1)
    string_ids = np.searchsorted(words.bounds, positions, "right") - 1
    in_bounds = positions + window <= words.bounds[string_ids + 1]
    positions = positions[in_bounds]
    string_ids = string_ids[in_bounds]

    is_duplicate = (
        doc_ids[string_ids]
        > _min_by_group(ranks[positions], doc_ids[string_ids], len(counts))[
            ranks[positions]
        ]
    )
    string_ids, offsets = (
        string_ids[is_duplicate],
        (positions - words.bounds[string_ids])[is_duplicate],
    )
    ends = np.zeros(len(strings), np.int64)
    np.maximum.at(ends, string_ids, offsets + window)
    return np.minimum(_min_by_group(string_ids, offsets, len(strings)), ends), ends


def _rank_windows(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Rank the window starting at each word by prefix doubling; return ranks and their counts."""
    ranks, prefix_length = codes.astype(np.int64), 1
    while prefix_length < window:
        step = min(prefix_length, window - prefix_length)
        ranks = np.unique(ranks[:-step] << 32 | ranks[step:], return_inverse=True)[1]
        prefix_length += step
    return ranks, np.bincount(ranks)


def _min_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    min_values = np.full(num_groups, MAX_ID)
    np.minimum.at(min_values, group_ids, values)
    return min_values


def _remove_word_spans(text: bytes, spans: list[dict] | None) -> tuple:
    words = text.split()
    removed_spans, segments = remove_spans(words, spans)
    kept_text = b" ".join(
        [b" ".join(segment) for segment in segments if segment]
    ).decode(errors="replace")
    return len(words), len(words) - sum(map(len, segments)), removed_spans, kept_text
