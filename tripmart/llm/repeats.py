"""Spark pipeline shared by both substring deduplication methods.

Map tasks split documents into anchored segments and partition them into buckets. Each bucket emits
the spans that also occur earlier in the corpus, and those are joined back to their documents.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tripmart.llm.arrays import merge_spans, is_run_start, slice_by_size
from tripmart.llm.frames import DOCUMENT_KEY, store, unpack_row_with_struct
from tripmart.llm.minimisers import Stretches
from tripmart.llm.parcels import PARCEL_SCHEMA, PayloadLayout, bucket_count
from tripmart.llm.text import BATCH_BYTES, byte_lengths

SPAN_LIST_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
# Size limits for the sample of excerpts used to balance the buckets.
MAX_EXCERPTS = 2_000
EXCERPT_BYTES = 1_024

_SPAN_SCHEMA = "doc long, checksum int, start int, end int"
_SPAN_LAYOUT = PayloadLayout(np.int64, np.int32, np.int32, np.int32)

SpanColumns = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class DocumentBatch:
    """A batch of distinct documents, sorted by document key."""

    doc: np.ndarray
    checksum: np.ndarray
    texts: pa.Array

    def settle(self, repeats: Stretches, text_starts: np.ndarray) -> pa.RecordBatch:
        """Pack duplicate spans found within this batch. A negative bucket id skips the search."""
        text_ids = repeats.text
        offsets = text_starts[repeats.text]
        spans = (
            self.doc[text_ids],
            self.checksum[text_ids],
            repeats.start - offsets,
            repeats.end - offsets,
        )
        bypass_bucket = -1 - abs(hash((int(self.doc[0]), int(self.checksum[-1]))) // 2)
        return _SPAN_LAYOUT.pack([(bypass_bucket, *_merged(*spans))])


def profile_corpus(docs: DataFrame) -> tuple[int, pa.Array]:
    """Return the bucket count and a bounded sample of excerpts for packed documents."""
    size = F.octet_length("text")
    count, text_bytes = docs.agg(F.count("text"), F.sum(size)).first()
    doc_hash = F.xxhash64(*DOCUMENT_KEY)
    start = 1 + F.pmod(
        F.xxhash64(doc_hash), F.greatest(size - EXCERPT_BYTES + 1, F.lit(1))
    )
    excerpts = (
        docs.filter(F.isnotnull("text"))
        .sample(min(1.0, MAX_EXCERPTS / max(count, 1)), seed=0)
        .select(
            F.substring(F.col("text").cast("binary"), start.cast("int"), EXCERPT_BYTES)
        )
        .limit(MAX_EXCERPTS)
    )
    sample = pa.array(
        [bytes(excerpt) for (excerpt,) in excerpts.collect()], pa.binary()
    )
    return bucket_count(docs, text_bytes or 0), sample


def with_repeated_spans(
    docs: DataFrame,
    partition_fn: Callable[[DocumentBatch], Iterator[pa.RecordBatch]],
    search_fn: Callable[[pa.Table], SpanColumns],
) -> DataFrame:
    """Add a ``spans`` column of duplicate spans to packed documents.

    ``partition_fn`` splits each batch into per-bucket payloads, and ``search_fn`` finds the spans
    in one bucket. A document's spans may overlap, and the column is null if it has none.
    """

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(byte_lengths(batch["text"]), BATCH_BYTES):
                yield from partition_fn(_to_sorted_batch(batch[row_slice]))

    def search_bucket(payloads: pa.Table) -> pa.Table:
        is_bypass_bucket = payloads["bucket"][0].as_py() < 0
        spans = (
            _SPAN_LAYOUT.unpack(payloads)
            if is_bypass_bucket
            else _merged(*search_fn(payloads))
        )
        return pa.table(list(spans), names=[*DOCUMENT_KEY, "start", "end"])

    spans = store(
        docs.select(*DOCUMENT_KEY, F.col("text").cast("binary"))
        .mapInArrow(map_partition, PARCEL_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(search_bucket, _SPAN_SCHEMA)
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    return docs.join(spans, DOCUMENT_KEY, "left")


def apply_span_removal(
    docs: DataFrame, remove_fn: Callable[..., tuple], result_type: pa.StructType
) -> DataFrame:
    """Unpack documents and add the ``result_type`` fields from ``remove_fn(text, spans)``."""

    def remove_batch_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = [pa.array([], result_type)]
        for row_slice in slice_by_size(byte_lengths(texts), BATCH_BYTES):
            rows = zip(texts[row_slice].to_pylist(), spans[row_slice].to_pylist())
            results.append(
                pa.array(
                    [remove_fn(text or b"", doc_spans) for text, doc_spans in rows],
                    result_type,
                )
            )
        return pa.concat_arrays(results)

    remove_spans_udf = F.arrow_udf(remove_batch_spans, from_arrow_type(result_type))
    return unpack_row_with_struct(
        docs, remove_spans_udf(F.col("text").cast("binary"), "spans")
    )


def remove_spans(
    items: bytes | list, spans: list[dict] | None
) -> tuple[list[dict], list]:
    """Return the sorted, merged spans and the segments of ``items`` that remain outside them."""
    merged_spans, segments, last_end = [], [], 0
    for start, end in sorted((span["start"], span["end"]) for span in spans or ()):
        if start > last_end or not merged_spans:
            segments.append(items[last_end:start])
            merged_spans.append({"start": start})
        last_end = merged_spans[-1]["end"] = max(last_end, end)
    return merged_spans, [*segments, items[last_end:]]


def _to_sorted_batch(batch: pa.RecordBatch) -> DocumentBatch:
    doc_ids, checksums = (batch[name].to_numpy() for name in DOCUMENT_KEY)
    order = np.lexsort((checksums, doc_ids))
    order = order[is_run_start(doc_ids[order], checksums[order])]
    return DocumentBatch(doc_ids[order], checksums[order], batch["text"].take(order))


def _merged(doc_ids, checksums, starts, ends) -> SpanColumns:
    order = np.lexsort((checksums, doc_ids))
    is_doc_start = is_run_start(doc_ids[order], checksums[order])
    doc_offsets = np.cumsum(is_doc_start) - 1 << 32
    starts, ends = merge_spans(doc_offsets + starts[order], doc_offsets + ends[order])
    doc_indices = order[is_doc_start][starts >> 32]
    return (
        doc_ids[doc_indices],
        checksums[doc_indices],
        starts.astype(np.int32),
        ends.astype(np.int32),
    )
