"""Group near-duplicate documents by weighted MinHash over TF-IDF shingles.

IDF weighting keeps boilerplate from making unrelated pages look similar. Consistent weighted
samples are split into LSH bands, texts that match on a band become candidate pairs, and a pair is
linked if its exact weighted Jaccard similarity meets the threshold. Groups are the connected
components of the resulting graph.
"""

from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripmart.llm.frames import (
    MAX_ID,
    prevent_inlining,
    store,
    unpack_row,
    pack_documents,
)
from tripmart.llm.hashed_table import HashedTable
from tripmart.llm.linking import EPSILON, verified_components
from tripmart.llm.parcels import bucket_count
from tripmart.llm.shingles import (
    assign_chunks,
    find_shared_shingles,
    compute_tfidf_vectors,
)
from tripmart.llm.weighted_sampling import band_keys, weighted_samples
from tripmart.storage.scratch import release

_SKETCH_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "weight": pa.float64(),
        "shared_weight": pa.float64(),
        "vector": pa.binary(),
        "bands": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingling and LSH settings for near-duplicate detection.

    The more near duplicates a text has, the lower the IDF of their common shingles relative to
    their edits. An ``idf_power`` below 1 dampens this effect so that very large groups do not
    split. With the default bands, the false negative rate at the threshold is about 1 in 20,000.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_power: float = 0.5
    bands: int = 25
    band_samples: int = 5

    def __post_init__(self):
        counts = self.shingle_words, self.bands, self.band_samples
        if not 0 < self.threshold <= 1 or min(counts) < 1:
            raise ValueError(
                "threshold must lie above 0 and at most at 1, counts at least at 1"
            )


def group_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``group_id`` (the group's smallest id) and ``group_size`` (its row count) to each row.

    Words are lowercased runs of letters, digits and non-ASCII characters. A text shorter than the
    shingle size forms a single shingle. Shingle frequencies are counted over distinct texts, so
    exact duplicates do not make a text's shingles look like boilerplate.

    Texts that differ only in case always share a group, even if they contain no words. A row with
    a null text forms its own group. Null ids sort last, so ``group_id`` is null only if the group
    has no other id. Duplicate rows are all returned and counted. Long texts are not truncated.
    """
    # Add temporary columns instead of packing the row, so unused columns are not shuffled.
    digest_col, group_col = (f"{name}_{uuid4().hex}" for name in ("digest", "group"))
    groups = _find_duplicate_groups(
        pack_documents(docs, id_column, text_column), config
    )
    joined = docs.withColumn(
        digest_col, _digest(_to_lowercase_bytes(F.col(text_column)))
    ).join(
        groups.select(
            F.col("digest").alias(digest_col), F.struct("*").alias(group_col)
        ),
        digest_col,
        "left",
    )
    canonical_id = F.coalesce(f"{group_col}.keeper.doc", F.col(id_column).cast("long"))
    output_columns = {
        "group_id": F.nullif(canonical_id, F.lit(MAX_ID)),
        "group_size": F.coalesce(f"{group_col}.group_size", F.lit(1)),
    }
    return joined.withColumns(output_columns).drop(digest_col, group_col)


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, choosing the smallest id."""
    packed = pack_documents(docs, id_column, text_column)
    groups = _find_duplicate_groups(packed, config)
    digest = prevent_inlining(_digest(_to_lowercase_bytes(F.col("text"))))
    hashed_docs = packed.select("row", "doc", digest.alias("digest"))

    # Prefilter by hash so that most documents without a duplicate skip the shuffle.
    digest_hash = F.xxhash64("digest")
    duplicate_filter = HashedTable.marking(groups.select(digest_hash.alias("hash")))
    is_candidate = F.isnotnull("digest") & (duplicate_filter[digest_hash] == 1)
    # Aggregate exact duplicates map-side so that a frequent text does not skew the shuffle.
    sort_key = F.struct("doc", F.xxhash64(F.col("row").cast("string")))
    deduplicated = (
        hashed_docs.filter(is_candidate)
        .groupBy("digest")
        .agg(F.min_by("row", sort_key).alias("row"))
        .join(groups, "digest", "left")
        .filter(F.isnull("keeper") | (F.col("digest") == F.col("keeper.digest")))
    )
    return unpack_row(
        hashed_docs.filter(~is_candidate)
        .select("row")
        .union(deduplicated.select("row")),
        [],
    )


def _find_duplicate_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Map the ``digest`` of each text in a multi-row group to its ``keeper`` and ``group_size``.

    ``keeper`` holds the id and digest of the group's canonical document.
    """
    distinct_texts = store(
        assign_chunks(
            docs.filter(F.isnotnull("text"))
            .groupBy(_to_lowercase_bytes(F.col("text")).alias("text"))
            .agg(F.min("doc").alias("doc"), F.count("*").alias("copies"))
        ).withColumns(
            {
                "node": F.monotonically_increasing_id(),
                "digest": _digest(F.col("text")),
                "bytes": F.length("text"),
            }
        )
    )
    sketches = _build_sketches(distinct_texts, config)
    components = verified_components(sketches, config.threshold)
    members = store(
        distinct_texts.join(components, "node", "left")
        .filter(F.isnotnull("component") | (F.col("copies") > 1))
        .select(
            "digest",
            "doc",
            "copies",
            F.coalesce("component", "node").alias("component"),
        )
    )
    release(distinct_texts, sketches, components)

    groups = members.groupBy("component").agg(
        F.min(F.struct("doc", "digest")).alias("keeper"),
        F.sum("copies").alias("group_size"),
    )
    groups_by_digest = store(
        members.join(groups, "component").select("digest", "keeper", "group_size")
    )
    release(members)
    return groups_by_digest


def _to_lowercase_bytes(text: Column) -> Column:
    return F.lower(text.cast("string")).cast("binary")


def _digest(text: Column) -> Column:
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def _build_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute LSH band keys and shared-shingle vectors for texts that may have a near duplicate.

    The fraction of a text's weight that comes from shared shingles is an upper bound on its
    similarity to any other text, so texts where it falls below the threshold are pruned.
    """
    corpus_size, text_bytes = texts.agg(F.count("*"), F.sum("bytes")).first()
    shingle_size = config.shingle_words
    num_samples = config.bands * config.band_samples

    def sketch_chunk(chunk: pa.Table, shared_shingles: pa.Table) -> pa.Table:
        chunk_texts = chunk["text"].combine_chunks()
        vectors = compute_tfidf_vectors(
            chunk_texts, shared_shingles, shingle_size, corpus_size, config.idf_power
        )
        rows = []
        for node, vector in zip(chunk["node"].to_pylist(), vectors):
            weight = vector.weights.sum(dtype=float)
            shared_weight = vector.weights[vector.is_shared].sum(dtype=float)
            if weight and shared_weight >= (config.threshold - EPSILON) * weight:
                signature = weighted_samples(
                    vector.shingles, vector.weights, num_samples
                )
                bands = band_keys(signature, config.bands)
                rows.append((node, weight, shared_weight, vector.packed(), bands))
        return pa.Table.from_struct_array(pa.array(rows, pa.struct(_SKETCH_SCHEMA)))

    shared_shingles = store(
        find_shared_shingles(texts, shingle_size, bucket_count(texts, text_bytes or 0))
    )
    sketches = store(
        texts.select("chunk", "node", "text")
        .groupBy("chunk")
        .cogroup(shared_shingles.groupBy("chunk"))
        .applyInArrow(sketch_chunk, from_arrow_schema(_SKETCH_SCHEMA))
    )
    release(shared_shingles)
    return sketches
