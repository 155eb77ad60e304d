"""Exact top-k search by inner product over a forest of M-trees.

Vectors are hash-partitioned evenly into trees of bounded size, and the pages of all trees form an
index table that can be persisted and reused. Each block of queries searches every tree, and the
per-tree results are merged into a global top k.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripmart.llm.frames import store
from tripmart.llm.mtree import Page, BestFirstSearch, bulk_load

_PAGE_SCHEMA = pa.schema(
    {
        "tree": pa.int64(),
        "page": pa.int32(),
        "is_leaf": pa.bool_(),
        "refs": pa.list_(pa.int64()),
        "vectors": pa.list_(pa.float64()),
        "parent_distances": pa.list_(pa.float64()),
        "radii": pa.list_(pa.float64()),
    }
)
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    vectors: DataFrame,
    *,
    tree_size: int = 16_384,
    page_size: int = 64,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Build and materialize a table of M-tree pages, with about ``tree_size`` vectors per tree.

    Rows with a null id, a null vector, or a null or non-finite component are skipped. Shorter
    vectors, including empty ones, are zero-padded. Duplicate rows are indexed separately.
    """
    if page_size < 2 or tree_size < 1:
        raise ValueError("a page needs room for two entries and a tree for one")

    def build_tree(rows: pa.Table) -> pa.Table:
        pages = bulk_load(rows["id"].to_numpy(), _to_matrix(rows["vector"]), page_size)
        tree_id = rows["tree"][0].as_py()
        records = [
            vars(page)
            | {"tree": tree_id, "page": page_id, "vectors": page.vectors.ravel()}
            for page_id, page in enumerate(pages)
        ]
        return pa.Table.from_pylist(records, _PAGE_SCHEMA)

    valid_vectors = _filter_valid_vectors(vectors, id_column, vector_column)
    partitioned = valid_vectors.withColumn(
        "tree", _hash_partition_id(_parts(valid_vectors, tree_size))
    )
    return store(
        partitioned.groupBy("tree").applyInArrow(
            build_tree, from_arrow_schema(_PAGE_SCHEMA)
        )
    )


def top_inner_products(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    skip_own_id: bool = True,
    block_size: int = 1_024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Ranks start at 1 and ties go to the smaller id. A query with fewer than ``k`` candidates returns
    all of them, or no rows if there are none. Scores are inner products and are exact below 2**53
    for integer vectors. Invalid queries are skipped as in ``build_index``, and queries with the
    same id share one ranking.
    """
    if min(k, block_size) < 1:
        raise ValueError("k and block_size must be at least 1")

    def search_tree(pages: pa.Table, block: pa.Table) -> pa.Table:
        if not (pages.num_rows and block.num_rows):
            return _HIT_SCHEMA.empty_table()
        query_ids = block["id"].to_numpy()
        search = BestFirstSearch(
            _deserialize_pages(pages),
            _to_matrix(block["vector"]),
            query_ids if skip_own_id else None,
            k,
        )
        query_indices, vec_ids, scores = search.run()
        return pa.table([query_ids[query_indices], vec_ids, scores], _HIT_SCHEMA)

    valid_queries = _filter_valid_vectors(queries, id_column, vector_column)
    num_blocks = _parts(valid_queries, block_size)
    num_trees = (index.agg(F.max("tree")).first()[0] or 0) + 1
    replicated_queries = valid_queries.withColumn(
        "block", _hash_partition_id(num_blocks)
    ).withColumn("tree", _explode_partition_ids(num_trees))
    hits = (
        index.withColumn("block", _explode_partition_ids(num_blocks))
        .groupBy("tree", "block")
        .cogroup(replicated_queries.groupBy("tree", "block"))
        .applyInArrow(search_tree, from_arrow_schema(_HIT_SCHEMA))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = hits.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    # Also rejects NaN (Spark orders it above infinity) and null components (the predicate is null).
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    return vectors.filter(F.isnotnull("id") & is_finite)


def _parts(df: DataFrame, partition_size: int) -> int:
    return max(1, ceil(df.count() / partition_size))


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(
        F.xxhash64("id", "vector", F.spark_partition_id()), F.lit(num_partitions)
    )


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_partitions - 1)))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    list_array = vectors.combine_chunks()
    lengths = list_array.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        list_array.flatten().to_numpy()
    )
    return matrix


def _deserialize_pages(page_table: pa.Table) -> list[Page]:
    pages = []
    for is_leaf, *list_fields in zip(
        *page_table.sort_by("page").select(_PAGE_SCHEMA.names[2:]).columns
    ):
        refs, vectors, parent_distances, radii = (
            field.values.to_numpy() for field in list_fields
        )
        vectors = vectors.reshape(len(refs), -1)
        pages.append(Page(is_leaf.as_py(), refs, vectors, parent_distances, radii))
    return pages
