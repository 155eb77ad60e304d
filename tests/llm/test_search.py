"""Test M-tree search against brute-force scoring of every vector."""

import numpy as np
import pytest

from tests.compare import rows
from tests.llm import corpora
from tripmart.llm.mtree import BestFirstSearch, bulk_load
from tripmart.llm.search import build_index, top_inner_products

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(
    vectors: np.ndarray, query_id: int, k: int
) -> list[tuple[int, float]]:
    scores = (vectors @ vectors[query_id]).tolist()
    ranked_ids = sorted(
        set(range(len(vectors))) - {query_id}, key=lambda i: (-scores[i], i)
    )
    return [(i, scores[i]) for i in ranked_ids[:k]]


@pytest.mark.parametrize(
    "dimensions, values, capacity", [(1, 3, 2), (3, 2, 4), (16, 50, 8)]
)
def test_mtree_returns_top_k_and_breaks_ties_by_smallest_id(
    dimensions, values, capacity
):
    vectors = (
        np.random.default_rng(0)
        .integers(-values, values, (500, dimensions))
        .astype(float)
    )
    ids = np.arange(len(vectors))
    query_ids, hit_ids, scores = BestFirstSearch(
        bulk_load(ids, vectors, capacity), vectors[:40], ids, 7
    ).run()
    for i in range(40):
        assert list(
            zip(hit_ids[query_ids == i], scores[query_ids == i])
        ) == brute_force_top_k(vectors, i, 7)


def test_stored_distances_prune_most_inner_products_on_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(0, 100, (32, 8)), 128, axis=0) + rng.normal(
        size=(4_096, 8)
    )
    search = BestFirstSearch(
        bulk_load(np.arange(4_096), vectors, 16), vectors[::64], None, 5
    )
    search.run()
    assert search.products_computed < 0.2 * 64 * 4_096


def test_merges_top_k_across_trees_and_blocks(spark):
    vectors = np.random.default_rng(2).integers(-3, 4, (400, 4)).astype(float)
    vectors[100:240] = vectors[0]
    df = corpora.documents(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    index = build_index(df, tree_size=90, page_size=4)
    assert rows(
        top_inner_products(index, df.filter("vec_id % 10 = 0"), 5, block_size=15)
    ) == [
        (query_id, rank, *hit)
        for query_id in range(0, 400, 10)
        for rank, hit in enumerate(brute_force_top_k(vectors, query_id, 5), 1)
    ]


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, []),
        (3, [1.0, 1.0, 9.0]),
        (3, [1.0, 1.0, 9.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [float("nan")]),
        (7, [-np.inf]),
        (None, [9.0]),
    ]
    df = corpora.with_conflicting_columns(
        corpora.documents(spark, valid_rows + invalid_rows, VECTOR_SCHEMA)
    )
    result_df = top_inner_products(
        build_index(df), df.filter("vec_id IN (0, 4, 5, 6, 7)")
    )
    assert rows(result_df) == [
        (0, 1, 1, 3.0),
        (0, 2, 3, 3.0),
        (0, 3, 3, 3.0),
        (0, 4, 2, 0.0),
    ]
