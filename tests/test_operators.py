"""Test the generic operators against brute-force reference implementations."""

import itertools
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.compare import sort_rows, rows
from tripmart.operators import frames, graphs
from tripmart.operators.clustering import k_means, refine_clusters
from tripmart.operators.joins import join_skewed_groups, join_null_safe
from tripmart.operators.keys import with_dense_key
from tripmart.operators.proximity import GRID_COLUMNS_PER_BUCKET, proximity_groups
from tripmart.operators.quantiles import exact_quantiles
from tripmart.operators.regression import fit_group_effects, fit_grouped_ols
from tripmart.operators.sampling import stratified_sample
from tripmart.session import create_local_df, overridden
from tripmart.storage.scratch import release

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_compare_contents_counts_duplicate_rows(spark):
    left_df = create_local_df(spark, [(1,), (1,), (1,), (None,)], "a int")
    right_df = create_local_df(spark, [(1,), (None,), (2,)], "a int")
    assert rows(frames.compare_contents(left_df, right_df)) == [(4, 3, 2, 1)]


def test_null_safe_full_join_matches_null_keys(spark):
    left_df = create_local_df(spark, [(None, "a"), (1, "b")], "key int, left string")
    right_df = create_local_df(spark, [(None, "c"), (2, "d")], "key int, right string")
    joined_df = join_null_safe(left_df, right_df, ["key"], "full")
    assert rows(joined_df) == [(1, "b", None), (2, None, "d"), (None, "a", "c")]


def test_skew_join_spreads_hot_key_across_partitions_and_preserves_rows(spark):
    df = spark.range(6_000).withColumn(
        "key", F.when(F.col("id") >= 4_000, F.col("id") % 500)
    )
    groups_df = df.groupBy("key").count()
    with overridden(spark, NO_BROADCAST_CONF):
        joined_df = join_skewed_groups(
            df, groups_df, ["key"], size="count", row_id=["id"], hot_rows=100
        )
        actual = joined_df.select("id", "count", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in actual) == [
        (n, 4_000 if n < 4_000 else 4) for n in range(6_000)
    ]
    assert max(Counter(row[2] for row in actual).values()) < 1_500


@pytest.mark.parametrize("partitions", [1, 9])
def test_dense_keys_are_ordered_by_file_and_position(spark, partitions):
    contiguous_rows = [("b", n) for n in range(-3, 40)] + [("", 7)]
    sparse_rows = [("a", n * n - 90) for n in range(40)] + [
        ("c", -(2**63)),
        ("c", 2**63 - 1),
    ]
    df = create_local_df(
        spark, contiguous_rows + sparse_rows, "file string, row bigint"
    ).repartition(partitions)
    keyed_df = with_dense_key(df, "key", "file", "row", block_positions=64)
    assert rows(keyed_df) == [
        (key, *row) for key, row in enumerate(sorted(contiguous_rows + sparse_rows), 1)
    ]


def test_dense_keys_avoid_shuffle_for_contiguous_positions(spark):
    df = spark.range(1_000).withColumn("file", F.floor(F.col("id") / 300))
    plan = (
        with_dense_key(df, "key", "file", "id")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "partitioning" not in plan
    assert "Window" not in plan


@pytest.mark.parametrize("most_ordered", [10, 1_000])
def test_exact_quantiles(spark, monkeypatch, most_ordered):
    monkeypatch.setattr(
        "tripmart.operators.quantiles.MOST_ORDERED_VALUES", most_ordered
    )
    rng = random.Random(1)
    groups = {
        "within one bin": [1_000 + rng.randrange(50) / 1e6 for _ in range(100)],
        "both signs": [rng.uniform(-5, 5) for _ in range(101)] + [0.0, -0.0],
        "single": [3.0],
        None: [1e-300, 2.0, 2.0, 1e300],
    }
    records = [
        (name, value, None)
        for name, values in groups.items()
        for value in [*values, None]
    ]
    df = create_local_df(
        spark, records, "name string, value double, absent double"
    ).repartition(5)
    probabilities = (0.07, 0.5, 0.9, 1.0)
    quantile_specs = {
        f"q{index}": ("value", p) for index, p in enumerate(probabilities)
    }
    actual_df = exact_quantiles(
        df, ["name"], quantile_specs | {"none": ("absent", 0.5)}
    )

    def compute_quantile(values, p):
        return sorted(values)[math.ceil(Fraction(str(p)) * len(values)) - 1]

    assert rows(actual_df) == sort_rows(
        (
            name,
            len(values),
            0,
            *(compute_quantile(values, p) for p in probabilities),
            None,
        )
        for name, values in groups.items()
    )


@pytest.mark.parametrize("one_in", [1, 3, 100])
def test_stratified_sample_selects_lowest_hashes_per_stratum(spark, one_in):
    stratum_sizes = {None: 101, 1: 1, 2: 100, 3: 5_000}
    records = [
        (stratum, row) for stratum, size in stratum_sizes.items() for row in range(size)
    ]
    df = create_local_df(spark, records, "stratum int, row bigint")
    hashes_by_stratum = defaultdict(list)
    hashed_df = df.withColumn("lot", F.xxhash64(F.lit(4), "stratum", "row"))
    for stratum, row, row_hash in hashed_df.collect():
        hashes_by_stratum[stratum].append((row_hash % 2**64, row))
    sample_sizes = {
        stratum: math.ceil(size / one_in) for stratum, size in stratum_sizes.items()
    }

    sample_df = stratified_sample(
        df.repartition(7), ["stratum"], ["stratum", "row"], one_in=one_in, seed=4
    )
    assert rows(sample_df) == sort_rows(
        (stratum, row, size / sample_sizes[stratum])
        for stratum, size in stratum_sizes.items()
        for _, row in sorted(hashes_by_stratum[stratum])[: sample_sizes[stratum]]
    )


def test_connected_components_handles_chain_star_and_self_loop(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, -n) for n in range(2, 60)]
        + [(999, 999)] * 2
    )
    labels_df = graphs.connected_components(
        create_local_df(spark, edges, "source bigint, target bigint")
    )
    nodes_by_component = defaultdict(list)
    for node, component in rows(labels_df):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == brute_force.connected_components(
        edges
    )


@pytest.mark.parametrize(
    "edges",
    [
        [(1, 2, 5), (2, 1, 1), (2, 2, 3), (2, 3, 1), (4, 1, 2), (5, 6, 1)],
        [(1, 2, 1), (2, 1, 1), (3, 1, 1)],
        [(7, 7, 2)],
    ],
    ids=["dead ends", "periodic", "one node"],
)
def test_page_rank_matches_reference_solution(spark, edges):
    actual_df = graphs.page_rank(
        create_local_df(spark, edges, "source bigint, target bigint, weight bigint")
    )
    assert dict(rows(actual_df)) == pytest.approx(
        brute_force.page_rank(edges), abs=1e-9
    )


def test_shortest_paths_prefer_fewer_hops(spark):
    rng = random.Random(2)
    costs = {(n, n + 1): 2 for n in range(20, 90)} | {(20, 22): 4}
    costs |= {tuple(rng.sample(range(15), 2)): rng.randrange(4) for _ in range(40)}
    edges = [(*endpoints, cost) for endpoints, cost in costs.items()]
    actual_df = graphs.shortest_paths(
        create_local_df(spark, edges, "source bigint, target bigint, cost bigint")
    )
    assert rows(actual_df) == brute_force.shortest_paths(edges)


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_proximity_groups(spark, settings):
    rng, max_distance = random.Random(3), 10
    origins = (0, GRID_COLUMNS_PER_BUCKET * max_distance)
    points = [
        (
            rng.randrange(12),
            rng.choice(origins) + rng.randrange(-45, 45),
            rng.randrange(-45, 45),
        )
        for _ in range(900)
    ]
    points += [(20, 5, 5)] * 30 + [(None, 5, 5), (20, None, 5)] * 2
    edges = [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(points), 2)
        if None not in (*a, *b)
        and a[0] == b[0]
        and max(abs(a[1] - b[1]), abs(a[2] - b[2])) <= max_distance
    ]
    records = [(point_id, *point) for point_id, point in enumerate(points)]
    df = create_local_df(spark, records, "id int, kind int, x bigint, y bigint")
    with overridden(spark, settings):
        groups_df = proximity_groups(df, ["kind"], "x", "y", max_distance, ["id"])
        actual = rows(groups_df.select("id", "group_first.id", "group_size"))
    assert actual == sorted(
        (member, group[0], len(group))
        for group in brute_force.connected_components(edges)
        for member in group
    )


def test_grouped_ols_matches_numpy_and_skips_rank_deficient_groups(spark):
    inputs = np.random.default_rng(4).uniform(1, 9, (50, 3))
    records = [
        ("noisy", a, b, 3 + 2 * a - b + noise) for a, b, noise in inputs.tolist()
    ]
    records += [("constant", 0.1, b, y) for _, b, y in inputs.tolist()]
    records += [("collinear", a, 3 * a + 1, y) for a, _, y in inputs.tolist()]
    df = create_local_df(
        spark, records, "name string, a double, b double, y double"
    ).repartition(7)
    (actual,) = fit_grouped_ols(df, ["name"], "y", "a", "b").collect()

    design_matrix = np.column_stack([np.ones(50), inputs[:, :2]])
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
        design_matrix, [row[3] for row in records[:50]]
    )
    assert actual[:2] == ("noisy", 50)
    assert actual[2:] == pytest.approx(
        (*coefficients, math.sqrt(residual_sum_squares / 50))
    )


def test_group_effects_are_additive_and_fall_back_for_unseen_groups(spark):
    training_rows = [("a", 1, 11.0), ("a", 2, 13.0), (None, 1, 21.0), (None, 2, 23.0)]
    schema = "kind string, size int, y double"
    groupings = [(["kind"], 0), (["size"], 0)]
    model = fit_group_effects(
        create_local_df(spark, training_rows, schema), F.col("y"), groupings
    )
    scoring_df = create_local_df(
        spark, [*training_rows, ("new", 2, 18.0), ("new", 9, 17.0)], schema
    )
    predictions = model.predict(scoring_df, "predicted").collect()
    assert len(predictions) == 6
    assert all(row["predicted"] == row["y"] for row in predictions)


def test_k_means_caps_cluster_count_at_distinct_points(spark):
    points_df = create_local_df(
        spark, [([0.1, 0.9],)] * 3 + [([0.7, 0.3],)], "vector array<double>"
    )
    actual = k_means(points_df, "vector", 4).collect()
    assert sorted(Counter(row["cluster"] for row in actual).values()) == [1, 3]
    assert [row["centre_distance"] for row in actual] == pytest.approx([0] * 4)


def test_empty_cluster_is_reseeded(spark):
    points_df = create_local_df(
        spark, [([x],) for x in (0.0, 1.0, 10.0, 11.0, 30.0)], "vector array<double>"
    )
    actual_df = refine_clusters(points_df, "vector", 3, [[0.0], [12.0], [500.0]])
    assert [row[2] for row in rows(actual_df)] == [0.5, 0.5, 0.5, 0.5, 0.0]


def test_iterative_operators_clean_up_intermediate_scratch_tables(spark):
    chain_df = spark.range(40).selectExpr(
        "id AS source", "id + 1 AS target", "1 AS cost"
    )
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(scratch_dir.glob("tripmart-*"))
    assert graphs.shortest_paths(chain_df).count() == 820
    labels_df = graphs.connected_components(chain_df.drop("cost"))
    assert len(set(scratch_dir.glob("tripmart-*")) - existing_dirs) == 2
    release(labels_df, labels_df, chain_df)
    assert len(set(scratch_dir.glob("tripmart-*")) - existing_dirs) == 1
