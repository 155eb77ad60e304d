"""Join-based graph algorithms over an edge list with ``source`` and ``target`` columns.

Each algorithm iterates to convergence and checkpoints its state to a scratch table. This truncates
the lineage, so losing an executor recomputes at most one pass. Each pass releases the previous one.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.errors import ConvergenceError
from tripmart.functions import ColumnOrName
from tripmart.functions.measures import floor_divide
from tripmart.storage.scratch import materialize, release

EDGES_PER_TASK = 100_000
RANK_STEPS_PER_PASS = 10
MAX_RANK_PASSES = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the member
    of its neighbourhood with the lowest hash. The graph shrinks by a constant factor per pass, so
    even a long chain needs only O(log n) passes. The first pass merges sources into their targets,
    which immediately collapses any star whose edges point to its centre. The result is a scratch
    table.
    """
    mappings = []
    edges = materialize(edges)
    initial_partitions = num_partitions = max(1, ceil(edges.count() / EDGES_PER_TASK))
    while num_partitions:
        mappings.append(
            materialize(
                _min_hash_neighbours(edges, len(mappings)).coalesce(num_partitions)
            )
        )
        edges = _materialize_and_release(
            edges, _contract_edges(edges, mappings[-1]).coalesce(num_partitions)
        )
        num_partitions = ceil(edges.count() / EDGES_PER_TASK)

    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        parent_labels = labels.toDF("component", "later")
        labels = mapping.join(parent_labels, "component", "left").select(
            "node", F.coalesce("later", "component").alias("component")
        )
    labels = materialize(labels.coalesce(initial_partitions))
    release(edges, *mappings)
    return labels


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``. Edges must have a positive ``weight``.

    Dangling nodes distribute their score uniformly over all nodes. The scores sum to 1, with an
    L1 error below ``tolerance``.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    # Add a zero-weight self-loop to every node. This keeps nodes without incoming edges in the
    # result and gives each iteration access to the node's previous score.
    self_loops = (
        _distinct_nodes(edges)
        .select("node", "node", F.lit(0))
        .toDF("source", "target", "weight")
    )
    transitions = materialize(
        edges.unionByName(self_loops)
        .join(out_weights, "source", "left")
        .select(
            "source",
            "target",
            F.coalesce(F.col("weight") / F.col("out_weight"), F.lit(0.0)).alias(
                "share"
            ),
            F.isnotnull("out_weight").alias("has_exit"),
        )
    )
    nodes = transitions.filter(F.col("share") == 0).select(
        F.col("source").alias("node")
    )
    node_count = nodes.count()
    scores = nodes.withColumn("score", F.lit(1 / max(node_count, 1)))
    if node_count == 0:
        return scores

    # Like the restart term, dangling mass is spread uniformly. It only scales the solution, so the
    # iterations omit it and the scores are renormalized between passes.
    restart = (1 - damping) / node_count
    raw_scores = scores
    for _ in range(MAX_RANK_PASSES):
        raw_scores = _materialize_and_release(
            raw_scores, _iterate_page_rank(transitions, scores, restart, damping)
        )
        total_mass, outgoing_mass, delta = raw_scores.agg(
            F.sum("score"),
            F.sum(F.when(F.col("has_exit"), F.col("score"))),
            F.sum(F.abs(F.col("score") - F.col("before"))),
        ).first()
        scores = raw_scores.select("node", (F.col("score") / total_mass).alias("score"))
        if 2 * delta / total_mass * damping / (1 - damping) < tolerance:
            release(transitions)
            return scores
        restart = (1 - damping * outgoing_mass / total_mass) / node_count
    raise ConvergenceError(f"PageRank did not come within {tolerance}")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``cost`` from each ``source`` to every other reachable ``target``.

    Edges must have a non-negative integer ``cost``. ``hops`` is the minimum edge count among the
    lowest-cost paths.

    Each pass doubles the number of hops covered, so long chains need few passes. Once all shortest
    paths of up to h hops are known, any longer one of up to 2h hops is a path of exactly h hops
    followed by a known path, so only the h-hop paths need extending (Ioannidis, 1986).
    """
    edges = materialize(edges.filter(F.col("source") != F.col("target")))
    # Encode (cost, hops) as one sortable integer. Hops are always below twice the node count.
    base = 2 * _distinct_nodes(edges).count() + 1
    hops = F.col("length") % base
    length = (F.col("cost") * base + 1).alias("length")
    paths = _materialize_and_release(edges, edges.select("source", "target", length))

    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    max_hops = 1
    while not paths.filter(hops == max_hops).isEmpty():
        # The join fans out, so it needs more partitions than its input size suggests.
        repartitioned = paths.repartition(num_partitions, "source")
        extended_paths = (
            repartitioned.filter(hops == max_hops)
            .toDF("source", "via", "start")
            .join(repartitioned.toDF("via", "target", "rest"), "via")
            .filter(F.col("source") != F.col("target"))
            .select("source", "target", F.col("start") + F.col("rest"))
        )
        best_paths = (
            paths.union(extended_paths)
            .groupBy("source", "target")
            .agg(F.min("length").alias("length"))
        )
        paths = _materialize_and_release(paths, best_paths)
        max_hops = max_hops * 2
    return paths.select(
        "source",
        "target",
        floor_divide("length", base).alias("cost"),
        hops.cast("int").alias("hops"),
    )


def _materialize_and_release(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    materialized = materialize(new_df)
    release(old_df)
    return materialized


def _distinct_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("source", "target")).alias("node")).distinct()


def _min_hash_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    def hash_node(node: ColumnOrName) -> Column:
        return F.xxhash64(F.lit(iteration), node)

    candidate = F.col("target")
    if iteration:
        candidate = F.when(
            hash_node("source") < hash_node("target"), F.col("source")
        ).otherwise(candidate)
    return (
        edges.select(
            F.explode(F.array("source", "target")).alias("node"),
            candidate.alias("lower"),
        )
        .groupBy("node")
        .agg(F.min_by("lower", hash_node("lower")).alias("component"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("source", "one"), "source")
        .join(mapping.toDF("target", "other"), "target")
        .filter(F.col("one") != F.col("other"))
        .select(
            F.least("one", "other").alias("source"),
            F.greatest("one", "other").alias("target"),
        )
        .distinct()
    )


def _iterate_page_rank(
    transitions: DataFrame, scores: DataFrame, restart: float, damping: float
) -> DataFrame:
    is_self_loop = F.col("share") == 0
    node = F.col("target").alias("node")
    aggs = (
        (restart + damping * F.sum(F.col("share") * F.col("score"))).alias("score"),
        F.max(F.when(is_self_loop, F.col("score"))).alias("before"),
        F.max(is_self_loop & F.col("has_exit")).alias("has_exit"),
    )
    for _ in range(RANK_STEPS_PER_PASS):
        source_scores = scores.selectExpr("node AS source", "score")
        scores = transitions.join(source_scores, "source").groupBy(node).agg(*aggs)
    return scores
