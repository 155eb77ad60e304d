"""Build verified connected components from LSH buckets without materializing all pairs.

Bucket members are first compared with the bucket's most central node, which connects clusters of
duplicates. Only members still outside that node's component are then compared with the rest, so
every edge that could merge two components is checked. Both passes compare blocks of texts within
tasks: a large bucket is spread over many tasks, and already connected pairs are skipped.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.frames import store
from tripmart.llm.shingles import weighted_overlap
from tripmart.operators.graphs import connected_components
from tripmart.storage.scratch import release

# Floating-point tolerance, so that a pair exactly at the threshold still matches.
EPSILON = 1e-9
# Each block holds about BLOCK_WEIGHT of text, with each text counting at least TEXT_WEIGHT. Every
# shingle has a weight of at least 1, so this bounds both memory and comparisons per task.
BLOCK_WEIGHT = 2_000_000
TEXT_WEIGHT = 2_000


def verified_components(sketches: DataFrame, threshold: float) -> DataFrame:
    """Return the ``component`` of each ``node`` that shares an LSH band with a similar node.

    ``sketches`` contains each node's ``bands`` and ``weight``, plus the ``shared_weight`` and
    packed ``vector`` of the shingles it shares with any other node.
    """
    members = sketches.select(
        "node", "weight", "shared_weight", F.explode("bands").alias("band")
    )
    by_centrality = F.struct(
        (F.col("shared_weight") / F.col("weight")).alias("share"), "node"
    )
    centres = (
        members.groupBy("band")
        .agg(F.max(by_centrality)["node"].alias("centre"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    centre_pairs = store(
        members.join(centres, "band").select("centre", "node", "weight").distinct()
    )
    candidates_by_centre = centre_pairs.selectExpr(
        "centre AS circle", "node", "weight", "node AS label", "node = centre AS probes"
    )
    first_pass = _merge_labels(candidates_by_centre, sketches, threshold)

    def with_label(df: DataFrame, node_column: str, label_column: str) -> DataFrame:
        joined = df.join(
            first_pass.toDF(node_column, label_column), node_column, "left"
        )
        return joined.withColumn(label_column, F.coalesce(label_column, node_column))

    candidates_by_component = store(
        with_label(with_label(centre_pairs, "node", "label"), "centre", "circle")
        .selectExpr("circle", "node", "weight", "label", "label != circle AS probes")
        .distinct()
    )
    second_pass = _merge_labels(candidates_by_component, sketches, threshold)
    components = store(
        first_pass.toDF("node", "label")
        .join(second_pass.toDF("label", "component"), "label", "left")
        .select("node", F.coalesce("component", "label").alias("component"))
        .union(second_pass)
        .distinct()
    )
    release(centre_pairs, first_pass, candidates_by_component, second_pass)
    return components


def _merge_labels(
    candidates: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    """Compare probe nodes with their candidate group and return the labels' connected components.

    ``circle`` identifies the group and ``probes`` flags its probe nodes. Each group forms a grid,
    with probes partitioned into rows and all nodes into columns. A tile is processed in one task.
    """
    block_fraction = (F.col("weight") + TEXT_WEIGHT) / BLOCK_WEIGHT
    grids = candidates.groupBy("circle").agg(
        F.ceil(F.sum(F.when(F.col("probes"), block_fraction))).alias("rows"),
        F.ceil(F.sum(block_fraction)).alias("columns"),
    )
    node_row, node_column = (
        F.pmod(F.xxhash64("node"), dimension) for dimension in ("rows", "columns")
    )

    def build_tiles(dimension: str, get_coordinates) -> Column:
        def build_tile(index: Column) -> Column:
            row, column = get_coordinates(index)
            return F.struct(row.alias("row"), column.alias("column"))

        return F.transform(F.sequence(F.lit(0), F.col(dimension) - 1), build_tile)

    column_tiles = build_tiles("rows", lambda row: (row, node_column))
    row_tiles = build_tiles("columns", lambda column: (node_row, column))
    node_tiles = F.when(
        F.col("probes"), F.array_union(column_tiles, row_tiles)
    ).otherwise(column_tiles)
    edges = store(
        candidates.join(grids.filter(F.col("rows") > 0), "circle")
        .join(sketches.drop("weight"), "node")
        .select("*", F.inline(node_tiles))
        .withColumn("probes", F.col("probes") & (F.col("row") == node_row))
        .groupBy("circle", "row", "column")
        .applyInArrow(
            lambda tile: _link_tile(tile, threshold), "source long, target long"
        )
    )
    components = connected_components(edges)
    release(edges)
    return components


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return a spanning forest over labels that connects each probe to its similar candidates."""
    labels, weights, shared_weights = (
        tile[name].to_numpy() for name in ("label", "weight", "shared_weight")
    )
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    vectors = tile["vector"].to_pylist()

    components, edges = labels.copy(), []
    for probe in np.flatnonzero(tile["probes"].to_numpy()):
        min_overlap = (weights + weights[probe]) * (
            threshold / (1 + threshold) - EPSILON
        )
        is_candidate = (
            np.minimum(shared_weights, shared_weights[probe]) >= min_overlap
        ) & (components != components[probe])
        for candidate in np.flatnonzero(
            is_candidate & (bands == bands[probe]).any(axis=1)
        ):
            is_disconnected = components[candidate] != components[probe]
            if (
                is_disconnected
                and weighted_overlap(vectors[probe], vectors[candidate])
                >= min_overlap[candidate]
            ):
                components[components == components[candidate]] = components[probe]
                edges.append((candidate, probe))
    source, target = labels[np.array(edges, int).reshape(-1, 2).T]
    return pa.table({"source": source, "target": target})
