"""Test the Feistel permutation and the shard assignment built on it."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm import corpora
from tripmart.llm.permutation import permute, unpermute
from tripmart.llm.sharding import assign_shards, row_number_at, write_shards
from tripmart.session import overridden


def test_permutation_is_bijective_for_every_domain_size(spark):
    size, index = F.col("id"), F.col("number")
    permuted_df = (
        spark.range(1, 140)
        .withColumn("number", F.explode(F.sequence(F.lit(0), size - 1)))
        .withColumn("place", permute(index, size, F.lit(7)))
    )
    position = F.col("place")
    is_valid = position.between(0, size - 1) & (
        unpermute(position, size, F.lit(7)) == index
    )
    n_valid, n_fixed_points, n_total = permuted_df.agg(
        F.count_if(is_valid), F.count_if(position == index), F.count("*")
    ).first()
    assert n_valid == n_total and n_fixed_points < 200


def test_sharding_is_balanced_shuffled_deterministic_and_invertible(spark, tmp_path):
    docs = corpora.documents(spark, [(3 * i, "text") for i in range(1_003)])
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded_df = assign_shards(docs, 5)
    results = sharded_df.collect()
    assert sorted(row.slot * 5 + row.shard for row in results) == list(range(1_003))
    assert all(row.doc_id == 3 * row.row_number for row in results)
    assert abs(sharded_df.corr("doc_id", "slot")) < 0.1
    assert rows(assign_shards(docs.repartition(7), 5)) == rows(sharded_df)
    assert rows(assign_shards(docs, 5, seed=1)) != rows(sharded_df)

    computed_row_number = row_number_at(F.col("shard"), F.col("slot"), 1_003, 5)
    assert (
        sharded_df.filter(computed_row_number == F.col("row_number")).count() == 1_003
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=4").glob("*.parquet"))
    assert sum((pq.read_table(file)["slot"].to_pylist() for file in files), []) == list(
        range(200)
    )


def test_assigns_slot_to_every_edge_case_row(spark):
    edge_cases = [(None, None), (1, ""), (1, "x" * 2_000_000)] + [(2, "again")] * 30
    results = assign_shards(
        corpora.with_conflicting_columns(corpora.documents(spark, edge_cases))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in results) == Counter(edge_cases)
    assert sorted(row.slot * 8 + row.shard for row in results) == list(
        range(len(edge_cases))
    )
    corpora.assert_columns_preserved(results[0], {"shard"})
