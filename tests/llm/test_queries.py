"""Test the named corpus queries and the pipeline on typical, edge-case and empty tables."""

from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.compare import assert_matches_sql
from tests.llm.corpora import assert_columns_preserved, with_conflicting_columns
from tripmart.llm import queries
from tripmart.llm.frames import store

QUERIES_WITH_SQL = [
    "substring_dedup",
    "exact_top_k",
    "url_filter",
    "benchmark_decontamination",
]
PER_DOCUMENT_QUERIES = [
    "line_dedup",
    "sharding",
    "source_mixing",
    "toxicity",
    "suffix_array_dedup",
    "minhash_near_dedup",
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_corpus", "empty_corpus"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = getattr(queries, name)(spark, data_dir)
    assert_matches_sql(result_df, data_dir, queries.get_reference_sql(name))


@pytest.mark.parametrize("name", PER_DOCUMENT_QUERIES)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, name):
    assert getattr(queries, name)(spark, empty_corpus).collect() == []


def test_sharding_reports_document_size_and_checksum(spark, odd_corpus):
    docs = queries.read_table(spark, odd_corpus, "documents").collect()
    texts = {row.doc_id: (row.text or "").encode() for row in docs}
    assert {
        row.doc_id: row[1:3] for row in queries.sharding(spark, odd_corpus).collect()
    } == {doc_id: (len(text) + 1, crc32(text)) for doc_id, text in texts.items()}


def test_sources_are_weighted_in_code_point_order_with_null_last(spark, odd_corpus):
    weights = queries.assign_source_weights(
        queries.read_table(spark, odd_corpus, "documents")
    )
    assert dict(weights.collect()) == {"B": 3, "a": 1, "é": 2, None: 3}


def test_each_stage_outputs_expected_documents(spark, small_dir):
    docs = input_df = queries.read_table(spark, small_dir, "documents")
    id_counts = [Counter(row.doc_id for row in docs.collect())]
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = store(stage(spark, docs, small_dir))
        id_counts.append(Counter(row.doc_id for row in docs.collect()))
    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = id_counts
    assert raw > non_toxic > deduplicated > decontaminated
    assert (
        set(mixed) <= set(decontaminated)
        and set(mixed.values()) == {1, 2}
        and sharded == mixed
    )

    leaks = (
        queries.benchmark_decontamination(spark, small_dir)
        .filter("contaminated")
        .collect()
    )
    assert set(decontaminated) == set(deduplicated) - {row.doc_id for row in leaks}
    assert docs.agg(F.count_distinct("text")).first()[0] == len(mixed)


def test_each_stage_handles_edge_case_rows_and_conflicting_columns(spark, odd_corpus):
    base_df = queries.read_table(spark, odd_corpus, "documents")
    null_id_df = base_df.filter("doc_id = 7").withColumn("doc_id", F.lit(None))
    docs = input_df = with_conflicting_columns(
        base_df.union(base_df.filter("doc_id < 3")).union(null_id_df)
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = store(stage(spark, docs, odd_corpus))
    results = docs.collect()
    assert sorted(row.slot * 8 + row.shard for row in results) == list(
        range(len(results))
    )
    assert all(row.text.split() for row in results)
    assert_columns_preserved(results[0], {"shard"})


def test_pipeline_runs_on_empty_tables(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
