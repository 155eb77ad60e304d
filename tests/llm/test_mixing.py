"""Test hypergeometric sampling, the quota-splitting tree and the source mixing built on them."""

import random
from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from tests.compare import rows
from tests.llm import corpora
from tripmart.llm import mixing
from tripmart.llm.splitting import hypergeometric, split_quotas
from tripmart.session import create_local_df

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize(
    "good, total, drawn", [(7, 10, 6), (0, 5, 3), (900, 2_000, 700)]
)
def test_samples_follow_hypergeometric_distribution(spark, good, total, drawn):
    params = (F.lit(value).cast("long") for value in (good, total, drawn))
    counts = dict(
        spark.range(4_000)
        .groupBy(hypergeometric(*params, F.col("id")))
        .count()
        .collect()
    )
    empirical_cdf = expected_cdf = 0
    for k in range(drawn + 1):
        empirical_cdf += counts.get(k, 0) / 4_000
        expected_cdf += (
            comb(good, k) * comb(total - good, drawn - k) / comb(total, drawn)
        )
        assert empirical_cdf == pytest.approx(expected_cdf, abs=0.03)


def test_split_quotas_assigns_each_draw_once_to_balanced_shards(spark):
    quotas = {"a": 40_000, "b": 3, None: 20_000, "none": 0}
    quotas_df = create_local_df(spark, quotas.items(), "source string, quota long")
    leaves = split_quotas(quotas_df, 37, seed=1).collect()
    shard_sizes = Counter()
    draws = {source: [] for source in quotas}
    for shard, source, start, count in leaves:
        shard_sizes[shard] += count
        draws[source] += range(start, start + count)
    assert all(
        sorted(draws[source]) == list(range(quota)) for source, quota in quotas.items()
    )
    assert set(shard_sizes) == set(range(37)) and set(shard_sizes.values()) == {
        1_621,
        1_622,
    }
    source_a_counts = [leaf.draws for leaf in leaves if leaf.source == "a"]
    assert 1_000 < min(source_a_counts) < 1_070 and 1_092 < max(source_a_counts) < 1_162


def test_sources_reach_their_capped_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SPAN_ROWS", 16)
    rng = random.Random(0)
    source_lengths = [5, 15] * 10, [2, 18] * 30, [10, 10] * 60
    doc_specs = [
        (n, source)
        for source, lengths in zip(["a", None, "c"], source_lengths)
        for n in lengths
    ]
    docs = [
        (i, " ".join(corpora.random_words(rng, n)), source)
        for i, (n, source) in enumerate(doc_specs)
    ]

    def run_mix(records):
        df = corpora.documents(spark, records, SOURCE_DOCUMENT_SCHEMA)
        return mixing.mix_sources(
            df, {"a": 3, None: 1, "c": 2}, shards=3, block_words=30
        )

    # Source "a" is capped at 2 * 200 of the 3,000 words. The remaining 2,600 are split 1:2.
    mixed = run_mix(docs)
    usage = mixed.usage().collect()
    targets = {row.source: row.target for row in usage}
    assert targets == pytest.approx({"a": 400, None: 2_600 / 3, "c": 5_200 / 3})
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in usage if row.source == source) - target) <= 10
        )
    assert {row.taken / row.size for row in usage} == {1, 2}

    sampled_rows = mixed.documents().collect()
    assert Counter(row.doc_id for row in sampled_rows) == {
        r.doc_id: r.taken // r.size for r in usage
    }
    assert [row.mix_shard for row in sampled_rows] == sorted(
        row.mix_shard for row in sampled_rows
    )
    assert run_mix(docs[::-1]).documents().collect() == sampled_rows

    blocks = rows(mixed.copies.select("source", "block", "mix_shard").distinct())
    assert len(blocks) == len({block[:2] for block in blocks})
    assert sorted(Counter(shard for *_, shard in blocks).values()) == [33, 34, 34]


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (None, "a b", "x"),
        (1, None, "x"),
        (2, "", "hollow"),
        (3, "a", "unlisted"),
    ]
    edge_cases += [(4, "w " * 100_000, "x")] * 2
    docs = corpora.with_conflicting_columns(
        corpora.documents(spark, edge_cases, SOURCE_DOCUMENT_SCHEMA)
    )
    mixed = mixing.mix_sources(docs, {"x": 1, "hollow": 1}, share=9, shards=1)
    usage = mixed.usage().orderBy("doc_id").collect()
    assert [row.taken for row in usage] == [4, 0, 0, 0, 200_000, 200_000]
    assert [row.target for row in usage[1:4]] == [400_004, 0, 0]
    corpora.assert_columns_preserved(usage[0], {"size", "taken"})
