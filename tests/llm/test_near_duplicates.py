"""Test weighted sampling and near-duplicate grouping against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations
from math import log

import numpy as np
import pytest

from tests.llm import corpora
from tripmart.llm import linking, parcels
from tripmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tripmart.llm.weighted_sampling import weighted_samples


def brute_force_groups(docs, threshold: float, idf_power: float) -> dict[int, int]:
    counts = {
        text: Counter(zip(*(text.split()[i:] for i in range(5)))) for _, text in docs
    }
    doc_frequency = Counter(
        shingle for shingles in counts.values() for shingle in shingles
    )
    idf = {
        shingle: 1 + log((1 + len(counts)) / (1 + n))
        for shingle, n in doc_frequency.items()
    }
    vectors = {
        doc_id: Counter(
            {key: n * idf[key] ** idf_power for key, n in counts[text].items()}
        )
        for doc_id, text in docs
    }
    groups = {doc_id: doc_id for doc_id in vectors}
    for (id_a, a), (id_b, b) in combinations(vectors.items(), 2):
        if (a & b).total() >= threshold * (a | b).total():
            low, high = sorted([groups[id_a], groups[id_b]])
            groups = {
                doc_id: low if label == high else label
                for doc_id, label in groups.items()
            }
    return groups


@pytest.mark.parametrize("spread", [0.1, 0.5, 3])
def test_sample_collision_rate_matches_weighted_jaccard_similarity(spread):
    rng = np.random.default_rng(0)
    elements = rng.integers(0, 2**63, 600).astype(np.uint64)
    weights_a = rng.uniform(0.2, 20, 600)
    weights_b = weights_a * rng.lognormal(0, spread, 600)
    collisions = weighted_samples(elements, weights_a, 3_000) == weighted_samples(
        elements[50:], weights_b[50:], 3_000
    )
    weights_b[:50] = 0
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert collisions.mean() == pytest.approx(similarity, abs=0.025)


# One sample per band produces large LSH buckets, where most edges do not involve the bucket center.
@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(idf_power=1, bands=8, band_samples=1)],
)
def test_groups_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(parcels, "MOST_BUCKET_BYTES", 20_000)
    monkeypatch.setattr(linking, "BLOCK_WEIGHT", 10_000)
    rng = random.Random(0)
    boilerplate = corpora.random_words(rng, 200)
    texts = [corpora.random_words(rng, 150) for _ in range(10)]
    for _ in range(110):
        texts.append(
            corpora.apply_random_edits(rng, rng.choice(texts[-12:]), rng.randint(0, 3))
        )
    texts += [boilerplate + corpora.random_words(rng, 20) for _ in range(30)] + [
        texts[0] * 2
    ]
    docs = list(zip(rng.sample(range(1_000), len(texts)), map(" ".join, texts)))

    expected = brute_force_groups(docs, 0.8, similarity.idf_power)
    sizes = Counter(expected.values())
    assert max(sizes.values()) > 10 and all(
        sizes[doc_id] == 1 for doc_id, _ in docs[-31:]
    )
    results = group_near_duplicates(
        corpora.documents(spark, docs), similarity
    ).collect()
    assert {row.doc_id: row.group_id for row in results} == expected
    assert all(row.group_size == sizes[row.group_id] for row in results)


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    long_doc = corpora.random_words(rng, 60_000)
    edge_cases = [
        (None, "two words"),
        (1, None),
        (2, None),
        (3, ""),
        (4, ""),
        (5, "?"),
        (6, "Two, WORDS"),
    ]
    edge_cases += [
        (7, "again"),
        (7, "again"),
        (8, " ".join(long_doc)),
        (9, " ".join(long_doc[500:])),
    ]
    docs = corpora.with_conflicting_columns(corpora.documents(spark, edge_cases))
    results = group_near_duplicates(docs).orderBy("doc_id").collect()
    assert [row.group_id for row in results] == [6, 1, 2, 3, 3, 5, 6, 7, 7, 8, 8]
    corpora.assert_columns_preserved(results[0], {"group_id"})

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        1,
        2,
        3,
        5,
        6,
        7,
        8,
    ]
