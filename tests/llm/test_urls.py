"""Tests for URL rules and their Bloom pre-filter. All URLs are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tripmart.llm.bloom import build_filter, might_contain
from tripmart.llm.urls import classify_urls, create_rule_table
from tripmart.session import create_local_df

RULE_SCHEMA = "host string, path string, verdict string"


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(20_000).select(F.xxhash64("id").alias("hash"))
    bits = build_filter(hashes, 20_000, 16, 1 << 20)
    assert might_contain(bits, hashes.toArrow()["hash"].to_numpy()).all()
    unseen_hashes = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 50_000)
    assert might_contain(bits, unseen_hashes).mean() < 0.005


@pytest.mark.parametrize("most_filter_bytes", [64, 1 << 20])
def test_classify_urls_matches_brute_force_regardless_of_filter_size(
    spark, most_filter_bytes
):
    rng = random.Random(0)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xyé/", k=rng.randint(2, 5)))

    rules = {random_host_and_path(): rng.choice(["allow", "block"]) for _ in range(400)}
    pages = [
        ("https://{}{}?q=/x#f".format(*random_host_and_path()),) for _ in range(500)
    ]
    classified = classify_urls(
        corpora.documents(spark, pages, "url string"),
        create_local_df(
            spark, [(*rule, verdict) for rule, verdict in rules.items()], RULE_SCHEMA
        ),
        default="unknown",
        most_filter_bytes=most_filter_bytes,
    ).collect()
    assert len(classified) == 500 and {row.verdict for row in classified} == {
        "allow",
        "block",
        "unknown",
    }
    for row in classified:
        matching_rules = [
            (len(host + path), len(host), host + path, verdict)
            for (host, path), verdict in rules.items()
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.rule, row.verdict) == max(
            matching_rules, default=(None, "unknown")
        )[-2:]


def test_classify_urls_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("Bad.test", None, "block"),
        ("bad.test", "", "allow"),
        (None, "/", "block"),
    ]
    rules += [("", "", "block"), ("fine.test", "/", None)]
    long_url = "http://" + "a." * 50_000 + "BAD.test/" + "p" * 100_000
    urls = [
        None,
        "",
        "bad.test/",
        "http://fine.test/",
        "x://bad.test?a://b",
        long_url,
        long_url,
    ]
    pages = corpora.with_conflicting_columns(
        create_local_df(spark, enumerate(urls), "n int, url string")
    )
    classified = (
        classify_urls(pages, create_local_df(spark, rules, RULE_SCHEMA))
        .orderBy("n")
        .collect()
    )
    verdicts = [(row.rule, row.verdict) for row in classified]
    assert verdicts == [(None, "allow")] * 4 + [("bad.test", "block")] * 3
    assert {(row.host, row.path) for row in classified[:3]} == {("", "")}
    corpora.assert_columns_preserved(classified[0], {"host", "path"})
    assert classify_urls(pages, create_rule_table(spark)).filter(
        "verdict = 'allow'"
    ).count() == len(urls)
