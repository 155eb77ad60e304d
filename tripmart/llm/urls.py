"""Classify pages against URL allowlists and blocklists of any size.

Each URL is expanded into candidate join keys, one per combination of host suffix length (in labels)
and path prefix length used by the rules. A Bloom filter of the rules discards most keys map-side.
Only possible matches are joined with the rules, which removes the filter's false positives, and
only their pages are shuffled.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.names import ascii_lower
from tripmart.llm.arrays import sizes_to_offsets
from tripmart.llm.bloom import build_filter, might_contain
from tripmart.llm.frames import (
    prevent_inlining,
    nondeterministic_arrow_udf,
    store,
    unpack_row,
    pack_row,
)
from tripmart.session import create_local_df
from tripmart.storage.scratch import release

ALLOW, BLOCK = "allow", "block"

_URL = r"://([^/?#]*)([^?#]*)"
_RULE_KEY = ["rule_host", "rule_path"]
_RESULT_COLUMNS = ["host", "path", "rule", "verdict"]


def create_rule_table(
    spark: SparkSession, *, allow: Iterable[str] = (), block: Iterable[str] = ()
) -> DataFrame:
    """Build a small rule table for ``classify_urls`` from rules like ``example.org/private/``."""
    rules = [(rule, ALLOW) for rule in allow] + [(rule, BLOCK) for rule in block]
    parsed_rules = ((rule.partition("/"), verdict) for rule, verdict in rules)
    rows = (
        (host, slash + path, verdict) for (host, slash, path), verdict in parsed_rules
    )
    return create_local_df(spark, rows, "host string, path string, verdict string")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = ALLOW,
    bits_per_rule: int = 16,
    most_filter_bytes: int = 64 << 20,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to every page.

    The host follows the first ``://`` and is ASCII-lowercased; the path runs from there to the
    query or fragment. ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its
    host and all subdomains when its path is a prefix of the page's. The longest rule takes
    precedence, with ties broken by the longer host, and a rule listed as both allow and block
    blocks. Unmatched pages get the ``default`` verdict.

    The Bloom filter is broadcast and capped at ``most_filter_bytes``. Its size does not affect the
    result.

    A null URL, or one without ``://``, has an empty host and path. A null rule path is treated as
    empty; rules without a host or a valid verdict are ignored. Duplicate pages are preserved, and
    URLs are never truncated.
    """
    normalized_rules = store(_normalize_rules(rules))
    num_rules, label_counts, path_lengths = normalized_rules.agg(
        F.count("*"),
        F.collect_set(F.size(F.split("rule_host", r"\."))),
        F.collect_set(F.length("rule_path")),
    ).first()
    rule_hashes = normalized_rules.select(F.xxhash64(*_RULE_KEY).alias("hash"))
    bloom_filter = pages.sparkSession.sparkContext.broadcast(
        build_filter(rule_hashes, num_rules, bits_per_rule, most_filter_bytes)
    )

    def probe_filter(key_hashes: pa.Array) -> pa.Array:
        values = key_hashes.flatten().to_numpy()
        is_hit = might_contain(bloom_filter.value, values)
        offsets = sizes_to_offsets(is_hit)[
            sizes_to_offsets(key_hashes.value_lengths().to_numpy())
        ]
        return pa.ListArray.from_arrays(offsets, values[is_hit])

    probe_udf = nondeterministic_arrow_udf(probe_filter, "array<long>")
    url = F.coalesce(F.col(url_column), F.lit(""))
    candidate_keys = _cuts(label_counts, path_lengths)
    host = ascii_lower(F.regexp_extract(url, _URL, 1))
    path = F.regexp_extract(url, _URL, 2)
    probed = (
        pack_row(pages, host=host, path=path)
        .withColumn(
            "hashes", prevent_inlining(F.transform(candidate_keys, _hash_rule_key))
        )
        .select("row", "host", "path", probe_udf("hashes").alias("hits"))
    )
    is_candidate = F.size("hits") > 0

    rule = F.concat(*_RULE_KEY).alias("rule")
    best_matches = store(
        probed.filter(is_candidate)
        .select("host", "path", "hits", F.inline(candidate_keys))
        .filter(F.array_contains("hits", F.xxhash64(*_RULE_KEY)))
        .join(normalized_rules.hint("shuffle_hash"), _RULE_KEY)
        .groupBy("host", "path")
        .agg(
            F.max(
                F.struct(F.length(rule), F.length("rule_host"), rule, "verdict")
            ).alias("best")
        )
        .select("host", "path", "best.rule", "best.verdict")
    )
    release(normalized_rules)
    # Avoid a broadcast join: matches grow with the input and are far larger than their stored size.
    classified = probed.filter(is_candidate).join(
        best_matches.hint("merge"), ["host", "path"], "left"
    )
    all_pages = classified.unionByName(
        probed.filter(~is_candidate), allowMissingColumns=True
    )
    return unpack_row(all_pages.fillna(default, "verdict"), _RESULT_COLUMNS)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = ascii_lower("host").alias("rule_host")
    path = F.coalesce("path", F.lit("")).alias("rule_path")
    verdict = F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK).otherwise(ALLOW)
    valid_rules = rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    )
    return valid_rules.groupBy(host, path).agg(verdict.alias("verdict"))


def _cuts(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Build a page's (host suffix, path prefix) join keys for all lengths used by the rules."""

    def truncate_to_lengths(lengths: list[int], truncate) -> Column:
        return F.array_distinct(
            F.transform(F.lit(sorted(lengths)).cast("array<int>"), truncate)
        )

    host_suffixes = truncate_to_lengths(
        label_counts,
        lambda num_labels: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -num_labels
        ),
    )
    path_prefixes = truncate_to_lengths(
        path_lengths, lambda length: F.left("path", length)
    )

    def pair_with_paths(host: Column) -> Column:
        return F.transform(
            path_prefixes,
            lambda path: F.struct(host.alias(_RULE_KEY[0]), path.alias(_RULE_KEY[1])),
        )

    return F.flatten(F.transform(host_suffixes, pair_with_paths))


def _hash_rule_key(key: Column) -> Column:
    return F.xxhash64(*(key[name] for name in _RULE_KEY))
