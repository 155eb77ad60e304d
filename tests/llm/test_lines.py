"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tripmart.llm.frames import store
from tripmart.llm.hashed_table import MAX_UNPAGED_BITS, HashedTable
from tripmart.llm.line_signatures import line_signatures
from tripmart.llm.lines import remove_similar_lines


def brute_force_duplicate_lines(docs, threshold: float) -> dict[int, list[int]]:
    seen, removed = [], {}
    for doc_id, text in sorted(docs):
        removed[doc_id] = []
        for line_number, line in enumerate(text.split("\n")):
            if words := set(line.split()):
                if any(
                    len(words & other) / len(words | other) >= threshold
                    for other in seen
                ):
                    removed[doc_id].append(line_number)
                seen.append(words)
    return removed


@pytest.mark.parametrize("threshold, counter_bits, passes", [(0.8, 12, 2), (0.5, 2, 1)])
def test_matches_brute_force(spark, threshold, counter_bits, passes):
    rng = random.Random(counter_bits)
    bases = [
        corpora.random_words(rng, rng.choice([1, 4, 5, 9, 20, 40, 300]))
        for _ in range(150)
    ]

    def generate_line():
        base = rng.choice(bases)
        return " ".join(
            corpora.apply_random_edits(rng, base, rng.randint(0, 1 + len(base) // 6))
        )

    docs = [
        (doc_id, "\n".join(generate_line() for _ in range(8)))
        for doc_id in range(-40, 40)
    ]
    results = remove_similar_lines(
        corpora.documents(spark, docs),
        threshold,
        counter_bits=counter_bits,
        passes=passes,
    ).collect()
    assert {
        row.doc_id: row.removed_lines for row in results
    } == brute_force_duplicate_lines(docs, threshold)
    for row in results:
        kept_lines = [
            line
            for i, line in enumerate(row.text.split("\n"))
            if i not in row.removed_lines
        ]
        assert (row.kept_text, row.n_lines, row.n_removed) == (
            "\n".join(kept_lines),
            8,
            8 - len(kept_lines),
        )


def test_handles_threshold_boundaries_and_edge_case_rows(spark):
    long_line_words = [f"w{i}" for i in range(20_000)]
    cases = [
        ((None, "a b c d\nown"), "own"),
        ((1, None), None),
        ((2, ""), ""),
        ((3, "a b c d\n\n \nd c\tb a a\n"), "a b c d\n\n \n"),
        ((3, "a b c d\n\n \nd c\tb a a\n"), "a b c d\n\n \n"),
        ((4, "a b c d e\na b c\nA B C D"), "a b c\nA B C D"),
        ((5, "a b c d e f"), ""),
        ((6, " ".join(long_line_words)), " ".join(long_line_words)),
        ((7, " ".join(long_line_words[4_000:])), ""),
    ]
    docs = corpora.with_conflicting_columns(
        corpora.documents(spark, [row for row, _ in cases])
    )
    results = (
        remove_similar_lines(docs, counter_bits=10, passes=1)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept_text for row in results] == [expected for _, expected in cases]
    assert [row.n_lines for row in results[:4]] == [2, 0, 1, 5]
    corpora.assert_columns_preserved(results[0], {"n_removed"})


def test_runs_no_python_on_the_executors(spark, monkeypatch):
    stored_dfs = []

    def store_spy(df, **options):
        stored_dfs.append(df)
        return store(df, **options)

    monkeypatch.setattr("tripmart.llm.lines.store", store_spy)
    docs = [(1, "a b c d\r\n\t\v\f\r\n\xa0"), (2, "\t\v\f\r\nd\vc\fb a e\n\xa0\nown")]
    result_df = remove_similar_lines(corpora.documents(spark, docs), passes=1)
    assert {row.doc_id: row.removed_lines for row in result_df.collect()} == {
        1: [],
        2: [1, 2],
    }
    plans = [
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*stored_dfs, result_df]
    ]
    assert stored_dfs and not re.search("InArrow|InPandas|EvalPython", "\n".join(plans))


def test_per_task_counter_size_is_independent_of_corpus_size(spark, monkeypatch):
    recorded_bits = []

    def line_signatures_spy(texts, threshold, counter_bits):
        recorded_bits.append(counter_bits)
        return line_signatures(texts, threshold, counter_bits)

    monkeypatch.setattr("tripmart.llm.lines.line_signatures", line_signatures_spy)
    for n_docs in (10, 300_000):
        docs = spark.range(n_docs).selectExpr("id AS doc_id", "'a b' AS text")
        assert (
            remove_similar_lines(docs, passes=1).filter("n_removed = 1").count()
            == n_docs - 1
        )
    assert recorded_bits[0] == recorded_bits[1]


def test_candidate_pairs_are_found_without_interpreted_array_functions(
    spark, monkeypatch
):
    plans = []

    def store_spy(df, **options):
        if {"earlier", "other_doc"} & set(df.columns):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, **options)

    monkeypatch.setattr("tripmart.llm.lines.store", store_spy)
    original_conf = spark.conf.getAll
    result_df = remove_similar_lines(
        corpora.documents(spark, [(1, "a b c d\na b c d e")]), passes=1
    )
    assert result_df.first().removed_lines == [1]
    assert plans and not any("lambdafunction" in plan for plan in plans)
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("bits", [2, MAX_UNPAGED_BITS, MAX_UNPAGED_BITS + 1])
def test_paged_and_unpaged_lookups_return_slot_value(spark, bits):
    values = {0: 1, 2**63 - 1: 255, -(2**63): 128, -1: 7}
    df = spark.createDataFrame(list(values.items()), "hash long, wanted int")
    table = HashedTable(df, F.max("wanted"), bits)
    hash_col = F.col("hash")
    result_df = df.select(
        hash_col,
        table[hash_col].alias("paged"),
        table.unpaged(hash_col).alias("unpaged"),
    )
    assert set(result_df.collect()) == {
        (key, value, value) for key, value in values.items()
    }


def test_line_numbers_are_correct_in_long_document(spark):
    lines = [f"a{i} b{i} c{i} d{i}" for i in range(400)]
    for i in (63, 64, *range(128, 192), 399):
        lines[i] = f"{lines[i % 60]} e{i}"
    lines[256:320] = [lines[0], " "] * 32
    docs = [(1, "\n".join(lines))]
    result = remove_similar_lines(corpora.documents(spark, docs), passes=1).first()
    assert result.removed_lines == brute_force_duplicate_lines(docs, 0.8)[1]
    assert result.n_removed == 99
