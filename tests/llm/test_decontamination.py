"""Test the suffix automaton and contamination detection against brute-force n-gram matching."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.compare import rows
from tests.llm import corpora
from tripmart.llm.automaton import SuffixAutomaton
from tripmart.llm.decontamination import decontaminate, find_contamination
from tripmart.session import create_local_df

BENCHMARK_SCHEMA = "item_id long, text string"
WORD_LISTS = st.lists(st.integers(0, 2), max_size=12)


def ngrams(words, width: int) -> list:
    return (
        [words[i : i + width] for i in range(len(words) - width + 1)] if width else []
    )


@given(st.lists(WORD_LISTS, max_size=5), WORD_LISTS, st.integers(1, 5))
def test_automaton_finds_longest_match_and_matching_windows(items, text, window):
    automaton = SuffixAutomaton(items, window)
    for end, (state, length) in enumerate(automaton.follow(text), 1):
        matches = [
            (item_id, width)
            for item_id, item in enumerate(items)
            for width in range(1, end + 1)
            if text[end - width : end] in ngrams(item, width)
        ]
        assert length == max((width for _, width in matches), default=0)
        keys = automaton.windows_ending(state, length)
        assert {
            (item_id, key[1]) for key in keys for item_id in automaton.items_with[key]
        } == {
            (item_id, width)
            for item_id, width in matches
            if width == min(window, len(items[item_id]))
        }


@pytest.mark.parametrize("part_bytes", [100, 10_000])
def test_contamination_matches_brute_force_across_part_sizes(spark, part_bytes):
    rng = random.Random(0)
    items = [rng.choices("abcde", k=rng.randint(2, 12)) for _ in range(15)] + [["z"]]
    texts = [rng.choices("abcdeabcdefz", k=rng.randint(0, 40)) for _ in range(100)]
    result_df = find_contamination(
        corpora.documents(
            spark, [(i, ", ".join(text).title()) for i, text in enumerate(texts)]
        ),
        create_local_df(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA),
        4,
        part_bytes=part_bytes,
    )
    for row, text in zip(result_df.orderBy("doc_id").collect(), texts, strict=True):
        hits = {
            (str(item_id), start + offset)
            for item_id, item in enumerate(items)
            for start, ngram in enumerate(ngrams(text, min(4, len(item))))
            if ngram in ngrams(item, len(ngram))
            for offset in range(len(ngram))
        }
        leaked_positions = [
            pos for span in row.leaked_spans for pos in range(span.start, span.end)
        ]
        assert leaked_positions == sorted({pos for _, pos in hits})
        assert (row.n_words, row.n_hit) == (len(text), len(leaked_positions))
        assert row.item_ids == sorted({item_id for item_id, _ in hits})
        match_lengths = [
            width
            for width in range(1, 13)
            if any(
                ngram in ngrams(item, width)
                for ngram in ngrams(text, width)
                for item in items
            )
        ]
        assert row.longest_match == max(match_lengths, default=0)


def test_removes_leaked_spans_and_drops_documents_over_max_coverage(spark):
    benchmark = create_local_df(
        spark, [(1, "what is the größte número here")], BENCHMARK_SCHEMA
    )
    texts = [
        "Été. What IS-the größte? Nobody knows that, sadly.",
        "is the größte one",
        "what is",
    ]
    docs = corpora.documents(spark, enumerate([*texts, None, ""]))
    clean_rows = [(2, "what is"), (3, None), (4, "")]
    redacted_row = (0, "Été. \n? Nobody knows that, sadly.")
    assert rows(decontaminate(docs, benchmark, 3)) == [redacted_row, *clean_rows]
    assert rows(decontaminate(docs, benchmark, 3, max_coverage=0)) == clean_rows


def test_handles_edge_case_rows(spark):
    benchmark = create_local_df(
        spark,
        [(7, "a b"), (7, "a b"), (7, "c"), (None, "d"), (8, None)],
        BENCHMARK_SCHEMA,
    )
    edge_cases = [
        (None, "a b c"),
        (1, None),
        (2, "d"),
        (2, "d"),
        (3, "x " * 500_000 + "A b"),
    ]
    docs = corpora.with_conflicting_columns(corpora.documents(spark, edge_cases))
    results = find_contamination(docs, benchmark).orderBy("doc_id").collect()
    leaks = [(row.n_hit, row.item_ids) for row in results]
    assert leaks == [(3, ["7"]), (0, []), (1, []), (1, []), (2, ["7"])]
    corpora.assert_columns_preserved(results[0], {"n_words"})
    assert find_contamination(docs, benchmark.limit(0)).filter(
        "n_hit = 0"
    ).count() == len(edge_cases)
