"""Test word- and byte-level substring deduplication against a brute-force sliding window."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import corpora
from tripmart.llm import parcels, queries
from tripmart.llm.arrays import mix64
from tripmart.llm.loser_tree import merge_sorted_runs
from tripmart.llm.minimisers import Minimisers
from tripmart.llm.substrings import remove_repeated_windows
from tripmart.llm.suffixes import remove_repeated_bytes


@pytest.fixture
def many_buckets(monkeypatch):
    monkeypatch.setattr(parcels, "MOST_BUCKET_BYTES", 4_000)


def brute_force_deduplicate(texts: dict, width: int, within: bool) -> dict:
    """Return the items of each text that are not covered by a previously seen window."""
    seen, deduplicated = set(), {}
    for doc_id, items in sorted(texts.items()):
        duplicate_positions, doc_windows = set(), seen if within else set()
        for start in range(len(items) - width + 1):
            if items[start : start + width] in seen:
                duplicate_positions.update(range(start, start + width))
            doc_windows.add(items[start : start + width])
        seen |= doc_windows
        deduplicated[doc_id] = [
            item for i, item in enumerate(items) if i not in duplicate_positions
        ]
    return deduplicated


def items_outside_spans(items, spans) -> list:
    assert all(span.end < next_span.start for span, next_span in zip(spans, spans[1:]))
    removed_positions = {i for span in spans for i in range(span.start, span.end)}
    return [item for i, item in enumerate(items) if i not in removed_positions]


@pytest.mark.parametrize("window", [1, 7, 50])
def test_word_dedup_matches_brute_force(spark, many_buckets, window):
    docs = corpora.generate_overlapping_documents(window, 80, max(window, 8))
    words = {doc_id: tuple(text.encode().split()) for doc_id, text in docs}
    expected = brute_force_deduplicate(words, window, within=False)
    results = remove_repeated_windows(corpora.documents(spark, docs), window).collect()
    assert len(results) == len(docs) and any(
        0 < row.n_removed < row.n_words for row in results
    )
    for row in results:
        assert row.kept_text.encode() == b" ".join(expected[row.doc_id])
        assert (
            items_outside_spans(words[row.doc_id], row.removed_spans)
            == expected[row.doc_id]
        )
        assert (
            row.n_words
            == len(words[row.doc_id])
            == row.n_removed + len(expected[row.doc_id])
        )


@pytest.mark.parametrize("length", [3, 27, 100])
def test_byte_dedup_matches_brute_force(spark, many_buckets, length):
    docs = corpora.generate_overlapping_documents(length, 80, max(length // 2, 4))
    expected = brute_force_deduplicate(
        {doc_id: text.encode() for doc_id, text in docs}, length, within=True
    )
    results = remove_repeated_bytes(corpora.documents(spark, docs), length).collect()
    assert len(results) == len(docs) and any(
        0 < row.n_removed < row.n_bytes for row in results
    )
    for row in results:
        assert list(row.kept_bytes) == expected[row.doc_id]
        assert (
            items_outside_spans(row.text.encode(), row.removed_spans)
            == expected[row.doc_id]
        )
        assert row.n_bytes == row.n_removed + len(expected[row.doc_id])


def test_byte_dedup_matches_brute_force_on_stored_corpus(spark, small_dir):
    docs = queries.read_table(spark, small_dir, "documents").collect()
    expected = brute_force_deduplicate(
        {row.doc_id: row.text.encode() for row in docs}, 100, within=True
    )
    results = queries.suffix_array_dedup(spark, small_dir).collect()
    assert {row.doc_id: row.n_bytes - row.n_removed for row in results} == {
        doc_id: len(kept_bytes) for doc_id, kept_bytes in expected.items()
    }


def make_edge_case_documents(spark):
    passage = " ".join(corpora.random_words(random.Random(0), 60))
    rows = [
        (1, None),
        (2, ""),
        (3, passage),
        (3, passage),
        (None, passage),
        (4, "na " * 300_000),
    ]
    return corpora.with_conflicting_columns(corpora.documents(spark, rows)), passage


def test_word_dedup_handles_edge_case_rows(spark):
    docs, passage = make_edge_case_documents(spark)
    results = remove_repeated_windows(docs).orderBy("doc_id").collect()
    counts = [(row.n_words, row.n_removed) for row in results]
    assert counts == [(60, 60), (0, 0), (0, 0), (60, 0), (60, 0), (300_000, 0)]
    assert [row.kept_text for row in results[:4]] == ["", "", "", passage]
    corpora.assert_columns_preserved(results[0], {"n_words", "n_removed"})


def test_byte_dedup_handles_edge_case_rows(spark):
    docs, passage = make_edge_case_documents(spark)
    results = remove_repeated_bytes(docs).orderBy("doc_id").collect()
    kept_texts = [row.kept_bytes.decode() for row in results]
    assert kept_texts == ["", "", "", passage, passage, "na "]
    corpora.assert_columns_preserved(results[0], {"n_removed"})


@given(
    st.lists(
        st.lists(st.text("\0ab", max_size=5).map(str.encode)).map(sorted), max_size=9
    )
)
def test_loser_tree_merges_runs_and_computes_lcp_array(runs):
    def compute_lcps(strings):
        return [len(commonprefix(pair)) for pair in zip([b"", *strings], strings)]

    strings = sum(runs, [])
    lcps = sum(map(compute_lcps, runs), [])
    suffixes = b"".join(string[lcp:] for string, lcp in zip(strings, lcps))
    run_sizes, lengths = (
        np.array(list(map(len, items)), int) for items in (runs, strings)
    )
    order, merged_lcps = merge_sorted_runs(
        run_sizes, np.array(lcps, int), lengths, suffixes
    )
    assert sorted(order) == list(range(len(strings)))
    assert [strings[i] for i in order] == sorted(strings)
    assert merged_lcps.tolist() == compute_lcps(sorted(strings))


def test_minimisers_avoid_frequent_ngram_when_window_has_alternative():
    hashes = mix64(np.arange(1, 100_001, dtype=np.uint64))
    hashes[::10] = 0
    bounds = np.array([0]), np.array([len(hashes)])
    (baseline,) = Minimisers(20, 1, hashes[:0]).stretches(hashes.__getitem__, *bounds)
    (frequency_aware,) = Minimisers(20, 1, hashes[:100]).stretches(
        hashes.__getitem__, *bounds
    )
    assert not hashes[baseline.anchor].any() and hashes[frequency_aware.anchor].all()
    assert (frequency_aware.end - frequency_aware.start - 19).sum() == len(hashes) - 19
