"""Test the toxicity classifier on held-out documents. The insults are synthetic."""

import random
from math import prod

import pytest

from tests.llm import corpora
from tripmart.llm import queries
from tripmart.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tripmart.session import create_local_df

LABEL_SCHEMA = "doc_id long, toxic int"


def generate_examples(
    seed: int, n_docs: int, suffixes: str
) -> list[tuple[int, str, str | None]]:
    """Generate (doc_id, text, toxic sentence or None), with an insult in every fourth text."""
    rng, examples = random.Random(seed), []
    for doc_id in range(n_docs):
        sentences = [corpora.random_words(rng, 8) for _ in range(rng.randint(1, 20))]
        toxic_sentence = rng.choice(sentences) if doc_id % 4 == 0 else None
        if toxic_sentence:
            toxic_sentence.insert(
                3, rng.choice(["grumblewit", "Dwæbch"]) + rng.choice(suffixes)
            )
        examples.append(
            (
                doc_id,
                ". ".join(map(" ".join, sentences)),
                toxic_sentence and " ".join(toxic_sentence),
            )
        )
    return examples


@pytest.fixture(scope="module")
def model(spark):
    examples = generate_examples(0, 400, "abcdefg")
    labels = [
        (doc_id, int(bool(toxic_sentence))) for doc_id, _, toxic_sentence in examples
    ]
    labels += [(None, 1), (1, None), (0, 0), (999, 1), (-1, 1)]
    docs = corpora.documents(
        spark, [row[:2] for row in examples + examples[:9]] + [(-1, None)]
    )
    docs = corpora.with_conflicting_columns(docs)
    return train_toxicity(
        docs, create_local_df(spark, labels, LABEL_SCHEMA), class_documents=200
    )


def test_detects_unseen_insult_variants_and_locates_toxic_sentences(spark, model):
    examples = generate_examples(1, 200, "xyz")
    docs = corpora.documents(spark, [row[:2] for row in examples])
    for row, (_, text, toxic_sentence) in zip(
        score_toxicity(docs, model).orderBy("doc_id").collect(), examples
    ):
        assert (row.score >= 0.3) == bool(toxic_sentence)
        assert [sentence.text for sentence in row.offending] == (
            [toxic_sentence] if toxic_sentence else []
        )
        assert all(
            text.encode()[s.start : s.end].decode() == s.text for s in row.offending
        )
    assert drop_toxic(docs, model).count() == 150


def test_handles_edge_case_rows_and_combines_scores_with_noisy_or(spark, model):
    long_text = "ka lo mi nu " * 100_000 + "! DWÆBCH"
    edge_cases = [
        (None, None),
        (1, ""),
        (2, "?!"),
        (3, "ka.\nlo? grumble"),
        (4, long_text),
        (4, long_text),
    ]
    docs = corpora.with_conflicting_columns(corpora.documents(spark, edge_cases))
    results = (
        score_toxicity(docs, model, sentence_threshold=0).orderBy("doc_id").collect()
    )
    assert [len(row.offending) for row in results] == [0, 0, 0, 3, 2, 2]
    assert [row.score for row in results[:3]] == [0, 0, 0] and results[-1].score > 0.3
    for row in results:
        assert row.score == pytest.approx(1 - prod(1 - s.score for s in row.offending))
    corpora.assert_columns_preserved(results[0], {"score"})


def test_held_out_accuracy_on_stored_corpus(spark, medium_dir):
    labels = queries.read_table(spark, medium_dir, "labels")
    held_out_df = (
        queries.toxicity(spark, medium_dir).filter("held_out").join(labels, "doc_id")
    )
    outcomes = [(row.toxic, row.predicted) for row in held_out_df.collect()]
    assert outcomes.count((1, 1)) >= 0.6 * sum(toxic for toxic, _ in outcomes) > 0
    assert outcomes.count((0, 1)) <= 0.02 * len(outcomes)
