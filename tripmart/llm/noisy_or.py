"""Learn sentence scores from document labels with noisy-OR (Viola, Platt and Zhang, 2005).

A sentence's probability of being toxic is a logistic function of its word features, and a document
is toxic if any of its sentences is. Maximizing the label likelihood therefore lowers the score of
every sentence in a clean document, but raises only those that best explain a toxic label.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tripmart.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    is_run_start,
    segment_ids,
)
from tripmart.llm.sentences import (
    Sentences,
    iter_known_features,
    collect_known_features,
    iter_word_features,
)
from tripmart.llm.text import batch_texts

TRAINING_STEPS = 300
LEARNING_RATE = 0.3
# L2 penalty coefficient, relative to the log-likelihood of one document.
REGULARIZATION = 1e-6
# Fraction of documents labelled toxic with no evidence in their text. Without this leak term, the
# model would attribute those labels to document length.
LABEL_NOISE = 0.005
MIN_BIAS = -12.0


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model of sentence toxicity: log odds are ``bias`` plus the word feature weights."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def log_odds(self, sentences: Sentences) -> np.ndarray:
        """Return the log odds that each sentence is toxic."""
        word_ids, feature_ids = collect_known_features(sentences.vocabulary, self.keys)
        word_scores = np.bincount(
            word_ids, self.weights[feature_ids], len(sentences.vocabulary)
        )
        return self.bias + np.add.reduceat(
            word_scores[sentences.codes], sentences.bounds[:-1]
        )


def noisy_or(log_odds: np.ndarray, text_ids: np.ndarray, num_texts: int) -> np.ndarray:
    """Return each text's probability of containing at least one toxic sentence."""
    return -np.expm1(
        -np.bincount(text_ids, np.logaddexp(0, log_odds), num_texts).astype(float)
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities with the logistic function."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit(
    texts: pa.Array, labels: np.ndarray, sample_weight: np.ndarray, max_features: int
) -> ToxicityModel:
    """Fit at most ``max_features`` weights to texts with boolean labels and sample weights.

    Feature weights are non-negative, so benign words cannot offset toxic ones in a sentence.
    """
    if not len(texts):
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), MIN_BIAS)
    vocabulary, codes, sentence_ids, text_ids = _encode_texts(texts)
    keys = _select_features(
        vocabulary, *_word_counts(codes, sentence_ids, text_ids, labels), max_features
    )
    word_ids, feature_ids = collect_known_features(vocabulary, keys)

    # Keep only words with a selected feature. Sentences without one all score the bias alone.
    active_words, word_ids = np.unique(word_ids, return_inverse=True)
    is_active = np.isin(codes, active_words, kind="table")
    codes = np.searchsorted(active_words, codes[is_active])
    active_sentences, sentence_ids = np.unique(
        sentence_ids[is_active], return_inverse=True
    )
    bias_only_counts = np.bincount(
        np.delete(text_ids, active_sentences), minlength=len(texts)
    )
    text_ids = text_ids[active_sentences]

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        bias, weights = parameters[0], parameters[1:]
        word_sums = np.bincount(word_ids, weights[feature_ids], len(active_words))
        log_odds = bias + np.bincount(
            sentence_ids, word_sums[codes], len(active_sentences)
        )
        hazard = np.bincount(text_ids, np.logaddexp(0, log_odds), len(texts))
        hazard = np.minimum(
            hazard + bias_only_counts * np.logaddexp(0, bias) + LABEL_NOISE, 50
        )
        text_grad = sample_weight * np.where(labels, -1 / np.expm1(hazard), 1)
        sentence_grad = text_grad[text_ids] * sigmoid(log_odds)
        word_sums = np.bincount(codes, sentence_grad[sentence_ids], len(active_words))
        bias_grad = sentence_grad.sum() + sigmoid(bias) * (text_grad @ bias_only_counts)
        weight_grad = (
            np.bincount(feature_ids, word_sums[word_ids], len(keys))
            + 2 * REGULARIZATION * weights
        )
        return np.append(bias_grad, weight_grad)

    initial_params = np.append(
        -np.log(10 * (1 + bias_only_counts.mean())), np.zeros(len(keys))
    )
    fitted = _run_adam(
        compute_gradient, initial_params, np.append(MIN_BIAS, np.zeros(len(keys)))
    )
    is_positive = fitted[1:] > 0
    return ToxicityModel(keys[is_positive], fitted[1:][is_positive], float(fitted[0]))


def _encode_texts(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, each word's code and sentence id, and each sentence's text id."""
    vocabularies, codes, lengths, text_ids, text_offset = [], [], [], [], 0
    for batch in batch_texts(texts):
        sentences = Sentences.of(batch)
        vocabularies.append(sentences.vocabulary)
        codes.append(sentences.codes)
        lengths.append(np.diff(sentences.bounds))
        text_ids.append(text_offset + sentences.text)
        text_offset += len(batch)
    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    global_codes = merged.indices.to_numpy()
    offsets = sizes_to_offsets(list(map(len, vocabularies)))
    codes = np.concatenate(
        [
            global_codes[offset + batch_codes]
            for offset, batch_codes in zip(offsets, codes)
        ]
    )
    sentence_ids = segment_ids(np.concatenate(lengths)).astype(np.int32)
    return (
        merged.dictionary,
        codes,
        sentence_ids,
        np.concatenate(text_ids).astype(np.int32),
    )


def _word_counts(
    codes: np.ndarray,
    sentence_ids: np.ndarray,
    text_ids: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's document frequency in all texts and in toxic texts.

    Sentences are deduplicated per label first. Otherwise, copies of one toxic text would make all
    of its rare words look predictive.
    """
    fingerprints = labels[text_ids].astype(np.uint64)
    np.add.at(fingerprints, sentence_ids, mix64(codes.astype(np.uint64) + GOLDEN_GAMMA))
    is_first_occurrence = np.zeros(len(text_ids), bool)
    is_first_occurrence[np.unique(fingerprints, return_index=True)[1]] = True

    pairs = np.sort(
        (text_ids[sentence_ids].astype(np.int64) << 32 | codes)[
            is_first_occurrence[sentence_ids]
        ]
    )
    pairs = pairs[is_run_start(pairs)]
    return np.bincount(pairs & 0xFFFFFFFF), np.bincount(
        pairs & 0xFFFFFFFF, labels[pairs >> 32]
    )


def _select_features(
    vocabulary: pa.Array,
    total_counts: np.ndarray,
    toxic_counts: np.ndarray,
    max_features: int,
) -> np.ndarray:
    """Return the keys of features that are significantly associated with toxic texts.

    The threshold corrects for the number of features tested. Selection is greedy by score, and
    each word counts only towards the first selected feature that it has.
    """
    base_rate = toxic_counts.sum() / max(total_counts.sum(), 1)
    if not 0 < base_rate < 1:
        return np.empty(0, np.uint64)
    toxic_features = iter_word_features(vocabulary.filter(toxic_counts > 0))
    keys = np.sort(np.concatenate([batch_keys for _, batch_keys in toxic_features]))
    keys = keys[is_run_start(keys)]
    threshold = np.log(len(keys))

    def count_by_feature(word_ids: np.ndarray, feature_ids: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(feature_ids, freq[word_ids], len(keys))
                for freq in (total_counts, toxic_counts)
            ]
        )

    counts = sum(
        count_by_feature(*pairs) for pairs in iter_known_features(vocabulary, keys)
    )
    # Longer n-grams have larger keys and are more specific, so reverse to prefer them on ties.
    keys = keys[_log_likelihood_ratio(*counts, base_rate) >= threshold][::-1]

    word_ids, feature_ids = collect_known_features(vocabulary, keys)
    selected = []
    while len(selected) < max_features and len(word_ids):
        scores = _log_likelihood_ratio(
            *count_by_feature(word_ids, feature_ids), base_rate
        )
        if scores.max() >= threshold:
            selected.append(scores.argmax())
        is_candidate = (scores[feature_ids] >= threshold) & ~np.isin(
            word_ids, word_ids[feature_ids == scores.argmax()]
        )
        word_ids, feature_ids = word_ids[is_candidate], feature_ids[is_candidate]
    return keys[selected]


def _log_likelihood_ratio(
    total: np.ndarray, positives: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio where the positive rate exceeds ``base_rate``, else 0."""
    negatives = total - positives
    total = np.maximum(total, 1)
    ratio = positives * np.log(np.maximum(positives, 1) / (total * base_rate))
    ratio += negatives * np.log(np.maximum(negatives, 1) / (total * (1 - base_rate)))
    return np.where(positives > total * base_rate, ratio, 0)


def _run_adam(
    gradient_fn, parameters: np.ndarray, lower_bounds: np.ndarray
) -> np.ndarray:
    """Run Adam with learning rate decay, clipping parameters to ``lower_bounds`` at each step."""
    first_moment = second_moment = np.zeros_like(parameters)
    for step in range(1, TRAINING_STEPS + 1):
        grad = gradient_fn(parameters)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-9)
        )
        learning_rate = LEARNING_RATE * min(1, 2 * (1 - step / TRAINING_STEPS))
        parameters = np.maximum(parameters - learning_rate * direction, lower_bounds)
    return parameters
