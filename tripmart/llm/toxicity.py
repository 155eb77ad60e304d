"""Score documents for toxicity and identify the offending sentences.

Labels exist only at the document level. Multiple-instance learning uses them to fit a
sentence-level model on a bounded sample, which is then applied without shuffling the documents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tripmart.llm.frames import (
    nondeterministic_arrow_udf,
    store,
    unpack_row,
    unpack_row_with_struct,
    pack_row,
)
from tripmart.llm.noisy_or import ToxicityModel, fit, noisy_or, sigmoid
from tripmart.llm.sentences import Sentences
from tripmart.llm.text import batch_texts
from tripmart.session import create_local_df
from tripmart.storage.scratch import release

TOXICITY_THRESHOLD = 0.3

_SENTENCE_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "text": pa.string(), "score": pa.float64()}
)
_RESULT_TYPE = pa.struct({"score": pa.float64(), "offending": pa.list_(_SENTENCE_TYPE)})


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    class_documents: int = 4_000,
    class_bytes: int = 8 << 20,
    features: int = 2_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` marks as toxic (1) or clean (0).

    Whole documents are sampled by a hash of their id, up to ``class_documents`` documents and
    ``class_bytes`` of text per class. The model has at most ``features`` weights and uses text as
    its only input.

    Rows with a null id, label or text are dropped. An id with conflicting labels is treated as
    toxic, and duplicate rows count once. Without toxic examples, the model always predicts clean.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).cast("binary").alias("text"),
    )
    labelled = store(
        labels.groupBy(F.col(id_column).cast("long").alias("id"))
        .agg(F.max(F.col(label_column).cast("int") == 1).alias("toxic"))
        .dropna()
        .join(texts, "id", "left_semi")
    )
    class_sizes = dict(labelled.groupBy("toxic").count().collect())

    sample_key = F.xxhash64("id")
    class_dfs = (
        labelled.filter(F.col("toxic") == is_toxic) for is_toxic in (False, True)
    )
    id_rows = [
        row
        for class_df in class_dfs
        for row in class_df.orderBy(sample_key, "id").take(class_documents)
    ]
    sampled_ids = F.broadcast(
        create_local_df(docs.sparkSession, id_rows, labelled.schema)
    )
    examples = store(
        texts.join(sampled_ids, "id").filter(F.length("text") <= class_bytes).distinct()
    )
    sample = pa.concat_tables(
        _limit_examples(
            examples.filter(F.col("toxic") == is_toxic), class_documents, class_bytes
        )
        for is_toxic in (False, True)
    )
    release(labelled, examples)

    # Reweight the stratified sample so that scores reflect the true class distribution.
    is_toxic = sample["toxic"].to_numpy()
    class_weights = [
        class_sizes.get(label, 0) / max((is_toxic == label).sum(), 1)
        for label in (0, 1)
    ]
    sample_weights = np.where(is_toxic, class_weights[1], class_weights[0])
    sample_weights *= len(sample_weights) / max(sample_weights.sum(), 1)
    return fit(sample["text"].combine_chunks(), is_toxic, sample_weights, features)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    sentence_threshold: float = TOXICITY_THRESHOLD,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and a list of ``offending`` sentences to every row.

    The list holds the sentences scoring at least ``sentence_threshold``, each with its ``start``
    and ``end`` as UTF-8 byte offsets, its ``text`` and its ``score``. A text without words,
    including a null or empty one, scores 0. Rows are scored independently and without truncation.
    """
    scored = _with_toxicity_scores(docs, model, sentence_threshold, text_column)
    return unpack_row_with_struct(scored, F.col("found"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    scored = _with_toxicity_scores(docs, model, threshold, text_column)
    return unpack_row(scored.filter(F.col("found.score") < threshold), [])


def _limit_examples(
    examples: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    """Collect examples in hash order within both limits, checking sizes before fetching text."""
    hashed = examples.withColumn("lot", F.xxhash64("id", "text"))
    sizes = hashed.select("lot", F.length("text")).orderBy("lot").take(max_documents)
    num_selected = np.searchsorted(
        np.cumsum([size for _, size in sizes]), max_bytes, "right"
    )
    within_limits = (
        F.col("lot") <= sizes[num_selected - 1]["lot"] if num_selected else F.lit(False)
    )
    return hashed.filter(within_limits).toArrow().sort_by("lot")


def _with_toxicity_scores(
    docs: DataFrame, model: ToxicityModel, threshold: float, text_column: str
) -> DataFrame:
    def score_texts(texts: pa.Array) -> pa.Array:
        results = []
        for batch in batch_texts(texts):
            sentences = Sentences.of(batch)
            log_odds = model.log_odds(sentences)
            scores = sigmoid(log_odds)
            offending = [[] for _ in range(len(batch))]
            for i in np.flatnonzero(scores >= threshold):
                offending[sentences.text[i]].append((*sentences.extent(i), scores[i]))
            results += zip(
                noisy_or(log_odds, sentences.text, len(batch)).tolist(), offending
            )
        return pa.array(results, _RESULT_TYPE)

    score_udf = nondeterministic_arrow_udf(score_texts, from_arrow_type(_RESULT_TYPE))
    return pack_row(docs, found=score_udf(F.col(text_column).cast("binary")))
