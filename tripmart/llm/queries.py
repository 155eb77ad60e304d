"""Corpus operators with their production settings, as functions of ``(spark, data_dir)``.

The data directory contains the ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings`` tables, each stored as ``<name>.parquet``.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.decontamination import find_contamination
from tripmart.llm.lines import remove_similar_lines
from tripmart.llm.mixing import mix_sources, word_count
from tripmart.llm.near_duplicates import group_near_duplicates
from tripmart.llm.noisy_or import ToxicityModel
from tripmart.llm.search import build_index, top_inner_products
from tripmart.llm.sharding import assign_shards
from tripmart.llm.substrings import remove_repeated_windows
from tripmart.llm.suffixes import remove_repeated_bytes
from tripmart.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity, train_toxicity
from tripmart.llm.urls import classify_urls, create_rule_table

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")
# Assigned to sources round-robin, in order of source name.
SOURCE_WEIGHTS = (3, 1, 2)
VECTOR_SCALE = 64
QUERY_STRIDE = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that defines the expected result of the named query."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% held-out test split."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and the ``labels`` table, excluding the held-out split."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity(docs, labels.filter(~is_held_out()))


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``SOURCE_WEIGHTS`` round-robin, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.lit(list(SOURCE_WEIGHTS)), source_index % len(SOURCE_WEIGHTS))
    return docs.select("source").distinct().withColumn("weight", weight)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows found in an earlier document and return per-document statistics."""
    return remove_repeated_windows(_read_texts(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", _sha256("kept_text").alias("kept_sha256")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that have at least 80% word overlap with an earlier line."""
    return remove_similar_lines(_read_texts(spark, data_dir)).drop("text")


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th vector, return the top 20 others by integer-quantized inner product."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(VECTOR_SCALE * value))

    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantize).alias("embedding")
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    top_k = top_inner_products(build_index(vectors), queries)
    return top_k.withColumn("score", F.col("score").try_cast("long"))


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shuffled shards. Null text counts as empty."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    doc_metadata = _read_texts(spark, data_dir).select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return assign_shards(doc_metadata).select(
        *doc_metadata.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus, at most two epochs."""
    docs = read_table(spark, data_dir, "documents")
    sizes = docs.select("doc_id", "source", word_count("text").alias("size"))
    mix = mix_sources(sizes, assign_source_weights(docs), size=F.col("size"))
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL rule applied to each page and whether the page is allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, create_rule_table(spark, allow=ALLOWED_URLS, block=BLOCKED_URLS)
    ).drop("url")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    return find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and number of toxic sentences."""
    docs = _read_texts(spark, data_dir)
    return score_toxicity(docs, fit_toxicity_model(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.size("offending").alias("n_offending"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier in the corpus and return per-document statistics."""
    return remove_repeated_bytes(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        _sha256("kept_bytes").alias("kept_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``group_id``, the smallest id in its near-duplicate group."""
    return group_near_duplicates(_read_texts(spark, data_dir)).select(
        "doc_id", "group_id"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _sha256(column: Column | str) -> Column:
    return F.sha2(column, 256)
