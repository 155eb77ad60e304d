"""Pipeline that turns raw documents into shuffled training shards.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the data directory with the auxiliary tables. All stages except the last preserve the
schema of ``docs``. See each operator's docstring for how it handles edge cases.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.decontamination import decontaminate
from tripmart.llm.frames import store
from tripmart.llm.mixing import mix_sources
from tripmart.llm.near_duplicates import drop_near_duplicates
from tripmart.llm.queries import read_table, assign_source_weights, fit_toxicity_model
from tripmart.llm.sharding import assign_shards, write_shards
from tripmart.llm.toxicity import drop_toxic
from tripmart.session import get_spark_session
from tripmart.storage.scratch import release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    return drop_toxic(docs, fit_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop whole documents that overlap ``benchmark``, as their other text may leak answers."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), max_coverage=0)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match its weight, with one row per sampled copy."""
    return mix_sources(docs, assign_source_weights(docs)).documents(provenance=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot`` in the shuffled corpus."""
    return assign_shards(docs).drop("row_number")


STAGES = [
    ("toxicity", remove_toxic),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = store(stage(spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs


def main() -> None:
    """Run the pipeline from the command line and write its shards."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data", help="a folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("target", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(get_spark_session(), args.data), args.target)


if __name__ == "__main__":
    main()
