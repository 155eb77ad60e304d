"""Replay a stored table through a streaming job, to backfill from an archive or test restarts.

Rows are delivered unchanged in batches, and the job is stopped and resumed between batches.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripmart.storage.filesystem import SharedPath
from tripmart.storage.scratch import create_scratch_folder

DEFAULT_NUM_BATCHES = 3


def assign_random_batches(
    num_batches: int = DEFAULT_NUM_BATCHES, seed: int = 0
) -> Column:
    """Assign rows to batches at random, so that duplicates are spread across batches."""
    return F.floor(F.rand(seed) * num_batches)


def assign_batches_by_range(
    df: DataFrame, range_col: Column, num_batches: int = DEFAULT_NUM_BATCHES
) -> Column:
    """Assign rows to batches by splitting the numeric ``range_col`` into equal-width ranges."""
    range_col = range_col.cast("double")
    min_value, max_value = df.agg(F.min(range_col), F.max(range_col)).first()
    if min_value == max_value:
        return F.lit(0)
    return F.least(
        F.floor((range_col - min_value) / (max_value - min_value) * num_batches),
        F.lit(num_batches - 1),
    )


def assign_batches_by_file(
    trips: DataFrame, num_batches: int = DEFAULT_NUM_BATCHES
) -> Column:
    """Assign whole source files to batches. If there is only one file, split it by row range."""
    min_file, max_file = trips.agg(F.min("source_file"), F.max("source_file")).first()
    range_col = (
        F.col("source_row") if min_file == max_file else F.xxhash64("source_file")
    )
    return assign_batches_by_range(trips, range_col, num_batches)


def replay(
    df: DataFrame, batch_col: Column, start_query: Callable[[str], StreamingQuery]
) -> None:
    """Deliver ``df`` in batches, running ``start_query(landing_dir)`` to completion after each."""
    replay_sources({"rows": (df, batch_col)}, start_query)


def replay_sources(
    sources: Mapping[str, tuple[DataFrame, Column]],
    start_query: Callable[[str], StreamingQuery],
) -> None:
    """Like ``replay``, but for multiple tables, each delivered to a subdirectory named after it.

    There are always at least two batches, padded with empty files if necessary.
    """
    spark = next(iter(sources.values()))[0].sparkSession
    scratch_dir = SharedPath(spark, create_scratch_folder(spark, "replay"))
    landing_dir = scratch_dir / "landing"
    batches = {
        name: _write_batches(*source, scratch_dir / "waiting" / name)
        for name, source in sources.items()
    }
    for batch_index in range(max(map(len, batches.values()))):
        for name, batch_dirs in batches.items():
            if batch_index < len(batch_dirs):
                batch_dirs[batch_index].rename(
                    landing_dir / name / f"wave-{batch_index}"
                )
        start_query(str(landing_dir)).awaitTermination()
    scratch_dir.expire_now()


def _write_batches(
    df: DataFrame, batch_col: Column, staging_dir: SharedPath
) -> list[SharedPath]:
    """Write one directory per batch and return the directories in batch order."""
    batched_df = df.withColumn("wave", batch_col)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        # The number of files written determines the number of tasks in each micro-batch.
        batched_df = batched_df.repartition(parallelism)
    batched_df.write.partitionBy("wave").parquet(str(staging_dir))
    dir_names = [name for name in staging_dir.names() if name.startswith("wave=")]
    batch_dirs = [
        staging_dir / name
        for name in sorted(dir_names, key=lambda name: int(name.split("=")[1]))
    ]
    while len(batch_dirs) < 2:
        batch_dirs.append(staging_dir / f"empty-{len(batch_dirs)}")
        df.limit(0).write.parquet(str(batch_dirs[-1]))
    return batch_dirs
