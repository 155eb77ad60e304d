"""Assign consecutive surrogate keys 1..N without shuffling rows into a single partition."""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.measures import floor_divide
from tripmart.session import create_local_df

POSITIONS_PER_BLOCK = 16_384


class FileExtent(NamedTuple):
    """A file's name, row count, and first and last row positions."""

    name: Any
    rows: int
    first: int
    last: int


def file_extents(df: DataFrame, file_col: str, position_col: str) -> list[FileExtent]:
    """Collect file extents, sorted by name. The list is no longer than Spark's own file listing."""
    file_stats = (
        df.groupBy(file_col)
        .agg(F.count("*"), F.min(position_col), F.max(position_col))
        .collect()
    )
    return sorted(FileExtent(*row) for row in file_stats)


def with_dense_key(
    df: DataFrame,
    key_col: str,
    file_col: str,
    position_col: str,
    block_positions: int = POSITIONS_PER_BLOCK,
    *,
    files: Sequence[FileExtent] | None = None,
    after: int = 0,
) -> DataFrame:
    """Prepend a consecutive ``key_col`` starting at ``after + 1``, ordered by file and position.

    ``file_col`` and the integer ``position_col`` must be non-null and together identify a row. The
    key depends on nothing else, so it is deterministic across task retries.

    Each file's key offset comes from ``files``, which ``file_extents`` computes in one
    column-pruned scan if omitted. Files with contiguous positions are keyed arithmetically,
    without a shuffle. Other files are numbered in blocks of at most ``block_positions`` rows.
    """
    files = file_extents(df, file_col, position_col) if files is None else files
    contiguous, with_gaps, key_offset = [], [], after
    for name, row_count, first, last in files:
        (contiguous if last - first + 1 == row_count else with_gaps).append(
            (name, first, key_offset)
        )
        key_offset += row_count

    def join_file_offsets(file_offsets: list[tuple]) -> DataFrame:
        schema = f"{file_col} {dict(df.dtypes)[file_col]}, _first bigint, _before_file bigint"
        return df.join(create_local_df(df.sparkSession, file_offsets, schema), file_col)

    numbered = join_file_offsets(contiguous).withColumn(
        "_before", F.col(position_col) - F.col("_first")
    )
    if with_gaps:
        positions = join_file_offsets(with_gaps).withColumns(
            {"_place": F.col(position_col), "_rows": F.lit(1)}
        )
        max_span = max(
            last - first
            for _, row_count, first, last in files
            if last - first >= row_count
        )
        with_offsets = _with_row_offsets(positions, file_col, max_span, block_positions)
        numbered = numbered.unionByName(with_offsets.select(*numbered.columns))
    return numbered.select(
        (F.col("_before_file") + F.col("_before") + 1).alias(key_col), *df.columns
    )


def _with_row_offsets(
    positions: DataFrame, file_col: str, max_span: int, block_size: int
) -> DataFrame:
    """Add ``_before``, the exclusive prefix sum of ``_rows`` per file, ordered by ``_place``.

    Positions spanning more than one block are aggregated by block, and the block offsets are
    computed recursively. No window partition exceeds a block, however positions are distributed.
    """

    def exclusive_prefix_sum(*partition_cols: str) -> Column:
        return F.sum("_rows").over(
            Window.partitionBy(*partition_cols).orderBy("_place")
        ) - F.col("_rows")

    if max_span < block_size:
        return positions.withColumn("_before", exclusive_prefix_sum(file_col))
    with_blocks = positions.withColumn("_block", floor_divide("_place", block_size))
    block_counts = with_blocks.groupBy(file_col, F.col("_block").alias("_place")).agg(
        F.sum("_rows").alias("_rows")
    )
    block_offsets = _with_row_offsets(
        block_counts, file_col, max_span // block_size + 1, block_size
    ).select(file_col, F.col("_place").alias("_block"), "_before")
    row_offset = F.col("_before") + exclusive_prefix_sum(file_col, "_block")
    return with_blocks.join(block_offsets, [file_col, "_block"]).withColumn(
        "_before", row_offset
    )
