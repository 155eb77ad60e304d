"""Deduplicate a stream, regardless of how far apart the duplicates arrive.

An event-time watermark would bound the state, but it drops late data, and a single event dated
years ahead would cause all subsequent events to be dropped. Instead, the state holds one entry per
event in RocksDB, and a micro-batch reads and writes only the entries for its own events.

An aggregation is used rather than ``dropDuplicates`` because partial aggregation combines
duplicates before the shuffle, so a heavily duplicated event does not skew one task. In update mode
it emits every event present in the micro-batch. The batch timestamp, which Spark checkpoints and
reuses on replay, distinguishes new events from previously seen ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream: DataFrame, forget_after: str | None = None) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch containing it. Requires update mode.

    If the producer only redelivers for a limited time, set ``forget_after`` (e.g. ``"60 days"``)
    as a state TTL. It is measured from a row's arrival, so late data is still never dropped.
    """
    timestamped_df = stream.withColumn("_batch_time", F.current_timestamp())
    if forget_after:
        watermarked_df = timestamped_df.withWatermark("_batch_time", forget_after)
        return watermarked_df.dropDuplicatesWithinWatermark(stream.columns).drop(
            "_batch_time"
        )
    return (
        timestamped_df.groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def keep_earliest_records(
    stream: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Emit the row with the lowest ``order_col`` so far for each key, in the batch it arrives in.

    Requires update mode. ``first_seen`` is the timestamp, in epoch milliseconds, of the first batch
    containing the key. ``overtakes`` flags a row that supersedes one emitted by an earlier batch,
    which only happens if batches arrive out of order.
    """
    value_cols = [name for name in stream.columns if name not in (*keys, order_col)]
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(
            F.min(F.struct(order_col, "_batch_time", *value_cols)).alias("_earliest"),
            F.unix_millis(F.min("_batch_time")).alias("first_seen"),
            (F.min("_batch_time") != F.max("_batch_time")).alias("overtakes"),
        )
        .filter(F.col("_earliest._batch_time") == F.current_timestamp())
        .select(*keys, "_earliest.*", "first_seen", "overtakes")
        .drop("_batch_time")
    )
