"""Write a stream to a store with exactly-once semantics.

Spark replays the last micro-batch after a failure. All tables changed by a batch are committed
atomically as one version along with the batch ID, which makes replays idempotent.
"""

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripmart.errors import PublishConflictError
from tripmart.session import overridden
from tripmart.storage.filesystem import SharedPath
from tripmart.storage.store import Store, Table, Version

# Keep state on disk rather than on the heap, and checkpoint only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# By default, Spark ignores files more than a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"
BATCHES_PER_PART = 100

# A query copies the session config on startup, so queries must start one at a time.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming query.

    Without a trigger ``interval`` (e.g. ``"1 minute"``), it processes all available data and stops.
    ``state_partitions`` defaults to the session's shuffle partitions and is fixed by the first run.
    """

    interval: str | None = None
    files_per_batch: int = 10_000
    state_partitions: int | None = None

    def read(
        self, spark: SparkSession, landing: str, schema: str, kind: str
    ) -> DataFrame:
        """Stream files recursively from ``landing``, leaving the source files untouched."""
        SharedPath(spark, landing).mkdir()
        reader = spark.readStream.schema(schema).options(
            recursiveFileLookup=True,
            maxFileAge=MAX_FILE_AGE,
            maxFilesPerTrigger=self.files_per_batch,
        )
        return reader.load(landing, kind)

    def schedule(
        self, writer: DataStreamWriter, checkpoint_dir: str
    ) -> DataStreamWriter:
        """Set the trigger and checkpoint location."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).option("checkpointLocation", checkpoint_dir)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: a source ``schema``, a ``transform`` and a per-batch staging function.

    For multiple sources, ``schema`` maps landing subdirectories to their schemas and ``transform``
    takes one stream per source. ``settings`` holds SQL configs that apply only to this query.
    ``cache_batch`` can be disabled if ``stage_batch`` reads the batch only once.
    """

    schema: str | Mapping[str, str]
    transform: Callable[..., DataFrame]
    stage_batch: Callable[[Version, DataFrame], Mapping[str, Table]]
    settings: Mapping[str, str] = field(default_factory=dict)
    file_format: str = "parquet"
    cache_batch: bool = True

    def start(
        self, landing: str, store: Store, options: StreamOptions | None = None
    ) -> StreamingQuery:
        """Start the job, or resume it from the checkpoint in ``store``."""
        options = options or StreamOptions()
        checkpoint_dir = f"{store.root}/_progress"
        if (
            store.latest().tables
            and not SharedPath(store.spark, checkpoint_dir).exists()
        ):
            raise PublishConflictError(
                f"{store.root} has tables, but no progress of a stream to resume"
            )
        schemas = {"": self.schema} if isinstance(self.schema, str) else self.schema
        sources = (
            options.read(
                store.spark, f"{landing}/{name}".rstrip("/"), schema, self.file_format
            )
            for name, schema in schemas.items()
        )
        stream = self.transform(*sources)
        writer = stream.writeStream.outputMode("update").foreachBatch(self.sink(store))
        settings = {**STATE_SETTINGS, **self.settings}
        if options.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
        with _START_LOCK, overridden(store.spark, settings):
            return options.schedule(writer, checkpoint_dir).start()

    def sink(self, store: Store) -> Callable[[DataFrame, int], None]:
        """Return the ``foreachBatch`` function, also usable with ``transform`` on other sources."""
        version = store.latest()

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            nonlocal version
            last_batch_id = version.notes.get("batch_id", -1)
            if batch_id == last_batch_id:
                # Already published, but Spark only commits state if the batch is fully consumed.
                batch.write.format("noop").mode("append").save()
                return
            if batch_id != last_batch_id + 1:
                raise PublishConflictError(
                    f"got batch {batch_id}, but {store.root} is at batch {last_batch_id}"
                )
            if self.cache_batch:
                batch.persist()
            try:
                version = version.publish(
                    self.stage_batch(version, batch), {"batch_id": batch_id}
                )
            finally:
                batch.unpersist()

        return process_batch


def stage_append(version: Version, name: str, rows: DataFrame) -> Table:
    """Stage a table with ``rows`` appended as a new partition named by ``batch_partition_name``.

    Each batch adds a small partition. Once ``BATCHES_PER_PART`` have accumulated, the next batch
    compacts them into one, so readers of a long-running stream do not scan a directory per batch.
    """

    def stage_partition(partition: str, df: DataFrame) -> Table:
        staged = version.store.stage(name, df)
        return replace(staged, parts={partition: staged.parts["all"]})

    table = version.table_or_empty(name, rows.schema)
    batch_partitions = [
        partition for partition in table.parts if partition.startswith("batch-")
    ]
    if len(batch_partitions) >= BATCHES_PER_PART:
        compacted = stage_partition(
            f"merged-{version.number + 1}", table.only(batch_partitions).read()
        )
        table = table.without(batch_partitions).updated(compacted)
    return table.updated(stage_partition(batch_partition_name(version), rows))


def batch_partition_name(version: Version) -> str:
    """Return the name of the partition appended by the batch that follows ``version``."""
    return f"batch-{version.number + 1}"
