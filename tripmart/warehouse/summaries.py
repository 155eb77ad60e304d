"""Persisted summary tables that are updated incrementally, without a full recompute."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.frames import union_all
from tripmart.storage.store import Store, Table, Version, partition_name


@dataclass(frozen=True)
class UpsertResult:
    """A staged upsert: the full updated ``table`` and the names of the affected partitions."""

    table: Table
    touched: Sequence[str]

    def touched_rows(self) -> DataFrame:
        """Return all rows in the affected partitions, including unchanged rows."""
        return self.table.only(self.touched).read()


@dataclass(frozen=True)
class SummaryTable:
    """An aggregate table with one row per combination of ``keys``, partitioned by ``period``.

    ``merge`` returns the aggregate expressions that combine existing rows with incoming changes.
    Rows whose ``size`` column nets to 0 are deleted. ``period`` must depend only on the keys.
    ``merge`` and ``period`` are callables because creating a Column needs an active SparkSession.
    """

    name: str
    keys: Sequence[str]
    merge: Callable[[], Sequence[Column]]
    period: Callable[[], Column]
    size: str = "trip_count"

    def upsert(self, version: Version, changes: DataFrame) -> UpsertResult:
        """Stage the table with ``changes`` merged in, reading and writing only affected partitions.

        ``changes`` is evaluated twice, so it should come from stored or cached data.
        """
        partition_names = changes.select(partition_name(self.period())).distinct()
        affected_partitions = [name for (name,) in partition_names.collect()]
        existing = version.table_or_empty(self.name, self._merged(changes).schema)
        rewritten = self.stage(
            version.store,
            union_all([existing.only(affected_partitions).read(), changes]),
        )
        return UpsertResult(
            existing.without(affected_partitions).updated(rewritten),
            affected_partitions,
        )

    def stage(self, store: Store, df: DataFrame) -> Table:
        """Aggregate ``df`` by key and stage the result, partitioned by period."""
        merged = self._merged(df).withColumn("_period", self.period())
        rebalanced = merged.hint("rebalance", "_period").drop("_period")
        return store.stage(self.name, rebalanced, self.period())

    def _merged(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(*self.merge()).filter(F.col(self.size) != 0)
