"""Add dimensions to a streaming aggregate so reports and the dashboard can use it as a warehouse."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from tripmart import model
from tripmart.model import AGGREGATE, DIM_DATE, DIM_ZONE, FACT
from tripmart.storage.store import Table, Version
from tripmart.streaming.job import StreamJob
from tripmart.warehouse.facts import get_date_range, stage_calendar


def with_dimensions(job: StreamJob, zones: DataFrame) -> StreamJob:
    """Extend a day-by-zone aggregate job to publish the date and zone dimensions with every batch.

    The zone dimension is written with the first batch. The date dimension is extended to cover the
    dates in each batch.
    """

    def stage_batch(version: Version, batch: DataFrame) -> Mapping[str, Table]:
        tables = dict(job.stage_batch(version, batch))
        date_source = FACT if FACT in tables else AGGREGATE
        tables[DIM_DATE] = stage_calendar(
            version,
            get_date_range(
                _read_new_partitions(version, date_source, tables[date_source])
            ),
        )
        if DIM_ZONE not in version.tables:
            tables[DIM_ZONE] = version.store.stage(DIM_ZONE, model.dim_zone(zones))
        return tables

    return replace(job, stage_batch=stage_batch)


def _read_new_partitions(version: Version, table_name: str, staged: Table) -> DataFrame:
    """Read the partitions of a staged table that were added or replaced since ``version``."""
    published_paths = version.table_or_empty(table_name, staged.schema).parts
    return staged.only(
        name for name, path in staged.parts.items() if published_paths.get(name) != path
    ).read()
