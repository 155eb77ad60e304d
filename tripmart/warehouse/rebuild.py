"""Atomically rebuild the entire warehouse from raw files."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import model
from tripmart.errors import SourceError, StepFailedError
from tripmart.model import (
    AGGREGATE,
    DIM_DATE,
    DIM_ZONE,
    FACT,
    TABLES,
    TOTAL_COLUMNS,
    Star,
)
from tripmart.operators.frames import compare_contents, cross_join_all, union_with_label
from tripmart.operators.keys import FileExtent
from tripmart.session import create_local_df
from tripmart.sources.raw import read_trips, read_zones
from tripmart.sources.validation import validate_paths
from tripmart.storage.store import Store, Table, Version
from tripmart.warehouse.audit import audit_star_schema
from tripmart.warehouse.facts import stage_full_fact

log = logging.getLogger(__name__)

StepListener = Callable[[str], None]

CONTROL_TOTALS_SCHEMA = (
    "table_name string, row_count bigint, distinct_keys bigint, "
    "trip_count bigint, distance_count bigint, distance_sum double"
)


def rebuild_from_files(
    spark: SparkSession,
    trip_paths: Sequence[str],
    zones_path: str,
    warehouse_path: str,
    *,
    allow_empty: bool = False,
    on_step: StepListener | None = None,
) -> Version:
    """Validate the raw files, then ``rebuild`` the warehouse at ``warehouse_path``.

    A file with no rows usually means a failed download, so it is rejected unless ``allow_empty``
    is set.
    """
    with _step_context("validate", on_step):
        accepted_statuses = ("ok", "no_rows") if allow_empty else ("ok",)
        validate_paths(
            spark, [*trip_paths, zones_path], strict=True, accepted=accepted_statuses
        )
        trips = read_trips(spark, trip_paths)
        zones = read_zones(spark, zones_path)
    return rebuild(Store(spark, warehouse_path), trips, zones, on_step=on_step)


def rebuild(
    store: Store,
    trips: DataFrame,
    zones: DataFrame,
    *,
    files: Sequence[FileExtent] | None = None,
    on_step: StepListener | None = None,
) -> Version:
    """Stage, audit and publish the four star schema tables, replacing all existing tables.

    ``on_step`` is called with the name of each step as it starts. Any error in a step is wrapped in
    ``StepFailedError``; the remaining steps are skipped and readers still see the previous tables.

    Passing ``files`` avoids one scan of the trips. It must come from ``get_raw_files`` for a build
    of exactly the same trips, because any file it does not list is excluded.
    """
    previous = store.latest()
    staged = {}
    with _step_context(DIM_ZONE, on_step):
        staged[DIM_ZONE] = store.stage(DIM_ZONE, model.dim_zone(zones))
    with _step_context(FACT, on_step):
        fact = stage_full_fact(store, trips, files)
        staged[FACT] = fact.table
    with _step_context(AGGREGATE, on_step):
        aggregate, calendar = model.build_aggregate_and_calendar(fact.table.read())
        staged[AGGREGATE] = store.stage(AGGREGATE, aggregate)
    with _step_context(DIM_DATE, on_step):
        staged[DIM_DATE] = store.stage(DIM_DATE, calendar)
    with _step_context("checks", on_step):
        metadata = audit_star_schema(
            Star(*(staged[name].read() for name in TABLES)), fact.raw_rows
        ).enforce()
    with _step_context("publish", on_step):
        metadata["audited_version"] = previous.number + 1
        return previous.publish(staged, metadata | fact.notes, replace_all=True)


def get_control_totals(version: Version) -> DataFrame:
    """Return the row count, distinct key count and trip totals for each published table.

    If the version came from a rebuild, its audit metrics are reused to avoid rescanning the files.
    """
    if version.notes.get("audited_version") == version.number:
        metrics = version.notes["figures"]
    else:
        metrics = audit_star_schema(Star.published(version)).figures
    rows = [
        (
            table,
            metrics[f"{table}_row_count"],
            metrics[f"{table}_distinct_{'grains' if table == AGGREGATE else 'keys'}"],
            *(metrics.get(f"{table}_{name}") for name in TOTAL_COLUMNS),
        )
        for table in TABLES
    ]
    return create_local_df(version.store.spark, rows, CONTROL_TOTALS_SCHEMA)


def compare_builds(first: Version, second: Version) -> DataFrame:
    """Count each build's total and unmatched rows per table, ignoring ``trip_key``."""
    return union_with_label(
        "table_name",
        {
            name: compare_contents(first.read(name).drop("trip_key"), second.read(name))
            for name in TABLES
        },
    )


def build_growth_report(before: Version, after: Version) -> DataFrame:
    """Report before, after and unchanged row counts per table, with totals from ``after``."""
    if missing_tables := [
        name for name in TABLES if name not in before.tables.keys() & after.tables
    ]:
        raise SourceError(
            f"not published in both versions: {', '.join(missing_tables)}"
        )
    aggs_by_table = {FACT: model.trip_totals(), AGGREGATE: model.rolled_up_totals()}
    metrics_by_table = {
        name: _compare_partitions(
            before.tables[name], after.tables[name], aggs_by_table.get(name, [])
        )
        for name in TABLES
    }
    return union_with_label("table_name", metrics_by_table).selectExpr(
        "table_name",
        "rows_shared + rows_first AS rows_before",
        "rows_after",
        "rows_shared + rows_first - rows_lost AS rows_unchanged",
        "trip_count",
        "distance_sum",
    )


def _compare_partitions(
    before: Table, after: Table, agg_exprs: Sequence[Column]
) -> DataFrame:
    """Return one row of counts and ``agg_exprs`` for ``after``, plus a diff of replaced partitions.

    Partition directories are immutable, so rows in shared partitions are counted but not compared.
    """
    shared_partitions = before.shared_parts(after)
    replaced = before.without(shared_partitions)
    new_rows = after.without(shared_partitions).read()
    metrics = union_with_label(
        "is_shared", {True: after.only(shared_partitions).read(), False: new_rows}
    ).agg(
        F.count("*").alias("rows_after"),
        F.count_if("is_shared").alias("rows_shared"),
        *agg_exprs,
    )
    if not replaced.parts:
        return metrics.withColumns({"rows_first": F.lit(0), "rows_lost": F.lit(0)})
    return cross_join_all(metrics, compare_contents(replaced.read(), new_rows))


@contextmanager
def _step_context(name: str, on_step: StepListener | None) -> Iterator[None]:
    log.info("step %s", name)
    try:
        if on_step:
            on_step(name)
        yield
    except Exception as error:
        raise StepFailedError(name, error) from error
