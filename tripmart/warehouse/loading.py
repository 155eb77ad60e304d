"""Incrementally load trip files into the stored fact table.

The table is partitioned by source file rather than pickup month, so a late-arriving January trip in
February's file cannot overwrite January's data. Rows are keyed by file and position. If the
warehouse was initialized by a rebuild, they get the next unused ``trip_key`` values instead.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from math import ceil
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tripmart import model
from tripmart.errors import DataQualityError, PublishConflictError
from tripmart.model import AGGREGATE, DIM_DATE, DIM_ZONE, FACT, trip_totals
from tripmart.operators.keys import FileExtent, file_extents
from tripmart.quality.deliveries import validate_incoming_files
from tripmart.session import create_local_df
from tripmart.sources.raw import base_name, read_incoming_files
from tripmart.sources.schemas import POSITION_COLUMNS
from tripmart.sources.validation import source_statuses
from tripmart.storage.scratch import materialize
from tripmart.storage.store import Store, Table, Version, partition_name
from tripmart.warehouse import audit, facts
from tripmart.warehouse.facts import BUNDLED_FILES, LAST_TRIP_KEY
from tripmart.warehouse.partials import (
    DAY_ZONE_SUMMARY,
    PARTIALS,
    stage_partials,
    stage_refresh,
)

log = logging.getLogger(__name__)

FILES_PER_WRITE = 12
# Every commit lists all partitions, so large backfills use bigger batches instead of more commits.
MAX_WRITES = 100


@dataclass(frozen=True)
class _StagedFiles:
    """Staged and validated files awaiting publication, with their partitions and date ranges."""

    fact: Table
    files: dict[str, Row]
    notes: dict[str, Any]

    def stage_onto(
        self, version: Version, file_names: Sequence[str]
    ) -> dict[str, Table]:
        """Return the version's fact table and date dimension updated with only the given files."""
        files = [self.files[name] for name in file_names]
        fact = version.table_or_empty(FACT, self.fact.schema)
        date_ranges = [(file["first_day"], file["last_day"]) for file in files]
        date_ranges_df = create_local_df(
            version.store.spark, date_ranges, "first_day date, last_day date"
        )
        return {
            FACT: fact.updated(self.fact.only(file["part"] for file in files)),
            DIM_DATE: facts.stage_calendar(version, date_ranges_df),
        }


def load_files(
    store: Store, trips: DataFrame, zones: DataFrame | None = None
) -> Version:
    """Load the complete files in ``trips``, replacing any stored files with the same name.

    Passing ``zones`` makes the store a complete warehouse that reports can query. Every later load
    then refreshes the aggregate in the same published version as the fact table. Existing trips
    are not read unless a file replaces one bundled by a rebuild or compaction.
    """
    previous = store.latest()
    staged = _stage_files(previous, trips, list_files(trips))
    previous = _ensure_partials(previous)
    if staged.files.keys() & previous.notes.get(BUNDLED_FILES, ()):
        previous = _unbundle_files(previous)

    tables = staged.stage_onto(previous, list(staged.files))
    new_rows = staged.fact.read()
    checks = audit.audit_fact(new_rows)
    if zones is not None:
        tables[DIM_ZONE] = store.stage(DIM_ZONE, model.dim_zone(zones))
        checks += audit.audit_zones(tables[DIM_ZONE].read())
    if AGGREGATE in previous.tables or zones is not None:
        rows_to_aggregate = (
            new_rows if AGGREGATE in previous.tables else tables[FACT].read()
        )
        tables |= stage_refresh(previous, rows_to_aggregate)
        partials = tables[PARTIALS].only(staged.fact.parts).read()
        merged_partials = partials.groupBy(*model.GRAIN).agg(*model.rolled_up_totals())
        checks += audit.audit_aggregate(new_rows, merged_partials)
    checks.enforce()
    return previous.publish(tables, staged.notes)


def validate_and_load_files(
    store: Store, incoming: DataFrame, source_files: DataFrame
) -> DataFrame:
    """Validate files against the stored fact table, load those that pass and return the results."""
    column_renames = {f"{role}_zone_key": f"{role}_location_id" for role in model.ROLES}
    existing_trips = store.latest().read(FACT).withColumnsRenamed(column_renames)
    results = materialize(
        validate_incoming_files(incoming, existing_trips, source_files)
    )
    accepted_files = [
        file for (file,) in results.filter("admitted").select("source_file").collect()
    ]
    if accepted_files:
        load_files(store, incoming.filter(F.col("source_file").isin(accepted_files)))
    return results


def validate_and_load_paths(store: Store, paths: Sequence[str]) -> DataFrame:
    """Run ``validate_and_load_files`` on ``paths``, adding each file's ``status`` to the results.

    Missing, empty or unreadable files are rejected; the remaining files are still validated.
    """
    statuses = source_statuses(store.spark, paths, "parquet")
    rejected_files = [
        (base_name(path), False, status)
        for path, status in statuses.items()
        if status != "ok"
    ]
    schema = "source_file string, admitted boolean, status string"
    results = create_local_df(store.spark, rejected_files, schema)
    if readable_paths := [path for path, status in statuses.items() if status == "ok"]:
        validation_results = validate_and_load_files(
            store, *read_incoming_files(store.spark, readable_paths)
        )
        results = validation_results.withColumn("status", F.lit("ok")).unionByName(
            results, True
        )
    return results


def backfill(
    store: Store,
    trips: DataFrame,
    *,
    files: Sequence[FileExtent] | None = None,
    files_per_write: int = FILES_PER_WRITE,
    before_commit: Callable[[str], None] | None = None,
) -> list[str]:
    """Load the files in ``trips`` that are not yet stored, in name order, and return their names.

    ``files`` accepts a precomputed ``list_files`` result. Each batch of files is written by one
    Spark job, to fully utilize the cluster, and committed together. ``before_commit`` is called
    per file and may raise to abort the run; preceding files are still committed. Rerunning
    resumes from the first uncommitted file.
    """
    version = store.latest()
    if AGGREGATE in version.tables:
        raise PublishConflictError(
            f"{store.root} has an aggregate to keep current; use load_files"
        )
    pending = _get_pending_files(version, list_files(trips) if files is None else files)
    if not pending:
        return []

    run_id = version.notes.get("backfill_runs", 0) + 1
    version = version.publish({}, {"backfill_runs": run_id})
    batch_size = max(files_per_write, ceil(len(pending) / MAX_WRITES))
    for start in range(0, len(pending), batch_size):
        batch = pending[start : start + batch_size]
        file_names = [file.name for file in batch]
        staged = _stage_files(
            version, trips.filter(F.col("source_file").isin(file_names)), batch
        )
        files_to_commit = []
        try:
            for name in file_names:
                if before_commit:
                    before_commit(name)
                files_to_commit.append(name)
        finally:
            if files_to_commit:
                run_ids_by_file = version.notes.get(
                    "backfilled_by_run", {}
                ) | dict.fromkeys(files_to_commit, run_id)
                metadata = staged.notes | {"backfilled_by_run": run_ids_by_file}
                version = version.publish(
                    staged.stage_onto(version, files_to_commit), metadata
                )
    return [file.name for file in pending]


def build_backfill_report(version: Version) -> DataFrame:
    """Report each loaded file's control totals and the backfill run that committed it."""
    spark = version.store.spark
    run_ids_by_file = version.notes.get("backfilled_by_run", {})
    runs = create_local_df(
        spark, run_ids_by_file.items(), "source_file string, loaded_by_run int"
    )
    empty_fact = create_local_df(spark, [], "source_file string, trip_distance double")
    fact = version.read(FACT) if FACT in version.tables else empty_fact
    return (
        fact.groupBy("source_file")
        .agg(*trip_totals())
        .join(runs, "source_file", "left")
        .withColumnRenamed("trip_count", "fact_rows")
        .select(
            "source_file",
            "loaded_by_run",
            "fact_rows",
            "distance_count",
            "distance_sum",
        )
    )


def list_files(trips: DataFrame) -> list[FileExtent]:
    """Return the source files in ``trips`` with their row counts, sorted by name."""
    return file_extents(trips, *POSITION_COLUMNS)


def _get_pending_files(
    version: Version, files: Sequence[FileExtent]
) -> list[FileExtent]:
    file_names_df = create_local_df(
        version.store.spark, [(file.name,) for file in files], "name string"
    )
    partitions = version.tables[FACT].parts if FACT in version.tables else {}
    file_partitions = file_names_df.select("name", partition_name("name")).collect()
    loaded_files = {
        name for name, partition in file_partitions if partition in partitions
    }
    loaded_files.update(version.notes.get(BUNDLED_FILES, ()))
    return [file for file in files if file.name not in loaded_files]


def _stage_files(
    version: Version, trips: DataFrame, files: Sequence[FileExtent]
) -> _StagedFiles:
    if (last_key := version.notes.get(LAST_TRIP_KEY)) is None:
        fact_df, metadata = model.fact_rows(trips), {}
    else:
        fact_df = model.fact_trip(trips, files, last_key)
        metadata = {LAST_TRIP_KEY: last_key + sum(file.rows for file in files)}
    fact = version.store.stage(FACT, fact_df, "source_file")

    agg_exprs = (
        F.count("*").alias("rows"),
        partition_name("source_file").alias("part"),
        *model.date_key_range_aggs(),
    )
    file_stats = {
        row[0]: row
        for row in fact.read().groupBy("source_file").agg(*agg_exprs).collect()
    }
    for file in files:
        fact_row_count = file_stats[file.name]["rows"] if file.name in file_stats else 0
        if fact_row_count != file.rows:
            raise DataQualityError(
                f"{file.name} has {file.rows} raw rows but {fact_row_count} fact rows"
            )
        log.info("wrote %s: %d rows", file.name, fact_row_count)
    return _StagedFiles(fact, file_stats, metadata)


def _ensure_partials(version: Version) -> Version:
    """Stage a rebuilt aggregate as one partial for all bundled files, for incremental updates."""
    tables = version.tables
    if (
        PARTIALS in tables
        or AGGREGATE not in tables
        or BUNDLED_FILES not in version.notes
    ):
        return version
    totals = version.read(AGGREGATE)
    partial = totals.select(F.lit(None).cast("string").alias("source_file"), "*")
    staged = {
        PARTIALS: facts.mark_as_bundles(version.store.stage(PARTIALS, partial)),
        AGGREGATE: DAY_ZONE_SUMMARY.stage(version.store, totals),
    }
    return replace(version, tables={**tables, **staged})


def _unbundle_files(version: Version) -> Version:
    """Split bundles into per-file partitions and partial aggregates, preserving trip keys."""

    def replace_bundles(table_name: str, per_file_table: Table) -> Table:
        table = version.tables[table_name]
        return table.without(facts.filter_bundles(table.parts)).updated(per_file_table)

    fact = version.tables[FACT]
    bundled_rows = fact.only(facts.filter_bundles(fact.parts)).read()
    staged = {
        FACT: replace_bundles(
            FACT, version.store.stage(FACT, bundled_rows, "source_file")
        )
    }
    if PARTIALS in version.tables:
        staged[PARTIALS] = replace_bundles(
            PARTIALS, stage_partials(version.store, bundled_rows)
        )
    metadata = {**version.notes, BUNDLED_FILES: []}
    return replace(version, tables={**version.tables, **staged}, notes=metadata)
