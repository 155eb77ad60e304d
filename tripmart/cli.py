"""Command-line interface with one subcommand per scheduled or ad hoc job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmart.errors import SourceError, TripmartError
from tripmart.model import Star
from tripmart.plans.catalog import get_queries
from tripmart.reports import dashboard, exploration, rollups
from tripmart.session import get_spark_session
from tripmart.sources.raw import read_trips, read_zones
from tripmart.sources.validation import validate_paths
from tripmart.sources.zone_csv import read_lines
from tripmart.storage.store import Store
from tripmart.streaming import events, files, messages, settlement
from tripmart.streaming.dimensions import with_dimensions
from tripmart.streaming.job import StreamOptions
from tripmart.warehouse import (
    analysis,
    audit,
    compaction,
    loading,
    rebuild,
    recovery,
    tables,
)

# A command's result DataFrames, keyed by display title.
Output = Mapping[str, DataFrame]

# Jobs that maintain the day-by-zone aggregate and can build a warehouse given a zone lookup.
WAREHOUSE_STREAMS = {
    "trip-files": files.trip_files,
    "day-zone": events.day_zone_totals,
    "message-warehouse": messages.message_warehouse,
    "settle": settlement.settled_trips,
}
STREAM_JOBS = {
    **WAREHOUSE_STREAMS,
    "message-validation": messages.message_validation,
    "distinct-events": events.distinct_events,
    "delivery-monitor": events.delivery_monitor,
    "top-zones": events.top_zones,
    "sliding-demand": events.sliding_demand,
}


def run_validate(spark: SparkSession, paths: list[str], strict: bool) -> Output:
    """Check that raw files exist, are not zero bytes and contain at least one row."""
    return {"sources": validate_paths(spark, paths, strict=strict)}


def run_explore(spark: SparkSession, trips: list[str], zones: str) -> Output:
    """Profile raw trips and the zone lookup without writing anything."""
    validate_paths(spark, [*trips, zones], strict=True, accepted=("ok", "no_rows"))
    return {
        f"{path}: {title}": section_df
        for path in trips
        for title, section_df in exploration.explore(spark, path, zones).items()
    }


def run_rebuild(
    spark: SparkSession, trips: list[str], zones: str, warehouse: str
) -> Output:
    """Rebuild the full warehouse and publish it atomically."""
    build = rebuild.rebuild_from_files(spark, trips, zones, warehouse)
    return {"control figures": rebuild.get_control_totals(build)}


def run_load(
    spark: SparkSession, trips: list[str], warehouse: str, zones: str | None = None
) -> Output:
    """Add or replace whole trip files in a new or rebuilt warehouse."""
    validate_paths(spark, [*trips, zones] if zones else trips, strict=True)
    zones_df = read_zones(spark, zones) if zones else None
    loading.load_files(Store(spark, warehouse), read_trips(spark, trips), zones_df)
    return {}


def run_admit(spark: SparkSession, trips: list[str], warehouse: str) -> Output:
    """Run month, schema and overlap checks on incoming trip files and load those that pass."""
    return {"verdicts": loading.validate_and_load_paths(Store(spark, warehouse), trips)}


def run_backfill(spark: SparkSession, trips: list[str], warehouse: str) -> Output:
    """Backfill trip files missing from the fact table. Rerun to resume."""
    validate_paths(spark, trips, strict=True)
    loading.backfill(Store(spark, warehouse), read_trips(spark, trips))
    return {}


def run_replace_zones(spark: SparkSession, zones: str, warehouse: str) -> Output:
    """Replace the zone dimension from a CSV file, quarantining malformed lines."""
    validate_paths(spark, [zones], strict=True)
    version = tables.replace_dim_zone(Store(spark, warehouse), read_lines(spark, zones))
    return {
        "rejected lines": version.read(tables.REJECTED_ZONE_LINES).orderBy("line_no")
    }


def run_compact(spark: SparkSession, warehouse: str, ranges: int) -> Output:
    """Compact the fact table into balanced pickup date ranges."""
    compaction.compact_fact(Store(spark, warehouse), ranges)
    return {}


def run_check(
    spark: SparkSession, warehouse: str, trips: list[str] | None = None
) -> Output:
    """Audit the published warehouse, reconcile with --trips if given, and enforce blocking checks."""
    raw_trips_df = read_trips(spark, trips) if trips else None
    checks = audit.audit_star_schema(
        Star.published(Store(spark, warehouse).latest()), raw_trips_df
    )
    checks.enforce()
    return {"checks": checks.report()}


def run_report(spark: SparkSession, warehouse: str) -> Output:
    """Show the monthly reports for the published warehouse."""
    return rollups.monthly_reports(Star.published(Store(spark, warehouse).latest()))


def run_analyse(spark: SparkSession, warehouse: str, trips: list[str]) -> Output:
    """Show all check results and reports for one build, even if checks fail."""
    result = analysis.analyse_warehouse(spark, warehouse, trips)
    return result.checks | result.reports


def run_dashboard(spark: SparkSession, warehouse: str, target: str) -> Output:
    """Publish the dashboard datasets from the published warehouse."""
    version = dashboard.refresh(Store(spark, warehouse).latest(), Store(spark, target))
    return {
        name: build_dataset(version.read(dashboard.BASE_TABLE))
        for name, build_dataset in dashboard.DATASETS.items()
    }


def run_sql(spark: SparkSession, statement: str, warehouse: str) -> Output:
    """Run a Spark SQL statement over the published tables of a warehouse or any other store."""
    Store(spark, warehouse).latest().create_views()
    return {"result": spark.sql(statement)}


def run_save_evidence(spark: SparkSession, warehouse: str, evidence: str) -> Output:
    """Save the baseline metrics used to validate a later recovery."""
    recovery.save_baseline(Store(spark, warehouse).latest(), Store(spark, evidence))
    return {}


def run_recover(
    spark: SparkSession, trips: list[str], zones: str, evidence: str, warehouse: str
) -> Output:
    """Rebuild a lost warehouse into an empty folder and compare it with the saved baseline."""
    validate_paths(spark, [*trips, zones], strict=True)
    source_dfs = read_trips(spark, trips), read_zones(spark, zones)
    result = recovery.recover(
        Store(spark, warehouse), *source_dfs, Store(spark, evidence)
    )
    return {
        "control figures": result.figures,
        "report rows that differ": result.report.filter("NOT reproduced"),
    }


def run_stream(
    spark: SparkSession,
    job: str,
    landing: str,
    target: str,
    every: str | None = None,
    zones: str | None = None,
) -> Output:
    """Start or resume a streaming job. With --zones, warehouse streams also publish dimensions."""
    if job == "borough-kpis":
        if not zones:
            raise SourceError("borough-kpis needs --zones")
        stream = events.borough_kpis(read_zones(spark, zones))
    elif job in WAREHOUSE_STREAMS and zones:
        stream = with_dimensions(STREAM_JOBS[job](), read_zones(spark, zones))
    else:
        stream = STREAM_JOBS[job]()
    stream.start(
        landing, Store(spark, target), StreamOptions(interval=every)
    ).awaitTermination()
    return {}


def run_query(
    spark: SparkSession, name: str, data: str, target: str | None = None
) -> Output:
    """Run a named query on a data folder; with --target, write the full result as Parquet."""
    result_df = get_queries()[name](spark, data)
    if target:
        result_df.write.parquet(target)
        return {}
    return {name: result_df}


COMMANDS = {
    "validate": run_validate,
    "explore": run_explore,
    "rebuild": run_rebuild,
    "load": run_load,
    "admit": run_admit,
    "backfill": run_backfill,
    "replace-zones": run_replace_zones,
    "compact": run_compact,
    "check": run_check,
    "report": run_report,
    "analyse": run_analyse,
    "dashboard": run_dashboard,
    "sql": run_sql,
    "save-evidence": run_save_evidence,
    "recover": run_recover,
    "stream": run_stream,
    "query": run_query,
}
POSITIONAL_ARGUMENTS = {
    "paths": {"nargs": "+", "help": "files, folders or glob patterns"},
    "statement": {"help": "one Spark SQL statement"},
    "job": {"choices": [*STREAM_JOBS, "borough-kpis"]},
    "name": {
        "choices": get_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}
OPTIONS = {
    "trips": {"nargs": "+", "help": "trip files, folders or glob patterns"},
    "zones": {"help": "the zone lookup, as Parquet or CSV"},
    "warehouse": {"help": "the folder of the warehouse"},
    "evidence": {"help": "a folder outside the warehouse for its saved figures"},
    "landing": {"help": "the folder in which Parquet files arrive"},
    "target": {"help": "the folder to write to"},
    "data": {"help": "a folder with the raw tables as <name>.parquet"},
    "ranges": {"type": int, "help": "the most ranges of dates to write"},
    "every": {"help": "keep running with a batch at this interval, such as '1 minute'"},
    "strict": {
        "action": "store_true",
        "required": False,
        "help": "fail on any unusable file",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving each subcommand's arguments from its handler's signature."""
    parser = argparse.ArgumentParser(
        prog="tripmart", description="A taxi trip warehouse on Spark."
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to show of each result"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name, parameter in list(inspect.signature(handler).parameters.items())[
            1:
        ]:
            if arg_name in POSITIONAL_ARGUMENTS:
                subparser.add_argument(arg_name, **POSITIONAL_ARGUMENTS[arg_name])
            else:
                required = {"required": parameter.default is parameter.empty}
                subparser.add_argument(f"--{arg_name}", **required | OPTIONS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = vars(build_parser().parse_args(argv))
    handler = COMMANDS[args.pop("command")]
    max_rows = args.pop("rows")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    try:
        for title, result_df in handler(get_spark_session(), **args).items():
            print(title)
            result_df.show(max_rows, truncate=False)
    except TripmartError as error:
        print(f"tripmart: {error}", file=sys.stderr)
        return 1
    return 0
