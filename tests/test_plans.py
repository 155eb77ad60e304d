"""Test the physical plan properties that affect performance on large inputs."""

import re

import pytest

from tests.compare import assert_matches_sql
from tripmart.plans.catalog import get_queries, load_sql_statements
from tripmart.session import overridden
from tripmart.streaming.replay import DEFAULT_NUM_BATCHES

QUERIES = get_queries()
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def get_physical_plan(spark, name, data_dir, settings=None) -> str:
    with overridden(
        spark, {"spark.sql.maxMetadataStringLength": "1000", **(settings or {})}
    ):
        return (
            QUERIES[name](spark, data_dir)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_matched_zones", {"pulocationid"}),
        ("top_pickup_locations", {"pulocationid", "trip_distance"}),
        ("explore_sources", {PICKUP, "pulocationid"}),
        ("borough_month_as_of", {PICKUP, "pulocationid", "trip_distance"}),
        ("top_zones_per_month", {PICKUP, "pulocationid", "trip_distance"}),
        ("zone_day_balance", {PICKUP, DROPOFF, "pulocationid", "dolocationid"}),
        ("trips_in_progress", {PICKUP, DROPOFF}),
    ],
)
def test_trips_are_scanned_once_with_column_pruning(spark, small_dir, name, columns):
    plan = get_physical_plan(spark, name, small_dir)
    (read_schema,) = re.findall(r"/trips\.parquet.*ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns


@pytest.mark.parametrize("name", ["star_join", "suspect_trips"])
def test_row_level_lookups_use_broadcast_joins(spark, small_dir, name):
    plan = get_physical_plan(spark, name, small_dir)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "star_join",
        "suspect_trips",
        "check_orphans",
        "borough_month_as_of",
        "build_fact_trip",
    ],
)
def test_lookups_above_broadcast_threshold_use_shuffle_joins(spark, odd_dir, name):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "1"}
    assert "Broadcast" not in get_physical_plan(spark, name, odd_dir, settings)
    with overridden(spark, settings):
        assert_matches_sql(
            QUERIES[name](spark, odd_dir), odd_dir, load_sql_statements()[name]
        )


def test_growth_report_avoids_comparing_stored_trips_after_append(spark, small_dir):
    plan = get_physical_plan(spark, "extend_rebuilt_warehouse", small_dir)
    existing_schema, added_schema = re.findall(
        r"/fact_trip/.*ReadSchema: struct<(.*)>", plan
    )
    assert existing_schema == added_schema == "trip_distance:double"


def get_all_physical_plans(spark, name, data_dir) -> str:
    """Run a query and return all its executed physical plans, including writes and checks."""

    def list_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return [executions.apply(index) for index in range(executions.size())]

    last_id = max((run.executionId() for run in list_executions()), default=-1)
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        QUERIES[name](spark, data_dir).write.format("noop").mode("append").save()
    plans = [
        run.physicalPlanDescription()
        for run in list_executions()
        if run.executionId() > last_id
    ]
    assert len(plans) < 50, "the session may have forgotten some of these plans"
    return "\n".join(plan.split("== Initial Plan ==")[0] for plan in plans)


@pytest.mark.parametrize(
    ("name", "passes"),
    [
        ("rebuild_warehouse", 5),
        ("rebuild_rerun", 11),
        ("resume_backfill", 6),
        ("star_join", 1),
        ("check_orphans", 1),
        ("borough_month_rollup", 1),
        ("duplicate_trips", 1),
        ("route_statistics", 2),
        ("score_trip_anomalies", 3),
    ],
)
def test_raw_and_fact_trip_scan_count_across_all_jobs(spark, small_dir, name, passes):
    plans = get_all_physical_plans(spark, name, small_dir)
    scans = re.findall(
        r"FileScan.*/(?:trips\.parquet|fact_trip/).*ReadSchema: struct<\w", plans
    )
    assert len(scans) == passes
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plans)


def test_settlement_batch_is_read_back_once_without_caching(spark, small_dir):
    plans = get_all_physical_plans(spark, "stream_settle_trips", small_dir)
    scans = re.findall(r"FileScan.*ReadSchema: struct<.*filed:bigint", plans)
    # Each batch after the first may also scan the records from earlier batches.
    assert DEFAULT_NUM_BATCHES <= len(scans) <= 2 * DEFAULT_NUM_BATCHES - 1
    assert "InMemoryTableScan" not in plans
