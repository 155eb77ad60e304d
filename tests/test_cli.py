"""End-to-end tests that run the CLI commands against files on disk."""

from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.samples import FEBRUARY, JANUARY, MARCH, make_event, make_trip
from tripmart.cli import main


@pytest.fixture
def raw(spark, tmp_path):
    (tmp_path / "zones.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n1,North,Harbor,Core\n"
    )
    return SimpleNamespace(
        january=samples.write_monthly_file(
            tmp_path / JANUARY, make_trip(), make_trip(miles=3.0)
        ),
        february=samples.write_monthly_file(
            tmp_path / FEBRUARY, make_trip("2024-02-01")
        ),
        zones=tmp_path / "zones.csv",
        warehouse=tmp_path / "warehouse",
    )


@pytest.fixture
def run(capsys):
    """Provide a CLI runner that returns the output with spaces removed, to ignore table padding."""

    def run_command(*args, status=0, **options):
        flags = [
            arg for name, value in options.items() for arg in (f"--{name}", str(value))
        ]
        assert main([*args, *flags]) == status
        return "".join(capsys.readouterr()).replace(" ", "")

    return run_command


def test_rebuild_report_and_recover(raw, run, tmp_path):
    inputs = {"trips": tmp_path / "trips_*.parquet", "zones": raw.zones}
    assert "|fact_trip|3|3|3|3|7.0|" in run(
        "rebuild", **inputs, warehouse=raw.warehouse
    )
    assert "|2024|1|North|2|2.5|" in run("report", warehouse=raw.warehouse)
    assert "|6|" in run(
        "sql", "SELECT sum(trip_key) FROM fact_trip", warehouse=raw.warehouse
    )
    assert "|Harbor|3|" in run(
        "dashboard", warehouse=raw.warehouse, target=tmp_path / "dashboard"
    )

    run("save-evidence", warehouse=raw.warehouse, evidence=tmp_path / "evidence")
    raw.zones.write_text(raw.zones.read_text().replace("North", "South"))
    output = run(
        "recover", **inputs, evidence=tmp_path / "evidence", warehouse=tmp_path / "new"
    )
    assert "|2024|1|North|2|0|5.0|NULL|false|" in output


def test_backfill_then_load_and_check(raw, run):
    run("backfill", trips=raw.january, warehouse=raw.warehouse)
    run("load", trips=raw.february, zones=raw.zones, warehouse=raw.warehouse)
    assert "|trip_countoftheaggregate|3.0|3.0|true|true|" in run(
        "check", warehouse=raw.warehouse
    )

    raw.zones.write_text("header\n1,East,Harbor,Core\ntoo,short\n")
    assert "wrong_field_count" in run(
        "replace-zones", zones=raw.zones, warehouse=raw.warehouse
    )
    assert "|2024|2|East|1|2.0|" in run("report", warehouse=raw.warehouse)


def test_admit_validates_each_file_independently(raw, run, tmp_path):
    run("load", trips=raw.january, zones=raw.zones, warehouse=raw.warehouse)
    march = samples.table("trips", [make_trip("2024-03-01")]).drop_columns(
        ["fare_amount", "dolocationid"]
    )
    pq.write_table(march.append_column("DOLocationID", [["depot"]]), tmp_path / MARCH)

    output = run(
        "admit", trips=tmp_path / "trips_2024-0[23].parquet", warehouse=raw.warehouse
    )
    assert f"|{FEBRUARY}|2024-02|1|0|0|0|true|" in output
    assert f"|{MARCH}|2024-03|1|0|0|2|false|" in output
    assert "|3|" in run(
        "sql", "SELECT count(*) FROM fact_trip", warehouse=raw.warehouse
    )


def test_rebuild_admit_check_and_analyse_on_same_warehouse(raw, run, tmp_path):
    run("rebuild", trips=raw.january, zones=raw.zones, warehouse=raw.warehouse)
    (tmp_path / MARCH).touch()
    admit_output = run(
        "admit", trips=tmp_path / "trips_2024-0[23].parquet", warehouse=raw.warehouse
    )
    assert f"|{FEBRUARY}|2024-02|1|0|0|0|true|ok|" in admit_output
    assert f"|{MARCH}|NULL|NULL|NULL|NULL|NULL|false|zero_bytes|" in admit_output

    jan_feb_glob = tmp_path / "trips_2024-0[12].parquet"
    assert "rawrows|3.0|3.0|true|true|" in run(
        "check", trips=jan_feb_glob, warehouse=raw.warehouse
    )
    analyse_output = run("analyse", trips=raw.january, warehouse=raw.warehouse)
    assert "|factrowsagainstrawrows|3.0|2.0|true|false|" in analyse_output
    assert (
        "|fact_trip_fare_amount_nulls|0|" in analyse_output
        and "avg_total_amount" in analyse_output
    )
    for row in (
        "|North|2024|2|1|2.0|",
        "|2024|2|North|1|2.0|",
        "|2024|2|Harbor|1|2.0|",
    ):
        assert row in analyse_output


def test_streaming_sinks_can_be_queried_as_warehouses(raw, run, tmp_path):
    samples.write_monthly_file(
        tmp_path / "trip-files" / JANUARY, make_trip(), make_trip(miles=3.0)
    )
    events = [make_event(1), make_event(1), make_event(2, miles=3.0)]
    samples.write_file(tmp_path / "day-zone" / "0.parquet", "trip_events", events)
    for job in ("trip-files", "day-zone"):
        sink_dir = tmp_path / f"live-{job}"
        run("stream", job, landing=tmp_path / job, target=sink_dir, zones=raw.zones)
        assert "|2024|1|North|2|2.5|" in run("report", warehouse=sink_dir)
        assert "|Harbor|2|" in run(
            "dashboard", warehouse=sink_dir, target=tmp_path / f"charts-{job}"
        )


def test_explore_handles_schema_drift_between_months(raw, run, tmp_path):
    samples.cast_file_columns(raw.february, passenger_count=pa.float64())
    output = run("explore", trips=tmp_path / "trips_*.parquet", zones=raw.zones)
    assert f"|tripslike{FEBRUARY}|4|passenger_count|double|" in output
    assert "|1|North|Harbor|3|" in output


def test_explore_writes_nothing(raw, run, tmp_path):
    paths_before = sorted(tmp_path.rglob("*"))
    output = run("explore", trips=raw.january, zones=raw.zones)
    assert "|zones|1|LocationID|int|" in output
    assert "|1|North|Harbor|2|" in output
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_validate_fails_on_missing_source_only_in_strict_mode(raw, run):
    assert "|missing|" in run("validate", raw.january, "gone.csv")
    assert "gone.csv(missing)" in run(
        "validate", raw.january, "gone.csv", "--strict", status=1
    )


def test_stream_and_named_query(raw, run, tmp_path):
    samples.write_file(
        tmp_path / "landing" / "0.parquet",
        "trip_events",
        [make_event(1), make_event(1)],
    )
    run(
        "stream",
        "borough-kpis",
        landing=tmp_path / "landing",
        target=tmp_path / "live",
        zones=raw.zones,
    )
    assert "|North|1|" in run(
        "sql", "TABLE borough_month_kpis", warehouse=tmp_path / "live"
    )

    data_dir = samples.write_data_dir(tmp_path / "data", trips=[make_trip()])
    assert "|1|1|2.0|" in run("query", "top_pickup_locations", data=data_dir)
