"""Test raw file reading and validation, scratch directories and the versioned table store."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.compare import rows
from tests.samples import FEBRUARY, JANUARY, MARCH, make_trip
from tripmart.errors import PublishConflictError, SourceError, TripmartError
from tripmart.session import create_local_df
from tripmart.sources.raw import read_trips, read_zones
from tripmart.sources.validation import validate_paths
from tripmart.sources.zone_csv import parse_zone_lines, read_lines
from tripmart.storage.scratch import materialize, create_scratch_folder
from tripmart.storage.store import Store, Version

HEADER = '"LocationID","Borough","Zone","service_zone"\n'


def test_read_trips_adds_row_numbers_and_handles_case_and_type_drift(spark, tmp_path):
    january_path = samples.write_monthly_file(
        tmp_path / JANUARY, make_trip(miles=1.0), make_trip(miles=2.0)
    )
    samples.write_monthly_file(tmp_path / MARCH, make_trip(miles=3.0))
    drifted_table = (
        pq.read_table(january_path).slice(1).drop_columns(["pulocationid", "extra"])
    )
    pq.write_table(
        drifted_table.append_column("PULocationID", pa.array([7], pa.int32())),
        tmp_path / FEBRUARY,
    )

    trips_df = read_trips(spark, [str(tmp_path / "*.parquet")])
    actual_df = trips_df.select(
        "source_file", "source_row", "pickup_location_id", "trip_distance"
    )
    assert rows(actual_df) == [
        (JANUARY, 1, 1, 1.0),
        (JANUARY, 2, 1, 2.0),
        (FEBRUARY, 1, 7, 2.0),
        (MARCH, 1, 1, 3.0),
    ]


def test_missing_column_error_reports_file_and_column(spark, tmp_path):
    complete_table = pq.read_table(
        samples.write_monthly_file(tmp_path / JANUARY, make_trip())
    )
    pq.write_table(complete_table.drop_columns("fare_amount"), tmp_path / FEBRUARY)
    with pytest.raises(SourceError, match=f"{FEBRUARY}: fare_amount"):
        read_trips(spark, [str(tmp_path / "*.parquet")])


def test_rejects_duplicate_file_names(spark, tmp_path):
    paths = [
        samples.write_monthly_file(tmp_path / folder / JANUARY, make_trip())
        for folder in "ab"
    ]
    with pytest.raises(SourceError, match="distinct names"):
        read_trips(spark, paths)


def test_csv_lookup_preserves_labels_verbatim(spark, tmp_path):
    (tmp_path / "zones.csv").write_text(
        HEADER + '1,"N/A","Pier 4, ""East""",007\n2, North ,"",1.50\n'
    )
    assert rows(read_zones(spark, str(tmp_path / "zones.csv"))) == [
        (1, "N/A", 'Pier 4, "East"', "007"),
        (2, " North ", None, "1.50"),
    ]


def test_rejected_csv_lines_include_line_number_and_reason(spark, tmp_path):
    # The malformed lines are synthetic test data.
    (tmp_path / "zones.csv").write_text(
        HEADER + '1,a,b,c\n\n2,a,"cut\n3,a,b\nx,a,b,c\r\n4,a,b,c\r\n'
    )
    zones_df, rejected_df = parse_zone_lines(
        read_lines(spark, str(tmp_path / "zones.csv"))
    )
    assert rows(zones_df) == [(1, "a", "b", "c"), (4, "a", "b", "c")]
    assert rows(rejected_df.drop("line_text")) == [
        (4, "bad_quotes"),
        (5, "wrong_field_count"),
        (6, "bad_id"),
    ]


def test_validate_paths_reports_status_per_path(spark, tmp_path):
    (tmp_path / FEBRUARY).touch()
    (tmp_path / MARCH).write_text("not Parquet: made up for the test")
    (tmp_path / "header.csv").write_text(HEADER)
    (tmp_path / "nulls.txt").write_text(HEADER + ",,,\n")
    samples.write_monthly_file(tmp_path / "rowless.parquet")
    samples.write_monthly_file(tmp_path / JANUARY, make_trip())
    expected = {
        "gone.parquet": ("parquet", "missing"),
        "header.csv": ("csv", "no_rows"),
        "nulls.txt": ("csv", "ok"),
        "rowless.parquet": ("parquet", "no_rows"),
        JANUARY: ("parquet", "ok"),
        FEBRUARY: ("parquet", "zero_bytes"),
        MARCH: ("parquet", "unreadable"),
    }
    names = ("gone.parquet", "header.csv", "nulls.txt", "*.parquet")
    paths = [str(tmp_path / name) for name in names]
    assert {
        Path(row[0]).name: row[1:] for row in rows(validate_paths(spark, paths))
    } == expected
    with pytest.raises(
        SourceError, match=r"gone.parquet \(missing\).*header.csv \(no_rows\)"
    ):
        validate_paths(spark, paths, strict=True)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_shared_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(TripmartError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=cluster_context), "test"
        )


def test_staged_rows_are_invisible_until_published(spark, store):
    first_version = store.latest().publish(
        {"numbers": store.stage("numbers", spark.range(2))}
    )
    staged_table = store.stage("numbers", spark.range(5))
    assert store.latest().read("numbers").count() == 2

    first_version.publish({"numbers": staged_table}, {"why": "more"})
    reopened_version = Store(spark, store.root).latest()
    assert (reopened_version.number, reopened_version.notes) == (2, {"why": "more"})
    assert reopened_version.read("numbers").count() == 5
    assert first_version.read("numbers").count() == 2


def test_latest_handles_versions_above_1000_and_ignores_aborted_publish(store):
    Version(store, 998).publish({}).publish({}).publish({})
    (Path(store.root) / "_versions" / "0000002").mkdir()
    (Path(store.root) / "_versions" / "aborted.draft").touch()
    assert store.latest().number == 1_001


def test_publish_from_stale_version_raises_conflict(spark, store):
    base_version = store.latest()
    base_version.publish({}, {"writer": "first"})
    with pytest.raises(PublishConflictError):
        base_version.publish({}, {"writer": "second"})
    assert store.latest().notes == {"writer": "first"}


def test_stage_supports_arbitrary_partition_values(spark, store):
    values = [("",), ("../up",), ("A",), ("a",), ("x" * 400,), ("é=%41*",), (None,)]
    table = store.stage("names", create_local_df(spark, values, "name string"), "name")
    assert len(table.parts) == len(values)
    assert rows(table.read()) == values


def test_replaced_partitions_and_failed_writes_are_listed_as_unused(spark, store):
    old_table = store.stage("numbers", spark.range(2), "id")
    unpublished_table = store.stage("numbers", spark.range(1))
    store.latest().publish(
        {"numbers": old_table.updated(store.stage("numbers", spark.range(1, 3), "id"))}
    )
    expected = sorted(
        f"{store.root}/{folder}"
        for folder in (old_table.parts["1"], unpublished_table.parts["all"])
    )
    assert store.unused_folders() == expected
    assert rows(store.latest().read("numbers")) == [(0,), (1,), (2,)]
