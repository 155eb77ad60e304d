"""Builders for small test inputs. All rows, including the malformed ones, are synthetic."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tripmart.sources.raw import conform_trips, conform_zones

TEXT = pa.string()
WHOLE = pa.int64()
CODE = pa.int32()
AMOUNT = pa.float64()
TIMESTAMP = pa.timestamp("us")
TRIP_SCHEMA = {
    "source_file": TEXT,
    "source_row": WHOLE,
    "vendor_code": CODE,
    "tpep_pickup_datetime": TIMESTAMP,
    "tpep_dropoff_datetime": TIMESTAMP,
    "passenger_count": WHOLE,
    "trip_distance": AMOUNT,
    "rate_code": CODE,
    "stored_flag": TEXT,
    "pulocationid": WHOLE,
    "dolocationid": WHOLE,
    "payment_type": CODE,
    "fare_amount": AMOUNT,
    "extra": AMOUNT,
    "tip_amount": AMOUNT,
    "tolls_amount": AMOUNT,
    "total_amount": AMOUNT,
}
CORE_TYPES = {
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "fare_amount": "double",
    "total_amount": "double",
}
ZONE_SCHEMA = {"locationid": WHOLE, "borough": TEXT, "zone": TEXT, "service_zone": TEXT}
SCHEMAS = {
    "trips": TRIP_SCHEMA,
    "incoming_trips": TRIP_SCHEMA,
    "source_files": {
        "file_name": TEXT,
        "folder": TEXT,
        "fetched_at": TIMESTAMP,
        "size_bytes": WHOLE,
        "file_schema": pa.list_(pa.struct({"column_name": TEXT, "data_type": TEXT})),
    },
    "zones": ZONE_SCHEMA,
    "zone_downloads": {"downloaded_at": TIMESTAMP, "line_no": WHOLE, **ZONE_SCHEMA},
    "zone_csv_lines": {"line_no": WHOLE, "line_text": TEXT},
    "trip_events": {"event_id": WHOLE, "sent_at": TIMESTAMP}
    | {name: TRIP_SCHEMA[name] for name in CORE_TYPES},
    "trip_messages": {"log_offset": WHOLE, "received_at": TIMESTAMP, "payload": TEXT},
}

JANUARY, FEBRUARY, MARCH = (f"trips_2024-0{month}.parquet" for month in (1, 2, 3))


def parse_timestamp(value: str | datetime | None) -> datetime | None:
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def make_trip(
    pickup="2024-01-10 08:00",
    *,
    seconds=600,
    route=(1, 2),
    miles=2.0,
    file=JANUARY,
    **overrides,
):
    """Build a raw trip row, using typical values as defaults."""
    start = parse_timestamp(pickup)
    end = start + timedelta(seconds=seconds) if start and seconds is not None else None
    return {
        "source_file": file,
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": end,
        "pulocationid": route[0],
        "dolocationid": route[1],
        "passenger_count": 1,
        "trip_distance": miles,
        "rate_code": 1,
        "fare_amount": 10.0,
        "extra": 0.0,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "total_amount": 12.0,
        **overrides,
    }


def make_zone(location_id, borough="North", name="Harbor", service="Core", **overrides):
    return {
        "locationid": location_id,
        "borough": borough,
        "zone": name,
        "service_zone": service,
        **overrides,
    }


def make_zone_download(downloaded_at, *zones):
    """Build the rows for one download of the zone lookup."""
    return [
        {**row, "downloaded_at": parse_timestamp(downloaded_at), "line_no": n}
        for n, row in enumerate(zones, 1)
    ]


def make_event(
    event_id, pickup="2024-01-10 08:00", *, sent="2024-01-10 09:00", **overrides
):
    return {
        **make_trip(pickup, **overrides),
        "event_id": event_id,
        "sent_at": parse_timestamp(sent),
    }


def make_payload(event_id="a", pickup="2024-04-01T08:00:00", **overrides) -> str:
    return json.dumps(
        {"event_id": event_id, "tpep_pickup_datetime": pickup, **overrides}
    )


def make_message(offset, payload):
    return {
        "log_offset": offset,
        "received_at": parse_timestamp("2024-04-02"),
        "payload": payload,
    }


def table(name: str, records) -> pa.Table:
    """Convert records to an Arrow table, numbering trips that have no ``source_row``."""
    numbered = [{"source_row": n, **record} for n, record in enumerate(records, 1)]
    return pa.Table.from_pylist(numbered, pa.schema(SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, records) -> DataFrame:
    arrow_table = table(name, records)
    return spark.createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def make_trips_df(spark: SparkSession, *records) -> DataFrame:
    return conform_trips(make_df(spark, "trips", records))


def make_zones_df(spark: SparkSession, *records) -> DataFrame:
    return conform_zones(make_df(spark, "zones", records))


def make_downloads_df(spark: SparkSession, *downloads) -> DataFrame:
    return conform_zones(
        make_df(spark, "zone_downloads", [row for rows in downloads for row in rows])
    )


def write_file(path: Path, name: str, records) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(name, records), path)
    return str(path)


def write_monthly_file(path: Path, *records) -> str:
    """Write a trip file in its source format, without the lineage columns."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table("trips", records).drop_columns(["source_file", "source_row"]), path
    )
    return str(path)


def cast_file_columns(path: str, **types: pa.DataType) -> None:
    """Rewrite a Parquet file in place, casting the given columns to new types."""
    arrow_table = pq.read_table(path)
    schema = pa.schema(
        {field.name: types.get(field.name, field.type) for field in arrow_table.schema}
    )
    pq.write_table(arrow_table.cast(schema), path)


def write_data_dir(folder: Path, **tables) -> str:
    """Write every table to a data directory, leaving unspecified tables empty."""
    for name in SCHEMAS:
        write_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all tables from a small pool of edge-case values so ties and duplicates are common."""
    rng = random.Random(seed)
    loaded = _generate_edge_case_trips(
        rng, 400, [JANUARY, MARCH, "", "Ü b=c/%41:*.parquet", "007", "x" * 300]
    )
    incoming = _generate_edge_case_trips(
        rng, 120, [MARCH, "007", "TRIPS_2024-13_2023-11.parquet", "7"]
    )
    for row in incoming[:60]:
        row |= {
            name: value
            for name, value in rng.choice(loaded).items()
            if name in CORE_TYPES
        }
    delays = (-1, 0, 3_600, 3_600.000001, 86_400, 86_401, 604_800, 3_000_000)
    events = [
        row
        | {
            "event_id": index * 97 - 5_000,
            "sent_at": (
                row["tpep_pickup_datetime"] or parse_timestamp("2024-03-10 02:30")
            )
            + timedelta(seconds=rng.choice(delays)),
        }
        for index, row in enumerate(loaded[:100] + incoming[50:])
    ]
    return {
        "trips": loaded,
        "incoming_trips": incoming,
        "source_files": _generate_edge_case_source_files(),
        "zones": EDGE_CASE_ZONES,
        "zone_downloads": [
            *make_zone_download(
                "2023-11-05 01:30", make_zone(None), make_zone(1), make_zone(1, "South")
            ),
            *make_zone_download(
                "2024-01-31 23:59",
                make_zone(1),
                make_zone(2, None),
                make_zone(3, "Unknown"),
            ),
            *make_zone_download("2024-03-10 02:00", make_zone(None)),
            *make_zone_download(
                "2024-03-10 02:30:00.5",
                make_zone(2, "north"),
                make_zone(3),
                make_zone(99),
            ),
            *make_zone_download("2024-03-11", *EDGE_CASE_ZONES, make_zone(3, "East")),
        ],
        "zone_csv_lines": [
            {"line_no": index * 3 - 7, "line_text": text}
            for index, text in enumerate(EDGE_CASE_CSV_LINES)
        ],
        "trip_events": events + rng.choices(events, k=60) + [events[0]] * 50,
        "trip_messages": [
            make_message(n * 5 - 9, _generate_edge_case_payload(rng))
            for n in range(200)
        ],
    }


EDGE_CASE_ZONES = [
    make_zone(1),
    make_zone(1),
    make_zone(2, "north", "Harbor ", None),
    make_zone(2, "Ukendt", "Café", "Outer"),
    make_zone(3, None, None, "Unknown"),
    make_zone(4, "Unknown", "Café", ""),
    make_zone(5, "", "Unknown"),
    make_zone(2**40, "\U0001f695", "Ukendt"),
    make_zone(None, "Nowhere"),
]
EDGE_CASE_CSV_LINES = [
    "1,the,header,line",
    '2,"North","Pier 4, ""East""",Core',
    '"003", North ,N/A,"a\\"',
    '4,"",,""""',
    "4,,,",
    "4,,,",
    "",
    None,
    '5,North,Ha"rbor,Core',
    '6,North,"Harbor"x,Core',
    '7,North,"Cut',
    "8,North,Harbor",
    "9,North,Harbor,Core,",
    " 10,North,Harbor,Core",
    "-11,North,Harbor,Core",
    "١,North,Harbor,Core",
    f"{'9' * 18},North,Harbor,Core",
    f"{'1' * 19},North,Harbor,Core",
    '12,North,"' + 'long "" ' * 5_000 + '",Core',
]


def _generate_edge_case_trips(
    rng: random.Random, count: int, files: list[str]
) -> list[dict]:
    pickup_times = [
        None,
        "1969-12-31 23:59:30",
        "2023-11-05 01:29:30",
        "2023-12-31 23:50",
        "2024-01-31 23:59",
        "2024-02-25 08:00",
        "2024-02-29 00:00",
        "2024-03-03 08:00",
        "2024-03-10 01:59:30",
        "2024-03-10 02:30",
    ]
    location_ids = [None, -1, 1, 1, 1, 1, 2, 2, 3, 4, 5, 99, 2**40]
    amounts = [None, -0.0, 0.0, -12.35, 10.0, 10.01, 1000.0, 1000.01]
    records = []
    while len(records) < count:
        pickup = parse_timestamp(rng.choice(pickup_times))
        values = {
            "seconds": rng.choice(
                [None, -5, 0, 59.5, 60, 600, 600.25, 3_600, 86_400, 86_401]
            ),
            "route": (rng.choice(location_ids), rng.choice(location_ids)),
            "miles": rng.choice(
                [None, -1.5, -0.0, 0.0, 1.0, 1.01, 2.5, 100.0, 100.01, 9e9]
            ),
            "passenger_count": rng.choice([None, 0, 1, 6]),
            "payment_type": rng.choice([None, 1, 2]),
        } | {
            name: rng.choice(amounts)
            for name in ("fare_amount", "tip_amount", "total_amount")
        }
        for _ in range(rng.choice([1, 1, 1, 2, 6])):
            records.append(make_trip(pickup, file=rng.choice(files), **values))
            pickup = pickup and pickup + timedelta(
                seconds=rng.choice([0, 0, 0.5, 60, 60.000001])
            )
    records += [{"source_file": files[0], **dict.fromkeys(CORE_TYPES)}] * 2
    return [record | {"source_row": n * n - 50} for n, record in enumerate(records)]


def _generate_edge_case_source_files() -> list[dict]:
    def make_file_entry(name, folder, size_bytes, columns):
        file_schema = columns and [
            column and {"column_name": column[0], "data_type": column[1]}
            for column in columns
        ]
        return {
            "file_name": name,
            "folder": folder,
            "size_bytes": size_bytes,
            "file_schema": file_schema,
        }

    core_columns = list(CORE_TYPES.items())
    uppercase_columns = [
        (name.upper(), data_type) for name, data_type in reversed(core_columns)
    ]
    malformed_columns = [
        None,
        (None, "int"),
        ("É ", "int"),
        ("fare_amount", None),
        ("pulocationid", "int"),
    ]
    return [
        make_file_entry("lookup.csv", "loaded", 10, [("locationid", "bigint")]),
        make_file_entry(JANUARY, "loaded", 10, core_columns[1:]),
        make_file_entry(
            MARCH, "loaded", 10, [*core_columns, ("É ", "int"), ("é ", "int")]
        ),
        make_file_entry("z.parquet", "loaded", 10, None),
        make_file_entry(MARCH, "incoming", 10, uppercase_columns),
        make_file_entry(JANUARY, "incoming", 10, []),
        make_file_entry("007", "incoming", 0, malformed_columns + core_columns[1:]),
        make_file_entry("late.parquet", "incoming", None, None),
        make_file_entry("A.PARQUET", "elsewhere", 10, core_columns),
    ]


def _generate_edge_case_payload(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(
            [None, "", "null", "[]", "PING", make_payload()[:-4], make_payload() + " x"]
        )
    valid_timestamps = ["2024-03-10T02:30:00", "2024-04-30T23:59:59"] * 5
    return make_payload(
        rng.choice([None, "", 5, *"abcdefghijklmnopqrstuvwxyzAB"]),
        rng.choice(
            [None, 17, "2023-02-29T00:00:00", "2024-04-01 08:00:00", *valid_timestamps]
        ),
        pulocationid=rng.choice([None, 1, 1, 1, 2, -3, 2**63 - 1, 2**63, 1.0, "1"]),
        trip_distance=rng.choice([None, 0, 1.25, 2.5, -7, "1.5", [1]]),
    )
