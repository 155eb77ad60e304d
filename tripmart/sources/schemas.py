"""Raw input schemas and their mappings to canonical column names and types."""

# Trip columns required by the warehouse: raw name -> (canonical name, type).
CORE_COLUMNS = {
    "tpep_pickup_datetime": ("pickup_ts", "timestamp_ntz"),
    "tpep_dropoff_datetime": ("dropoff_ts", "timestamp_ntz"),
    "pulocationid": ("pickup_location_id", "bigint"),
    "dolocationid": ("dropoff_location_id", "bigint"),
    "passenger_count": ("passenger_count", "bigint"),
    "trip_distance": ("trip_distance", "double"),
    "fare_amount": ("fare_amount", "double"),
    "total_amount": ("total_amount", "double"),
}

# Zone lookup columns, in file order: raw name -> (canonical name, type).
ZONE_COLUMNS = {
    "locationid": ("zone_key", "bigint"),
    "borough": ("borough", "string"),
    "zone": ("zone", "string"),
    "service_zone": ("service_zone", "string"),
}

# Deduplication key: rows that match on these columns (null-safe) are the same trip.
TRIP_IDENTITY_COLUMNS = tuple(name for name, _ in CORE_COLUMNS.values())
# Raw trips have no ID, so the source file and row number identify each row.
POSITION_COLUMNS = ("source_file", "source_row")
ROUTE_COLUMNS = ("pickup_location_id", "dropoff_location_id")
MEASURES = ("passenger_count", "trip_distance", "fare_amount", "total_amount")
ZONE_LABELS = ("borough", "zone", "service_zone")

_CORE_FIELDS = ", ".join(f"{raw} {dtype}" for raw, (_, dtype) in CORE_COLUMNS.items())
TRIP_FILE_SCHEMA = f"source_file string, source_row bigint, {_CORE_FIELDS}"
EVENT_SCHEMA = f"event_id bigint, sent_at timestamp_ntz, {_CORE_FIELDS}"
MESSAGE_SCHEMA = "log_offset bigint, received_at timestamp_ntz, payload string"
LISTED_FILE_SCHEMA = (
    "file_name string, folder string, "
    "file_schema array<struct<column_name: string, data_type: string>>"
)
