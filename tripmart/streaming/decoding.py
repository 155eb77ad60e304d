"""Decode and validate raw JSON trip messages, entirely in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.sources.schemas import CORE_COLUMNS

# Fields validated in addition to the event ID.
VALIDATED_FIELDS = ("tpep_pickup_datetime", "pulocationid", "trip_distance")
CORRUPT_RECORD_COLUMN = "corrupt_text"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}
# Without this session setting, a message would be treated as malformed if a core field held an
# object with duplicate keys, even though that is valid JSON.
DECODING_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def decode_messages(
    messages: DataFrame, wanted: Sequence[str] = tuple(CORE_COLUMNS)
) -> DataFrame:
    """Add ``event_id``, the ``wanted`` core columns and a rejection ``reason`` (null if valid).

    A valid message is a single JSON object with an ID and a valid pickup time. Its pickup zone and
    distance must be correctly typed or absent. Other fields are null if they cannot be parsed.
    """
    raw_names = dict.fromkeys([*wanted, *VALIDATED_FIELDS])
    fields = F.col("fields")
    typed_cols = {"event_id": _cast_variant(fields["event_id"], "string")}
    typed_cols |= {
        CORE_COLUMNS[name][0]: _cast_variant(fields[name], CORE_COLUMNS[name][1])
        for name in raw_names
    }

    def has_invalid_type(name: str) -> Column:
        return F.isnull(CORE_COLUMNS[name][0]) & (
            F.schema_of_variant(fields[name]) != "VOID"
        )

    reason = (
        F.when(fields.isNull(), "malformed")
        .when(F.isnull("event_id") | (F.col("event_id") == ""), "bad_id")
        .when(F.isnull("pickup_ts"), "bad_pickup_time")
        .when(has_invalid_type("pulocationid"), "bad_zone")
        .when(has_invalid_type("trip_distance"), "bad_distance")
    )
    decoded_df = _with_columns_evaluated_once(
        _with_payload_fields(messages, ["event_id", *raw_names]), **typed_cols
    )
    return decoded_df.withColumn("reason", reason).drop("fields")


def _with_payload_fields(messages: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Parse the payload into ``fields``, or null unless it is exactly one well-formed JSON object.

    Fields are parsed as variants to preserve their JSON type: "12" and 12.0 are not the integer 12.
    ``from_json`` tolerates some errors, which are detected through the corrupt-record field. It
    also ignores content after the first value. To catch that, the payload is wrapped in an array
    ending with a sentinel, the payload's hash. The sentinel is the second element only if there is
    no trailing content.
    """
    fields_ddl = ", ".join(f"{name} variant" for name in [*field_names, "seal"])
    schema = f"items array<struct<{fields_ddl}>>, {CORRUPT_RECORD_COLUMN} string"
    sentinel = F.xxhash64("payload")
    wrapped_json = F.concat(
        F.lit('{"items":['), "payload", F.lit(',{"seal":'), sentinel, F.lit("}]}")
    )
    parsed_df = _with_columns_evaluated_once(
        messages, parsed=F.from_json(wrapped_json, schema, STRICT_JSON_OPTIONS)
    )
    first = F.get("parsed.items", 0)
    second = F.get("parsed.items", 1)
    is_well_formed = F.isnull(f"parsed.{CORRUPT_RECORD_COLUMN}") & (
        second["seal"].try_cast("bigint") == sentinel
    )
    return _with_columns_evaluated_once(
        parsed_df, fields=F.when(is_well_formed, first)
    ).drop("parsed")


def _with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so that downstream filters do not re-evaluate them."""
    record = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(record)))


def _cast_variant(value: Column, dtype: str) -> Column:
    """Cast a variant to ``dtype``, returning null if its JSON type or format does not match."""
    if dtype == "timestamp_ntz":
        text = value.try_cast("string")
        return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast(dtype))
    json_types = {
        "string": "STRING",
        "bigint": "BIGINT",
        "double": "BIGINT|DECIMAL|DOUBLE",
    }[dtype]
    return F.when(
        F.schema_of_variant(value).rlike(f"^(?:{json_types})"), value.try_cast(dtype)
    )
