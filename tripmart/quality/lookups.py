"""Compare downloads of the zone lookup with each other and with the trips that reference them.

Each download is a snapshot: it has the lookup's columns and is identified by ``downloaded_at``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.model import ROLES
from tripmart.operators.frames import prefix_columns, union_all
from tripmart.operators.joins import join_null_safe
from tripmart.session import create_local_df
from tripmart.sources.schemas import ROUTE_COLUMNS, ZONE_LABELS


def latest_download(downloads: DataFrame) -> DataFrame:
    """Return the rows of the latest download."""
    latest_ts = downloads.agg(F.max("downloaded_at")).scalar()
    return downloads.filter(F.col("downloaded_at") == latest_ts)


def download_sequence(downloads: DataFrame) -> DataFrame:
    """Return one row per download with ``previous_at`` and ``next_at`` (null if there is none)."""
    timestamps = sorted(
        ts for (ts,) in downloads.select("downloaded_at").distinct().collect()
    )
    rows = zip(timestamps, [None, *timestamps], [*timestamps[1:], None], strict=False)
    schema = (
        "downloaded_at timestamp_ntz, previous_at timestamp_ntz, next_at timestamp_ntz"
    )
    return create_local_df(downloads.sparkSession, rows, schema)


def deduplicate_downloads(downloads: DataFrame) -> DataFrame:
    """Deduplicate each download by zone key, keeping the last line and dropping null keys."""
    return (
        downloads.dropna(subset="zone_key")
        .groupBy("downloaded_at", "zone_key")
        .agg(F.max_by(F.struct(*ZONE_LABELS), "line_no").alias("labels"))
        .select("downloaded_at", "zone_key", "labels.*")
    )


def count_key_violations(downloads: DataFrame) -> DataFrame:
    """Count rows, null keys and duplicate keys per download."""
    return downloads.groupBy("downloaded_at").agg(
        F.count("*").alias("zone_rows"),
        F.count_if(F.isnull("zone_key")).alias("null_keys"),
        (F.count("zone_key") - F.count_distinct("zone_key")).alias("repeated_keys"),
    )


def lookup_join_stats(fact: DataFrame, downloads: DataFrame) -> DataFrame:
    """Return ``count_key_violations`` per download, plus statistics for a join to the fact table.

    ``unmatched_trips`` counts trips with no matching pickup or dropoff zone. ``rows_after_pickup``
    and ``rows_after_all`` are the row counts after a left join on the pickup key and on both keys.
    The fact table is pre-aggregated by route, so the cost per download does not grow with its size.
    """
    join_keys = [f"{role}_zone_key" for role in ROLES]
    key_counts = downloads.groupBy("downloaded_at", "zone_key").agg(
        F.count("*").alias("copies")
    )
    route_matches = (
        fact.groupBy(*join_keys)
        .agg(F.count("*").alias("trips"))
        .select("*", F.posexplode(F.array(*join_keys)).alias("end", "zone_key"))
        .join(key_counts, "zone_key")
        .groupBy("downloaded_at", *join_keys, "trips")
        .agg(
            *(
                F.max(F.when(F.col("end") == index, F.col("copies"))).alias(role)
                for index, role in enumerate(ROLES)
            )
        )
    )
    trip_count = F.col("trips")
    pickup_fanout, dropoff_fanout = (F.coalesce(role, F.lit(1)) for role in ROLES)
    join_stats = route_matches.groupBy("downloaded_at").agg(
        F.sum(F.when(F.isnotnull("pickup") & F.isnotnull("dropoff"), trip_count)).alias(
            "matched"
        ),
        F.sum(trip_count * (pickup_fanout - 1)).alias("added_by_pickup"),
        F.sum(trip_count * (pickup_fanout * dropoff_fanout - 1)).alias("added_by_both"),
    )
    violations = count_key_violations(downloads)
    rows_before = F.col("rows_before")
    return (
        join_null_safe(violations, join_stats, ["downloaded_at"], "left")
        .fillna(0)
        .withColumn("rows_before", fact.agg(F.count("*")).scalar())
        .select(
            *violations.columns,
            (rows_before - F.col("matched")).alias("unmatched_trips"),
            rows_before,
            (rows_before + F.col("added_by_pickup")).alias("rows_after_pickup"),
            (rows_before + F.col("added_by_both")).alias("rows_after_all"),
        )
    )


def join_fanout(fact: DataFrame, zones: DataFrame, downloads: DataFrame) -> DataFrame:
    """Check for join fan-out against each download and ``zones`` (null ``downloaded_at``).

    The date dimension has one row per day, so the two date joins cannot fan out.
    """
    # A null-key placeholder row matches nothing, but keeps an empty lookup in the result.
    placeholder = create_local_df(zones.sparkSession, [(None,)], "zone_key bigint")
    count_columns = ("rows_before", "rows_after_pickup", "rows_after_all")
    return lookup_join_stats(fact, union_all([zones, placeholder, downloads])).select(
        "downloaded_at",
        *count_columns,
        (F.least(*count_columns) == F.greatest(*count_columns)).alias("passed"),
    )


def lookup_changes(downloads: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the zones added, removed or relabelled by each download, with affected trip counts."""
    keys = ["downloaded_at", "zone_key"]
    zones = deduplicate_downloads(downloads).join(
        download_sequence(downloads), "downloaded_at"
    )
    value_columns = [*ZONE_LABELS, F.lit(True).alias("listed")]
    new_zones = zones.dropna(subset="previous_at").select(*keys, *value_columns)
    old_zones = zones.dropna(subset="next_at").select(
        F.col("next_at").alias("downloaded_at"), "zone_key", *value_columns
    )
    old_labels, new_labels = (
        [f"{side}_{name}" for name in ZONE_LABELS] for side in ("old", "new")
    )
    change_kind = (
        F.when(F.isnull("old_listed"), "added")
        .when(F.isnull("new_listed"), "removed")
        .when(F.array(*old_labels) != F.array(*new_labels), "relabelled")
    )
    trips_per_zone = (
        trips.groupBy(*ROUTE_COLUMNS)
        .count()
        .select(
            F.explode(F.array_distinct(F.array(*ROUTE_COLUMNS))).alias("zone_key"),
            "count",
        )
        .groupBy("zone_key")
        .agg(F.sum("count").alias("trips_affected"))
    )
    return (
        prefix_columns(old_zones, "old", keys)
        .join(prefix_columns(new_zones, "new", keys), keys, "full")
        .join(trips_per_zone, "zone_key", "left")
        .select(
            *keys,
            change_kind.alias("change_kind"),
            *old_labels,
            *new_labels,
            "trips_affected",
        )
        .dropna(subset="change_kind")
        .fillna(0, "trips_affected")
    )


def unmatched_zone_ids(
    trips: DataFrame, zones: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Return trip location IDs missing from ``zones``, by role, flagging those in any download."""
    endpoints = (
        F.struct(
            F.lit(role).alias("zone_role"),
            F.col(f"{role}_location_id").alias("location_id"),
            F.col(f"{role}_ts").alias("time"),
        )
        for role in ROLES
    )
    location_stats = (
        trips.select(F.inline(F.array(*endpoints)))
        .groupBy("zone_role", "location_id")
        .agg(
            F.count("*").alias("trip_count"),
            F.min("time").alias("first_seen"),
            F.max("time").alias("last_seen"),
        )
    )
    location_id = F.col("zone_key").alias("location_id")
    downloaded_ids = downloads.select(
        location_id, F.lit(True).alias("in_later_download")
    ).distinct()
    return (
        location_stats.join(zones.select(location_id), "location_id", "left_anti")
        .join(downloaded_ids, "location_id", "left")
        .select(*location_stats.columns, "in_later_download")
        .fillna(False, "in_later_download")
    )
