"""Build, audit and replace individual warehouse tables, leaving the others unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import model
from tripmart.model import AGGREGATE, DIM_DATE, DIM_ZONE, FACT
from tripmart.sources.zone_csv import parse_zone_lines
from tripmart.storage.scratch import materialize
from tripmart.storage.store import Store, Version
from tripmart.warehouse import audit
from tripmart.warehouse.facts import stage_full_fact

REJECTED_ZONE_LINES = "rejected_zone_lines"


def replace_dim_zone(store: Store, csv_lines: DataFrame) -> Version:
    """Parse CSV lines and publish the zone dimension along with a table of rejected lines."""
    previous = store.latest()
    accepted, rejected = parse_zone_lines(csv_lines)
    staged_zones = store.stage(DIM_ZONE, accepted)
    staged_rejects = store.stage(REJECTED_ZONE_LINES, rejected)
    checks = audit.audit_zones(staged_zones.read()) + audit.Audit(
        [staged_rejects.read().agg(F.count("*").alias("rejected_lines"))],
        [
            audit.AuditRule(
                f"lines set aside in {REJECTED_ZONE_LINES}",
                "rejected_lines",
                blocking=False,
            )
        ],
    )
    return previous.publish(
        {DIM_ZONE: staged_zones, REJECTED_ZONE_LINES: staged_rejects}, checks.enforce()
    )


def replace_dim_date(store: Store, trips: DataFrame) -> Version:
    """Publish a date dimension covering every pickup and dropoff date in ``trips``."""
    previous = store.latest()
    calendar = store.stage(DIM_DATE, model.dim_date(trips))
    return previous.publish(
        {DIM_DATE: calendar}, audit.audit_calendar(calendar.read()).enforce()
    )


def replace_fact(store: Store, trips: DataFrame, zones: DataFrame) -> Version:
    """Publish the fact table for ``trips``, using ``zones`` only to check referential integrity."""
    previous = store.latest()
    staged = stage_full_fact(store, trips)
    fact = staged.table.read()
    calendar = materialize(
        model.dim_date(fact.agg(*model.date_key_range_aggs()), model.DATE_RANGE_COLUMNS)
    )
    checks = audit.audit_fact(
        fact, staged.raw_rows
    ) + audit.audit_referential_integrity(fact, zones, calendar)
    return previous.publish({FACT: staged.table}, checks.enforce() | staged.notes)


def replace_aggregate(store: Store, fact: DataFrame) -> Version:
    """Publish the day-by-zone aggregate of ``fact``."""
    previous = store.latest()
    staged = store.stage(AGGREGATE, model.day_zone_aggregate(fact))
    checks = audit.audit_aggregate(fact, staged.read())
    return previous.publish({AGGREGATE: staged}, checks.enforce())
