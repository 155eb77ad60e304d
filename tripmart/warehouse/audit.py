"""Compute data quality metrics on written tables and decide whether they can be published.

Source data issues, such as a duplicate or missing zone ID in the lookup, are reported without
failing the build. Pipeline errors, such as dropped rows or mismatched totals, block publishing.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.errors import DataQualityError
from tripmart.functions.measures import total
from tripmart.model import (
    AGGREGATE,
    DIM_DATE,
    DIM_ZONE,
    FACT,
    GRAIN,
    TOTAL_COLUMNS,
    Star,
    trip_totals,
)
from tripmart.operators.frames import prefix_columns, cross_join_all
from tripmart.quality import checks
from tripmart.quality.reconcile import (
    month_zone_totals,
    reconcile_month_zones,
    totals_with_tolerance,
)
from tripmart.session import create_local_df
from tripmart.sources.schemas import MEASURES, POSITION_COLUMNS
from tripmart.storage.scratch import materialize

log = logging.getLogger(__name__)

REPORT_SCHEMA = (
    "rule string, actual double, expected double, blocking boolean, passed boolean"
)


@dataclass(frozen=True)
class AuditRule:
    """A rule requiring a metric to equal another metric, or 0 if ``equals`` is not set.

    The tolerance is the sum of their ``<figure>_allowance`` metrics, where present.
    """

    description: str
    figure: str
    equals: str | None = None
    blocking: bool = True


class RuleResult(NamedTuple):
    """The result of evaluating an audit rule."""

    description: str
    actual: float | None
    expected: float | None
    blocking: bool
    passed: bool

    def __str__(self) -> str:
        return f"{self.description}: {self.actual}, expected {self.expected}"


@dataclass(frozen=True)
class Audit:
    """Single-row metric DataFrames and the rules those metrics must satisfy."""

    measurements: Sequence[DataFrame]
    rules: Sequence[AuditRule]

    def __add__(self, other: "Audit") -> "Audit":
        return Audit(
            [*self.measurements, *other.measurements], [*self.rules, *other.rules]
        )

    @cached_property
    def figures(self) -> dict[str, Any]:
        """All metric values keyed by name, collected in a single query."""
        metrics = cross_join_all(*self.measurements)
        date_casts = {
            name: F.col(name).cast("string")
            for name, dtype in metrics.dtypes
            if dtype == "date"
        }
        return metrics.withColumns(date_casts).collect()[0].asDict()

    def results(self) -> list[RuleResult]:
        """Evaluate every rule and return the results."""
        results = []
        for rule in self.rules:
            actual = self.figures[rule.figure]
            expected = self.figures[rule.equals] if rule.equals else 0
            tolerances = (
                self.figures.get(f"{metric}_allowance")
                for metric in (rule.figure, rule.equals)
            )
            passed = actual == expected or (
                None not in (actual, expected)
                and abs(actual - expected) <= sum(filter(None, tolerances))
            )
            results.append(
                RuleResult(rule.description, actual, expected, rule.blocking, passed)
            )
        return results

    def report(self) -> DataFrame:
        """Return the rule results as a DataFrame."""
        return create_local_df(
            self.measurements[0].sparkSession, self.results(), REPORT_SCHEMA
        )

    def figure_table(self) -> DataFrame:
        """Return the metrics as a DataFrame of name-value pairs."""
        rows = [
            (name, None if value is None else str(value))
            for name, value in self.figures.items()
        ]
        return create_local_df(
            self.measurements[0].sparkSession, rows, "figure string, value string"
        )

    def findings(self) -> list[RuleResult]:
        """Log the metrics, log a warning for each failed rule and return the failures."""
        log.info("control figures: %s", self.figures)
        failures = [result for result in self.results() if not result.passed]
        for failure in failures:
            log.warning("%s", str(failure))
        return failures

    def enforce(self) -> dict[str, Any]:
        """Log the metrics and failures, and return them as metadata to publish with the tables.

        Raises ``DataQualityError`` if a blocking rule fails.
        """
        failures = self.findings()
        if blocking := [str(failure) for failure in failures if failure.blocking]:
            raise DataQualityError("; ".join(blocking))
        return {
            "figures": self.figures,
            "findings": [str(failure) for failure in failures],
        }


def audit_zones(zones: DataFrame) -> Audit:
    """Audit the zone dimension for duplicate keys."""
    return _audit_key_uniqueness(DIM_ZONE, zones, "zone_key", blocking=False)


def audit_calendar(calendar: DataFrame) -> Audit:
    """Audit the date dimension for duplicate keys and gaps."""
    row_count_metric = f"{DIM_DATE}_row_count"
    return Audit(
        [prefix_columns(checks.calendar_summary(calendar), DIM_DATE)],
        [
            AuditRule(
                f"distinct keys of {DIM_DATE}",
                f"{DIM_DATE}_distinct_keys",
                row_count_metric,
            ),
            AuditRule(
                f"days spanned by {DIM_DATE}", f"{DIM_DATE}_span_days", row_count_metric
            ),
        ],
    )


def audit_fact(fact: DataFrame, raw: DataFrame | int | None = None) -> Audit:
    """Audit the fact table for duplicate keys and, if ``raw`` is given, reconcile its row count.

    ``raw`` is the raw trips or their row count. A rebuilt fact table is keyed by ``trip_key``; an
    incrementally loaded one is keyed by source file and row position.
    """
    key_columns = ["trip_key"] if "trip_key" in fact.columns else POSITION_COLUMNS
    key_audit = _audit_key_uniqueness(FACT, fact, *key_columns, blocking=True)
    if raw is None:
        return key_audit
    raw_row_count = (
        F.lit(raw) if isinstance(raw, int) else raw.agg(F.count("*")).scalar()
    )
    return Audit(
        [key_audit.measurements[0].withColumn("raw_rows", raw_row_count)],
        [
            *key_audit.rules,
            AuditRule("fact rows against raw rows", f"{FACT}_row_count", "raw_rows"),
        ],
    )


def audit_referential_integrity(
    fact: DataFrame, zones: DataFrame, calendar: DataFrame
) -> Audit:
    """Audit the pickup and dropoff dimension joins for orphaned foreign keys and fan-out."""
    foreign_keys = checks.star_foreign_keys(zones, calendar)
    joined, count_aggs = checks.join_foreign_keys(fact, foreign_keys)
    return Audit(
        [joined.agg(*_alias_aggregates(count_aggs))],
        _build_referential_integrity_rules(foreign_keys),
    )


def audit_aggregate(fact: DataFrame, aggregate: DataFrame) -> Audit:
    """Audit the aggregate's grain and reconcile its totals with the fact table."""
    fact_totals = fact.agg(
        *trip_totals(),
        *_alias_aggregates(_build_null_and_zero_counts(["trip_distance"])),
    )
    return _audit_totals(prefix_columns(fact_totals, FACT), aggregate)


def audit_grain(aggregate: DataFrame) -> Audit:
    """Audit the aggregate for duplicate rows per pickup date and zone."""
    return Audit(
        [prefix_columns(checks.grain_counts(aggregate, GRAIN), AGGREGATE)],
        [
            AuditRule(
                "repeated grains of the aggregate", f"{AGGREGATE}_duplicate_groups"
            )
        ],
    )


def audit_star_schema(star: Star, raw: DataFrame | int | None = None) -> Audit:
    """Audit the whole warehouse, reconciling it with the raw trips or their row count if given.

    The fact table is scanned twice: once to check its key, and once to aggregate by month and
    pickup zone. All its other metrics are derived from that aggregation.
    """
    dimension_audit = audit_zones(star.zones) + audit_calendar(star.calendar)
    if star.fact is None:
        return dimension_audit + audit_grain(star.aggregate)

    foreign_keys = checks.star_foreign_keys(star.zones, star.calendar)
    joined, count_aggs = checks.join_foreign_keys(star.fact, foreign_keys)
    count_aggs |= {
        f"{FACT}_{name}": count
        for name, count in _build_null_and_zero_counts(MEASURES).items()
    }
    month_zone_metrics = materialize(
        month_zone_totals(joined, *_alias_aggregates(count_aggs))
    )
    fact_metrics = month_zone_metrics.agg(
        *totals_with_tolerance(), *(total(name).alias(name) for name in count_aggs)
    )
    group_metrics = reconcile_month_zones(
        month_zone_metrics, star.aggregate, star.zones
    ).agg(
        F.count("*").alias("month_boroughs"),
        F.count_if(~F.col("passed")).alias("groups_off"),
    )
    rules = [
        *_build_referential_integrity_rules(foreign_keys),
        AuditRule("months and boroughs with other totals", "groups_off"),
    ]
    return (
        dimension_audit
        + audit_fact(star.fact, raw)
        + _audit_totals(
            prefix_columns(fact_metrics, FACT, keep=count_aggs), star.aggregate
        )
        + Audit([group_metrics], rules)
    )


def _alias_aggregates(aggregates: Mapping[str, Column]) -> list[Column]:
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def _build_null_and_zero_counts(measures: Sequence[str]) -> dict[str, Column]:
    return {
        f"{name}_{suffix}": F.count_if(condition)
        for name in measures
        for suffix, condition in {
            "nulls": F.isnull(name),
            "zeros": F.col(name) == 0,
        }.items()
    }


def _build_referential_integrity_rules(
    foreign_keys: Mapping[str, checks.ForeignKey],
) -> list[AuditRule]:
    return [
        AuditRule(
            "rows after all lookups",
            "rows_after_lookup",
            "checked_rows",
            blocking=False,
        ),
        *(
            AuditRule(f"trips without a {name}", f"{name}_orphans", blocking=False)
            for name in foreign_keys
        ),
    ]


def _audit_totals(fact_metrics: DataFrame, aggregate: DataFrame) -> Audit:
    return audit_grain(aggregate) + Audit(
        [
            fact_metrics,
            prefix_columns(aggregate.agg(*totals_with_tolerance()), AGGREGATE),
        ],
        [
            AuditRule(
                f"{name} of the aggregate", f"{AGGREGATE}_{name}", f"{FACT}_{name}"
            )
            for name in TOTAL_COLUMNS
        ],
    )


def _audit_key_uniqueness(
    table_name: str, df: DataFrame, *key_columns: str, blocking: bool
) -> Audit:
    return Audit(
        [prefix_columns(checks.key_uniqueness(df, *key_columns), table_name)],
        [
            AuditRule(
                f"distinct keys of {table_name}",
                f"{table_name}_distinct_keys",
                f"{table_name}_row_count",
                blocking,
            )
        ],
    )
