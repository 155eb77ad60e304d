"""Run all data quality checks and reports on a published build without modifying it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripmart.model import Star
from tripmart.quality.reconcile import reconcile_groups
from tripmart.reports.rollups import monthly_reports
from tripmart.sources.raw import read_trips
from tripmart.storage.store import Store
from tripmart.warehouse.audit import audit_star_schema


@dataclass(frozen=True)
class AnalysisResult:
    """Check results and reports, keyed by title."""

    checks: dict[str, DataFrame]
    reports: dict[str, DataFrame]


def analyse_warehouse(
    spark: SparkSession, warehouse_path: str, trip_paths: Sequence[str]
) -> AnalysisResult:
    """Audit the latest build for internal consistency and against its raw trips, then run reports.

    Failed checks are logged as warnings and do not prevent reporting.
    """
    star = Star.published(Store(spark, warehouse_path).latest())
    audit = audit_star_schema(star, read_trips(spark, trip_paths))
    audit.findings()
    checks = {"checks": audit.report(), "figures": audit.figure_table()}
    if star.fact is not None:
        checks["months and boroughs"] = reconcile_groups(
            star.fact, star.aggregate, star.zones
        )
    return AnalysisResult(checks, monthly_reports(star))
