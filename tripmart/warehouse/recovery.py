"""Recover a lost warehouse from raw data and reconcile the result against a saved baseline.

Trips can be re-read, but a re-downloaded lookup table may have changed. To detect differences,
a few small baseline tables are saved outside the warehouse in advance.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.errors import PublishConflictError, SourceError
from tripmart.model import TOTAL_COLUMNS, Star
from tripmart.quality.reconcile import MONTH_AND_BOROUGH, compare_metrics
from tripmart.reports.rollups import monthly_totals
from tripmart.storage.store import Store, Version
from tripmart.warehouse.rebuild import get_control_totals, rebuild

log = logging.getLogger(__name__)

BASELINE_CONTROL_TOTALS = "control_figures"
BASELINE_REPORT = "borough_month_report"


@dataclass(frozen=True)
class RecoveryResult:
    """A rebuilt warehouse, with its control totals and report reconciled against the baseline."""

    build: Version
    figures: DataFrame
    report: DataFrame


def save_baseline(version: Version, baseline_store: Store) -> Version:
    """Save a rebuild's control totals and monthly borough report to a separate store."""
    previous = baseline_store.latest()
    tables = {
        BASELINE_CONTROL_TOTALS: get_control_totals(version).coalesce(1),
        BASELINE_REPORT: _build_monthly_borough_report(version),
    }
    return previous.publish(
        {name: baseline_store.stage(name, df) for name, df in tables.items()}
    )


def recover(
    target: Store,
    trips: DataFrame,
    zones: DataFrame,
    baseline_store: Store,
    *,
    allow_empty: bool = False,
) -> RecoveryResult:
    """Rebuild into ``target``, which must have no tables, and reconcile against the baseline."""
    baseline = baseline_store.latest()
    baseline_totals = baseline.read(BASELINE_CONTROL_TOTALS)
    baseline_report = baseline.read(BASELINE_REPORT)
    if target.latest().tables:
        raise PublishConflictError(f"{target.root} already holds a warehouse")
    for name, df in {"trips": trips, "zones": zones}.items():
        if df.isEmpty():
            if not allow_empty:
                raise SourceError(f"there are no {name} to recover from")
            log.warning("recovering without any %s", name)

    recovered = rebuild(target, trips, zones)
    totals_comparison = compare_metrics(
        {"old": baseline_totals, "new": get_control_totals(recovered)},
        ["table_name"],
        ["row_count", "distinct_keys", *TOTAL_COLUMNS],
    )
    for mismatch in totals_comparison.filter(~F.col("passed")).collect():
        log.warning("control figures differ after recovery: %s", mismatch.asDict())
    report_comparison = compare_metrics(
        {"old": baseline_report, "new": _build_monthly_borough_report(recovered)},
        MONTH_AND_BOROUGH,
        ["trips", "distance"],
    )
    report_comparison = report_comparison.fillna(
        0, ["old_trips", "new_trips"]
    ).withColumnRenamed("passed", "reproduced")
    return RecoveryResult(recovered, totals_comparison, report_comparison)


def _build_monthly_borough_report(version: Version) -> DataFrame:
    star = Star.published(version)
    return monthly_totals(star, star.aggregate, "pickup_borough").select(
        *MONTH_AND_BOROUGH,
        F.col("trip_count").alias("trips"),
        F.col("distance_sum").alias("distance"),
    )
