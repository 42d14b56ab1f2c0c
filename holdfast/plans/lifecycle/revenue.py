"""Jobs that track daily movements in monthly recurring revenue (MRR) and retention by signup cohort."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.defaults import CLOSING_DATE
from holdfast.operators.quality import require_empty
from holdfast.operators.revenue import (
    compute_cohort_retention,
    build_monthly_bridge,
    build_movement_ledger,
)
from holdfast.sources.tables import read_table
from holdfast.sources.workspace import Workspace


def mrr_movement_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    closing_date: date = CLOSING_DATE
) -> DataFrame:
    """Build a ledger of new, upgraded, downsold, churned and reactivated MRR by account and day.

    Writes `mrr_ledger` and the monthly `mrr_bridge` with amounts exact to the cent. Fails unless each month's
    closing MRR reconciles with the subscriptions active on its last day.
    """
    workspace = Workspace(spark, output_dir)
    subscriptions = read_table(spark, data_dir, "subscriptions")
    ledger = workspace.replace(
        "mrr_ledger", build_movement_ledger(subscriptions, closing_date)
    )
    bridge = workspace.replace(
        "mrr_bridge", build_monthly_bridge(ledger, subscriptions, closing_date)
    )
    require_empty(
        bridge.filter("closing_mrr != subscribed_mrr"),
        "Months of the revenue bridge do not reconcile",
    )
    return ledger.withColumns(
        {
            column: ledger[column].cast("double")
            for column in ("mrr_before", "mrr_after", "mrr_change")
        }
    )


def signup_cohort_retention(
    spark: SparkSession, data_dir: str, *, last_month: date = CLOSING_DATE
) -> DataFrame:
    """Compute account and MRR retention for each monthly signup cohort at every subsequent month end.

    A reactivated account counts toward its original cohort, so retention can increase.
    """
    return compute_cohort_retention(
        read_table(spark, data_dir, "subscriptions"), last_month
    )
