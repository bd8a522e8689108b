"""Chart-ready results, computed from the gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc

from strata.crm import tables
from strata.storage.warehouse import Warehouse


def dashboard(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return a DataFrame for each revenue chart, keyed by title and sorted for display."""
    velocity = warehouse.read(tables.VELOCITY).orderBy(asc_nulls_last("avg_cycle_days"))
    return {
        "Deals by stage": warehouse.read(tables.FUNNEL).orderBy("stage_order", "stage"),
        "Win rate by lead source": warehouse.read(tables.WIN_RATE_BY_SOURCE).orderBy(
            desc("win_rate_pct")
        ),
        "Won amount by sales rep": warehouse.read(tables.REP_PERFORMANCE).orderBy(
            desc("won_amount")
        ),
        "Days to close by sales rep": velocity.filter(col("dimension") == "Sales Rep"),
        "Days to close by lead source": velocity.filter(
            col("dimension") == "Lead Source"
        ),
        "Monthly bookings": warehouse.read(tables.BOOKINGS).orderBy(
            asc_nulls_last("booking_month")
        ),
    }
