"""Derive the current state of CRM records from their version history.

Records are deduplicated to their latest version before soft deletes are filtered out. Filtering
first would make an older version of a deleted record appear current.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from strata.crm.tables import OPPORTUNITY
from strata.functions.dates import iso_date, iso_timestamp
from strata.operators.ranking import get_latest_per_key

RECORD_KEY = ["object_name", "record_id"]
VERSION_ORDER_COLUMNS = ["system_modstamp", "run_no"]
WON, LOST = "Closed Won", "Closed Lost"

# Fields selected into silver for each object other than Opportunity.
OBJECT_FIELDS = {
    "Account": ["record_name", "industry"],
    "Contact": ["record_name", "account_id"],
    "Lead": [
        "first_name",
        "last_name",
        "company",
        "email",
        "lead_status",
        "lead_source",
    ],
    "Campaign": ["record_name"],
}

# Input schema: every column that silver reads from a record version.
VERSION_COLUMNS = (
    "object_name string, record_id string, run_no int, system_modstamp string, is_deleted boolean, "
    "created_date string, record_name string, account_id string, stage_name string, amount double, close_date string, "
    "lead_source string, sales_rep string, industry string, first_name string, last_name string, company string, "
    "email string, lead_status string"
)


def is_live() -> Column:
    """Check that ``is_deleted`` is explicitly false. A version with a null flag is not live."""
    return col("is_deleted").eqNullSafe(False)


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each record, including soft deletes."""
    return get_latest_per_key(versions, RECORD_KEY, VERSION_ORDER_COLUMNS)


def live_records(versions: DataFrame) -> DataFrame:
    """Return the latest version of each record, excluding deleted records."""
    return latest_versions(versions).filter(is_live())


def conform(versions: DataFrame, object_name: str) -> DataFrame:
    """Build the silver DataFrame for one CRM object."""
    records = live_records(versions.filter(col("object_name") == object_name))
    created_at = iso_timestamp("created_date").alias("created_at")
    if object_name != OPPORTUNITY:
        return records.select("record_id", *OBJECT_FIELDS[object_name], created_at)
    return records.select(
        col("record_id").alias("opportunity_id"),
        col("record_name").alias("opportunity_name"),
        "account_id",
        col("stage_name").alias("stage"),
        col("stage_name").isin(WON, LOST).alias("is_closed"),
        (col("stage_name") == WON).alias("is_won"),
        "amount",
        iso_date("close_date").alias("close_date"),
        "lead_source",
        "sales_rep",
        created_at,
        iso_timestamp("system_modstamp").alias("last_modified_at"),
    )
