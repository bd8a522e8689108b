"""CRM table definitions and the source column mapping."""

from __future__ import annotations

import hashlib
import re

from strata.sources.extraction import SourceColumns
from strata.storage.catalog import Table

OPPORTUNITY = "Opportunity"
OBJECTS = ("Account", "Contact", "Lead", OPPORTUNITY, "Campaign")

SOURCE = SourceColumns(
    "object_name",
    "record_id",
    "system_modstamp",
    "is_deleted",
    metadata=("api_attributes",),
)

WATERMARKS = Table(
    "extraction_watermarks",
    "Per object, the newest stamp extracted and the ids seen with it",
)
CURRENT_RECORDS = Table(
    "silver_current_records",
    "The latest version of every record, merged as versions arrive",
    {
        "is_deleted": "Deleted records stay, so that a late older version cannot revive them"
    },
)
FUNNEL = Table("gold_deal_funnel", "Count and value of live opportunities per stage")
WIN_RATE_BY_SOURCE = Table(
    "gold_win_rate_by_lead_source",
    "Win rate and won amount per lead source",
    {"win_rate_pct": "Read it with closed_count: a rate over few deals says little"},
)
REP_PERFORMANCE = Table(
    "gold_rep_performance", "Win rate, won amount and mean won deal per sales rep"
)
VELOCITY = Table(
    "gold_deal_velocity",
    "Days from creation to close of won deals: overall, per rep and per lead source",
)
BOOKINGS = Table("gold_bookings_trend", "Count and value of won deals per close month")


def bronze_table(object_name: str) -> Table:
    return Table(
        f"bronze_{_table_suffix(object_name)}",
        f"Every landed {object_name} version, soft deletes included",
    )


def silver_table(object_name: str) -> Table:
    return Table(
        f"silver_{_table_suffix(object_name)}",
        f"The latest version of every live {object_name}",
    )


def _table_suffix(object_name: str) -> str:
    """Return an object's table name suffix, appending a hash if normalizing the name could cause a collision."""
    if re.fullmatch(r"[A-Z][a-z0-9_]*", object_name):
        return object_name.lower()
    name_hash = hashlib.sha256(object_name.encode()).hexdigest()[:8]
    return f"{re.sub(r'[^a-z0-9]+', '_', object_name.lower())}_{name_hash}"
