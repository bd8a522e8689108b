"""Customer and store master data. ``lines`` holds landing file rows (``file_name``, ``line_no``, ``line_text``)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from strata.functions.dates import age_in_years, days_since
from strata.retail import tables

_CUSTOMER_FEED = tables.FEEDS[tables.BRONZE_CUSTOMERS]
_STORE_FEED = tables.FEEDS[tables.BRONZE_STORES]


def parse_customer_lines(lines: DataFrame) -> DataFrame:
    """Parse raw customer lines into the rows that ingesting the files would produce."""
    return _CUSTOMER_FEED.parse(lines)


def parse_store_lines(lines: DataFrame) -> DataFrame:
    """Parse raw store lines into the rows that ingesting the files would produce."""
    return _STORE_FEED.parse(lines)


def find_malformed_customer_lines(lines: DataFrame) -> DataFrame:
    """Return the customer lines that ingestion would silently fill with nulls, each with a reason."""
    return _CUSTOMER_FEED.malformed(lines, id_column="customer_id")


def conform_customers(raw_customers: DataFrame, as_of: date) -> DataFrame:
    """Drop ingestion metadata and add each customer's age in years and tenure in days on ``as_of``."""
    return raw_customers.select(
        *_CUSTOMER_FEED.names(),
        age_in_years("birth_date", as_of).alias("age"),
        days_since("join_date", as_of).alias("tenure_days"),
    )


def conform_stores(raw_stores: DataFrame) -> DataFrame:
    """Select the store columns, dropping ingestion metadata."""
    return raw_stores.select(*_STORE_FEED.names())
