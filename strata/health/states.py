"""Lookup table for the state codes used in beneficiary files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources.inline import inline_table

# State names ordered by Social Security Administration (SSA) state code, starting at 1.
STATE_NAMES = (
    "Alabama, Alaska, Arizona, Arkansas, California, Colorado, Connecticut, Delaware, District of Columbia, Florida, "
    "Georgia, Hawaii, Idaho, Illinois, Indiana, Iowa, Kansas, Kentucky, Louisiana, Maine, "
    "Maryland, Massachusetts, Michigan, Minnesota, Mississippi, Missouri, Montana, Nebraska, Nevada, New Hampshire, "
    "New Jersey, New Mexico, New York, North Carolina, North Dakota, Ohio, Oklahoma, Oregon, Pennsylvania, "
    "Puerto Rico, Rhode Island, South Carolina, South Dakota, Tennessee, Texas, Utah, Vermont, Virgin Islands, "
    "Virginia, Washington, West Virginia, Wisconsin, Wyoming, Other/Foreign"
).split(", ")


def state_lookup(spark: SparkSession) -> DataFrame:
    """Build a lookup table of ``state_number`` and ``state_name`` for all known SSA codes."""
    return inline_table(
        spark, enumerate(STATE_NAMES, start=1), "state_number int, state_name string"
    )
