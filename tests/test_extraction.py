"""Tests for high-watermark extraction: boundary timestamps, retries, verification and full refreshes."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from strata.sources import extraction, json_lines
from strata.sources.extraction import Extractor, LandingError, SourceColumns
from strata.storage.catalog import Table
from tests.support import assert_rows_equal, local_path

LAYOUT = SourceColumns("kind", "id", "stamp", "deleted", metadata=("api_url",))
SCHEMA = "kind string, id string, stamp string, deleted boolean"


@pytest.fixture
def extractor(warehouse, landing):
    return Extractor(
        warehouse,
        Table("watermarks", "Watermarks"),
        str(landing),
        LAYOUT,
        ["Lead", "Account"],
    )


@pytest.fixture
def leads(table):
    """Provide a factory that builds a DataFrame of non-deleted leads from id=timestamp keyword arguments."""
    return lambda **timestamps: table(
        [("Lead", lead_id, ts, False) for lead_id, ts in timestamps.items()], SCHEMA
    )


def counts(extractor, landing):
    return extractor.summary(landing).drop("landing_path", "landed_bytes")


def landed(extractor, source_df):
    return extractor.landed_records(source_df.schema).select("run_id", "id")


def test_records_at_watermark_boundary_are_extracted_exactly_once(extractor, leads):
    extractor.run(leads(a="1", b="2"), "first")
    second_run = extractor.run(leads(a="1", b="2", c="2"), "second")
    extractor.run(leads(a="3", b="2", c="2"), "third")
    assert_rows_equal(
        counts(extractor, second_run),
        [("Lead", 2, 1, 0, "2", 2), ("Account", 0, 0, 0, None, 0)],
    )
    assert_rows_equal(
        landed(extractor, leads()),
        [("first", "a"), ("first", "b"), ("second", "c"), ("third", "a")],
    )


def test_state_retains_only_ids_fetched_at_watermark(extractor, leads, no_broadcast):
    extractor.run(leads(a="2", b="2"), "first")
    extractor.run(leads(a="2", b="1", c="2"), "second")
    assert_rows_equal(
        extractor.warehouse.read(extractor.state).select("id"), [("a",), ("c",)]
    )


def test_skips_landing_when_no_new_records(extractor, leads, landing):
    extractor.run(leads(a="1"), "first")
    for source_df in (leads(a="1"), leads(a="0"), leads()):
        idle_run = extractor.run(source_df, "idle")
        assert counts(extractor, idle_run).filter("object_name = 'Lead'").first()[
            2:
        ] == (0, 0, "1", 1)
    assert [path.name for path in landing.glob("landing=*")] == ["landing=1"]


def test_tracks_watermarks_per_object_and_lands_deletes(extractor, table):
    initial_rows = [
        ("Lead", "a", "5", False),
        ("Account", "b", "1", False),
        ("Task", "not extracted", "9", None),
    ]
    extractor.run(table(initial_rows, SCHEMA), "1")
    second_run = extractor.run(
        table([("Lead", "a", "5", False), ("Account", "b", "2", True)], SCHEMA), "2"
    )
    assert_rows_equal(
        counts(extractor, second_run),
        [("Lead", 1, 0, 0, "5", 1), ("Account", 1, 1, 1, "2", 1)],
    )


def test_retry_overwrites_uncommitted_landing(extractor, restarted, leads):
    extractor.run(leads(a="1"), "first")
    extractor.land(leads(a="1", b="2"), "stopped")
    assert extractor.watermarks() == {"Lead": "1"}
    replace(extractor, warehouse=restarted).run(
        leads(a="1", b="2", c="3"), "retry 06:00"
    )
    assert_rows_equal(
        landed(extractor, leads()),
        [("first", "a"), ("retry_06_00", "b"), ("retry_06_00", "c")],
    )


@pytest.mark.parametrize(
    "damage",
    [lambda df: df.filter("id <> 'b'"), lambda df: df.withColumn("deleted", lit(True))],
    ids=["lost record", "changed value"],
)
def test_corrupt_landing_fails_run_without_advancing_watermark(
    extractor, leads, landing, monkeypatch, damage
):
    monkeypatch.setattr(
        extraction,
        "write_records",
        lambda df, *args: json_lines.write_records(damage(df), *args),
    )
    with pytest.raises(LandingError):
        extractor.run(leads(a="1", b="2"), "first")
    assert extractor.watermarks() == {}
    assert not list(landing.glob("landing=*"))


def test_full_refresh_lands_all_records_and_resets_watermark(extractor, leads):
    extractor.run(leads(a="1", b="5"), "first")
    refresh_run = extractor.run(
        leads(a="1", b="3", late="2"), "refresh", full_refresh=True
    )
    assert counts(extractor, refresh_run).filter("object_name = 'Lead'").first()[
        1:
    ] == (3, 3, 0, "3", 1)


def test_preserves_scalar_fields_and_drops_binary_nested_and_metadata_fields(
    extractor, table, landing
):
    def make_source(*microseconds):
        rows = [
            (
                "Lead",
                str(micros),
                datetime(2025, 1, 1, microsecond=micros),
                None,
                "",
                None,
                b"x",
                ("Ely",),
                "/leads/1",
            )
            for micros in microseconds
        ]
        extra_columns = "empty string, missing string, photo binary, address struct<town: string>, api_url string"
        return table(
            rows,
            f"kind string, id string, stamp timestamp, deleted boolean, {extra_columns}",
        )

    extractor.run(make_source(1, 2), "first")
    extractor.run(make_source(1, 2, 3), "second")
    landed_df = extractor.landed_records(make_source().schema)
    assert_rows_equal(
        landed_df.select("id", "empty", "missing"),
        [(lead_id, "", None) for lead_id in "123"],
    )
    raw_json = "".join(path.read_text() for path in landing.glob("landing=*/**/*.json"))
    assert not [name for name in ("photo", "address", "api_url") if name in raw_json]


def test_rejects_source_missing_required_column(extractor, leads):
    with pytest.raises(ValueError, match="deleted"):
        extractor.run(leads(a="1").drop("deleted"), "first")


def test_manifest_records_each_run_once_and_detects_modified_landing(extractor, leads):
    extractor.land(leads(a="1"), "stopped")
    lead, _ = extractor.run(leads(a="1", b="2"), "first").objects
    extractor.run(leads(a="1", b="2"), "idle")
    files = list(local_path(lead.landing_path).glob("*.json"))
    size = sum(path.stat().st_size for path in files)
    empty_entries = [
        (None, *key, 0, 0, 0, True)
        for key in [("Account", "first"), ("Account", "idle"), ("Lead", "idle")]
    ]
    assert_rows_equal(
        extractor.verified_manifest(),
        [(lead.landing_path, "Lead", "first", size, 2, size, True), *empty_entries],
    )

    files[0].with_name("stray.json").write_text("{}")
    with pytest.raises(
        LandingError,
        match=f"Lead in .*table=lead.*: {size} bytes were landed and {size + 2} are",
    ):
        extractor.verified_manifest()
