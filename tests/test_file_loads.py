"""Tests for reading, validating and incrementally ingesting CSV and JSON Lines files."""

from __future__ import annotations

import os
import shutil
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from strata.sources.csv import CsvFeed, overwrite_csv
from strata.sources.json_lines import UNPARSED
from strata.sources.landing import INGESTED_AT, list_files, count_rows_per_file
from strata.sources.type_inference import infer_feed_types
from strata.storage.catalog import Table
from strata.streaming.ingest import (
    LOAD_COLUMNS,
    SOURCE_OBJECT,
    ingest_csv,
    ingest_csv_feeds,
    ingest_json_objects,
)
from strata.streaming.sinks import append_each_batch, stream_table
from tests.odd_tables import EDGE_CASE_STRINGS
from tests.support import (
    assert_rows_equal,
    delete_last_checkpoint_commit,
    local_path,
    write_text,
)

PEOPLE = Table("people", "People as delivered")
FEED = CsvFeed("in", "id string, born date, height int", "People*.csv")


def object_table(name):
    return Table(
        name.lower().replace(" ", "_").replace(":", "_"), "Records as delivered"
    )


@pytest.fixture
def load_json(warehouse, landing):
    """Return a helper that writes lines to a new Lead file, ingests it, and reads the table."""

    def load(*lines):
        file_index = len(list(landing.rglob("*.json")))
        write_text(landing / "object=Lead" / f"{file_index}.json", "\n".join(lines))
        ingest_json_objects(warehouse, "records", str(landing), object_table)
        return warehouse.read(object_table("Lead"))

    return load


def test_csv_round_trip_preserves_strings(spark, table, landing):
    values = [*EDGE_CASE_STRINGS, "cr\rlf\r\n", '","', None]
    feed = CsvFeed("export", "first string, last string")
    overwrite_csv(table([("replaced", "rows")], feed.columns), feed.path(landing))
    overwrite_csv(
        table([(value, value) for value in values], feed.columns), feed.path(landing)
    )
    assert_rows_equal(
        feed.read(spark, str(landing)),
        [(value or None, value or None) for value in values],
    )


def test_matching_files_are_ingested_exactly_once(spark, warehouse, restarted, landing):
    write_text(
        landing / "in" / "People 1.csv", "any,header,names\n007,2000-01-31,180\n,,\n"
    )
    write_text(landing / "in" / "Shops.csv", "id\nshop\n")
    ingest_csv(warehouse, PEOPLE, FEED, str(landing))
    assert spark.table(warehouse.qualified_name(PEOPLE)).count() == 2
    delete_last_checkpoint_commit(warehouse, PEOPLE.name)
    late_file = landing / "in" / "archive" / "People 2.csv"
    write_text(late_file, "a,b,c\nx,2000-02-30,tall\ny\n")
    os.utime(late_file, (1e9, 1e9))
    ingest_csv(warehouse, PEOPLE, FEED, str(landing))
    people = ingest_csv(restarted, PEOPLE, FEED, str(landing))

    expected = [
        ("007", date(2000, 1, 31), 180),
        (None, None, None),
        ("x", None, None),
        ("y", None, None),
    ]
    assert_rows_equal(people.select(*FEED.names()), expected)
    assert_rows_equal(
        count_rows_per_file(people), [("People 1.csv", 2), ("People 2.csv", 2)]
    )
    assert (
        spark.table(warehouse.qualified_name(PEOPLE)).dropna(subset=INGESTED_AT).count()
        == 4
    )


@pytest.mark.parametrize("splittable", [[], ["in"]])
def test_large_file_is_split_across_tasks_only_if_splittable(
    warehouse, landing, set_conf, splittable
):
    set_conf("spark.sql.files.maxPartitionBytes", "50kb")
    write_text(
        landing / "in" / "People.csv", "header\n" + "007,2000-01-31,180\n" * 10_000
    )
    people = ingest_csv_feeds(warehouse, {PEOPLE: FEED}, str(landing), splittable)[
        PEOPLE
    ]
    assert people.count() == 10_000 and (len(people.inputFiles()) > 1) == bool(
        splittable
    )


def test_orphan_files_from_failed_tasks_are_ignored(spark, warehouse, landing):
    write_text(landing / "in" / "People.csv", "id\n007\n")
    (data_file,) = map(
        local_path, ingest_csv(warehouse, PEOPLE, FEED, str(landing)).inputFiles()
    )
    shutil.copy(data_file, data_file.with_name("part-of-a-lost-task.parquet"))
    copy = append_each_batch(
        warehouse,
        Table("copy", "A copy"),
        stream_table(warehouse, PEOPLE),
        lambda batch: batch,
    )
    assert (
        warehouse.read(PEOPLE).count()
        == spark.table(warehouse.qualified_name(PEOPLE)).count()
        == copy.count()
        == 1
    )


def test_ingest_without_schema_preserves_strings_and_rejects_header_mismatch(
    warehouse, landing
):
    write_text(landing / "in" / "1.csv", "id,height\n007,1.80\n")
    people = ingest_csv(warehouse, PEOPLE, CsvFeed("in"), str(landing))
    assert_rows_equal(people.select("id", "height"), [("007", "1.80")])
    write_text(landing / "in" / "2.csv", "height,id\n1.70,008\n")
    with pytest.raises(StreamingQueryException):
        ingest_csv(warehouse, PEOPLE, CsvFeed("in"), str(landing))
    assert warehouse.read(PEOPLE).count() == 1


def test_type_inference_scans_all_rows_and_files(spark, landing):
    header = "small,large,real,day,almost_real,almost_day,empty\n"
    write_text(
        landing / "in" / "1.csv", header + "1,1,1,2025-01-01,1,2025-01-01,\n" * 3
    )
    write_text(
        landing / "in" / "2.csv", header + "-2147483648,2147483648,1.0E7,,1d,2025-03,\n"
    )
    types = (
        infer_feed_types(spark, str(landing), [CsvFeed("in")])
        .orderBy("column_position")
        .collect()
    )
    assert [row.inferred_type for row in types] == [
        "int",
        "bigint",
        "double",
        "date",
        "string",
        "string",
        "string",
    ]
    assert {(row.source_table, row.row_count) for row in types} == {("in", 4)}


def test_list_files_reports_file_size(spark, landing):
    write_text(landing / "deep" / "a.csv", "12345")
    assert_rows_equal(list_files(spark, str(landing)).select("size_bytes"), [(5,)])


def test_new_json_field_adds_column_without_reloading(load_json):
    initial = load_json('{"id": "a", "note": "", "amount": null}')
    assert_rows_equal(initial.drop(*LOAD_COLUMNS), [("a", "")])
    evolved = load_json('{"id": "b", "amount": 2.5, "open": true, "tags": {"x": [1]}}')
    new_row = ("b", None, Decimal("2.5"), True, '{"x":[1]}')
    assert_rows_equal(
        evolved.drop(*LOAD_COLUMNS), [("a", "", None, None, None), new_row]
    )
    assert set(initial.inputFiles()) < set(evolved.inputFiles())


def test_json_type_widening_preserves_precision_and_existing_files(
    spark, warehouse, load_json
):
    initial = load_json('{"amount": 1}', '{"amount": 9007199254740993}')
    assert_rows_equal(initial.select("amount"), [(1,), (9007199254740993,)])
    load_json('{"amount": 2.5}', '{"amount": -1.25E-7}')
    catalog_df = spark.table(warehouse.qualified_name(object_table("Lead")))
    assert_rows_equal(
        catalog_df.select("amount"),
        zip(map(Decimal, ["-1.25E-7", "1", "2.5", "9007199254740993"])),
    )
    widened = load_json('{"amount": "n/a"}')
    assert_rows_equal(
        widened.select("amount"),
        zip(["1", "9007199254740993", "2.5", "-1.25E-7", "n/a"]),
    )
    assert set(initial.inputFiles()) < set(widened.inputFiles())


def test_colliding_json_field_names_map_to_distinct_columns(load_json):
    load_json('{"email": "a"}')
    leads = load_json(
        '{"Email": "b", "email": "c", "_source_file": 1e99, "a.b`": "1"}'
    ).drop(*LOAD_COLUMNS)
    assert leads.columns == ["email", "Email_2", "_source_file_2", "a.b`"]
    assert_rows_equal(leads, [("a", None, None, None), ("c", "b", "1e99", "1")])


def test_malformed_json_is_retained_and_batch_replay_is_idempotent(
    warehouse, load_json
):
    # The second line is intentionally truncated.
    load_json('{"id": "a"}', '{"id": "b', "")
    delete_last_checkpoint_commit(warehouse, "records")
    assert_rows_equal(
        load_json('{"id": "c"}').select("id", UNPARSED),
        [("a", None), (None, '{"id": "b'), ("c", None)],
    )


def test_json_files_are_routed_to_tables_by_object(warehouse, landing):
    write_text(landing / "run=1" / "object=Lead" / "a[1].json", '{"id": 1}')
    write_text(landing / "run=1" / "object=Price%3A list" / "a.json", '{"id": 2}')
    assert ingest_json_objects(warehouse, "records", str(landing), object_table) == [
        "Lead",
        "Price: list",
    ]
    assert_rows_equal(
        warehouse.read(object_table("Price: list")).select("id", SOURCE_OBJECT),
        [(2, "Price: list")],
    )
    assert ingest_json_objects(warehouse, "records", str(landing), object_table) == []
