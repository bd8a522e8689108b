"""Tests for JDBC reads, using the embedded in-memory Derby database bundled with Spark."""

from __future__ import annotations

import uuid
from dataclasses import replace

import pytest

from strata.operators.joins import lookup_join
from strata.plans.sizing import fits_broadcast
from strata.sources.database import DatabaseTable
from tests.support import assert_rows_equal, get_physical_plan


@pytest.fixture
def cars(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return DatabaseTable(f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", "cars")


@pytest.fixture
def insert(cars, table):
    def insert_rows(*rows):
        writer = table(rows, "id int, model string").coalesce(1).write
        writer.option("createTableColumnTypes", "model VARCHAR(20)").jdbc(
            cars.url, cars.table, "append"
        )

    return insert_rows


def test_filters_are_pushed_down_to_database(spark, cars, insert):
    insert((1, "van"), (2, "bus"))
    vans_df = cars.read(spark).filter("model = 'van'").select("id")
    assert_rows_equal(vans_df, [(1,)])
    assert "*EqualTo(model,van)" in get_physical_plan(vans_df)


def test_partitioned_read_uses_multiple_partitions_and_returns_all_rows(
    spark, cars, insert
):
    rows = [(car_id, "van") for car_id in [None, *range(20)]]
    insert()
    partitioned_source = replace(cars, split_column="id", connections=4)
    assert partitioned_source.read(spark).count() == 0
    insert(*rows)
    assert "numPartitions=4" in get_physical_plan(partitioned_source.read(spark))
    assert_rows_equal(partitioned_source.read(spark), rows)


def test_lookup_is_reloaded_and_size_checked_before_broadcast(
    spark, cars, insert, table, set_conf
):
    claims_df = table([[1], [2]], "id int")
    insert((1, "van"))
    assert_rows_equal(
        lookup_join(claims_df, cars.read(spark), ["id"]), [(1, "van"), (2, None)]
    )
    insert((2, "bus"))
    assert_rows_equal(
        lookup_join(claims_df, cars.read(spark), ["id"]), [(1, "van"), (2, "bus")]
    )
    assert fits_broadcast(cars.read(spark))
    set_conf("spark.sql.autoBroadcastJoinThreshold", "50b")
    assert not fits_broadcast(cars.read(spark))
