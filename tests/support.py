"""Test helpers for comparing results and writing input files."""

from __future__ import annotations

import csv
import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest


def run_duckdb_query(data_dir, query):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(query)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df, data_dir, query):
    columns, expected = run_duckdb_query(data_dir, query)
    assert df.columns == columns
    assert_rows_equal(df, expected)


def assert_rows_equal(df, expected):
    """Assert that rows match in any order, comparing timestamps in UTC and floats within a tolerance."""
    actual = sorted((tuple(map(_plain, row)) for row in df.collect()), key=_order)
    expected = sorted(map(tuple, expected), key=_order)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:5]}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_is_same, row, expected_row)
        ), f"{row} instead of {expected_row}"


def parametrize_with_sql(*pairs):
    """Parametrize a test over (query function, expected SQL) pairs."""
    return pytest.mark.parametrize(
        ("query", "sql"), pairs, ids=[query.__name__ for query, _ in pairs]
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def read_raw_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_text(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())


def write_csv(path, rows):
    """Write a CSV file with a header in Python's default dialect (CRLF line endings, doubled quotes)."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, list(rows[0]))
        writer.writeheader()
        writer.writerows(rows)


class ParquetStreamSource:
    """A streaming source backed by a directory that tests append Parquet files to."""

    def __init__(self, spark, source_dir, schema):
        self._spark = spark
        self._folder = source_dir
        self._schema = schema
        self._arrow_schema = spark.createDataFrame([], schema).limit(0).toArrow().schema
        source_dir.mkdir(parents=True)

    def deliver(self, rows):
        """Write rows (tuples or dicts) to a new Parquet file and return the streaming DataFrame."""
        records = [
            row if isinstance(row, dict) else dict(zip(self._arrow_schema.names, row))
            for row in rows
        ]
        path = self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(records, self._arrow_schema), path)
        return self.stream()

    def stream(self):
        return self._spark.readStream.schema(self._schema).parquet(str(self._folder))


def local_path(uri):
    return Path(uri.removeprefix("file:"))


def delete_last_checkpoint_commit(warehouse, stream_name):
    """Simulate a stream failing after writing its last batch but before committing it to the checkpoint."""
    commits_dir = local_path(warehouse.checkpoint_folder(stream_name)) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def _plain(value):
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _order(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 4) if isinstance(value, float) else -math.inf for value in row
    ]


def _is_same(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return found == wanted and type(found) is type(wanted)
