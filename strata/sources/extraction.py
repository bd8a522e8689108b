"""Incremental extraction from a source system by high-water mark, including soft deletes.

Modification timestamps are coarse, so many records share the latest one, and more may receive it
after a run. Each run therefore fetches records at or after the watermark and skips only the IDs
already seen at exactly that timestamp. These boundary IDs are stored in a table because a bulk
update can give any number of records the same timestamp.

A run lands its records, verifies them, and only then commits the new watermarks. Landing numbers
come from the committed state, so the next run replaces the landing of an interrupted run.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    struct,
    when,
)
from pyspark.sql.types import AtomicType, BinaryType, StructType

from strata.functions.aggregates import row_count, sum_or_zero
from strata.functions.columns import ColumnOrName, quoted
from strata.plans.reuse import materialize
from strata.plans.sizing import fits_broadcast
from strata.sources.inline import inline_table
from strata.sources.json_lines import read_records, write_records
from strata.sources.landing import compute_folder_sizes, extract_partition_value
from strata.storage.catalog import Table
from strata.storage.files import HadoopFileSystem
from strata.storage.warehouse import StagedWrite, Warehouse

log = logging.getLogger(__name__)

_IS_NEW = "_is_new"


class LandingError(RuntimeError):
    """The landed files do not match the fetched records. If raised during a run, no watermark has advanced."""


@dataclass(frozen=True)
class SourceColumns:
    """Source column names for a record's object, ID, modification timestamp and soft-delete flag."""

    object_name: str
    record_id: str
    stamp: str
    is_deleted: str
    metadata: tuple[str, ...] = ()

    def landed_fields(self, schema: StructType) -> StructType:
        """Return the landing schema, excluding complex, binary and API metadata fields."""
        scalar_fields = [
            c
            for c in schema
            if isinstance(c.dataType, AtomicType) and c.dataType != BinaryType()
        ]
        landing_schema = StructType(
            [field for field in scalar_fields if field.name not in self.metadata]
        )
        missing = {self.object_name, self.record_id, self.stamp, self.is_deleted} - set(
            landing_schema.names
        )
        if missing:
            raise ValueError(f"the source lacks the required columns {sorted(missing)}")
        return landing_schema


@dataclass(frozen=True)
class ObjectCounts:
    """Run metrics for one object: record counts, resulting watermark, and landing path and size."""

    object_name: str
    fetched: int
    landed: int
    deleted_flagged: int
    watermark: str | None
    landing_path: str | None = None
    landed_bytes: int = 0


@dataclass(frozen=True)
class Landing:
    """A verified landing and the staged boundary IDs to publish on commit."""

    number: int
    run_id: str
    objects: list[ObjectCounts]
    boundary: StagedWrite


@dataclass(frozen=True)
class Extractor:
    """Lands changes to ``objects`` as JSON Lines, one directory each under ``folder/landing=<number>/run=<id>``.

    ``source`` holds one row per record, in its current state. Each object has its own watermark, but
    all share a run's two Spark jobs: one writes and counts the records, and one reads them back.
    """

    warehouse: Warehouse
    state: Table
    folder: str
    layout: SourceColumns
    objects: Sequence[str]

    def run(
        self, source: DataFrame, run_id: str, full_refresh: bool = False
    ) -> Landing:
        """Land changed records, or all records with ``full_refresh``, and commit the new watermarks."""
        landing = self.land(source, run_id, full_refresh)
        self.commit(landing)
        return landing

    def watermarks(self) -> dict[str, str]:
        """Return the committed watermark of each object with landed records."""
        return self.warehouse.notes(self.state).get("watermarks", {})

    def land(
        self, source: DataFrame, run_id: str, full_refresh: bool = False
    ) -> Landing:
        """Fetch, write and verify records without changing the committed state (phase one of a run)."""
        fs = HadoopFileSystem(self.warehouse.spark, self.folder)
        watermarks = self.watermarks()
        staging_dir = f"{fs.root}/_drafts/{uuid.uuid4().hex}"
        landing_no = self._next_number()
        run_id = re.sub(r"[^A-Za-z0-9_.-]", "_", run_id)
        run_dir = f"{staging_dir}/run={run_id}"
        target_dir = f"{fs.root}/landing={landing_no}"
        schema = self.layout.landed_fields(source.schema)
        fetch_metrics = Observation()
        write_metrics = Observation()
        read_metrics = Observation()

        fetched = self._fetch(
            source.select(*map(quoted, schema.names)),
            {} if full_refresh else watermarks,
        )
        new_records = (
            fetched.observe(fetch_metrics, self._counters(watermarks))
            .filter(_IS_NEW)
            .drop(_IS_NEW)
        )
        write_records(
            _observe_checksum(new_records, write_metrics),
            run_dir,
            self.layout.object_name,
        )
        object_dirs = _list_object_folders(fs, run_dir, f"{target_dir}/run={run_id}")
        object_metrics = zip(self.objects, fetch_metrics.get["objects"])
        objects = [
            ObjectCounts(name, *metrics, *object_dirs.get(name, ()))
            for name, metrics in object_metrics
        ]

        landed = _observe_checksum(
            read_records(self.warehouse.spark, run_dir, schema), read_metrics
        )
        boundary = self.warehouse.draft(
            self.state,
            self._boundary(source, landed, _get_new_watermarks(objects), full_refresh),
        )
        if read_metrics.get != write_metrics.get:
            raise LandingError(
                f"{run_dir} should hold {write_metrics.get} but holds {read_metrics.get}"
            )

        fs.set_aside(target_dir)
        if _get_new_watermarks(objects):
            fs.move(staging_dir, target_dir)
        return Landing(landing_no, run_id, objects, boundary)

    def commit(self, landing: Landing) -> None:
        """Write the manifest, then commit each landed object's watermark and boundary IDs (phase two of a run)."""
        log.info("landing %d: %s", landing.number, landing.objects)
        new_watermarks = _get_new_watermarks(landing.objects)
        fs = self._manifest_files()
        manifest_path = f"{fs.root}/{landing.number if new_watermarks else f'idle-{landing.run_id}'}.json"
        fs.set_aside(manifest_path)
        fs.create_text(
            manifest_path,
            json.dumps(
                [
                    vars(counts) | {"run_id": landing.run_id}
                    for counts in landing.objects
                ]
            ),
        )
        if new_watermarks:
            self.warehouse.publish(
                landing.boundary,
                landings=landing.number,
                watermarks=self.watermarks() | new_watermarks,
            )

    def summary(self, landing: Landing) -> DataFrame:
        """Return each object's ``ObjectCounts`` for a run, with its number of boundary IDs."""
        counts = inline_table(
            self.warehouse.spark,
            map(astuple, landing.objects),
            "object_name string, fetched bigint, landed bigint, deleted_flagged bigint, watermark string, "
            "landing_path string, landed_bytes bigint",
        )
        ids = self.warehouse.read_draft(landing.boundary).groupBy(
            col(self.layout.object_name).alias("object_name")
        )
        return counts.join(
            ids.agg(row_count().alias("boundary_ids")), "object_name", "left"
        ).fillna(0)

    def verified_manifest(self) -> DataFrame:
        """Return the recorded path and size for each run and object, with the actual row and byte counts.

        Raises ``LandingError`` if a landing is missing or its size does not match the manifest.
        """
        spark = self.warehouse.spark
        schema = "object_name string, run_id string, landing_path string, landed_bytes bigint"
        expected = spark.read.schema(schema).json(self._manifest_files().root)
        actual = compute_folder_sizes(spark, self.folder).toDF(
            "landing_path", "landed_rows", "found_bytes"
        )
        joined = expected.join(actual, "landing_path", "left").fillna(0)
        manifest = materialize(
            joined.withColumn("is_verified", expr("landed_bytes = found_bytes")),
            "manifest",
        )
        mismatch = manifest.filter("NOT is_verified").first()
        if mismatch:
            detail = f"{mismatch.landed_bytes} bytes were landed and {mismatch.found_bytes} are there"
            raise LandingError(
                f"{mismatch.object_name} in {mismatch.landing_path}: {detail}"
            )
        return manifest

    def landed_records(self, source_schema: StructType) -> DataFrame:
        """Read all landed records, adding ``landing_no`` and ``run_id`` from their file paths."""
        records = read_records(
            self.warehouse.spark, self.folder, self.layout.landed_fields(source_schema)
        )
        path = col("_metadata.file_path")
        return records.withColumns(
            {
                "landing_no": parse_landing_number(path),
                "run_id": extract_partition_value(path, "run"),
            }
        )

    def _next_number(self) -> int:
        return self.warehouse.notes(self.state).get("landings", 0) + 1

    def _manifest_files(self) -> HadoopFileSystem:
        """Return the manifest directory: one small file per run, stored in the warehouse apart from the landed data."""
        return HadoopFileSystem(
            self.warehouse.spark, f"{self.warehouse.root}/{self.state.name}/manifest"
        )

    def _fetch(self, source: DataFrame, watermarks: Mapping[str, str]) -> DataFrame:
        """Fetch records at or after the watermarks, using a simple predicate that can be pushed down to the source."""
        name = col(self.layout.object_name)
        modified_at = col(self.layout.stamp)
        predicate = name.isin([key for key in self.objects if key not in watermarks])
        for key in watermarks.keys() & self.objects:
            predicate |= (name == key) & (modified_at >= watermarks[key])
        if not watermarks:
            return source.filter(predicate).withColumn(_IS_NEW, lit(True))
        seen_ids = self.warehouse.read(self.state).withColumn(_IS_NEW, lit(False))
        seen_ids = seen_ids.hint("broadcast" if fits_broadcast(seen_ids) else "merge")
        return (
            source.filter(predicate)
            .join(seen_ids, self._boundary_columns(), "left")
            .fillna({_IS_NEW: True})
        )

    def _counters(self, watermarks: Mapping[str, str]) -> Column:
        """Build an array of per-object aggregates for the counts and watermark in ``ObjectCounts``."""
        is_new = col(_IS_NEW)
        is_deleted = col(self.layout.is_deleted)

        def build_metrics(name: str) -> Column:
            is_match = col(self.layout.object_name) == name
            max_timestamp = F.max(when(is_match, col(self.layout.stamp))).cast("string")
            counts = [
                count_if(cond)
                for cond in (
                    is_match,
                    is_match & is_new,
                    is_match & is_new & is_deleted,
                )
            ]
            return struct(*counts, coalesce(max_timestamp, lit(watermarks.get(name))))

        return array(*map(build_metrics, self.objects)).alias("objects")

    def _boundary(
        self,
        source: DataFrame,
        landed: DataFrame,
        new_watermarks: dict[str, str],
        full_refresh: bool,
    ) -> DataFrame:
        """Return the boundary IDs: those fetched at a new watermark, plus existing IDs of objects with no changes."""
        columns = self._boundary_columns()
        boundary = landed.filter(self._is_at(new_watermarks)).select(*columns)
        if not self.warehouse.exists(self.state):
            return boundary
        seen_ids = self.warehouse.read(self.state)
        unchanged_watermarks = dict(new_watermarks.items() & self.watermarks().items())
        if unchanged_watermarks and not full_refresh:
            refetched_ids = seen_ids.join(
                source.filter(self._is_at(unchanged_watermarks)), columns, "left_semi"
            )
            boundary = boundary.unionByName(refetched_ids)
        return boundary.unionByName(
            seen_ids.filter(~col(self.layout.object_name).isin(list(new_watermarks)))
        )

    def _is_at(self, watermarks: Mapping[str, str]) -> Column:
        name = col(self.layout.object_name)
        modified_at = col(self.layout.stamp)
        # The object name is never null. A literal false would let Spark optimize away the scan and its checksum.
        return reduce(
            or_,
            (
                (name == key) & (modified_at == watermark)
                for key, watermark in watermarks.items()
            ),
            name.isNull(),
        )

    def _boundary_columns(self) -> list[str]:
        return [self.layout.object_name, self.layout.stamp, self.layout.record_id]


def parse_landing_number(file_uri: ColumnOrName) -> Column:
    """Extract the landing number, which increases across runs, from a file URI."""
    return extract_partition_value(file_uri, "landing").try_cast("int")


def _list_object_folders(
    fs: HadoopFileSystem, staging_dir: str, target_dir: str
) -> dict[str, tuple[str, int]]:
    """Map each object in ``staging_dir`` to its final path under ``target_dir`` and its size in bytes."""
    subdirs = [
        f"{table}/{name}"
        for table in fs.names_in(staging_dir)
        for name in fs.names_in(f"{staging_dir}/{table}")
    ]
    return {
        unquote(subdir.rpartition("=")[2]): (
            f"{target_dir}/{subdir}",
            fs.size_of(f"{staging_dir}/{subdir}"),
        )
        for subdir in subdirs
        if "=" in subdir
    }


def _get_new_watermarks(objects: Sequence[ObjectCounts]) -> dict[str, str]:
    """Return the new watermark of each object with landed records."""
    return {counts.object_name: counts.watermark for counts in objects if counts.landed}


def _observe_checksum(records: DataFrame, observation: Observation) -> DataFrame:
    checksum = sum_or_zero(F.hash(*map(quoted, sorted(records.columns))))
    return records.observe(
        observation, row_count().alias("records"), checksum.alias("checksum")
    )
