"""Data quality checks on a table of CRM record versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    lag,
    lead,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from strata.crm.silver import (
    VERSION_ORDER_COLUMNS,
    RECORD_KEY,
    is_live,
    latest_versions,
    live_records,
)
from strata.crm.tables import OPPORTUNITY
from strata.functions.aggregates import row_count, sum_where
from strata.functions.columns import named
from strata.functions.dates import iso_timestamp, month_start, utc_date
from strata.operators.conform import conform_to_schema, union_all
from strata.operators.joins import lookup_join
from strata.sources.inline import inline_table
from strata.sources.json_lines import Field
from strata.sources.landing import SOURCE_FILE, extract_partition_value
from strata.streaming.ingest import LOAD_COLUMNS, SOURCE_OBJECT


def find_orphan_records(versions: DataFrame) -> DataFrame:
    """Return live opportunities and contacts that have no live account, with the reason for each."""
    object_name = col("object_name")
    accounts = latest_versions(versions.filter(object_name == "Account")).select(
        col("record_id").alias("account_id"), is_live().alias("account_is_live")
    )
    child_versions = versions.filter(object_name.isin(OPPORTUNITY, "Contact"))
    children = live_records(child_versions).select(*RECORD_KEY, "account_id")
    reason = (
        when(col("account_id").isNull(), "no_account_id")
        .when(col("account_is_live").isNull(), "unknown_account")
        .when(~col("account_is_live"), "deleted_account")
    )
    joined = lookup_join(children, accounts, ["account_id"], key_source=child_versions)
    return joined.select(*children.columns, reason.alias("reason")).filter(
        col("reason").isNotNull()
    )


def count_missing_fields(versions: DataFrame) -> DataFrame:
    """Count opportunity rows with a null lead source or amount, by deleted flag and description."""
    return (
        _filter_incomplete(versions)
        .groupBy("is_deleted", "description")
        .agg(
            row_count().alias("row_count"),
            count_if(col("lead_source").isNull()).alias("missing_source"),
            count_if(col("amount").isNull()).alias("missing_amount"),
            count_distinct("record_id").alias("distinct_records"),
        )
    )


def find_incomplete_opportunities(versions: DataFrame) -> DataFrame:
    """Return the rows counted by ``count_missing_fields``, flagging live latest versions as ``needs_repair``."""
    deals = versions.filter(col("object_name") == OPPORTUNITY)
    version_key = struct(*VERSION_ORDER_COLUMNS)
    latest = deals.groupBy("record_id").agg(F.max(version_key).alias("latest"))
    return lookup_join(
        _filter_incomplete(versions),
        latest,
        ["record_id"],
        spread_by=VERSION_ORDER_COLUMNS,
    ).select(
        col("record_id").alias("opportunity_id"),
        "run_no",
        "is_deleted",
        "lead_source",
        "amount",
        "description",
        (is_live() & (version_key == col("latest"))).alias("needs_repair"),
    )


def version_audit(versions: DataFrame) -> DataFrame:
    """Break down each object's raw row count into duplicate, superseded, deleted and live rows."""
    distinct_versions = versions.groupBy(
        *RECORD_KEY, *VERSION_ORDER_COLUMNS, "is_deleted"
    ).agg(row_count().alias("copies"))
    version_window = Window.partitionBy(*RECORD_KEY).orderBy(*VERSION_ORDER_COLUMNS)
    flagged_versions = distinct_versions.withColumns(
        {
            "is_latest": lead("copies").over(version_window).isNull(),
            "was_deleted": F.max("is_deleted").over(version_window),
        }
    )
    is_latest = col("is_latest")
    return flagged_versions.groupBy("object_name").agg(
        F.sum("copies").alias("row_count"),
        sum_where(col("is_deleted"), "copies").alias("deleted_rows"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        count_if(~is_latest).alias("superseded_rows"),
        count_if(is_latest & ~is_live()).alias("dropped_records"),
        count_if(is_latest & is_live()).alias("live_records"),
        count_if(is_latest & is_live() & col("was_deleted")).alias("restored_records"),
    )


def summarize_load(versions: DataFrame) -> DataFrame:
    """Profile live records per object and stage or status: completeness, creation range and min/max monthly counts."""
    object_name = col("object_name")
    state = when(object_name == OPPORTUNITY, col("stage_name")).when(
        object_name == "Lead", col("lead_status")
    )
    records = live_records(versions).withColumns(
        {"record_state": state, "created_at": iso_timestamp("created_date")}
    )
    monthly = records.groupBy(
        "object_name",
        "record_state",
        month_start(utc_date("created_at")).alias("month"),
    ).agg(
        row_count().alias("records"),
        count("sales_rep").alias("with_rep"),
        count_if(coalesce("lead_source", lit("")) == "").alias("without_source"),
        F.min("created_at").alias("first"),
        F.max("created_at").alias("last"),
    )
    dated_record_count = when(col("month").isNotNull(), col("records"))
    return monthly.groupBy("object_name", "record_state").agg(
        F.sum("records").alias("record_count"),
        F.sum("with_rep").alias("with_sales_rep"),
        F.sum("without_source").alias("without_lead_source"),
        F.min("first").alias("first_created_at"),
        F.max("last").alias("last_created_at"),
        F.min(dated_record_count).alias("min_per_month"),
        F.max(dated_record_count).alias("max_per_month"),
    )


def flag_missed_versions(
    landed: DataFrame, refresh_no: int, version: Sequence[str]
) -> DataFrame:
    """Return the records of a full refresh, flagging versions absent from all earlier landings.

    Watermark-based extraction misses late-arriving versions with an older timestamp, and a second
    update within the boundary second. ``landed`` comes from ``Extractor.landed_records``, and
    ``version`` lists the columns that distinguish versions with the same timestamp.
    """
    output_columns = [*RECORD_KEY, "system_modstamp", "is_deleted"]
    landing_no = col("landing_no")
    flagged_versions = landed.groupBy(*output_columns, *version).agg(
        bool_or(landing_no == refresh_no).alias("is_refreshed"),
        (F.min(landing_no) == refresh_no).alias("was_missed"),
    )
    return flagged_versions.filter("is_refreshed").select(*output_columns, "was_missed")


def bronze_growth(
    spark: SparkSession, snapshots: Mapping[tuple[str, int], DataFrame], field: str
) -> DataFrame:
    """Report bronze table growth per load: row counts, field count and non-null count of ``field``.

    ``snapshots`` maps each (object, run) to the table as read immediately after that run's load.
    """
    load_metadata = inline_table(
        spark,
        [
            (str(key), *key, len(set(df.columns) - set(LOAD_COLUMNS)))
            for key, df in snapshots.items()
        ],
        "load string, object_name string, run_no int, fields_known int",
    )
    schema = StructType.fromDDL(f"load string, {field} string")
    dfs = [
        conform_to_schema(df.withColumn("load", lit(str(key))), schema)
        for key, df in snapshots.items()
    ]
    empty_df = inline_table(spark, [], schema)
    counts = (
        union_all([empty_df, *dfs])
        .groupBy("load")
        .agg(row_count().alias("rows"), count(field).alias("filled"))
    )
    rows_before = lag("rows", default=0).over(
        Window.partitionBy("object_name").orderBy("run_no")
    )
    return counts.join(load_metadata, "load").select(
        "object_name",
        "run_no",
        rows_before.alias("rows_before"),
        (col("rows") - rows_before).alias("rows_added"),
        col("rows").alias("rows_after"),
        "fields_known",
        col("filled").alias(f"{field}_rows"),
    )


def field_values(
    spark: SparkSession,
    bronze_dfs: Mapping[str, DataFrame],
    schema_history: Mapping[tuple[str, int], Sequence[Field]],
) -> DataFrame:
    """Return each non-null raw value with its field's type after the run that loaded it and after the final run.

    ``bronze_dfs`` holds each object's bronze rows as text, and ``schema_history`` its fields after each run, in order.
    """
    final_fields = {
        name: {field.name: field for field in fields}
        for (name, _), fields in schema_history.items()
    }
    field_types = [
        (name, run_no, field.name, field.kind(), final_fields[name][field.name].kind())
        for (name, run_no), fields in schema_history.items()
        for field in fields
    ]
    schema = "object_name string, run_no int, field_name string, type_after_run string, final_type string"

    def build_field_maps(name: str) -> DataFrame:
        entries = [
            expr
            for field in final_fields[name].values()
            for expr in (lit(field.name), named(field.column))
        ]
        run_no = extract_partition_value(SOURCE_FILE, "run").cast("int").alias("run_no")
        return bronze_dfs[name].select(
            SOURCE_OBJECT, run_no, create_map(*entries).alias("fields")
        )

    empty_df = inline_table(
        spark, [], f"{SOURCE_OBJECT} string, run_no int, fields map<string, string>"
    )
    values = union_all([empty_df, *map(build_field_maps, bronze_dfs)]).select(
        col(SOURCE_OBJECT).alias("object_name"),
        "run_no",
        col("fields")["record_id"].alias("record_id"),
        explode("fields").alias("field_name", "value_text"),
    )
    join_keys = ["object_name", "run_no", "field_name"]
    joined = lookup_join(
        values.dropna(subset="value_text"),
        inline_table(spark, field_types, schema),
        join_keys,
    )
    return joined.select(
        *join_keys[:2],
        "record_id",
        "field_name",
        "type_after_run",
        "final_type",
        "value_text",
    )


def _filter_incomplete(versions: DataFrame) -> DataFrame:
    has_missing_field = col("lead_source").isNull() | col("amount").isNull()
    return versions.filter((col("object_name") == OPPORTUNITY) & has_missing_field)
