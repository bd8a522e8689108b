"""The SCD Type 2 product dimension: change tracking rules, undated snapshot merges and CSV export."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from strata.operators.history import IS_CURRENT, Dimension, get_snapshot
from strata.retail import tables
from strata.sources.csv import CsvFeed, overwrite_csv
from strata.storage.dimension import HistoryError, StoredDimension
from strata.storage.warehouse import Warehouse

# Neither a name change alone nor a null value in a snapshot creates a new version.
PRODUCTS = Dimension(
    key="product_id",
    surrogate_key="product_sk",
    attributes=("product_name", "category", "subcategory", "unit_price", "cost_price"),
    tracked=("category", "subcategory", "unit_price", "cost_price"),
    snapshot_date="extract_date",
    line_order="line_id",
    null_safe=False,
)
PRODUCTS_TRACK_ALL_CHANGES = replace(
    PRODUCTS, tracked=PRODUCTS.attributes, null_safe=True
)

EXPORT_FEED = CsvFeed("product_export", tables.PRODUCT_COLUMNS)


def product_history(warehouse: Warehouse) -> StoredDimension:
    """Return the warehouse's product dimension."""
    return StoredDimension(warehouse, tables.PRODUCT_HISTORY, PRODUCTS)


def merge_undated_snapshot(
    warehouse: Warehouse, snapshot: DataFrame, snapshot_date: date
) -> None:
    """Merge a full, undated product snapshot as of ``snapshot_date``, or backfill if no history exists.

    The snapshot has no row order, so duplicates of a product resolve to the row with the greatest attribute values.
    """
    if snapshot.dropna(subset=PRODUCTS.key).isEmpty():
        raise HistoryError(
            "the snapshot lists no product, so merging it would discontinue them all"
        )
    dated_snapshot = snapshot.withColumns(
        {"extract_date": lit(snapshot_date), "line_id": struct(*PRODUCTS.attributes)}
    )
    history = product_history(warehouse)
    if history.merged_through() is None:
        history.backfill(dated_snapshot)
    else:
        history.merge(
            get_snapshot(dated_snapshot, PRODUCTS, snapshot_date), snapshot_date
        )


def export_current_products(
    warehouse: Warehouse, history: DataFrame, export_dir: str
) -> DataFrame:
    """Overwrite the CSV extract of current products under ``export_dir`` and load it into its own table.

    The returned table holds the data as downstream consumers will read it from the files.
    """
    overwrite_csv(
        history.filter(IS_CURRENT).select(*EXPORT_FEED.names()),
        EXPORT_FEED.path(export_dir),
    )
    return warehouse.replace(
        tables.BRONZE_PRODUCT_EXPORT, EXPORT_FEED.read(warehouse.spark, export_dir)
    )
