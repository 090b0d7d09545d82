"""The clean sales history as a Parquet table that grows by windows of deliveries.

Each merge adds the window's own rows, resolved to one per key, as partitions of their own and touches
nothing that is stored; reading resolves each key over all windows, in the months that more than one window has rows of.
So a late row costs one row, and a merge that is cut short leaves the table as it was and can be repeated. A full load
starts the table anew.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.ingest import HISTORY_COLUMNS, ingest_sales, invalid_rows, latest_delivery
from shelfcast.sources.tables import DAILY_SALES

PARTITION_COLUMN = "sales_month"
WINDOW_COLUMN = "delivery_window"
_HISTORY_SCHEMA = ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in DAILY_SALES.fields if f.name in HISTORY_COLUMNS)


def month_of_sale() -> Column:
    return F.date_format(F.trunc("date", "month"), "yyyy-MM")


def rows_to_store(history: DataFrame, window_id: str) -> DataFrame:
    """A window's rows in the table's order. A history that already has its months, and comes in that order, is not sorted again."""
    month = F.col(PARTITION_COLUMN) if PARTITION_COLUMN in history.columns else month_of_sale().alias(PARTITION_COLUMN)
    rows = history.select(*HISTORY_COLUMNS, month, F.lit(window_id).alias(WINDOW_COLUMN))
    return rows.sortWithinPartitions(PARTITION_COLUMN, "sku_id", "store_id", "date")


def write_history(history: DataFrame, path: str, window_id: str | None = None) -> None:
    """Replace the table with ``history``, or only one window's rows; a rerun on the same input writes the same table."""
    (rows_to_store(history, window_id or "initial").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic" if window_id else "static")
     .partitionBy(WINDOW_COLUMN, PARTITION_COLUMN).parquet(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (through the Hadoop file system of the path)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def read_history(spark: SparkSession, path: str, months: list[str] | None = None) -> DataFrame:
    """The history (of some months), one row per key; an empty table when the folder does not exist yet."""
    schema = _HISTORY_SCHEMA + f", {WINDOW_COLUMN} string, {PARTITION_COLUMN} string"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).select(*HISTORY_COLUMNS)
    stored = spark.read.schema(schema).parquet(path)
    if months is not None:
        stored = stored.where(F.col(PARTITION_COLUMN).isin(months))
    resolved = F.coalesce(F.col(PARTITION_COLUMN).isin(_months_of_one_window(stored)), F.lit(False))
    return stored.where(resolved).select(*HISTORY_COLUMNS).unionByName(latest_delivery(stored.where(~resolved)).select(*HISTORY_COLUMNS))


def _months_of_one_window(stored: DataFrame) -> list[str]:
    """The months that only one window has rows of. A window has one row per key, so these months are resolved as they are."""
    windows = defaultdict(set)
    for file in stored.inputFiles():
        window, month = file.split("/")[-3:-1]
        windows[month.removeprefix(f"{PARTITION_COLUMN}=")].add(window)
    return sorted(month for month, found in windows.items() if len(found) == 1)


def read_load(spark: SparkSession, path: str) -> DataFrame:
    """The history of a table that holds a single full load, whose rows need no resolving."""
    return spark.read.schema(_HISTORY_SCHEMA + f", {WINDOW_COLUMN} string, {PARTITION_COLUMN} string").parquet(path).select(*HISTORY_COLUMNS)


def load_sales(raw: DataFrame, history_path: str, quarantine_path: str) -> None:
    """Full load: clean history table plus the quarantined rows with their reason."""
    write_history(ingest_sales(raw, {PARTITION_COLUMN: month_of_sale()}), history_path)
    invalid_rows(raw).write.mode("overwrite").parquet(quarantine_path)


def merge_window(new_raw: DataFrame, history_path: str, quarantine_path: str, window_id: str) -> None:
    """Upsert a window of raw deliveries into the history table by key.

    Invalid rows of the window go to ``quarantine_path/window=<window_id>``. A rerun of the same window replaces
    the window's own rows, and leaves the table as it is.
    """
    invalid_rows(new_raw).write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}/window={window_id}")
    write_history(ingest_sales(new_raw, {PARTITION_COLUMN: month_of_sale()}), history_path, window_id)
