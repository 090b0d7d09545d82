"""Inputs shared by the jobs, derived from the tables folder.

Each helper returns a lazy DataFrame; the optimizer prunes columns and pushes filters
down to the Parquet scans of whichever job uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.ingest import ingest_sales
from shelfcast.operators.models import latest_usable_models, with_mode
from shelfcast.operators.panel import PANEL_COLUMNS, dense_panel
from shelfcast.operators.requests import latest_metrics, normalize_requests
from shelfcast.sources.tables import read_table, stored


def raw_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_sales")


def clean_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_sales(raw_sales(spark, tables_dir))


def panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dense_panel(clean_history(spark, tables_dir))


def stored_panel(spark: SparkSession, tables_dir: str, columns: list[str] = PANEL_COLUMNS) -> DataFrame:
    """The panel written once to the shared checkpoint folder, for jobs that read it twice.

    The loading shuffles are not run a second time. Jobs that name their ``columns`` neither load nor sort the others.
    """
    return stored(panel(spark, tables_dir).select(*columns), "panel")


def spec_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "spec_grid")


def spec(spark: SparkSession, tables_dir: str, spec_id: int) -> DataFrame:
    """The grid's row of one specification."""
    return spec_grid(spark, tables_dir).where(F.col("spec_id") == spec_id)


def registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_versions")


def current_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest usable model per series, with its mode."""
    return with_mode(latest_usable_models(registry(spark, tables_dir)), spec_grid(spark, tables_dir))


def metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_metrics(read_table(spark, tables_dir, "fit_metrics"))


def accepted_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_requests(read_table(spark, tables_dir, "forecast_requests"))
