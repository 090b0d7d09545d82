"""Streaming jobs run to completion over the feeds in a tables folder.

Each job reads its feed with ``readStream``, processes everything available
(``availableNow``), stops, and returns its output table read back. State and output live
under a fresh folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.ingest import HISTORY_COLUMNS
from shelfcast.plans import common
from shelfcast.plans.sales import CLEAN_SALES_CTE, INGEST_DAILY_SALES_SQL
from shelfcast.session import work_dir
from shelfcast.sources import history_table
from shelfcast.sources.tables import table_path
from shelfcast.streaming import requests as rq
from shelfcast.streaming import sales as ss

STREAM_SALES_UPSERT_SQL = INGEST_DAILY_SALES_SQL

STREAM_STORE_DAILY_TOTALS_SQL = f"""WITH {CLEAN_SALES_CTE}
SELECT store_id, date, sum(units_sold)::BIGINT AS units, count(DISTINCT sku_id)::BIGINT AS skus
FROM clean_sales GROUP BY store_id, date"""

STREAM_LATE_ROWS_ALERT_SQL = r"""
SELECT upper(regexp_replace(sku_id, '^\s+|\s+$', '', 'g')) AS sku_id,
       upper(regexp_replace(store_id, '^\s+|\s+$', '', 'g')) AS store_id, date,
       loaded_at, units_sold, (CAST(timezone('UTC', loaded_at) AS DATE) - date)::INTEGER AS days_late
FROM daily_sales WHERE (CAST(timezone('UTC', loaded_at) AS DATE) - date) > 7"""

ALERT_SCHEMA = "sku_id string, store_id string, date date, loaded_at timestamp, units_sold bigint, days_late int"
ANSWER_SCHEMA = ("sku_id string, store_id string, horizon_days int, step int, date date, predicted_units bigint, "
                 "lower_ci bigint, upper_ci bigint, mape_historical double, model string")


def stream_late_rows_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for raw sales rows delivered more than 7 days after their date."""
    root = work_dir(spark, "stream_late_rows_alert")
    q = ss.late_rows_alert(ss.read_feed(spark, table_path(tables_dir, "daily_sales")), f"{root}/alerts",
                           f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{root}/alerts")


def stream_sales_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean history maintained from the sales feed read as a stream."""
    root = work_dir(spark, "stream_sales_upsert")
    q = ss.upsert_history(ss.read_feed(spark, table_path(tables_dir, "daily_sales")), f"{root}/history",
                          f"{root}/quarantine", f"{root}/checkpoint")
    q.awaitTermination()
    return history_table.read_history(spark, f"{root}/history").select(*HISTORY_COLUMNS)


def stream_store_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily units and distinct SKUs per store, kept current from the sales stream."""
    root = work_dir(spark, "stream_store_daily_totals")
    q = ss.store_daily_totals(ss.read_feed(spark, table_path(tables_dir, "daily_sales")), f"{root}/history",
                              f"{root}/totals", f"{root}/quarantine", f"{root}/checkpoint")
    q.awaitTermination()
    return ss.read_totals(spark, f"{root}/totals")


def stream_request_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast answers for the request feed read as a stream."""
    root = work_dir(spark, "stream_request_forecasts")
    q = rq.serve_requests(rq.read_requests(spark, table_path(tables_dir, "forecast_requests")),
                          common.current_models(spark, tables_dir), common.metrics(spark, tables_dir),
                          f"{root}/answers", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(ANSWER_SCHEMA).parquet(f"{root}/answers")
