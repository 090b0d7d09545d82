"""Jobs that load, clean and gap-fill the sales feed.

Each query function takes ``(spark, tables_dir)`` and returns its result DataFrame. The
``*_SQL`` constants state the same results in plain SQL over the raw tables (registered as
views under their table names); the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import norm_key, utc_date
from shelfcast.operators.ingest import invalid_rows, quarantine_report
from shelfcast.operators.panel import PANEL_COLUMNS, write_panel
from shelfcast.plans import common
from shelfcast.session import work_dir
from shelfcast.sources import history_table
from shelfcast.sources.tables import stored

# Clean history in SQL: normalise, drop invalid rows, keep the rows of the latest delivery
# per key and take the largest value of each column among them.
CLEAN_SALES_TEMPLATE = r"""
norm_sales AS (
  SELECT upper(regexp_replace(sku_id, '^\s+|\s+$', '', 'g')) AS sku_id,
         upper(regexp_replace(store_id, '^\s+|\s+$', '', 'g')) AS store_id,
         date,
         upper(substr(regexp_replace(category, '^\s+|\s+$', '', 'g'), 1, 1))
           || lower(substr(regexp_replace(category, '^\s+|\s+$', '', 'g'), 2)) AS category,
         units_sold, is_promotion, unit_price, loaded_at
  FROM {source}
),
valid_sales AS (
  SELECT *, max(loaded_at) OVER (PARTITION BY sku_id, store_id, date) AS last_loaded
  FROM norm_sales
  WHERE sku_id IS NOT NULL AND sku_id <> '' AND store_id IS NOT NULL AND store_id <> ''
    AND units_sold IS NOT NULL AND units_sold >= 0
),
clean_sales AS (
  SELECT sku_id, store_id, date, max(category) AS category, max(units_sold) AS units_sold,
         max(is_promotion) AS is_promotion,
         CASE WHEN month(date) = 12 AND day(date) >= 20 THEN 1 ELSE 0 END AS is_holiday,
         max(unit_price) AS unit_price, max(loaded_at) AS loaded_at
  FROM valid_sales WHERE loaded_at = last_loaded
  GROUP BY sku_id, store_id, date
)"""


def clean_sales_cte(source: str = "daily_sales") -> str:
    """The clean-history CTEs over any relation with the raw sales columns."""
    return CLEAN_SALES_TEMPLATE.replace("{source}", source)


CLEAN_SALES_CTE = clean_sales_cte()

INGEST_DAILY_SALES_SQL = f"WITH {CLEAN_SALES_CTE}\nSELECT * FROM clean_sales"

SALES_QUARANTINE_REPORT_SQL = r"""
WITH n AS (
  SELECT upper(regexp_replace(sku_id, '^\s+|\s+$', '', 'g')) AS s,
         upper(regexp_replace(store_id, '^\s+|\s+$', '', 'g')) AS st, units_sold, date
  FROM daily_sales
), r AS (
  SELECT CASE WHEN s IS NULL OR s = '' OR st IS NULL OR st = '' THEN 'missing_key'
              WHEN units_sold IS NULL THEN 'missing_units'
              WHEN units_sold < 0 THEN 'negative_units' END AS reason, date
  FROM n
)
SELECT reason, count(*)::BIGINT AS row_count, min(date) AS first_date, max(date) AS last_date
FROM r WHERE reason IS NOT NULL GROUP BY reason"""

# Gap filling in SQL: a calendar per series joined to the history; category and price carried
# forward with last_value(... IGNORE NULLS).
DENSE_PANEL_CTE = r"""
spans AS (
  SELECT sku_id, store_id, min(date) AS d0, max(date) AS d1 FROM clean_sales GROUP BY sku_id, store_id
),
days AS (
  SELECT sku_id, store_id, unnest(generate_series(d0, d1, INTERVAL 1 DAY))::DATE AS date FROM spans
),
joined AS (
  SELECT d.sku_id, d.store_id, d.date, c.category, c.units_sold, c.is_promotion, c.is_holiday, c.unit_price,
         c.sku_id IS NULL AS added
  FROM days d LEFT JOIN clean_sales c USING (sku_id, store_id, date)
),
dense_panel AS (
  SELECT sku_id, store_id, date,
         CASE WHEN added THEN last_value(category IGNORE NULLS) OVER w ELSE category END AS category,
         CASE WHEN added THEN 0 ELSE units_sold END::BIGINT AS units_sold,
         CASE WHEN added THEN 0 ELSE is_promotion END::INTEGER AS is_promotion,
         CASE WHEN added THEN (CASE WHEN month(date) = 12 AND day(date) >= 20 THEN 1 ELSE 0 END)
              ELSE is_holiday END::INTEGER AS is_holiday,
         CASE WHEN added THEN last_value(unit_price IGNORE NULLS) OVER w ELSE unit_price END AS unit_price,
         CASE WHEN added THEN 1 ELSE 0 END AS filled
  FROM joined
  WINDOW w AS (PARTITION BY sku_id, store_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

DENSE_SALES_PANEL_SQL = f"WITH {CLEAN_SALES_CTE},\n{DENSE_PANEL_CTE}\nSELECT * FROM dense_panel"

HISTORY_QUARANTINE_ROWS_SQL = r"""
WITH n AS (
  SELECT *, regexp_replace(sku_id, '^\s+|\s+$', '', 'g') AS s, regexp_replace(store_id, '^\s+|\s+$', '', 'g') AS st FROM daily_sales
)
SELECT date, sku_id, store_id, category, units_sold, is_promotion, is_holiday, unit_price, loaded_at,
       CASE WHEN s IS NULL OR s = '' OR st IS NULL OR st = '' THEN 'missing_key'
            WHEN units_sold IS NULL THEN 'missing_units' ELSE 'negative_units' END AS reason
FROM n WHERE s IS NULL OR s = '' OR st IS NULL OR st = '' OR units_sold IS NULL OR units_sold < 0"""

LATE_ARRIVAL_REPORT_SQL = r"""
WITH n AS (
  SELECT upper(regexp_replace(store_id, '^\s+|\s+$', '', 'g')) AS store_id,
         (CAST(timezone('UTC', loaded_at) AS DATE) - date) AS late
  FROM daily_sales
), b AS (
  SELECT store_id, CASE WHEN late <= 1 THEN '0-1' WHEN late <= 7 THEN '2-7' WHEN late <= 30 THEN '8-30'
                        ELSE '31+' END AS band
  FROM n WHERE store_id IS NOT NULL AND store_id <> ''
)
SELECT store_id, band, count(*)::BIGINT AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY store_id) AS share
FROM b GROUP BY store_id, band"""


def ingest_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sales history: one row per SKU, store and day, latest delivery winning.

    The history and the rejected rows are written as tables side by side; the history is read back.
    """
    root = work_dir(spark, "ingest_daily_sales")
    history_table.load_sales(common.raw_sales(spark, tables_dir), f"{root}/history", f"{root}/quarantine")
    return history_table.read_load(spark, f"{root}/history")


def history_quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw rows that the load rejects, as delivered, with the reason; written as a table and read back."""
    rejected = invalid_rows(common.raw_sales(spark, tables_dir)).withColumnRenamed("reject_reason", "reason")
    return stored(rejected, "history_quarantine")


def sales_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw sales rows counted by reason."""
    return quarantine_report(common.raw_sales(spark, tables_dir))


def dense_sales_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gap-filled daily panel of every series, written as a table by buckets of series and read back."""
    path = f"{work_dir(spark, 'dense_sales_panel')}/panel"
    panel = common.panel(spark, tables_dir).select(*PANEL_COLUMNS)
    write_panel(panel, path)
    return spark.read.schema(panel.schema).parquet(path).select(*PANEL_COLUMNS)


LATENESS_BANDS = (("0-1", 1), ("2-7", 7), ("8-30", 30))


def lateness_band(days_late):
    """Lateness band of a row; negative lateness counts as on time."""
    out = F.when(days_late <= 1, F.lit("0-1"))
    for name, upper in LATENESS_BANDS[1:]:
        out = out.when(days_late <= upper, F.lit(name))
    return out.otherwise(F.lit("31+"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late raw rows arrive, per store and lateness band, with each band's share of the store."""
    raw = common.raw_sales(spark, tables_dir)
    rows = raw.select(norm_key("store_id").alias("store_id"),
                      F.datediff(utc_date("loaded_at"), F.col("date")).alias("late"))
    rows = rows.where(F.col("store_id").isNotNull() & (F.col("store_id") != ""))
    counts = rows.groupBy("store_id", lateness_band(F.col("late")).alias("band")).agg(
        F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy("store_id"))
    return counts.select("store_id", "band", "row_count", (F.col("row_count") / total).alias("share"))
