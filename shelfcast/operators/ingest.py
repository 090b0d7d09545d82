"""Loading the raw daily sales feed into a clean history.

The feed holds repeats, restatements, late rows and dirty keys. The clean history has
one row per (sku_id, store_id, date); for each key the rows with the greatest
``loaded_at`` win and, among those, each column takes its largest non-null value.

Scale notes
-----------
Raw rows go to their series and are sorted by day and delivery, latest first. One window pass then takes
the largest values among the rows of one delivery and keeps the first row of each day. There is one shuffle and
one sort: gap filling and other per-series steps then find the rows partitioned and in order.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import SERIES_KEYS, holiday_flag, is_blank, norm_category, norm_key, utc_moment

KEYS = ["sku_id", "store_id", "date"]
HISTORY_COLUMNS = ["sku_id", "store_id", "date", "category", "units_sold", "is_promotion", "is_holiday",
                   "unit_price", "loaded_at"]

NO_DATE = -2 ** 31  # stands for a missing date among days since 1970-01-01

# Reasons a raw sales row is rejected, in the order they are tested.
REASON_MISSING_KEY = "missing_key"
REASON_MISSING_UNITS = "missing_units"
REASON_NEGATIVE_UNITS = "negative_units"


def normalize_sales(raw: DataFrame) -> DataFrame:
    """Normalise keys and category; add ``reject_reason`` (null for valid rows)."""
    df = raw.select(
        norm_key("sku_id").alias("sku_id"),
        norm_key("store_id").alias("store_id"),
        "date",
        norm_category("category").alias("category"),
        "units_sold", "is_promotion", "is_holiday", "unit_price", "loaded_at",
    )
    return df.withColumn("reject_reason", reject_reason(F.col("sku_id"), F.col("store_id"), F.col("units_sold")))


def reject_reason(sku: Column, store: Column, units: Column) -> Column:
    """First reason that applies to a (normalised) raw row, else null."""
    return (F.when(is_blank(sku) | is_blank(store), F.lit(REASON_MISSING_KEY))
            .when(units.isNull(), F.lit(REASON_MISSING_UNITS))
            .when(units < 0, F.lit(REASON_NEGATIVE_UNITS)))


def valid_rows(raw: DataFrame) -> DataFrame:
    return normalize_sales(raw).where(F.col("reject_reason").isNull()).drop("reject_reason")


def invalid_rows(raw: DataFrame) -> DataFrame:
    """The rows that the load rejects, as delivered, with ``reject_reason``."""
    reason = reject_reason(norm_key("sku_id"), norm_key("store_id"), F.col("units_sold"))
    return raw.withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull())


def latest_delivery(valid: DataFrame, sections: Collection[str] = ()) -> DataFrame:
    """Resolve normalised valid rows to one row per key: latest delivery, largest values.

    Rows come in the order of their series and days, or first in that of ``sections``: columns that the date alone decides.
    """
    deliveries = Window.partitionBy(*sections, *SERIES_KEYS).orderBy("date", F.desc("loaded_at"))
    together = deliveries.rangeBetween(Window.currentRow, Window.currentRow)
    largest = lambda c: F.max(c).over(together).alias(c)
    day = F.coalesce(F.unix_date("date"), F.lit(NO_DATE))
    rows = valid.select(*sections, "sku_id", "store_id", "date", largest("category"), largest("units_sold"), largest("is_promotion"),
                        largest("unit_price"), "loaded_at", (F.lag(day).over(deliveries) == day).alias("superseded"))
    return rows.where("superseded is not true").select(
        "sku_id", "store_id", "date", "category", "units_sold", "is_promotion", holiday_flag("date").alias("is_holiday"),
        "unit_price", "loaded_at", *sections)


def ingest_sales(raw: DataFrame, sections: dict[str, Column] | None = None) -> DataFrame:
    """The clean sales history of a raw feed, with ``sections`` (see ``latest_delivery``) as further columns."""
    sections = sections or {}
    return latest_delivery(valid_rows(raw).repartition(*SERIES_KEYS).withColumns(sections), sections)


def sales_as_known_at(raw: DataFrame, known_at: str) -> DataFrame:
    """The clean history built only from rows delivered at or before ``known_at`` (UTC)."""
    return ingest_sales(raw.where(F.col("loaded_at") <= utc_moment(known_at)))


def quarantine_report(raw: DataFrame) -> DataFrame:
    """Rejected raw rows counted by reason, with their date range."""
    return (invalid_rows(raw).groupBy(F.col("reject_reason").alias("reason"))
            .agg(F.count(F.lit(1)).alias("row_count"), F.min("date").alias("first_date"),
                 F.max("date").alias("last_date")))
