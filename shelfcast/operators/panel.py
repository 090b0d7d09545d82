"""Gap filling: the dense daily panel of every series.

Each series gets one row per day from its first to its last sold day. Days present in
the history keep their values (``filled = 0``); missing days get 0 units, no promotion,
the calendar holiday flag, and the category and price of the latest earlier day where
they are known (``filled = 1``).

Scale notes
-----------
One window pass over the history partitioned by series does everything: ``lead(date)``
finds the next present day and ``last(..., ignorenulls)`` carries category and price
forward; each row then emits its own day and those of the gap after it. There is no
calendar join. The window shuffles on (sku_id, store_id) only, so every downstream
per-series operator (lags, rolling statistics, fits) reuses that partitioning. A series
holds at most one row per day, so no window partition can grow with the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import SERIES_KEYS, holiday_flag

PANEL_COLUMNS = ["sku_id", "store_id", "date", "category", "units_sold", "is_promotion", "is_holiday",
                 "unit_price", "filled"]
DEMAND_COLUMNS = [*SERIES_KEYS, "date", "units_sold", "is_promotion", "is_holiday"]  # all that models are fitted and scored on


def series_window(keys: list[str] = SERIES_KEYS):
    return Window.partitionBy(*keys).orderBy("date")


def dense_panel(history: DataFrame, keys: list[str] = SERIES_KEYS) -> DataFrame:
    """Gap-fill a clean history (one row per day of each series, or of other ``keys``) into a dense panel."""
    w = series_window(keys)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = history.select(
        *keys, "date", "category", "units_sold", "is_promotion", "is_holiday", "unit_price",
        F.lead("date").over(w).alias("next_date"),
        F.last("category", ignorenulls=True).over(upto).alias("category_ff"),
        F.last("unit_price", ignorenulls=True).over(upto).alias("price_ff"),
    )
    until = F.greatest("date", F.date_sub("next_date", 1))
    days = df.withColumn("day", F.explode_outer(F.sequence("date", until)))
    own = F.col("day").eqNullSafe(F.col("date"))
    value = lambda present, missing: F.when(own, present).otherwise(missing)
    return days.select(
        *keys, F.col("day").alias("date"), value(F.col("category"), F.col("category_ff")).alias("category"),
        value(F.col("units_sold").cast("long"), F.lit(0).cast("long")).alias("units_sold"),
        value(F.col("is_promotion").cast("int"), F.lit(0)).alias("is_promotion"),
        value(F.col("is_holiday").cast("int"), holiday_flag("day")).alias("is_holiday"),
        value(F.col("unit_price"), F.col("price_ff")).alias("unit_price"), value(F.lit(0), F.lit(1)).alias("filled"))


def series_bucket(n_buckets: int):
    """A stable bucket of the series key, used to partition stored panels."""
    return F.pmod(F.xxhash64(*SERIES_KEYS), F.lit(n_buckets)).cast("int")


def write_panel(panel: DataFrame, path: str, n_buckets: int = 64) -> None:
    """Store the panel partitioned by a hash bucket of the series key.

    Readers that look up one series prune to one bucket; per-series jobs read whole buckets.
    Neighbouring buckets share a task, and a large bucket is cut into several, so each bucket has few files.
    """
    tasks = int(panel.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (panel.withColumn("series_bucket", series_bucket(n_buckets)).repartitionByRange(tasks, "series_bucket", *SERIES_KEYS)
     .sortWithinPartitions("series_bucket", *SERIES_KEYS, "date")
     .write.mode("overwrite").partitionBy("series_bucket").parquet(path))
