"""Which series matter most and which are hard to forecast: revenue classes and demand patterns.

Scale notes
-----------
A series' place in the order of revenue needs the revenue of all series ahead of it. The series are range-partitioned
by revenue, summed up within each partition, and shifted by the totals of the partitions before; only one row for
each partition meets in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import SERIES_KEYS, safe_div
from shelfcast.sources.tables import stored

# Limits between the demand patterns: mean days between sales, and squared variation of the units sold.
REGULAR_INTERVAL = 1.32
STEADY_CV2 = 0.49
# Share of all revenue ahead of a series up to which it belongs to class A or B.
CLASS_A_SHARE = 0.8
CLASS_B_SHARE = 0.95


def running_share(df: DataFrame, value: str, order: list[Column], name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over all rows ahead in ``order``, as a share of the whole sum (0 if that is 0)."""
    placed = stored(df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "running_share")
    ahead = F.coalesce(F.sum(value).over(Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    parts = placed.groupBy("part").agg(F.sum(value).alias("part_sum"))
    every = Window.partitionBy()
    starts = parts.select("part", F.coalesce(F.sum("part_sum").over(every.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("start"),
                          F.sum("part_sum").over(every).alias("whole"))
    return (placed.withColumn("ahead", ahead).join(starts, "part")
            .withColumn(name, F.coalesce(safe_div(F.col("start") + F.col("ahead"), F.nullif(F.col("whole"), F.lit(0.0))), F.lit(0.0)))
            .drop("part", "ahead", "start", "whole"))


def demand_segments(panel: DataFrame) -> DataFrame:
    """Each series' demand pattern, revenue, and class by its place in the order of revenue."""
    sold = F.when(F.col("units_sold") > 0, F.col("units_sold").cast("double"))
    revenue = F.when(F.col("filled") == 0, F.col("units_sold") * F.col("unit_price"))
    series = panel.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("days"), F.count(sold).alias("sold_days"), F.avg(sold).alias("mean"), F.var_pop(sold).alias("variance"),
        F.coalesce(F.sum(revenue), F.lit(0.0)).alias("revenue"))
    shaped = series.select(*SERIES_KEYS, safe_div(F.col("days"), F.col("sold_days")).alias("demand_interval"),
                           (F.col("variance") / (F.col("mean") * F.col("mean"))).alias("cv2"), "revenue")
    regular, steady = F.col("demand_interval") < REGULAR_INTERVAL, F.col("cv2") < STEADY_CV2
    pattern = (F.when(F.col("cv2").isNull(), "none").when(regular & steady, "smooth").when(regular, "erratic")
               .when(steady, "intermittent").otherwise("lumpy"))
    shared = running_share(shaped, "revenue", [F.desc("revenue"), F.asc("sku_id"), F.asc("store_id")], "share_before")
    revenue_class = F.when(F.col("share_before") < CLASS_A_SHARE, "A").when(F.col("share_before") < CLASS_B_SHARE, "B").otherwise("C")
    return shared.select(*SERIES_KEYS, "demand_interval", "cv2", pattern.alias("pattern"), "revenue", "share_before",
                         revenue_class.alias("revenue_class"))
