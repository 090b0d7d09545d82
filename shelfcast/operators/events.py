"""Events in the sales panel: stretches of days without stock, and what promotions achieved.

Scale notes
-----------
Runs are found with windows over the panel's series partitioning and one aggregate on it, so a series' history is
read once. Promotions meet the panel on (series, date): each covered series of a promotion becomes one row for each
of its days and the weeks around it, which is far less than the series' history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import SERIES_KEYS, safe_div

MIN_LOST_UNITS = 5
PRIOR_DAYS = 28
AFTER_DAYS = 7


def stockout_runs(panel: DataFrame, min_lost: float = MIN_LOST_UNITS, prior_days: int = PRIOR_DAYS) -> DataFrame:
    """Unbroken runs of days without sales in which a series would have sold ``min_lost`` units or more.

    The loss is what the series sold a day in the ``prior_days`` before the run, times the run's days; runs with
    fewer days before them are left out. So are runs without a single reported day: those are missing data.
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    days = panel.select(
        *SERIES_KEYS, "date", "units_sold", "filled",
        # Days without sales that follow the same number of days with sales form a run.
        F.count_if(F.col("units_sold") != 0).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("run"),
        F.sum("units_sold").over(w.rowsBetween(-prior_days, -1)).alias("prior_units"),
        (F.row_number().over(w) - 1).alias("days_before"),
        F.max("date").over(Window.partitionBy(*SERIES_KEYS)).alias("series_end"))
    runs = days.where("units_sold = 0").groupBy(*SERIES_KEYS, "run").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count("*").alias("days"),
        F.count_if(F.col("filled") == 0).alias("reported_days"), F.min_by("prior_units", "date").alias("prior_units"),
        F.min("days_before").alias("days_before"), F.max("series_end").alias("series_end"))
    lost = F.col("prior_units") * F.col("days") / F.lit(float(prior_days))
    return runs.withColumn("lost_units", lost).where(
        (F.col("days_before") >= prior_days) & (F.col("lost_units") >= min_lost) & (F.col("reported_days") > 0)).select(
        *SERIES_KEYS, "first_day", "last_day", "days", "reported_days", "prior_units", "lost_units",
        (F.col("last_day") == F.col("series_end")).cast("int").alias("still_open"))


def promotion_results(covered: DataFrame, panel: DataFrame, prior_days: int = PRIOR_DAYS,
                      after_days: int = AFTER_DAYS) -> DataFrame:
    """Units of each finished promotion against the usual units of its series, during it and in the week after.

    ``covered`` has a row for each series of a promotion (``features.covered_series``). A series' usual units are its
    mean over the days without promotion in the ``prior_days`` before; series without such a day, or
    without a day in the promotion, are left out. Overlapping promotions each count in full.
    """
    history_end = panel.agg(F.max("date").alias("history_end"))
    finished = covered.distinct().crossJoin(F.broadcast(history_end)).where(F.col("end_date") <= F.col("history_end")).drop("history_end")
    around = F.sequence(F.date_sub("start_date", prior_days), F.date_add("end_date", after_days))
    days = finished.select("*", F.explode(around).alias("date")).join(
        panel.select(*SERIES_KEYS, "date", "units_sold", "is_promotion"), SERIES_KEYS + ["date"])
    before, after = F.col("date") < F.col("start_date"), F.col("date") > F.col("end_date")
    usual = before & (F.coalesce("is_promotion", F.lit(0)) == 0)
    units = lambda when: F.coalesce(F.sum(F.when(when, F.col("units_sold"))), F.lit(0))
    per_series = days.groupBy("promo_id", *SERIES_KEYS).agg(
        F.max("discount_pct").alias("discount_pct"), F.avg(F.when(usual, F.col("units_sold"))).alias("usual"),
        F.count_if(~before & ~after).alias("days"), units(~before & ~after).alias("units"),
        F.count_if(after).alias("days_after"), units(after).alias("units_after"))
    total = per_series.where(F.col("usual").isNotNull() & (F.col("days") > 0)).groupBy("promo_id", "sku_id").agg(
        F.max("discount_pct").alias("discount_pct"), F.count("*").alias("series"), F.sum("days").alias("days"),
        F.sum("units").alias("units"), F.sum(F.col("usual") * F.col("days")).alias("baseline_units"),
        F.sum("units_after").alias("units_after"), F.sum(F.col("usual") * F.col("days_after")).alias("baseline_after"))
    return total.select("promo_id", "sku_id", "discount_pct", "series", "days", "units", "baseline_units",
                        safe_div(F.col("units"), F.col("baseline_units")).alias("uplift"),
                        safe_div(F.col("units_after"), F.col("baseline_after")).alias("after_ratio"))
