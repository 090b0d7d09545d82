"""First forecasts for a product at a store that never sold it, from what it sold elsewhere just before.

Scale notes
-----------
The panel is first summed up by product and day, and by day. Only these sums meet the listings, on the 28 days before
each begins, so a listing costs 28 small rows whatever the size of the chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import SERIES_KEYS, safe_div

LISTING_DAYS = 28
#: A product's sales elsewhere are weighed against this many days at ``PRIOR_SHARE`` of what the average series sells:
#: most series sell less than the average, which a few large ones lift.
PRIOR_DAYS = 14
PRIOR_SHARE = 0.5


def listings(panel: DataFrame, requests: DataFrame, days: int = LISTING_DAYS) -> DataFrame:
    """Past listings (series that begin over ``days`` after the panel does) and new ones (requested, but never sold).

    A row for each with first_day, its days up to first_day + days - 1, and the units sold on them (null if new).
    """
    ends = panel.agg(F.min("date").alias("panel_start"), F.max("date").alias("panel_end"))
    starts = panel.groupBy(*SERIES_KEYS).agg(F.min("date").alias("first_day"))
    past = starts.crossJoin(F.broadcast(ends)).where(F.datediff("first_day", "panel_start") > days).select(*SERIES_KEYS, "first_day")
    first = panel.join(past, SERIES_KEYS).where(F.datediff("date", "first_day") < days).groupBy(*SERIES_KEYS, "first_day").agg(
        F.count("*").alias("days"), F.sum("units_sold").alias("actual"))
    new = requests.select(*SERIES_KEYS).distinct().join(starts, SERIES_KEYS, "left_anti").crossJoin(F.broadcast(ends)).select(
        *SERIES_KEYS, F.date_add("panel_end", 1).alias("first_day"), F.lit(days).cast("long").alias("days"), F.lit(None).cast("long").alias("actual"))
    return first.unionByName(new)


def listing_forecasts(panel: DataFrame, listed: DataFrame, window: int = LISTING_DAYS) -> DataFrame:
    """Adds ``typical`` (what the average series would sell on the listing's days) and ``forecast`` to listings.

    Both use only the ``window`` days before first_day. Without any sales then, typical is null and forecast 0.
    """
    sums = lambda keys, name: panel.groupBy(*keys, "date").agg(F.sum("units_sold").alias(f"{name}_units"), F.count("*").alias(f"{name}_days"))
    before = listed.select(*SERIES_KEYS, "first_day", F.explode(F.sequence(F.date_sub("first_day", window), F.date_sub("first_day", 1))).alias("date"))
    found = before.join(sums(["sku_id"], "product"), ["sku_id", "date"], "left").join(sums([], "all"), "date", "left")
    known = found.groupBy(*SERIES_KEYS, "first_day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("product_units", "product_days", "all_units", "all_days")])
    average = safe_div(F.col("all_units"), F.col("all_days"))
    rate = (F.col("product_units") + PRIOR_DAYS * PRIOR_SHARE * F.coalesce(average, F.lit(0.0))) / (F.col("product_days") + PRIOR_DAYS)
    return listed.join(known, [*SERIES_KEYS, "first_day"]).select(
        *SERIES_KEYS, "first_day", "days", "actual", (F.col("days") * average).alias("typical"), (F.col("days") * rate).alias("forecast"))
