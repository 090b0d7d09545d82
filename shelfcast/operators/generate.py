"""Synthetic sales with known effects, and reproducible sampling of series.

Every random value is a keyed draw (``functions.columns.keyed_uniform``): a pure function of
the seed, a purpose label and the row's keys. A table generated on 8 threads or on 1000
executors is therefore the same, and a retried task regenerates exactly its own rows.

Demand of a (SKU, store) on day d is multiplicative:
``base_demand * store_factor * (1 + 0.0003 t) * (1 + 0.3 sin(2 pi doy / 365))
* (1 + 0.2 sin(2 pi dow / 7)) * (1.5 if promotion) * (1.4 if holiday) * noise``
with t = days since the start, promotions on 8% of days, noise ~ N(1, 0.05), and units the
demand truncated at 0. Prices are U[5, 150) to 2 decimals and do not affect demand.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import SERIES_KEYS, holiday_flag, keyed_normal, keyed_uniform, weekday0

# The five product categories, in the order the generator indexes them.
CATEGORIES = ["Electronics", "Apparel", "Food", "Home", "Sports"]

PROMO_PROBABILITY = 0.08
PROMO_LIFT = 1.5
HOLIDAY_LIFT = 1.4
TREND_PER_DAY = 0.0003
YEARLY_AMPLITUDE = 0.3
WEEKLY_AMPLITUDE = 0.2
NOISE_SD = 0.05
BASE_DEMAND_RANGE = (30.0, 200.0)
STORE_FACTOR_RANGE = (0.6, 1.4)
PRICE_RANGE = (5.0, 150.0)


def date_spine(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day from start to end, both included."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date"))


def _uniform(seed, purpose, lo, hi, *keys):
    return F.lit(lo) + F.lit(hi - lo) * keyed_uniform(seed, purpose, *keys)


def build_catalog(spark: SparkSession, n_skus: int = 1200, n_stores: int = 12, seed: int = 42
                  ) -> tuple[DataFrame, DataFrame]:
    """SKU dimension (sku_id, category, base_demand) and store dimension (store_id)."""
    cats = F.array(*[F.lit(c) for c in CATEGORIES])
    skus = spark.range(1, n_skus + 1).select(F.format_string("SKU_%04d", F.col("id")).alias("sku_id"))
    pick = (F.floor(keyed_uniform(seed, "category", "sku_id") * len(CATEGORIES)) + 1).cast("int")
    skus = skus.select("sku_id", F.element_at(cats, pick).alias("category"),
                       _uniform(seed, "base_demand", *BASE_DEMAND_RANGE, "sku_id").alias("base_demand"))
    stores = spark.range(1, n_stores + 1).select(F.format_string("STORE_%02d", F.col("id")).alias("store_id"))
    return skus, stores


def with_base_demand(products: DataFrame, seed: int = 42) -> DataFrame:
    """The SKU dimension of existing products (sku_id, category): a drawn category where none is known, and a base demand."""
    cats = F.array(*[F.lit(c) for c in CATEGORIES])
    drawn = F.element_at(cats, (F.floor(keyed_uniform(seed, "category", "sku_id") * len(CATEGORIES)) + 1).cast("int"))
    return products.select("sku_id", F.coalesce("category", drawn).alias("category"),
                           _uniform(seed, "base_demand", *BASE_DEMAND_RANGE, "sku_id").alias("base_demand"))


def pick_per_group(df: DataFrame, group: str, item: str, n: int, seed: int, purpose: str) -> DataFrame:
    """Exactly n distinct items per group (all if fewer), by a keyed draw per (group, item)."""
    draw = keyed_uniform(seed, purpose, group, item)
    w = Window.partitionBy(group).orderBy(draw, F.col(item))
    return df.withColumn("pick_rank", F.row_number().over(w)).where(F.col("pick_rank") <= n)


def distinct_places(of: Column, n: int, seed: int, purpose: str, *keys: str) -> Column:
    """``n`` different numbers from 0 to ``of`` - 1 (all if fewer), ascending, drawn by the keys.

    Each number is drawn among those left and moved past the ones already taken, so nothing is drawn twice and no
    list of all numbers is needed.
    """
    def draw(taken: Column, turn: Column) -> Column:
        among_left = F.floor(keyed_uniform(seed, purpose, *keys, turn) * (of - turn)).cast("int")
        place = F.aggregate(taken, among_left, lambda p, t: F.when(p >= t, p + 1).otherwise(p))
        return F.array_sort(F.concat(taken, F.array(place)))

    turns = F.filter(F.sequence(F.lit(0), F.lit(n - 1)), lambda turn: turn < of)
    return F.aggregate(turns, F.array().cast("array<int>"), draw)


def assign_series(skus: DataFrame, stores: DataFrame, stores_per_sku: int = 3, seed: int = 42) -> DataFrame:
    """Each SKU sold at ``stores_per_sku`` stores drawn anew per SKU, with a per-pair store factor.

    Only the chosen pairs are made. The list of a chain's stores is one small row that every SKU sees.
    """
    listed = stores.agg(F.array_sort(F.collect_set("store_id")).alias("_stores"))
    places = distinct_places(F.size("_stores"), stores_per_sku, seed, "store_pick", "sku_id")
    chosen = skus.crossJoin(listed).withColumn("_place", F.explode(places)).withColumn(
        "store_id", F.element_at("_stores", F.col("_place") + 1)).drop("_stores", "_place")
    return chosen.withColumn("store_factor", _uniform(seed, "store_factor", *STORE_FACTOR_RANGE, "sku_id", "store_id"))


def _synthesize(days: DataFrame, origin, seed: int) -> DataFrame:
    """Sales rows for series-day rows (base_demand, store_factor, category, date) by the demand formula."""
    t = F.datediff("date", origin).cast("double")
    doy = F.dayofyear("date").cast("double")
    dow = weekday0("date").cast("double")
    keys = ("sku_id", "store_id", "date")
    promo = (keyed_uniform(seed, "promotion", *keys) < PROMO_PROBABILITY).cast("int")
    hol = holiday_flag("date")
    noise = F.lit(1.0) + F.lit(NOISE_SD) * keyed_normal(seed, "noise", *keys)
    demand = (F.col("base_demand") * F.col("store_factor") * (F.lit(1.0) + F.lit(TREND_PER_DAY) * t)
              * (F.lit(1.0) + F.lit(YEARLY_AMPLITUDE) * F.sin(F.lit(2 * math.pi / 365) * doy))
              * (F.lit(1.0) + F.lit(WEEKLY_AMPLITUDE) * F.sin(F.lit(2 * math.pi / 7) * dow))
              * F.when(promo == 1, F.lit(PROMO_LIFT)).otherwise(F.lit(1.0))
              * F.when(hol == 1, F.lit(HOLIDAY_LIFT)).otherwise(F.lit(1.0)) * noise)
    price = F.rint(_uniform(seed, "price", *PRICE_RANGE, *keys) * F.lit(100.0)) / F.lit(100.0)
    return days.select(
        "date", "sku_id", "store_id", "category",
        F.greatest(F.lit(0).cast("long"), demand.cast("long")).alias("units_sold"),
        promo.alias("is_promotion"), hol.alias("is_holiday"), price.alias("unit_price"),
        F.to_timestamp(F.date_add("date", 1)).alias("loaded_at"),
    )


def spread(series: DataFrame) -> DataFrame:
    """The series dealt over as many tasks as the session's shuffles have.

    A table of series is small, so Spark would read it in one task, which then had to make all of their days.
    """
    tasks = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return series.repartition(tasks, *SERIES_KEYS)


def generate_sales(series: DataFrame, start: str, end: str, seed: int = 42) -> DataFrame:
    """Daily sales rows for every series (sku_id, store_id, category, base_demand, store_factor).

    Days come from ``explode(sequence(start, end))`` per series, so the table grows with the
    series count and is generated in parallel by every task.
    """
    days = spread(series).select("*", F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date"))
    return _synthesize(days, F.lit(start).cast("date"), seed)


def calibrated_series(history: DataFrame) -> DataFrame:
    """Series parameters taken from a real history: category and base demand per SKU.

    base_demand is the SKU's mean daily units over its series; store_factor is the series' mean
    relative to the SKU mean (all per-key aggregates, no single-task step).
    """
    per_series = history.groupBy(*SERIES_KEYS).agg(
        F.avg("units_sold").alias("series_mean"), F.max("category").alias("category"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    w = Window.partitionBy("sku_id")
    sku_mean = F.avg("series_mean").over(w)
    return per_series.select(
        *SERIES_KEYS, F.coalesce("category", F.max("category").over(w), F.lit(CATEGORIES[0])).alias("category"),
        sku_mean.alias("base_demand"),
        F.when(sku_mean > 0, F.col("series_mean") / sku_mean).otherwise(F.lit(1.0)).alias("store_factor"),
        "first_date", "last_date")


def generate_like(history: DataFrame, seed: int = 42) -> DataFrame:
    """A synthetic table with the same series and day spans as ``history`` and known effects."""
    params = calibrated_series(history)
    days = spread(params).select("*", F.explode(F.sequence("first_date", "last_date")).alias("date"))
    return _synthesize(days, F.col("first_date"), seed)


def sample_series(history: DataFrame, n_skus: int = 50, stores_per_sku: int = 3, seed: int = 42) -> DataFrame:
    """Exactly n_skus distinct SKUs (all if fewer) and, for each, up to stores_per_sku of its stores.

    SKUs are drawn by the smallest keyed draws: a top-n that Spark computes per partition and
    merges (only n rows per partition move). Stores are then ranked per SKU.
    """
    skus = history.select("sku_id").distinct()
    chosen = (skus.withColumn("draw", keyed_uniform(seed, "sku_pick", "sku_id"))
              .orderBy("draw", "sku_id").limit(n_skus).select("sku_id"))
    series = history.select(*SERIES_KEYS).distinct().join(chosen, "sku_id", "left_semi")
    picked = pick_per_group(series, "sku_id", "store_id", stores_per_sku, seed, "store_pick")
    return picked.select(*SERIES_KEYS, F.col("pick_rank").cast("int").alias("store_rank"))
