"""Reports over the model registry: inventory, drift, staleness and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import SERIES_KEYS, series_key
from shelfcast.operators.models import usable_models

STALE_AFTER_DAYS = 7


def model_inventory(models: DataFrame) -> DataFrame:
    """Series with a usable model, with the totals repeated on every row.

    The totals are two global counts joined back as a one-row table.
    """
    keys = models.select(series_key().alias("series_key"), "version", "sku_id")
    totals = keys.agg(F.count(F.lit(1)).alias("total"), F.countDistinct("sku_id").alias("skus_covered"))
    return keys.crossJoin(F.broadcast(totals)).select("series_key", "version", "total", "skus_covered")


def coefficient_drift(model_versions: DataFrame) -> DataFrame:
    """Newest usable model versus the usable one before it, per series.

    Ranking runs in a window partitioned by series; a series holds a handful of versions.
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy(F.col("version").desc(), F.col("trained_on").desc(),
                                                F.col("model_id").desc())
    ranked = usable_models(model_versions).withColumn("rk", F.row_number().over(w)).where(F.col("rk") <= 2)
    new = ranked.where(F.col("rk") == 1).select(*SERIES_KEYS, *[F.col(c).alias(c + "_n") for c in
                                                                ("version", "trained_on", "coef", "spec_id")])
    old = ranked.where(F.col("rk") == 2).select(*SERIES_KEYS, *[F.col(c).alias(c + "_o") for c in
                                                                ("version", "trained_on", "coef", "spec_id")])
    j = new.join(old, SERIES_KEYS, "inner")
    diffs = F.zip_with("coef_n", "coef_o", lambda a, b: F.abs(a - b))
    return j.select(
        *SERIES_KEYS, F.col("version_n").alias("version_new"), F.col("version_o").alias("version_old"),
        F.datediff("trained_on_n", "trained_on_o").alias("days_between"),
        (F.col("coef_n")[0] - F.col("coef_o")[0]).alias("intercept_change"),
        (F.col("coef_n")[18] - F.col("coef_o")[18]).alias("promo_change"),
        (F.col("coef_n")[19] - F.col("coef_o")[19]).alias("holiday_change"),
        F.array_max(diffs).alias("max_abs_change"),
        (F.col("spec_id_n") == F.col("spec_id_o")).cast("int").alias("same_spec"),
    )


def staleness(history: DataFrame, models: DataFrame, as_of: str) -> DataFrame:
    """Per sold series: its last sale, its usable model (if any) and whether it needs retraining."""
    spans = history.groupBy(*SERIES_KEYS).agg(F.min("date").alias("first_date"), F.max("date").alias("last_sale_date"))
    m = models.select(*SERIES_KEYS, "version", "trained_on", "train_end")
    j = spans.join(m, SERIES_KEYS, "left")
    since = F.datediff(F.lit(as_of).cast("date"), F.col("trained_on"))
    unseen = F.when(F.col("train_end").isNull(), F.datediff("last_sale_date", "first_date") + 1).otherwise(
        F.greatest(F.lit(0), F.datediff("last_sale_date", "train_end")))
    status = (F.when(F.col("trained_on").isNull(), F.lit("missing"))
              .when(since >= STALE_AFTER_DAYS, F.lit("stale")).otherwise(F.lit("fresh")))
    return j.select(*SERIES_KEYS, "last_sale_date", "version", "trained_on", since.alias("days_since_training"),
                    unseen.cast("int").alias("unseen_days"), status.alias("status"))


def coverage_by_category(history: DataFrame, models: DataFrame, sku_category: DataFrame) -> DataFrame:
    """Sold versus modelled series and SKUs per catalog category."""
    series = history.select(*SERIES_KEYS).distinct()
    has = models.select(*SERIES_KEYS, F.lit(1).alias("modelled"))
    s = series.join(has, SERIES_KEYS, "left").withColumn("modelled", F.coalesce("modelled", F.lit(0)))
    cats = sku_category.select("sku_id", F.col("category").alias("_cat"))
    s = s.join(cats, "sku_id", "left").withColumn("category", F.coalesce("_cat", F.lit("Unknown")))
    per_sku = s.groupBy("category", "sku_id").agg(F.count(F.lit(1)).alias("n"), F.sum("modelled").alias("m"))
    return per_sku.groupBy("category").agg(
        F.sum("n").cast("long").alias("series_sold"), F.sum("m").cast("long").alias("series_modelled"),
        F.count(F.lit(1)).alias("skus_sold"), F.count_if(F.col("m") > 0).alias("skus_modelled"),
    ).withColumn("share", F.col("series_modelled") / F.col("series_sold"))
