"""Answering forecast requests: model branch, fallback branch and the shapes built on them.

Scale notes
-----------
Requests and models both grow with the data, so they meet in a shuffle join on the
series keys (adaptive execution turns it into a broadcast at run time only when the
measured side is small). Every request goes through one left join to the models and
takes exactly one branch by whether a model matched, so there is no second join and
no union. Steps are generated with ``explode(sequence(1, h))`` after the join, so the
shuffle moves one row per request, not one per forecast day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import SERIES_KEYS, holiday_flag, keyed_normal, series_key, to_units, trunc_long
from shelfcast.functions.terms import REGRESSOR_SLOTS, TREND_SLOTS, WEEKLY_SLOTS, YEARLY_SLOTS, dot, term_columns
from shelfcast.operators.models import add_prediction
from shelfcast.operators.requests import DEFAULT_MAPE, REQUEST_KEYS

MODEL_LABEL = "trend_seasonal"
FALLBACK_LABEL = "fallback"
DEFAULT_AS_OF = "2026-01-01"

# Fallback curve: a level of 100 units with a 5% daily sine wave (radians), plus noise,
# and a fixed proportional band of 0.83 to 1.17 times the point.
FALLBACK_LEVEL = 100.0
FALLBACK_WAVE = 0.05
FALLBACK_LOWER = 0.83
FALLBACK_UPPER = 1.17
FALLBACK_SEED = 42

FORECAST_COLUMNS = ["sku_id", "store_id", "horizon_days", "step", "date", "predicted_units", "lower_ci",
                    "upper_ci", "mape_historical", "model"]


def _steps(horizon_col: str = "horizon_days"):
    return F.explode(F.sequence(F.lit(1), F.col(horizon_col))).alias("step")


def fallback_values(step, noise):
    """(point, lower, upper) columns of the fallback curve for a step and a noise draw."""
    curve = F.lit(FALLBACK_LEVEL) * (F.lit(1.0) + F.lit(FALLBACK_WAVE) * F.sin((step - 1).cast("double")))
    point = F.greatest(F.lit(0).cast("long"), trunc_long(curve + noise))
    lower = trunc_long(F.lit(FALLBACK_LOWER) * point.cast("double"))
    upper = trunc_long(F.lit(FALLBACK_UPPER) * point.cast("double"))
    return point, lower, upper


def fallback_forecast(requests: DataFrame, as_of: str = DEFAULT_AS_OF, noise_sd: float = 5.0,
                      seed: int = FALLBACK_SEED) -> DataFrame:
    """Placeholder forecasts for accepted requests; history is ignored.

    The noise is a keyed normal draw per (request, step), so it is the same on every run
    with the same seed and independent of partitioning.
    """
    rows = requests.select(*REQUEST_KEYS, _steps())
    noise = F.lit(float(noise_sd)) * keyed_normal(seed, "fallback", "sku_id", "store_id", "horizon_days", "step")
    point, lower, upper = fallback_values(F.col("step"), noise)
    return rows.select(*REQUEST_KEYS, "step", F.date_add(F.lit(as_of).cast("date"), F.col("step")).alias("date"),
                       point.alias("predicted_units"), lower.alias("lower_ci"), upper.alias("upper_ci"),
                       F.lit(DEFAULT_MAPE).alias("mape_historical"))


def _attach(requests: DataFrame, models: DataFrame, metrics: DataFrame) -> DataFrame:
    """Requests left-joined to their series' model and to the metric of their series key."""
    m = models.select(*SERIES_KEYS, "train_start", "train_end", "coef", "sigma", "multiplicative",
                      F.lit(True).alias("has_model"))
    mape = metrics.select("series_key", F.col("mape").alias("_mape"))
    req = requests.select(*REQUEST_KEYS, series_key().alias("series_key"))
    return (req.join(m, SERIES_KEYS, "left")
            .join(mape, "series_key", "left")
            .withColumn("has_model", F.coalesce(F.col("has_model"), F.lit(False))))


def forecast_batch(requests: DataFrame, models: DataFrame, metrics: DataFrame, as_of: str = DEFAULT_AS_OF,
                   noise_sd: float = 5.0, seed: int = FALLBACK_SEED) -> DataFrame:
    """Answer every accepted request from its series' model, or from the fallback curve.

    ``models`` are resolved models with a ``multiplicative`` flag; ``metrics`` has
    series_key and mape.
    """
    return forecast_values(requests, models, metrics, as_of, noise_sd, seed).select(*FORECAST_COLUMNS)


def forecast_values(requests: DataFrame, models: DataFrame, metrics: DataFrame, as_of: str = DEFAULT_AS_OF,
                    noise_sd: float = 5.0, seed: int = FALLBACK_SEED) -> DataFrame:
    """As ``forecast_batch``, with the model's own value ``yhat`` (null for the fallback curve)."""
    rows = _attach(requests, models, metrics).select("*", _steps())
    model_date = F.date_add(F.col("train_end"), F.col("step"))
    fb_date = F.date_add(F.lit(as_of).cast("date"), F.col("step"))
    rows = rows.withColumn("date", F.when(F.col("has_model"), model_date).otherwise(fb_date))
    rows = add_prediction(rows.withColumn("_promo", F.lit(0)).withColumn("_hol", holiday_flag("date")),
                          promo="_promo", holiday="_hol")
    noise = F.lit(float(noise_sd)) * keyed_normal(seed, "fallback", "sku_id", "store_id", "horizon_days", "step")
    fb_point, fb_lower, fb_upper = fallback_values(F.col("step"), noise)
    has = F.col("has_model")
    return rows.select(
        *REQUEST_KEYS, "step", "date", F.when(has, F.col("yhat")).alias("yhat"),
        F.when(has, to_units("yhat")).otherwise(fb_point).alias("predicted_units"),
        F.when(has, to_units("yhat_lower")).otherwise(fb_lower).alias("lower_ci"),
        F.when(has, to_units("yhat_upper")).otherwise(fb_upper).alias("upper_ci"),
        F.when(has, F.coalesce(F.col("_mape"), F.lit(DEFAULT_MAPE))).otherwise(F.lit(DEFAULT_MAPE))
        .alias("mape_historical"),
        F.when(has, F.lit(MODEL_LABEL)).otherwise(F.lit(FALLBACK_LABEL)).alias("model"),
    )


def model_forecast(requests: DataFrame, models: DataFrame, metrics: DataFrame,
                   promo_plan: DataFrame | None = None) -> DataFrame:
    """Model-branch forecasts only; with a promotion plan, planned days use is_promotion = 1."""
    rows = _attach(requests, models, metrics).where(F.col("has_model")).select("*", _steps())
    rows = rows.withColumn("date", F.date_add(F.col("train_end"), F.col("step")))
    if promo_plan is None:
        rows = rows.withColumn("planned_promotion", F.lit(0))
    else:
        plan = promo_plan.select(*SERIES_KEYS, "date", F.lit(1).alias("planned_promotion"))
        rows = (rows.join(plan, SERIES_KEYS + ["date"], "left")
                .withColumn("planned_promotion", F.coalesce(F.col("planned_promotion"), F.lit(0))))
    rows = add_prediction(rows.withColumn("_hol", holiday_flag("date")), promo="planned_promotion", holiday="_hol")
    return rows.select(
        *REQUEST_KEYS, "step", "date", "planned_promotion",
        to_units("yhat").alias("predicted_units"), to_units("yhat_lower").alias("lower_ci"),
        to_units("yhat_upper").alias("upper_ci"),
        F.coalesce(F.col("_mape"), F.lit(DEFAULT_MAPE)).alias("mape_historical"),
    )


def longest_horizon_requests(requests: DataFrame) -> DataFrame:
    """One request per series: the one with the longest horizon."""
    return requests.groupBy(*SERIES_KEYS).agg(F.max("horizon_days").alias("horizon_days"))


def response_documents(forecasts: DataFrame) -> DataFrame:
    """One response per request: its points in date order, plus the JSON document.

    A request's points are bounded by its horizon, so collecting them never gathers an
    unbounded group.
    """
    point = F.struct(F.date_format("date", "yyyy-MM-dd").alias("date"), "predicted_units", "lower_ci", "upper_ci")
    grouped = (forecasts.groupBy(*REQUEST_KEYS, "mape_historical", "model")
               .agg(F.sort_array(F.collect_list(point)).alias("forecasts")))
    doc = F.to_json(F.struct("sku_id", "store_id", "horizon_days", "forecasts", "mape_historical", "model"))
    return grouped.select(*REQUEST_KEYS, "forecasts", "mape_historical", "model", doc.alias("response"))


def decompose(models: DataFrame, horizon: int = 30) -> DataFrame:
    """Per model and step: trend, weekly, yearly and regressor parts and their total."""
    rows = models.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    rows = rows.withColumn("date", F.date_add(F.col("train_end"), F.col("step")))
    terms = term_columns("date", "train_start", "train_end", F.lit(0), holiday_flag("date"))
    trend, weekly = dot("coef", terms, TREND_SLOTS), dot("coef", terms, WEEKLY_SLOTS)
    yearly, regs = dot("coef", terms, YEARLY_SLOTS), dot("coef", terms, REGRESSOR_SLOTS)
    out = rows.select(*SERIES_KEYS, "step", "date", trend.alias("trend"), weekly.alias("weekly"),
                      yearly.alias("yearly"), regs.alias("regressors"), "multiplicative")
    out = out.withColumn("total", F.col("trend") + F.col("weekly") + F.col("yearly") + F.col("regressors"))
    return out.select(*SERIES_KEYS, "step", "date", "trend", "weekly", "yearly", "regressors", "total",
                      F.when(F.col("multiplicative"), F.expm1("total")).otherwise(F.col("total")).alias("forecast"))


def forecast_detail(decomposed: DataFrame) -> DataFrame:
    """Dashboard export rows: dates as text and values rounded to one decimal.

    Rounding is ``rint(x * 10) / 10`` (half to even on the scaled binary value), so a total of
    the rounded daily values can be rebuilt exactly from the exported file.
    """
    forecast = F.greatest(F.lit(0.0), F.col("forecast"))
    band_lower, band_upper = forecast * F.lit(0.82), forecast * F.lit(1.18)
    return decomposed.select(*SERIES_KEYS, F.date_format("date", "yyyy-MM-dd").alias("Date"),
                             round1(forecast).alias("Forecast (units)"),
                             round1(band_lower).alias("Lower Bound"), round1(band_upper).alias("Upper Bound"))


def round1(x):
    return F.rint(x * F.lit(10.0)) / F.lit(10.0)


def write_forecasts(forecasts: DataFrame, path: str) -> None:
    """Store forecasts partitioned by forecast date (replacing the target's content).

    Neighbouring dates share a task, and a large date is cut into several, so each date has few files.
    """
    tasks = int(forecasts.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a fixed number stays parallel for few rows
    (forecasts.repartitionByRange(tasks, "date", *REQUEST_KEYS).sortWithinPartitions("date", *REQUEST_KEYS, "step")
     .write.mode("overwrite").partitionBy("date").parquet(path))

