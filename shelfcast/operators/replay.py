"""Replay of weekly retraining: what fresh models would have gained over models left alone.

Every week is forecast from the sales known on its first morning, so late deliveries and corrections count only from the
week after they came.

Scale notes
-----------
The feed is read once, not once a week. Its rows are resolved per key and week of arrival; a running maximum over the few
arrivals of a key then gives each version of a day and the weeks for which it held. Each series' versions then form one
row, from which tasks make the training days of every week in turn, so no day is copied for each week in Spark.
"""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import SERIES_KEYS, holiday_flag, to_units
from shelfcast.operators.evaluate import mape_expr
from shelfcast.operators.ingest import KEYS, valid_rows
from shelfcast.operators.models import add_prediction, fit_sets, with_mode
from shelfcast.sources.tables import stored

RETRAIN_HOUR = 6  # UTC, on the first day of each week
_HOUR = 3_600_000_000  # microseconds
_WEEK = 7 * 24 * _HOUR
VERSION_FIELDS = ["day", "units_sold", "is_promotion", "since", "until"]


def week_start(first_day: datetime.date, week: str = "week"):
    return F.date_add(F.lit(first_day), 7 * (F.col(week) - 1))


def known_versions(raw: DataFrame, first_day: datetime.date, weeks: int) -> DataFrame:
    """Each version of a day's sales with the weeks, ``since`` to ``until`` (from 1), whose models are trained on it."""
    first_run = (first_day - datetime.date(1970, 1, 1)).days * 24 * _HOUR + RETRAIN_HOUR * _HOUR
    arrival = F.expr(f"cast(greatest(1, 1 + (unix_micros(loaded_at) - {first_run} + {_WEEK - 1}) div {_WEEK}) as int)")
    values = ["units_sold", "is_promotion"]
    arrived = (valid_rows(raw).withColumn("since", arrival).where(F.col("since") <= weeks).select(*KEYS, "since", "loaded_at", *values)
               .repartition(*SERIES_KEYS)
               .groupBy(*KEYS, "since").agg(*[F.max(F.struct("loaded_at", c)).alias(c) for c in values]))
    versions = Window.partitionBy(*KEYS).orderBy("since")
    until = F.coalesce(F.lead("since").over(versions) - 1, F.lit(weeks))
    return arrived.select(*KEYS, "since", until.alias("until"), *[F.max(c).over(versions)[c].alias(c) for c in values])


def known_by_week(raw: DataFrame, first_day: datetime.date, weeks: int) -> DataFrame:
    """The clean history as known when each week's models are trained: a row for each week (from 1), series and day."""
    return known_versions(raw, first_day, weeks).select(
        *KEYS, "units_sold", "is_promotion", holiday_flag("date").alias("is_holiday"), F.explode(F.sequence("since", "until")).alias("week"))


def _weekly_sets(first_day: int, weeks: int):
    """Makes the gap-filled training days of each week from the versions of each series' days."""
    def expand(series: pd.DataFrame) -> pd.DataFrame:
        found = []
        for row, (day, units, promo, since, until) in enumerate(zip(*[series[c] for c in VERSION_FIELDS])):
            for week in range(1, weeks + 1):
                known = (since <= week) & (week <= until)
                if not known.any():
                    continue
                start, end = day[known].min(), min(day[known].max(), first_day + 7 * (week - 1) - 1)
                if end < start:
                    continue
                sold, promoted = np.zeros(end - start + 1), np.zeros(end - start + 1)
                known &= day <= end
                sold[day[known] - start], promoted[day[known] - start] = units[known], promo[known]
                found.append((row, week, np.arange(start, end + 1), sold, promoted, start, [end]))
        sets = pd.DataFrame(found, columns=["row", "week", "day", "units_sold", "is_promotion", "start", "ends"])
        if found:
            dates = np.concatenate(sets["day"].to_list()).astype("datetime64[D]")
            month = dates.astype("datetime64[M]")
            holiday = ((month.astype(int) % 12 == 11) & ((dates - month).astype(int) >= 19)).astype(float)  # 20 to 31 December
            sets["is_holiday"] = np.split(holiday, np.cumsum(sets["day"].map(len))[:-1])
        return sets.assign(**{c: series[c].to_numpy()[sets["row"].to_numpy(dtype=int)] for c in SERIES_KEYS})
    return expand


def weekly_models(raw: DataFrame, spec: DataFrame, first_day: datetime.date, weeks: int) -> DataFrame:
    """The models that retraining on each week's first morning gives, fitted on the days before it."""
    number = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
    version = F.struct(F.unix_date("date").alias("day"), number("units_sold"), number("is_promotion"), "since", "until")
    series = (known_versions(raw, first_day, weeks).where("date is not null").groupBy(*SERIES_KEYS).agg(F.collect_list(version).alias("d"))
              .select(*SERIES_KEYS, *[F.col(f"d.{c}").alias(c) for c in VERSION_FIELDS]))
    expand = _weekly_sets((first_day - datetime.date(1970, 1, 1)).days, weeks)
    return fit_sets(series, spec, SERIES_KEYS, expand=expand, expanded_cols="week int").drop("window")


def replay_weeks(raw: DataFrame, panel: DataFrame, spec: DataFrame, weeks: int = 13) -> DataFrame:
    """Errors, stockouts and excess units of each of the last ``weeks`` weeks, for two methods.

    'weekly' forecasts a week with that week's models, 'once' with those of the first week. Promotions are taken as
    unknown. Both are scored on the same days of ``panel``, those of series that have both models; a week without any
    such day has no rows, so an empty panel gives none.
    """
    last_day = panel.agg(F.max("date")).first()[0] or datetime.date(1970, 1, 1)
    first_day = last_day - datetime.timedelta(7 * weeks - 1)
    models = stored(with_mode(weekly_models(raw, spec, first_day, weeks), spec), "replay-models")
    model = F.struct("train_start", "train_end", "coef", "sigma", "multiplicative")
    fresh = models.select(*SERIES_KEYS, "week", model.alias("weekly"))
    first = models.where("week = 1").select(*SERIES_KEYS, model.alias("once"))
    days = panel.where(F.col("date") >= F.lit(first_day)).select(
        *SERIES_KEYS, "date", "units_sold", F.lit(0).alias("is_promotion"), holiday_flag("date").alias("is_holiday"),
        (F.floor(F.datediff("date", F.lit(first_day)) / 7) + 1).cast("int").alias("week"))
    methods = F.array(*[F.struct(F.lit(m).alias("method"), F.col(m).alias("model")) for m in ("weekly", "once")])
    scored = add_prediction(days.join(fresh, SERIES_KEYS + ["week"]).join(first, SERIES_KEYS)
                            .select(*days.columns, F.inline(methods)).select(*days.columns, "method", "model.*"))
    units, plan = F.col("units_sold"), to_units("yhat")
    return scored.groupBy("week", "method").agg(
        F.count(F.lit(1)).alias("days"), mape_expr(units, F.col("yhat")).alias("mape"),
        F.avg((units > plan).cast("double")).alias("stockout_rate"),
        F.sum(F.greatest(plan - units, F.lit(0))).alias("excess_units")).select(
        "week", "method", week_start(first_day).alias("start_date"), "days", "mape", "stockout_rate", "excess_units")
