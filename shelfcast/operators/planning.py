"""Decisions from forecasts: how much to stock, which method to trust, and totals that add up.

Scale notes
-----------
Stock levels are counted in one pass over the scored days, seven plans to a day, with a partial aggregate. The best
method of a series is a minimum over its few scores, and only that one is fitted again. Group totals meet their series
on (group, date), so the largest group is spread over the days.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import SERIES_KEYS, holiday_flag, safe_div, to_units
from shelfcast.operators.evaluate import (BACKTEST_FOLDS, BACKTEST_HORIZON, BACKTEST_STEP, fold_scored_rows, mape_expr,
                                          seasonal_naive)
from shelfcast.operators.models import add_prediction, fit_days, with_mode
from shelfcast.operators.profiles import exact_percentile

STOCK_LEVELS = (50, 60, 70, 80, 90, 95, 99)
STOCKOUT_TARGET = 0.06
UNKNOWN_CATEGORY = "Unknown"


def stock_levels(scored: DataFrame, levels: tuple[int, ...] = STOCK_LEVELS, target: float = STOCKOUT_TARGET) -> DataFrame:
    """What planning each quantile of demand would have cost on the scored days, per category and in all (null).

    ``scored`` has units_sold, yhat, sigma, category and unit_price. Differences on days without a price have no value.
    """
    plans = F.explode(F.array(*[F.struct(F.lit(p).alias("level_pct"), F.lit(NormalDist().inv_cdf(p / 100)).alias("z")) for p in levels]))
    days = scored.select(F.coalesce("category", F.lit(UNKNOWN_CATEGORY)).alias("category"), "units_sold", "unit_price", "yhat", "sigma", plans.alias("level"))
    excess = F.greatest(F.lit(0), to_units(F.col("yhat") + F.col("level.z") * F.col("sigma")) - F.col("units_sold"))
    short = to_units(F.col("yhat") + F.col("level.z") * F.col("sigma")) < F.col("units_sold")
    counted = days.groupBy("category", "level.level_pct").agg(
        F.count("*").alias("days"), F.count_if(short).alias("short_days"), F.sum(excess).alias("excess_units"),
        F.coalesce(F.sum(excess * F.col("unit_price")), F.lit(0.0)).alias("excess_value"))
    total = counted.groupBy("level_pct").agg(*[F.sum(c).alias(c) for c in ("days", "short_days", "excess_units", "excess_value")])
    both = counted.unionByName(total.withColumn("category", F.lit(None).cast("string")))
    rate = F.col("short_days") / F.col("days")
    return both.select("category", "level_pct", "days", rate.alias("stockout_rate"), "excess_units", "excess_value",
                       (rate <= target).cast("int").alias("meets_target"))


def closing_days(panel: DataFrame, horizon: int = BACKTEST_HORIZON, step: int = BACKTEST_STEP, n_folds: int = BACKTEST_FOLDS) -> DataFrame:
    """The last days of each series: those that its folds score, and the weeks before them that ``naive_scores`` looks back on.

    Days meet the end of their series in a hash table of one row per series, so they are not sorted. Days without a date stay.
    """
    kept = horizon + step * (n_folds - 1) + 7 * -(-horizon // 7)
    ends = panel.groupBy(*SERIES_KEYS).agg(F.max("date").alias("series_end"))
    days = panel.join(ends.hint("shuffle_hash"), SERIES_KEYS)
    return days.where(F.col("date").isNull() | (F.datediff("series_end", "date") < kept)).select(*panel.columns)


def naive_scores(panel: DataFrame, horizon: int = BACKTEST_HORIZON, step: int = BACKTEST_STEP, n_folds: int = BACKTEST_FOLDS) -> DataFrame:
    """Per series, the mean fold MAPE of repeating the week before each cutoff (null if no fold has one).

    On the dense panel the repeated day is a fixed number of rows back, so nothing is joined.
    """
    w = Window.partitionBy(*SERIES_KEYS).orderBy("date")
    weeks = -(-horizon // 7)
    days = panel.select(*SERIES_KEYS, "date", "units_sold", F.row_number().over(w).alias("place"),
                        F.array(*[F.lag("units_sold", 7 * k).over(w) for k in range(1, weeks + 1)]).alias("weeks_ago"))
    scored = fold_scored_rows(days, horizon, step, n_folds).where(F.col("place") - F.col("step") >= 7)
    repeated = F.element_at("weeks_ago", F.ceil(F.col("step") / 7).cast("int")).cast("double")
    folds = scored.groupBy(*SERIES_KEYS, "fold").agg(mape_expr(F.col("units_sold"), repeated).alias("mape"))
    return folds.groupBy(*SERIES_KEYS).agg(F.avg("mape").alias("score"))


def choose_methods(backtest: DataFrame, naive: DataFrame) -> DataFrame:
    """Each series' method of least score: ``spec_id`` (null: repeat the last week), its score and the naive score.

    Ties go to the lowest spec_id, then to repeating; without any score the last week is repeated.
    """
    specs = backtest.groupBy(*SERIES_KEYS, "spec_id").agg(F.avg("mape").alias("score"))
    candidate = F.when(F.col("score").isNotNull(), F.struct("score", F.col("spec_id").isNull().alias("naive"), "spec_id"))
    every = specs.unionByName(naive.withColumn("spec_id", F.lit(None).cast("int")))
    return every.groupBy(*SERIES_KEYS).agg(F.min(candidate).alias("best"), F.max(F.when(F.col("spec_id").isNull(), F.col("score"))).alias("naive_score")).select(
        *SERIES_KEYS, "best.spec_id", "best.score", "naive_score")


def fit_chosen(panel: DataFrame, spec_grid: DataFrame, chosen: DataFrame) -> DataFrame:
    """The models of the series with a chosen spec_id, fitted on their whole history."""
    winners = chosen.where("spec_id is not null").select(*SERIES_KEYS, "spec_id")
    days = panel.select(*SERIES_KEYS, "date", "units_sold", "is_promotion", "is_holiday").join(winners.select(*SERIES_KEYS), SERIES_KEYS, "left_semi")
    return fit_days(days, spec_grid, SERIES_KEYS, spec_choice=winners)


def champion_forecasts(panel: DataFrame, spec_grid: DataFrame, chosen: DataFrame, models: DataFrame, horizon: int = BACKTEST_HORIZON) -> DataFrame:
    """The next days of every series by its chosen method, or by its last week where that could not be fitted."""
    ends = panel.groupBy(*SERIES_KEYS).agg(F.max("date").alias("cutoff"))
    repeated = seasonal_naive(panel, ends, SERIES_KEYS, horizon)
    fitted = with_mode(models, spec_grid).select(*SERIES_KEYS, F.col("spec_id").alias("fitted_spec"), "train_start", "train_end", "coef", "sigma", "multiplicative")
    rows = repeated.join(chosen, SERIES_KEYS, "left").join(fitted, SERIES_KEYS, "left").withColumns({"promo": F.lit(0), "holiday": holiday_flag("date")})
    by_model = F.col("fitted_spec").isNotNull()
    return add_prediction(rows, promo="promo", holiday="holiday").select(
        *SERIES_KEYS, "step", "date", F.when(by_model, "model").otherwise("baseline").alias("method"), F.col("fitted_spec").alias("spec_id"),
        F.when(by_model, F.col("score")).otherwise(F.col("naive_score")).alias("score"),
        F.when(by_model, F.col("yhat")).otherwise(F.col("baseline_units").cast("double")).alias("yhat"))


def group_totals(panel: DataFrame, members: DataFrame) -> DataFrame:
    """Daily sums over each (store_id, category) of the ``members`` (series with their category), as one panel row each.

    The promotion flag of a total is the share of its series on promotion.
    """
    days = panel.select(*SERIES_KEYS, "date", "units_sold", "is_promotion").join(members.select(*SERIES_KEYS, "category"), SERIES_KEYS)
    return days.groupBy("store_id", "category", "date").agg(
        F.sum("units_sold").alias("units_sold"), F.avg(F.coalesce("is_promotion", F.lit(0))).alias("is_promotion")).withColumn("is_holiday", holiday_flag("date"))


def fit_groups(days: DataFrame, spec_grid: DataFrame, group: list[str], framed: bool = False) -> DataFrame:
    """One model for each group of days and each specification of the grid; ``framed`` days carry their training span."""
    return fit_days(days, spec_grid, group, framed=framed)


def next_days(models: DataFrame, after: DataFrame, horizon: int = BACKTEST_HORIZON) -> DataFrame:
    """The models' forecasts, 0 if negative, for the days after the one date in ``after`` (column ``last_day``)."""
    days = models.crossJoin(F.broadcast(after)).withColumn("date", F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon))))
    rows = add_prediction(days.withColumns({"promo": F.lit(0), "holiday": holiday_flag("date")}), promo="promo", holiday="holiday")
    return rows.withColumn("yhat", F.greatest(F.lit(0.0), F.col("yhat")))


def reconciled(series: DataFrame, totals: DataFrame) -> DataFrame:
    """Shares each group's forecast out to its series in proportion to their own, so that they add up to it.

    ``series`` has sku_id, store_id, category, date and yhat; ``totals`` store_id, category, date and yhat. If all series of
    a group expect nothing, they get equal shares; a group without a forecast keeps the sum of its series.
    """
    group = ["store_id", "category", "date"]
    w = Window.partitionBy(*group)
    rows = series.withColumns({"together": F.sum("yhat").over(w), "members": F.count("*").over(w)}).withColumnRenamed("yhat", "base")
    joined = rows.join(totals.select(*group, F.col("yhat").alias("total")), group, "left").withColumn("total", F.coalesce("total", "together"))
    share = F.coalesce(safe_div(F.col("base"), F.nullif(F.col("together"), F.lit(0.0))), 1 / F.col("members"))
    return joined.select(*SERIES_KEYS, "category", "date", "base", "total", (share * F.col("total")).alias("reconciled"))


def error_factors(scored: DataFrame, share: float = 0.9, least_sigma: float = 1e-6) -> DataFrame:
    """Per week ahead, the number of sigmas that ``share`` of the scored days' errors stay within (lead_week, factor)."""
    errors = scored.where(F.col("sigma") >= least_sigma).select(
        F.ceil(F.col("step") / 7).cast("int").alias("lead_week"), (F.abs(F.col("units_sold") - F.col("yhat")) / F.col("sigma")).alias("error"))
    return exact_percentile(errors, ["lead_week"], "error", share, "factor")


def calibrated_bounds(models: DataFrame, factors: DataFrame, horizon: int = BACKTEST_HORIZON) -> DataFrame:
    """The models' next days with bounds as wide as past errors were in the same week ahead; nothing is below 0."""
    days = models.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn("date", F.date_add("train_end", F.col("step")))
    rows = add_prediction(days.withColumns({"promo": F.lit(0), "holiday": holiday_flag("date"), "lead_week": F.ceil(F.col("step") / 7).cast("int")}), promo="promo", holiday="holiday")
    joined, half = rows.join(factors, "lead_week", "left"), F.col("factor") * F.col("sigma")
    floor = lambda x: F.when(x.isNotNull(), F.greatest(F.lit(0.0), x))
    return joined.select(*SERIES_KEYS, "step", "date", "lead_week", "factor", floor(F.col("yhat")).alias("yhat"),
                         floor(F.col("yhat") - half).alias("lower"), floor(F.col("yhat") + half).alias("upper"))


def fit_without_stockouts(panel: DataFrame, runs: DataFrame, spec: DataFrame) -> DataFrame:
    """Two models of each series over the same span: of all its days, and (``corrected``) without its stockout days."""
    lost = runs.select(*SERIES_KEYS, F.explode(F.sequence("first_day", "last_day")).alias("date"), F.lit(True).alias("lost"))
    w = Window.partitionBy(*SERIES_KEYS)
    days = panel.select(*SERIES_KEYS, "date", "units_sold", "is_promotion", "is_holiday", F.min("date").over(w).alias("train_start"), F.max("date").over(w).alias("train_end"))
    uses = F.when(F.col("lost"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    return fit_groups(days.join(lost, SERIES_KEYS + ["date"], "left").withColumn("corrected", F.explode(uses)), spec, [*SERIES_KEYS, "corrected"], framed=True)


def stockout_corrected(models: DataFrame, runs: DataFrame, horizon: int = BACKTEST_HORIZON) -> DataFrame:
    """Forecasts as sold and as they would be had stock never run out, from the models of ``fit_without_stockouts``."""
    days = models.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon)))).withColumn("date", F.date_add("train_end", F.col("step")))
    rows = add_prediction(days.withColumns({"promo": F.lit(0), "holiday": holiday_flag("date")}), promo="promo", holiday="holiday")
    of = lambda corrected: F.max(F.when(F.col("corrected") == corrected, F.greatest(F.lit(0.0), F.col("yhat"))))
    both = rows.groupBy(*SERIES_KEYS, "step", "date").agg(of(False).alias("as_sold"), of(True).alias("corrected")).where("as_sold is not null")
    lost = runs.groupBy(*SERIES_KEYS).agg(F.sum("days").alias("stockout_days"))
    joined = both.join(lost, SERIES_KEYS, "left").withColumn("stockout_days", F.coalesce("stockout_days", F.lit(0)))
    return joined.select(*SERIES_KEYS, "step", "date", "stockout_days", "as_sold", F.when(F.col("stockout_days") == 0, F.col("as_sold")).otherwise(F.col("corrected")).alias("corrected"))
