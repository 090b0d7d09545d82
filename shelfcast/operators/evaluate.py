"""Model evaluation: accuracy of stored models, rolling-origin backtests, tuning, baselines.

Scale notes
-----------
A backtest refits every series at several cutoffs. All folds and specs of a series are fitted from one row
that holds its days, so tuning costs one pass over the panel plus small solves. Scoring tags each recent panel day with the folds that score
it and joins the fold models on series and fold, so no day meets a model that does not score it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import SERIES_KEYS, to_units
from shelfcast.functions.terms import N_TERMS
from shelfcast.operators.models import DAY_FIELDS, add_prediction, fit_sets, residual_sums, spec_modes, training_sets
from shelfcast.operators.profiles import exact_percentile
from shelfcast.sources.tables import stored

BACKTEST_HORIZON = 28
BACKTEST_STEP = 28
BACKTEST_FOLDS = 3
PHI_LIMIT = 0.99


def mape_expr(units: Column, yhat: Column) -> Column:
    """Mean absolute percentage error in percent over days with units > 0 (null if none)."""
    u = units.cast("double")
    return F.lit(100.0) * F.avg(F.when(u > 0, F.abs(u - yhat) / u))


# ---------------------------------------------------------------------------------------
# Rolling-origin backtest


def backtest_models(panel: DataFrame, spec_grid: DataFrame, horizon: int = BACKTEST_HORIZON,
                    step: int = BACKTEST_STEP, n_folds: int = BACKTEST_FOLDS) -> DataFrame:
    """Fold models: one row per (series, fold, spec) that yields a model.

    Fold k's cutoff is the series' last date - horizon - k * step. The panel is dense, so a fold's training window runs
    from the series' first day to the cutoff.
    """
    sets = training_sets(panel.where("date is not null"), SERIES_KEYS)
    cutoffs = F.transform(F.sequence(F.lit(0), F.lit(n_folds - 1)), lambda k: F.col("ends")[0] - horizon - k * step)
    fitted = fit_sets(sets.withColumn("ends", cutoffs), spec_grid, SERIES_KEYS).withColumnRenamed("window", "fold")
    modes = spec_modes(spec_grid).select("spec_id", "multiplicative")
    return fitted.withColumn("cutoff", F.col("train_end")).join(modes, "spec_id")


def fold_scored_rows(panel: DataFrame, horizon: int = BACKTEST_HORIZON, step: int = BACKTEST_STEP,
                     n_folds: int = BACKTEST_FOLDS) -> DataFrame:
    """Panel rows (all columns) tagged with each fold that scores them: ``fold`` and ``step``, the days after its cutoff.

    Only the last weeks of a series are scored, so the rows that meet the fold models are few.
    """
    age = F.datediff(F.max("date").over(Window.partitionBy(*SERIES_KEYS)), F.col("date"))
    recent = panel.withColumn("age", age).where(F.col("age") < horizon + step * (n_folds - 1))
    first = F.greatest(F.lit(0), (F.floor((F.col("age") - horizon) / step) + 1).cast("int"))
    last = F.least(F.lit(n_folds - 1), F.floor(F.col("age") / step).cast("int"))
    folds = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
    tagged = recent.select("*", F.explode(folds).alias("fold"))
    return tagged.withColumn("step", horizon + step * F.col("fold") - F.col("age")).drop("age")


def scored_days(panel: DataFrame, fold_models: DataFrame, horizon: int = BACKTEST_HORIZON, step: int = BACKTEST_STEP,
                n_folds: int = BACKTEST_FOLDS) -> DataFrame:
    """The panel days after each fold's cutoff with the fold model's yhat and bounds."""
    m = fold_models.select(*SERIES_KEYS, "spec_id", "fold", "cutoff", "train_start", "train_end", "coef", "sigma",
                           "multiplicative")
    return add_prediction(fold_scored_rows(panel, horizon, step, n_folds).join(m, SERIES_KEYS + ["fold"]))


def score_folds(scored: DataFrame) -> DataFrame:
    u = F.col("units_sold")
    inside = (F.col("yhat_lower") <= u) & (u <= F.col("yhat_upper"))
    return scored.groupBy(*SERIES_KEYS, "spec_id", "fold", "cutoff").agg(
        F.count(F.lit(1)).alias("days"), F.count_if(u == 0).alias("skipped_days"),
        mape_expr(u, F.col("yhat")).alias("mape"), F.avg(inside.cast("double")).alias("coverage"))


def rolling_backtest(panel: DataFrame, spec_grid: DataFrame, horizon: int = BACKTEST_HORIZON,
                     step: int = BACKTEST_STEP, n_folds: int = BACKTEST_FOLDS, recent: DataFrame | None = None) -> DataFrame:
    """Scores per (series, spec, fold). ``recent`` may hold just the panel's last days, if these are at hand; they are scored."""
    models = backtest_models(panel, spec_grid, horizon, step, n_folds)
    out = score_folds(scored_days(panel if recent is None else recent, models, horizon, step, n_folds))
    return out.select(*SERIES_KEYS, "spec_id", "fold", "cutoff", "days", "skipped_days", "mape", "coverage")


def tune(backtest: DataFrame) -> DataFrame:
    """Best spec per series by mean fold MAPE (null scores last, ties to the lowest spec_id)."""
    per = backtest.groupBy(*SERIES_KEYS, "spec_id").agg(F.avg("mape").alias("score"))
    w = Window.partitionBy(*SERIES_KEYS).orderBy(F.col("score").asc_nulls_last(), F.col("spec_id").asc())
    ranked = per.withColumn("rk", F.row_number().over(w)).withColumn(
        "specs_tried", F.count("score").over(Window.partitionBy(*SERIES_KEYS)))
    return ranked.where(F.col("rk") == 1).select(*SERIES_KEYS, F.col("spec_id").alias("best_spec_id"),
                                                 F.col("score").alias("best_mape"), "specs_tried")


def summary(backtest: DataFrame) -> DataFrame:
    """Accuracy and coverage per (spec, fold) across series; the median is the ceil(n/2)-th value."""
    means = backtest.groupBy("spec_id", "fold").agg(
        F.count(F.lit(1)).alias("series"), F.count("mape").alias("scored_series"), F.avg("mape").alias("mean_mape"),
        F.avg("coverage").alias("mean_coverage"))
    median = exact_percentile(backtest, ["spec_id", "fold"], "mape", 0.5, "median_mape")
    return means.join(median, ["spec_id", "fold"], "left").select(
        "spec_id", "fold", "series", "scored_series", "mean_mape", "median_mape", "mean_coverage")


def interval_coverage(scored: DataFrame) -> DataFrame:
    u = F.col("units_sold")
    inside = (F.col("yhat_lower") <= u) & (u <= F.col("yhat_upper"))
    week = F.ceil(F.col("step") / F.lit(7)).cast("int")
    return scored.groupBy("spec_id", week.alias("week")).agg(
        F.count(F.lit(1)).alias("days"), F.avg(inside.cast("double")).alias("coverage"),
        F.avg(F.col("yhat_upper") - F.col("yhat_lower")).alias("mean_width"))


# ---------------------------------------------------------------------------------------
# Residual correction


def ar1_from_residuals(resid: DataFrame, group_cols: list[str], last_day_col: str) -> DataFrame:
    """phi and last residual per group from day-level residuals (columns date, residual).

    phi = sum r(d) r(d-1) / sum r(d-1)^2 over consecutive days, clipped to +-0.99, 0 when the
    divisor is 0; last_residual = residual on ``last_day_col`` (0 if that day has no row).
    """
    w = Window.partitionBy(*group_cols).orderBy("date")
    prev_r = F.lag("residual").over(w)
    prev_d = F.lag("date").over(w)
    r = resid.select(*group_cols, last_day_col, "date", "residual",
                     F.when(F.datediff("date", prev_d) == 1, prev_r).alias("prev_r"))
    g = r.groupBy(*group_cols).agg(
        F.sum(F.col("residual") * F.col("prev_r")).alias("num"), F.sum(F.col("prev_r") * F.col("prev_r")).alias("den"),
        F.max(F.when(F.col("date") == F.col(last_day_col), F.col("residual"))).alias("last_r"))
    return _ar1(g, group_cols)


def _ar1(g: DataFrame, group_cols: list[str]) -> DataFrame:
    """phi and last residual from a group's sums of products (``num``, ``den``) and ``last_r``."""
    raw_phi = F.when(F.coalesce(F.col("den"), F.lit(0.0)) == 0, F.lit(0.0)).otherwise(F.col("num") / F.col("den"))
    phi = F.greatest(F.lit(-PHI_LIMIT), F.least(F.lit(PHI_LIMIT), raw_phi))
    return g.select(*group_cols, phi.alias("phi"), F.coalesce(F.col("last_r"), F.lit(0.0)).alias("last_residual"))


def fold_residual_sums(panel: DataFrame, models: DataFrame) -> DataFrame:
    """The sums that ``ar1_from_residuals`` takes over the training days of each fold model, up to its cutoff.

    A series' days come as one row of arrays that all of its folds share, so days are neither copied for each fold nor sorted.
    """
    frame = F.array(F.col("fold").cast("double"), *[F.unix_date(c).cast("double") for c in ("train_start", "train_end", "cutoff")],
                    F.col("multiplicative").cast("double"))
    folds = models.groupBy(*SERIES_KEYS).agg(F.flatten(F.collect_list(F.concat(frame, "coef"))).alias("models"))
    sets = training_sets(panel.where("date is not null"), SERIES_KEYS).join(folds, SERIES_KEYS)
    keys = ", ".join(f"{c} string" for c in SERIES_KEYS)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [(at, *fold) for at, (days, mine) in enumerate(zip(pdf[DAY_FIELDS].itertuples(index=False), pdf["models"]))
                     for fold in residual_sums(*days, np.reshape(mine, (-1, 5 + N_TERMS)))]
            out = pd.DataFrame(found, columns=["at", "fold", "num", "den", "last_r"])
            yield pd.concat([pdf[SERIES_KEYS].iloc[out.pop("at")].reset_index(drop=True), out], axis=1)

    return sets.select(*SERIES_KEYS, *DAY_FIELDS, "models").mapInPandas(sums, f"{keys}, fold int, num double, den double, last_r double")


def hybrid_correction(base: Column, phi: Column, last_residual: Column, step: Column) -> Column:
    return base + F.pow(phi, step.cast("double")) * last_residual


def hybrid_backtest(panel: DataFrame, spec_grid: DataFrame, spec_id: int = 1, horizon: int = BACKTEST_HORIZON,
                    step: int = BACKTEST_STEP, n_folds: int = BACKTEST_FOLDS) -> DataFrame:
    """Base fold model versus base plus AR(1) residual correction, per series and fold."""
    specs = spec_grid.where(F.col("spec_id") == spec_id)
    models = stored(backtest_models(panel, specs, horizon, step, n_folds), "hybrid_backtest")
    group = SERIES_KEYS + ["fold"]
    m = models.select(*group, "cutoff", "train_start", "train_end", "coef", "sigma", "multiplicative")
    ar = _ar1(fold_residual_sums(panel, m), group)
    scored = scored_days(panel, models, horizon, step, n_folds).join(ar, group)
    hyb = hybrid_correction(F.col("yhat"), F.col("phi"), F.col("last_residual"), F.col("step"))
    u = F.col("units_sold")
    g = scored.groupBy(*group, "phi").agg(F.count(F.lit(1)).alias("days"),
                                          mape_expr(u, F.col("yhat")).alias("mape_base"),
                                          mape_expr(u, hyb).alias("mape_hybrid"))
    better = F.when(F.col("mape_base").isNull() | F.col("mape_hybrid").isNull(), F.lit(None).cast("int")) \
        .otherwise((F.col("mape_hybrid") < F.col("mape_base")).cast("int"))
    return g.select(*group, "phi", "days", "mape_base", "mape_hybrid", better.alias("better"))


# ---------------------------------------------------------------------------------------
# Stored models against later actuals; baselines


def with_days(spans: DataFrame, days: DataFrame, first: Column, last: Column, width: int) -> DataFrame:
    """Each row of ``spans`` with the ``days`` of its series from ``first`` to ``last``, about ``width`` days later.

    Both sides are joined by blocks of ``width`` days, so a day meets only the spans around it, however many a series has.
    """
    block = lambda day: F.floor(F.unix_date(day) / F.lit(width))
    cut = spans.withColumns({"first_day": first, "last_day": last}).withColumn(
        "block", F.explode(F.sequence(block(F.col("first_day")), block(F.col("last_day")))))
    return (days.withColumn("block", block(F.col("date"))).join(cut, SERIES_KEYS + ["block"])
            .where(F.col("date").between(F.col("first_day"), F.col("last_day"))).drop("block", "first_day", "last_day"))


def model_scored_days(panel: DataFrame, models: DataFrame, horizon: int = BACKTEST_HORIZON) -> DataFrame:
    """Panel days train_end + 1 .. train_end + horizon of every model, with yhat (panel regressors)."""
    m = models.select("model_id", *SERIES_KEYS, "version", "train_start", "train_end", "coef", "sigma",
                      "multiplicative")
    days = panel.select(*SERIES_KEYS, "date", "units_sold", "is_promotion", "is_holiday", "unit_price")
    return add_prediction(with_days(m, days, F.date_add("train_end", 1), F.date_add("train_end", horizon), horizon))


def accuracy(scored: DataFrame) -> DataFrame:
    u = F.col("units_sold")
    return scored.groupBy("model_id", *SERIES_KEYS, "version").agg(
        F.count(F.lit(1)).alias("days"), F.count_if(u == 0).alias("skipped_days"),
        mape_expr(u, F.col("yhat")).alias("mape"), F.avg(F.col("yhat") - u).alias("bias"))


def seasonal_naive(panel: DataFrame, origins: DataFrame, id_cols: list[str], horizon: int = 14) -> DataFrame:
    """Repeat the last observed week after each origin (columns: series keys, id_cols, cutoff).

    Origins whose cutoff - 6 .. cutoff are not all panel days give no rows. Each of the 7 last
    days emits the steps that repeat it, so nothing is collected per series.
    """
    o = origins.select(*SERIES_KEYS, *[c for c in id_cols if c not in SERIES_KEYS], "cutoff")
    days = panel.select(*SERIES_KEYS, "date", "units_sold")
    j = with_days(o, days, F.date_sub("cutoff", 6), F.col("cutoff"), 7)
    keys = list(dict.fromkeys(SERIES_KEYS + id_cols))
    j = j.withColumn("n_last", F.count(F.lit(1)).over(Window.partitionBy(*keys))).where(F.col("n_last") == 7)
    first = F.datediff("date", "cutoff") + F.lit(7)
    steps = F.when(first <= horizon, F.sequence(first, F.lit(horizon), F.lit(7))).otherwise(
        F.array().cast("array<int>"))
    out = j.select(*keys, "cutoff", "units_sold", F.explode(steps).alias("step"))
    return out.select(*keys, "step", F.date_add("cutoff", F.col("step")).alias("date"),
                      F.col("units_sold").alias("baseline_units"))


def impact(scored: DataFrame, baseline: DataFrame) -> DataFrame:
    """Model plan versus repeat-last-week plan on the same scored days."""
    b = baseline.select("model_id", "date", "baseline_units")
    j = scored.select("model_id", "sku_id", "date", "units_sold", "unit_price", "yhat").join(b, ["model_id", "date"])
    j = j.withColumn("model_plan", to_units("yhat")).withColumn("baseline_plan", F.col("baseline_units"))

    def measures(plan: str, expected: str) -> Column:
        u, p = F.col("units_sold"), F.col(plan)
        excess = F.when((p > u) & F.col("unit_price").isNotNull(), (p - u).cast("double") * F.col("unit_price"))
        return F.struct(F.count(F.lit(1)).alias("days"), mape_expr(u, F.col(expected).cast("double")).alias("mape"),
                        F.avg((u > p).cast("double")).alias("stockout_rate"),
                        F.coalesce(F.sum(excess), F.lit(0.0)).alias("excess_value"), F.countDistinct("sku_id").alias("skus_covered"))

    both = j.agg(measures("model_plan", "yhat").alias("model"), measures("baseline_plan", "baseline_plan").alias("baseline"))
    names = ["days", "mape", "stockout_rate", "excess_value", "skus_covered"]
    value = {"model": lambda c: F.col(f"model.{c}"), "baseline": lambda c: F.col(f"baseline.{c}"),
             "difference": lambda c: F.col(f"model.{c}") - F.col(f"baseline.{c}")}
    return both.select(F.inline(F.array(*[F.struct(F.lit(method).alias("method"), *[of(c).alias(c) for c in names])
                                          for method, of in value.items()])))
