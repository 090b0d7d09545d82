"""Jobs that fit, backtest, tune and score the per-series models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import SERIES_KEYS, to_units
from shelfcast.operators import evaluate as ev
from shelfcast.operators import replay
from shelfcast.operators.forecast import decompose
from shelfcast.operators.models import fit_models as fit, read_models, usable_models, with_mode, write_models
from shelfcast.operators.panel import DEMAND_COLUMNS
from shelfcast.plans import common
from shelfcast.plans.features import PANEL_PREFIX
from shelfcast.plans.forecasting import fitted_values
from shelfcast.session import work_dir
from shelfcast.sources.tables import stored

SEASONAL_NAIVE_FORECAST_SQL = PANEL_PREFIX + """,
ends AS (SELECT sku_id, store_id, max(date) AS cutoff FROM dense_panel GROUP BY ALL),
last_week AS (
  SELECT p.sku_id, p.store_id, e.cutoff, (p.date - e.cutoff)::INTEGER AS offs, p.units_sold,
         count(*) OVER (PARTITION BY p.sku_id, p.store_id) AS n
  FROM dense_panel p JOIN ends e USING (sku_id, store_id) WHERE p.date BETWEEN e.cutoff - 6 AND e.cutoff
)
SELECT sku_id, store_id, s.step::INTEGER AS step, cutoff + s.step::INTEGER AS date, units_sold AS baseline_units
FROM last_week, range(1, 15) AS s(step)
WHERE n = 7 AND offs = s.step - 7 * ceil(s.step / 7.0)"""


def fit_models(spark: SparkSession, tables_dir: str, spec_id: int = 1, cutoff: str | None = None) -> DataFrame:
    """One fitted model per series (spec 1, all panel days by default), written as a table and read back."""
    path = f"{work_dir(spark, 'fit_models')}/models"
    write_models(fit(common.panel(spark, tables_dir), common.spec_grid(spark, tables_dir), spec_id=spec_id, cutoff=cutoff), path)
    return read_models(spark, path)


def _backtest(spark: SparkSession, tables_dir: str, spec_ids: list[int] | None) -> DataFrame:
    grid = common.spec_grid(spark, tables_dir)
    if spec_ids is not None:
        grid = grid.where(F.col("spec_id").isin(spec_ids))
    return ev.rolling_backtest(common.stored_panel(spark, tables_dir, DEMAND_COLUMNS), grid)


def rolling_backtest(spark: SparkSession, tables_dir: str, spec_id: int = 1) -> DataFrame:
    """Three 28-day folds per series for one spec."""
    return _backtest(spark, tables_dir, [spec_id])


def tune_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best spec per series by backtest MAPE over every spec of the grid."""
    return ev.tune(_backtest(spark, tables_dir, None))


def backtest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and coverage per spec and fold across series."""
    return ev.summary(stored(_backtest(spark, tables_dir, None), "backtest"))


def interval_coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of backtest days inside the 90% bounds, per spec and forecast week."""
    p = common.stored_panel(spark, tables_dir, DEMAND_COLUMNS)
    models = ev.backtest_models(p, common.spec_grid(spark, tables_dir))
    return ev.interval_coverage(ev.scored_days(p, models))


def hybrid_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base model versus residual-corrected model, per series and fold (spec 1)."""
    return ev.hybrid_backtest(common.stored_panel(spark, tables_dir, DEMAND_COLUMNS), common.spec_grid(spark, tables_dir), spec_id=1)


def _all_usable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_mode(usable_models(common.registry(spark, tables_dir)), common.spec_grid(spark, tables_dir))


def forecast_accuracy(spark: SparkSession, tables_dir: str, horizon: int = 28) -> DataFrame:
    """Every usable stored model scored on the weeks after its training window."""
    scored = ev.model_scored_days(common.panel(spark, tables_dir), _all_usable(spark, tables_dir), horizon)
    return ev.accuracy(scored)


def seasonal_naive_forecast(spark: SparkSession, tables_dir: str, horizon: int = 14) -> DataFrame:
    """Repeat each series' last observed week for 14 days."""
    p = common.panel(spark, tables_dir)
    origins = p.groupBy(*SERIES_KEYS).agg(F.max("date").alias("cutoff"))
    return ev.seasonal_naive(p, origins, SERIES_KEYS, horizon)


def impact_report(spark: SparkSession, tables_dir: str, horizon: int = 28) -> DataFrame:
    """Model plans versus the repeat-last-week plan: MAPE, stockouts, excess stock value, coverage."""
    p = common.stored_panel(spark, tables_dir)
    models = _all_usable(spark, tables_dir)
    scored = ev.model_scored_days(p, models, horizon)
    origins = models.select("model_id", *SERIES_KEYS, F.col("train_end").alias("cutoff"))
    baseline = ev.seasonal_naive(p, origins, ["model_id"], horizon)
    return ev.impact(scored, baseline)


def residual_ar1_hybrid(spark: SparkSession, tables_dir: str, horizon: int = 14) -> DataFrame:
    """Current model forecasts corrected by the AR(1) of their training residuals."""
    models = common.current_models(spark, tables_dir)
    resid = fitted_values(common.panel(spark, tables_dir), models).join(
        models.select(*SERIES_KEYS, "train_end"), SERIES_KEYS)
    ar = ev.ar1_from_residuals(resid, SERIES_KEYS, "train_end")
    parts = decompose(models, horizon=horizon).select(*SERIES_KEYS, "step", "date", F.col("forecast").alias("base"))
    j = parts.join(ar, SERIES_KEYS, "left").fillna({"phi": 0.0, "last_residual": 0.0})
    yhat = ev.hybrid_correction(F.col("base"), F.col("phi"), F.col("last_residual"), F.col("step"))
    return j.select(*SERIES_KEYS, "step", "date", "phi", "base", yhat.alias("yhat"),
                    to_units(yhat).alias("predicted_units"))


def weekly_cycle_replay(spark: SparkSession, tables_dir: str, weeks: int = 13) -> DataFrame:
    """What weekly retraining gained over the last quarter, compared with models trained once at its start."""
    return replay.replay_weeks(common.raw_sales(spark, tables_dir), common.stored_panel(spark, tables_dir),
                               common.spec(spark, tables_dir, 1), weeks)


__all__ = ["fit_models", "rolling_backtest", "tune_models", "backtest_summary", "interval_coverage_report",
           "hybrid_backtest", "forecast_accuracy", "seasonal_naive_forecast", "impact_report",
           "residual_ar1_hybrid", "weekly_cycle_replay"]
