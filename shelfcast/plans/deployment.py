"""Bringing a new deployment into service: from the raw feed to stored models, metrics and answered requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.columns import SERIES_KEYS
from shelfcast.operators import evaluate as ev
from shelfcast.operators import forecast as fc
from shelfcast.operators.models import fit_models, read_models, with_mode, write_models
from shelfcast.operators.panel import DEMAND_COLUMNS
from shelfcast.operators.registry import publish_records, read_metrics
from shelfcast.operators.requests import latest_metrics
from shelfcast.plans import common
from shelfcast.session import work_dir

AS_OF = "2026-01-01"
TRAINED_AT = "2026-01-01 00:00:00"
DEFAULT_SPEC = 1

COLUMNS = ["sku_id", "store_id", "horizon_days", "step", "date", "yhat", "predicted_units", "lower_ci", "upper_ci", "mape_historical", "model"]


def train_missing(spark: SparkSession, tables_dir: str, store: str) -> None:
    """Fits every series of the feed that the model store (a folder, which need not exist) has no model for.

    Writes the new models and their backtest metrics; nothing that is stored is replaced.
    """
    grid = common.spec(spark, tables_dir, DEFAULT_SPEC)
    known = read_models(spark, f"{store}/models")
    panel = common.stored_panel(spark, tables_dir, DEMAND_COLUMNS).join(known.select(*SERIES_KEYS), SERIES_KEYS, "left_anti")
    fitted = fit_models(panel, grid, spec_id=DEFAULT_SPEC)
    write_models(fitted, f"{store}/models", mode="append")
    publish_records(ev.rolling_backtest(panel, grid, n_folds=1), TRAINED_AT).write.mode("append").parquet(f"{store}/metrics")


def answer_from_store(spark: SparkSession, tables_dir: str, store: str, as_of: str = AS_OF) -> DataFrame:
    """Every accepted request answered from the stored models and metrics; without any, by the fallback curve."""
    models = with_mode(read_models(spark, f"{store}/models"), common.spec_grid(spark, tables_dir))
    metrics = latest_metrics(read_metrics(spark, f"{store}/metrics"))
    return fc.forecast_values(common.accepted_requests(spark, tables_dir), models, metrics, as_of).select(*COLUMNS)


def first_deployment_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains all series into a new store, answers the waiting requests from it, and stores the answers by date."""
    store = work_dir(spark, "deployment")
    train_missing(spark, tables_dir, store)
    answers = answer_from_store(spark, tables_dir, store)
    fc.write_forecasts(answers, f"{store}/forecasts")
    return spark.read.schema(answers.schema).parquet(f"{store}/forecasts").select(*COLUMNS)
