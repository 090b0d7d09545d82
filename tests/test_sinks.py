"""Table writers: what is written reads back whole, and a rerun leaves the table as it was."""

from __future__ import annotations

import os
import uuid

from shelfcast.operators.forecast import decompose, forecast_detail, write_forecasts
from shelfcast.operators.ingest import ingest_sales, invalid_rows
from shelfcast.operators.models import write_models
from shelfcast.operators.panel import write_panel
from shelfcast.operators.requests import normalize_requests, rejected_requests, write_request_batch
from shelfcast.plans import common, evaluation, forecasting
from shelfcast.sources import history_table
from shelfcast.sources.tables import read_table

from helpers import assert_same_rows


def _root(scratch):
    return os.path.join(scratch, f"sinks-{uuid.uuid4().hex[:8]}")


def test_load_writes_history_and_quarantine(spark, data_dir, scratch):
    root = _root(scratch)
    raw = read_table(spark, f"{data_dir}/odd", "daily_sales")
    for _ in range(2):
        history_table.load_sales(raw, f"{root}/h", f"{root}/q")
    clean = ingest_sales(raw)
    back = history_table.read_history(spark, f"{root}/h").select(*clean.columns)
    assert_same_rows(back.collect(), clean.collect())
    assert spark.read.parquet(f"{root}/q").count() == invalid_rows(raw).count()


def test_panel_models_and_forecasts_round_trip(spark, data_dir, scratch):
    root, tables = _root(scratch), f"{data_dir}/odd"
    panel = common.panel(spark, tables)
    write_panel(panel, f"{root}/panel", n_buckets=8)
    assert_same_rows(spark.read.parquet(f"{root}/panel").drop("series_bucket").collect(), panel.collect())
    models = evaluation.fit_models(spark, tables)
    write_models(models, f"{root}/models")
    back = spark.read.parquet(f"{root}/models").select(*models.columns)
    assert_same_rows(back.collect(), models.collect(), digits=9)
    fc = forecasting.forecast_batch(spark, tables)
    write_forecasts(fc, f"{root}/forecasts")
    assert_same_rows(spark.read.parquet(f"{root}/forecasts").select(*fc.columns).collect(), fc.collect())


def test_request_side_table(spark, data_dir, scratch):
    root = _root(scratch)
    raw = read_table(spark, f"{data_dir}/odd", "forecast_requests")
    write_request_batch(raw, f"{root}/accepted", f"{root}/rejected")
    assert_same_rows(spark.read.parquet(f"{root}/accepted").collect(), normalize_requests(raw).collect())
    assert_same_rows(spark.read.parquet(f"{root}/rejected").collect(), rejected_requests(raw).collect())


def test_forecast_export_is_a_csv_of_the_whole_horizon(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    found = forecasting.export_forecast_csv(spark, tables, horizon=20)
    files = found.inputFiles()
    assert files and all(name.endswith(".csv") for name in files)
    want = forecast_detail(decompose(common.current_models(spark, tables), horizon=20))
    assert found.dtypes == want.dtypes and sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))
