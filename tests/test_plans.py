"""Plan shape: Python only in the model solve, per-series windows always partitioned, pruned scans."""

from __future__ import annotations

import datetime

from shelfcast.operators import evaluate, replay
from shelfcast.operators.panel import DEMAND_COLUMNS
from shelfcast.plans import common, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_days_are_not_copied_for_each_fit(spark, data_dir):
    tables = f"{data_dir}/odd"
    grid = common.spec_grid(spark, tables)
    panel = common.panel(spark, tables)
    copies = lambda df: _plan(df).count("Generate ")
    assert copies(evaluate.backtest_models(panel, grid)) == copies(panel)  # those of gap filling
    assert copies(replay.weekly_models(common.raw_sales(spark, tables), grid, datetime.date(2025, 10, 1), 13)) == 0


def test_training_days_are_not_sorted_for_each_fold(spark, data_dir):
    tables = f"{data_dir}/odd"
    plan = _plan(evaluate.hybrid_backtest(common.stored_panel(spark, tables), common.spec_grid(spark, tables)))
    assert "lag(" not in plan


def test_loading_sorts_once_and_drops_unused_columns(spark, data_dir):
    loaded = common.panel(spark, f"{data_dir}/odd").select(*DEMAND_COLUMNS)
    assert _plan(loaded).count("Sort ") == 1 and "Aggregate" not in _plan(loaded) and "unit_price" not in _plan(loaded)
    assert common.stored_panel(spark, f"{data_dir}/odd", DEMAND_COLUMNS).columns == DEMAND_COLUMNS


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(sales.late_arrival_report(spark, f"{data_dir}/odd"))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line or "Scan parquet" in line][0]
    assert "units_sold" not in scan and "store_id" in scan and "loaded_at" in scan
