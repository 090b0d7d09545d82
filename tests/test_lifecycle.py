"""Retraining, metric publishing, backtests, approximate reports and the generator."""

from __future__ import annotations

import math
import os
import uuid

import numpy as np

from pyspark.sql import functions as F

from shelfcast.operators import evaluate as ev
from shelfcast.operators import generate as gen
from shelfcast.operators import registry as rg
from shelfcast.operators.ingest import ingest_sales
from shelfcast.operators.models import fit_models
from shelfcast.operators.panel import dense_panel
from shelfcast.operators.requests import latest_metrics
from shelfcast.plans import common
from shelfcast.sources.tables import SPEC_GRID, read_table

from helpers import assert_same_rows


def test_retrain_appends_once(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.01"
    path = os.path.join(scratch, f"registry-{uuid.uuid4().hex[:8]}")
    registry = common.registry(spark, tables)
    rg.write_registry(registry, path)
    panel, grid = common.panel(spark, tables), common.spec_grid(spark, tables)
    n0 = registry.count()
    rg.retrain_into(spark, panel, path, grid, "2026-01-01")
    after = rg.read_registry(spark, path)
    n1 = after.count()
    assert n1 > n0
    new = after.where(F.col("trained_on") == "2026-01-01").collect()
    ids = [r.model_id for r in new]
    assert len(set(ids)) == len(ids) and min(ids) > registry.agg(F.max("model_id")).first()[0]
    old_ids = [r.model_id for r in registry.collect()]
    assert_same_rows(after.where(F.col("model_id").isin(old_ids)).collect(), registry.collect(), digits=15)
    rg.retrain_into(spark, panel, path, grid, "2026-01-01")
    assert rg.read_registry(spark, path).count() == n1
    rg.retrain_into(spark, panel, path, grid, "2026-01-08")
    latest = rg.latest_usable_models(rg.read_registry(spark, path))
    # A week later every series trained on or before 2026-01-01 is due again.
    assert latest.where(F.col("trained_on") <= "2026-01-01").count() == 0 or \
        latest.where(F.col("trained_on") == "2026-01-08").count() >= len(new)
    n2 = rg.read_registry(spark, path).count()
    rg.retrain_into(spark, panel, path, grid, "2026-01-08")
    assert rg.read_registry(spark, path).count() == n2


def test_publish_then_parse(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.01"
    path = os.path.join(scratch, f"metrics-{uuid.uuid4().hex[:8]}")
    read_table(spark, tables, "fit_metrics").write.parquet(path)
    grid = common.spec_grid(spark, tables).where(F.col("spec_id") == 1)
    backtest = ev.rolling_backtest(common.panel(spark, tables), grid).cache()
    run_at = "2026-01-02 00:00:00"
    rg.publish_into(spark, backtest, path, run_at)
    n = spark.read.parquet(path).count()
    rg.publish_into(spark, backtest, path, run_at)
    assert spark.read.parquet(path).count() == n
    parsed = {r.series_key: r.mape for r in latest_metrics(spark.read.parquet(path)).collect()}
    for r in backtest.where((F.col("fold") == 0) & F.col("mape").isNotNull()).collect():
        assert math.isclose(parsed[f"{r.sku_id}__{r.store_id}"], r.mape, rel_tol=1e-12)


def test_backtest_folds_ignore_later_sales(spark, data_dir):
    hist = ingest_sales(read_table(spark, f"{data_dir}/odd", "daily_sales"))
    panel = dense_panel(hist)
    grid = read_table(spark, f"{data_dir}/odd", "spec_grid").where(F.col("spec_id") == 1)
    models = ev.backtest_models(panel, grid).where(F.col("fold") == 2)
    last = panel.groupBy("sku_id", "store_id").agg(F.max("date").alias("last"))
    bumped = panel.join(last, ["sku_id", "store_id"]).withColumn(
        "units_sold", F.when(F.col("date") > F.date_sub("last", 84), F.col("units_sold") + 1000)
        .otherwise(F.col("units_sold"))).drop("last")
    # The bump leaves each series' last date, so fold 2's cutoff (last - 84) is unchanged.
    again = ev.backtest_models(bumped, grid).where(F.col("fold") == 2)
    a = {(r.sku_id, r.store_id): r.coef for r in models.collect()}
    b = {(r.sku_id, r.store_id): r.coef for r in again.collect()}
    # Sums may add up in another order, so compare to rounding error.
    assert a and a.keys() == b.keys()
    assert all(np.allclose(a[k], b[k], rtol=1e-9, atol=1e-9) for k in a)


def test_generator_effects_are_recovered(spark):
    skus, stores = gen.build_catalog(spark, n_skus=20, n_stores=4, seed=7)
    series = gen.assign_series(skus, stores, stores_per_sku=2, seed=7)
    assert series.count() == 40 and series.groupBy("sku_id").count().where("count != 2").count() == 0
    sales = gen.generate_sales(series, "2024-01-01", "2025-12-31", seed=7)
    again = gen.generate_sales(series.repartition(3), "2024-01-01", "2025-12-31", seed=7)
    assert sales.exceptAll(again).count() == 0
    grid = spark.createDataFrame([(4, "multiplicative", 4, 3, 3, 0.1)], SPEC_GRID)
    models = fit_models(dense_panel(ingest_sales(sales)), grid, spec_id=4).collect()
    promo = sorted(math.exp(m.coef[18]) for m in models)
    holiday = sorted(math.exp(m.coef[19]) for m in models)
    assert abs(promo[len(promo) // 2] - 1.5) < 0.1
    assert abs(holiday[len(holiday) // 2] - 1.4) < 0.15


def test_sample_is_reproducible(spark, data_dir):
    hist = ingest_sales(read_table(spark, f"{data_dir}/sf0.01", "daily_sales"))
    a = gen.sample_series(hist, n_skus=10, stores_per_sku=2).collect()
    b = gen.sample_series(hist.repartition(4), n_skus=10, stores_per_sku=2).collect()
    assert sorted(a) == sorted(b)
    assert len({r.sku_id for r in a}) == 10


def test_days_of_few_series_are_generated_by_many_tasks(spark):
    series = spark.range(1).selectExpr("'A' AS sku_id", "explode(sequence(1, 50)) AS store_id", "'Food' AS category", "50.0D AS base_demand",
                                       "1.0D AS store_factor").withColumn("store_id", F.col("store_id").cast("string")).coalesce(1)
    sales = gen.generate_sales(series, "2025-01-01", "2025-01-10")
    filled = {r.task for r in sales.select(F.spark_partition_id().alias("task")).distinct().collect()}
    assert len(filled) > 1 and sales.count() == 500
