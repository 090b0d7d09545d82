"""Forecast laws: the fallback curve, bounds, horizons, branches and decomposition."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.forecast import decompose, fallback_forecast, forecast_batch
from shelfcast.operators.models import latest_usable_models, with_mode
from shelfcast.operators.requests import latest_metrics, normalize_requests, rejected_requests
from shelfcast.plans import common, forecasting
from shelfcast.sources.tables import FIT_METRICS, FORECAST_REQUESTS, read_table


def _requests(spark, rows):
    return spark.createDataFrame(rows, FORECAST_REQUESTS)


def test_fallback_without_noise_is_exact(spark):
    ts = datetime.datetime(2026, 1, 2)
    req = normalize_requests(_requests(spark, [(1, "sku_1", "store_1", 7, ts)]))
    rows = fallback_forecast(req, as_of="2026-01-01", noise_sd=0).orderBy("step").collect()
    assert [r.predicted_units for r in rows] == [100, 104, 104, 100, 96, 95, 98]
    assert rows[0].date == datetime.date(2026, 1, 2) and rows[0].lower_ci == 83 and rows[0].upper_ci == 117


def test_fallback_noise_is_reproducible_and_centred(spark):
    ts = datetime.datetime(2026, 1, 2)
    req = normalize_requests(_requests(spark, [(i, f"SKU_{i}", "STORE_1", 50, ts) for i in range(60)]))
    a = fallback_forecast(req, noise_sd=5).orderBy("sku_id", "step").collect()
    b = fallback_forecast(req.repartition(7), noise_sd=5).orderBy("sku_id", "step").collect()
    assert a == b
    clean = {r.step: r.predicted_units for r in fallback_forecast(req, noise_sd=0).collect()}
    mean_diff = sum(r.predicted_units - clean[r.step] for r in a) / len(a)
    assert abs(mean_diff) < 0.5
    assert all(0 <= r.lower_ci <= r.predicted_units <= r.upper_ci for r in a)


def test_request_validation_and_collapse(spark):
    ts = datetime.datetime(2026, 1, 2)
    # Made-up requests: padded and lower-case ids, a null horizon, bad horizons and a missing store.
    raw = _requests(spark, [(1, " sku_1 ", "store_1", None, ts), (2, "SKU_1", "STORE_1 ", 14, ts + datetime.timedelta(1)),
                            (3, "SKU_1", "STORE_1", 0, ts), (4, "SKU_1", "", 5, ts), (5, "SKU_1", "STORE_1", 400, ts)])
    acc = {(r.sku_id, r.store_id, r.horizon_days): r for r in normalize_requests(raw).collect()}
    assert set(acc) == {("SKU_1", "STORE_1", 14), ("SKU_1", "STORE_1", 400)}
    assert acc[("SKU_1", "STORE_1", 14)].n_requests == 2 and acc[("SKU_1", "STORE_1", 14)].first_requested_at == ts
    assert sorted(r.request_id for r in rejected_requests(raw).collect()) == [3, 4]


def test_parse_mape_rules(spark):
    t = datetime.datetime
    # Made-up metrics records, including broken JSON and a text mape.
    rows = [("A__B", '{"mape": 8.5}', t(2025, 1, 1)), ("A__B", '{"mape": "9.1"}', t(2025, 2, 1)),
            ("C__D", 'not json', t(2025, 1, 1)), ("E__F", '{"rmse": 1, "mape": 7}', t(2025, 1, 1)),
            ("G__H", '{}', t(2025, 1, 1))]
    got = {r.series_key: r.mape for r in latest_metrics(spark.createDataFrame(rows, FIT_METRICS)).collect()}
    assert got == {"A__B": None, "C__D": None, "E__F": 7.0, "G__H": None}


@pytest.fixture(scope="module")
def batch(spark, data_dir):
    return forecasting.forecast_batch(spark, f"{data_dir}/sf0.01").collect()


def test_forecast_batch_laws(spark, data_dir, batch):
    req = common.accepted_requests(spark, f"{data_dir}/sf0.01").collect()
    by_req = {}
    for r in batch:
        by_req.setdefault((r.sku_id, r.store_id, r.horizon_days), []).append(r)
    assert set(by_req) == {(r.sku_id, r.store_id, r.horizon_days) for r in req}
    for key, rows in by_req.items():
        rows.sort(key=lambda r: r.step)
        assert [r.step for r in rows] == list(range(1, key[2] + 1))
        assert len({r.model for r in rows}) == 1
        dates = [r.date for r in rows]
        assert all((b - a).days == 1 for a, b in zip(dates, dates[1:]))
        assert all(0 <= r.lower_ci <= r.predicted_units <= r.upper_ci for r in rows)
    models = {(r.sku_id, r.store_id) for r in latest_usable_models(common.registry(spark, f"{data_dir}/sf0.01")).collect()}
    for key, rows in by_req.items():
        assert (rows[0].model == "trend_seasonal") == (key[:2] in models)


def test_decomposition_adds_up(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    parts = decompose(common.current_models(spark, tables), horizon=10).collect()
    assert parts
    for r in parts:
        assert r.trend + r.weekly + r.yearly + r.regressors == pytest.approx(r.total, abs=1e-9)


def test_model_forecast_uses_model_formula(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    models = with_mode(latest_usable_models(read_table(spark, tables, "model_versions")),
                       read_table(spark, tables, "spec_grid"))
    m = models.where(~F.col("multiplicative")).limit(1).collect()[0]
    req = normalize_requests(_requests(spark, [(1, m.sku_id, m.store_id, 3, datetime.datetime(2026, 1, 2))]))
    metrics = latest_metrics(read_table(spark, tables, "fit_metrics"))
    rows = forecast_batch(req, models, metrics).orderBy("step").collect()
    parts = decompose(models.where((F.col("sku_id") == m.sku_id) & (F.col("store_id") == m.store_id)), 3) \
        .orderBy("step").collect()
    for r, p in zip(rows, parts):
        assert r.predicted_units == max(0, int(p.forecast))
        assert r.model == "trend_seasonal"
