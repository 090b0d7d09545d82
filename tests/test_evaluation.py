"""Scores of models and backtests, on small made-up tables with results worked out by hand."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import evaluate as ev

from helpers import rows_of

DAY_0 = datetime.date(2025, 3, 3)
PANEL = "sku_id string, store_id string, date date, units_sold long, is_promotion int, is_holiday int, unit_price double"
SCORED = "sku_id string, store_id string, spec_id int, fold int, cutoff date, step int, units_sold long, yhat double, yhat_lower double, yhat_upper double"
BACKTEST = "sku_id string, store_id string, spec_id int, fold int, mape double, coverage double"


def day(n: int) -> datetime.date:
    return DAY_0 + datetime.timedelta(n)


@pytest.fixture(scope="module")
def days(spark):
    """40 days with 4 units each, none on day 12 and a promotion on day 11."""
    return spark.createDataFrame([("A", "1", day(i), 0 if i == 12 else 4, int(i == 11), 0, 2.0) for i in range(40)], PANEL)


def constant_model(model_id: int, version: int, train_end: int, level: float, promo: float = 0.0):
    return (model_id, "A", "1", version, day(0), day(train_end), [level] + [0.0] * 17 + [promo, 0.0], 1.0, False)


MODEL = "model_id long, sku_id string, store_id string, version int, train_start date, train_end date, coef array<double>, sigma double, multiplicative boolean"


def test_each_version_is_scored_on_the_days_after_its_training(spark, days):
    models = spark.createDataFrame([constant_model(1, 1, 9, 5.0, 1.0), constant_model(2, 2, 37, 3.0), constant_model(3, 3, 39, 3.0)], MODEL)
    found = ev.accuracy(ev.model_scored_days(days, models, horizon=4)).collect()
    # Version 1: forecasts 5, 6, 5, 5 for 4, 4, 0, 4 units. Version 2 has two days left, version 3 none.
    assert rows_of(found) == [(1, "A", "1", 1, 4, 1, round(100 * (0.25 + 0.5 + 0.25) / 3, 6), 2.25), (2, "A", "1", 2, 2, 0, 25.0, -1.0)]


def test_last_week_is_repeated_from_each_origin(spark, days):
    origins = spark.createDataFrame([("A", "1", 1, day(13)), ("A", "1", 2, day(5)), ("A", "1", 3, day(6))], "sku_id string, store_id string, model_id long, cutoff date")
    found = ev.seasonal_naive(days, origins, ["model_id"], horizon=14).collect()
    assert len(found) == 28 and {r.model_id for r in found} == {1, 3}  # six days before the second origin are too few
    assert sorted((r.model_id, r.step, r.date) for r in found if r.baseline_units == 0) == [(1, 6, day(19)), (1, 13, day(26))]


def test_impact_of_models_and_of_repeated_weeks(spark, days):
    models = spark.createDataFrame([constant_model(1, 1, 9, 5.9)], MODEL)
    origins = models.select("model_id", "sku_id", "store_id", F.col("train_end").alias("cutoff"))
    found = {r.method: tuple(r)[1:] for r in ev.impact(ev.model_scored_days(days, models, 4), ev.seasonal_naive(days, origins, ["model_id"], 4)).collect()}
    # Plans of 5 and of 4 units for 4, 4, 0 and 4 sold, at a price of 2.
    assert found["model"] == pytest.approx((4, 47.5, 0.0, 2.0 * (1 + 1 + 5 + 1), 1))
    assert found["baseline"] == pytest.approx((4, 0.0, 0.0, 2.0 * 4, 1))
    assert found["difference"] == pytest.approx((0, 47.5, 0.0, 8.0, 0))
    none = {r.method: tuple(r)[1:] for r in ev.impact(ev.model_scored_days(days.limit(0), models, 4), ev.seasonal_naive(days, origins, ["model_id"], 4)).collect()}
    assert none["model"] == (0, None, None, 0.0, 0)


def test_folds_are_scored_by_error_and_coverage(spark):
    rows = [("A", "1", 1, 0, day(0), step, units, yhat, yhat - 1, yhat + 1)
            for step, units, yhat in [(1, 4, 5.0), (7, 0, 2.0), (8, 10, 5.0), (9, 2, 2.0)]]
    scored = spark.createDataFrame(rows, SCORED)
    assert rows_of(ev.score_folds(scored).collect()) == [("A", "1", 1, 0, day(0), 4, 1, 25.0, 0.5)]
    assert rows_of(ev.interval_coverage(scored).collect()) == [(1, 1, 2, 0.5, 2.0), (1, 2, 2, 0.5, 2.0)]


def test_best_specification_and_summary(spark):
    backtest = spark.createDataFrame([
        ("A", "1", 1, 0, 10.0, 1.0), ("A", "1", 1, 1, 30.0, 0.5), ("A", "1", 2, 0, 20.0, 1.0), ("A", "1", 3, 0, None, 0.0),  # a tie
        ("B", "1", 1, 0, None, 0.0), ("B", "1", 2, 0, 50.0, 0.5), ("C", "1", 2, 0, None, 0.0), ("D", "1", 2, 0, 90.0, 0.5)], BACKTEST)
    assert rows_of(ev.tune(backtest).collect()) == [("A", "1", 1, 20.0, 2), ("B", "1", 2, 50.0, 1), ("C", "1", 2, None, 0), ("D", "1", 2, 90.0, 1)]
    found = {(r.spec_id, r.fold): tuple(r)[2:] for r in ev.summary(backtest).collect()}
    assert found[2, 0] == pytest.approx((4, 3, 160 / 3, 50.0, 0.5)) and found[1, 0] == (2, 1, 10.0, 10.0, 0.5)
    assert found[3, 0] == (1, 0, None, None, 0.0)


def test_residual_correction(spark):
    rows = [("A", day(9), day(i), r) for i, r in [(5, 2.0), (6, 1.0), (8, 4.0), (9, 2.0)]]  # day 7 is missing
    rows += [("B", day(9), day(8), 1.0), ("B", day(9), day(9), 5.0), ("C", day(9), day(8), 3.0)]
    resid = spark.createDataFrame(rows, "sku_id string, train_end date, date date, residual double")
    found = {r.sku_id: (r.phi, r.last_residual) for r in ev.ar1_from_residuals(resid, ["sku_id"], "train_end").collect()}
    assert found == {"A": (0.5, 2.0), "B": (0.99, 5.0), "C": (0.0, 0.0)}
    step = spark.range(1, 4).select(ev.hybrid_correction(F.lit(10.0), F.lit(0.5), F.lit(2.0), F.col("id")))
    assert [r[0] for r in step.collect()] == [11.0, 10.5, 10.25]


def test_residual_sums_of_each_fold(spark, days):
    folds = spark.createDataFrame([constant_model(0, 1, 9, 5.0), constant_model(1, 1, 13, 5.0, 1.0)], MODEL).withColumnsRenamed({"model_id": "fold"})
    found = ev.fold_residual_sums(days, folds.withColumn("cutoff", F.col("train_end"))).collect()
    # One unit too many a day; in the second fold two on the promotion day and five on the day without sales.
    assert rows_of(found) == [("A", "1", 0, 9.0, 9.0, -1.0), ("A", "1", 1, 27.0, 40.0, -1.0)]
