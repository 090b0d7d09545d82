"""Jobs that find events, choose methods and plan stock, on small made-up histories with results worked out by hand."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import evaluate as ev
from shelfcast.operators import events, listings, planning, segments
from shelfcast.plans import common, deployment, forecasting, sales

from helpers import assert_same_rows, rows_of

PANEL = "sku_id string, store_id string, date date, category string, units_sold long, is_promotion int, is_holiday int, unit_price double, filled int"
DAY_0 = datetime.date(2025, 3, 3)  # a Monday


def day(n: int) -> datetime.date:
    return DAY_0 + datetime.timedelta(n)


def series(units: list[int], sku: str = "A", store: str = "1", promo: tuple = (), filled: tuple = (), price: float | None = 2.0, category: str | None = "Food") -> list[tuple]:
    return [(sku, store, day(i), category, u, int(i in promo), 0, price, int(i in filled)) for i, u in enumerate(units)]


def panel(spark, *parts):
    return spark.createDataFrame([row for part in parts for row in part], PANEL)


def test_stockout_runs(spark):
    usual = [2] * 28
    days = panel(
        spark,
        series(usual + [0] * 3 + [1] + [0] * 4, "A"),            # two runs, the second still open
        series([2] * 27 + [0] * 9, "B"),                         # only 27 days before the run
        series(usual + [0] * 3, "C", filled=(28, 29, 30)),       # nothing but missing data
        series(usual + [0] * 3, "D", filled=(28, 30)),           # one reported day is enough
        series([1, 0] * 14 + [0] * 9 + [3], "E"),                # the zero before belongs to the run
        series(usual + [0] * 2, "F"))                            # 4 units lost are too few
    found = {(r.sku_id, r.first_day): tuple(r)[3:] for r in events.stockout_runs(days).collect()}
    assert found == {
        ("A", day(28)): (day(30), 3, 3, 56, 6.0, 0), ("A", day(32)): (day(35), 4, 4, 49, 7.0, 1),
        ("D", day(28)): (day(30), 3, 1, 56, 6.0, 1)}
    assert events.stockout_runs(days, min_lost=4).where("sku_id = 'F'").count() == 1


def test_demand_segments(spark):
    days = panel(
        spark, series([5] * 10, "A", price=8.0), series([1, 0, 0, 0, 0, 0, 0, 0, 0, 9], "B", price=10.0), series([0, 0, 3, 0, 3], "C", price=5.0),
        series([1] * 20, "D", "2", price=1.0), series([1] * 20, "D", "1", price=1.0), series([0, 0], "E"), series([4], "F", price=None))
    found = {(r.sku_id, r.store_id): r for r in segments.demand_segments(days).collect()}
    assert {k: (r.pattern, r.revenue, r.revenue_class) for k, r in found.items()} == {
        ("A", "1"): ("smooth", 400.0, "A"), ("B", "1"): ("lumpy", 100.0, "A"), ("C", "1"): ("intermittent", 30.0, "B"),
        ("D", "1"): ("smooth", 20.0, "B"), ("D", "2"): ("smooth", 20.0, "C"), ("E", "1"): ("none", 0.0, "C"), ("F", "1"): ("smooth", 0.0, "C")}
    assert [found[k].share_before for k in sorted(found, key=lambda k: (-found[k].revenue, k))] == pytest.approx([0, 400 / 570, 500 / 570, 530 / 570, 550 / 570, 1, 1])
    assert found["B", "1"].demand_interval == 5 and found["B", "1"].cv2 == pytest.approx(16 / 25) and found["E", "1"].cv2 is None


def test_segments_without_revenue(spark):
    assert [r.share_before for r in segments.demand_segments(panel(spark, series([0, 1], price=None))).collect()] == [0.0]
    assert segments.demand_segments(panel(spark)).count() == 0


def test_stock_levels(spark):
    scored = spark.createDataFrame(
        [("Food", 10, 10.5, 2.0, 3.0), ("Food", 14, 10.5, 2.0, None), (None, 0, -9.0, 2.0, 1.0)], "category string, units_sold long, yhat double, sigma double, unit_price double")
    found = {(r.category, r.level_pct): tuple(r)[2:] for r in planning.stock_levels(scored).collect()}
    # Half of 10.5 +- 2 lies below 10.5, planned as 10; 99 % lies below 15.15, planned as 15.
    assert found["Food", 50] == (2, 0.5, 0, 0.0, 0) and found["Food", 99] == (2, 0.0, 6, 15.0, 1)
    assert found["Unknown", 99] == (1, 0.0, 0, 0.0, 1) and found[None, 50] == (3, pytest.approx(1 / 3), 0, 0.0, 0) and len(found) == 21


def test_repeated_week_is_scored_like_a_model(spark):
    week = [1, 2, 3, 4, 5, 6, 7]
    days = panel(spark, series(week * 4 + [2, 4, 6, 8, 10, 12, 14] * 4, "A"), series(week + [2 * u for u in week] * 4, "B"), series([3] * 34, "C"))
    found = {r.sku_id: r.score for r in planning.naive_scores(days).collect()}
    assert found == {"A": 50.0, "B": 50.0}  # C has only 6 days before its cutoff


def test_method_of_least_error_wins(spark):
    tests = [("A", 2, 0, 10.0), ("A", 2, 1, 20.0), ("A", 1, 0, 15.0), ("B", 1, 0, 9.0), ("C", 3, 0, None), ("D", 4, 0, 5.0), ("D", 5, 0, 5.0)]
    backtest = spark.createDataFrame([(s, "1", *rest) for s, *rest in tests], "sku_id string, store_id string, spec_id int, fold int, mape double")
    naive = spark.createDataFrame([("A", "1", 15.0), ("B", "1", 8.0), ("C", "1", None), ("D", "1", None)], "sku_id string, store_id string, score double")
    found = {r.sku_id: (r.spec_id, r.score) for r in planning.choose_methods(backtest, naive).collect()}
    assert found == {"A": (1, 15.0), "B": (None, 8.0), "C": (None, None), "D": (4, 5.0)}


def test_totals_are_shared_out(spark):
    rows = [("A", 1.0), ("B", 3.0), ("C", 0.0)]
    series_rows = spark.createDataFrame([(s, "1", "Food", d, y if d == day(0) else 0.0) for s, y in rows for d in (day(0), day(1))] + [("Z", "2", "Home", day(0), 7.0)],
                                        "sku_id string, store_id string, category string, date date, yhat double")
    totals = spark.createDataFrame([("1", "Food", day(0), 8.0), ("1", "Food", day(1), 6.0)], "store_id string, category string, date date, yhat double")
    found = {(r.sku_id, r.date): (r.total, r.reconciled) for r in planning.reconciled(series_rows, totals).collect()}
    assert found == {("A", day(0)): (8.0, 2.0), ("B", day(0)): (8.0, 6.0), ("C", day(0)): (8.0, 0.0), ("A", day(1)): (6.0, 2.0), ("B", day(1)): (6.0, 2.0),
                     ("C", day(1)): (6.0, 2.0), ("Z", day(0)): (7.0, 7.0)}


def _changed_sales(spark, tables: str, folder: str) -> str:
    """A copy of the tables whose units are tripled in the last 28 days of each series."""
    feed = spark.read.parquet(f"{tables}/daily_sales.parquet")
    last = common.panel(spark, tables).groupBy("sku_id", "store_id").agg(F.max("date").alias("last"))
    keys = [F.upper(F.trim(c)).alias(c) for c in ("sku_id", "store_id")]
    changed = feed.select(*keys, *feed.columns[:1], *feed.columns[3:]).join(last, ["sku_id", "store_id"], "left").withColumn(
        "units_sold", F.when(F.col("date") > F.date_sub("last", 28), F.col("units_sold") * 3).otherwise(F.col("units_sold")))
    changed.select(feed.columns).write.parquet(f"{folder}/daily_sales.parquet")
    for name in ("spec_grid", "promo_calendar", "store_weather"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_closing_days_score_as_the_whole_history(spark):
    wave = lambda n: [(i * i) % 11 for i in range(n)]
    undated = [(sku, "1", None, "Food", 3, 0, 0, 2.0, 0) for sku in ("A", "C", "Z")]
    whole = panel(spark, *[series(wave(n), sku) for n, sku in ((200, "A"), (113, "B"), (91, "C"), (40, "D"), (5, "E"))], undated)
    recent = planning.closing_days(whole)
    assert "Sort [" not in recent._jdf.queryExecution().executedPlan().toString()
    assert {r.sku_id: r["count"] for r in recent.groupBy("sku_id").count().collect()} == {"A": 113, "B": 112, "C": 92, "D": 40, "E": 5, "Z": 1}
    for scores in (planning.naive_scores, ev.fold_scored_rows):
        assert_same_rows(scores(recent).collect(), scores(whole).collect())


def test_deployment_starts_from_nothing(spark, data_dir, scratch):
    tables, store = f"{data_dir}/sf0.001", f"{scratch}/deployment"
    before = deployment.answer_from_store(spark, tables, store).collect()
    assert before and {r.model for r in before} == {"fallback"} and all(r.yhat is None and r.mape_historical == 12.5 for r in before)
    deployment.train_missing(spark, tables, store)
    answers = deployment.answer_from_store(spark, tables, store).collect()
    deployment.train_missing(spark, tables, store)  # nothing is left to train
    assert_same_rows(deployment.answer_from_store(spark, tables, store).collect(), answers)
    found = deployment.first_deployment_forecasts(spark, tables)
    assert "/forecasts/" in found.inputFiles()[0] and rows_of(found.collect()) == rows_of(answers)
    for r in found.where("model = 'trend_seasonal'").collect():
        assert r.predicted_units == max(0, int(r.yhat)) and 0 <= r.lower_ci <= r.predicted_units <= r.upper_ci


@pytest.mark.parametrize("job, name", [
    (sales.ingest_daily_sales, "history"), (sales.history_quarantine_rows, "history_quarantine"), (sales.dense_sales_panel, "panel"),
    (forecasting.normalize_requests, "accepted"), (forecasting.forecast_request_rejections, "rejections"), (forecasting.forecast_batch, "forecasts")])
def test_jobs_leave_their_tables(spark, data_dir, job, name):
    tables = f"{data_dir}/odd"
    first, again = job(spark, tables), job(spark, tables)
    assert all(name in path for path in first.inputFiles()) and not set(first.inputFiles()) & set(again.inputFiles())
    assert first.count() > 0 and first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()


def test_bounds_are_as_wide_as_past_errors(spark):
    # Errors of 1 to 10 sigmas in the first week, none in the second, and a fold without any deviation.
    scored = spark.createDataFrame([(1 + i % 7, 10 * i, 0.0, 10.0) for i in range(1, 11)] + [(1, 5, 0.0, 0.0)], "step int, units_sold long, yhat double, sigma double")
    factors = planning.error_factors(scored)
    assert list(map(tuple, factors.collect())) == [(1, 9.0)]
    model = spark.createDataFrame([("A", "1", day(0), day(99), [20.0] + [0.0] * 19, 2.0, False)],
                                  "sku_id string, store_id string, train_start date, train_end date, coef array<double>, sigma double, multiplicative boolean")
    rows = planning.calibrated_bounds(model, factors, horizon=8).orderBy("step").collect()
    assert tuple(rows[0])[2:] == (1, day(100), 1, 9.0, 20.0, 2.0, 38.0) and tuple(rows[7])[2:] == (8, day(107), 2, None, 20.0, None, None)


def test_empty_shelves_do_not_lower_the_forecast(spark):
    usual = [20 + i % 7 for i in range(200)]
    empty = usual[:120] + [0] * 30 + usual[150:]
    days = panel(spark, series(usual, "A"), series(empty, "B"))
    runs = events.stockout_runs(days)
    spec = spark.createDataFrame([(1, "additive", 0, 3, 0, 0.1)], "spec_id int, mode string, changepoints int, weekly_order int, yearly_order int, ridge double")
    models = planning.with_mode(planning.fit_without_stockouts(days, runs, spec), spec).cache()
    assert {(r.sku_id, r.corrected): (r.n_obs, r.train_end) for r in models.collect()} == {
        ("A", False): (200, day(199)), ("A", True): (200, day(199)), ("B", False): (200, day(199)), ("B", True): (170, day(199))}
    rows = planning.stockout_corrected(models, runs).collect()
    assert len(rows) == 56 and all(r.corrected == r.as_sold and r.stockout_days == 0 for r in rows if r.sku_id == "A")
    lost = [r for r in rows if r.sku_id == "B"]
    assert all(r.stockout_days == 30 for r in lost) and sum(r.corrected for r in lost) > sum(r.as_sold for r in lost) + 28
    assert all(abs(r.corrected - usual[(200 + r.step - 1) % 7]) < 1 for r in lost)


def test_new_listings_start_from_sales_elsewhere(spark):
    days = panel(spark, series([4] * 60, "A"), series([0] * 60, "B"), [(s, "2", day(i + 40), "Food", 7, 0, 0, None, 0) for s in "A" for i in range(10)])
    wanted = spark.createDataFrame([("A", "1"), ("A", "9"), ("A", "9"), ("Z", "9")], "sku_id string, store_id string")
    listed = listings.listings(days, wanted)
    found = {(r.sku_id, r.store_id): tuple(r)[2:] for r in listings.listing_forecasts(days, listed).collect()}
    # Before day 40 product A sold 4 a day at one store, and the average series 2; before day 60 ten days at the other store join.
    average = (28 * 4 + 70) / 66
    assert found == {
        ("A", "2"): (day(40), 10, 70, 20.0, pytest.approx(10 * (112 + 14) / 42)),
        ("A", "9"): (day(60), 28, None, pytest.approx(28 * average), pytest.approx(28 * (182 + 7 * average) / (38 + 14))),
        ("Z", "9"): (day(60), 28, None, pytest.approx(28 * average), pytest.approx(14 * average))}
