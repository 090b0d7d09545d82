"""Results worked out by hand for single rules: stored metrics, estimates, impact, flags, merges cut short."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.terms import fitted_slots
from shelfcast.operators import evaluate
from shelfcast.operators.forecast import forecast_detail
from shelfcast.operators.ingest import HISTORY_COLUMNS, ingest_sales
from shelfcast.operators.models import add_prediction
from shelfcast.operators.registry import read_registry
from shelfcast.operators.requests import parse_mape
from shelfcast.sources import history_table
from shelfcast.sources.tables import read_table

DAY = datetime.date(2025, 3, 1)


@pytest.mark.parametrize("text, mape", [
    ('{"mape": 8.5}', 8.5), ('{"mape": 9}', 9.0), ('{"n": 1, "mape": 8.5}', 8.5), ("{}", None), ('{"mape": null}', None),
    ('{"mape": "8.5"}', None), ('{"mape": NaN}', None), ("{'mape': 8.5}", None), ('{"mape": 8.5} junk', None),
    ('{"mape": 8.5', None), ("", None), ('{"mape": 1}, {"mape": 2}', None), (None, None)])
def test_only_numbers_in_valid_json_are_metrics(spark, text, mape):
    row = spark.createDataFrame([(text,)], "j string").select(parse_mape(F.col("j")).alias("mape")).first()
    assert row.mape == mape


def test_impact_scores_the_forecast_and_plans_whole_units(spark):
    scored = spark.createDataFrame([(1, "A", DAY, 10, 2.0, 12.9), (1, "A", DAY + datetime.timedelta(1), 4, 2.0, 3.0)],
                                   "model_id long, sku_id string, date date, units_sold long, unit_price double, yhat double")
    base = spark.createDataFrame([(1, DAY, 5), (1, DAY + datetime.timedelta(1), 5)], "model_id long, date date, baseline_units long")
    rows = {r.method: r for r in evaluate.impact(scored, base).collect()}
    assert rows["model"].mape == pytest.approx((29 + 25) / 2)  # of 12.9 and 3, not of the planned 12 and 3
    assert rows["model"].excess_value == 4.0 and rows["model"].stockout_rate == 0.5
    assert rows["baseline"].mape == pytest.approx((50 + 25) / 2)


def test_an_unknown_promotion_flag_counts_as_none(spark):
    row = (DAY, DAY, DAY + datetime.timedelta(10), [1.0] + [0.0] * 17 + [5.0, 0.0], 1.0, False, 0)
    columns = "date date, train_start date, train_end date, coef array<double>, sigma double, multiplicative boolean, is_holiday int, is_promotion int"
    got = add_prediction(spark.createDataFrame([(*row, None), (*row, 0), (*row, 1)], columns)).select("yhat").collect()
    assert [r.yhat for r in got] == [1.0, 1.0, 6.0]


def test_orders_without_terms_are_refused():
    with pytest.raises(ValueError):
        fitted_slots(0, 4, 0, False)


def test_exported_bounds_hold_a_negative_forecast(spark):
    rows = spark.createDataFrame([("A", "S", DAY, -2.0), ("A", "S", DAY, 10.0)], "sku_id string, store_id string, date date, forecast double")
    assert [tuple(r)[3:] for r in forecast_detail(rows).collect()] == [(0.0, 0.0, 0.0), (10.0, 8.2, 11.8)]


def test_a_missing_registry_is_empty(spark, scratch):
    assert read_registry(spark, f"{scratch}/no-such-registry").count() == 0


def test_a_merge_cut_short_loses_nothing(spark, data_dir, scratch):
    raw = read_table(spark, f"{data_dir}/odd", "daily_sales")
    late = F.col("loaded_at") > F.lit("2025-06-01").cast("timestamp")
    history, quarantine = f"{scratch}/cut/h", f"{scratch}/cut/q"
    history_table.load_sales(raw.where(~late), history, f"{quarantine}/initial")
    before = sorted(history_table.read_history(spark, history).collect(), key=str)
    stops = raw.where(late).withColumn("units_sold", F.when(F.rand(1) < 0.5, F.raise_error(F.lit("stopped for the test")).cast("long")).otherwise(F.col("units_sold")))
    with pytest.raises(Exception, match="stopped for the test"):
        history_table.write_history(ingest_sales(stops), history, "w1")
    assert sorted(history_table.read_history(spark, history).collect(), key=str) == before
    for _ in range(2):
        history_table.merge_window(raw.where(late), history, quarantine, "w1")
        got = history_table.read_history(spark, history).select(*HISTORY_COLUMNS).collect()
        assert sorted(got, key=str) == sorted(ingest_sales(raw).select(*HISTORY_COLUMNS).collect(), key=str)
