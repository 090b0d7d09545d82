"""Weekly retraining replayed in one pass equals a load and a fit for each week."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from shelfcast.functions.columns import SERIES_KEYS, holiday_flag, to_units
from shelfcast.operators import ingest, models, panel, replay
from shelfcast.plans import common, evaluation
from shelfcast.sources.tables import stored

from helpers import assert_same_rows

WEEKS = 3


def test_replay_equals_a_load_and_a_fit_for_each_week(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    raw, whole, spec = common.raw_sales(spark, tables), common.stored_panel(spark, tables), common.spec(spark, tables, 1)
    last_day = whole.agg(F.max("date")).first()[0]
    first, expected = None, []
    for week in range(1, WEEKS + 1):
        start = last_day - datetime.timedelta(7 * (WEEKS - week + 1) - 1)
        known = panel.dense_panel(ingest.sales_as_known_at(raw, f"{start} 06:00:00"))
        fresh = stored(models.with_mode(models.fit_models(known, spec, cutoff=str(start - datetime.timedelta(1))), spec), "models-of-a-week")
        first = first or fresh
        days = whole.where(F.col("date").between(start, start + datetime.timedelta(6))).select(
            *SERIES_KEYS, "date", "units_sold", F.lit(0).alias("is_promotion"), holiday_flag("date").alias("is_holiday"))
        for method, used, other in (("weekly", fresh, first), ("once", first, fresh)):
            both = days.join(used, SERIES_KEYS).join(other.select(*SERIES_KEYS), SERIES_KEYS, "left_semi")
            rows = models.add_prediction(both).select("units_sold", "yhat", to_units("yhat").alias("plan")).collect()
            errors = [abs(r.units_sold - r.yhat) / r.units_sold for r in rows if r.units_sold]
            expected.append((week, method, start, len(rows), 100 * sum(errors) / len(errors),
                             sum(r.units_sold > r.plan for r in rows) / len(rows), sum(max(0, r.plan - r.units_sold) for r in rows)))
    found = evaluation.weekly_cycle_replay(spark, tables, WEEKS).collect()
    assert_same_rows(found, expected, digits=5)
    assert len({tuple(r)[2:] for r in found if r.week == 1}) == 1  # both methods use the same models in the first week


def test_a_correction_counts_from_the_week_after_it_came(spark):
    at = lambda day, hour, second=0: datetime.datetime(2025, 3, day, hour, 0, second, tzinfo=datetime.timezone.utc)
    rows = [("a", 5, None, at(2, 1)), ("A ", 7, 1, at(3, 6)),  # known at the very moment of the first run
            ("A", 9, 0, at(3, 6, 1)), ("A", 1, 0, at(17, 6, 1))]  # just after the first run and just after the last
    raw = spark.createDataFrame([(datetime.date(2025, 3, 1), s, "1", None, u, p, 0, None, t) for s, u, p, t in rows],
                                "date date, sku_id string, store_id string, category string, units_sold long, is_promotion int, "
                                "is_holiday int, unit_price double, loaded_at timestamp")
    found = replay.known_by_week(raw, datetime.date(2025, 3, 3), 3).select("week", "units_sold", "is_promotion").collect()
    assert sorted(map(tuple, found)) == [(1, 7, 1), (2, 9, 0), (3, 9, 0)]
    empty = replay.replay_weeks(raw.limit(0), panel.dense_panel(ingest.ingest_sales(raw.limit(0))),
                                spark.createDataFrame([(1, "additive", 0, 1, 0, 1.0)], "spec_id int, mode string, changepoints int, weekly_order int, yearly_order int, ridge double"))
    assert empty.count() == 0
