"""Streaming jobs equal their batch results whatever the batch boundaries and restarts."""

from __future__ import annotations

import glob
import os
import shutil
import time
import uuid

import pytest
from pyspark.sql import functions as F

from shelfcast.operators.ingest import HISTORY_COLUMNS, ingest_sales
from shelfcast.plans import common, forecasting, streams
from shelfcast.sources import history_table
from shelfcast.sources.tables import read_table
from shelfcast.streaming import requests as rq
from shelfcast.streaming import sales as ss

from helpers import assert_same_rows

N_FILES = 6


def _split(spark, df, order_col, root):
    """Write a table as N_FILES Parquet files in ``order_col`` order; return them in that order."""
    out = os.path.join(root, "all")
    df.repartitionByRange(N_FILES, order_col).sortWithinPartitions(order_col).write.parquet(out)
    return sorted(glob.glob(os.path.join(out, "part-*.parquet")))


def _feed_in_two_runs(files, feed_dir, run):
    """Deliver the first half, run, deliver the rest, run again from the same checkpoint."""
    os.makedirs(feed_dir)
    half = len(files) // 2
    for part in (files[:half], files[half:]):
        for f in part:
            shutil.copy(f, feed_dir)
            time.sleep(0.01)
        run()


@pytest.fixture()
def root(scratch):
    return os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")


def test_upsert_equals_batch_load(spark, data_dir, root):
    raw = read_table(spark, f"{data_dir}/odd", "daily_sales")
    files = _split(spark, raw, "loaded_at", root)

    def run():
        ss.upsert_history(ss.read_feed(spark, f"{root}/feed", files_per_batch=1), f"{root}/h", f"{root}/q",
                          f"{root}/ck").awaitTermination()

    _feed_in_two_runs(files, f"{root}/feed", run)
    got = history_table.read_history(spark, f"{root}/h").select(*HISTORY_COLUMNS).collect()
    assert_same_rows(got, ingest_sales(raw).collect())
    assert len(glob.glob(f"{root}/q/window=batch-*")) == N_FILES


def test_a_new_checkpoint_loses_no_earlier_rows(spark, data_dir, root):
    raw = read_table(spark, f"{data_dir}/odd", "daily_sales")
    files = _split(spark, raw, "loaded_at", root)
    # The second feed no longer holds the first one's files, and its stream starts with a checkpoint of its own.
    for part, batch in enumerate((files[:3], files[3:])):
        os.makedirs(f"{root}/feed-{part}")
        for f in batch:
            shutil.copy(f, f"{root}/feed-{part}")
        ss.store_daily_totals(ss.read_feed(spark, f"{root}/feed-{part}", files_per_batch=1), f"{root}/h", f"{root}/t", f"{root}/q", f"{root}/ck-{part}").awaitTermination()
    clean = ingest_sales(raw)
    assert_same_rows(history_table.read_history(spark, f"{root}/h").select(*HISTORY_COLUMNS).collect(), clean.collect())
    totals = clean.groupBy("store_id", "date").agg(F.sum("units_sold").alias("units"), F.countDistinct("sku_id").alias("skus"))
    assert_same_rows(ss.read_totals(spark, f"{root}/t").collect(), totals.collect())


def test_store_totals_equal_batch(spark, data_dir, root):
    raw = read_table(spark, f"{data_dir}/odd", "daily_sales")
    files = _split(spark, raw, "loaded_at", root)

    def run():
        ss.store_daily_totals(ss.read_feed(spark, f"{root}/feed", files_per_batch=2), f"{root}/h", f"{root}/t",
                              f"{root}/q", f"{root}/ck").awaitTermination()

    _feed_in_two_runs(files, f"{root}/feed", run)
    want = ingest_sales(raw).groupBy("store_id", "date").agg(F.sum("units_sold").alias("units"),
                                                             F.countDistinct("sku_id").alias("skus"))
    assert_same_rows(ss.read_totals(spark, f"{root}/t").collect(), want.collect())


def test_totals_are_summed_in_one_step(spark, data_dir):
    history = ingest_sales(read_table(spark, f"{data_dir}/odd", "daily_sales"))
    totals = ss.store_totals(history)
    # A partial and a final sum; telling SKUs apart would take two more steps that hold every SKU of every day.
    assert totals._jdf.queryExecution().executedPlan().toString().count("HashAggregate(") == 2
    want = history.groupBy("store_id", "date").agg(F.sum("units_sold").alias("units"), F.countDistinct("sku_id").alias("skus"))
    assert_same_rows(totals.collect(), want.collect())


def test_batches_take_no_memory_from_sorting(spark, data_dir, root, monkeypatch):
    _split(spark, read_table(spark, f"{data_dir}/odd", "daily_sales").limit(50), "loaded_at", root)
    cached = []
    monkeypatch.setattr(history_table, "merge_window", lambda batch, *_: cached.append(batch.is_cached))
    ss.upsert_history(ss.read_feed(spark, f"{root}/all"), f"{root}/h", f"{root}/q", f"{root}/ck").awaitTermination()
    assert cached == [False]


def test_late_alerts_once_each(spark, data_dir, root):
    raw = read_table(spark, f"{data_dir}/odd", "daily_sales")
    files = _split(spark, raw, "loaded_at", root)

    def run():
        ss.late_rows_alert(ss.read_feed(spark, f"{root}/feed", files_per_batch=1), f"{root}/a",
                           f"{root}/ck").awaitTermination()

    _feed_in_two_runs(files, f"{root}/feed", run)
    run()  # a restart with nothing new adds nothing
    got = spark.read.schema(streams.ALERT_SCHEMA).parquet(f"{root}/a").collect()
    assert_same_rows(got, ss.late_rows(raw).collect())


def test_request_stream_equals_batch(spark, data_dir, root):
    tables = f"{data_dir}/sf0.01"
    reqs = read_table(spark, tables, "forecast_requests")
    files = _split(spark, reqs, "requested_at", root)
    models, metrics = common.current_models(spark, tables), common.metrics(spark, tables)

    def run():
        rq.serve_requests(rq.read_requests(spark, f"{root}/feed", files_per_batch=1), models, metrics,
                          f"{root}/ans", f"{root}/ck").awaitTermination()

    _feed_in_two_runs(files, f"{root}/feed", run)
    got = spark.read.schema(streams.ANSWER_SCHEMA).parquet(f"{root}/ans").collect()
    assert_same_rows(got, forecasting.forecast_batch(spark, tables).collect())
