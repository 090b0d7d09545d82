"""Loading rules on hand-made rows, and the laws of point-in-time loads and window merges."""

from __future__ import annotations

import datetime
import os
import uuid

from pyspark.sql import functions as F

from shelfcast.functions.columns import strip_ws, utc_moment
from shelfcast.operators.ingest import HISTORY_COLUMNS, ingest_sales, quarantine_report, sales_as_known_at
from shelfcast.operators.panel import dense_panel
from shelfcast.plans import lifecycle
from shelfcast.sources import history_table, sales_csv
from shelfcast.sources.tables import DAILY_SALES, SchemaMismatch, read_table, validate_schema

from helpers import assert_same_rows

T0 = datetime.datetime(2025, 3, 2, 4, 0)
D = datetime.date(2025, 3, 1)


def _raw(spark, rows):
    return spark.createDataFrame(rows, DAILY_SALES)


def test_latest_delivery_and_maxima(spark):
    later = T0 + datetime.timedelta(days=3)
    rows = [
        (D, "sku_1 ", "store_1", "food ", 5, 0, 0, 2.0, T0),
        (D, "SKU_1", "STORE_1", "FOOD", 5, 0, 0, 2.0, T0),          # same key, same delivery
        (D, "SKU_1", "STORE_1", None, 7, None, 0, None, later),     # restatement
        (D, "SKU_1", "STORE_1", "Home", 3, 1, 0, 1.5, later),       # same restatement time
        (D, "SKU_1", "STORE_1", "Apparel", -1, 1, 0, 9.0, later + datetime.timedelta(1)),  # invalid, ignored
        (D, "  ", "STORE_1", "Food", 1, 0, 0, 1.0, T0),
        (D, "SKU_2", "STORE_1", "Food", None, 0, 0, 1.0, T0),
        (datetime.date(2025, 12, 24), "SKU_2", "STORE_1", None, 4, None, 0, None, T0),
    ]
    got = {(r.sku_id, r.date): r for r in ingest_sales(_raw(spark, rows)).collect()}
    assert set(got) == {("SKU_1", D), ("SKU_2", datetime.date(2025, 12, 24))}
    r = got[("SKU_1", D)]
    assert (r.units_sold, r.is_promotion, r.unit_price, r.category, r.loaded_at) == (7, 1, 1.5, "Home", later)
    x = got[("SKU_2", datetime.date(2025, 12, 24))]
    assert (x.is_holiday, x.category, x.is_promotion) == (1, None, None)
    reasons = {r.reason: r.row_count for r in quarantine_report(_raw(spark, rows)).collect()}
    assert reasons == {"missing_key": 1, "missing_units": 1, "negative_units": 1}


def test_row_order_does_not_matter(spark, data_dir):
    raw = read_table(spark, f"{data_dir}/odd", "daily_sales")
    a = ingest_sales(raw).collect()
    b = ingest_sales(raw.repartition(5).orderBy(F.rand(3))).collect()
    assert_same_rows(a, b)


def test_panel_fills_gaps_with_carried_values(spark):
    rows = [(D, "S", "T", "Food", 4, 1, 0, 2.5, T0),
            (D + datetime.timedelta(3), "S", "T", None, 6, 0, 0, None, T0)]
    panel = dense_panel(ingest_sales(_raw(spark, rows))).orderBy("date").collect()
    assert [(r.units_sold, r.filled, r.category, r.unit_price) for r in panel] == [
        (4, 0, "Food", 2.5), (0, 1, "Food", 2.5), (0, 1, "Food", 2.5), (6, 0, None, None)]


def test_known_at_laws(spark, data_dir):
    raw = read_table(spark, f"{data_dir}/odd", "daily_sales")
    early = {(r.sku_id, r.store_id, r.date) for r in sales_as_known_at(raw, "2025-06-01 00:00:00").collect()}
    late = {(r.sku_id, r.store_id, r.date) for r in sales_as_known_at(raw, "2025-09-01 00:00:00").collect()}
    assert early <= late
    assert_same_rows(sales_as_known_at(raw, "2030-01-01 00:00:00").collect(), ingest_sales(raw).collect())


def test_window_merges_equal_one_load(spark, data_dir, scratch):
    raw = read_table(spark, f"{data_dir}/odd", "daily_sales")
    root = os.path.join(scratch, f"merge-{uuid.uuid4().hex[:8]}")
    cuts = ["2025-03-01 00:00:00", "2025-09-01 00:00:00", "2025-12-10 00:00:00", "2030-01-01 00:00:00"]
    ts = F.col("loaded_at")
    history_table.load_sales(raw.where(ts <= F.lit(cuts[0]).cast("timestamp")), f"{root}/h", f"{root}/q0")
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        window = raw.where((ts > F.lit(a).cast("timestamp")) & (ts <= F.lit(b).cast("timestamp")))
        history_table.merge_window(window, f"{root}/h", f"{root}/q", f"w{i}")
        if i == 1:  # a rerun of the same window changes nothing
            history_table.merge_window(window, f"{root}/h", f"{root}/q", f"w{i}")
    merged = history_table.read_history(spark, f"{root}/h").select(*HISTORY_COLUMNS).collect()
    assert_same_rows(merged, ingest_sales(raw).collect())


def test_rows_are_sorted_once_to_resolve_and_to_store_them(spark, scratch):
    later = T0 + datetime.timedelta(days=3)
    rows = [(D, "S", "T", "Food", 4, 1, 0, 2.5, T0), (D, "s ", "T", None, 6, None, 0, None, later), (D, "S", "T", "Home", 5, 0, 0, 1.0, later),
            (D + datetime.timedelta(40), "S", "T", None, 3, None, 0, None, None), (D + datetime.timedelta(40), "S", "T", None, 3, None, 0, None, None),
            (None, "S", "T", "Food", 1, 0, 0, 1.0, T0), (None, "S", "T", "Food", 2, 0, 0, 1.0, T0), (D, None, "T", "Food", 1, 0, 0, 1.0, T0)]
    clean = ingest_sales(_raw(spark, rows), {history_table.PARTITION_COLUMN: history_table.month_of_sale()})
    plan = history_table.rows_to_store(clean, "w")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1
    for path, some in (("some", rows), ("none", [])):
        root = os.path.join(scratch, f"sorted-{uuid.uuid4().hex[:8]}-{path}")
        history_table.merge_window(_raw(spark, some), f"{root}/h", f"{root}/q", "w")
        assert_same_rows(history_table.read_history(spark, f"{root}/h").collect(), ingest_sales(_raw(spark, some)).collect())
    assert ingest_sales(_raw(spark, rows)).count() == 3


def test_only_months_with_several_windows_are_resolved(spark, scratch):
    later, march, april = T0 + datetime.timedelta(days=40), D, D + datetime.timedelta(35)
    first = [(march, "S", "T", "Food", 4, 1, 0, 2.5, T0), (march, "S", "T", "Food", 4, 1, 0, 2.5, T0), (april, "S", "T", "Food", 2, 0, 0, 2.5, T0),
             (None, "S", "T", "Food", 1, 0, 0, 1.0, T0)]
    second = [(april, "S", "T", None, 9, None, 0, None, later), (None, "S", "T", "Home", 3, 0, 0, 1.0, later)]
    root = os.path.join(scratch, f"months-{uuid.uuid4().hex[:8]}")
    for name, rows in (("w0", first), ("w1", second)):
        history_table.merge_window(_raw(spark, rows), f"{root}/h", f"{root}/q", name)
    assert_same_rows(history_table.read_history(spark, f"{root}/h").collect(), ingest_sales(_raw(spark, first + second)).collect())
    for month, rows, resolved in (("2025-03", 1, False), ("2025-04", 1, True)):
        found = history_table.read_history(spark, f"{root}/h", [month])
        assert len(found.collect()) == rows
        assert ("Window [" in found._jdf.queryExecution().executedPlan().executedPlan().toString()) == resolved


def test_incremental_job_equals_load_until(spark, data_dir):
    tables = f"{data_dir}/odd"
    got = lifecycle.incremental_sales_merge(spark, tables).collect()
    want = sales_as_known_at(read_table(spark, tables, "daily_sales"), lifecycle.MERGE_UNTIL).collect()
    assert_same_rows(got, want)


def test_csv_round_trip(spark, data_dir, scratch):
    hist = ingest_sales(read_table(spark, f"{data_dir}/odd", "daily_sales"))
    path = os.path.join(scratch, f"csv-{uuid.uuid4().hex[:8]}")
    sales_csv.write(hist, path)
    sales_csv.write(hist, path)  # overwrites
    back = sales_csv.read(spark, path).collect()
    assert_same_rows(back, hist.select(*sales_csv.CSV_COLUMNS).collect(), digits=12)
    header = open([os.path.join(path, f) for f in os.listdir(path) if f.endswith(".csv")][0]).readline().strip()
    assert header == ",".join(sales_csv.CSV_COLUMNS)


def test_schema_is_checked(spark):
    bad = spark.createDataFrame([(1, "x")], "units_sold int, sku_id string")
    try:
        validate_schema(bad, DAILY_SALES, "daily_sales")
    except SchemaMismatch as e:
        assert "missing column date" in str(e)
    else:
        raise AssertionError("schema drift not detected")


def test_moments_are_utc_in_any_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        assert spark.range(1).select(F.unix_seconds(utc_moment("1970-01-02 00:00:00"))).first()[0] == 86400
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_white_space_is_trimmed_at_the_ends_only(spark):
    texts = [None, "", " ", "a b", " a", "a\t", "\x0b\x0ca\r\n", "é ", "\x01a ", "梦\u00a0"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(strip_ws("t")).collect()
    assert [r[0] for r in found] == [None, "", "", "a b", "a", "a", "a", "é", "\x01a", "梦\u00a0"]
