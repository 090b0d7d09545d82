"""Jobs that maintain tables over time: point-in-time loads, window merges, exports,
weekly retraining, metric publishing, synthetic data and sampling.

Jobs that persist tables write under a fresh folder inside the session's shared
checkpoint folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.columns import norm_key, utc_moment
from shelfcast.operators import evaluate as ev
from shelfcast.operators import forecast as fc
from shelfcast.operators import generate as gen
from shelfcast.operators import registry as rg
from shelfcast.operators.catalog import clean_catalog
from shelfcast.operators.ingest import HISTORY_COLUMNS, sales_as_known_at as known_at_rule
from shelfcast.operators.panel import DEMAND_COLUMNS
from shelfcast.plans import common
from shelfcast.plans.features import promo_plan
from shelfcast.plans.sales import clean_sales_cte
from shelfcast.session import work_dir
from shelfcast.sources import history_table, sales_csv
from shelfcast.sources.tables import read_table, stored

KNOWN_AT = "2025-12-01 00:00:00"
MERGE_SINCE = "2025-12-01 00:00:00"
MERGE_UNTIL = "2025-12-15 00:00:00"
RETRAIN_AS_OF = "2026-01-01"
PUBLISH_RUN_AT = "2026-01-01 06:00:00"

_HISTORY_SELECT = ("SELECT sku_id, store_id, date, category, units_sold, is_promotion, is_holiday, unit_price, "
                   "loaded_at FROM clean_sales")

SALES_AS_KNOWN_AT_SQL = "WITH " + clean_sales_cte(
    f"(SELECT * FROM daily_sales WHERE loaded_at <= TIMESTAMPTZ '{KNOWN_AT}+00')") + "\n" + _HISTORY_SELECT

# Merging consecutive windows equals one load of every row delivered up to the window's end.
INCREMENTAL_SALES_MERGE_SQL = "WITH " + clean_sales_cte(
    f"(SELECT * FROM daily_sales WHERE loaded_at <= TIMESTAMPTZ '{MERGE_UNTIL}+00')") + "\n" + _HISTORY_SELECT

EXPORT_SALES_CSV_SQL = "WITH " + clean_sales_cte() + """
SELECT date, sku_id, store_id, category, units_sold, is_promotion, is_holiday, unit_price FROM clean_sales"""


def sales_as_known_at(spark: SparkSession, tables_dir: str, known_at: str = KNOWN_AT) -> DataFrame:
    """The clean history as known at ``known_at`` (later deliveries invisible)."""
    return known_at_rule(common.raw_sales(spark, tables_dir), known_at).select(*HISTORY_COLUMNS)


def incremental_sales_merge(spark: SparkSession, tables_dir: str, since: str = MERGE_SINCE,
                            until: str = MERGE_UNTIL) -> DataFrame:
    """Load the history as of ``since`` into a table, merge the window (since, until] in place, read it back."""
    raw = common.raw_sales(spark, tables_dir)
    root = work_dir(spark, "incremental_sales_merge")
    hist_path, quarantine_path = f"{root}/history", f"{root}/quarantine"
    ts = F.col("loaded_at")
    history_table.load_sales(raw.where(ts <= utc_moment(since)), hist_path, f"{quarantine_path}/initial")
    window = raw.where((ts > utc_moment(since)) & (ts <= utc_moment(until)))
    history_table.merge_window(window, hist_path, quarantine_path, window_id="w1")
    return history_table.read_history(spark, hist_path).select(*HISTORY_COLUMNS)


def export_sales_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean history as CSV and read it back with the declared schema."""
    path = work_dir(spark, "export_sales_csv")
    sales_csv.write(common.clean_history(spark, tables_dir), path)
    return sales_csv.read(spark, path)


def retrain_weekly(spark: SparkSession, tables_dir: str, as_of: str = RETRAIN_AS_OF) -> DataFrame:
    """The registry after one weekly retraining run on ``as_of``."""
    registry_path = f"{work_dir(spark, 'retrain_weekly')}/registry"
    rg.write_registry(common.registry(spark, tables_dir), registry_path)
    rg.retrain_into(spark, common.stored_panel(spark, tables_dir), registry_path, common.spec_grid(spark, tables_dir), as_of)
    return rg.read_registry(spark, registry_path)


def publish_fit_metrics(spark: SparkSession, tables_dir: str, run_at: str = PUBLISH_RUN_AT) -> DataFrame:
    """fit_metrics with this run's backtest MAPE records appended."""
    metrics_path = f"{work_dir(spark, 'publish_fit_metrics')}/fit_metrics"
    read_table(spark, tables_dir, "fit_metrics").write.mode("overwrite").parquet(metrics_path)
    grid = common.spec_grid(spark, tables_dir).where(F.col("spec_id") == 1)
    backtest = ev.rolling_backtest(common.stored_panel(spark, tables_dir, DEMAND_COLUMNS), grid)
    rg.publish_into(spark, backtest, metrics_path, run_at)
    return spark.read.schema("series_key string, metrics_json string, recorded_at timestamp").parquet(metrics_path)


def forecast_with_promo_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model forecasts that switch the promotion term on for planned promotion days."""
    return fc.model_forecast(common.accepted_requests(spark, tables_dir), common.current_models(spark, tables_dir),
                             common.metrics(spark, tables_dir), promo_plan=promo_plan(spark, tables_dir)).select(
        "sku_id", "store_id", "horizon_days", "step", "date", "planned_promotion", "predicted_units", "lower_ci",
        "upper_ci", "mape_historical")


def generate_synthetic_sales(spark: SparkSession, tables_dir: str, n_skus: int | None = None, stores_per_sku: int = 3,
                             start: str = "2024-01-01", end: str = "2025-12-31") -> DataFrame:
    """A synthetic sales table with known effects.

    By default it has the series and spans of the clean history. With ``n_skus`` it has any size: that many new SKUs, each
    sold daily at ``stores_per_sku`` of the chain's stores.
    """
    if n_skus is None:
        return gen.generate_like(common.clean_history(spark, tables_dir))
    skus, _ = gen.build_catalog(spark, n_skus=n_skus)
    stores = read_table(spark, tables_dir, "store_master").select(norm_key("store_id").alias("store_id"))
    return gen.generate_sales(gen.assign_series(skus, stores, stores_per_sku), start, end)


def build_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dimensions that the generator samples from, SKUs and stores below each other (``dimension`` tells which).

    A SKU has its category (the catalog's first), its base demand and the number of stores that sell it; a store has its
    demand relative to that of its SKUs elsewhere, and the number of SKUs it sells.
    """
    params = stored(gen.calibrated_series(common.clean_history(spark, tables_dir)), "catalog_series")
    per_sku = params.groupBy("sku_id").agg(F.max("category").alias("sales_category"),
                                           F.first("base_demand").alias("base_demand"),
                                           F.count(F.lit(1)).alias("stores"))
    cat = clean_catalog(read_table(spark, tables_dir, "product_catalog")).select("sku_id", "category")
    j = per_sku.join(cat, "sku_id", "left")
    skus = j.select(F.lit("sku").alias("dimension"), "sku_id", F.lit(None).cast("string").alias("store_id"),
                    F.coalesce("category", "sales_category").alias("category"), "base_demand", F.col("stores").alias("series"))
    stores = params.groupBy("store_id").agg(F.avg("store_factor").alias("base_demand"), F.count("*").alias("series")).select(
        F.lit("store").alias("dimension"), F.lit(None).cast("string").alias("sku_id"), "store_id", F.lit(None).cast("string").alias("category"),
        "base_demand", "series")
    return skus.unionByName(stores)


def sample_series(spark: SparkSession, tables_dir: str, n_skus: int = 50, stores_per_sku: int = 3) -> DataFrame:
    """50 SKUs and up to 3 of their stores each, drawn reproducibly."""
    return gen.sample_series(common.clean_history(spark, tables_dir), n_skus, stores_per_sku)

