"""Weekly retraining into a versioned model registry, and publishing backtest metrics.

The registry is an append-only table: a run adds one version per refitted series and never
rewrites earlier rows, so readers resolve the latest version per series afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.functions.columns import SERIES_KEYS, series_key, utc_moment
from shelfcast.session import ensure_checkpoint_dir
from shelfcast.sources.history_table import path_exists
from shelfcast.sources.tables import MODEL_VERSIONS, stored
from shelfcast.operators.models import MODEL_COLUMNS, fit_days, latest_usable_models, training_rows

METRICS_SCHEMA = "series_key string, metrics_json string, recorded_at timestamp"
DEFAULT_SPEC = 1
RETRAIN_EVERY_DAYS = 7


def due_series(panel: DataFrame, registry: DataFrame, as_of: str, every_days: int = RETRAIN_EVERY_DAYS) -> DataFrame:
    """Series of the panel that need a refit, with the spec to fit and their next version.

    Due: no usable model, or the usable model of highest version was trained on or before
    as_of - every_days. The spec is that model's, else the default spec.
    """
    series = panel.select(*SERIES_KEYS).distinct()
    latest = latest_usable_models(registry).select(*SERIES_KEYS, "spec_id", "trained_on")
    top = registry.groupBy(*SERIES_KEYS).agg(F.max("version").alias("top_version"))
    j = series.join(latest, SERIES_KEYS, "left").join(top, SERIES_KEYS, "left")
    due = F.col("trained_on").isNull() | (F.col("trained_on") <= F.date_sub(F.lit(as_of).cast("date"), every_days))
    return j.where(due).select(*SERIES_KEYS, F.coalesce("spec_id", F.lit(DEFAULT_SPEC)).alias("spec_id"),
                               (F.coalesce("top_version", F.lit(0)) + 1).alias("version"))


def _number_rows(spark: SparkSession, df: DataFrame, order: list[str], start: DataFrame) -> DataFrame:
    """Give rows consecutive ids after ``start.max_id``, in key order, without one-task windows.

    Rows are range-partitioned by key and numbered with ``zipWithIndex``, which counts each
    partition first and then offsets it, so the numbering is distributed and deterministic.
    """
    keyed = df.select(*order).orderBy(*order)
    indexed = keyed.rdd.zipWithIndex().map(lambda t: tuple(t[0]) + (t[1],))
    schema = T.StructType(keyed.schema.fields + [T.StructField("row_index", T.LongType(), False)])
    ids = spark.createDataFrame(indexed, schema)
    return (df.join(ids, order)
            .crossJoin(F.broadcast(start))
            .withColumn("model_id", F.col("max_id") + F.col("row_index") + 1)
            .drop("row_index", "max_id"))


def retrain(spark: SparkSession, panel: DataFrame, registry: DataFrame, spec_grid: DataFrame, as_of: str,
            every_days: int = RETRAIN_EVERY_DAYS) -> DataFrame:
    """New registry rows for the series due on ``as_of`` (fitted through as_of - 1)."""
    cutoff = F.date_sub(F.lit(as_of).cast("date"), 1)
    due = due_series(panel, registry, as_of, every_days)
    train = training_rows(panel, cutoff).join(due.select(*SERIES_KEYS), SERIES_KEYS, "left_semi")
    fitted = fit_days(train, spec_grid, SERIES_KEYS, spec_choice=due).join(due, SERIES_KEYS + ["spec_id"])
    new = stored(fitted.withColumn("trained_on", F.lit(as_of).cast("date")), "retrained")  # numbered and joined: fit once
    start = registry.agg(F.coalesce(F.max("model_id"), F.lit(0)).alias("max_id"))
    new = _number_rows(spark, new, SERIES_KEYS, start)
    return new.select(*MODEL_COLUMNS)


def registry_schema() -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MODEL_VERSIONS.fields)


def read_registry(spark: SparkSession, registry_path: str) -> DataFrame:
    """The stored model versions; none when the folder does not exist yet."""
    if not path_exists(spark, registry_path):
        return spark.createDataFrame([], registry_schema()).select(*MODEL_COLUMNS)
    return spark.read.schema(registry_schema()).parquet(registry_path).select(*MODEL_COLUMNS)


def write_registry(registry: DataFrame, registry_path: str) -> None:
    """Create a registry table from existing versions (partitioned by trained_on)."""
    registry.select(*MODEL_COLUMNS).write.mode("overwrite").partitionBy("trained_on").parquet(registry_path)


def retrain_into(spark: SparkSession, panel: DataFrame, registry_path: str, spec_grid: DataFrame, as_of: str,
                 every_days: int = RETRAIN_EVERY_DAYS) -> DataFrame:
    """Append a run's new versions to the registry table and return the latest version per series.

    New rows are checkpointed before the append, so the write never races the read of the
    registry it was computed from. Earlier partitions are never rewritten; a rerun for the same
    as_of finds nothing due (every refitted series now has a version trained on as_of) and
    appends nothing.
    """
    ensure_checkpoint_dir(spark)
    new = retrain(spark, panel, read_registry(spark, registry_path), spec_grid, as_of, every_days).checkpoint()
    if not new.isEmpty():
        new.write.mode("append").partitionBy("trained_on").parquet(registry_path)
    return latest_usable_models(read_registry(spark, registry_path))


def publish_records(backtest: DataFrame, run_at: str) -> DataFrame:
    """One metrics record per series with a fold-0 MAPE: {"mape": <number>} at run_at."""
    rows = backtest.where((F.col("fold") == 0) & F.col("mape").isNotNull())
    return rows.select(series_key().alias("series_key"),
                       F.to_json(F.struct(F.col("mape").alias("mape"))).alias("metrics_json"),
                       utc_moment(run_at).alias("recorded_at"))


def append_new_records(existing: DataFrame, records: DataFrame) -> DataFrame:
    """Records not already present for the same (series_key, recorded_at)."""
    return records.join(existing.select("series_key", "recorded_at"), ["series_key", "recorded_at"], "left_anti")


def read_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    """The stored metrics records; none when the folder does not exist yet."""
    if not path_exists(spark, metrics_path):
        return spark.createDataFrame([], METRICS_SCHEMA)
    return spark.read.schema(METRICS_SCHEMA).parquet(metrics_path)


def publish_into(spark: SparkSession, backtest: DataFrame, metrics_path: str, run_at: str) -> None:
    """Append this run's records to the metrics table; a rerun with the same run_at adds nothing."""
    ensure_checkpoint_dir(spark)
    existing = read_metrics(spark, metrics_path)
    new = append_new_records(existing, publish_records(backtest, run_at)).checkpoint()
    if not new.isEmpty():
        new.write.mode("append").parquet(metrics_path)
