"""Structured Streaming jobs over the daily sales feed.

The feed is read with ``readStream`` and the declared sales schema. Each job keeps its
progress in a checkpoint folder, so a stopped job resumes with the next unprocessed files
and a batch that was cut short is replayed with the same id and the same rows.

* ``late_rows_alert`` appends late rows to a Parquet sink; the file sink's commit log
  makes each batch's output appear exactly once, even across restarts.
* ``upsert_history`` adds every batch to the history table (``sources.history_table``) and quarantines its
  invalid rows, both under the batch id, so replaying a batch replaces only what the batch itself wrote.
* ``store_daily_totals`` does the same with a history table of its own, then stores the new totals of the
  (store, date) pairs that the batch touched, again under the batch id; the totals written last count.

A batch id holds the id that Spark gave the stream, so a stream that starts anew with another checkpoint adds to what
earlier ones stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.columns import norm_key, utc_date
from shelfcast.operators.ingest import valid_rows
from shelfcast.sources import history_table
from shelfcast.sources.tables import DAILY_SALES

LATE_AFTER_DAYS = 7
TOTALS_SCHEMA = "store_id string, date date, units bigint, skus bigint, written_at timestamp"


def batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name for a batch that no other stream's batch has, and that a replay of the batch has again."""
    about = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").select(F.get_json_object("value", "$.id")).first()
    return f"batch-{about[0]}-{batch_id}"


def stream_parquet(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet folder (or one Parquet file) read as a stream with a declared schema.

    A stream source watches a folder; a single file is watched through its folder with a
    filter on its name.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if history_table.is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def read_feed(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The sales feed as a stream with the declared schema (a folder of Parquet files, or one file)."""
    return stream_parquet(spark, path, DAILY_SALES, files_per_batch)


def late_rows(feed: DataFrame, max_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Raw rows delivered more than ``max_days`` after their date (UTC calendar days)."""
    days_late = F.datediff(utc_date("loaded_at"), F.col("date"))
    return feed.select(norm_key("sku_id").alias("sku_id"), norm_key("store_id").alias("store_id"), "date",
                       "loaded_at", "units_sold", days_late.alias("days_late")).where(F.col("days_late") > max_days)


def late_rows_alert(feed: DataFrame, sink_path: str, checkpoint: str, max_days: int = LATE_AFTER_DAYS,
                    available_now: bool = True) -> StreamingQuery:
    writer = (late_rows(feed, max_days).writeStream.format("parquet").outputMode("append")
              .option("path", sink_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def upsert_history(feed: DataFrame, history_path: str, quarantine_path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Keep the clean history table current as batches of the feed arrive."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        history_table.merge_window(batch, history_path, quarantine_path, batch_name(batch.sparkSession, checkpoint, batch_id))

    writer = feed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The current totals of each (store, date)."""
    stored = spark.read.schema(TOTALS_SCHEMA).parquet(totals_path)
    latest = stored.groupBy("store_id", "date").agg(F.max(F.struct("written_at", "units", "skus")).alias("last"))
    return latest.select("store_id", "date", "last.units", "last.skus")


def store_totals(history: DataFrame) -> DataFrame:
    """Units and SKUs per (store, date). The history has one row per SKU, store and date, so its rows count the SKUs."""
    return history.groupBy("store_id", "date").agg(F.sum("units_sold").alias("units"), F.count("*").alias("skus"))


def store_daily_totals(feed: DataFrame, history_path: str, totals_path: str, quarantine_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Running units and distinct SKUs per (store, date), corrected when later deliveries arrive."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = batch_name(spark, checkpoint, batch_id)
        history_table.merge_window(batch, history_path, quarantine_path, name)
        touched = valid_rows(batch).select("store_id", "date").distinct().persist()
        months = [r[0] for r in touched.select(F.date_format("date", "yyyy-MM")).distinct().collect()]
        totals = store_totals(history_table.read_history(spark, history_path, months))
        fresh = totals.join(touched, ["store_id", "date"], "left_semi")
        (fresh.withColumn("written_at", F.current_timestamp()).write.mode("overwrite")
         .parquet(f"{totals_path.rstrip('/')}/batch={name}"))
        touched.unpersist()

    writer = feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
