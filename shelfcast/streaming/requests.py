"""Serving forecast requests continuously from a request feed.

Requests are normalised and validated as they arrive, de-duplicated on (sku_id, store_id,
horizon_days) with streaming ``dropDuplicates`` (its state store remembers every request
already answered, across restarts), joined to the fixed model and metrics tables
(stream-static joins) and answered exactly as the batch forecast does. Answers are appended
to a Parquet sink whose commit log makes each batch appear once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.operators.forecast import DEFAULT_AS_OF, forecast_batch
from shelfcast.operators.requests import REQUEST_KEYS, label_requests
from shelfcast.sources.tables import FORECAST_REQUESTS
from shelfcast.streaming.sales import stream_parquet


def read_requests(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    return stream_parquet(spark, path, FORECAST_REQUESTS, files_per_batch)


def new_requests(feed: DataFrame) -> DataFrame:
    """Accepted requests not seen before (first occurrence of each normalised request)."""
    ok = label_requests(feed).where(F.col("reject_reason").isNull())
    return ok.dropDuplicates(REQUEST_KEYS).select(*REQUEST_KEYS)


def serve_requests(feed: DataFrame, models: DataFrame, metrics: DataFrame, sink_path: str, checkpoint: str,
                   as_of: str = DEFAULT_AS_OF, available_now: bool = True) -> StreamingQuery:
    answers = forecast_batch(new_requests(feed), models, metrics, as_of=as_of)
    writer = (answers.writeStream.format("parquet").outputMode("append")
              .option("path", sink_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
