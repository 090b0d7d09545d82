"""Forecast requests and stored metrics: validation, de-duplication and lookup.

Requests name a series and a horizon. Invalid ones are rejected with a reason; accepted
ones with equal (sku_id, store_id, horizon_days) collapse into one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import is_blank, norm_key, series_key

DEFAULT_HORIZON = 14
DEFAULT_MAPE = 12.5

REASON_MISSING_KEY = "missing_key"
REASON_BAD_HORIZON = "bad_horizon"

REQUEST_KEYS = ["sku_id", "store_id", "horizon_days"]


def label_requests(raw: DataFrame, default_horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Normalised requests with ``reject_reason`` (null when accepted)."""
    df = raw.select(
        "request_id",
        norm_key("sku_id").alias("sku_id"),
        norm_key("store_id").alias("store_id"),
        F.coalesce(F.col("horizon_days"), F.lit(default_horizon)).cast("int").alias("horizon_days"),
        "requested_at",
    )
    return df.withColumn("reject_reason", reject_reason(F.col("sku_id"), F.col("store_id"), F.col("horizon_days")))


def reject_reason(sku: Column, store: Column, horizon: Column) -> Column:
    """First reason that applies to a request with trimmed ids, else null; a null horizon is the default and no reason."""
    return F.when(is_blank(sku) | is_blank(store), F.lit(REASON_MISSING_KEY)).when(horizon < 1, F.lit(REASON_BAD_HORIZON))


def rejected_requests(raw: DataFrame) -> DataFrame:
    """The requests that are rejected, as delivered, with ``reject_reason``."""
    reason = reject_reason(norm_key("sku_id"), norm_key("store_id"), F.col("horizon_days"))
    return raw.withColumn("reject_reason", reason).where(F.col("reject_reason").isNotNull())


def normalize_requests(raw: DataFrame, default_horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Accepted requests, one row per distinct (sku_id, store_id, horizon_days)."""
    ok = label_requests(raw, default_horizon).where(F.col("reject_reason").isNull())
    out = ok.groupBy(*REQUEST_KEYS).agg(F.count(F.lit(1)).alias("n_requests"),
                                        F.min("requested_at").alias("first_requested_at"))
    return out.select(*REQUEST_KEYS, series_key().alias("series_key"), "n_requests", "first_requested_at")


def parse_mape(metrics_json):
    """The 'mape' field of a JSON object when it is a JSON number, else null.

    A missing field, a null, a string (even one that reads as a number, or 'NaN'), any
    other JSON type, and text that is not valid JSON all give null.
    """
    # As the only element of an array, since the parser passes over what follows a lone object.
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit("["), metrics_json, F.lit("]")), "array<struct<mape: double>>", strict)
    return F.when(F.size(parsed) == 1, parsed[0].getField("mape"))


def latest_metrics(fit_metrics: DataFrame) -> DataFrame:
    """One row per series_key from its latest record, with the parsed mape."""
    best = fit_metrics.groupBy("series_key").agg(
        F.max(F.struct("recorded_at", "metrics_json")).alias("m"))
    return best.select("series_key", parse_mape(F.col("m.metrics_json")).alias("mape"),
                       F.col("m.recorded_at").alias("recorded_at"))


def write_request_batch(raw: DataFrame, accepted_path: str, rejected_path: str) -> None:
    """Store a batch's accepted requests and, in a side table, its rejected requests with reasons."""
    normalize_requests(raw).write.mode("overwrite").parquet(accepted_path)
    rejected_requests(raw).write.mode("overwrite").parquet(rejected_path)
