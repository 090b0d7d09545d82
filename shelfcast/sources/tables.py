"""Declared schemas of the input tables and a validating reader.

Every job reads its inputs through ``read_table`` so a feed whose columns or types drift
fails loudly before anything is loaded, instead of producing silently wrong results.
Only the declared columns are selected, so the Parquet scan reads just those (and the
optimizer prunes further to what each query uses).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfcast.session import work_dir

S, L, I, D, DT, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.DateType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DAILY_SALES = _schema(("date", DT), ("sku_id", S), ("store_id", S), ("category", S), ("units_sold", L),
                      ("is_promotion", I), ("is_holiday", I), ("unit_price", D), ("loaded_at", TS))
PRODUCT_CATALOG = _schema(("sku_id", S), ("product_label", S), ("category", S), ("list_price", D),
                          ("launch_date", DT), ("discontinued_on", DT), ("pack_size", I))
STORE_MASTER = _schema(("store_id", S), ("store_name", S), ("city", S), ("store_format", S),
                       ("sales_region", S), ("opened_on", DT), ("closed_on", DT), ("floor_area_m2", D))
STORE_WEATHER = _schema(("store_id", S), ("obs_date", DT), ("temperature_c", D), ("precipitation_mm", D),
                        ("reported_at", TS))
PROMO_CALENDAR = _schema(("promo_id", L), ("sku_id", S), ("store_id", S), ("start_date", DT),
                         ("end_date", DT), ("discount_pct", D), ("status", S), ("created_at", TS))
SPEC_GRID = _schema(("spec_id", I), ("mode", S), ("changepoints", I), ("weekly_order", I),
                    ("yearly_order", I), ("ridge", D))
MODEL_VERSIONS = _schema(("model_id", L), ("sku_id", S), ("store_id", S), ("spec_id", I), ("version", I),
                         ("trained_on", DT), ("train_start", DT), ("train_end", DT), ("n_obs", L),
                         ("coef", T.ArrayType(D, True)), ("sigma", D))
FIT_METRICS = _schema(("series_key", S), ("metrics_json", S), ("recorded_at", TS))
FORECAST_REQUESTS = _schema(("request_id", L), ("sku_id", S), ("store_id", S), ("horizon_days", I),
                            ("requested_at", TS))

SCHEMAS: dict[str, T.StructType] = {
    "daily_sales": DAILY_SALES,
    "product_catalog": PRODUCT_CATALOG,
    "store_master": STORE_MASTER,
    "store_weather": STORE_WEATHER,
    "promo_calendar": PROMO_CALENDAR,
    "spec_grid": SPEC_GRID,
    "model_versions": MODEL_VERSIONS,
    "fit_metrics": FIT_METRICS,
    "forecast_requests": FORECAST_REQUESTS,
}


class SchemaMismatch(ValueError):
    """An input table lacks a declared column or stores it with another type."""


def validate_schema(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Check that ``df`` has every declared column with its declared type; select them in order."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in expected.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif actual[f.name] != f.dataType:
            problems.append(f"column {f.name} is {actual[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table as Parquet and validate it against its declared schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return validate_schema(df, SCHEMAS[name], name)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new folder in the shared checkpoint folder, and read from there.

    For results that a job uses more than once: they are computed once, survive lost executors, and
    have a known size when Spark chooses how to join them.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
