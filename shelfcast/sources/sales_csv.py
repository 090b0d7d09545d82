"""CSV export of the clean sales history, read back with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_COLUMNS = ["date", "sku_id", "store_id", "category", "units_sold", "is_promotion", "is_holiday", "unit_price"]
CSV_SCHEMA = ("date DATE, sku_id STRING, store_id STRING, category STRING, units_sold BIGINT, is_promotion INT, "
              "is_holiday INT, unit_price DOUBLE")


def write(df: DataFrame, path: str) -> None:
    """Header row, the fixed column order, ISO dates; replaces whatever the folder held."""
    (df.select(*CSV_COLUMNS).write.mode("overwrite")
     .option("header", True).option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def read(spark: SparkSession, path: str) -> DataFrame:
    """Read the folder back with the declared schema; a malformed row fails the read."""
    return (spark.read.schema(CSV_SCHEMA).option("header", True).option("dateFormat", "yyyy-MM-dd")
            .option("mode", "FAILFAST").option("enforceSchema", False).csv(path))


def write_forecast_csv(detail: DataFrame, path: str) -> None:
    """The dashboard forecast export: every series' whole horizon, keys first, in date order per series."""
    keys = ["sku_id", "store_id"]
    (detail.repartition(*keys).sortWithinPartitions(*keys, "Date")
     .write.mode("overwrite").option("header", True).csv(path))


def read_forecast_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the export back with the schema of what was written; a malformed row fails the read."""
    return (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
            .option("enforceSchema", False).csv(path))
