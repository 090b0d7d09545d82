"""Product and store masters: cleaning and consistency checks against the sales history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import norm_category, norm_key, strip_ws

UNKNOWN_CATEGORY = "Unknown"

CATALOG_COLUMNS = ["sku_id", "product_code", "product_name", "category", "list_price", "launch_date",
                   "discontinued_on", "pack_size", "active"]


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Normalised catalog with the label split into product code and name.

    With a '|' in the label, the code is the text before the first bar and the name the text
    between the first and second bar; without one, there is no code and the name is the label.
    """
    label = F.col("product_label")
    has_bar = F.instr(label, "|") > 0
    parts = F.split(label, r"\|", 3)
    code = F.when(has_bar, strip_ws(parts.getItem(0)))
    name = F.when(has_bar, strip_ws(parts.getItem(1))).otherwise(strip_ws(label))
    return catalog.select(
        norm_key("sku_id").alias("sku_id"), code.alias("product_code"), name.alias("product_name"),
        norm_category("category").alias("category"), "list_price", "launch_date", "discontinued_on", "pack_size",
        F.col("discontinued_on").isNull().cast("int").alias("active"),
    )


def sku_categories(clean: DataFrame) -> DataFrame:
    """sku_id -> category (null category kept; callers map missing ones to 'Unknown')."""
    return clean.select("sku_id", "category")


def with_category(df: DataFrame, clean: DataFrame) -> DataFrame:
    """Attach each row's catalog category by sku_id, 'Unknown' when missing or null."""
    cats = sku_categories(clean).withColumnRenamed("category", "_cat")
    return (df.join(cats, "sku_id", "left")
            .withColumn("category", F.coalesce(F.col("_cat"), F.lit(UNKNOWN_CATEGORY))).drop("_cat"))


def orphan_series(history: DataFrame, clean: DataFrame) -> DataFrame:
    """SKUs sold but missing from the catalog, and catalog SKUs that never sold."""
    sold = history.groupBy("sku_id").agg(F.countDistinct("store_id").alias("stores"),
                                         F.sum("units_sold").alias("units"), F.min("date").alias("first_date"))
    cat = clean.select("sku_id", F.lit(True).alias("in_catalog"))
    joined = sold.withColumn("sold", F.lit(True)).join(cat, "sku_id", "full_outer")
    out = joined.where(F.col("sold").isNull() | F.col("in_catalog").isNull())
    return out.select(
        "sku_id",
        F.when(F.col("sold").isNull(), F.lit("never_sold")).otherwise(F.lit("not_in_catalog")).alias("issue"),
        F.coalesce(F.col("stores"), F.lit(0)).cast("long").alias("stores"),
        F.coalesce(F.col("units"), F.lit(0)).cast("long").alias("units"),
        F.col("first_date"),
    )


def store_violations(history: DataFrame, stores: DataFrame) -> DataFrame:
    """Sales at unknown stores or outside a store's opening and closing dates."""
    master = stores.select(norm_key("store_id").alias("store_id"), "opened_on", "closed_on", F.lit(True).alias("known"))
    j = history.select("store_id", "date", "units_sold").join(master, "store_id", "left")
    unknown = F.col("known").isNull()
    before = ~unknown & (F.col("date") < F.col("opened_on"))
    after = ~unknown & F.col("closed_on").isNotNull() & (F.col("date") > F.col("closed_on"))
    flagged = j.where(unknown | before | after)
    return flagged.groupBy("store_id").agg(
        F.count_if(unknown).alias("unknown_rows"), F.count_if(before).alias("before_open_rows"),
        F.count_if(after).alias("after_close_rows"), F.sum("units_sold").cast("long").alias("units"))
