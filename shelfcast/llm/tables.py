"""Helpers shared by the operators: stage tables in the shared folder, global row positions, batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import work_dir

#: Bytes of text that a Python task takes at a time, however many rows Spark hands it.
SLICE_BYTES = 4_000_000


def documents(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder, and read from there.

    It cuts the lineage, survives lost executors, and tells the optimizer the table's true size, so
    that Spark's own threshold decides whether a later join broadcasts it.
    """
    return _written(df, work_dir(df.sparkSession, purpose))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like ``stored`` whose tables are deleted at the end of the block.

    Whatever is used after the block must have been stored otherwise.
    """
    paths: list[str] = []

    def keep(df: DataFrame, purpose: str) -> DataFrame:
        paths.append(work_dir(spark, purpose))
        return _written(df, paths[-1])

    try:
        yield keep
    finally:
        for path in paths:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Hands Python tasks so few rows at a time while tables are stored, as texts in Spark's usual 10,000 fill much memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def clashes(df: DataFrame, names: list[str]) -> dict[str, str]:
    """New names for the columns of ``df`` that are called like one of ``names``, which an operator uses for its own."""
    own = {name.lower() for name in names}
    return {c: f"{c}_{uuid.uuid4().hex[:8]}" for c in df.columns if c.lower() in own}


def named_back(df: DataFrame, taken: dict[str, str]) -> DataFrame:
    return df.withColumnsRenamed({new: old for old, new in taken.items()})


def with_position(df: DataFrame, order: list[Column], name: str, purpose: str) -> DataFrame:
    """Adds ``name``, the row's 0-based place in the order of the whole table.

    Rows are range-partitioned and sorted, so no task holds more than its share; only one count per
    partition is summed up in one place.
    """
    at = "_at"
    placed = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn(at, F.monotonically_increasing_id()), purpose)
    part = F.shiftright(at, 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")).collect()  # one row per partition
    starts, total = {}, 0
    for row in sorted(sizes):
        starts[row["_part"]] = total - (row["_part"] << 33)
        total += row["_n"]
    spark = df.sparkSession
    offsets = spark.createDataFrame(list(starts.items()), "_part long, _shift long")
    return (placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col(at) + F.col("_shift")).drop("_part", "_shift", at))


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` (text or binary) holds about ``most`` bytes in each."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        start = held = 0
        for i, size in enumerate(sizes.tolist()):
            if held and held + size > most:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)
