"""Proportional stratified interleaving: shards that all hold the mixture of the whole table.

Rows are shuffled by a seed within each stratum (a source, say) and ranked there. A row's rank as a
fraction of its stratum's size spreads every stratum evenly over 0 to 1, so that the table sorted by
this fraction and cut into equal runs gives each run its share of every stratum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.tables import stored, with_position


def interleave(rows: DataFrame, stratum: str, n_shards: int, seed: int = 0) -> DataFrame:
    """Adds ``shard`` (0 to n_shards - 1) and ``slot`` (its place there, gapless from 0) to each row.

    Shard sizes differ by one row at most. Null is a stratum of its own; repeated rows are rows like any
    other; columns already named shard or slot are replaced. Every column is carried through two sorts,
    so pass the keys alone if the rows are wide.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    keep = [c for c in rows.columns if c not in ("shard", "slot")]
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(f"`{stratum}`").alias("stratum"))
    packed = packed.withColumn("draw", F.xxhash64(F.lit(seed), "row"))
    ranked = with_position(packed, [F.col("stratum"), F.col("draw")], "at", "interleave-ranked")
    strata = stored(ranked.groupBy(F.col("stratum").alias("of")).agg(F.min("at").alias("first"), F.count("*").alias("size")),
                    "interleave-strata")
    # Each stratum starts at a point of its own, else all small strata would meet in the middle.
    phase = (F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(1 << 20)) + 0.5) / (1 << 20)
    spread = (ranked.join(strata, F.col("stratum").eqNullSafe(F.col("of")))
              .select("row", "draw", ((F.col("at") - F.col("first") + phase) / F.col("size")).alias("fraction")))
    placed = with_position(spread, [F.col("fraction"), F.col("draw")], "at", "interleave-placed")
    total = strata.agg(F.sum("size").alias("total"))
    cut = placed.crossJoin(F.broadcast(total)).withColumn("shard", F.expr(f"cast(at * {n_shards} div total as int)"))
    first = F.expr(f"(shard * total + {n_shards - 1}) div {n_shards}")
    return cut.select(*[F.col("row")[c].alias(c) for c in keep], "shard", (F.col("at") - first).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Writes each shard as its own folder of Parquet files (``shard=0``, ...), in slot order."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
