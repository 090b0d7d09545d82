"""Exact top-k search by inner product over a vector-approximation file.

Vectors are stored in blocks, each with a coarse copy that keeps one byte for a component: the number of
its cell between the block's least and greatest value. The coarse copy bounds every inner product from
both sides. A first pass over the cells alone finds, for each query, a score that its k-th result must
reach. A second pass reads exact vectors from the greatest upper bound down, until no vector left can
still be among the first k. Queries meet the blocks in groups, so neither side is ever held whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.tables import stored

BLOCK_ROWS = 2048
QUERY_ROWS = 512
#: Blocks that meet the queries under one join key; each key gets a copy of the queries.
JOINED_BLOCKS = 8
BLOCKS = "dims int, part long, uids binary, ids binary, exact binary, cells binary, low binary, step binary"
GROUPS = "dims int, q_uids binary, q_ids binary, floors binary, queries binary"
BEST = "query_uid long, query_id long, uid long, vec_id long, score double"


def usable(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Vectors as integers floor(scale * x); those null, empty or with a null or non-finite component are left out."""
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & (F.size(x) > 0) & finite)
            .select(F.monotonically_increasing_id().alias("uid"), F.col(id_col).cast("long").alias("vec_id"),
                    F.size(x).alias("dims"),
                    F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("vector")))


def build_blocks(rows: DataFrame) -> DataFrame:
    """The approximation file: a row for each block of about BLOCK_ROWS vectors of one length."""
    n_blocks = rows.count() // BLOCK_ROWS + 1

    def pack(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        exact = np.stack(block["vector"].to_numpy()).astype(np.float64)
        low = exact.min(axis=0)
        step = np.maximum(1.0, np.ceil((exact.max(axis=0) - low + 1) / 256))
        cells = np.minimum(255, (exact - low) // step).astype(np.uint8)
        return pd.DataFrame({"dims": [key[0]], "part": [key[1] // JOINED_BLOCKS], "uids": [block["uid"].to_numpy(np.int64).tobytes()],
                             "ids": [block["vec_id"].to_numpy(np.int64).tobytes()], "exact": [exact.tobytes()],
                             "cells": [cells.tobytes()], "low": [low.tobytes()], "step": [step.tobytes()]})

    return (rows.withColumn("block", F.pmod(F.xxhash64("uid"), F.lit(n_blocks)))
            .groupBy("dims", "block").applyInPandas(pack, BLOCKS))


def _bounds(queries: np.ndarray, row, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of all inner products, from the cells alone."""
    low, step = np.frombuffer(row.low), np.frombuffer(row.step)
    floor = np.frombuffer(row.cells, np.uint8).reshape(-1, dims) * step + low
    least = queries @ floor.T
    reach = step - 1
    return (least + (np.minimum(queries, 0) @ reach)[:, None], least + (np.maximum(queries, 0) @ reach)[:, None])


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "embedding",
          scale: int = 1024) -> DataFrame:
    """The k rows of greatest integer inner product for each row that satisfies ``is_query`` (on vec_id).

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id. A query meets every row
    but itself, also rows that repeat it, and only vectors of its own length. Scores are exact below 2^53.
    """
    rows = stored(usable(vectors, id_col, vector_col, scale), "vectors-usable")
    blocks = stored(build_blocks(rows), "vectors-blocks")
    parts = blocks.select("dims", "part").distinct()  # all vectors may have one length, which alone is no key to share work by
    queries = rows.where(is_query)
    n_groups = queries.count() // QUERY_ROWS + 1

    def gather(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"dims": [key[0]], "q_uids": [group["uid"].to_numpy(np.int64).tobytes()],
                             "q_ids": [group["vec_id"].to_numpy(np.int64).tobytes()],
                             "floors": [group["floor"].to_numpy(np.float64).tobytes()],
                             "queries": [np.stack(group["vector"].to_numpy()).astype(np.float64).tobytes()]})

    def grouped(rows: DataFrame, purpose: str) -> DataFrame:
        return stored(rows.withColumn("group", F.pmod(F.xxhash64("uid"), F.lit(n_groups))).groupBy("dims", "group")
                      .applyInPandas(gather, GROUPS), purpose)

    def scan_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                q_uids, uids = np.frombuffer(row.q_uids, np.int64), np.frombuffer(row.uids, np.int64)
                if len(uids) <= k:
                    continue
                lower, _ = _bounds(np.frombuffer(row.queries).reshape(-1, row.dims), row, row.dims)
                lower[q_uids[:, None] == uids[None, :]] = -np.inf
                yield pd.DataFrame({"uid": q_uids, "floor": np.partition(lower, -k, axis=1)[:, -k]})

    def read_exact(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield _best_of_block(row, k)

    first = grouped(queries.withColumn("floor", F.lit(float("-inf"))), "vectors-queries")
    cells = blocks.select("dims", "part", "uids", "cells", "low", "step")
    floors = (cells.join(first.select("dims", "q_uids", "queries").join(parts, "dims"), ["dims", "part"]).mapInPandas(scan_cells, "uid long, floor double")
              .groupBy("uid").agg(F.max("floor").alias("floor")))
    second = grouped(queries.join(floors, "uid", "left").fillna(float("-inf"), "floor"), "vectors-floors")
    best = blocks.join(second.join(parts, "dims"), ["dims", "part"]).mapInPandas(read_exact, BEST)
    order = Window.partitionBy("query_uid").orderBy(F.desc("score"), "vec_id", "uid")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score")))


def _best_of_block(row, k: int) -> pd.DataFrame:
    """Each query's best k of one block: exact vectors are read by falling upper bound until the k-th is certain."""
    q_uids, q_ids = np.frombuffer(row.q_uids, np.int64), np.frombuffer(row.q_ids, np.int64)
    uids, ids = np.frombuffer(row.uids, np.int64), np.frombuffer(row.ids, np.int64)
    queries, exact = (np.frombuffer(x).reshape(-1, row.dims) for x in (row.queries, row.exact))
    _, upper = _bounds(queries, row, row.dims)
    upper[q_uids[:, None] == uids[None, :]] = -np.inf
    found = []
    for q, floor in enumerate(np.frombuffer(row.floors)):
        open_ = np.flatnonzero((upper[q] >= floor) & (upper[q] > -np.inf))
        open_ = open_[np.argsort(-upper[q][open_])]
        seen, scores, at, step = open_[:0], np.empty(0), 0, 4 * k
        while at < len(open_) and upper[q][open_[at]] >= floor:
            read = open_[at:at + step]
            seen, scores = np.append(seen, read), np.append(scores, exact[read] @ queries[q])
            best = np.lexsort((ids[seen], -scores))[:k]
            seen, scores = seen[best], scores[best]
            if len(scores) == k:
                floor = max(floor, scores[-1])
            at, step = at + step, 2 * step
        found.append(pd.DataFrame({"query_uid": q_uids[q], "query_id": q_ids[q], "uid": uids[seen], "vec_id": ids[seen], "score": scores}))
    return pd.concat(found)
