"""Vector search, page archives, shards and the corpus pipeline; all rows are made up."""

from __future__ import annotations

import base64
import hashlib

import numpy as np

import corpus_pipeline
from shelfcast.llm import sharding, vectors, warc
from pyspark.sql import functions as F


def test_nearest_vectors_match_all_pairs(spark):
    draw = np.random.default_rng(1)
    table = {i: np.round(draw.normal(size=8), 1).tolist() for i in range(600)} | {600: [0.0] * 8, 601: [0.0] * 8}
    rows = [*table.items(), (602, None), (603, [float("nan")] * 8), (604, [None] * 8), (605, [float("inf")] * 8)]
    found = vectors.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0, k=10).collect()
    whole = {i: np.floor(np.array(v) * 1024) for i, v in table.items()}
    want = []
    for q in range(0, 601, 100):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == want


def test_archives_give_every_page_again(spark, scratch):
    html = {3: "<p>é</p>" * 50, 1: "<p>é</p>" * 50, 2: None, 4: "", 5: "WARC/1.1\r\nWARC-Type: response\r\n\r\n", 6: "a\r\n\r\nb\n",
            7: "ends like a record WARC/1.1", 8: "WARC/1.1\r\n" * 3000, 9: "x" * 56 + "WARC/1.1\r\nacross two chunks"}
    pages = spark.createDataFrame([(i, None if i == 6 else f"http://x/{i} ?", h) for i, h in html.items()], "page_id long, url string, html string")
    path = f"{scratch}/archives"
    warc.write_archives(pages, path, chunk_bytes=64)
    found = {int(r.record_id.split(":")[2]): r for r in warc.read_records(spark, path).collect()}
    for i, text in html.items():
        body = (text or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
    assert {i for i, r in found.items() if r.record_type == "revisit"} == {3, 4}
    assert {i: r.refers_to.split(":")[2] for i, r in found.items() if r.refers_to} == {3: "1", 4: "2"}


def test_archives_of_repeated_pages_and_of_none(spark, scratch):
    rows = [(1, None, "long " * 100), (1, None, "long " * 100), (2, None, "long " * 100), (None, "u", "long " * 100), (None, "u", "alone")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumns({"size": F.lit("x"), "row": F.lit(0)})
    warc.write_archives(pages, f"{scratch}/repeated", chunk_bytes=64)
    found = warc.read_records(spark, f"{scratch}/repeated").collect()
    assert sorted((r.record_id.split(":")[2], r.record_type, r.payload_bytes) for r in found) == [
        ("1", "response", 500), ("1", "response", 500), ("2", "revisit", 500), ("None", "response", 5), ("None", "revisit", 500)]
    warc.write_archives(pages.limit(0), f"{scratch}/no-pages")
    assert warc.read_records(spark, f"{scratch}/no-pages").count() == 0


def test_shards_hold_the_mixture(spark):
    rows = spark.range(1000).select("id", F.when(F.col("id") % 10 < 7, "big").when(F.col("id") % 10 < 9, "small").alias("source"))
    found = sharding.interleave(rows, "source", n_shards=8).collect()
    for shard in range(8):
        mine = [r for r in found if r.shard == shard]
        assert sorted(r.slot for r in mine) == list(range(125))
        assert abs(sum(r.source == "big" for r in mine) - 87.5) <= 2 and abs(sum(r.source is None for r in mine) - 12.5) <= 2


def test_pipeline_keeps_the_columns_until_packing(spark, data_dir):
    tables = f"{data_dir}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tables), "test-stage")
        assert docs.columns == columns and 0 < docs.count() <= left
        left = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
