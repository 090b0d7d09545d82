"""The operators applied to the tables of a folder, each query a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (jaccard, language, mixing, packing, phrases, pieces, quality, repeats, rules, sharding,
                           vectors, warc)
from shelfcast.llm.tables import documents, stored
from shelfcast.session import work_dir


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs, directly or through others."""
    return jaccard.similar_groups(documents(spark, tables_dir), width=3, percent=90)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 vectors of greatest integer inner product for every embedding whose vec_id is divisible by 100."""
    return vectors.top_k(documents(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to archives, reads these back, and says how each page was recorded."""
    path = work_dir(spark, "archives")
    warc.write_archives(documents(spark, tables_dir, "pages"), path)
    page_id = lambda name: F.split(name, ":")[2].try_cast("long")
    return warc.read_records(spark, path).select(
        page_id(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id(F.col("refers_to")).alias("refers_to"), "url")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deals all documents to 8 shards that each hold the mixture of sources."""
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    keys = documents(spark, tables_dir).select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                                               F.crc32(text).alias("text_crc32"))
    return sharding.interleave(keys, "source", n_shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of those whose language is known."""
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    model = language.fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures every document and keeps those within the rules certified for its language."""
    measured = stored(rules.add_measures(documents(spark, tables_dir).select("doc_id", "lang", "text")).drop("text"), "rules-measured")
    good = rules.labelled_good(measured, documents(spark, tables_dir, "labels"))
    return rules.add_verdict(measured, rules.certify(good, "lang"), "lang").select("doc_id", *rules.MEASURES, "base_failed", "kept", "lang")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of being good, from its text and its site (source, then language there)."""
    docs = documents(spark, tables_dir).select("doc_id", "source", "lang", "text")
    evidence = quality.fit_evidence(quality.labelled_sample(docs, documents(spark, tables_dir, "labels")))
    return quality.classify(docs, evidence, ["source", "lang"]).select(
        "doc_id", "p_good", (F.col("p_good") >= 0.5).alias("kept"), "site_share", "source", "lang")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and the digest of the text that they give again."""
    docs, model = documents(spark, tables_dir), pieces.read_model(tokenizer_path("piece_bpe_32k.model"))
    found = pieces.encode(docs, model)
    return found.select("doc_id", "ids", F.size("ids").alias("n_ids"), F.sha2(pieces.decode(F.col("ids"), model), 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as sequences of 2048 tokens, filled with related texts."""
    return packing.pack(documents(spark, tables_dir), tokenizer_path())


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that were already seen."""
    kept = repeats.remove_repeats(documents(spark, tables_dir).select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language that stand out most among those with 100 places or more."""
    return phrases.collocations(documents(spark, tables_dir), least=100, best=2000)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document go into a mixture of the sources by weight."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    placed = stored(mixing.place(documents(spark, tables_dir).select("doc_id", "source", words.alias("size"))), "mixing-placed")
    taken = mixing.mix(placed).groupBy("number", "at").agg(F.sum("words").alias("taken"), F.count("*").alias("parts"))
    return placed.join(taken, ["number", "at"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), F.coalesce("parts", F.lit(0)).alias("parts"), "source")
