"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns what is left of the documents; ``run`` writes its result
to the shared checkpoint folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import jaccard, packing, quality, repeats, rules
from shelfcast.llm.queries import tokenizer_path
from shelfcast.llm.tables import clashes, documents, named_back, stored


def within_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the base rules and all that the labels certify for their language."""
    taken = clashes(docs, [*rules.MEASURES, "base_failed", "kept"])
    measured = stored(rules.add_measures(docs.withColumnsRenamed(taken)), "pipeline-measured")
    cutoffs = rules.certify(rules.labelled_good(measured.drop("text"), documents(spark, tables_dir, "labels")), "lang")
    return named_back(rules.add_verdict(measured, cutoffs, "lang").where("kept").drop(*rules.MEASURES, "base_failed", "kept"), taken)


def of_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents more likely good than of low quality or toxic."""
    evidence = quality.fit_evidence(quality.labelled_sample(docs, documents(spark, tables_dir, "labels")))
    taken = clashes(docs, ["p_good", "site_share"])
    judged = quality.classify(docs.withColumnsRenamed(taken), evidence, ["source", "lang"])
    return named_back(judged.where("p_good >= 0.5").drop("p_good", "site_share"), taken)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word runs."""
    return jaccard.drop_similar(docs, width=5, percent=80)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, less the passages of 100 bytes that an earlier one holds."""
    left = repeats.remove_repeats(docs)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' pieces in sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality rules", within_rules),
    ("quality classifier", of_good_quality),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
