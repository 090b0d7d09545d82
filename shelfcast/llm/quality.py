"""Quality classifier: a document's own evidence combined with what its site is usually like.

Evidence is a naive Bayes score over telling features (words, word beginnings, word shapes), turned into a
log-likelihood ratio by counting how such scores fall among labelled documents that the features were not
learnt from. Sites form levels, from hosts to their paths. Each level's share of good documents is the
average of its documents' probabilities, shrunk towards the level above: a site with few documents keeps
its parent's share. How strongly is itself estimated from how much sites differ.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.tables import clashes, named_back, stored

#: Labelled documents that the evidence is learnt from, about; bounds the fit.
SAMPLE = 20_000
#: A feature counts if it was seen this often, shifts the log-odds this much, and has this likelihood-ratio statistic:
#: far beyond chance, as near copies of one text are no independent witnesses.
LEAST_SEEN, LEAST_SHIFT, LEAST_STATISTIC = 8, 1.5, 60.0
#: Edges of the evidence bins, in log-odds; sums are cut off at the ends.
EDGES = [-12.0, -6.0, -4.0, -2.5, -1.5, -0.5, 0.5, 1.5]
WORD = re.compile(r"[^\W\d_]+")
SHAPE = re.compile(r"[^\W\d_]+|\d+")


def features(text: str | None) -> set[str]:
    """Words and their first five letters in lower case, shapes of words, and how varied the words are."""
    text = text or ""
    chunks = set(text.split())
    words = WORD.findall(text.lower())
    distinct = set(words)
    found = distinct | {"^" + w[:5] for w in distinct if len(w) > 5}
    for chunk in chunks:
        if not chunk.isalpha() or chunk.isupper() and len(chunk) > 1:
            found.add("#" + SHAPE.sub(lambda m: "9" if m[0][0].isdigit() else "A" if m[0].isupper() and len(m[0]) > 1 else "a", chunk)[:12])
    variety = len(distinct) / max(1, len(words))
    found.add(f"~{len(words).bit_length()}:{int(10 * variety)}")
    return found


@dataclass(frozen=True)
class Evidence:
    shifts: dict[str, float]  # of telling features, the log-odds of good
    ratios: list[float]       # of each bin, the log-likelihood ratio of good


def labelled_sample(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> DataFrame:
    """Text and ``bad`` of about ``size`` labelled documents: bad if any label says low quality or toxic.

    Labels with neither value, or without a document, are left out. Copies of a text count once, lest what a
    much copied text happens to hold looks telling.
    """
    bad = F.greatest((F.col("quality") == 0).cast("int"), (F.col("toxic") == 1).cast("int"))
    known = labels.select("doc_id", bad.alias("bad")).where("doc_id is not null and bad is not null").groupBy("doc_id").agg(F.max("bad").alias("bad"))
    share = size / max(1, known.count())
    drawn = stored(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)), "quality-labels")
    return stored(docs.select("doc_id", "text").join(drawn, "doc_id").select("doc_id", "text", "bad").dropDuplicates(["text"]), "quality-sample")


def fit_evidence(sample: DataFrame) -> Evidence:
    """Learns the features from one half of the sample and the bins from the other; without labels nothing tells."""
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2))

    def explode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.iloc[start:start + 200]
                found = [sorted(features(text)) for text in part["text"]]
                yield pd.DataFrame({"feature": [f for fs in found for f in fs], "bad": np.repeat(part["bad"].to_numpy(), [len(f) for f in found])})

    learn = sample.where(half == 0)
    totals = {row["bad"]: row["count"] for row in learn.groupBy("bad").count().collect()}
    good, bad = totals.get(0, 0), totals.get(1, 0)
    seen = (learn.select("text", "bad").mapInPandas(explode, "feature string, bad int").groupBy("feature")
            .agg(F.count("*").alias("n"), F.sum("bad").alias("bad")).where(F.col("n") >= LEAST_SEEN))
    shift = F.log((F.col("n") - F.col("bad") + 0.5) / (good + 1)) - F.log((F.col("bad") + 0.5) / (bad + 1))
    share = min(max(bad / max(1, good + bad), 1e-6), 1 - 1e-6)
    part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    statistic = 2 * (part(F.col("bad"), F.col("n") * share) + part(F.col("n") - F.col("bad"), F.col("n") * (1 - share)))
    telling = seen.withColumn("shift", shift).where((F.abs("shift") >= LEAST_SHIFT) & (statistic >= LEAST_STATISTIC))
    shifts = {row["feature"]: row["shift"] for row in telling.collect()}
    binned = (sample.where(half == 1).select("bad", evidence_bin(shifts, F.col("text")).alias("bin"))
              .groupBy("bin").agg(F.count("*").alias("n"), F.sum("bad").alias("bad")).collect())
    by_bin = {row["bin"]: (row["n"] - row["bad"], row["bad"]) for row in binned}
    good, bad = (sum(v[i] for v in by_bin.values()) for i in (0, 1))
    ratios = []
    for b in range(len(EDGES) + 1):
        g, w = by_bin.get(b, (0, 0))
        ratios.append(math.log((g + 0.5) / (good + 1)) - math.log((w + 0.5) / (bad + 1)))
    return Evidence(shifts, ratios)


def evidence_bin(shifts: dict[str, float], text: Column) -> Column:
    @F.pandas_udf("int")
    def place(texts: pd.Series) -> pd.Series:
        sums = [sum(shifts[f] for f in features(text) & shifts.keys()) for text in texts]
        return pd.Series(np.searchsorted(EDGES, sums).astype(np.int32))

    return place(text)


def _odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def site_shares(scored: DataFrame, levels: list[str]) -> DataFrame:
    """The shrunk share of good documents of each site of the lowest level (columns ``levels`` and ``share``).

    ``scored`` holds the level columns and ``p``, each document's probability of being good by itself.
    Null is a site like any other.
    """
    sums = stored(scored.groupBy(*levels).agg(F.count("*").alias("n"), F.sum("p").alias("s")), "quality-sites")
    total = sums.agg(F.sum("n").alias("n"), F.sum("s").alias("s")).first()
    overall = min(max((total["s"] or 0) / max(1, total["n"] or 0), 1e-3), 1 - 1e-3)
    result = sums.select(*levels).distinct().withColumn("share", F.lit(overall))
    for depth in range(1, len(levels) + 1):
        names = levels[:depth]
        sites = sums.groupBy(*names).agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
        spread = sites.where("n > 1").agg((F.sum(F.col("n") * F.pow(F.col("s") / F.col("n") - overall, 2)) / F.sum("n")).alias("v"),
                                          (F.count("*") / F.sum("n")).alias("noise")).first()
        between = max((spread["v"] or 0.0) - overall * (1 - overall) * (spread["noise"] or 0.0), 1e-6)
        weight = min(max(overall * (1 - overall) / between - 1, 1.0), 1e6)
        here = sites.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(names)], "n", "s")
        same = [F.col(c).eqNullSafe(F.col(f"_{i}")) for i, c in enumerate(names)]
        result = (result.join(here, same).withColumn("share", (F.col("s") + weight * F.col("share")) / (F.col("n") + weight))
                  .select(*levels, "share"))
    return stored(result, "quality-shares")


def classify(docs: DataFrame, evidence: Evidence, levels: list[str], text_col: str = "text") -> DataFrame:
    """Adds ``p_good`` and ``site_share`` to each row; columns already named so are replaced.

    A document counts as good from p_good 0.5 on. A null text is an empty one.
    """
    taken = clashes(docs, ["_site"])
    docs = docs.drop("p_good", "site_share").withColumnsRenamed(taken)
    levels, text_col = [taken.get(c, c) for c in levels], taken.get(text_col, text_col)
    ratio = F.element_at(F.array(*[F.lit(r) for r in evidence.ratios]), evidence_bin(evidence.shifts, F.col(text_col)) + 1)
    scored = docs.select(*levels, (1 / (1 + F.exp(-ratio))).alias("p"))
    shares = site_shares(scored, levels).select(F.struct("*").alias("_site"))
    same = [F.col(f"`{c}`").eqNullSafe(F.col(f"_site.{c}")) for c in levels]
    judged = (docs.join(shares, same, "left").withColumn("site_share", F.col("_site.share")).drop("_site")
              .withColumn("p_good", 1 / (1 + F.exp(-(ratio + _odds(F.col("site_share")))))))
    return named_back(judged, taken)
