"""Language identification by nearest centroid.

A text is a vector of hashed letter n-grams (of bytes, lower case), weighted by how rare each n-gram is among
the training texts and scaled to length 1. Each language has a few centroids, found by clustering its training
vectors, so that one language may hold several kinds of text. A text goes to the language of the centroid
with the greatest cosine, and is marked as rejected if it lies farther from it than nearly all training texts do.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.tables import slices, stored

BUCKETS = 4096
#: Training texts of each language, those with the least hash; bounds what the fit holds.
SAMPLE_PER_LANGUAGE = 1000
CENTROIDS = 3
#: Share of a language's training texts that lie beyond its reach.
REJECTED_SHARE = 0.005
#: Texts and characters that are counted at a time.
BLOCK_TEXTS = 128
BLOCK_CHARS = 1_000_000
UNKNOWN = "und"
WORDLIKE = re.compile(r"[^\W\d_]")


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    owner: np.ndarray      # of each centroid, its language's index
    centroids: np.ndarray  # one row each, of length 1
    weights: np.ndarray    # inverse document frequency of each n-gram bucket
    reach: np.ndarray      # of each language, the cosine below which a text is rejected


def has_letter(text: str | None) -> bool:
    """Whether any character is a letter; fractions and numbers in circles, say, are none."""
    return text is not None and any(found.group().isalpha() for found in WORDLIKE.finditer(text))


def ngram_counts(texts: list[str]) -> np.ndarray:
    """Counts of hashed 2- and 3-grams of bytes; runs of anything but letters count as one space."""
    raw = [b" " + text.lower().encode("utf-8", "replace") + b" " for text in texts]
    flat = np.frombuffer(b"".join(raw), np.uint8)
    letter = ((flat >= 97) & (flat <= 122)) | (flat >= 128)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[0] = True
    owner = np.repeat(np.arange(len(raw), dtype=np.int32), [len(r) for r in raw])[keep]
    code = np.where(letter, flat, 32)[keep].astype(np.uint32)
    pairs = code[:-1] * np.uint32(257) + code[1:]
    triples = pairs[:-1] * np.uint32(263) + code[2:]
    counts = np.zeros(len(raw) * BUCKETS, np.float32)
    for grams, at in ((pairs, owner[:-1]), (triples, owner[:-2])):
        bucket = (grams * np.uint32(2654435761)) >> np.uint32(20)
        counts += np.bincount(at.astype(np.int64) * BUCKETS + bucket, minlength=len(counts)).astype(np.float32)
    return counts.reshape(-1, BUCKETS)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts) * weights)


def _cluster(vectors: np.ndarray, n: int, rounds: int = 12) -> np.ndarray:
    """Centroids by cosine: the first is the mean, each next one starts at the vector farthest from those found."""
    centroids = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centroids) < min(n, len(vectors)):
        centroids = np.vstack([centroids, vectors[(vectors @ centroids.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.vstack([_unit(vectors[nearest == c].mean(axis=0, keepdims=True)) if (nearest == c).any()
                               else centroids[c:c + 1] for c in range(len(centroids))])
    return centroids


def _blocks(texts: list[str]) -> Iterator[np.ndarray]:
    """The counts of the texts in turn, a matrix for each block of limited text; one very long text is counted in parts."""
    start = held = 0
    for i, text in enumerate(texts):
        if i > start and (held + len(text) > BLOCK_CHARS or i - start == BLOCK_TEXTS):
            yield ngram_counts(texts[start:i])
            start, held = i, 0
        held += len(text)
        if len(text) > BLOCK_CHARS:
            yield sum(ngram_counts([text[at:at + BLOCK_CHARS]]) for at in range(0, len(text), BLOCK_CHARS))
            start, held = i + 1, 0
    if start < len(texts):
        yield ngram_counts(texts[start:])


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  per_language: int = SAMPLE_PER_LANGUAGE, n_centroids: int = CENTROIDS) -> LanguageModel:
    """Learns from at most ``per_language`` different texts of each language, those with the least hash.

    Rows without a letter or a language are left out; repeated texts of a language count once. If no row is left, the
    model knows no language and calls every text ``und``.
    """
    usable = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("draw"))
    usable = usable.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # A hash threshold thins each language before its least hashes are ranked, so no task ranks a whole one.
    sizes = stored(usable.groupBy("lang").agg(F.approx_count_distinct("draw").alias("size")), "language-sizes")
    share = F.pmod("draw", F.lit(1 << 30)) / (1 << 30)
    thinned = usable.join(sizes, "lang").where(share < 2 * per_language / F.col("size")).dropDuplicates(["lang", "draw"])
    least = F.row_number().over(Window.partitionBy("lang").orderBy(F.pmod("draw", F.lit(1 << 30)), "draw"))
    sample = thinned.withColumn("place", least).where(F.col("place") <= per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [np.minimum(row, 65535).astype(np.uint16).tobytes() for block in _blocks(batch.column("text").to_pylist()) for row in block]
            yield pa.record_batch([batch.column("lang"), pa.array(rows, pa.binary())], ["lang", "counts"])

    counted = stored(sample.select("lang", "text").mapInArrow(count, "lang string, counts binary"), "language-sample")

    def unpack(rows: pd.DataFrame) -> np.ndarray:
        return np.frombuffer(b"".join(rows["counts"]), np.uint16).reshape(-1, BUCKETS).astype(np.float32)

    def presence(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"n": [len(rows)], "df": [(unpack(rows) > 0).sum(axis=0).astype(np.int64).tobytes()]})

    found = counted.groupBy("lang").applyInPandas(presence, "n long, df binary").collect()
    if not found:
        return LanguageModel([], np.empty(0, int), np.empty((0, BUCKETS), np.float32), np.ones(BUCKETS, np.float32), np.empty(0))
    df = sum(np.frombuffer(row["df"], np.int64) for row in found)
    weights = np.log((1 + sum(row["n"] for row in found)) / (1 + df)).astype(np.float32) + 0.1

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = _vectors(unpack(rows), weights)
        centroids = _cluster(vectors, n_centroids)
        reach = np.quantile((vectors @ centroids.T).max(axis=1), REJECTED_SHARE)
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "reach": [float(reach)], "centroids": [centroids.astype(np.float32).tobytes()]})

    fitted = sorted(counted.groupBy("lang").applyInPandas(cluster, "lang string, reach double, centroids binary").collect())
    centroids = [np.frombuffer(row["centroids"], np.float32).reshape(-1, BUCKETS) for row in fitted]
    return LanguageModel([row["lang"] for row in fitted], np.repeat(np.arange(len(fitted)), [len(c) for c in centroids]),
                         np.vstack(centroids), weights, np.array([row["reach"] for row in fitted]))


def identify(model: LanguageModel, text: Column) -> Column:
    """A struct of lang (the nearest language), score (its cosine, 0 to 1) and rejected for each text.

    A text that is null or has no letter has the language ``und``, score 0, and counts as rejected.
    """
    @F.pandas_udf("lang string, score double, rejected boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        known = texts.map(has_letter).to_numpy(bool) & bool(model.languages)
        best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        places = np.flatnonzero(known)
        start = 0
        for counts in _blocks(texts.iloc[places].tolist()):
            at = places[start:start + len(counts)]
            cosines = _vectors(counts, model.weights) @ model.centroids.T
            best[at], score[at] = model.owner[cosines.argmax(axis=1)], np.clip(cosines.max(axis=1), 0, 1)
            start += len(counts)
        return pd.DataFrame({"lang": np.where(known, np.array([*model.languages, UNKNOWN], object)[best], UNKNOWN), "score": score,
                             "rejected": ~known | (score < np.append(model.reach, 0)[best])})

    return nearest(text)
