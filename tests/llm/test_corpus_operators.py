"""Phrases, mixtures and manifests of whole corpora against brute force; all texts are made up."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import manifest, mixing, phrases, queries

DOCS = "doc_id long, text string, lang string, source string, n_chars long, phrase string, number string, leaf string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def corpus(seed: int = 1, n: int = 400) -> list[tuple]:
    """Documents in three languages (one null) with a hot leading pair, set phrases, copies and odd rows."""
    draw = random.Random(seed)
    words = ["the", "cat", "a", "a", "Ünd", "x\x01y", "x", "of", "Of", "dog's", "½"] + [f"w{i}" for i in range(60)]
    piece = lambda: " ".join(draw.choice([["of", "the"], ["new", "york", "city"], ["a", "a", "a", "a"], []]) + draw.choices(words, k=draw.randint(0, 9)))
    texts = [draw.choice([".", ", ", "\n", "!?", "\t \r"]).join(piece() for _ in range(draw.randint(1, 12))) for _ in range(n)]
    texts += [None, "", " . ", "one", "of the " * 9000, texts[0], texts[0]]
    rows = [(i, t, draw.choice(["en", "en", "de", None]), draw.choice(["a", "b", "c", "é", None]), None if t is None else len(t), "taken", "taken", "taken") for i, t in enumerate(texts)]
    return [*rows, rows[5]]


def best_phrases(rows: list[tuple], least: int, best: int) -> list[tuple]:
    places, total, found = collections.defaultdict(collections.Counter), collections.Counter(), []
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            places[lang or "und"].update(tuple(words[i:j]) for i in range(len(words)) for j in range(i + 1, min(i + 5, len(words)) + 1))
    for lang, f in places.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and f[p[i:j]] == a}
        scored = []
        for p in often.keys() - inside:
            score, k = min((1000 * often[p] * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -often[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, total[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(found)


@pytest.mark.parametrize("group_bytes", [phrases.GROUP_BYTES, 5000])
def test_collocations_match_all_counts(spark, monkeypatch, group_bytes):
    monkeypatch.setattr(phrases, "GROUP_BYTES", group_bytes)
    monkeypatch.setattr(phrases, "BLOCK_BYTES", 20_000)
    rows = corpus()
    found = phrases.collocations(spark.createDataFrame(rows, DOCS).repartition(3), least=12, best=50)
    assert sorted(map(tuple, found.collect())) == best_phrases(rows, 12, 50)


def test_scores_beyond_64_bits_are_exact(spark, monkeypatch):
    a, n = 3_000_000_019, 7_000_000_000_003
    counts = [("en", None, 0, n), ("en", "x y", 2, a), ("en", "x", 1, a + 5), ("en", "y", 1, a + 11)]
    monkeypatch.setattr(phrases, "frequent_phrases", lambda *_: spark.createDataFrame(counts, phrases.PHRASES))
    assert phrases.collocations(None).first().score == 1000 * a * n // ((a + 5) * (a + 11))


def test_blocks_drawn_follow_the_hypergeometric_distribution(spark):
    n, good, bad, draws = 20_000, 40, 25, 30
    value = mixing.hypergeometric(F.lit(draws), F.lit(good), F.lit(bad), mixing.uniform(F.col("id")))
    found = dict(map(tuple, spark.range(n).groupBy(value.alias("x")).count().collect()))
    chance = {x: math.comb(good, x) * math.comb(bad, draws - x) / math.comb(good + bad, draws) for x in range(draws - bad, draws + 1)}
    assert sum(found.values()) == n and set(found) <= set(chance)
    assert sum((found.get(x, 0) - n * p) ** 2 / (n * p) for x, p in chance.items() if n * p > 5) < 35


def test_shards_share_the_quotas(spark):
    quotas = [700, 0, 41, 3_000_000]
    shards = mixing.split_among_shards(spark.createDataFrame([(quotas,)], "quotas array<bigint>"), 11).collect()
    assert sorted(r.shard for r in shards) == list(range(11)) and [sum(q) for q in zip(*[r.quotas for r in shards])] == quotas
    assert max(sum(r.quotas) for r in shards) - min(sum(r.quotas) for r in shards) <= 11


def levelled(sizes: list[int]) -> list[float]:
    """Targets by sharing the excess again until no source is above three times its size."""
    weights, total, full = [(5, 2, 1)[i % 3] for i in range(len(sizes))], sum(sizes), set()
    while True:
        left = total - sum(3 * sizes[i] for i in full)
        share = left / max(1, sum(w for i, w in enumerate(weights) if i not in full))
        above = {i for i, w in enumerate(weights) if i not in full and w * share > 3 * sizes[i]}
        if not above:
            return [3.0 * s if i in full else weights[i] * share for i, s in enumerate(sizes)]
        full |= above


def test_mixture_keeps_to_the_targets(spark):
    draw = random.Random(3)
    docs = [(i, draw.choice(["a", "a", "a", "b", "é", "z", None]), draw.choice([0, 1, 7, 300, None])) for i in range(3000)] + [(3000, "z", 200_000), (5, "a", 7), (5, "a", 7), (6, "empty", 0)]
    placed = mixing.place(spark.createDataFrame([(*d, "taken") for d in docs], "doc_id long, source string, size long, target string")).cache()
    assert placed.count() == len(docs)
    sizes = {s: sum(size or 0 for _, source, size in docs if source == s) for s in ["a", "b", "empty", "z", "é", None]}
    wanted = dict(zip(sizes, levelled(list(sizes.values()))))
    assert {r.source: r.target for r in placed.select("source", "target").distinct().collect()} == pytest.approx(wanted)
    parts = mixing.mix(placed, shard_words=40_000).collect()
    assert sorted(map(tuple, parts)) == sorted(map(tuple, mixing.mix(placed.repartition(5), shard_words=40_000).collect()))
    times, words = collections.Counter(), collections.Counter()
    number = {r.number: r.source for r in placed.select("number", "source").distinct().collect()}
    size = {(r.number, r.at): r["size"] for r in placed.where("at is not null").collect()}
    for part in parts:
        assert 0 <= part.first and part.first + part.words <= size[part.number, part.at]
        words[number[part.number]] += part.words
        times.update((part.number, part.at, at) for at in range(part.first, part.first + part.words))
    assert max(times.values()) <= 3
    assert all(abs(words[s] - wanted[s]) <= max(1, sizes[s] / 4096) for s in sizes)
    shards = collections.defaultdict(list)
    for part in parts:
        shards[part.shard].append(part.slot)
    assert len(shards) > 5 and all(sorted(slots) == list(range(len(slots))) for slots in shards.values())


def hashed(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def levels_of(hashes: list[str]) -> list[list[str]]:
    levels = [hashes]
    while len(levels[-1]) > 1:
        levels.append([hashed(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def climbed(levels: list[list[str]], at: int, leaf: str) -> tuple[str, list[str]]:
    passed = []
    for level in levels[:-1]:
        run, place = level[at - at % 8:at - at % 8 + 8], at % 8
        passed += run[:place] + run[place + 1:]
        leaf, at = hashed(*run[:place], leaf, *run[place + 1:]), at // 8
    return leaf, passed


def proofs(rows: list[tuple]) -> list[tuple]:
    trees, found = collections.defaultdict(list), []
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    for doc_id, text, lang, source, n_chars, *_ in rows:
        leaf, changed = (hashed(*map(value, (doc_id, source, lang, n_chars, t))) for t in (text, text and text.translate(LOWER)))
        trees[lang].append((doc_id, leaf, changed if zlib.crc32(str(doc_id).encode()) % 3 == 0 else leaf))
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    built = {name: levels_of([leaf for _, leaf, _ in sorted(trees[name])]) for name in names}
    top = levels_of([built[name][-1][0] for name in names])
    for number, name in enumerate(names):
        for at, (doc_id, leaf, now) in enumerate(sorted(trees[name])):
            subroot, inner = climbed(built[name], at, now)
            root, outer = climbed(top, number, subroot)
            found.append((doc_id, leaf, built[name][-1][0], top[-1][0], hashed(*inner, *outer), root, root == top[-1][0]))
    return sorted(found)


def proved(docs) -> list[tuple]:
    """The manifest's proofs where every third text lost its capitals after the manifest was made."""
    columns = ("doc_id", "source", "lang", "n_chars", "text")
    lower = F.translate("text", "".join(map(chr, range(65, 91))), "".join(map(chr, range(97, 123))))
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    hashes = docs.select("doc_id", "lang", F.lit("taken").alias("root"), manifest.digest(*columns).alias("leaf"),
                         manifest.digest(*columns, replaced={"text": F.when(changed, lower).otherwise(F.col("text"))}).alias("found"))
    found = manifest.prove(hashes, tree="lang", order="doc_id")
    return sorted(map(tuple, found.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified").collect()))


@pytest.mark.parametrize("kind", ["corpus", "one language", "one row", "many languages"])
def test_proofs_match_trees_built_by_hand(spark, kind):
    rows = corpus(n=150)
    if kind == "one language":
        rows = [(*r[:2], "en", *r[3:]) for r in rows]
    elif kind == "one row":
        rows = rows[:1]
    elif kind == "many languages":
        rows = [(*r[:2], f"l{i % 11}" if i < 100 else f"m{i}", *r[3:]) for i, r in enumerate(rows)]
    assert proved(spark.createDataFrame(rows, DOCS)) == proofs(rows)


def test_empty_tables_of_documents(spark, scratch):
    tables = f"{scratch}/no-documents"
    spark.createDataFrame([], DOCS).write.mode("overwrite").parquet(f"{tables}/documents.parquet")
    for query in (queries.document_collocations, queries.mixed_documents, queries.document_languages):
        assert query(spark, tables).count() == 0
    assert proved(spark.createDataFrame([], DOCS)) == []


def test_languages_of_texts_without_letters(spark, scratch):
    texts = ["the cat sat on the mat and then it slept"] * 5 + ["½ ² ①", "12 !", "", None, "É"]
    tables = f"{scratch}/letters"
    spark.createDataFrame([(i, t, "en" if i < 5 else None, None, 0, *["taken"] * 3) for i, t in enumerate(texts)], DOCS).write.parquet(f"{tables}/documents.parquet")
    found = {r.doc_id: r for r in queries.document_languages(spark, tables).collect()}
    assert [found[i].lang_pred for i in range(10)] == ["en"] * 5 + ["und"] * 4 + ["en"]
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= r.score <= 1 for i, r in found.items())
