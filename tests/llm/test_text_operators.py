"""Operators on documents against brute force, the tokenizers' own libraries and known rules; all texts are made up."""

from __future__ import annotations

import hashlib
import pathlib
import random
import tempfile
import uuid
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.llm import jaccard, language, packing, pieces, quality, repeats, rules
from shelfcast.llm.queries import tokenizer_path

DOCS = "doc_id long, text string, lang string, source string, n_chars int, n_words string, shard string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "taken", "taken") for i, t in texts], DOCS)


def prose(draw: random.Random, n: int) -> list[str]:
    return ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(n)]


def varied_texts() -> list[tuple[int | None, str | None]]:
    """Copies and variants of long, middling and short texts, odd rows, and a repeated row."""
    draw, texts = random.Random(5), [None, "", " \n\t ", "one", "One", "one two", "ONE two", "x" * 5000, "é ß 梦 ½"]
    for length in (11, 14, 21, 40, 150, 400):
        base = prose(draw, length)
        for edits in [0, 0] + [1] * 8 + [2] * 8 + [5] * 8:
            words = list(base)
            for at in draw.sample(range(length), edits):
                words[at] = draw.choice(["new", "other", "Third"]) + str(draw.randint(0, 99))
            texts.append(" ".join(words))
    draw.shuffle(texts)
    return [*enumerate(texts), (3, texts[3])]


def linked_groups(texts, width, percent):
    sets = []
    for _, text in texts:
        words = "".join(c.lower() if c < "\x80" else c for c in text or "").split()
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = [i for i, _ in texts]
    return sorted((ids[k], len(sets[k]), min(ids[m] for m in range(len(sets)) if group[m] == group[k])) for k in range(len(sets)))


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80)])
def test_similar_groups_match_all_pairs(spark, width, percent):
    texts = varied_texts()
    found = jaccard.similar_groups(documents(spark, texts), width, percent).collect()
    assert sorted(map(tuple, found)) == linked_groups(texts, width, percent)


def test_one_document_of_each_group_stays(spark):
    texts = varied_texts()
    left = jaccard.drop_similar(documents(spark, texts))
    groups = {i: g for i, _, g in linked_groups(texts, 5, 80)}
    kept = [groups[row.doc_id] for row in left.collect()]
    assert left.columns == documents(spark, []).columns and sorted(kept) == sorted(set(groups.values()))


def test_only_crowded_sets_share_a_tree():
    bits = np.random.default_rng(3).permutation(8192)
    base, crowd = np.zeros((42, 8192), np.uint8), 41
    for i in range(crowd):  # any two of the crowd differ in 180 places, where a link allows 222
        base[i, bits[90 * i:90 * i + 90]] = 1
    base[crowd] = base[0]
    base[crowd, bits[90 * crowd:90 * crowd + 200]] = 1
    sketch = np.packbits(base, axis=1).view(np.uint64)
    found = {(min(i, int(j)), max(i, int(j))): tree for i, others, tree in jaccard.close_pairs(np.full(42, 1000), sketch, None, 80) for j in others}
    assert found.pop((0, crowd)) == 0
    assert len(found) == crowd - 1 and len(set(found.values()) - {0}) == 1


def test_a_list_gives_fewer_pairs_than_sets():
    bits = np.random.default_rng(4).permutation(8192)
    base = np.zeros((20, 8192), np.uint8)
    for i in range(20):  # any two differ in 180 places, where a link allows 222
        base[i, bits[90 * i:90 * i + 90]] = 1
    found = list(jaccard.close_pairs(np.full(20, 1000), np.packbits(base, axis=1).view(np.uint64), None, 80))
    assert sum(len(others) for _, others, _ in found) == 19 and len({tree for _, _, tree in found} - {0}) == 1


def test_trees_are_compared_again_only_where_sets_stay_apart(spark):
    checked = spark.createDataFrame([(1, 2, [7], True), (1, 3, [7, 8], False), (2, 3, [], True), (4, 5, [9], False), (4, 6, [9], True)],
                                    "a long, b long, trees array<long>, linked boolean")
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 4), (6, 4)], "set_id long, group long")
    lists = spark.createDataFrame([(7, 1), (7, 2), (7, 3), (8, 1), (8, 3), (9, 4), (9, 5), (9, 6)], "key long, set_id long")
    opened = jaccard.open_trees(lists, checked, groups)
    assert sorted(map(tuple, opened.collect())) == [(9, 4), (9, 5), (9, 6)]
    assert "explode(array(" not in opened._jdf.queryExecution().toString()  # sets come from the lists, not from each edge of a tree


def test_a_worker_encodes_each_word_once():
    with open(tokenizer_path(), encoding="utf-8") as file:
        vocabulary = file.read()
    encoder = packing.word_encoder(vocabulary)
    ids = encoder.encode("Zwieback, don't!").tolist()
    assert ids == encoder.tokenizer.encode("Zwieback, don't!", add_special_tokens=False).ids
    assert packing.word_encoder(vocabulary) is encoder and "zwieback" in encoder.part_ids


def test_blocks_of_a_long_list_give_what_joins_their_trees():
    bits = np.random.default_rng(5).permutation(8192)
    base = np.zeros((40, 8192), np.uint8)
    for i in range(40):  # any two differ in 180 places, where a link allows 222
        base[i, bits[90 * i:90 * i + 90]] = 1
    sketch, side = np.packbits(base, axis=1).view(np.uint64), np.arange(40) % 2
    pairs = lambda group: [(i, int(j)) for i, others, _ in jaccard.close_pairs(np.full(40, 1000), sketch, group, 80, side) for j in others]
    assert len(pairs(None)) == 1 and all(side[i] != side[j] for i, j in pairs(None))
    assert sorted(pairs(np.arange(40))) == [(i, j) for i in range(40) for j in range(i + 1, 40) if side[i] != side[j]]


@pytest.mark.parametrize("block", [3, 2000])
def test_groups_do_not_depend_on_the_length_of_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "LIST_BLOCK", block)
    draw = random.Random(8)
    base = prose(draw, 300)
    texts = [(i, " ".join(base[:at] + prose(draw, i % 9) + base[at + i % 9:])) for i in range(40) for at in [draw.randrange(280)]]
    found = jaccard.similar_groups(documents(spark, texts), 5, 97).collect()
    assert sorted(map(tuple, found)) == linked_groups(texts, 5, 97)


@pytest.mark.parametrize("long_unit", [0, pieces.LONG_UNIT])
def test_pieces_are_those_of_the_library(spark, long_unit):
    path = tokenizer_path("piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), pieces.read_model(path)
    texts = [(0, None), (1, ""), (2, " "), (3, "  two  spaces "), (4, "tab\tline\n\n end"), (5, "½ 梦 🙂   ½"), (6, "internationalization hello" * 9), (8, "x" * 5000), (9, "梦想成真今天天气很好" * 300),
             (10, "".join(random.Random(4).choices("abcdeinorst", k=3000))), (11, "▁ a▁b"),
             (7, "Hello world"), (7, "Hello world")]
    ids = pieces.encode(documents(spark, texts), model, long_unit=long_unit)
    found = ids.select("doc_id", "ids", pieces.decode(F.col("ids"), model).alias("text")).collect()
    assert sorted(((r.doc_id, r.ids, r.text) for r in found), key=str) == sorted(((i, None if t is None else library.encode(t), t and t.replace("▁", " ")) for i, t in texts), key=str)


def test_repeats_match_a_search_of_all_passages(spark):
    draw, length = random.Random(2), 100
    passages = ["".join(draw.choices("ab ", k=n)) for n in (130, 99, 100, 260)]
    texts = [(i, "".join(draw.choices(passages + ["".join(draw.choices("cdé", k=50))] * 2, k=4))) for i in range(30)] + [(30, None), (31, ""), (32, "z" * 350)]
    seen, want = set(), []
    for i, text in texts:
        body = (text or "").encode()
        gone = np.zeros(len(body), bool)
        for at in range(len(body) - length + 1):
            passage = body[at:at + length]
            if passage in seen:
                gone[at:at + length] = True
            seen.add(passage)
        kept = bytes(b for b, g in zip(body, gone) if not g)
        want.append((i, len(body), int(gone.sum()), int((np.diff(np.append(0, gone.astype(int))) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    found = repeats.remove_repeats(documents(spark, [*texts, texts[0]])).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert sorted(map(tuple, found)) == [want[0], *want]


def test_a_common_line_does_not_gather_in_one_group(spark, scratch, monkeypatch):
    draw, sizes, unpacked = random.Random(6), tempfile.mkdtemp(dir=scratch), repeats._unpacked
    line = "".join(draw.choices("abcdefgh ", k=90))
    texts = [(i, "".join(draw.choices("abcdefgh ", k=60)) + line + "".join(draw.choices("abcdefgh ", k=60))) for i in range(3000)]

    def measured(table, types):
        columns = unpacked(table, types)
        with open(f"{sizes}/{uuid.uuid4().hex}", "w") as file:
            file.write(f"{' '.join(types)},{max(map(len, columns.values()))}")
        return columns

    monkeypatch.setattr(repeats, "_unpacked", measured)
    monkeypatch.setattr(repeats, "GROUP_BYTES", 30_000)
    monkeypatch.setattr(repeats, "SLICE", 30_000)
    assert repeats.remove_repeats(documents(spark, texts)).count() == len(texts)
    found = {}
    for path in pathlib.Path(sizes).iterdir():
        types, size = path.read_text().split(",")
        found.setdefault(types, []).append(int(size))
    assert found and all(max(n) < sum(n) / 5 for n in found.values())


def test_packed_pieces_are_the_tokens_of_the_texts(spark):
    texts = [t for t in varied_texts() if t[0] != 3] + [(1000, " ".join(prose(random.Random(3), 3000)))]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t in texts}
    rows = packing.pack(documents(spark, texts), tokenizer_path()).collect()
    for row in rows:
        assert zlib.crc32(ids[row.doc_id][row.start:row.start + row.length].tobytes()) == row.ids_crc32 and row.doc_tokens == len(ids[row.doc_id])
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    sequences = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= 2048 and sum(n < 2048 for n in sequences.values()) <= 1


def test_related_texts_share_windows_in_a_corpus_of_many_shards(spark):
    draw, topics = random.Random(8), 2000
    texts = [" ".join(words) for words in (prose(draw, 12) for _ in range(topics)) for _ in range(4)]
    order = draw.sample(range(len(texts)), len(texts))
    docs = documents(spark, [(i, texts[i]) for i in order])
    windows = {}
    for row in packing.pack(docs, tokenizer_path(), window=128).collect():
        windows.setdefault(row.sequence_id, set()).add(row.doc_id // 4)
        windows.setdefault(("of", row.doc_id // 4), set()).add(row.sequence_id)
    spread = [len(found) for key, found in windows.items() if isinstance(key, tuple)]
    assert len(spread) == topics and sum(spread) / topics < 3


def test_measures_of_rules(spark):
    again = "a b c d e f g h "
    texts = [(0, None), (1, ""), (2, again * 2 + "end"), (3, "one # two\none # two\n\n" + "w " * 7), (4, again + "x"), (5, again[:-2] + " i " + again)]
    rows = rules.add_measures(documents(spark, texts)).orderBy("doc_id").select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert [tuple(r) for r in rows] == [(0, 0, 0, 0, 0, True), (0, 0, 0, 0, 0, True), (17, 19, 0, 0, 16, True), (13, 21, 2, 1, 0, True), (9, 9, 0, 0, 0, True), (16, 16, 0, 0, 0, True)]


def test_columns_called_like_those_of_the_stages_are_kept(spark, data_dir):
    names = ["_words", "_lines", "_starts", "_cut", "_site", "n_words", "kept", "p_good", "site_share"]
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").withColumns({c: F.concat(F.lit(c), "doc_id") for c in names})
    for stage in (corpus_pipeline.within_rules, corpus_pipeline.of_good_quality):
        left = stage(spark, docs, f"{data_dir}/sf0.001")
        assert left.columns == docs.columns
        rows = left.select("doc_id", *names).collect()
        assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in names)


def test_binomial_tail_is_exact(spark):
    found = spark.range(1).select(rules.binomial_tail(F.lit(2).cast("long"), F.lit(100).cast("long"), 0.1)).first()[0]
    assert found == pytest.approx(sum(p * 0.1 ** k * 0.9 ** (100 - k) for k, p in enumerate((1, 100, 4950))))


def test_languages_of_unseen_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").where("lang is not null and length(text) > 100")
    model = language.fit_languages(docs.where("doc_id % 3 <> 1"), per_language=200)
    right = docs.where("doc_id % 3 = 1").select((language.identify(model, F.col("text"))["lang"] == F.col("lang")).cast("int").alias("ok"))
    assert right.agg(F.avg("ok")).first()[0] > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string").select(language.identify(model, F.col("text"))["lang"]).collect()
    assert [r[0] for r in odd] == ["und"] * 3


def test_quality_of_unseen_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    evidence = quality.fit_evidence(quality.labelled_sample(docs, labels.where("doc_id % 4 > 0")))
    judged = quality.classify(docs, evidence, ["source", "lang"]).select("doc_id", (F.col("p_good") >= 0.5).alias("kept"))
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    rates = {r.bad: r.kept for r in judged.join(labels.where("doc_id % 4 = 0"), "doc_id").groupBy(bad.alias("bad")).agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert rates[False] > 0.9 and rates[False] - rates[True] > 0.4


def test_empty_tables(spark):
    none = documents(spark, [])
    model = pieces.read_model(tokenizer_path("piece_bpe_32k.model"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    evidence = quality.fit_evidence(quality.labelled_sample(none, labels))
    for result in (jaccard.drop_similar(none), pieces.encode(none, model), repeats.remove_repeats(none), packing.pack(none, tokenizer_path()),
                   quality.classify(none, evidence, ["source"]), rules.add_verdict(rules.add_measures(none), rules.certify(rules.add_measures(none), "lang"), "lang")):
        assert result.count() == 0
