"""Collocations: phrases of two to five words that occur more often than their parts would make them.

Every word of the texts is the start of a suffix of up to five words. Pointers to these suffixes are routed by
their leading words, so that all places of a phrase meet in one group. There a multikey three-way quicksort
parts them word by word: the suffixes equal to the pivot so far are the places of one phrase, their number is its
count, and a part with fewer places than asked for is abandoned, since no phrase in it can have enough.

Words that start a large share of all suffixes are routed by the words after them too. Which ones is estimated on
a sample; it decides only where phrases are counted, never what is counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.fingerprints import Names, mix
from shelfcast.llm.tables import slices, stored

LONGEST = 5
#: Text taken at a time, text whose words share a group, and text sampled to find the hot leading words.
BLOCK_BYTES = 6_000_000
GROUP_BYTES = 8_000_000
SAMPLE_BYTES = 16_000_000

ENDS = b".,;:!?\n\x0b\x0c\r"
PIECE_END = re.compile(b"[" + ENDS + b"]")
KIND = np.zeros(256, np.uint8)  # 0 in a word, 1 between words, 2 at the end of a piece
KIND[list(b" \t")], KIND[list(ENDS)] = 1, 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

SUFFIXES = "lang string, group int, positions long, n int, words_size long, words binary, suffixes binary"
PHRASES = "lang string, phrase string, length int, count long"


def _word_ids(text: bytes) -> tuple[np.ndarray, pa.Array]:
    """The words of each suffix as numbers from 1 (0 past the end of a piece), a row per place, and the words."""
    raw = np.frombuffer(text, np.uint8)
    kind = KIND[raw]
    inside = kind == 0
    edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.view(np.int8), [0]])))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[raw[inside]])])
    coded = words.dictionary_encode()
    piece = np.searchsorted(np.flatnonzero(kind == 2), starts)
    ids = np.zeros((LONGEST, len(starts)), np.int32)
    ids[0] = coded.indices.to_numpy() + 1
    for depth in range(1, LONGEST):
        ids[depth, :-depth] = np.where(piece[depth:] == piece[:-depth], ids[0, depth:], 0)
    return ids, coded.dictionary


def _word_hashes(words: pa.Array) -> np.ndarray:
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    return np.concatenate([[np.uint64(0)], Names(np.frombuffer(words.buffers()[2] or b"", np.uint8)).of(offsets[:-1], offsets[1:])])


def _longer(lead: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(lead * np.uint64(0x9E3779B97F4A7C15) + word)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """The texts of each language in blocks; long texts are cut where a piece ends."""
    for batch in slices(batches, "text", BLOCK_BYTES):
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
            texts.setdefault(lang, []).append(text)
        for lang, found in texts.items():
            whole, start = b"\n".join(found), 0
            while start < len(whole):
                cut = PIECE_END.search(whole, start + BLOCK_BYTES)
                end = cut.end() if cut else len(whole)
                yield lang, whole[start:end]
                start = end


def _leads(share: float):
    """Counts the leading words (one to four) that start at least a quarter of ``share`` of a block's suffixes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, text in _blocks(batches):
            ids, words = _word_ids(text)
            hashes, n = _word_hashes(words), ids.shape[1]
            lead, rows = hashes[ids[0]], [(0, n)]
            for depth in range(1, LONGEST):
                names, counts = np.unique(lead, return_counts=True)
                often = counts >= max(2, share * n / 4)
                rows += zip(names[often].view(np.int64).tolist(), counts[often].tolist())
                kept = np.isin(lead, names[often]) & (ids[depth] > 0)
                ids, lead = ids[:, kept], _longer(lead[kept], hashes[ids[depth, kept]])
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64())], ["lead", "n"])
    return count


def _hot_leads(texts: DataFrame, size: int, groups: int) -> np.ndarray:
    """Names of the leading words that would fill half a group or more; at most 8 for each group."""
    if groups == 1:
        return np.array([], np.uint64)
    share = 1 / (2 * groups)
    sample = texts.sample(min(1.0, SAMPLE_BYTES / size), seed=1)
    counts = stored(sample.mapInArrow(_leads(share), "lead long, n long").groupBy("lead").agg(F.sum("n").alias("n")), "phrases-leads")
    total = counts.where("lead = 0").agg(F.sum("n")).first()[0] or 0
    hot = counts.where((F.col("lead") != 0) & (F.col("n") >= share * total)).select("lead").collect()
    return np.sort(np.array([row[0] for row in hot], np.int64).view(np.uint64))


def _routed(hot: np.ndarray, groups: int):
    """Each block's different suffixes with their counts, packed by group."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, text in _blocks(batches):
            ids, words = _word_ids(text)
            hashes, positions = _word_hashes(words), ids.shape[1]
            found, routes, at, lead = [], [], np.arange(positions), hashes[ids[0]]
            for depth in range(1, LONGEST + 1):
                more = np.isin(lead, hot) if depth < LONGEST and len(hot) else np.zeros(len(at), bool)
                # A hot lead is counted by itself, and not again where its suffixes are sorted.
                for chosen, length in ((~more, LONGEST), (more, depth)):
                    part = np.zeros((LONGEST + 1, int(chosen.sum())), np.int32)
                    part[:length], part[LONGEST] = ids[:length, at[chosen]], depth
                    found.append(part)
                    routes.append(lead[chosen])
                more &= ids[min(depth, LONGEST - 1), at] > 0
                at, lead = at[more], lead[more]
                if not len(at):
                    break
                lead = _longer(lead, hashes[ids[depth, at]])
            rows, route = np.concatenate(found, axis=1), np.concatenate(routes) % np.uint64(groups)
            name = reduce(_longer, [hashes[column] for column in rows[:LONGEST]], rows[LONGEST].astype(np.uint64))
            order = np.argsort(name)
            order = order[np.argsort(route[order].astype(np.uint32), kind="stable")]
            rows, route = rows[:, order], route[order]
            first = np.flatnonzero(np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(axis=0) | (route[1:] != route[:-1])]) if len(order) else [])
            counts = np.diff(np.append(first, len(order))).astype(np.int32)
            rows, route = rows[:, first], route[first]
            cuts = np.flatnonzero(np.diff(route)) + 1
            columns: list[list] = [[] for _ in range(7)]
            for start, end in zip([0, *cuts], [*cuts, len(route)]):
                if start == end:
                    continue
                used, own = np.unique(rows[:LONGEST, start:end], return_inverse=True)
                texts = b"\n".join(words.take(pa.array(used[used > 0] - 1)).to_pylist())
                own = own.reshape(LONGEST, -1) + (used[0] > 0)
                table = np.vstack([own, rows[LONGEST, start:end], counts[start:end]]).astype(np.int32)
                planes = np.ascontiguousarray(table.view(np.uint8).reshape(LONGEST + 2, -1, 4).transpose(0, 2, 1))
                values = (lang, int(route[start]), 0 if columns[0] else positions, end - start, len(texts),
                          pa.compress(texts, "zstd", asbytes=True), pa.compress(planes.tobytes(), "zstd", asbytes=True))
                for column, value in zip(columns, values):
                    column.append(value)
            types = [pa.string(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
            if columns[0]:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["lang", "group", "positions", "n", "words_size", "words", "suffixes"])
    return pack


def frequent_prefixes(ids: np.ndarray, counted_from: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Prefixes of the suffixes with at least ``least`` places: (a suffix that has it, its length, its count).

    A suffix counts for prefixes of ``counted_from`` words and more.
    """
    todo = [(np.arange(ids.shape[1]), 0)] if ids.shape[1] else []
    while todo:
        at, depth = todo.pop()
        words = ids[depth, at]
        pivot = words[len(words) // 2]
        below, above = at[words < pivot], at[words > pivot]
        todo += [(part, depth) for part in (below, above) if counts[part].sum() >= least]
        equal = at[words == pivot]
        if pivot == 0 or counts[equal].sum() < least:
            continue
        count = int(counts[equal[counted_from[equal] <= depth + 1]].sum())
        if count >= least:
            yield int(equal[0]), depth + 1, count
        if depth + 1 < len(ids):
            todo.append((equal, depth + 1))


def _sorted_groups(least: int):
    def sort(key: tuple, group: pa.Table) -> pa.Table:
        words, tables, before = [], [], 0
        for n, size, texts, packed in zip(*[group.column(c).to_pylist() for c in ("n", "words_size", "words", "suffixes")]):
            planes = np.frombuffer(pa.decompress(packed, n * 4 * (LONGEST + 2), "zstd"), np.uint8).reshape(LONGEST + 2, 4, n)
            table = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.int32)[:, :, 0]
            own = pa.decompress(texts, size, "zstd", asbytes=True).split(b"\n")
            tables.append(np.vstack([np.where(table[:LONGEST] > 0, table[:LONGEST] + before, 0), table[LONGEST:]]))
            before += len(own)
            words.append(pa.array(own, pa.binary()))
        rows = np.concatenate(tables, axis=1)
        coded = pa.chunked_array(words).combine_chunks().dictionary_encode()
        number = np.concatenate([[0], coded.indices.to_numpy() + 1])
        ids = number[rows[:LONGEST]]
        found = list(frequent_prefixes(ids, rows[LONGEST], rows[LONGEST + 1].astype(np.int64), least))
        phrases = [b" ".join(coded.dictionary[int(i) - 1].as_py() for i in ids[:length, at]) for at, length, _ in found]
        lang, total = key[0].as_py(), sum(group.column("positions").to_pylist())
        return pa.table([pa.array([lang] * (len(found) + 1), pa.string()), pa.array([None, *phrases], pa.binary()).cast(pa.string()),
                         pa.array([0, *[f[1] for f in found]], pa.int32()), pa.array([total, *[f[2] for f in found]], pa.int64())],
                        ["lang", "phrase", "length", "count"])
    return sort


def frequent_phrases(docs: DataFrame, least: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Every phrase of one to five words with at least ``least`` places in its language: lang, phrase, length, count.

    Rows without a phrase hold word counts, whose sum is the number of all words of the language. A null
    language is ``und``; a null or empty text has no words; repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang_col}`"), F.lit("und")).alias("lang"), F.col(f"`{text_col}`").alias("text")).where("text <> ''")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, size // GROUP_BYTES)
    routed = texts.mapInArrow(_routed(_hot_leads(texts, size, groups), groups), SUFFIXES)
    return routed.groupBy("lang", "group").applyInArrow(_sorted_groups(least), PHRASES)


def collocations(docs: DataFrame, least: int = 100, best: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``best`` phrases of two to five words by how far they exceed chance.

    With a places of the phrase, l and r of the parts before and after a cut, and n words in all, the score is
    floor(1000 a n / (l r)) at the cut where it is lowest. A phrase that always stands inside the same
    longer one is left out for that one. Ties go to the more frequent phrase, then to the first in byte order.
    """
    found = stored(frequent_phrases(docs, least, text_col, lang_col), "phrases")
    totals = found.where("phrase is null").groupBy("lang").agg(F.sum("count").alias("n"))
    known = found.where("phrase is not null")
    candidates = known.where("length > 1").withColumn("words", F.split("phrase", " "))
    part = lambda first, length: F.array_join(F.slice("words", first, length), " ")
    # What stands inside a longer phrase stands inside one that is a word longer, which has as many places or more.
    inner = candidates.where("length > 2").select("lang", F.explode(F.array(part(1, F.col("length") - 1), part(2, F.col("length") - 1))).alias("phrase"), "count")
    whole = candidates.join(inner, ["lang", "phrase", "count"], "left_anti")
    cuts = whole.select("lang", "phrase", F.col("count").alias("a"), "words", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("first"), part(F.col("k") + 1, F.col("length") - F.col("k")).alias("rest"))
    count = lambda of, name: known.select("lang", F.col("phrase").alias(of), F.col("count").alias(name))
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    score = F.expr("cast(1000 as decimal(4,0)) * a * n div (l * r)")
    scored = (cuts.join(count("first", "l"), ["lang", "first"]).join(count("rest", "r"), ["lang", "rest"]).join(totals, "lang")
              .withColumns({c: exact(c) for c in "alrn"}).withColumn("score", score))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    whole_number = lambda c: F.col(c).cast("long").alias(c.split(".")[-1])
    return ranked.select("lang", whole_number("rank"), "phrase", *map(whole_number, ("a", "cut.l", "cut.r", "n", "cut.score")))
