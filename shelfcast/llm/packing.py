"""Packing by lexical retrieval: training sequences filled with texts that are about the same things.

Every document becomes token ids and an end mark. Whole windows of a long document are sequences of their
own; what is left over is a piece that needs company. All pieces are sorted by a weighted min-hash of their
terms, so that two of them lie side by side with a chance that grows with what they share, however large the
corpus is. Runs of neighbours are shards of bounded size, each with an inverted BM25 index whose term statistics
come from all pieces. A seed piece asks the index for the best unused neighbours, which fill its window one after
another; the last is cut where the window ends, and its rest seeds the next. So only the last sequence of a shard
has room left.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm.fingerprints import mix
from shelfcast.llm.tables import slices, stored

WINDOW = 2048
END = 1
#: Least pieces of a shard, unless there are fewer; the most are twice as many.
SHARD_PIECES = 1024
KEY_TERMS = 8
K1, B = 1.2, 0.75
#: A term is common in a shard if one in so many pieces holds it.
COMMON = 8
MEMO_WORDS = 1_000_000
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, tail binary"
PACKED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: str) -> tuple[Tokenizer, str]:
    """The tokenizer and the pattern by which it cuts words; read once in each Python worker, as that takes a while."""
    return Tokenizer.from_str(vocabulary), json.loads(vocabulary)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]


class PartIds(dict):
    """Token ids (as bytes of unsigned 32-bit numbers) of the parts that the split pattern cuts, each encoded once."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenize = tokenizer.model.tokenize
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.letters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}

    def __missing__(self, part: str) -> bytes:
        letters = part if part.isascii() else part.encode().decode("latin-1").translate(self.letters)
        self[part] = ids = array("I", [t.id for t in self.tokenize(letters)]).tobytes()
        return ids


class WordEncoder(dict):
    """Token ids (as bytes of unsigned 32-bit numbers) of the words of a text, each encoded once.

    For tokenizers that drop white space and lower the case, as their ids for a text are then those of its words
    in turn. Texts of ASCII and Latin-1 letters are cut by the vocabulary's own split pattern, and these parts go through
    its merges straight away. Other texts are cut into words; words with other letters go through the whole tokenizer.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer, split = _tokenizer(vocabulary)
        self.parts = re.compile(split.replace(r"\p{L}", "a-zß-öø-ÿ").replace(r"\p{N}", "0-9"))
        self.plain = re.compile("[\t-\r !-~À-ÖØ-öø-ÿ]*")
        self.part_ids = PartIds(self.tokenizer)

    def is_plain(self, text: str) -> bool:
        return self.plain.fullmatch(text) is not None and "<|" not in text

    def __missing__(self, word: str) -> bytes:
        if self.is_plain(word):
            return self.of_plain(word)
        self[word] = ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        return ids

    def of_plain(self, text: str) -> bytes:
        return b"".join(map(self.part_ids.__getitem__, self.parts.findall(text.lower())))

    def encode(self, text: str) -> np.ndarray:
        if len(self) + len(self.part_ids) > MEMO_WORDS:
            self.clear()
            self.part_ids.clear()
        if self.is_plain(text):
            return np.frombuffer(self.of_plain(text), "<u4")
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to Python alone
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())), "<u4")


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """The encoder of a Python worker, which so knows the words of its earlier tasks."""
    return WordEncoder(vocabulary)


def cut_windows(docs: DataFrame, tokenizer_json: str, window: int = WINDOW) -> DataFrame:
    """Rows of PIECES: every full window of a document, and with its ids in ``tail`` what is left over."""
    with open(tokenizer_json, encoding="utf-8") as file:
        vocabulary = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(END)).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start:start + window].tobytes()
                    short = len(piece) < 4 * window
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), len(ids), piece if short else None))
            columns = list(zip(*rows))
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(columns[5], pa.binary())],
                                  ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "tail"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def _document_frequencies(tails: DataFrame) -> DataFrame:
    """For each token id, the number of pieces that hold it; partly summed in each task."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for tail in batch.column("tail"):
                ids = np.unique(np.frombuffer(tail.as_py(), "<u4"))
                if len(ids) and ids[-1] >= len(total):
                    total = np.append(total, np.zeros(ids[-1] + 1 - len(total), np.int64))
                total[ids] += 1
        held = np.flatnonzero(total)
        yield pa.record_batch([pa.array(held), pa.array(total[held])], ["id", "n"])

    return tails.select("tail").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _term_ranks(frequencies: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """A random order of all terms in which rare ones tend to come first, and those of a single piece last.

    The first term of a piece is then a min-hash weighted by idf: two pieces have the same one with a chance of the
    weight that they share.
    """
    draw = (mix(np.arange(1, len(idf) + 1, dtype=np.uint64)) >> np.uint64(11)) + 0.5
    turn = np.where(frequencies > 1, -np.log(draw / 2.0 ** 53) / np.maximum(idf, 1e-9), np.inf)
    ranks = np.empty(len(idf), ">u4")
    ranks[np.argsort(turn, kind="stable")] = np.arange(len(idf))
    return ranks


def _with_key(tails: DataFrame, ranks: np.ndarray) -> DataFrame:
    """Adds ``key``, by which related pieces sort together: the ranks of a piece's first terms."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.unique(ranks[np.frombuffer(tail.as_py(), "<u4")])[:KEY_TERMS].astype(">u4").tobytes() for tail in batch.column("tail")]
            yield pa.record_batch([*batch.columns, pa.array(keys, pa.binary())], [*batch.schema.names, "key"])

    return tails.mapInArrow(add, f"{PIECES}, uid long, key binary")


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in runs of SHARD_PIECES; the last run also takes what would be a shorter one."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        while sum(b.num_rows for b in held) >= 2 * SHARD_PIECES:
            table = pa.Table.from_batches(held)
            yield table.slice(0, SHARD_PIECES)
            held = table.slice(SHARD_PIECES).to_batches()
    if any(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


class Index:
    """An inverted BM25 index of one shard's pieces; the lists of common terms are rows of a matrix."""

    def __init__(self, pieces: list[np.ndarray], idf: np.ndarray, mean_length: float):
        n, lengths = len(pieces), np.array([len(p) for p in pieces])
        pairs, counts = np.unique(np.concatenate(pieces).astype(np.int64) * n + np.repeat(np.arange(n), lengths), return_counts=True)
        terms, piece = np.divmod(pairs, n)
        norm = K1 * (1 - B + B * lengths[piece] / mean_length)
        weight = idf[terms] * counts * (K1 + 1) / (counts + norm)
        first = np.flatnonzero(np.append(True, terms[1:] != terms[:-1]))
        size = np.diff(np.append(first, len(terms)))
        common = size > n / COMMON
        row = np.repeat(np.where(common, np.cumsum(common) - 1, -1), size)
        self.common = np.zeros((common.sum(), n), np.float32)
        self.common[row[row >= 0], piece[row >= 0]] = weight[row >= 0]
        self.holds = np.zeros((n, common.sum()), np.float32)
        self.holds[piece[row >= 0], row[row >= 0]] = 1
        self.piece, self.weight = piece[row < 0], weight[row < 0]
        self.size = size[~common]
        self.first = np.cumsum(self.size) - self.size
        by_piece = np.argsort(self.piece, kind="stable")
        self.rare = np.split(np.repeat(np.arange(len(self.size)), self.size)[by_piece], np.cumsum(np.bincount(self.piece, minlength=n))[:-1])

    def scores(self, piece: int) -> np.ndarray:
        """How well each piece answers to the terms of the given one."""
        size = self.size[self.rare[piece]]
        at = np.repeat(self.first[self.rare[piece]] - np.cumsum(size) + size, size) + np.arange(size.sum())
        return self.holds[piece] @ self.common + np.bincount(self.piece[at], self.weight[at], len(self.holds))


def fill_windows(pieces: list[np.ndarray], index: Index, window: int = WINDOW) -> Iterator[tuple[int, int, int, int, int]]:
    """Tuples of (piece, start in it, length, window number, offset there)."""
    unused = np.ones(len(pieces), bool)
    neighbours: Iterator[int] = iter(())
    number = offset = 0
    for _ in pieces:
        best = next((p for p in neighbours if unused[p]), None)
        opened = best is None or offset == 0
        if best is None:
            best = int(unused.argmax())
        unused[best] = False
        start = 0
        while start < len(pieces[best]):
            length = min(len(pieces[best]) - start, window - offset)
            yield best, start, length, number, offset
            start, offset = start + length, offset + length
            if offset == window:
                number, offset, opened = number + 1, 0, True
        if opened and unused.any():  # this piece seeds the window that it leaves open
            left = np.flatnonzero(unused)
            neighbours = iter(left[np.argsort(-index.scores(best)[left], kind="stable")].tolist())


def pack(docs: DataFrame, tokenizer_json: str, window: int = WINDOW) -> DataFrame:
    """Packs all documents (doc_id, text); returns a row of PACKED for each piece.

    Sequences are numbered uniquely, not without gaps. A null text is an empty one, which still has its end mark;
    repeated rows are documents like any other; other columns are ignored.
    """
    cut = stored(cut_windows(docs, tokenizer_json, window).withColumn("uid", F.monotonically_increasing_id()), "packing-pieces")
    tails = cut.where("tail is not null")
    total = tails.agg(F.count("*").alias("n"), F.avg("length").alias("mean")).first()
    frequencies = _document_frequencies(tails).toPandas()  # at most the vocabulary's size
    held = np.zeros(int(frequencies["id"].max()) + 1 if len(frequencies) else 1, np.int64)
    held[frequencies["id"]] = frequencies["n"]
    idf = np.log1p((total["n"] - held + 0.5) / (held + 0.5)).astype(np.float32)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for rows in _shards(batches):
            pieces = [np.frombuffer(tail, "<u4") for tail in rows.column("tail").to_pylist()]
            piece, start, length, window_number, offset = np.array(list(fill_windows(pieces, Index(pieces, idf, total["mean"]), window))).T
            crc = [zlib.crc32(pieces[p][s:s + n].tobytes()) for p, s, n in zip(piece, start, length)]
            doc_id, first, doc_tokens = (rows.column(c).take(pa.array(piece)).combine_chunks() for c in ("doc_id", "start", "doc_tokens"))
            yield pa.record_batch([doc_id, pa.array(first.to_numpy() + start), pa.array(length), pa.array(crc, pa.int64()), doc_tokens,
                                   pa.array(2 * (number + window_number) + 1), pa.array(offset)],
                                  ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
            number += int(window_number[-1]) + 1

    tasks = min(total["n"] // SHARD_PIECES + 1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    packed = (_with_key(tails, _term_ranks(held, idf)).repartitionByRange(tasks, "key", "uid").sortWithinPartitions("key", "uid")
              .mapInArrow(fill, PACKED))
    whole = cut.where("tail is null").select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                                             (2 * F.col("uid")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return whole.unionByName(packed)
