"""SentencePiece encoding and decoding with a relational lattice.

A text falls into units that no piece crosses: words with the spaces before them, cut between letters that are
neighbours in no piece. All different units are cut into substrings no longer than the longest piece and joined with
the piece table; what matches are the edges of the unit's lattice. A fold over these edges then chooses the way through.
For the models read here, of type BPE, that way is not the one of the greatest sum of scores but the one of merges, best
piece first; so the fold merges. Its time grows with the cube of a unit's length, so the few units of more than
LONG_UNIT letters are merged with a heap instead, to the same result.

Documents are stored in blocks, as numbers of the units in them, and each block finally looks up its units' ids.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from shelfcast.llm.tables import slices, stored

SPACE = "▁"
#: Bytes of text that look up their units together, about, and the most units that are encoded in one task.
BLOCK_BYTES, TASK_UNITS = 16_000_000, 200_000
LONG_UNIT = 40
#: Bits of a piece's id and of its rank in an edge, which is one number: start, length, rank, id.
BITS = 18


@dataclass(frozen=True)
class PieceModel:
    pieces: list[str]
    scores: list[float]
    kinds: list[int]  # 1: ordinary, 2: unknown, 3: control, 6: a byte
    unit: str         # the pattern of words, which no piece crosses
    neighbours: frozenset[str]  # all two letters that follow each other in a piece

    @property
    def first_byte(self) -> int:
        return self.kinds.index(6)


def read_model(path: str) -> PieceModel:
    """The pieces of a .model file of type BPE with byte fallback and no normalization; raises ValueError for others."""
    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    pieces = [p.piece for p in proto.pieces]
    plain, spec = [p.piece for p in proto.pieces if p.type == 1], proto.normalizer_spec
    if (proto.trainer_spec.model_type != 2 or not proto.trainer_spec.byte_fallback or spec.precompiled_charsmap
            or spec.remove_extra_whitespaces or not spec.add_dummy_prefix or len(pieces) >= 1 << BITS or max(map(len, plain)) > 31 or any(SPACE in p.lstrip(SPACE) for p in plain)):
        raise ValueError("only BPE models with byte fallback, a leading space and pieces within words are supported")
    alone = "".join(c for c in "\t\n\r" if not any(c in p for p in plain if len(p) > 1))
    return PieceModel(pieces, [p.score for p in proto.pieces], [p.type for p in proto.pieces],
                      f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|[{alone}]" if alone else ""),
                      frozenset(p[i:i + 2] for p in plain for i in range(len(p) - 1)))


class UnitPlaces(dict):
    """For each word, the places of its units in ``place``, which numbers all units as they come."""

    def __init__(self, neighbours: frozenset[str]):
        self.neighbours = neighbours
        self.place: dict[str, int] = {}

    def __missing__(self, word: str) -> list[int]:
        cuts = [0, *(i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.neighbours), len(word)]
        self[word] = [self.place.setdefault(word[a:b], len(self.place)) for a, b in zip(cuts, cuts[1:])]
        return self[word]


def merge_pieces(unit: str, rank: dict[str, int]) -> list[str]:
    """The unit's letters merged to pieces, the one of least rank first and the first of equals."""
    n = len(unit)
    end, before, heap = list(range(1, n + 1)), list(range(-1, n - 1)), []

    def offer(a: int) -> None:
        b = end[a]
        if b < n and unit[a:end[b]] in rank:
            heappush(heap, (rank[unit[a:end[b]]], a, b, end[b]))

    for a in range(n - 1):
        offer(a)
    while heap:
        _, a, b, stop = heappop(heap)
        if end[a] == b and end[b] == stop:
            end[a], end[b] = stop, -1
            if stop < n:
                before[stop] = a
            offer(a)
            if before[a] >= 0:
                offer(before[a])
    return [unit[a:end[a]] for a in _starts(end)]


def _starts(end: list[int]) -> Iterator[int]:
    at = 0
    while at < len(end):
        yield at
        at = end[at]


def encode_units(units: DataFrame, model: PieceModel, long_unit: int = LONG_UNIT) -> DataFrame:
    """The piece ids of each row of ``units`` (unit, all different); those of over ``long_unit`` letters by heap."""
    long = F.length("unit") > long_unit
    return encode_by_lattice(units.where(~long), model).unionByName(encode_by_heap(units.where(long), model))


def encode_by_heap(units: DataFrame, model: PieceModel) -> DataFrame:
    number = {p: i for i, (p, kind) in enumerate(zip(model.pieces, model.kinds)) if kind == 1}
    rank = {p: -model.scores[i] for p, i in number.items()}

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "unit"):
            rows = [[i for piece in merge_pieces(unit, rank)
                     for i in ([number[piece]] if piece in number else [model.first_byte + b for b in piece.encode()])]
                    for unit in batch.column("unit").to_pylist()]
            yield pa.record_batch([batch.column("unit"), pa.array(rows, pa.list_(pa.int32()))], ["unit", "ids"])

    return units.mapInArrow(merge, "unit string, ids array<int>")


def encode_by_lattice(units: DataFrame, model: PieceModel) -> DataFrame:
    spark: SparkSession = units.sparkSession
    rank = {score: i for i, score in enumerate(sorted(set(model.scores), reverse=True))}
    plain = [(p, (rank[s] << BITS) + i) for i, (p, s, kind) in enumerate(zip(model.pieces, model.scores, model.kinds)) if kind == 1]
    table = F.broadcast(spark.createDataFrame(plain, "piece string, ranked long"))  # as large as the vocabulary
    longest, none = max(len(p) for p, _ in plain), (1 << BITS) - 1
    spans = F.expr(f"""flatten(transform(sequence(1, length(unit)), s ->
        transform(sequence(1, least({longest}, length(unit) - s + 1)), l -> named_struct('s', s, 'l', l))))""")
    edges = (units.select("unit", F.explode(spans).alias("at")).withColumn("piece", F.expr("substr(unit, at.s, at.l)"))
             .join(table, "piece", "left").where("ranked is not null or at.l = 1")
             .select("unit", F.expr(f"shiftleft(at.s * 32L + at.l, {2 * BITS}) + coalesce(ranked, {none}L)").alias("edge"))
             .groupBy("unit").agg(F.collect_list("edge").alias("edges"))
             .withColumn("edges", F.expr(f"""transform(edges, e -> named_struct('s', cast(shiftright(e, {2 * BITS + 5}) as int),
                 'l', cast(shiftright(e, {2 * BITS}) & 31 as int), 'rank', shiftright(e, {BITS}) & {none}, 'id', cast(e & {none} as int)))""")))
    # Cuts lie before letters. Each step takes out the one inside the best edge that spans two neighbours, the first of equals.
    cuts = F.expr("""aggregate(sequence(1, length(unit)), sequence(1, length(unit) + 1), (cuts, step) -> transform(array(
        array_max(transform(filter(edges, e -> e.l > 1 and array_position(cuts, e.s) > 0
                                          and array_position(cuts, e.s + e.l) = array_position(cuts, e.s) + 2),
                            e -> named_struct('score', -e.rank, 'before', -e.s, 'l', e.l)))),
        best -> filter(cuts, c -> best is null or c <= -best.before or c >= best.l - best.before))[0])""")
    ids = F.expr(f"""flatten(transform(slice(cuts, 1, size(cuts) - 1), (s, i) -> transform(
        filter(edges, e -> e.s = s and e.l = cuts[i + 1] - s), e -> if(e.id < {none}, array(e.id),
            transform(sequence(1, octet_length(substr(unit, s, 1))),
                      b -> {model.first_byte} + cast(conv(substr(hex(encode(substr(unit, s, 1), 'UTF-8')), 2 * b - 1, 2), 16, 10) as int))))[0]))""")
    return edges.withColumn("cuts", cuts).select("unit", ids.alias("ids"))


def encode(docs: DataFrame, model: PieceModel, id_col: str = "doc_id", text_col: str = "text", long_unit: int = LONG_UNIT) -> DataFrame:
    """The piece ids of each document: a row (id, ids) for each row of ``docs``.

    A null text has null ids, an empty one none. Repeated rows are encoded alike; other columns are ignored. Units of
    more than ``long_unit`` letters are merged with a heap; with 0 all are, which gives the same ids in less time.
    """
    keyed = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    id_type = keyed.schema["id"].dataType.simpleString()
    pattern = re.compile(model.unit)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for batch in slices(batches, "text", BLOCK_BYTES):
            words, places, counts = UnitPlaces(model.neighbours), array("I"), []
            for text in batch.column("text").to_pylist():
                before = len(places)
                if text:
                    marked = SPACE + text.replace(" ", SPACE)
                    places.extend(chain.from_iterable(map(words.__getitem__, pattern.findall(marked))))
                counts.append(-1 if text is None else len(places) - before)
            planes = np.frombuffer(places, np.uint8).reshape(-1, 4).T.tobytes()  # bytes of one weight pack better together
            yield pa.record_batch([pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column("id")),
                                   pa.array([counts], pa.list_(pa.int32())), pa.array([packer.compress(planes)], pa.binary()),
                                   pa.array([list(words.place)], pa.list_(pa.string()))], ["rows", "counts", "places", "units"])

    blocks = stored(keyed.mapInArrow(pack, f"rows array<{id_type}>, counts array<int>, places binary, units array<string>")
                    .withColumn("block", F.monotonically_increasing_id()), "pieces-blocks")
    n_tasks = (blocks.agg(F.sum(F.size("units")).alias("n")).first()["n"] or 0) // TASK_UNITS + 1
    asked = blocks.select(F.col("block").alias("of"), F.posexplode("units").alias("place", "unit"))
    known = asked.join(encode_units(asked.select("unit").distinct().repartition(n_tasks, "unit"), model, long_unit), "unit")

    def look_up(docs: pa.Table, units: pa.Table) -> pa.Table:
        lists = units.sort_by("place").column("ids").combine_chunks()
        size, ids = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64), lists.flatten().to_numpy()
        planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(docs.column("places")[0].as_py()), np.uint8)
        places = np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel()
        counts = np.array(docs.column("counts")[0].as_py())
        length = size[places]
        ends = np.append(0, np.cumsum(length))
        at = np.repeat((np.cumsum(size) - size)[places] - ends[:-1], length) + np.arange(ends[-1])
        offsets = ends[np.append(0, np.cumsum(np.maximum(counts, 0)))]
        found = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids[at], pa.int32()), mask=pa.array(counts < 0))
        return pa.table([docs.column("rows").combine_chunks().flatten(), found], [id_col, "ids"])

    return (blocks.drop("units").groupBy("block").cogroup(known.select("of", "place", "ids").groupBy("of"))
            .applyInArrow(look_up, f"`{id_col}` {id_type}, ids array<int>"))


def decode(ids: Column, model: PieceModel) -> Column:
    """The text of piece ids: pieces in turn, bytes joined to characters, without the leading space."""
    raw = [bytes([i - model.first_byte]) if kind == 6 else b"" if kind == 3 else b" \xe2\x81\x87 " if kind == 2 else piece.replace(SPACE, " ").encode()
           for i, (piece, kind) in enumerate(zip(model.pieces, model.kinds))]

    @F.udf("string", useArrow=True)
    def text(row):
        return None if row is None else b"".join([raw[i] for i in row]).decode("utf-8", "replace").removeprefix(" ")

    return text(ids)
