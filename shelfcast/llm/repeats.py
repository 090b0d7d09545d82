"""Removal of long passages that were already seen, by fingerprints at positions that content selects.

Sorting the text at each byte of a corpus would move many times the corpus. Here a few positions stand for the
rest: each passage of ``length`` bytes is represented by the least hash among the GRAM-byte strings in it, so equal
passages have equal representatives at equal places. Names are 64-bit fingerprints, which need no global sort.

1. Representatives are sorted by the name of their GRAM bytes. Those with a unique name are done: no passage that
   they stand for repeats.
2. Names grow to all the text that a representative's passages cover. Of equal names, all but the first repeat.
3. What is left shares its GRAM bytes with other text but differs further out. Only there, each passage of
   ``length`` bytes is named and sorted by itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.fingerprints import Names, U, mix
from shelfcast.llm.tables import slices, small_batches, stored

LENGTH = 100
GRAM = 32
SLICE = 1_500_000
#: Bytes of text whose representatives, or whose documents, meet in one group.
GROUP_BYTES = 4_000_000
#: Of a document: its id and a checksum that tells rows of the same id apart; of its passages, the byte offsets
#: at which the first and the last start.
RANGES = {"doc": np.int64, "tie": np.uint32, "first": np.uint32, "last": np.uint32}
NAMED = {"gram": np.uint64, "name": np.uint64} | RANGES
PASSAGES = {"name": np.uint64, "doc": np.int64, "tie": np.uint32, "first": np.uint32}


def _window_min(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, from running minima of blocks."""
    n = len(x) - width + 1
    blocks = np.concatenate([x, np.full(-len(x) % width, ~U(0))]).reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1:width - 1 + n])


def representatives(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """For each representative: its text's index, gram name, full name, and its first and last passage's start."""
    flat = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    if len(flat) < length:
        return (np.empty(0, np.int64), np.empty(0, U), np.empty(0, U), *[np.empty(0, np.int64)] * 2)
    names = Names(flat)
    starts = np.arange(len(flat) - GRAM + 1)
    grams = names.of(starts, starts + GRAM)
    bits = U(len(flat).bit_length())
    least = _window_min((grams >> bits << bits) | starts.astype(U), length - GRAM + 1) & ((U(1) << bits) - U(1))
    left = np.repeat(ends, sizes)[:len(least)] - np.arange(len(least))
    passages = np.flatnonzero(left >= length)
    at = least[passages].astype(np.int64)
    new = np.flatnonzero(np.append(True, at[1:] != at[:-1])) if len(at) else np.empty(0, np.int64)
    at, first, last = at[new], passages[new], passages[np.append(new[1:], len(passages)) - 1] if len(new) else new
    text = np.searchsorted(ends, first, side="right")
    name = mix(names.of(first, last + length) + (at - first).astype(U) * U(257) + (last - first).astype(U))
    begin = (ends - sizes)[text]
    return text, grams[at], name, first - begin, last - begin


def _packed(group: np.ndarray, columns: dict[str, np.ndarray], types: dict[str, type], **extra: bool) -> Iterator[dict]:
    """One row for each group, its columns as bytes."""
    order = np.argsort(group, kind="stable")
    cuts = np.flatnonzero(np.append(True, np.diff(group[order]) != 0)) if len(order) else []
    for start, end in zip(cuts, [*cuts[1:], len(order)]):
        rows = order[start:end]
        yield {"group": int(group[rows[0]])} | extra | {n: columns[n][rows].astype(t).tobytes() for n, t in types.items()}


def _unpacked(table: pa.Table, types: dict[str, type]) -> dict[str, np.ndarray]:
    columns = {n: np.frombuffer(b"".join(table.column(n).to_pylist()), t) for n, t in types.items()}
    return {n: c.astype(np.int64) if c.dtype == np.uint32 else c for n, c in columns.items()}


def _batch(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


def _schema(types: dict[str, type], *flags: str) -> tuple[str, pa.Schema]:
    fields = [("group", "long", pa.int64())] + [(f, "boolean", pa.bool_()) for f in flags] + [(n, "binary", pa.binary()) for n in types]
    return ", ".join(f"{n} {sql}" for n, sql, _ in fields), pa.schema([(n, t) for n, _, t in fields])


def _group_of(doc: np.ndarray, tie: np.ndarray, groups: int) -> np.ndarray:
    return (mix(doc.astype(U) * U(31) + tie.astype(U)) % U(groups)).astype(np.int64)


def _later(columns: dict[str, np.ndarray], keys: list[str]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The rows sorted by keys, then by place in the corpus, each place once; and whether an earlier row has equal keys."""
    def as_before(names: list[str]) -> np.ndarray:
        same = np.ones(max(0, len(columns["doc"]) - 1), bool)
        for name in names:
            same &= columns[name][1:] == columns[name][:-1]
        return np.append(np.zeros(min(1, len(columns["doc"])), bool), same)

    columns = _take(columns, np.lexsort([columns[c] for c in ("first", "tie", "doc", *reversed(keys))]))
    columns = _take(columns, ~as_before([*keys, "doc", "tie", "first"]))
    return columns, as_before(keys)


def _take(columns: dict[str, np.ndarray], rows: np.ndarray) -> dict[str, np.ndarray]:
    return {n: c[rows] for n, c in columns.items()}


def _runs(passages: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Ranges of the passages, those that start at neighbouring bytes in one."""
    part = _take(passages, np.lexsort([passages[c] for c in ("first", "tie", "doc")]))
    joined = (np.diff(part["first"]) == 1) & (np.diff(part["doc"]) == 0) & (np.diff(part["tie"]) == 0)
    new = np.flatnonzero(np.append(True, ~joined)[:len(part["first"])])
    last = part["first"][np.append(new[1:], len(part["first"])) - 1] if len(new) else part["first"]
    return _take(part, new) | {"last": last}


def find_repeats(plain: DataFrame, texts: DataFrame, groups: int, length: int = LENGTH) -> DataFrame:
    """Ranges of passage starts that repeat earlier text, packed by document group (columns group and RANGES).

    ``plain`` has doc (long), tie (long) and text; ``texts`` doc, tie, group (of the document) and body (the text,
    compressed) of the same rows. However common a
    string or a passage is, a group gets at most one row of it from each task's slice. What a slice can tell by
    itself goes to the document's group (``settled``) and is only passed on.
    """
    named_sql, named = _schema(NAMED, "settled", "open")
    ranges_sql, ranges = _schema(RANGES, "open")
    passages_sql, passages = _schema(PASSAGES | RANGES, "settled")

    def to_documents(part: dict[str, np.ndarray], **flags: bool) -> Iterator[dict]:
        return _packed(_group_of(part["doc"], part["tie"], groups), part, RANGES, **flags)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE * 2 // 3):
            bodies = [(t or "").encode("utf-8", "surrogatepass") for t in batch.column("text").to_pylist()]
            text, gram, name, first, last = representatives(bodies, length)
            doc, tie = (batch.column(c).to_numpy()[text] for c in ("doc", "tie"))
            columns, later = _later({"gram": gram, "name": name, "doc": doc, "tie": tie, "first": first, "last": last}, ["gram", "name"])
            rows = list(to_documents(_take(columns, later), settled=True, open=False))
            columns = _take(columns, ~later)
            same = columns["gram"][1:] == columns["gram"][:-1]
            others = np.append(False, same)[:len(columns["gram"])]
            shared = others | np.append(same, False)[:len(others)]
            # One name stands for its string; others of that string are known to share it and meet only their equals.
            group = (np.where(others, mix(columns["gram"] ^ columns["name"]), columns["gram"]) % U(groups)).astype(np.int64)
            for is_open in (False, True):
                rows += _packed(group[shared == is_open], _take(columns, shared == is_open), NAMED, settled=False, open=is_open)
            yield _batch(rows, named)

    def settle(table: pa.Table) -> pa.Table:
        settled, is_open = (table.column(c).to_numpy() for c in ("settled", "open"))
        parts = [_unpacked(table.filter(pa.array(~settled & (is_open == flag))), NAMED) for flag in (False, True)]
        whole = {n: np.concatenate([p[n] for p in parts]) for n in NAMED} | {"shared": np.repeat([False, True], [len(p["gram"]) for p in parts])}
        columns, later = _later(whole, ["gram", "name"])
        run = np.cumsum(np.append(True, columns["gram"][1:] != columns["gram"][:-1])[:len(later)]) - 1
        shared = (np.bincount(run, ~later) > 1) | (np.bincount(run, columns["shared"]) > 0)
        rows = [*to_documents(_take(columns, later), open=False), *to_documents(_take(columns, ~later & shared[run]), open=True)]
        return pa.concat_tables([table.filter(pa.array(settled)).select(ranges.names).cast(ranges), pa.Table.from_pylist(rows, ranges)])

    def name_passages(docs: pa.Table, wanted: pa.Table) -> pa.Table:
        columns, found = _unpacked(wanted, RANGES), []
        by_doc = _by_document(columns)
        for doc, tie, body in zip(*(docs.column(c).to_pylist() for c in ("doc", "tie", "body"))):
            here = by_doc.pop((doc, tie), None)  # a row given twice is one document
            if here is None:
                continue
            first, count = columns["first"][here], columns["last"][here] - columns["first"][here] + 1
            starts = np.unique(np.repeat(first - np.append(0, np.cumsum(count)[:-1]), count) + np.arange(count.sum()))
            names = Names(np.frombuffer(_expand(body), np.uint8)).of(starts, starts + length)
            found.append({"name": names, "doc": np.full(len(starts), doc), "tie": np.full(len(starts), tie), "first": starts})
        if not found:
            return passages.empty_table()
        named_here, later = _later({n: np.concatenate([f[n] for f in found]) for n in PASSAGES}, ["name"])
        firsts = _take(named_here, ~later)
        rows = [*to_documents(_runs(_take(named_here, later)), settled=True),
                *_packed((firsts["name"] % U(groups)).astype(np.int64), firsts, PASSAGES, settled=False)]
        return pa.Table.from_pylist(rows, passages)

    def settle_passages(table: pa.Table) -> pa.Table:
        settled = table.column("settled").to_numpy()
        columns, later = _later(_unpacked(table.filter(pa.array(~settled)), PASSAGES), ["name"])
        known = table.filter(pa.array(settled)).select(["group", *RANGES]).to_pylist()
        return pa.Table.from_pylist([r | {"open": False} for r in [*known, *to_documents(_runs(_take(columns, later)))]], ranges)

    settled = stored(plain.mapInArrow(sample, named_sql).groupBy("group").applyInArrow(settle, ranges_sql), "repeats-settled")
    named_passages = (texts.groupBy("group").cogroup(settled.where("open").groupBy("group"))
                      .applyInArrow(name_passages, passages_sql))
    late = named_passages.groupBy("group").applyInArrow(settle_passages, ranges_sql)
    return settled.where("not open").unionByName(late).drop("open")


def _by_document(columns: dict[str, np.ndarray]) -> dict[tuple[int, int], np.ndarray]:
    order = np.lexsort([columns["tie"], columns["doc"]])
    doc, tie = columns["doc"][order], columns["tie"][order]
    cuts = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (tie[1:] != tie[:-1]))[:len(order)])
    return {(int(doc[s]), int(tie[s])): order[s:e] for s, e in zip(cuts, [*cuts[1:], len(order)])}


def _expand(body: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(body) if body else b""


def remaining(body: bytes, first: np.ndarray, last: np.ndarray, length: int = LENGTH) -> tuple[bytes, int]:
    """The bytes outside all repeated passages, and the number of removed runs."""
    edges = np.zeros(len(body) + 1, np.int64)
    np.add.at(edges, first, 1)
    np.add.at(edges, last + length, -1)
    gone = np.cumsum(edges)[:-1] > 0
    return np.frombuffer(body, np.uint8)[~gone].tobytes(), int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Removes each byte of ``text`` that lies in a passage of ``length`` bytes which also starts earlier.

    Earlier means in a document of smaller doc_id (null first), or before it in the same document; passages are
    judged on the input. Returns all columns, ``text`` cut (a character that loses a byte goes whole), and n_bytes,
    n_removed, n_spans (removed runs) and kept_sha256 (of the remaining bytes). A null text stays null and counts as
    empty. Rows that repeat both doc_id and text are one document given twice and get the same result.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    docs = docs.drop(*[c for c in added if c in docs.columns])
    size = docs.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    groups = size // GROUP_BYTES + 1
    others = [c for c in docs.columns if c != "text"]
    doc: Column = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)).cast("long"))
    keyed = docs.select(doc.alias("doc"), F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))).alias("tie"),
                        F.struct(*others).alias("row"), "text")

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in slices(batches, "text"):
            bodies = [None if t is None else packer.compress(t.encode("utf-8", "surrogatepass")) for t in batch.column("text").to_pylist()]
            group = _group_of(batch.column("doc").to_numpy(), batch.column("tie").to_numpy(), groups)
            yield pa.record_batch([batch.column("doc"), batch.column("tie"), batch.column("row"), pa.array(bodies, pa.binary()), pa.array(group)],
                                  ["doc", "tie", "row", "body", "group"])

    row_sql = keyed.schema["row"].dataType.simpleString()
    texts = keyed.mapInArrow(shrink, f"doc long, tie long, row {row_sql}, body binary, `group` long")
    with small_batches(docs.sparkSession):
        repeats = find_repeats(keyed.select("doc", "tie", "text"), texts.select("doc", "tie", "body", "group"), groups, length)

    def cut(docs: pa.Table, found: pa.Table) -> pa.Table:
        columns = _unpacked(found, RANGES)
        by_doc, rows = _by_document(columns), []
        for doc, tie, body in zip(*(docs.column(c).to_pylist() for c in ("doc", "tie", "body"))):
            whole, here = _expand(body), by_doc.get((doc, tie))
            kept, spans = (whole, 0) if here is None else remaining(whole, columns["first"][here], columns["last"][here], length)
            rows.append((None if body is None else kept.decode("utf-8", "ignore"), len(whole), len(whole) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
        text, n_bytes, removed, spans, digest = zip(*rows) if rows else [()] * 5
        return pa.table([docs.column("row"), pa.array(text, pa.string()), *(pa.array(c, pa.int64()) for c in (n_bytes, removed, spans)),
                         pa.array(digest, pa.string())], ["row", "text", *added])

    result = (texts.groupBy("group").cogroup(repeats.groupBy("group"))
              .applyInArrow(cut, f"row {row_sql}, text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))
    return result.select(*["text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns], *added)
