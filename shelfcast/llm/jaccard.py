"""N-gram Jaccard join: documents whose sets of word n-grams are nearly equal, and the groups that they form.

Small and large sets are joined in different ways, as cost decides (``small_limit``).

* A small set lists all of its subsets of the sizes that a link needs. Two sets with such a subset in common
  are linked by that alone, so each subset ties its sets to the smallest of them and no pair is looked at.
* A large set is dealt by hash to slices so many that a linked partner agrees with it on whole slices. Each slice has
  an inverted list of the sets that hold just this slice. Lists with more than one set are scanned with sketches that
  bound how far two sets differ. What may be linked is joined along a tree of the closest pairs, and these are
  checked on the texts. Where a tree's edge fails and leaves its ends apart, all pairs of this list that are still apart are checked.

Equal sets count as one from the start, and links are kept as trees, so a group of copies never becomes pairs.
A link between large sets is missed only if they agree on none of SLICES slices, which happens to one in 10^11.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import components
from shelfcast.llm.fingerprints import Names, U, mix
from shelfcast.llm.tables import passing_tables, slices, small_batches, stored

SLICES = 56
#: Sets of one class have the same number of slices; each class reaches to this many times its least size.
CLASS_GROWTH = 1.5
SKETCH_BITS = 8192
#: Sets of an inverted list that are compared at a time.
LIST_BLOCK = 2000
#: Bytes of text whose shingles are made at a time; each takes some 40 times its size in memory.
SHINGLE_BYTES = 1_000_000
#: Compressed bytes of text that are compared at a time.
CHECK_BYTES = 250_000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
SETS = "row long, n int, set_id long, subsets array<struct<key: long, most: int>>, slices array<long>, sketch binary"


def shingles(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each text's runs of ``width`` words (of all its words, if fewer): text index, hash; sorted."""
    flat = LOWER[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
    gap = SPACE[flat]
    before = np.append(True, gap[:-1])[:len(gap)]
    starts = np.flatnonzero(~gap & before)
    word = Names(flat).of(starts, np.flatnonzero(gap & ~before))
    owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    count = np.bincount(owner, minlength=len(texts))
    whole = np.flatnonzero(owner[width - 1:] == owner[:max(0, len(owner) - width + 1)])
    short = np.flatnonzero((count > 0) & (count < width))
    at = np.concatenate([whole, (np.cumsum(count) - count)[short]])
    length = np.concatenate([np.full(len(whole), width), count[short]])
    found = np.zeros(len(at), U)
    for k in range(width):
        on = np.flatnonzero(length > k)
        found[on] = mix(found[on] * U(0x9E3779B97F4A7C15) + word[at[on] + k])
    of = owner[at]
    order = np.lexsort([found, of])
    of, found = of[order], found[order]
    new = np.append(True, (of[1:] != of[:-1]) | (found[1:] != found[:-1]))[:len(of)]
    return of[new], found[new]


def most_different(both: np.ndarray, percent: int) -> np.ndarray:
    """The most elements that only one of two linked sets holds, from the sum of their sizes."""
    return both - 2 * -(-percent * both // (100 + percent))


@lru_cache
def small_limit(percent: int) -> int:
    """The greatest set size at which listing subsets costs no more keys than slices cost keys and checked elements."""
    subsets = lambda n: sum(comb(n, k) for k in range(n - -(-percent * n // 100) + 1))
    n = 1
    while subsets(n + 1) <= SLICES + n + 1:
        n += 1
    return n


@lru_cache
def class_starts(percent: int) -> np.ndarray:
    """The least size of each class of large sets, from the smallest partner that a large set can have."""
    starts = [-(-percent * (small_limit(percent) + 1) // 100)]
    while starts[-1] < 1 << 40:
        starts.append(int(starts[-1] * CLASS_GROWTH) + 1)
    return np.array(starts)


def subset_keys(hashes: np.ndarray, percent: int) -> list[dict]:
    """Keys of all subsets by which a small set can be linked, and the most that the sizes of two linked sets sum to."""
    n, total, found = len(hashes), hashes.sum(dtype=U), []
    for size in range(-(-percent * n // 100), n + 1):
        gone = np.array([hashes[list(c)].sum(dtype=U) for c in combinations(range(n), n - size)], U)
        keys = mix((total - gone) * U(0x9E3779B97F4A7C15) + U(size)).view(np.int64).tolist()
        found += [{"key": key, "most": size * (100 + percent) // percent} for key in keys]
    return found


def slice_keys(of: np.ndarray, hashes: np.ndarray, size: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Set index and key of the slices of all large sets; a set near its class's start also has those of the class below."""
    starts, owners, keys = class_starts(percent), [], []
    own = np.searchsorted(starts, size, side="right") - 1
    below = np.maximum(0, np.searchsorted(starts, -(-percent * size // 100), side="right") - 1)
    for c in np.unique(np.concatenate([own, below])):
        members = np.flatnonzero((own >= 0) & ((own == c) | (below == c)))
        if c < 0 or not len(members):
            continue
        place = np.full(len(size), -1)
        place[members] = np.arange(len(members))
        mine = place[of] >= 0
        at, elements = place[of[mine]], hashes[mine]
        n_slices = int((starts[c + 1] - 1) * (100 - percent) // percent) + 1
        for dealt in range(-(-SLICES // n_slices)):
            used = min(n_slices, SLICES - dealt * n_slices)
            to = (mix(elements + U(0x632BE59BD9B4E019 * (dealt + 1) % (1 << 64))) % U(n_slices)).astype(np.int64)
            held = to < used
            sums = np.zeros(len(members) * used, U)
            np.add.at(sums, at[held] * used + to[held], elements[held])
            full = np.flatnonzero(sums)
            owners.append(members[full // used])
            keys.append(mix(sums[full] + U(0x8CB92BA72F3D8DD7) * (full % used + SLICES * dealt + 4096 * c + 1).astype(U)))
    return (np.concatenate(owners), np.concatenate(keys)) if owners else (np.empty(0, np.int64), np.empty(0, U))


def sketches(of: np.ndarray, hashes: np.ndarray, size: np.ndarray) -> list[bytes]:
    """For each set, the parity of its elements in 2 to 4 times as many bins (64 to SKETCH_BITS)."""
    found = [b""] * len(size)
    bits = np.minimum(SKETCH_BITS, 1 << np.maximum(6, np.ceil(np.log2(np.maximum(1, 2 * size))).astype(np.int64)))
    for m in np.unique(bits):
        members = np.flatnonzero(bits == m)
        for start in range(0, len(members), 1000):
            part = members[start:start + 1000]
            place = np.full(len(size), -1)
            place[part] = np.arange(len(part))
            mine = place[of] >= 0
            bins = (mix(hashes[mine] ^ U(0xD6E8FEB86659FD93)) % U(m)).astype(np.int64)
            odd = np.bincount(place[of[mine]] * m + bins, minlength=len(part) * m).reshape(len(part), m) & 1
            for i, row in zip(part, np.packbits(odd.astype(np.uint8), axis=1, bitorder="little")):
                found[i] = row.tobytes()
    return found


def build_sets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows of SETS, one for each row of ``texts`` (row, text). Equal sets have equal set_id.

    Of the equal sets that one task meets, only the first comes with subsets, slices and sketch.
    """
    limit, least = small_limit(percent), int(class_starts(percent)[0])
    pair = pa.struct([("key", pa.int64()), ("most", pa.int32())])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in slices(batches, "text", SHINGLE_BYTES):
            of, hashes = shingles(_bodies(batch.column("text")), width)
            size = np.bincount(of, minlength=len(batch))
            sums = np.zeros(len(batch), U)
            np.add.at(sums, of, hashes)
            first = np.cumsum(size) - size
            set_id = mix(sums + size.astype(U)).view(np.int64)
            new = np.array([x not in seen and not seen.add(x) for x in set_id.tolist()], bool)
            subsets = [subset_keys(hashes[f:f + n], percent) if 0 < n <= limit else [] for f, n in zip(first.tolist(), (size * new).tolist())]
            large = (size >= least) & new
            mine = large[of]
            owner, keys = slice_keys(of[mine], hashes[mine], np.where(large, size, 0), percent)
            order = np.argsort(owner, kind="stable")
            ends = np.append(0, np.cumsum(np.bincount(owner, minlength=len(batch)))).astype(np.int32)
            yield pa.record_batch([
                batch.column("row"), pa.array(size, pa.int32()), pa.array(set_id),
                pa.array(subsets, pa.list_(pair)), pa.ListArray.from_arrays(ends, keys[order].view(np.int64)),
                pa.array(sketches(of[mine], hashes[mine], np.where(large, size, 0)), pa.binary(), mask=~large),
            ], ["row", "n", "set_id", "subsets", "slices", "sketch"])

    return texts.mapInArrow(build, SETS)


def _bodies(column: pa.Array) -> list[bytes]:
    return [b or b"" for b in column.cast(pa.binary()).to_pylist()]


def small_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) of small sets: each subset ties its sets to the smallest, as far as their sizes allow a link."""
    held = sets.select("set_id", "n", F.explode("subsets").alias("of")).select("set_id", "n", "of.key", "of.most")
    least = held.groupBy("key").agg(F.min(F.struct("n", "set_id")).alias("least"))
    return (held.join(least, "key").where("least.set_id <> set_id and least.n + n <= most")
            .select(F.col("least.set_id").alias("a"), F.col("set_id").alias("b")).distinct())


def inverted_lists(sets: DataFrame) -> DataFrame:
    """Rows (key, set_id) of all slices that at least two different sets hold."""
    held = sets.select("set_id", F.explode("slices").alias("key")).repartition("key")  # one shuffle for both uses
    shared = held.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low <> high")
    return held.join(shared.select("key"), "key").distinct()


def _equal_width(rows: list[bytes]) -> np.ndarray:
    """Sketches as one matrix, wider ones folded to the width of the narrowest."""
    width = min(map(len, rows)) // 8
    folded = []
    for row in rows:
        words = np.frombuffer(row, U)
        while len(words) > width:
            words = words[:len(words) // 2] ^ words[len(words) // 2:]
        folded.append(words)
    return np.stack(folded)


def _trees(n: int, close: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, int]]:
    """Edges that join all of 0 to n - 1 that ``close`` joins directly or through others, with the root of their tree."""
    left = np.arange(n)
    while len(left) > 1:
        root, left = int(left[0]), left[1:]
        reached = [root]
        while reached and len(left):
            i = reached.pop()
            near = close(i, left)
            reached += left[near].tolist()
            yield i, left[near], root
            left = left[~near]


def _shortest_joins(tree: np.ndarray, length: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The places of the shortest pairs (a, b) that join all trees which any pair joins. ``tree`` is merged along them."""
    order, found = np.argsort(length, kind="stable"), []
    while len(order := order[tree[a[order]] != tree[b[order]]]):
        best = np.full(len(tree), len(order))
        for end in (a, b):
            np.minimum.at(best, tree[end[order]], np.arange(len(order)))
        for pair in order[np.unique(best[best < len(order)])]:
            if tree[a[pair]] != tree[b[pair]]:
                tree[tree == tree[b[pair]]] = tree[a[pair]]
                found.append(pair)
    return np.array(found, np.int64)


def close_pairs(size: np.ndarray, sketch: np.ndarray, group: np.ndarray | None, percent: int,
                side: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, int]]:
    """Pairs of one list that may be linked, and the number of the tree that they belong to, which stands for more pairs; else 0.

    With groups, these are all pairs between different groups. Without, they are fewer than the sets: sets far closer
    than a link needs make trees, and the closest pairs between these join what may be linked to one tree.
    Two blocks of a long list are the two values of ``side``. Their own pairs come from scans of each block alone, so only
    pairs between them are given: with groups all, without only those that join the trees of one block to the other's.
    """
    differ = lambda i, others: np.bitwise_count(sketch[others] ^ sketch[i]).sum(axis=1, dtype=np.int64)
    most = lambda i, others: most_different(size[i] + size[others], percent)
    two_sides = side is not None
    side = side if two_sides else np.zeros(len(size), np.int64)
    if group is not None:
        for i in range(len(size) - 1):
            others = i + 1 + np.flatnonzero((group[i + 1:] != group[i]) & ((side[i + 1:] != side[i]) | (not two_sides)))
            yield i, others[differ(i, others) <= most(i, others)], 0
        return
    tree, near_pairs = np.arange(len(size)), []
    for i, near, root in _trees(len(size), lambda i, others: (side[others] == side[i]) & (4 * differ(i, others) <= 3 * most(i, others))):
        tree[near] = root
        near_pairs.append((i, near))

    def join(between_sides: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        apart = [(np.empty(0, np.int64),) * 3]
        for i in range(len(size) - 1):
            others = i + 1 + np.flatnonzero((tree[i + 1:] != tree[i]) & ((side[i + 1:] != side[i]) == between_sides))
            length = differ(i, others) - most(i, others)
            others, length = others[length <= 0], length[length <= 0]
            if between_sides:  # the closest set of each tree will do
                order = np.argsort(length, kind="stable")
                best = order[np.unique(tree[others[order]], return_index=True)[1]]
                others, length = others[best], length[best]
            apart.append((length, np.full(len(others), i), others))
        length, a, b = map(np.concatenate, zip(*apart))
        # The only pair of a set stands for no other one.
        single = (np.bincount(tree, minlength=len(tree))[tree] == 1) & (np.bincount(np.append(a, b), minlength=len(tree)) == 1)
        joins = _shortest_joins(tree, length, a, b)
        return a[joins], b[joins], single

    a, b, single = join(False)
    if two_sides:
        a, b, _ = join(True)
        yield from ((i, np.array([j]), 1 + tree[i]) for i, j in zip(a, b))
    else:
        yield from ((i, near, 1 + tree[i]) for i, near in near_pairs)
        yield from ((i, np.array([j]), 0 if single[i] or single[j] else 1 + tree[i]) for i, j in zip(a, b))


def scan_lists(lists: DataFrame, sets: DataFrame, percent: int, groups: DataFrame | None = None) -> DataFrame:
    """Pairs a < b of sets that may be linked, with the keys of the lists in whose ``trees`` they stand for more pairs.

    A list is scanned in blocks, each alone and with each other one, so no task holds a long one whole.
    """
    grouped = groups is not None
    sizes = lists.groupBy("key").agg(F.ceil(F.count("*") / LIST_BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set_id"), "blocks").cast("int")
    members = lists.join(sizes, "key").withColumn("block", block)
    if grouped:
        members = members.join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    else:
        members = members.withColumn("group", F.lit(0).cast("long"))
    met = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    unit = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))
    side = F.when(F.col("block") == F.col("other"), -1).otherwise(F.col("block"))  # -1: a block alone
    described = sets.select("set_id", "n", "sketch")
    rows = (met.select("set_id", "group", "key", side.alias("side"), unit.alias("unit")).join(described, "set_id")
            .repartition("unit").sortWithinPartitions("unit", "set_id"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, "unit"):
            size, ids, group, side = (run.column(c).to_numpy() for c in ("n", "set_id", "group", "side"))
            a, b, in_tree = [ids[:0]], [ids[:0]], [np.empty(0, bool)]
            for i, others, tree in close_pairs(size.astype(np.int64), _equal_width(run.column("sketch").to_pylist()), group if grouped else None, percent,
                                               None if side[0] < 0 else side):
                a.append(np.full(len(others), ids[i]))
                b.append(ids[others])
                in_tree.append(np.full(len(others), tree > 0))
            a, b, in_tree = np.concatenate(a), np.concatenate(b), np.concatenate(in_tree)
            if len(a):
                key = np.full(len(a), run.column("key")[0].as_py())
                yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(key, mask=~in_tree)], ["a", "b", "tree"])

    return rows.mapInArrow(scan, "a long, b long, tree long").groupBy("a", "b").agg(F.collect_set("tree").alias("trees"))


def _runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """The rows of each value of a sorted column, as one table."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])]).combine_chunks()
        values = table.column(column).to_numpy()
        cuts = np.flatnonzero(np.diff(values)) + 1
        for start, end in zip([0, *cuts], cuts):
            yield table.slice(start, end - start)
        rest = table.slice(cuts[-1]) if len(cuts) else table
    if rest is not None and len(rest):
        yield rest


def set_texts(texts: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """The compressed text of one document for each wanted set_id."""
    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, seen = zstandard.ZstdCompressor(level=1), set()
        for batch in slices(batches, "text", SHINGLE_BYTES):
            bodies = _bodies(batch.column("text"))
            of, hashes = shingles(bodies, width)
            sums = np.zeros(len(bodies), U)
            np.add.at(sums, of, hashes)
            ids = mix(sums + np.bincount(of, minlength=len(bodies)).astype(U)).view(np.int64).tolist()
            new = [i for i, x in enumerate(ids) if x not in seen and not seen.add(x)]
            yield pa.record_batch([pa.array([ids[i] for i in new], pa.int64()), pa.array([packer.compress(bodies[i]) for i in new], pa.binary())], ["set_id", "body"])

    packed = texts.select("text").mapInArrow(shrink, "set_id long, body binary")
    return packed.join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"])


def check_pairs(pairs: DataFrame, bodies: DataFrame, width: int, percent: int) -> DataFrame:
    """Adds ``linked`` to each pair (a, b, trees), from their texts."""
    both = (pairs.join(bodies.select(F.col("set_id").alias("a"), F.col("body").alias("body_a")), "a")
            .join(bodies.select(F.col("set_id").alias("b"), F.col("body").alias("body_b")), "b"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = zstandard.ZstdDecompressor().decompress
        for batch in slices(batches, "body_a", CHECK_BYTES):
            texts = [opened(body) for two in zip(batch.column("body_a").to_pylist(), batch.column("body_b").to_pylist()) for body in two]
            of, hashes = shingles(texts, width)
            order = np.lexsort([hashes, of // 2])
            pair, hashes = of[order] // 2, hashes[order]
            common = np.bincount(pair[1:][(pair[1:] == pair[:-1]) & (hashes[1:] == hashes[:-1])], minlength=len(batch))
            linked = 100 * common >= percent * (np.bincount(pair, minlength=len(batch)) - common)
            yield pa.record_batch([batch.column("a"), batch.column("b"), batch.column("trees"), pa.array(linked)], ["a", "b", "trees", "linked"])

    return both.mapInArrow(check, "a long, b long, trees array<long>, linked boolean")


def open_trees(lists: DataFrame, checked: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``lists`` (key, set_id) in which a tree has an edge that is no link and whose ends no other links join.

    Whatever else such a tree stands for is yet to be compared.
    """
    group_of = lambda end: groups.select(F.col("set_id").alias(end), F.col("group").alias(f"group_{end}"))
    failed = checked.where("not linked and size(trees) > 0").join(group_of("a"), "a", "left").join(group_of("b"), "b", "left")
    apart = failed.where("coalesce(group_a, a) <> coalesce(group_b, b)").select(F.explode("trees").alias("key")).distinct()
    return lists.join(apart, "key", "left_semi")


def _links(rows: DataFrame, sets: DataFrame, width: int, percent: int, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Links (a, b) that join all linked sets of ``rows`` (row, text), directly or through others.

    ``keep`` stores the tables that only this search needs.
    """
    lists = keep(inverted_lists(sets), "jaccard-lists")
    # The ids alone are small tables, so Spark can drop other sketches and texts before it shuffles them.
    listed = keep(lists.select("set_id").distinct(), "jaccard-listed")
    described = keep(sets.select("set_id", "n", "sketch").where("sketch is not null").join(listed, "set_id", "left_semi")
                     .dropDuplicates(["set_id"]), "jaccard-sketches")
    pairs = keep(scan_lists(lists, described, percent), "jaccard-pairs")
    close = keep(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "jaccard-close")
    bodies = keep(set_texts(rows, close, width), "jaccard-texts")
    checked = keep(check_pairs(pairs, bodies, width, percent), "jaccard-checked")
    links = small_links(sets).unionByName(checked.where("linked").select("a", "b"))
    groups = components(links, "a", "b").select(F.col("node").alias("set_id"), F.col("root").alias("group"))
    apart = (scan_lists(open_trees(lists.join(close, "set_id", "left_semi"), checked, groups), described, percent, groups)
             .join(checked.select("a", "b"), ["a", "b"], "left_anti"))
    late = stored(check_pairs(apart, bodies, width, percent).where("linked").select("a", "b"), "jaccard-late")
    return groups.select(F.col("set_id").alias("a"), F.col("group").alias("b")).unionByName(late)


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of each document among those linked by similar text, directly or through others.

    Words are what lies between ASCII white space, with A to Z in lower case. Two documents are linked if the sets
    of their runs of ``width`` words have at least ``percent`` per cent of their union in common. Returns for each
    row its integer id, ``n_shingles`` (the set's size) and ``component_id`` (the least id of the group); other columns
    are ignored. A null text or one without words is linked with nothing. Null ids are passed over in component_id,
    which is null only if no document of the group has an id. Repeated rows are documents of one group.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("row"), F.col(f"`{text_col}`").alias("text"))
    with small_batches(docs.sparkSession), passing_tables(docs.sparkSession) as keep:
        sets = stored(build_sets(rows, width, percent), "jaccard-sets")
        found = _links(rows, sets, width, percent, keep)
    roots = components(found, "a", "b")
    members = sets.select("row", "n", "set_id").join(roots, F.col("set_id") == F.col("node"), "left").select(
        "row", "n", F.coalesce("root", "set_id").alias("root"))
    least = members.groupBy("root").agg(F.min("row").alias("component_id"))
    return members.join(least, "root").select(F.col("row").alias(id_col), F.col("n").cast("long").alias("n_shingles"),
                                              F.when(F.col("n") == 0, F.col("row")).otherwise(F.col("component_id")).alias("component_id"))


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80, text_col: str = "text") -> DataFrame:
    """The first document of each group of ``similar_groups``, with all columns; repeated rows are one group."""
    columns = [F.col(f"`{c}`") for c in docs.columns]
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*columns).alias("doc")), "jaccard-numbered")
    groups = similar_groups(numbered.select("row", F.col("doc")[text_col].alias("text")), width, percent, "row", "text")
    return numbered.join(groups.where("component_id <> row").select("row"), "row", "left_anti").select("doc.*")
