"""A manifest of a dataset as Merkle trees: one hash for all rows, and a proof for each of them.

The rows of a tree (a language, say) are its leaves, in the order of their ids. Every eight neighbours become the
hash of their hashes, level by level, until one is left; the trees' last hashes are joined the same way into the
root. What is stored of this is a row for each run of neighbours, with its hashes and a link to the run above.

A recursive query climbs from the leaves to the root along these links. At each run it appends the siblings passed
and folds them into the hash of the row as it is found now, so the climb ends at the root if nothing was changed.
Leaves of one run share all siblings above it, so they climb as one row that holds a hash for each.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.tables import stored, with_position

RUN = 8
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"


def digest(*columns: str, replaced: dict[str, Column] | None = None) -> Column:
    """The hash of a row: each column as its length in bytes, a colon and its text, or a dash if it is null."""
    text = [(replaced or {}).get(c, F.col(f"`{c}`")).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.sha2(F.concat(*parts), 256)


def _hash(hashes: Column) -> Column:
    return F.sha2(F.array_join(hashes, ""), 256)


def _levels(nodes: DataFrame, purpose: str) -> tuple[list[DataFrame], DataFrame]:
    """The runs of trees of nodes (tree, at, size, hash), level by level, and their last hashes (tree, subroot).

    ``size`` is the number of the tree's nodes. A run has tree, level, run, its hashes, and the level and run above
    (null at the top of its tree).
    """
    levels, tops = [], []
    while True:
        level = len(levels) + 1
        tops.append(nodes.where("size = 1").select("tree", F.lit(level - 1).alias("level"), F.col("hash").alias("subroot")))
        nodes = nodes.where("size > 1")
        if nodes.isEmpty():
            break
        runs = nodes.groupBy("tree", "size", F.expr(f"at div {RUN}").alias("run")).agg(F.array_sort(F.collect_list(F.struct("at", "hash"))).alias("held"))
        runs = stored(runs.select("tree", "run", F.ceil(F.col("size") / RUN).alias("size"), F.col("held.hash").alias("hashes")), purpose)
        levels.append(runs.withColumn("level", F.lit(level)))
        nodes = runs.select("tree", F.col("run").alias("at"), "size", _hash(F.col("hashes")).alias("hash"))
    top = tops[0]
    for other in tops[1:]:
        top = top.unionByName(other)
    return levels, top


CLIMB = """
WITH RECURSIVE climb (run_tree, run_at, leaves, siblings, tree, level, run, place) AS (
  SELECT run_tree, run_at, leaves, '', tree, level, run, place FROM {starts}
  UNION ALL
  SELECT c.run_tree, c.run_at,
         transform(c.leaves, leaf -> sha2(concat(array_join(slice(r.hashes, 1, c.place), ''), leaf,
                                                 array_join(slice(r.hashes, c.place + 2, {run}), '')), 256)),
         concat(c.siblings, array_join(slice(r.hashes, 1, c.place), ''), array_join(slice(r.hashes, c.place + 2, {run}), '')),
         r.up_tree, r.up_level, r.up_run, r.up_place
  FROM climb c JOIN {runs} r ON c.tree = r.tree AND c.level = r.level AND c.run = r.run
)
SELECT run_tree, run_at, leaves, siblings FROM climb WHERE tree IS NULL"""


def _climb(spark: SparkSession, starts: DataFrame, runs: DataFrame) -> DataFrame:
    """Where each run's leaves end, stored; the session's limit of rows is lifted only meanwhile."""
    names = {name: f"manifest_{name}_{uuid.uuid4().hex[:12]}" for name in ("starts", "runs")}
    limit = spark.conf.get(ROW_LIMIT)
    starts.createOrReplaceTempView(names["starts"])
    runs.createOrReplaceTempView(names["runs"])
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        return stored(spark.sql(CLIMB.format(run=RUN, **names)), "manifest-climbed")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
        for name in names.values():
            spark.catalog.dropTempView(name)


def prove(rows: DataFrame, tree: str, order: str) -> DataFrame:
    """Adds subroot, root, proof_sha256, folded_root and verified to rows with ``leaf`` and ``found``.

    ``leaf`` is a row's hash when the manifest was made and ``found`` its hash now. Trees stand in the order of their
    names, null first; rows of a tree in that of ``order``, ties by leaf, then found. proof_sha256 is the hash of all
    siblings from the leaf to the root, left to right at each level. Columns named like the added ones are replaced.
    """
    spark = rows.sparkSession
    keep = [c for c in rows.columns if c not in ("subroot", "root", "proof_sha256", "folded_root", "verified")]
    listed = rows.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(f"`{tree}`").alias("name"), F.col(f"`{order}`").alias("order"), "leaf", "found")
    placed = with_position(listed, [F.col(c) for c in ("name", "order", "leaf", "found")], "position", "manifest-leaves")
    trees = stored(placed.groupBy("name").agg(F.min("position").alias("first"), F.count("*").alias("size")), "manifest-trees")
    trees = stored(with_position(trees, [F.col("name")], "number", "manifest-order").select(
        F.col("name").alias("of"), "first", "size", (F.col("number") + 1).alias("tree")), "manifest-numbers")
    leaves = stored(placed.join(trees, F.col("name").eqNullSafe(F.col("of"))).select(
        "row", "leaf", "found", "tree", "size", (F.col("position") - F.col("first")).alias("at")), "manifest-placed")
    # Tree 0 joins the other trees.
    levels, tops = _levels(leaves.select("tree", "at", "size", F.col("leaf").alias("hash")), "manifest-runs")
    tops = stored(tops, "manifest-subroots")
    upper, root = _levels(tops.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("at"), F.lit(tops.count()).cast("long").alias("size"),
                                      F.col("subroot").alias("hash")), "manifest-upper")
    root = stored(root.select(F.col("subroot").alias("root")), "manifest-root")
    many = bool(upper)

    def linked(runs: DataFrame) -> DataFrame:
        """Each run with the run above it: the next of its tree, else that of its tree among all, else none."""
        last, inner = F.col("size") == 1, F.col("tree") > 0
        above = lambda same, other: F.when(~last, same).when(inner & F.lit(many), other)
        return runs.select("tree", "level", "run", "hashes",
                           above(F.col("tree"), F.lit(0)).cast("long").alias("up_tree"), above(F.col("level") + 1, F.lit(1)).cast("int").alias("up_level"),
                           above(F.expr(f"run div {RUN}"), F.expr(f"(tree - 1) div {RUN}")).cast("long").alias("up_run"),
                           above(F.expr(f"run % {RUN}"), F.expr(f"(tree - 1) % {RUN}")).cast("int").alias("up_place"))

    first = leaves.select("tree", "at", "found", F.expr(f"at div {RUN}").alias("run"), F.expr(f"cast(at % {RUN} as int)").alias("place"), "size", "leaf")
    bundles = first.groupBy("tree", "run", "size").agg(F.array_sort(F.collect_list(F.struct("place", "leaf", "found"))).alias("held"))
    others = lambda place: F.filter(F.col("held"), lambda other: other.place != place)
    folded = F.transform("held", lambda leaf: _hash(F.transform("held", lambda other: F.when(other.place == leaf.place, other.found).otherwise(other.leaf))))
    # The leaf of a tree with no other is the tree's last hash itself.
    bundles = bundles.select("tree", "run", (F.ceil(F.col("size") / RUN)).alias("size"), F.lit(1).alias("level"), F.array().cast("array<string>").alias("hashes"),
                             F.when(F.col("size") == 1, F.col("held.found")).otherwise(folded).alias("leaves"))
    starts = bundles.join(linked(bundles).drop("hashes", "level"), ["tree", "run"]).select(
        F.col("tree").alias("run_tree"), F.col("run").alias("run_at"), "leaves", F.col("up_tree").alias("tree"), F.col("up_level").alias("level"),
        F.col("up_run").alias("run"), F.col("up_place").alias("place"))
    runs = None
    for level in [*levels[1:], *upper]:
        runs = linked(level) if runs is None else runs.unionByName(linked(level))
    starts = stored(starts, "manifest-starts")
    climbed = _climb(spark, starts, stored(runs, "manifest-links")) if runs is not None else starts.select("run_tree", "run_at", "leaves", F.lit("").alias("siblings"))
    own = leaves.select("tree", F.expr(f"at div {RUN}").alias("run"), F.expr(f"cast(at % {RUN} as int)").alias("place"), "row", "leaf")
    beside = bundles_of(own).join(climbed, (F.col("tree") == F.col("run_tree")) & (F.col("run") == F.col("run_at")))
    proved = beside.select("tree", "siblings", F.col("held.leaf").alias("run_hashes"), F.inline(F.zip_with("held", "leaves", lambda a, b: F.struct(a.place.alias("place"), a.row.alias("row"), b.alias("folded_root")))))
    passed = F.concat(F.array_join(F.expr("slice(run_hashes, 1, place)"), ""), F.array_join(F.expr(f"slice(run_hashes, place + 2, {RUN})"), ""), F.col("siblings"))
    return (proved.withColumn("proof_sha256", F.sha2(passed, 256)).join(tops.select("tree", "subroot"), "tree").crossJoin(root)
            .select(*[F.col("row")[c].alias(c) for c in keep], "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def bundles_of(leaves: DataFrame) -> DataFrame:
    """The rows of each run of leaves, in their order."""
    return leaves.groupBy("tree", "run").agg(F.array_sort(F.collect_list(F.struct("place", "leaf", "row"))).alias("held"))
