"""Mixing sources to target weights with a splitting tree of block quotas.

Each source's documents stand in a random order and are cut into blocks of equally many words. A source's target
is a number of its blocks, counted on through a second and third pass where the target exceeds the source. The
quotas are split among the output shards by halving the shards again and again: one half's blocks are drawn from
both halves' quotas by the multivariate hypergeometric distribution, as if all blocks were shuffled and dealt.
Each shard then takes the next blocks of a permutation of each source's blocks, and shuffles what it got.

Only DataFrame functions are used. What is held in one place are the sources: one row each, and an array of their
quotas in each node of the tree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.tables import stored

#: Weights of the sources in their order, repeated from the start.
WEIGHTS = (5, 2, 1)
#: Times that a source may be used at most.
MOST_PASSES = 3
#: Words of a block, and the least number of blocks of a source with as many words.
BLOCK_WORDS = 1024
LEAST_BLOCKS = 4096
SHARD_WORDS = 1 << 23
#: Documents of a source whose sizes are summed up in one window.
RUN_DOCUMENTS = 20_000
#: A prime above any number of blocks, so that its multiples visit each block once.
STRIDE = 2_654_435_761
MOST_BLOCKS = (1 << 31) - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def uniform(*keys: Column) -> Column:
    """A number above 0 and below 1 that only the keys decide."""
    return (F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def hypergeometric(draws: Column, good: Column, bad: Column, u: Column) -> Column:
    """How many of ``draws`` blocks, taken without replacement, are among the ``good`` ones.

    The distribution is inverted at ``u``, stepping from the most likely value up and then down. Values more than 12
    standard deviations off are left out; their chance is below the precision of a double.
    """
    def value(p: Column) -> Column:
        odds = p.draws * (p.good / F.greatest(p.good + p.bad, F.lit(1)))
        width = F.ceil(12 * F.sqrt(odds * (p.bad / F.greatest(p.good + p.bad, F.lit(1))))) + 12
        low, high = F.greatest(F.lit(0), p.draws - p.bad), F.least(p.draws, p.good)
        mode = F.least(high, F.greatest(low, F.floor((p.draws + 1) * ((p.good + 1) / (p.good + p.bad + 2)))))
        return let(F.struct(p.good.alias("good"), p.bad.alias("bad"), p.draws.alias("draws"), p.u.alias("u"), mode.alias("mode"),
                            F.greatest(low, mode - width).alias("low"), F.least(high, mode + width).alias("high")), around)

    def around(p: Column) -> Column:
        none = F.array().cast("array<bigint>")
        up = F.when(p.mode < p.high, F.sequence(p.mode + 1, p.high)).otherwise(none)
        down = F.when(p.low < p.mode, F.sequence(p.mode - 1, p.low, F.lit(-1).cast("bigint"))).otherwise(none)

        def weight(last: Column, x: Column) -> Column:
            """Of the value x, relative to the most likely one; ``last`` is that of the value before in the steps."""
            rise = ((p.good - x + 1) / x) * ((p.draws - x + 1) / (p.bad - p.draws + x))
            fall = ((x + 1) / (p.good - x)) * ((p.bad - p.draws + x + 1) / (p.draws - x))
            return F.when(x > p.mode, last * rise).otherwise(F.when(x == p.mode - 1, 1.0).otherwise(last) * fall)

        start = lambda rest: F.struct(F.lit(1.0).alias("weight"), rest.alias("rest"), F.lit(None).cast("bigint").alias("found"))

        def step(s: Column, x: Column) -> Column:
            w = weight(s.weight, x)
            return F.struct(w.alias("weight"), (s.rest - w).alias("rest"), F.coalesce(s.found, F.when(s.rest <= w, x)).alias("found"))

        steps = F.concat(up, down)
        mass = 1 - F.aggregate(steps, start(F.lit(0.0)), step, lambda s: s.rest)
        return let(p.u * mass, lambda t: F.when(t <= 1, p.mode).otherwise(
            F.coalesce(F.aggregate(steps, start(t - 1), step, lambda s: s.found), p.mode)))

    long = lambda c: c.cast("bigint")
    return let(F.struct(long(draws).alias("draws"), long(good).alias("good"), long(bad).alias("bad"), u.alias("u")), value)


def draw_blocks(quotas: Column, draws: Column, *keys: Column) -> Column:
    """The share of each quota in ``draws`` blocks taken from all of them together."""
    total = F.aggregate(quotas, F.lit(0).cast("bigint"), lambda s, q: s + q)

    def step(s: Column, quota: Column) -> Column:
        taken = hypergeometric(s.left, quota, s.rest - quota, uniform(*keys, F.size(s.drawn)))
        return let(taken, lambda x: F.struct((s.left - x).alias("left"), (s.rest - quota).alias("rest"), F.concat(s.drawn, F.array(x)).alias("drawn")))

    start = F.struct(draws.cast("bigint").alias("left"), total.alias("rest"), F.array().cast("array<bigint>").alias("drawn"))
    return F.aggregate(quotas, start, step, lambda s: s.drawn)


def split_among_shards(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """One row (``quotas``: an array of block numbers) becomes a row for each shard: ``shard`` and its quotas.

    The shards' quotas add up to the given ones, and their sizes differ by a few blocks at most.
    """
    nodes = quotas.select(F.lit(0).alias("shard"), F.lit(shards).alias("n"), "quotas")
    for _ in range((shards - 1).bit_length()):
        half = F.expr("n div 2").cast("int")
        total = F.aggregate("quotas", F.lit(0).cast("bigint"), lambda s, q: s + q)
        share = F.floor(total * (half / F.col("n"))).cast("bigint")
        drawn = nodes.withColumn("drawn", F.when(F.col("n") > 1, draw_blocks(F.col("quotas"), share, F.lit(seed), F.col("shard"), F.col("n"))))
        node = lambda shard, n, held: F.struct(shard.alias("shard"), n.cast("int").alias("n"), held.alias("quotas"))
        left = node(F.col("shard"), half, F.col("drawn"))
        right = node(F.col("shard") + half, F.col("n") - half, F.zip_with("quotas", "drawn", lambda q, x: q - x))
        parts = F.when(F.col("n") > 1, F.array(left, right)).otherwise(F.array(node(F.col("shard"), F.col("n"), F.col("quotas"))))
        nodes = drawn.select(F.inline(parts))
    return nodes.select("shard", "quotas")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """Adds ``number`` (from 1, sources in code point order, null last) and ``target`` to rows of source and source_size.

    The targets add up to all sizes and follow the weights, but none exceeds ``most`` times its source.
    """
    everything = Window.partitionBy()
    number = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last()))
    weighed = sizes.withColumn("number", number).withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("number") - 1) % len(weights) + 1))
    # Sources reach their limit in the order of limit to weight; the level at which the rest adds up is the greatest.
    order = everything.orderBy(F.col("source_size") / F.col("weight"), "number")
    full = F.coalesce(F.sum(most * F.col("source_size")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - full) / open_weight
    levelled = weighed.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return levelled.select("source", "source_size", "number", F.least(most * F.col("source_size"), F.col("weight") * F.col("level")).cast("double").alias("target"))


def _block_start(block: Column) -> Column:
    return block * F.col("block_size") + F.least(block, F.col("longer"))


def _block_of(word: Column) -> Column:
    border = F.col("longer") * (F.col("block_size") + 1)
    return F.when(word < border, F.floor(word / (F.col("block_size") + 1))).otherwise(
        F.col("longer") + F.floor((word - border) / F.col("block_size")))


def place(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Documents (any columns with source and size, in words) with their source's size and target and ``at``.

    ``at`` is the document's first word in the random order of its source; null if it has no words. Repeated rows
    have places of their own. The columns number, source_size, target, blocks and at are replaced.
    """
    added = ["number", "source_size", "target", "blocks", "at"]
    keep = [c for c in docs.columns if c not in added]
    drawn = stored(docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col("source"), F.coalesce("size", F.lit(0)).cast("bigint").alias("size"))
                   .withColumn("draw", F.xxhash64(F.lit(seed), "row")), "mixing-documents")
    sizes = drawn.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / RUN_DOCUMENTS).alias("runs"))
    sources = targets(sizes).join(sizes.select(F.col("source").alias("of"), "runs"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    blocks = F.least("source_size", F.lit(MOST_BLOCKS), F.greatest(F.lit(LEAST_BLOCKS), F.ceil(F.col("source_size") / BLOCK_WORDS)))
    sources = stored(sources.withColumn("blocks", blocks.cast("bigint")), "mixing-sources")
    of = sources.withColumnRenamed("source", "of")
    # Sizes are summed up within runs of the random order first, so that no window holds a large source.
    run = F.pmod(F.shiftright("draw", 20), F.col("runs"))
    known = drawn.join(of, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn("run", run)
    within = Window.partitionBy("number", "run").orderBy("draw", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = known.withColumn("before", F.sum("size").over(within) - F.col("size"))
    runs = known.groupBy("number", "run").agg(F.sum("size").alias("run_size"))
    start = F.sum("run_size").over(Window.partitionBy("number").orderBy("run")) - F.col("run_size")
    placed = summed.join(runs.select("number", "run", start.alias("start")), ["number", "run"])
    return placed.select("row.*", "number", "source_size", "target", "blocks",
                         F.when(F.col("size") > 0, F.col("start") + F.col("before")).alias("at"))


def mix(placed: DataFrame, seed: int = 0, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The mixture of placed documents: a row for each part of a document that a shard takes.

    number and at name the document; ``first`` and ``words`` are the part's words in it, ``pass`` counts from 0 how
    often its source was used before, ``shard`` is where it goes and ``slot`` its place there, gapless from 0.
    """
    block = {"block_size": F.expr("source_size div blocks"), "longer": F.expr("source_size % blocks")}
    sources = stored(placed.where("at is not null").groupBy("number", "source_size", "target", "blocks").agg(F.count("*").alias("documents"))
                     .withColumn("quota", F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("bigint")), "mixing-quotas")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    listed = sources.agg(F.array_sort(F.collect_list(F.struct("number", "quota"))).alias("listed"))
    shards = split_among_shards(listed.select(F.transform("listed", lambda s: s.quota).alias("quotas"), "listed"), max(1, -(-total // shard_words)), seed)
    held = shards.crossJoin(listed).select("shard", F.inline(F.zip_with("listed", "quotas", lambda s, q: F.struct(s.number.alias("number"), q.alias("n")))))
    end = F.sum("n").over(Window.partitionBy("number").orderBy("shard"))
    turns = held.withColumn("end", end).where("n > 0").select("shard", "number", F.explode(F.sequence(F.col("end") - F.col("n"), F.col("end") - 1)).alias("turn"))
    shift = F.pmod(F.xxhash64(F.lit(seed), "number", "pass"), F.col("blocks"))
    taken = (turns.join(sources.select("number", "blocks"), "number").withColumn("pass", F.expr("turn div blocks"))
             .select("number", "shard", "pass", (((F.col("turn") % F.col("blocks")) * (F.lit(STRIDE) % F.col("blocks")) + shift) % F.col("blocks")).alias("block")))
    parts = (placed.where("at is not null").select("number", "at", "size", "source_size", "blocks").withColumns(block)
             .withColumn("block", F.explode(F.sequence(_block_of(F.col("at")), _block_of(F.col("at") + F.col("size") - 1)))))
    first, last = F.greatest("at", _block_start(F.col("block"))), F.least(F.col("at") + F.col("size"), _block_start(F.col("block") + 1))
    mixed = parts.select("number", "at", "block", (first - F.col("at")).alias("first"), (last - first).alias("words")).join(taken, ["number", "block"])
    slot = F.row_number().over(Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed), "number", "at", "pass", "first"), "number", "at", "pass", "first")) - 1
    return mixed.select("number", "at", "first", "words", "pass", "shard", slot.alias("slot"))
