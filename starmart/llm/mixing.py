"""Mixing sources to target weights, by an exact splitting tree of blocks.

Each source is cut into blocks of documents by hash, and a quota of blocks
brings its words to its target.  The quotas of all sources are then dealt out
to the output shards by a binary tree: at every node, the left half of the
shards receives a multivariate hypergeometric draw from the node's quotas, as
if its blocks were drawn blindly from all blocks there.  Every shard so gets a
fair sample of the mix, and the shards' quotas still add up exactly.  A shard
takes the next free blocks in the source's permuted order, so draws never
overlap, and orders its own documents by hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text import BLANKS

BLOCKS = 1024
SHARD_LEVELS = 4

WEIGHTS = (3.0, 1.0, 2.0)
SHARE, MOST = 1.5, 2.0


def count_words(column: str) -> Column:
    """How many words a text has (0 for NULL), without keeping them."""
    gaps = F.split(F.coalesce(column, F.lit("")), f"[{BLANKS}]+")
    edges = (F.element_at(gaps, 1) == "").cast("int") + (F.element_at(gaps, -1) == "").cast("int")
    return F.greatest(F.size(gaps) - edges, F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """``sources`` (source, source_size) with the words each should give.

    Sources in ascending order, NULL last, take ``weights`` in turn and
    divide ``share`` times all words by them.  No target exceeds ``most``
    times its source's size; what is above goes to the others by weight.
    That end state is a common level per weight below each source's limit,
    found from running totals over the sources, of which there is one row
    each.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.select(
        "source", "source_size", (F.col("source_size") * most).alias("limit"),
        F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).alias("weight"))
    everything = Window.partitionBy()
    fullest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything) * share
    # The level if exactly the sources before this one stay at their limits.
    left = total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", left / open_weight)
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    return levels.withColumn("reached", reached).select(
        "source", "source_size",
        F.least(F.col("limit"), F.coalesce(F.col("reached") * F.col("weight"), F.col("limit"))).alias("target"))


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal ``quotas`` (source, quota) out to 2^levels shards.

    Returns (shard, source, quota).  Each node of the tree is one row with an
    array of its sources' quotas.  Going through a node's blocks, each goes
    left with the chance that the places still free on the left have among
    all places left, which draws exactly half of them (rounded up).
    """
    node = quotas.agg(F.sort_array(F.collect_list(F.struct(
        F.col("source").isNull().alias("unnamed"), "source", F.col("quota").cast("long").alias("quota"))))
        .alias("quotas")).select(F.lit(0).alias("shard"), "quotas")
    start = "named_struct('free', {0}, 'all', {1}, 'taken', 0L)"
    for level in range(levels):
        chance = f"shiftrightunsigned(xxhash64({seed}, {level}, shard, q.source, i), 11) / {float(1 << 53)}D"
        goes_left = f"{chance} * d.all < d.free"
        # One source after another continues with the places the last one left.
        draw = f"""aggregate(if(q.quota > 0, sequence(1L, q.quota), array()),
            {start.format('s.free', 's.all')},
            (d, i) -> named_struct('free', if({goes_left}, d.free - 1L, d.free), 'all', d.all - 1L,
                                   'taken', if({goes_left}, d.taken + 1L, d.taken)))"""
        total = "aggregate(quotas, 0L, (n, q) -> n + q.quota)"
        taken = f"""aggregate(quotas,
            named_struct('free', ({total} + 1L) div 2L, 'all', {total}, 'left', cast(array() as array<bigint>)),
            (s, q) -> transform(array({draw}), d -> named_struct(
                'free', d.free, 'all', d.all, 'left', concat(s.left, array(d.taken))))[0],
            s -> s.left)"""
        node = (node.withColumn("taken", F.expr(taken))
                .select("shard", "quotas", "taken", F.explode(F.array(F.lit(0), F.lit(1))).alias("side"))
                .select((F.col("shard") * 2 + F.col("side")).alias("shard"), F.expr(
                    "zip_with(quotas, taken, (q, t) -> named_struct('unnamed', q.unnamed, 'source', q.source,"
                    " 'quota', if(side = 0, t, q.quota - t)))").alias("quotas")))
    return (node.select("shard", F.explode("quotas").alias("q"))
            .select("shard", "q.source", "q.quota").where("quota > 0"))


def plan_mix(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: float = MOST,
             blocks: int = BLOCKS, levels: int = SHARD_LEVELS, seed: int = 42,
             also: dict | None = None) -> DataFrame:
    """Which documents the mix takes, and into which shards.

    Returns one row for each row of ``docs`` (doc_id, text, source): doc_id,
    size (its words), source_size, target (of its source), shards (an array
    with one shard for each time the mix takes the whole document, at most
    ``most`` rounded down) and the columns of ``also``.  A source's words come
    within half a block of its target, and a block is about 1/``blocks`` of
    its source or one document.  NULL is a source of its own; NULL text has
    no words.  Reruns give the same plan, also for repeated rows.
    """
    sized = docs.select(
        "doc_id", "source", count_words("text").alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(blocks)).alias("block"),
        *[column.alias(name) for name, column in (also or {}).items()])
    # At most ``blocks`` rows for each source, read for totals and for the order.
    held = sized.groupBy("source", "block").agg(F.sum("size").alias("words")).checkpoint(eager=True)
    targets = source_targets(held.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)

    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed + 1), "block"), "block")
    ranked = held.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).select(
        "source", "block", "words", "source_size", "target",
        (F.row_number().over(order) - 1).alias("place"), F.sum("words").over(order).alias("upto"))
    # Whole passes over the source, then the blocks whose middle the rest reaches.
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - passes * F.col("source_size")
    drawn = (passes + (F.col("upto") - F.col("words") / 2 < rest).cast("long")).alias("draws")
    draws = ranked.select("source", "block", "place", "source_size", "target", drawn)

    quotas = draws.groupBy("source").agg(F.sum("draws").alias("quota"))
    shares = split_quotas(quotas, levels, seed)
    first = F.sum("quota").over(Window.partitionBy("source").orderBy("shard")) - F.col("quota")
    dealt = (shares.select("source", "shard", first.alias("first"), "quota")
             .select("source", "shard", F.explode(F.expr("sequence(first, first + quota - 1)")).alias("turn")))
    # A source's turns go through its drawn blocks in order, pass after pass.
    turn = F.row_number().over(Window.partitionBy("source").orderBy("pass", "place")) - 1
    turns = (draws.where("draws > 0")
             .select("source", "block", "place", F.explode(F.expr("sequence(1, draws)")).alias("pass"))
             .select("source", "block", turn.cast("long").alias("turn")))
    where = (turns.join(dealt.withColumnRenamed("source", "_source"),
                        F.col("source").eqNullSafe(F.col("_source")) & (turns["turn"] == dealt["turn"]))
             .groupBy("source", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards")))
    plan = (draws.select(F.col("source").alias("_source"), F.col("block").alias("_block"), "source_size", "target")
            .join(where, F.col("_source").eqNullSafe(F.col("source")) & (F.col("_block") == F.col("block")), "left")
            .select("_source", "_block", "source_size", "target", "shards"))
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
            .select("doc_id", "size", "source_size", "target",
                    F.coalesce("shards", F.array().cast("array<int>")).alias("shards"), *(also or {})))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: ``docs`` with each document as often as it is taken.

    Rows lie in their shards, which are dealt out to partitions, in an order
    shuffled by hash.  Columns are those of ``docs``; options are those of
    ``plan_mix``.
    """
    seed = options.get("seed", 42)
    taken = (plan_mix(docs, also={"doc": F.struct(*docs.columns)}, **options)
             .select("doc_id", "doc", F.posexplode("shards").alias("copy", "shard")))
    mixed = F.xxhash64(F.lit(seed + 2), "doc_id", "copy", "doc.text")
    # Large shards are spread over several partitions.
    return (taken.withColumn("_order", mixed).repartitionByRange("shard", "_order")
            .sortWithinPartitions("shard", "_order").select("doc.*"))
