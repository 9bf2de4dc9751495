"""Graph algorithms over edge DataFrames, iterated as Spark joins.

Each iteration is a join of the edge list with the current node values and a
grouped aggregate; lineage is cut with reliable checkpoints every few rounds,
and the only values brought to the client per round are a few scalars
(convergence measures).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CHECKPOINT_EVERY = 8


def _cut(df: DataFrame, step: int) -> DataFrame:
    if step % _CHECKPOINT_EVERY == 0:
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11,
             max_iter: int = 1000, steps_per_check: int = 4,
             nodes: DataFrame | None = None) -> DataFrame:
    """Weighted PageRank of the nodes of ``edges`` (src, dst, weight), plus
    any further ``nodes`` (a ``node`` column) that no edge touches.

    Solves rank(b) = (1-d)/N + d * (sum_a rank(a) * w(a,b)/W(a)
    + sum over dangling a of rank(a)/N), where W(a) is the weight leaving a
    and dangling nodes have W(a) = 0.  Ranks sum to 1.

    With uniform teleport and uniform redistribution of dangling mass, the
    ranks are the L1-normalised solution of x = (1-d)/N + d * P^T x (P the
    transition matrix, zero rows for dangling nodes).  That iteration needs
    no global sum per step, so ``steps_per_check`` steps run as one Spark
    job; after each such job the L1 change of the last step is checked
    against ``tol`` and the lineage is cut with a checkpoint every few jobs.
    """
    edges = edges.where(F.col("weight") > 0)
    touched = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
    if nodes is not None:
        touched = touched.union(nodes.select("node"))
    nodes = touched.distinct().checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    transitions = (edges.join(out_weight, "src")
                   .select("src", "dst", (F.col("weight") / F.col("_w")).alias("_p"))
                   ).checkpoint(eager=True)
    teleport = (1.0 - damping) / n

    def step(x: DataFrame) -> DataFrame:
        contrib = (transitions.join(x.select(F.col("node").alias("src"), "x"), "src")
                   .groupBy(F.col("dst").alias("node"))
                   .agg(F.sum(F.col("_p") * F.col("x")).alias("_in")))
        return nodes.join(contrib, "node", "left").select(
            "node", (F.lit(teleport) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0)))
            .alias("x"))

    x = nodes.withColumn("x", F.lit(1.0 / n)).checkpoint(eager=True)
    done, job = 0, 0
    while done < max_iter:
        previous = x
        for _ in range(steps_per_check - 1):
            previous = step(previous)
        current = step(previous)
        job += 1
        current = _cut(current, job)
        delta = (current.join(previous.select("node", F.col("x").alias("_old")), "node")
                 .agg(F.sum(F.abs(F.col("x") - F.col("_old")))).first()[0])
        x.unpersist()
        x, done = current, done + steps_per_check
        if delta < tol:
            break
    else:
        raise RuntimeError(f"PageRank has not settled after {max_iter} steps")
    total = x.agg(F.sum("x")).first()[0]
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Connected components of an undirected graph given as (src, dst) edges
    between nodes of one ordered type.

    Returns (node, component), one row per node that has an edge to another
    node; the component is its least node.  Each round links every node to
    the least of its neighbours, first on the side of the greater nodes and
    then on the side of the lesser ones, so the rounds needed grow with the
    logarithm of the longest path.  Minima are aggregated before they are
    joined back, so a node with very many neighbours is never held as one
    group.  Raises RuntimeError when ``max_rounds`` rounds did not suffice.
    """
    def ordered(pairs: DataFrame) -> DataFrame:
        return (pairs.where(F.col("src") != F.col("dst"))
                .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                .distinct())

    def link_greater(pairs: DataFrame) -> DataFrame:
        both = pairs.union(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.min("dst").alias("_m"))
        return (both.join(least, "src").where(F.col("dst") > F.col("src"))
                .select(F.col("dst").alias("src"), F.least("src", "_m").alias("dst")))

    def link_lesser(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("src").agg(F.min("dst").alias("_m"))
        others = pairs.join(least, "src").select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
        return others.union(least.select("src", F.col("_m").alias("dst")))

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count(F.lit(1)),
                               F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first())

    current = ordered(edges).checkpoint(eager=True)
    before = state(current)
    for _ in range(max_rounds):
        if before[0] == 0:
            break
        current = ordered(link_lesser(ordered(link_greater(current)))).checkpoint(eager=True)
        after = state(current)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"Components have not settled after {max_rounds} rounds")
    stars = current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return stars.union(current.select("dst", "dst").distinct())


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of a bipartite graph given as (left, right) edges.

    Returns one row per left node: (left, component), the component being the
    least left node in it.  Left nodes that share a right node are linked
    through the least of them, which keeps the components and drops the
    right side.
    """
    edges = edges.select(left, right).distinct()
    hubs = edges.groupBy(right).agg(F.min(left).alias("_hub"))
    links = edges.join(hubs, right).select(F.col(left).alias("src"), F.col("_hub").alias("dst"))
    found = connected_components(links).withColumnRenamed("node", left)
    return (edges.select(left).distinct().join(found, left, "left")
            .select(left, F.coalesce("component", left).alias("component")))
