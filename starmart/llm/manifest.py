"""A Merkle tree over documents, and proofs that a copy of them is unchanged.

Each document's digest is a leaf.  The leaves of a source, by ascending doc_id,
are hashed in runs of 16, so are the results, and so on up to one digest for the
source.  The sources' digests, by name, give the root in the same way.

Each level is stored as rows that name their parent.  A recursive query then
takes every leaf of the copy up to the root, and appends the digests beside its
path as proof.  The leaves of a run share their path, so they climb in one row.
Rows on their way hold digests in binary form and nothing else of the leaves,
because Spark stores them after each step.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.keys import add_surrogate_key
from starmart.runtime import path_join

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# ``slot`` is where a row's digest lies among its parent's ``children``.
_CLIMB = """
WITH RECURSIVE climb AS (
  SELECT node AS run, parent, slot, digest, IF(above = 1, digest, NULL) AS subroot, folded, X'' AS beside
  FROM {runs}
  UNION ALL
  SELECT run, parent, slot, digest, coalesce(subroot, IF(above = 1, digest, NULL)),
         transform(folded, leaf -> IF(nodes = 1, leaf, unhex(sha2(concat(before, lower(hex(leaf)), after), 256)))),
         concat(beside, unhex(concat(before, after)))
  FROM (SELECT run, up.parent, up.slot, up.digest, up.above, up.nodes, subroot, folded, beside,
               array_join(slice(up.children, 1, climb.slot), '') AS before,
               array_join(slice(up.children, climb.slot + 2, size(up.children)), '') AS after
        FROM climb JOIN {nodes} up ON up.node = climb.parent)
)
SELECT * FROM climb LIMIT ALL
"""


def record_digest(*values: Column) -> Column:
    """The SHA-256 of a record, in hexadecimal digits.  Each value goes in with
    its length in bytes, so no other record gives the same input; NULL is ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def _numbered_leaves(docs: DataFrame, received: Column) -> DataFrame:
    """The digests of all documents and of their copies, with the tree of their
    source (from 1), its number of nodes, and their places in it (from 0)."""
    *others, text = [F.col(name) for name in FIELDS]
    leaves = docs.select("source", "doc_id", record_digest(*others, text).alias("digest"),
                         record_digest(*others, received).alias("received"))
    # Numbering reads its input twice; the checkpoint saves hashing all texts again.
    ranked = add_surrogate_key(leaves.checkpoint(eager=True), "rank", ["source", "doc_id", "digest", "received"])
    sources = ranked.groupBy(F.col("source").alias("of")).agg(F.min("rank").alias("first"), F.count("rank").alias("nodes"))
    trees = add_surrogate_key(sources, "tree", ["of"])
    return (ranked.join(trees, F.col("source").eqNullSafe(F.col("of")))
            .select("tree", "nodes", (F.col("rank") - F.col("first")).alias("place"), "digest", "doc_id", "received"))


def _name(tree: Column, step: int, place: Column) -> Column:
    return F.concat_ws("/", tree, F.lit(step), F.floor(place / FANOUT))


def _runs(level: DataFrame, step: int, *also: str) -> DataFrame:
    """One row for each run of a level's nodes: the level above.  ``above`` is how
    many nodes that has; a single node is handed on, not hashed again."""
    members = F.sort_array(F.collect_list(F.struct("place", "digest", *also)))
    runs = (level.groupBy("tree", "nodes", F.floor(F.col("place") / FANOUT).alias("place"))
            .agg(F.ceil(F.any_value("nodes") / FANOUT).alias("above"), members.alias("leaves"))
            .withColumn("children", F.col("leaves.digest")))
    # The last node of a source's tree is a leaf of tree 0, whose own is the root.
    top, tree, place = F.col("above") == 1, F.col("tree"), F.col("place")
    slot = F.when(top, tree - 1).otherwise(place)
    parent = F.when(~top, _name(tree, step + 1, place)).when(tree > 0, _name(F.lit(0), 1, tree - 1))
    return runs.select(
        F.concat_ws("/", tree, F.lit(step), place).alias("node"), parent.alias("parent"), (slot % FANOUT).cast("int").alias("slot"),
        "tree", "place", "nodes", "above", "children",
        F.when(F.col("nodes") == 1, F.col("children")[0]).otherwise(F.sha2(F.array_join("children", ""), 256)).alias("digest"),
        *(["leaves"] if also else []))


def _store(rows: DataFrame, location: str) -> DataFrame:
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def _grow(levels: list[DataFrame], location: str) -> list[DataFrame]:
    """Add levels until no tree has more than one node on its last."""
    while not (rest := levels[-1].where("above > 1")).isEmpty():
        step = len(levels) + 1
        nodes = rest.select("tree", F.col("above").alias("nodes"), "place", "digest")
        levels.append(_store(_runs(nodes, step), path_join(location, f"level-{step}")))
    return levels


def prove_copy(docs: DataFrame, received: Column, location: str) -> DataFrame:
    """Store the tree of ``docs`` (the columns of FIELDS) in the new folder
    ``location``, and prove each document of a copy whose text is ``received``.

    Returns one row for each document: doc_id, leaf, subroot (its source's
    digest), root, proof_sha256 (of the digests beside its path, from the leaves
    up), folded_root (what the copy's text gives for the root) and verified.
    Sources come in byte order, NULL first, and so do NULL doc_ids; rows that
    share one go by digest.  The session needs a checkpoint directory.
    """
    leaves = _numbered_leaves(docs, received)
    sources = _grow([_store(_runs(leaves, 1, "doc_id", "received"), path_join(location, "runs"))], path_join(location, "sources"))
    tops = [level.where("above = 1").select("tree", "digest") for level in sources]
    subroots = reduce(DataFrame.unionAll, tops)
    whole = subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(subroots.count()).cast("long").alias("nodes"),
                            (F.col("tree") - 1).alias("place"), "digest")
    root = _grow([_store(_runs(whole, 1), path_join(location, "root", "level-1"))], path_join(location, "root"))
    return climb(docs.sparkSession, sources[0], reduce(DataFrame.unionAll, [*sources[1:], *root]))


def _beside(children: Column, place: Column) -> Column:
    return F.array_join(F.filter(children, lambda _, i: i != place), "")


def climb(spark: SparkSession, runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Take the received digests of all leaf ``runs`` up through ``nodes``."""
    def fold(leaf: Column, i: Column) -> Column:
        changed = F.transform("children", lambda child, j: F.when(j == i, leaf["received"]).otherwise(child))
        return F.unhex(F.when(F.col("nodes") == 1, leaf["received"]).otherwise(F.sha2(F.array_join(changed, ""), 256)))

    paths = spark.sql(_CLIMB, runs=runs.withColumn("folded", F.transform("leaves", fold)), nodes=nodes)
    arrived = paths.where("parent IS NULL").select(
        "run", F.col("digest").alias("root"), "subroot", "folded", F.lower(F.hex("beside")).alias("beside"))
    members = runs.select(F.col("node").alias("run"), "children", F.col("leaves.doc_id").alias("doc_ids"))
    proofs = F.transform("children", lambda leaf, i: F.struct(
        F.get("doc_ids", i).alias("doc_id"), leaf.alias("leaf"),
        F.sha2(F.concat(_beside(F.col("children"), i), "beside"), 256).alias("proof_sha256"),
        F.lower(F.hex(F.get("folded", i))).alias("folded_root")))
    found = arrived.join(members, "run").select("root", "subroot", F.inline(proofs))
    return found.select("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root",
                        (F.col("folded_root") == F.col("root")).alias("verified"))
