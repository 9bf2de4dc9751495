"""Session-level helpers: checkpoint and output locations, input snapshots,
and size-checked broadcasts."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "spark.starmart.output.dir"

# Part of every stored folder name that jobs derive (runs, feeds, builds).
# Bumped when a job's stored layout or streaming state changes, so new code
# never resumes from folders or checkpoints an older version wrote.
STORAGE_FORMAT = "v2"

# A lookup side is broadcast only when it has at most this many rows; beyond it
# the planner's own choice (sort-merge with adaptive skew handling) applies.
BROADCAST_MAX_ROWS = 200_000


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])


def output_root(spark: SparkSession) -> str:
    """Where jobs store their tables.

    ``spark.starmart.output.dir`` when set, else ``starmart`` under the
    session's warehouse directory, which is the shared table location of a
    cluster.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return _join(spark.conf.get("spark.sql.warehouse.dir"), "starmart")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the reliable checkpoint directory of the session.

    The cluster names it in ``spark.checkpoint.dir``.  Only when neither the
    context nor the setting has one is ``fallback`` (a folder beside the
    job's own output tables) used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or fallback
    if not target:
        raise RuntimeError(
            "No checkpoint directory: set spark.checkpoint.dir to a shared folder"
        )
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def snapshot_id(spark: SparkSession, locations: Sequence[str], salt: str = "") -> str:
    """A short id for the exact files at ``locations``: their paths, sizes and
    modification times.

    The same id means the same input, so earlier output can be used again; a
    file replaced under its old name gives another id.  File names are summed
    up on the cluster, and their content is not read.
    """
    found = []
    if locations:
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(locations))
                 .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file")))
        found = [str(v) for v in files.agg(F.count("file"), F.sum("file"), F.max("file")).first()]
    return hashlib.sha1("/".join([STORAGE_FORMAT, salt, *found]).encode()).hexdigest()[:16]


_ENTRY = "tables map<string,string>, written_at timestamp"


def record(spark: SparkSession, log: str, tables: dict[str, str]) -> None:
    """Add an entry with table locations to the log folder ``log``.  Each
    entry has its own folder, so jobs can write at the same time."""
    entry = spark.createDataFrame([(tables, datetime.now(timezone.utc))], _ENTRY)
    entry.coalesce(1).write.parquet(_join(log, f"entry={uuid.uuid4().hex}"))


def recorded(spark: SparkSession, log: str) -> list[dict[str, str]]:
    """The entries of a log folder, oldest first; none where it is missing."""
    try:
        rows = spark.read.schema(_ENTRY).parquet(log).select("written_at", "tables").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [row["tables"] for row in sorted(rows, key=lambda row: (row["written_at"], sorted(row["tables"].items())))]


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; stops reading early."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_side(df: DataFrame, broadcast_max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df``, a table with one row per join key, as the side of a join
    that is looked up.

    A small one is broadcast after checking its row count, unless the session
    has switched broadcast joins off.  From a larger one each task hashes its own
    keys, so the other, much longer side is never sorted.
    """
    allowed = not df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    if allowed and has_at_most(df, broadcast_max_rows):
        return F.broadcast(df)
    return df.hint("shuffle_hash")


def path_join(base: str, *parts: str) -> str:
    return _join(base, *parts)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a table that arrives in so few partitions (a few small files)
    that more than half of the session's cores would have none over all of
    them, for the CPU-heavy stages that follow.  Inputs split finer are
    returned unchanged.  Large tables fill at least half of the cores, so
    they are never reshuffled."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 < target:
        return df.repartition(target)
    return df
