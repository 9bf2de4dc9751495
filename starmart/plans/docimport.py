"""The way back from vote documents to a star.

Documents are flat: each repeats the attributes of its act, its date and its
viewer.  The distinct combinations become the members of three dimensions with
new keys, and each document becomes a fact that holds only the keys and its own
values.  Documents that cannot are set aside with the reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.keys import add_surrogate_key
from starmart.operators.transform import conform, members
from starmart.plans.voting import KEY_TRIPLE
from starmart.runtime import path_join
from starmart.sources.tables import refresh_table

# What the star calls the document fields that it renames.
RENAMED = {"old_viewer_sk": "viewer_sk", "old_participant_sk": "participant_sk", "old_time_sk": "timeSK"}

DOCUMENT_ROW = T.StructType([
    T.StructField("doc_id", T.StringType()), T.StructField("old_viewer_sk", T.LongType()),
    T.StructField("old_participant_sk", T.LongType()), T.StructField("old_time_sk", T.LongType()),
    T.StructField("participant_name", T.StringType()), T.StructField("participant_county", T.StringType()),
    T.StructField("edition_year", T.IntegerType()), T.StructField("vote_date", T.StringType()),
    T.StructField("viewer_age_group", T.StringType()), T.StructField("viewer_county", T.StringType()),
    T.StructField("viewer_category", T.StringType()), T.StructField("vote", T.IntegerType()),
    T.StructField("cost", T.DoubleType()), T.StructField("vote_mode", T.StringType())])

# Each dimension's key and the attributes that tell its members apart.
DIMENSIONS = {
    "dim_participant": ("participant_sk", ("participant_name", "participant_county")),
    "dim_time": ("time_sk", ("edition_year", "vote_date")),
    "dim_viewer": ("viewer_sk", ("old_viewer_sk", "viewer_age_group", "viewer_county", "viewer_category")),
}
FACT = ("doc_id", *KEY_TRIPLE, "edition_year", "vote", "cost", "vote_mode")


@dataclass(frozen=True)
class ImportedStar:
    """The stored tables of one import."""

    facts: DataFrame
    dimensions: dict[str, DataFrame]
    quarantine: DataFrame


def first_problem(editions: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with a ``reason`` where a document cannot become a fact."""
    known = editions.select(F.col("edition_year").alias("_known")).where("_known is not null").distinct()
    # A real date, written in full: anything else changes when it is written back.
    day = F.try_to_date("vote_date", "yyyy-MM-dd")
    real = F.coalesce(F.date_format(day, "yyyy-MM-dd") == F.col("vote_date"), F.lit(False))
    reason = (F.when(F.col("old_viewer_sk").isNull(), "no_viewer").when(F.col("participant_name").isNull(), "no_participant")
              .when(F.col("_known").isNull(), "unknown_edition").when(~real, "no_date"))
    return rows.join(known, F.col("edition_year") == F.col("_known"), "left").withColumn("reason", reason).drop("_known")


def import_documents(documents: DataFrame, editions: DataFrame, location: str) -> ImportedStar:
    """Split typed ``documents`` into three dimensions, facts and a quarantine,
    all stored under ``location``; a rerun replaces them.

    Attributes compare exactly, and NULL equals NULL.  Keys are 1..N by the
    attributes in order, NULLs first.  Documents that share all three keys have
    no fact, as none of them can be told to be the right one.
    """
    spark = documents.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        refresh_table(rows, path_join(location, name))
        return spark.read.schema(rows.schema).parquet(path_join(location, name))

    judged = first_problem(editions, conform(documents, RENAMED, DOCUMENT_ROW))
    keyed, dimensions = judged, {}
    for name, (key, attributes) in DIMENSIONS.items():
        found = members(judged.where("reason is null"), attributes)
        dimensions[name] = stored(add_surrogate_key(found, key, attributes).select(key, *attributes), name)
        match = dimensions[name].select(key, *[F.col(a).alias(f"_{a}") for a in attributes])
        same = [F.col(a).eqNullSafe(F.col(f"_{a}")) for a in attributes]
        keyed = keyed.join(match, [F.col("reason").isNull(), *same], "left").drop(*[f"_{a}" for a in attributes])

    keyed = stored(keyed, "keyed_documents")
    repeated = keyed.where("reason is null").groupBy(*KEY_TRIPLE).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    final = keyed.join(repeated, list(KEY_TRIPLE), "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("_n").isNotNull(), "repeated_key")))
    return ImportedStar(stored(final.where("reason is null").select(*FACT), "fact_vote"), dimensions,
                        stored(final.where("reason is not null").select(*DOCUMENT_ROW.fieldNames(), "reason"), "quarantine"))
