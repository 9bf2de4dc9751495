"""Suggestions for act names on ballots that no act is registered under."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import lenient_form
from starmart.operators.similar import within_edits


def suggest_act_names(ballots: DataFrame, performers: DataFrame, max_edits: int = 2) -> DataFrame:
    """For each name on ``ballots`` that equals no registered one, the registered
    names with the fewest edits, if these are at most ``max_edits``.

    Case, accents and outer spaces do not count as edits.  Equally near names all
    stay, for an editor to choose from; a name without any keeps one row with
    NULL.  ``ballots`` counts the vote messages that carry the name as written.
    """
    registered = performers.select("participant_name").distinct()
    unknown = (ballots.where(F.col("participant_name").isNotNull()).join(registered, "participant_name", "left_anti")
               .groupBy("participant_name").agg(F.countDistinct("ballot_id").alias("ballots"))
               .withColumn("left", lenient_form("participant_name")))
    acts = registered.select(F.col("participant_name").alias("suggestion"), lenient_form("participant_name").alias("right"))
    near = within_edits(unknown.select("left"), acts.select("right"), max_edits)
    fewest = near.groupBy("left").agg(F.min("edits").alias("edits"))
    best = near.join(fewest, ["left", "edits"]).join(acts, "right").select("left", "suggestion", "edits")
    return unknown.join(best, "left", "left").select("participant_name", "suggestion", "edits", "ballots")
