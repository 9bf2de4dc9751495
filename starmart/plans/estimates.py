"""Cheap estimates over the raw vote feed, and graph analyses of voting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.graph import bipartite_components

# Relative standard deviation asked of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def distinct_viewers_by_edition(ballots: DataFrame) -> DataFrame:
    """Estimated distinct voters per edition (NULL edition its own group)."""
    return (ballots.where(F.col("viewer_id").isNotNull()).groupBy("edition_year")
            .agg(F.approx_count_distinct("viewer_id", DISTINCT_RSD).cast("long")
                 .alias("est_viewers")))


def distinct_viewers_per_participant(ballots: DataFrame) -> DataFrame:
    """Estimated distinct supporters per participant name as written."""
    return (ballots.where(F.col("viewer_id").isNotNull() & F.col("participant_name").isNotNull())
            .groupBy("participant_name")
            .agg(F.approx_count_distinct("viewer_id", DISTINCT_RSD).cast("long")
                 .alias("est_supporters")))


def votes_per_viewer_quantiles(ballots: DataFrame) -> DataFrame:
    """Approximate quantiles, per edition, of each viewer's distinct messages."""
    per_viewer = (ballots.where(F.col("viewer_id").isNotNull() & F.col("edition_year").isNotNull())
                  .groupBy("edition_year", "viewer_id")
                  .agg(F.count_distinct("ballot_id").alias("n")))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    per_edition = per_viewer.groupBy("edition_year").agg(
        F.percentile_approx("n", qs, QUANTILE_ACCURACY).alias("_values"))
    return per_edition.select(
        "edition_year",
        F.posexplode("_values").alias("_i", "value"),
    ).select("edition_year", qs[F.col("_i")].alias("q"), F.col("value").cast("long"))


def heavy_hitter_participants(ballots: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Per edition, names drawing at least ``min_share`` of distinct messages.

    Counts are exact distinct counts, computed in two grouped passes that
    aggregate before shuffling, so they are well inside any approximation
    bound and cost one shuffle of the (edition, name, id) triples.
    """
    rows = ballots.where(F.col("edition_year").isNotNull() & F.col("participant_name").isNotNull())
    per_name = (rows.groupBy("edition_year", "participant_name")
                .agg(F.count_distinct("ballot_id").alias("est_ballots")))
    per_edition = rows.groupBy("edition_year").agg(F.count_distinct("ballot_id").alias("_total"))
    return (per_name.join(per_edition, "edition_year")
            .where(F.col("est_ballots") >= F.lit(min_share) * F.col("_total"))
            .select("edition_year", "participant_name", F.col("est_ballots").cast("long")))


def vote_ring_components(ballots: DataFrame, min_ballots: int = 20) -> DataFrame:
    """Viewers tied together by heavy repeated voting for the same acts.

    An edge joins a viewer and a name when the viewer sent at least
    ``min_ballots`` distinct messages naming it.  Returns one row per viewer
    of a connected component with two or more viewers: its component (the
    least viewer id in it) and the component's viewer and act counts.
    """
    edges = (ballots.where(F.col("viewer_id").isNotNull() & F.col("participant_name").isNotNull())
             .groupBy("viewer_id", "participant_name")
             .agg(F.count_distinct("ballot_id").alias("_n"))
             .where(F.col("_n") >= min_ballots)
             .select("viewer_id", "participant_name"))
    labels = bipartite_components(edges, "viewer_id", "participant_name")
    acts = (edges.join(labels, "viewer_id").groupBy("component")
            .agg(F.count_distinct("participant_name").alias("acts")))
    viewers = labels.groupBy("component").agg(F.count(F.lit(1)).alias("viewers"))
    return (labels.join(viewers.where(F.col("viewers") >= 2), "component")
            .join(acts, "component")
            .select("viewer_id", F.col("component").alias("component_id"),
                    F.col("viewers").cast("long"), F.col("acts").cast("long")))


def sampled_income(facts_with_county: DataFrame, fraction: float = 0.1, seed: int = 17
                   ) -> DataFrame:
    """Income per edition and viewer county estimated from a Bernoulli
    sample of facts: the sample's income scaled by 1/fraction, with the
    sampled fact count and a standard error of the estimate."""
    sample = facts_with_county.sample(withReplacement=False, fraction=fraction, seed=seed)
    cost = F.coalesce(F.col("cost").cast("double"), F.lit(0.0))
    return (sample.groupBy("edition_year", "viewer_county")
            .agg(F.count(F.lit(1)).alias("sampled_facts"),
                 (F.sum(cost) / F.lit(fraction)).alias("est_income"),
                 (F.sqrt(F.sum(cost * cost) * F.lit((1 - fraction) / (fraction * fraction))))
                 .alias("std_error")))
