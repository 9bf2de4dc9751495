"""Reports and analyses over the star.

Every report takes a :class:`~starmart.operators.star.Star` whose fact
carries ``edition_year`` (the time member's year, also the fact's partition
column), so edition filters prune partitions and most reports never join the
time dimension.  Grouped counts are computed over the fact first and joined
to dimensions afterwards (see ``Star.aggregate``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.columns import money
from starmart.operators.star import Star
from starmart.operators.transform import same_value

AUDIENCE = "audience"
JURY = "experts jury"


def votes_by_demographic(star: Star) -> DataFrame:
    """R1: per edition, age group and viewer county, the number of non-NULL votes."""
    return star.aggregate(
        ["edition_year", "viewer_age_group", "viewer_county"],
        {"vote_count": ("count", "vote")},
    ).select("edition_year", "viewer_age_group", "viewer_county", "vote_count")


def home_county_votes(star: Star, year: int = 2022, audience_only: bool = False) -> DataFrame:
    """R2: per participant, one edition's votes cast by viewers living in the
    participant's own county (NULL counties never match).

    By default every category counts, as the original query did; with
    ``audience_only`` only audience votes count, as its question asked.
    """
    where = same_value("participant_county", "viewer_county")
    columns = ["participant_county", "viewer_county"]
    if audience_only:
        where = where & (F.col("viewer_category") == AUDIENCE)
        columns.append("viewer_category")
    return star.aggregate(
        ["participant_name"],
        {"participant_county": ("min", "participant_county"), "vote_count": ("count", "vote")},
        fact_where=F.col("edition_year") == year,
        where=where, where_columns=columns,
    ).select("participant_name", "participant_county", "vote_count")


def income_by_county(star: Star, years: Sequence[int] = (2013, 2019),
                     audience_only: bool = False) -> DataFrame:
    """R3: income per edition, viewer county and category in ``years``,
    rounded half up to cents; NULL when no vote in the group is priced."""
    where = F.col("viewer_category") == AUDIENCE if audience_only else None
    return star.aggregate(
        ["edition_year", "viewer_county", "viewer_category"],
        {"income": ("sum", "cost")},
        fact_where=F.col("edition_year").isin(list(years)),
        where=where, where_columns=["viewer_category"] if audience_only else (),
    ).select("edition_year", "viewer_county", "viewer_category", money("income").alias("income"))


def participant_leaderboard(star: Star, top: int = 10) -> DataFrame:
    """Per edition, the ``top`` participants by audience votes (ties by name)."""
    counts = star.aggregate(
        ["edition_year", "participant_name"], {"vote_count": ("count", "vote")},
        where=F.col("viewer_category") == AUDIENCE, where_columns=["viewer_category"])
    order = Window.partitionBy("edition_year").orderBy(F.col("vote_count").desc(),
                                                       F.col("participant_name").asc())
    return (counts.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("edition_year", F.col("rank").cast("int"), "participant_name", "vote_count"))


def vote_mode_share(star: Star) -> DataFrame:
    """Per edition and voting mode, the facts and their share of the edition."""
    counts = (star.fact.groupBy("edition_year", "vote_mode")
              .agg(F.count(F.lit(1)).alias("fact_count")))
    edition = Window.partitionBy("edition_year")
    return counts.select("edition_year", "vote_mode", "fact_count",
                         (F.col("fact_count") / F.sum("fact_count").over(edition)).alias("share"))


def daily_running_totals(star: Star) -> DataFrame:
    """Per edition and vote date: facts, income and their running totals."""
    daily = star.aggregate(["edition_year", "vote_date"],
                           {"fact_count": ("count", "*"), "income": ("sum", "cost")})
    upto = (Window.partitionBy("edition_year").orderBy("vote_date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select(
        "edition_year", "vote_date", "fact_count",
        money("income").alias("income"),
        F.sum("fact_count").over(upto).cast("long").alias("cumulative_facts"),
        money(F.coalesce(F.sum("income").over(upto), F.lit(0))).alias("cumulative_income"),
    )


def viewer_activity(star: Star) -> DataFrame:
    """Per voter (both categories): facts, editions, first and last vote
    date and spend."""
    return star.aggregate(
        ["viewer_id"],
        {"fact_count": ("count", "*"), "editions": ("count_distinct", "edition_year"),
         "first_vote_date": ("min", "vote_date"), "last_vote_date": ("max", "vote_date"),
         "spend": ("sum", "cost")},
    ).select("viewer_id", "fact_count", F.col("editions").cast("long"), "first_vote_date",
             "last_vote_date", money("spend").alias("spend"))


def county_vote_flows(star: Star) -> DataFrame:
    """Per edition, non-NULL votes from each viewer county to participants
    of each county."""
    return star.aggregate(["edition_year", "viewer_county", "participant_county"],
                          {"vote_count": ("count", "vote")}
                          ).select("edition_year", "viewer_county", "participant_county",
                                   "vote_count")


def home_bias(star: Star) -> DataFrame:
    """Per edition and viewer county, the share of facts going to
    participants from the viewer's own county."""
    flows = star.aggregate(["edition_year", "viewer_county", "participant_county"],
                           {"fact_count": ("count", "*")})
    home = F.col("participant_county") == F.col("viewer_county")
    return (flows.groupBy("edition_year", "viewer_county")
            .agg(F.sum("fact_count").cast("long").alias("fact_count"),
                 F.coalesce(F.sum(F.when(home, F.col("fact_count"))), F.lit(0))
                 .cast("long").alias("home_facts"))
            .withColumn("home_share", F.col("home_facts") / F.col("fact_count")))


def jury_audience_ranks(star: Star) -> DataFrame:
    """Per edition and participant: audience and jury points, their ranks
    (shared ranks skip: 1, 2, 2, 4) and the gap between the ranks."""
    points = star.aggregate(["edition_year", "participant_name", "viewer_category"],
                            {"points": ("sum", "vote")})
    per = (points.groupBy("edition_year", "participant_name")
           .agg(F.coalesce(F.sum(F.when(F.col("viewer_category") == AUDIENCE, F.col("points"))),
                           F.lit(0)).cast("long").alias("audience_points"),
                F.coalesce(F.sum(F.when(F.col("viewer_category") == JURY, F.col("points"))),
                           F.lit(0)).cast("long").alias("jury_points")))
    edition = Window.partitionBy("edition_year")
    ranked = per.select(
        "*",
        F.rank().over(edition.orderBy(F.col("audience_points").desc())).alias("audience_rank"),
        F.rank().over(edition.orderBy(F.col("jury_points").desc())).alias("jury_rank"),
    )
    return ranked.select("edition_year", "participant_name", "audience_points", "jury_points",
                         F.col("audience_rank").cast("int"), F.col("jury_rank").cast("int"),
                         (F.col("audience_rank") - F.col("jury_rank")).cast("int").alias("rank_gap"))


def income_rollup(star: Star) -> DataFrame:
    """Income and facts per (edition, county, category) with subtotals per
    (edition, county), per edition and a grand total; ``level`` tells the
    grouping depth (3 to 0), so a real NULL group stays distinguishable."""
    base = star.aggregate(["edition_year", "viewer_county", "viewer_category"],
                          {"fact_count": ("count", "*"), "income": ("sum", "cost")})
    rolled = (base.rollup("edition_year", "viewer_county", "viewer_category")
              .agg(F.sum("fact_count").cast("long").alias("fact_count"),
                   F.sum("income").alias("income"),
                   F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0))
    return rolled.select(level.cast("int").alias("level"), "edition_year", "viewer_county",
                         "viewer_category", "fact_count", money("income").alias("income"))


def age_group_favourites(star: Star) -> DataFrame:
    """Per edition and age group, the participant with most non-NULL votes
    (ties to the smallest name)."""
    counts = star.aggregate(["edition_year", "viewer_age_group", "participant_name"],
                            {"vote_count": ("count", "vote")})
    order = Window.partitionBy("edition_year", "viewer_age_group").orderBy(
        F.col("vote_count").desc(), F.col("participant_name").asc())
    return (counts.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
            .select("edition_year", "viewer_age_group", "participant_name", "vote_count"))


def _voter_editions(star: Star) -> DataFrame:
    """Distinct (viewer_id, edition_year) of the facts."""
    return star.aggregate(["viewer_id", "edition_year"], {"_facts": ("count", "*")}
                          ).select("viewer_id", "edition_year")


def first_time_voters(star: Star) -> DataFrame:
    """Per edition: distinct voters and those with no fact in an earlier edition."""
    # A viewer has at most one row per edition, so this window is bounded by
    # the number of editions.
    first = F.min("edition_year").over(Window.partitionBy("viewer_id"))
    pairs = _voter_editions(star).withColumn("_first", first)
    return (pairs.groupBy("edition_year")
            .agg(F.count(F.lit(1)).alias("voters"),
                 F.count(F.when(F.col("_first") == F.col("edition_year"), F.lit(1)))
                 .alias("first_time_voters")))


def viewer_retention(star: Star) -> DataFrame:
    """Per edition Y: distinct voters, those who also voted in Y+1, and the ratio."""
    nxt = F.lead("edition_year").over(Window.partitionBy("viewer_id").orderBy("edition_year"))
    pairs = _voter_editions(star).withColumn("_next", nxt)
    return (pairs.groupBy("edition_year")
            .agg(F.count(F.lit(1)).alias("voters"),
                 F.count(F.when(F.col("_next") == F.col("edition_year") + 1, F.lit(1)))
                 .alias("returning"))
            .withColumn("retention", F.col("returning") / F.col("voters")))


def income_by_mode(star: Star) -> DataFrame:
    """Per edition and voting mode: priced and unpriced facts and income."""
    return (star.fact.groupBy("edition_year", "vote_mode")
            .agg(F.count("cost").alias("priced_facts"),
                 F.count(F.when(F.col("cost").isNull(), F.lit(1))).alias("unpriced_facts"),
                 money(F.sum("cost")).alias("income")))


def participant_vote_stats(star: Star) -> DataFrame:
    """Per participant: facts, non-NULL votes, mean vote, distinct
    supporters and editions.

    Supporters are counted on their own, from distinct pairs of keys.  Two
    distinct counts in one aggregation would hold every fact three times.
    """
    stats = star.aggregate(
        ["participant_name"],
        {"fact_count": ("count", "*"), "vote_count": ("count", "vote"),
         "_vote_sum": ("sum", "vote"), "editions": ("count_distinct", "edition_year")})
    supporters = star.aggregate(["participant_name"], {"supporters": ("count_distinct", "viewer_id")})
    return stats.join(supporters, "participant_name").select(
        "participant_name", "fact_count", "vote_count",
        (F.col("_vote_sum") / F.col("vote_count")).cast("double").alias("mean_vote"),
        F.col("supporters").cast("long"), F.col("editions").cast("long"))


def popularity_trend(star: Star, min_editions: int = 3) -> DataFrame:
    """Least-squares line of each participant's facts per edition, for
    participants with facts in at least ``min_editions`` editions."""
    points = star.aggregate(["participant_name", "edition_year"], {"y": ("count", "*")})
    x, y = F.col("edition_year").cast("long"), F.col("y").cast("long")
    sums = (points.groupBy("participant_name")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
                 F.sum(x * x).alias("sxx"), F.sum(x * y).alias("sxy"), F.sum(y * y).alias("syy"))
            .where(F.col("n") >= min_editions))
    # Centred sums in exact integer arithmetic: n*Sxx - Sx^2 and so on.
    n = F.col("n")
    dxx = (n * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double")
    dxy = (n * F.col("sxy") - F.col("sx") * F.col("sy")).cast("double")
    dyy = (n * F.col("syy") - F.col("sy") * F.col("sy")).cast("double")
    slope = dxy / dxx
    intercept = (F.col("sy").cast("double") - slope * F.col("sx").cast("double")) / n
    r2 = F.when(dyy == 0, F.lit(1.0)).otherwise((dxy * dxy) / (dxx * dyy))
    return sums.select("participant_name", F.col("n").cast("long").alias("editions"),
                       slope.alias("slope"), intercept.alias("intercept"), r2.alias("r2"))
