"""The audience-voting data mart: dimensions, the fact load and the star build.

Grain and rules:

* participant dimension -- one row per registered act with a known county
  (repeated names stay separate rows), keyed by (name, county name);
* time dimension -- distinct (edition, vote date) of ballots from editions on
  record, keyed by (edition, date);
* viewer dimension -- one row per (viewer, vote category) of voting viewers
  with a known age band and county, keyed by (viewer id, category);
* fact -- one row per ballot whose participant (by name), time (by vote date
  alone) and viewer (by id and category) each resolve to exactly one member,
  whose text fits the warehouse widths and whose key triple is not shared.
  Every other ballot row is quarantined with the first failing check.

All keys are gap-free 1..N in ascending natural-key order, NULLs first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.tariff import category_label, vote_cost
from starmart.operators.keys import add_surrogate_key, lookup_key
from starmart.operators.star import Dimension, Star
from starmart.operators.transform import enrich, members, present_in
from starmart.sources import schemas
from starmart.sources.tables import RawTables, refresh_table

# The integrity checks of the fact load, in the order a ballot is tested.
CHECKS = (
    "unresolved_participant",
    "ambiguous_participant",
    "unresolved_time",
    "ambiguous_time",
    "unresolved_viewer",
    "too_long",
    "repeated_key",
)

LOADED = "loaded"
KEY_TRIPLE = ("participant_sk", "viewer_sk", "time_sk")
BALLOT_COLUMNS = [f.name for f in schemas.BALLOTS.fields]
FACT_COLUMNS = [f.name for f in schemas.FACT_VOTE.fields]


# --------------------------------------------------------------------------
# Dimensions
# --------------------------------------------------------------------------

def participant_rows(raw: RawTables) -> DataFrame:
    """Registered acts with their home county name; unknown counties drop out."""
    counties = raw.counties.select("county_id", F.col("county_name").alias("participant_county"))
    return (enrich(raw.performers.select("participant_name", "county_id"),
                   [(counties, "county_id")])
            .select("participant_name", "participant_county"))


def dim_participant(raw: RawTables) -> DataFrame:
    keyed = add_surrogate_key(participant_rows(raw), "participant_sk",
                              ["participant_name", "participant_county"])
    return keyed.select(*[f.name for f in schemas.DIM_PARTICIPANT.fields])


def time_members(raw: RawTables) -> DataFrame:
    """Distinct (edition_year, vote_date) of ballots from editions on record."""
    return present_in(members(raw.ballots, ["edition_year", "vote_date"]), raw.editions,
                      "edition_year")


def dim_time(raw: RawTables) -> DataFrame:
    keyed = add_surrogate_key(time_members(raw), "time_sk", ["edition_year", "vote_date"])
    return keyed.select(*[f.name for f in schemas.DIM_TIME.fields])


def viewer_members(raw: RawTables) -> DataFrame:
    """Distinct (viewer, category) of ballots whose viewer has a known age
    band and county, with the labels the dimension publishes."""
    voted = members(raw.ballots.where(F.col("viewer_id").isNotNull()),
                    ["viewer_id", "vote_category"])
    ages = raw.age_bands.select("age_group_id", F.col("age_group_desc").alias("viewer_age_group"))
    counties = raw.counties.select("county_id", F.col("county_name").alias("viewer_county"))
    return (enrich(voted, [(raw.audience.select("viewer_id", "age_group_id", "county_id"),
                            "viewer_id"),
                           (ages, "age_group_id"),
                           (counties, "county_id")])
            .select("viewer_id", "vote_category", "viewer_age_group", "viewer_county",
                    category_label("vote_category").alias("viewer_category")))


def stage_viewer(raw: RawTables) -> DataFrame:
    """The viewer dimension with the natural key (viewer_id, vote_category)."""
    keyed = add_surrogate_key(viewer_members(raw), "viewer_sk", ["viewer_id", "vote_category"])
    return keyed.select(*[f.name for f in schemas.STAGE_VIEWER.fields])


def publish_viewer(staged: DataFrame) -> DataFrame:
    """The published viewer dimension, without the natural key."""
    return staged.select(*[f.name for f in schemas.DIM_VIEWER.fields])


# --------------------------------------------------------------------------
# Fact load
# --------------------------------------------------------------------------

def resolve_ballots(ballots: DataFrame, participants: DataFrame, times: DataFrame,
                    viewers: DataFrame) -> DataFrame:
    """Every ballot row with its three key lookups, the per-check flags of
    the lookups and widths, and its tariff price.

    The lookup sides have one row per natural key.  Small ones are broadcast;
    a large viewer dimension is instead joined by shuffle.
    """
    b = ballots.select(*BALLOT_COLUMNS)
    b = lookup_key(b, participants.select("participant_name", "participant_sk"),
                   "participant_name", "participant_sk", status="_p")
    b = lookup_key(b, times.select("vote_date", "time_sk",
                                   F.col("edition_year").alias("member_year")),
                   "vote_date", "time_sk", status="_t", carry=["member_year"])
    b = lookup_key(b, viewers.select("viewer_id", "vote_category", "viewer_sk"),
                   ["viewer_id", "vote_category"], "viewer_sk", status="_v", unique=True)
    too_long = (F.coalesce(F.char_length("vote_mode") > schemas.WIDTHS["vote_mode"], F.lit(False))
                | F.coalesce(F.char_length("participant_name") > schemas.WIDTHS["participant_name"],
                             F.lit(False)))
    resolved = ((F.col("_p") == "resolved") & (F.col("_t") == "resolved")
                & (F.col("_v") == "resolved"))
    return b.withColumns({
        "flag_unresolved_participant": F.col("_p") == "unresolved",
        "flag_ambiguous_participant": F.col("_p") == "ambiguous",
        "flag_unresolved_time": F.col("_t") == "unresolved",
        "flag_ambiguous_time": F.col("_t") == "ambiguous",
        "flag_unresolved_viewer": F.col("_v") == "unresolved",
        "flag_too_long": too_long,
        "_resolved": resolved,
        "cost": vote_cost(),
    }).drop("_p", "_t", "_v")


def classify_resolved(resolved: DataFrame) -> DataFrame:
    """Add the repeated-key check and the outcome to resolved ballots.

    ``flag_repeated_key`` marks rows that resolve all three keys and share
    their key triple with another such row.  ``outcome`` is ``'loaded'`` or
    the first failing check; for it, only rows that also pass the width
    check compete for a triple.

    Ballots with one triple have one viewer and category too.  With these in
    the grouping, rows that the viewer lookup has shuffled stay where they are.
    """
    triple = Window.partitionBy("viewer_id", "vote_category", *KEY_TRIPLE)
    b = resolved.withColumns({
        "_n_all": F.count(F.when(F.col("_resolved"), F.lit(1))).over(triple),
        "_n_clean": F.count(F.when(F.col("_resolved") & ~F.col("flag_too_long"), F.lit(1))).over(triple),
    })
    first_failure = None
    for check in CHECKS[:-1]:
        cond = F.col(f"flag_{check}")
        first_failure = (F.when(cond, F.lit(check)) if first_failure is None
                         else first_failure.when(cond, F.lit(check)))
    first_failure = first_failure.when(F.col("_n_clean") > 1, F.lit("repeated_key"))
    return (b.withColumns({
        "flag_repeated_key": F.col("_resolved") & (F.col("_n_all") > 1),
        "outcome": first_failure.otherwise(F.lit(LOADED)),
    }).drop("_resolved", "_n_all", "_n_clean"))


def store_classified(ballots: DataFrame, participants: DataFrame, times: DataFrame,
                     viewers: DataFrame, location: str, partition_by: Sequence[str] = (),
                     also: Mapping[str, Column] | None = None) -> DataFrame:
    """Resolve, price and check every ballot row (see :func:`resolve_ballots`
    and :func:`classify_resolved`), and store the result once in ``location``.

    The fact, the quarantine and the counts are all read from these rows, each
    with only its own columns.  The lookups run once, and the ballots are
    shuffled once.
    """
    spark = ballots.sparkSession
    classified = classify_resolved(resolve_ballots(ballots, participants, times, viewers))
    rows = classified.select(*BALLOT_COLUMNS, *KEY_TRIPLE, "member_year", "cost", "outcome").withColumns(also or {})
    refresh_table(rows, f"{location}/ballots", partition_by=partition_by)
    return spark.read.schema(rows.schema).parquet(f"{location}/ballots")


def facts_of(classified: DataFrame) -> DataFrame:
    """The loaded rows of classified ballots, in the fact schema."""
    return (classified.where(F.col("outcome") == LOADED)
            .select("participant_sk", "viewer_sk", "time_sk",
                    F.col("member_year").alias("edition_year"), "vote", "cost", "vote_mode"))


def quarantine_of(classified: DataFrame) -> DataFrame:
    """The rejected ballot rows with their reason."""
    return (classified.where(F.col("outcome") != LOADED)
            .select(*BALLOT_COLUMNS, F.col("outcome").alias("reason")))


def load_summary(classified: DataFrame) -> DataFrame:
    """Per ballot edition year (possibly NULL) and outcome, the ballot rows."""
    return (classified.groupBy("edition_year", "outcome")
            .agg(F.count(F.lit(1)).alias("ballot_rows")))


def check_counts(classified: DataFrame) -> DataFrame:
    """Seven rows (check_name, flagged_rows), one per check; a row may be
    counted under several checks."""
    counts = classified.agg(*[
        F.count(F.when(F.col(f"flag_{c}"), F.lit(1))).alias(c) for c in CHECKS])
    return (counts.unpivot([], list(CHECKS), "check_name", "flagged_rows")
            .select("check_name", F.col("flagged_rows").cast("long")))


# --------------------------------------------------------------------------
# Star access
# --------------------------------------------------------------------------

@dataclass(frozen=True)
class StarTables:
    """Locations of one build of the star: a folder of its own, and tables
    taken over from an earlier attempt at the same build."""

    root: str
    taken_over: dict[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return self.taken_over.get(name) or f"{self.root.rstrip('/')}/{name}"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        schema = {
            "dim_participant": schemas.DIM_PARTICIPANT,
            "dim_time": schemas.DIM_TIME,
            "dim_viewer": schemas.DIM_VIEWER,
            "stage_viewer": schemas.STAGE_VIEWER,
            "fact_vote": schemas.FACT_VOTE,
        }.get(name)
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def star(self, spark: SparkSession, staged_viewer: bool = True) -> Star:
        """The stored fact with its dimensions.  With ``staged_viewer`` the
        viewer dimension carries viewer_id and vote_category too."""
        return Star(
            fact=self.read(spark, "fact_vote"),
            dimensions={
                "participant": Dimension(self.read(spark, "dim_participant"), "participant_sk"),
                "viewer": Dimension(self.read(spark, "stage_viewer" if staged_viewer
                                              else "dim_viewer"), "viewer_sk"),
                "time": Dimension(self.read(spark, "dim_time"), "time_sk"),
            },
        )
