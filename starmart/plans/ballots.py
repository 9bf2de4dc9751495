"""Audits and views of the raw ballot feed, computed without the star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.columns import micros_between, utc_hour, whole_seconds
from starmart.functions.tariff import vote_cost
from starmart.operators.checks import ambiguous_keys, key_violations, too_long, unknown_values
from starmart.operators.versions import latest_versions
from starmart.plans import voting
from starmart.runtime import ensure_checkpoint_dir, lookup_side
from starmart.sources.tables import RawTables

# The order that decides which copy of a vote message is current: received
# last, then cast last, then the greatest of the remaining fields in this order.
VERSION_ORDER = ("received_at", "cast_at", "vote", "vote_mode", "participant_name",
                 "vote_category", "vote_date", "edition_year", "viewer_id")

STAGED_VOTE_KEY = ("viewer_id", "vote_date", "participant_name", "vote_category")

LATE_AFTER_SECONDS = 3600

# Hashes of repeated keys that are broadcast at most (8 bytes each).
MOST_REPEATED = 1_000_000


def latest_ballot_versions(ballots: DataFrame) -> DataFrame:
    """One row per ballot_id: its current version (see :data:`VERSION_ORDER`)."""
    return latest_versions(ballots.select(*voting.BALLOT_COLUMNS), "ballot_id", VERSION_ORDER)


def ballot_key_violations(ballots: DataFrame) -> DataFrame:
    """Staged-vote key values that repeat or have a NULL part."""
    return key_violations(ballots, list(STAGED_VOTE_KEY))


def performer_name_violations(performers: DataFrame) -> DataFrame:
    """Registered names that repeat (or are NULL), with their distinct counties."""
    return (performers.groupBy("participant_name")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("county_id").alias("county_count"))
            .where((F.col("row_count") > 1) | F.col("participant_name").isNull())
            .select("participant_name", "row_count", F.col("county_count").cast("long")))


def unknown_references(raw: RawTables) -> DataFrame:
    """Id values of the raw tables that point at no row of the table they name."""
    checks = [
        unknown_values(raw.ballots, "viewer_id", raw.audience, "viewer_id", "ballots.viewer_id"),
        unknown_values(raw.ballots, "edition_year", raw.editions, "edition_year",
                       "ballots.edition_year"),
        unknown_values(raw.performers, "county_id", raw.counties, "county_id",
                       "performers.county_id"),
        unknown_values(raw.audience, "county_id", raw.counties, "county_id", "audience.county_id"),
        unknown_values(raw.editions, "host_county_id", raw.counties, "county_id",
                       "editions.host_county_id"),
        unknown_values(raw.audience, "age_group_id", raw.age_bands, "age_group_id",
                       "audience.age_group_id"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def ambiguous_participant_names(raw: RawTables) -> DataFrame:
    """Names used by ballots that match two or more participant members."""
    return ambiguous_keys(raw.ballots.select("participant_name"), voting.participant_rows(raw),
                          "participant_name").select("participant_name", "member_count",
                                                     "ballot_rows")


def ambiguous_vote_dates(raw: RawTables) -> DataFrame:
    """Vote dates used by ballots that belong to two or more time members."""
    members = voting.time_members(raw).where(F.col("vote_date").isNotNull())
    return ambiguous_keys(raw.ballots.select("vote_date"), members, "vote_date"
                          ).select("vote_date", "member_count", "ballot_rows")


def ambiguous_viewer_ids(raw: RawTables) -> DataFrame:
    """Viewer ids used by ballots that match several viewer members when
    looked up by id alone (one member per category they voted in)."""
    return ambiguous_keys(raw.ballots.select("viewer_id"), voting.viewer_members(raw),
                          "viewer_id").select("viewer_id", "member_count", "ballot_rows")


# Declared widths of the raw text columns that feed warehouse columns.
RAW_WIDTHS = {
    "ballots": {"vote_mode": 10, "participant_name": 255},
    "performers": {"participant_name": 255},
    "counties": {"county_name": 50},
    "age_bands": {"age_group_desc": 50},
}


def width_violations(raw: RawTables) -> DataFrame:
    """Text values longer than the warehouse column that will hold them."""
    frames = {"ballots": raw.ballots, "performers": raw.performers,
              "counties": raw.counties, "age_bands": raw.age_bands}
    parts = [too_long(frames[t], widths, table=t) for t, widths in RAW_WIDTHS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def price_ballots(ballots: DataFrame, lenient_modes: bool = False) -> DataFrame:
    """Every ballot row with its tariff price."""
    return ballots.select("ballot_id", "received_at", "edition_year", "vote_category",
                          "vote_mode", vote_cost(lenient_modes).alias("cost"))


def unpriced_ballots(ballots: DataFrame) -> DataFrame:
    """Ballot rows the tariff gives no price, per edition, category and mode."""
    return (ballots.where(vote_cost().isNull())
            .groupBy("edition_year", "vote_category", "vote_mode")
            .agg(F.count(F.lit(1)).alias("ballot_rows")))


def resent_ballot_audit(ballots: DataFrame) -> DataFrame:
    """Ballot ids delivered more than once, how many distinct versions the
    copies carry (NULLs equal) and when they arrived."""
    version = F.struct(*[F.col(c) for c in ("viewer_id", "edition_year", "vote_date",
                                             "participant_name", "vote_category", "vote_mode",
                                             "vote", "cast_at")])
    return (ballots.groupBy("ballot_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(version).alias("versions"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"))
            .where(F.col("copies") >= 2)
            .select("ballot_id", "copies", F.col("versions").cast("long"),
                    "first_received", "last_received"))


def late_ballot_report(ballots: DataFrame) -> DataFrame:
    """Per edition: ballots, those received over an hour after casting, the
    share, and the worst delay in whole seconds."""
    delay = micros_between("cast_at", "received_at")
    late = delay > F.lit(LATE_AFTER_SECONDS * 1_000_000)
    return (ballots.groupBy("edition_year")
            .agg(F.count(F.lit(1)).alias("ballot_rows"),
                 F.count(F.when(late, F.lit(1))).alias("late_rows"),
                 F.max(delay).alias("_max_delay"))
            .select("edition_year", "ballot_rows", "late_rows",
                    (F.col("late_rows") / F.col("ballot_rows")).alias("late_share"),
                    whole_seconds("_max_delay").alias("max_delay_seconds")))


def repeat_voting_days(ballots: DataFrame) -> DataFrame:
    """(viewer, day, act, category) groups holding two or more distinct ballot ids.

    Most groups hold one.  Those with different ids are found by the hash of
    their key first, in few bytes a ballot, and only their ballots are counted.
    Groups whose hashes collide are counted too, each on its own.
    """
    key = list(STAGED_VOTE_KEY)
    present = F.lit(True)
    for k in key:
        present = present & F.col(k).isNotNull()
    hashed = ballots.where(present).select(*key, "ballot_id", F.xxhash64(*key).alias("_hash"))
    ensure_checkpoint_dir(ballots.sparkSession)
    repeated = (hashed.groupBy("_hash").agg(F.min("ballot_id").alias("_first"), F.max("ballot_id").alias("_last"))
                .where(F.col("_first") < F.col("_last")).select("_hash").checkpoint(eager=True))
    return (hashed.join(lookup_side(repeated, MOST_REPEATED), "_hash", "left_semi").groupBy(*key)
            .agg(F.count_distinct("ballot_id").alias("ballots"))
            .where(F.col("ballots") >= 2)
            .select(*key, F.col("ballots").cast("long")))


def hourly_vote_profile(current: DataFrame) -> DataFrame:
    """Current vote messages by UTC hour of casting and voting mode."""
    return (current.groupBy(utc_hour("cast_at").alias("hour"), "vote_mode")
            .agg(F.count(F.lit(1)).alias("ballots")))
