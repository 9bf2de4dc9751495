"""Runnable jobs: each takes a session and the folder holding the raw tables
(``<input_dir>/<table>.parquet``) and returns its result as a DataFrame.

Stored tables go under the session's output root (see
:func:`starmart.runtime.output_root`), in a folder named by the exact input
files, so a rerun on the same input replaces or reuses its own output and
different inputs never collide.  Jobs that need the star use the published
build of the same input, building it first when there is none.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators import graph
from starmart.operators.checks import orphans
from starmart.plans import ballots as ballot_plans
from starmart.plans import arrivals, behaviour, corrections, docimport, docstore, estimates, names, reports, votes, voting
from starmart.plans.build import build_star as run_star_build
from starmart.plans.build import ensure_star, published_build, star_snapshot
from starmart.plans.strict import strict_fact_load
from starmart.runtime import (STORAGE_FORMAT, ensure_checkpoint_dir, output_root, path_join)
from starmart.sources import schemas
from starmart.sources.documents import read_documents, write_documents
from starmart.sources.tables import (raw_location, read_raw, read_raw_tables, refresh_table,
                                     write_clustered)
from starmart.streaming import ballots as streams


def _run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for what this run of ``job`` stores."""
    root = output_root(spark)
    ensure_checkpoint_dir(spark, path_join(root, "_checkpoints"))
    return path_join(root, "runs", job, uuid.uuid4().hex)


def _star(spark: SparkSession, input_dir: str):
    root = output_root(spark)
    ensure_checkpoint_dir(spark, path_join(root, "_checkpoints"))
    return ensure_star(spark, input_dir, root)


# --------------------------------------------------------------------------
# Star loads
# --------------------------------------------------------------------------

def build_dim_participant(spark: SparkSession, input_dir: str) -> DataFrame:
    """Participant dimension, stored (replaced on rerun) and read back."""
    raw = read_raw_tables(spark, input_dir)
    out = _run_dir(spark, "dim_participant")
    refresh_table(voting.dim_participant(raw), out, schema=schemas.DIM_PARTICIPANT)
    return spark.read.schema(schemas.DIM_PARTICIPANT).parquet(out)


def build_dim_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Time dimension, stored (replaced on rerun) and read back."""
    raw = read_raw_tables(spark, input_dir)
    out = _run_dir(spark, "dim_time")
    refresh_table(voting.dim_time(raw), out, schema=schemas.DIM_TIME)
    return spark.read.schema(schemas.DIM_TIME).parquet(out)


def build_dim_viewer(spark: SparkSession, input_dir: str) -> DataFrame:
    """Viewer dimension with its natural key; the published copy is stored
    without viewer_id and vote_category."""
    raw = read_raw_tables(spark, input_dir)
    out = _run_dir(spark, "dim_viewer")
    staged_at, published_at = path_join(out, "stage_viewer"), path_join(out, "dim_viewer")
    refresh_table(voting.stage_viewer(raw), staged_at, schema=schemas.STAGE_VIEWER)
    staged = spark.read.schema(schemas.STAGE_VIEWER).parquet(staged_at)
    refresh_table(voting.publish_viewer(staged), published_at, schema=schemas.DIM_VIEWER)
    return staged


def load_fact_vote(spark: SparkSession, input_dir: str) -> DataFrame:
    """Strict load: the seven check counts.  Tables are written only when
    every count is zero."""
    raw = read_raw_tables(spark, input_dir)
    out = _run_dir(spark, "strict_load")
    # A published build of the same input already holds these dimensions.
    built = published_build(spark, output_root(spark), star_snapshot(spark, raw))
    dimensions = None if built is None else (
        built.read(spark, "dim_participant"), built.read(spark, "dim_time"),
        built.read(spark, "stage_viewer"))
    return strict_fact_load(spark, raw, out, raise_on_failure=False,
                            dimensions=dimensions).checks


def load_fact_vote_quarantine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lenient load: the loaded facts (the quarantine is stored beside them)."""
    return _star(spark, input_dir).read(spark, "fact_vote").select(*voting.FACT_COLUMNS)


def build_star(spark: SparkSession, input_dir: str) -> DataFrame:
    """Whole, restartable warehouse load; row counts of the stored tables."""
    root = output_root(spark)
    ensure_checkpoint_dir(spark, path_join(root, "_checkpoints"))
    return run_star_build(spark, read_raw_tables(spark, input_dir), root)


def load_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per ballot edition year and outcome ('loaded' or the quarantine
    reason), the number of ballot rows."""
    tables = _star(spark, input_dir)
    return spark.read.parquet(tables.path("load_summary")).select(
        "edition_year", "outcome", "ballot_rows")


def rewrite_fact_clustered(spark: SparkSession, input_dir: str) -> DataFrame:
    """The fact rewritten with one folder per edition, sorted by viewer and
    participant inside each file; returns the rewritten rows."""
    tables = _star(spark, input_dir)
    out = path_join(_run_dir(spark, "fact_vote_clustered"), "fact_vote")
    write_clustered(tables.read(spark, "fact_vote"), out, partition_by=["edition_year"],
                    sort_by=["viewer_sk", "participant_sk"])
    return spark.read.schema(schemas.FACT_VOTE).parquet(out).select(*voting.FACT_COLUMNS)


def incremental_star_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """The facts of a star that grows by four years of arriving ballots at a time;
    what an earlier run loaded is not loaded again."""
    table, _ = _feed_dirs(spark, "incremental_star_load", input_dir)
    return arrivals.arrived_facts(arrivals.load_arrivals(spark, read_raw_tables(spark, input_dir), table))


def fact_orphans_against(spark: SparkSession, input_dir: str, dim_participant: DataFrame
                         ) -> DataFrame:
    """Facts whose participant key has no row in ``dim_participant``."""
    fact = _star(spark, input_dir).read(spark, "fact_vote")
    return orphans(fact, dim_participant, "participant_sk").select(
        "participant_sk", "viewer_sk", "time_sk")


# --------------------------------------------------------------------------
# Reports over the star
# --------------------------------------------------------------------------

def _report(spark: SparkSession, input_dir: str, fn, **kwargs) -> DataFrame:
    return fn(_star(spark, input_dir).star(spark), **kwargs)


def report_votes_by_demographic(spark: SparkSession, input_dir: str) -> DataFrame:
    return _report(spark, input_dir, reports.votes_by_demographic)


def report_home_county_votes(spark: SparkSession, input_dir: str) -> DataFrame:
    return _report(spark, input_dir, reports.home_county_votes, year=2022)


def report_home_county_votes_audience(spark: SparkSession, input_dir: str) -> DataFrame:
    return _report(spark, input_dir, reports.home_county_votes, year=2022, audience_only=True)


def report_income_by_county(spark: SparkSession, input_dir: str) -> DataFrame:
    return _report(spark, input_dir, reports.income_by_county, years=(2013, 2019))


def report_income_by_county_audience(spark: SparkSession, input_dir: str) -> DataFrame:
    return _report(spark, input_dir, reports.income_by_county, years=(2013, 2019),
                   audience_only=True)


def participant_leaderboard(spark: SparkSession, input_dir: str) -> DataFrame:
    return _report(spark, input_dir, reports.participant_leaderboard, top=10)


def vote_mode_share_by_edition(spark: SparkSession, input_dir: str) -> DataFrame:
    return _report(spark, input_dir, reports.vote_mode_share)


def daily_votes_running_total(spark: SparkSession, input_dir: str) -> DataFrame:
    return _report(spark, input_dir, reports.daily_running_totals)


def viewer_activity_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return _report(spark, input_dir, reports.viewer_activity)


def county_vote_flows(spark: SparkSession, input_dir: str) -> DataFrame:
    return _report(spark, input_dir, reports.county_vote_flows)


def home_bias_by_county(spark: SparkSession, input_dir: str) -> DataFrame:
    return _report(spark, input_dir, reports.home_bias)


def jury_audience_rank_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    return _report(spark, input_dir, reports.jury_audience_ranks)


def income_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    return _report(spark, input_dir, reports.income_rollup)


def age_group_favourites(spark: SparkSession, input_dir: str) -> DataFrame:
    return _report(spark, input_dir, reports.age_group_favourites)


def first_time_voters_by_edition(spark: SparkSession, input_dir: str) -> DataFrame:
    return _report(spark, input_dir, reports.first_time_voters)


def viewer_retention_by_edition(spark: SparkSession, input_dir: str) -> DataFrame:
    return _report(spark, input_dir, reports.viewer_retention)


def income_by_mode_and_edition(spark: SparkSession, input_dir: str) -> DataFrame:
    return _report(spark, input_dir, reports.income_by_mode)


def participant_vote_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    return _report(spark, input_dir, reports.participant_vote_stats)


def participant_popularity_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    return _report(spark, input_dir, reports.popularity_trend, min_editions=3)


def county_vote_flow_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    """PageRank of counties over the vote-flow graph of all facts."""
    star = _star(spark, input_dir).star(spark)
    flows = star.aggregate(["viewer_county", "participant_county"], {"w": ("count", "*")},
                           where=F.col("viewer_county").isNotNull()
                           & F.col("participant_county").isNotNull(),
                           where_columns=["viewer_county", "participant_county"])
    edges = flows.select(F.col("viewer_county").alias("src"),
                         F.col("participant_county").alias("dst"),
                         F.col("w").cast("double").alias("weight"))
    # Every named county of a fact is a node, even when the other side of
    # all its facts has no county.
    pairs = star.aggregate(["viewer_county", "participant_county"], {"_n": ("count", "*")})
    nodes = (pairs.select(F.col("viewer_county").alias("node"))
             .union(pairs.select(F.col("participant_county").alias("node")))
             .where(F.col("node").isNotNull()))
    ranks = graph.pagerank(edges, damping=0.85, nodes=nodes)
    return ranks.select(F.col("node").alias("county_name"), "rank")


# --------------------------------------------------------------------------
# Documents
# --------------------------------------------------------------------------

def export_vote_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Export the star as one JSON document per fact into a new collection;
    returns the exported documents read back."""
    location = path_join(_run_dir(spark, "vote_documents"), "documents")
    write_documents(docstore.export_documents(_star(spark, input_dir).star(spark)), location)
    return read_documents(spark, location, schemas.VOTE_DOCUMENT)


def export_edition_view(spark: SparkSession, input_dir: str) -> DataFrame:
    """The edition view of a fresh export, stored with one folder for each
    edition, so that a lookup reads only its own."""
    location = path_join(_run_dir(spark, "export_edition_view"), "view")
    view = docstore.export_edition_view(export_vote_documents(spark, input_dir))
    write_clustered(view, location, partition_by=["key"], sort_by=["id"])
    names = schemas.EXPORTED_VIEW.fieldNames()
    return spark.read.schema(schemas.EXPORTED_VIEW).parquet(location).select(*names)


def export_view_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """One key of the stored view of a fresh export."""
    return docstore.export_view_lookup(export_edition_view(spark, input_dir), key=2021)


def export_selector_find(spark: SparkSession, input_dir: str) -> DataFrame:
    return docstore.export_selector_find(export_vote_documents(spark, input_dir),
                                         edition_year=2020, vote_mode="Instagram")


def read_document_store(spark: SparkSession, input_dir: str) -> DataFrame:
    """Typed documents; bodies that cannot be read are stored beside them."""
    out = path_join(_run_dir(spark, "document_store"), "documents")
    return docstore.store_documents(read_raw(spark, input_dir, "doc_store"), out)[0]


def import_vote_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """The facts of a star of its own, made from the stored documents."""
    out = _run_dir(spark, "import_vote_documents")
    documents, _ = docstore.store_documents(read_raw(spark, input_dir, "doc_store"), path_join(out, "documents"))
    return docimport.import_documents(documents, read_raw(spark, input_dir, "editions"), out).facts


def edition_view(spark: SparkSession, input_dir: str) -> DataFrame:
    """The keyed edition view, stored in a new folder laid out by key."""
    location = path_join(_run_dir(spark, "edition_view"), "view")
    # The view rows are kept while range boundaries are sampled and the rows
    # written, so the bodies are parsed once.
    view = docstore.edition_view(read_raw(spark, input_dir, "doc_store")).persist()
    try:
        write_clustered(view, location, sort_by=["key_json", "id"])
    finally:
        view.unpersist()
    return spark.read.parquet(location)


def edition_view_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """One key of the stored view of the current documents."""
    return docstore.edition_view_lookup(edition_view(spark, input_dir), key=2021)


def selector_find(spark: SparkSession, input_dir: str) -> DataFrame:
    return docstore.selector_find(read_raw(spark, input_dir, "doc_store"), 2020, "Instagram")


def document_field_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    return docstore.field_coverage(read_raw(spark, input_dir, "doc_store"))


# --------------------------------------------------------------------------
# Raw-feed audits
# --------------------------------------------------------------------------

def ballot_key_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    return ballot_plans.ballot_key_violations(read_raw(spark, input_dir, "ballots"))


def performer_name_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    return ballot_plans.performer_name_violations(read_raw(spark, input_dir, "performers"))


def unknown_references(spark: SparkSession, input_dir: str) -> DataFrame:
    return ballot_plans.unknown_references(read_raw_tables(spark, input_dir))


def ambiguous_participant_names(spark: SparkSession, input_dir: str) -> DataFrame:
    return ballot_plans.ambiguous_participant_names(read_raw_tables(spark, input_dir))


def ambiguous_vote_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    return ballot_plans.ambiguous_vote_dates(read_raw_tables(spark, input_dir))


def ambiguous_viewer_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    return ballot_plans.ambiguous_viewer_ids(read_raw_tables(spark, input_dir))


def width_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    return ballot_plans.width_violations(read_raw_tables(spark, input_dir))


def unpriced_ballots(spark: SparkSession, input_dir: str) -> DataFrame:
    return ballot_plans.unpriced_ballots(read_raw(spark, input_dir, "ballots"))


def price_ballots(spark: SparkSession, input_dir: str) -> DataFrame:
    return ballot_plans.price_ballots(read_raw(spark, input_dir, "ballots"))


def price_ballots_lenient(spark: SparkSession, input_dir: str) -> DataFrame:
    return ballot_plans.price_ballots(read_raw(spark, input_dir, "ballots"), lenient_modes=True)


def resent_ballot_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    return ballot_plans.resent_ballot_audit(read_raw(spark, input_dir, "ballots"))


def late_ballot_report(spark: SparkSession, input_dir: str) -> DataFrame:
    return ballot_plans.late_ballot_report(read_raw(spark, input_dir, "ballots"))


def latest_ballot_versions(spark: SparkSession, input_dir: str) -> DataFrame:
    return ballot_plans.latest_ballot_versions(read_raw(spark, input_dir, "ballots"))


def clean_votes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every current vote in its registered spelling and priced, stored as a table."""
    location = path_join(_run_dir(spark, "clean_votes"), "votes")
    performers, audience, counties = (read_raw(spark, input_dir, name) for name in ("performers", "audience", "counties"))
    cleaned = votes.clean_votes(latest_ballot_versions(spark, input_dir), performers, audience, counties)
    refresh_table(cleaned, location, schema=schemas.CLEAN_VOTE)
    return spark.read.schema(schemas.CLEAN_VOTE).parquet(location)


def suggest_act_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Registered acts that unknown names on ballots may mean."""
    return names.suggest_act_names(read_raw(spark, input_dir, "ballots"), read_raw(spark, input_dir, "performers"))


def act_audience_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many voters each two acts share.  The voters of each act are stored
    first, as they are read several times."""
    location = path_join(_run_dir(spark, "act_audience_overlap"), "voters")
    refresh_table(votes.act_voters(latest_ballot_versions(spark, input_dir), read_raw(spark, input_dir, "performers")),
                  location)
    return votes.audience_overlap(spark.read.parquet(location))


def repeat_voting_days(spark: SparkSession, input_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark, path_join(output_root(spark), "_checkpoints"))
    return ballot_plans.repeat_voting_days(read_raw(spark, input_dir, "ballots"))


def hourly_vote_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    current = ballot_plans.latest_ballot_versions(read_raw(spark, input_dir, "ballots"))
    return ballot_plans.hourly_vote_profile(current)


# --------------------------------------------------------------------------
# Landing, corrections and estimates
# --------------------------------------------------------------------------

def _feed_dirs(spark: SparkSession, job: str, input_dir: str) -> tuple[str, str]:
    """(output folder, checkpoint folder) of a feed job.  Named by the source
    folder, not its files, so later runs resume and take in new arrivals."""
    root = output_root(spark)
    ensure_checkpoint_dir(spark, path_join(root, "_checkpoints"))
    name = hashlib.sha1(f"{STORAGE_FORMAT}/{input_dir}".encode()).hexdigest()[:16]
    base = path_join(root, "feeds", job, name)
    return path_join(base, "table"), path_join(base, "_checkpoint")


def _feed(input_dir: str) -> str:
    """The ballots as a stream source.  Streams read folders or patterns; the
    pattern fits one file as well as a folder of files."""
    return raw_location(input_dir, "ballots") + "*"


def ingest_ballots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Land the raw ballot files in a typed table partitioned by edition
    year, exactly once per input row however often it is rerun."""
    landing, checkpoint = _feed_dirs(spark, "ingest_ballots", input_dir)
    streams.land_ballots(spark, _feed(input_dir), landing, checkpoint)
    return streams.read_landed(spark, landing)


def merge_ballot_corrections(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge the feed, one arrival batch at a time, into a current-ballots
    table; batches merged before are skipped on a rerun."""
    table, _ = _feed_dirs(spark, "merge_ballot_corrections", input_dir)
    return corrections.merge_arrivals(spark, read_raw(spark, input_dir, "ballots"), table)


def approx_distinct_viewers_by_edition(spark: SparkSession, input_dir: str) -> DataFrame:
    return estimates.distinct_viewers_by_edition(read_raw(spark, input_dir, "ballots"))


def approx_distinct_viewers_per_participant(spark: SparkSession, input_dir: str) -> DataFrame:
    return estimates.distinct_viewers_per_participant(read_raw(spark, input_dir, "ballots"))


def approx_votes_per_viewer_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    return estimates.votes_per_viewer_quantiles(read_raw(spark, input_dir, "ballots"))


def approx_heavy_hitter_participants(spark: SparkSession, input_dir: str) -> DataFrame:
    return estimates.heavy_hitter_participants(read_raw(spark, input_dir, "ballots"), 0.01)


def vote_ring_components(spark: SparkSession, input_dir: str) -> DataFrame:
    root = output_root(spark)
    ensure_checkpoint_dir(spark, path_join(root, "_checkpoints"))
    return estimates.vote_ring_components(read_raw(spark, input_dir, "ballots"), min_ballots=20)


def sampled_income_estimate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Income per edition and viewer county from a 10% sample of facts."""
    star = _star(spark, input_dir).star(spark)
    facts = star.flatten(["edition_year", "viewer_county", "cost"])
    return estimates.sampled_income(facts, fraction=0.1, seed=17)


# --------------------------------------------------------------------------
# Streaming jobs, run until the feed that has arrived is consumed
# --------------------------------------------------------------------------

def stream_ingest_ballots(spark: SparkSession, input_dir: str) -> DataFrame:
    landing, checkpoint = _feed_dirs(spark, "stream_ingest_ballots", input_dir)
    streams.land_ballots(spark, _feed(input_dir), landing, checkpoint, files_per_batch=1)
    return streams.read_landed(spark, landing)


def stream_current_ballots(spark: SparkSession, input_dir: str) -> DataFrame:
    table, checkpoint = _feed_dirs(spark, "stream_current_ballots", input_dir)
    streams.current_ballots(spark, _feed(input_dir), table, checkpoint)
    return streams.read_current(spark, table)


def stream_votes_per_minute(spark: SparkSession, input_dir: str) -> DataFrame:
    out, checkpoint = _feed_dirs(spark, "stream_votes_per_minute", input_dir)
    streams.votes_per_minute(spark, _feed(input_dir), out, checkpoint)
    group = [T.StructField("window_start", T.TimestampType()),
             T.StructField("vote_mode", T.StringType())]
    return streams.read_counts(spark, out, group).select("window_start", "vote_mode", "ballots")


def stream_live_leaderboard(spark: SparkSession, input_dir: str) -> DataFrame:
    out, checkpoint = _feed_dirs(spark, "stream_live_leaderboard", input_dir)
    streams.live_leaderboard(spark, _feed(input_dir), out, checkpoint)
    return streams.read_leaderboard(spark, out)


def stream_burst_voters(spark: SparkSession, input_dir: str) -> DataFrame:
    out, checkpoint = _feed_dirs(spark, "stream_burst_voters", input_dir)
    streams.burst_voters(spark, _feed(input_dir), out, checkpoint)
    return streams.read_bursts(spark, out)


def stream_income_by_edition(spark: SparkSession, input_dir: str) -> DataFrame:
    out, checkpoint = _feed_dirs(spark, "stream_income_by_edition", input_dir)
    streams.income_by_edition(spark, _feed(input_dir), out, checkpoint)
    return streams.read_income(spark, out)


def stream_late_ballot_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    out, checkpoint = _feed_dirs(spark, "stream_late_ballot_alerts", input_dir)
    streams.late_ballot_alerts(spark, _feed(input_dir), out, checkpoint)
    return streams.read_alerts(spark, out)


def stream_unknown_participants(spark: SparkSession, input_dir: str) -> DataFrame:
    out, checkpoint = _feed_dirs(spark, "stream_unknown_participants", input_dir)
    streams.unknown_participants(spark, _feed(input_dir), read_raw(spark, input_dir, "performers"),
                                 out, checkpoint)
    group = [T.StructField("participant_name", T.StringType())]
    return streams.read_counts(spark, out, group).select("participant_name", "ballots",
                                                         "first_received")


def stream_vote_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Documents kept current from the arriving feed against the published
    star's dimensions; returns the current collection."""
    tables = _star(spark, input_dir)
    dimensions = (tables.read(spark, "dim_participant"), tables.read(spark, "dim_time"),
                  tables.read(spark, "stage_viewer"))
    out, checkpoint = _feed_dirs(spark, "stream_vote_documents", input_dir)
    streams.vote_documents(spark, _feed(input_dir), dimensions, out, checkpoint)
    return streams.read_vote_documents(spark, out)


# --------------------------------------------------------------------------
# Viewer behaviour
# --------------------------------------------------------------------------

def _viewer_features(spark: SparkSession, input_dir: str) -> DataFrame:
    current = ballot_plans.latest_ballot_versions(read_raw(spark, input_dir, "ballots"))
    return behaviour.viewer_features(current, read_raw(spark, input_dir, "audience"))


def bot_voter_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per viewer, a 0-1 score of likely automated voting and its features."""
    return behaviour.bot_scores(_viewer_features(spark, input_dir), burst_limit=20)


def viewer_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per viewer, a behaviour segment from k-means over voting features.  These
    are stored first, as fitting reads them many times."""
    location = path_join(_run_dir(spark, "viewer_segments"), "features")
    refresh_table(_viewer_features(spark, input_dir), location)
    return behaviour.segments(spark.read.parquet(location), k=5, seed=7)


def vote_volume_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily ballots and income forecast for the edition after the latest one."""
    current = ballot_plans.latest_ballot_versions(read_raw(spark, input_dir, "ballots"))
    return behaviour.forecast(behaviour.daily_volume(current), read_raw(spark, input_dir, "editions"))

