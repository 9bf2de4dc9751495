"""Declared schemas of the raw operational tables and of the star tables."""

from pyspark.sql import types as T

COUNTIES = T.StructType([
    T.StructField("county_id", T.IntegerType()),
    T.StructField("county_name", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("population", T.IntegerType()),
])

AGE_BANDS = T.StructType([
    T.StructField("age_group_id", T.IntegerType()),
    T.StructField("age_group_desc", T.StringType()),
])

EDITIONS = T.StructType([
    T.StructField("edition_year", T.IntegerType()),
    T.StructField("host_county_id", T.IntegerType()),
    T.StructField("final_date", T.DateType()),
])

PERFORMERS = T.StructType([
    T.StructField("participant_name", T.StringType()),
    T.StructField("county_id", T.IntegerType()),
    T.StructField("genre", T.StringType()),
    T.StructField("debut_year", T.IntegerType()),
])

AUDIENCE = T.StructType([
    T.StructField("viewer_id", T.LongType()),
    T.StructField("age_group_id", T.IntegerType()),
    T.StructField("county_id", T.IntegerType()),
    T.StructField("registered_at", T.TimestampType()),
])

BALLOTS = T.StructType([
    T.StructField("ballot_id", T.LongType()),
    T.StructField("viewer_id", T.LongType()),
    T.StructField("edition_year", T.IntegerType()),
    T.StructField("vote_date", T.DateType()),
    T.StructField("participant_name", T.StringType()),
    T.StructField("vote_category", T.IntegerType()),
    T.StructField("vote_mode", T.StringType()),
    T.StructField("vote", T.IntegerType()),
    T.StructField("cast_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

DOC_STORE = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("rev", T.StringType()),
    T.StructField("body", T.StringType()),
])

RAW_TABLES = {
    "counties": COUNTIES,
    "age_bands": AGE_BANDS,
    "editions": EDITIONS,
    "performers": PERFORMERS,
    "audience": AUDIENCE,
    "ballots": BALLOTS,
    "doc_store": DOC_STORE,
}

# Votes made ready for analysis.
CLEAN_VOTE = T.StructType([
    T.StructField("ballot_id", T.LongType()),
    T.StructField("viewer_id", T.LongType()),
    T.StructField("edition_year", T.IntegerType()),
    T.StructField("vote_date", T.DateType()),
    T.StructField("participant_name", T.StringType()),
    T.StructField("acts", T.LongType()),
    T.StructField("participant_county", T.StringType()),
    T.StructField("viewer_county", T.StringType()),
    T.StructField("home_vote", T.BooleanType()),
    T.StructField("vote_category", T.IntegerType()),
    T.StructField("vote_mode", T.StringType()),
    T.StructField("vote", T.IntegerType()),
    T.StructField("cost", T.DecimalType(4, 2)),
])

# The view of exported documents by edition.
EXPORTED_VIEW = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("key", T.IntegerType()),
    T.StructField("vote", T.IntegerType()),
    T.StructField("vote_method", T.StringType()),
    T.StructField("participant_name", T.StringType()),
])

# Star tables.
DIM_PARTICIPANT = T.StructType([
    T.StructField("participant_sk", T.LongType()),
    T.StructField("participant_name", T.StringType()),
    T.StructField("participant_county", T.StringType()),
])

DIM_TIME = T.StructType([
    T.StructField("time_sk", T.LongType()),
    T.StructField("edition_year", T.IntegerType()),
    T.StructField("vote_date", T.DateType()),
])

# The staged viewer dimension keeps the natural key used by fact lookups.
STAGE_VIEWER = T.StructType([
    T.StructField("viewer_sk", T.LongType()),
    T.StructField("viewer_id", T.LongType()),
    T.StructField("vote_category", T.IntegerType()),
    T.StructField("viewer_age_group", T.StringType()),
    T.StructField("viewer_county", T.StringType()),
    T.StructField("viewer_category", T.StringType()),
])

DIM_VIEWER = T.StructType([
    T.StructField("viewer_sk", T.LongType()),
    T.StructField("viewer_age_group", T.StringType()),
    T.StructField("viewer_county", T.StringType()),
    T.StructField("viewer_category", T.StringType()),
])

FACT_VOTE = T.StructType([
    T.StructField("participant_sk", T.LongType()),
    T.StructField("viewer_sk", T.LongType()),
    T.StructField("time_sk", T.LongType()),
    T.StructField("edition_year", T.IntegerType()),
    T.StructField("vote", T.IntegerType()),
    T.StructField("cost", T.DecimalType(4, 2)),
    T.StructField("vote_mode", T.StringType()),
])

# One flat document per fact.  ``timeSK`` is camel case on purpose: it is the
# field name readers of the collection already use.
VOTE_DOCUMENT = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("viewer_sk", T.LongType()),
    T.StructField("viewer_age_group", T.StringType()),
    T.StructField("viewer_county", T.StringType()),
    T.StructField("viewer_category", T.StringType()),
    T.StructField("participant_sk", T.LongType()),
    T.StructField("participant_name", T.StringType()),
    T.StructField("participant_county", T.StringType()),
    T.StructField("timeSK", T.LongType()),
    T.StructField("edition_year", T.IntegerType()),
    T.StructField("vote_date", T.StringType()),
    T.StructField("vote", T.IntegerType()),
    T.StructField("cost", T.DoubleType()),
    T.StructField("vote_mode", T.StringType()),
])

# Declared character widths of the warehouse text columns.
WIDTHS = {
    "vote_mode": 10,
    "viewer_category": 15,
    "viewer_age_group": 50,
    "viewer_county": 50,
    "participant_county": 50,
    "participant_name": 255,
}
