"""Reading the stored tables.

Every table is a Parquet dataset named ``<name>.parquet`` inside one folder.
Readers return lazy DataFrames so Catalyst can prune columns and push
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from remotewell.sources import live

SURVEY = "survey_responses"
FACTS = "indicator_facts"
PAYLOADS = "indicator_payloads"
COUNTRY_REGIONS = "country_regions"
INDICATOR_CODES = "indicator_codes"
FEED_PAGES = "feed_pages"
POSTINGS = "respondent_postings"
SURVEY_FILES = "survey_files"

SURVEY_SCHEMA = T.StructType([
    T.StructField("respondent_id", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("job_role", T.StringType()),
    T.StructField("industry", T.StringType()),
    T.StructField("years_experience", T.IntegerType()),
    T.StructField("work_location", T.StringType()),
    T.StructField("hours_per_week", T.DoubleType()),
    T.StructField("virtual_meetings", T.IntegerType()),
    T.StructField("balance_rating", T.IntegerType()),
    T.StructField("stress_level", T.StringType()),
    T.StructField("mental_condition", T.StringType()),
    T.StructField("mental_resources", T.StringType()),
    T.StructField("productivity_change", T.StringType()),
    T.StructField("isolation_rating", T.IntegerType()),
    T.StructField("satisfaction", T.StringType()),
    T.StructField("support_rating", T.IntegerType()),
    T.StructField("physical_activity", T.StringType()),
    T.StructField("sleep_quality", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("comments", T.StringType()),
])

FACTS_SCHEMA = T.StructType([
    T.StructField("fact_id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("dim2", T.StringType()),
    T.StructField("dim3", T.StringType()),
    T.StructField("value_type", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("value", T.StringType()),
])

PAYLOADS_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("code", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

COUNTRY_REGIONS_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_paths(spark: SparkSession, folder: str, name: str) -> list[str]:
    """Where a table's files are: one path in a folder of stored tables, any number in live tables."""
    listed = live.listed(spark, folder)
    return listed.get(name) or [table_path(listed.get(live.BASE, [folder])[0], name)]


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table by name from ``folder``, which holds stored or live tables.

    With a declared ``schema`` no file footer is read to infer one, which
    saves a Spark job per read; the stored tables follow their declared
    schemas, and a column missing from a file reads as null.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*table_paths(spark, folder, name))


def read_survey(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SURVEY, SURVEY_SCHEMA)


def read_facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FACTS, FACTS_SCHEMA)


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PAYLOADS, PAYLOADS_SCHEMA)


def read_country_regions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, COUNTRY_REGIONS, COUNTRY_REGIONS_SCHEMA)


def read_or_empty(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """Read one table by name; one that does not exist is empty."""
    try:
        return read_table(spark, folder, name, schema)
    except Exception as err:  # AnalysisException for a missing path
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
