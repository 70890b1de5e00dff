"""Runnable jobs: one function per report, each taking ``(spark, folder)``.

``folder`` holds the stored tables as ``<table>.parquet`` (see
``remotewell.sources.tables``).  Each job reads what it needs and returns
a lazy DataFrame; nothing is computed until the caller acts on it.  Jobs
that write (exports, stores, streams, loads) do so at once and return what
they wrote, under the session's shared work folder, see
``remotewell.session.work_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remotewell import streaming, updates
from remotewell.operators.joins import CheckedDimension, check_dimension
from remotewell.plans import answers, backfill, etl, extract, file_drift, indicators, load, profile, survey
from remotewell.session import run_dir, work_dir
from remotewell.sources import live, store, tables


def _survey(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_survey(spark, folder)


def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return updates.current_facts(spark, folder)


def _pages(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fetches in their parsed form; each is parsed by the first job that needs it."""
    return updates.all_pages(spark, folder)


def _dim(spark: SparkSession, folder: str) -> CheckedDimension:
    return check_dimension(tables.read_country_regions(spark, folder), "country")


def _exported(spark: SparkSession, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the export ``name`` under the work folder by ``df`` and return what was written.

    Readers see the previous export until the new one is complete, and keep it if writing fails.
    """
    root = f"{work_dir(spark)}/exports/{name}"
    version = store.commit_version(df, root, partition_by)
    return spark.read.schema(df.schema).parquet(version).select(df.columns)


# Extraction from fetched pages

def extract_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Export the long table by code; without any usable fetch the previous export stays in place.

    The export ``skipped_fetches`` counts the other fetches per code and status.
    """
    pages = _pages(spark, folder)
    _exported(spark, "skipped_fetches", extract.skipped_fetches(pages))
    root = f"{work_dir(spark)}/exports/extract_indicators"
    previous = store.latest_version(spark, root)
    table = extract.extract_indicators(pages)
    if previous and pages.where("usable").isEmpty():
        return spark.read.schema(table.schema).parquet(previous).select(table.columns)
    return _exported(spark, "extract_indicators", table, ["code"])


def latest_indicator_extract(spark: SparkSession, folder: str) -> DataFrame:
    return extract.latest_indicator_extract(_pages(spark, folder))


def upsert_indicator_store(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the fetched records into the stored observations, and commit them as the store of the live tables."""
    live_folder = live.live_tables(spark, folder, "upsert_indicator_store")
    live.publish(spark, live_folder, updates.merged_store(spark, live_folder))
    return tables.read_facts(spark, live_folder)


def indicator_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return extract.indicator_revisions(_facts(spark, folder), _pages(spark, folder))


def payload_fetch_status(spark: SparkSession, folder: str) -> DataFrame:
    return extract.payload_fetch_status(_pages(spark, folder))


def pages_to_refetch(spark: SparkSession, folder: str) -> DataFrame:
    return extract.pages_to_refetch(_pages(spark, folder))


def indicator_record_history(spark: SparkSession, folder: str) -> DataFrame:
    return extract.indicator_record_history(_pages(spark, folder))


def _feed(spark: SparkSession, folder: str) -> tuple[DataFrame, updates.Answer]:
    """The pages that the feed lists, and how to ask for them: the table ``feed_pages`` answers in the feed's place."""
    feed = tables.read_table(spark, folder, tables.FEED_PAGES)
    return feed.select("code", F.col("page").cast("int").alias("page"), "changed_at"), updates.answers_from_table(feed)


def refresh_indicator_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Request the feed pages that are new, failed or changed; the answers join the fetches of the live tables."""
    found = updates.refresh_pages(spark, live.live_tables(spark, folder, "refresh_indicator_pages"), *_feed(spark, folder))
    return found.select("fetch_id", "code", F.col("page").cast("bigint").alias("page"), "requested_at", "reason", "status",
                        "body")


def mirror_indicator_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Request every page of the feed and make the store of the live tables match it.

    The export ``failed_requests`` counts the pages that failed, per code and status.
    """
    stored, failed = updates.mirror_feed(spark, live.live_tables(spark, folder, "mirror_indicator_feed"),
                                         *_feed(spark, folder))
    _exported(spark, "failed_requests", failed)
    return stored


def incremental_etl_run(spark: SparkSession, folder: str) -> DataFrame:
    """New feed pages, the merged store, new survey files and the regional overview in one run over the live tables."""
    return updates.bring_up_to_date(spark, live.live_tables(spark, folder, "incremental_etl_run"), *_feed(spark, folder))


# Indicator store reports

def typed_indicator_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Store the parsed form of the indicator store; reports on the same live tables then read it instead of the text."""
    return indicators.typed_facts(updates.store_typed_facts(spark, live.live_tables(spark, folder, "typed_indicator_facts")))


def facts_with_region(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.facts_with_region(_facts(spark, folder), _dim(spark, folder))


def country_region_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.country_region_lookup(_facts(spark, folder), _dim(spark, folder))


def unmapped_countries(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.unmapped_countries(_facts(spark, folder), _dim(spark, folder))


def region_coverage(spark: SparkSession, folder: str) -> DataFrame:
    facts = tables.read_or_empty(spark, folder, tables.FACTS, tables.FACTS_SCHEMA)
    return indicators.region_coverage(facts, _dim(spark, folder))


def indicator_by_region_sex(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.indicator_by_region_sex(_facts(spark, folder), _dim(spark, folder))


def indicator_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.indicator_by_year(_facts(spark, folder))


def indicator_by_region_wide(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.region_indicator_means(_facts(spark, folder), _dim(spark, folder))


def staffing_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.staffing_by_region(_facts(spark, folder), _dim(spark, folder))


def workforce_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    return _exported(spark, "workforce_by_country_year", indicators.workforce_by_country_year(_facts(spark, folder)))


def legislation_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    return _exported(spark, "legislation_by_country_year",
                     indicators.legislation_by_country_year(_facts(spark, folder)))


def legislation_change_years(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.legislation_change_years(_facts(spark, folder))


def life_expectancy_at_60(spark: SparkSession, folder: str) -> DataFrame:
    return _exported(spark, "life_expectancy_at_60",
                     indicators.life_expectancy_at_60(_facts(spark, folder), _dim(spark, folder)))


def life_expectancy_step_counts(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.life_expectancy_step_counts(_facts(spark, folder))


def indicator_value_kinds(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.indicator_value_kinds(_facts(spark, folder))


def yes_no_values(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.yes_no_values(_facts(spark, folder))


def indicator_country_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.indicator_country_coverage(_facts(spark, folder))


def staffing_trend_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return indicators.staffing_trend_by_region(_facts(spark, folder), _dim(spark, folder))


def indicator_store_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.indicator_store_profile(_facts(spark, folder))


def store_duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    return profile.store_duplicate_count(_facts(spark, folder))


# Survey profile

def quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.quality_profile(_survey(spark, folder))


def survey_shape(spark: SparkSession, folder: str) -> DataFrame:
    return profile.survey_shape(_survey(spark, folder))


def survey_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.survey_null_counts(_survey(spark, folder))


def survey_duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    return profile.survey_duplicate_count(_survey(spark, folder))


def survey_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.survey_distinct_counts(_survey(spark, folder))


def survey_numeric_describe(spark: SparkSession, folder: str) -> DataFrame:
    return profile.survey_numeric_describe(_survey(spark, folder))


def survey_categorical_describe(spark: SparkSession, folder: str) -> DataFrame:
    return profile.survey_categorical_describe(_survey(spark, folder))


def survey_infinite_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.survey_infinite_counts(_survey(spark, folder))


def survey_negative_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.survey_negative_counts(_survey(spark, folder))


def survey_null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return profile.survey_null_tokens(_survey(spark, folder))


def survey_distinct_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profile.survey_distinct_counts_approx(_survey(spark, folder))


def survey_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profile.survey_quartiles_approx(_survey(spark, folder))


# Survey reports

def clean_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Export the cleaned survey, and as ``clean_survey_domains`` the distinct values of the two recoded columns."""
    cleaned = _exported(spark, "clean_survey", survey.clean_survey(_survey(spark, folder)))
    _exported(spark, "clean_survey_domains", survey.recoded_domains(cleaned))
    return cleaned


def wellness_scores(spark: SparkSession, folder: str) -> DataFrame:
    return survey.wellness_scores(_survey(spark, folder))


def survey_sample(spark: SparkSession, folder: str) -> DataFrame:
    return _exported(spark, "survey_sample", survey.survey_sample(_survey(spark, folder)))


def survey_domains(spark: SparkSession, folder: str) -> DataFrame:
    return survey.survey_domains(_survey(spark, folder))


def repeated_respondents(spark: SparkSession, folder: str) -> DataFrame:
    return survey.repeated_respondents(_survey(spark, folder))


def respondent_latest_answers(spark: SparkSession, folder: str) -> DataFrame:
    return survey.respondent_latest_answers(_survey(spark, folder))


def stress_by_meetings(spark: SparkSession, folder: str) -> DataFrame:
    return survey.stress_by_meetings(_survey(spark, folder))


def survey_tokens_as_null(spark: SparkSession, folder: str) -> DataFrame:
    return survey.tokens_as_null(_survey(spark, folder))


def condition_share(spark: SparkSession, folder: str) -> DataFrame:
    return survey.condition_share(_survey(spark, folder))


def activity_share(spark: SparkSession, folder: str) -> DataFrame:
    return survey.activity_share(_survey(spark, folder))


def condition_share_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return survey.condition_share_by_region(_survey(spark, folder))


def support_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return survey.support_by_region(_survey(spark, folder))


def wellbeing_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return survey.wellbeing_correlation(_survey(spark, folder))


def wellness_summary(spark: SparkSession, folder: str) -> DataFrame:
    return survey.wellness_summary(_survey(spark, folder))


def wellness_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return survey.wellness_by_region(_survey(spark, folder))


def wellness_by_industry(spark: SparkSession, folder: str) -> DataFrame:
    return survey.wellness_by_industry(_survey(spark, folder))


def wellness_by_work_location(spark: SparkSession, folder: str) -> DataFrame:
    return survey.wellness_by_work_location(_survey(spark, folder))


def regional_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return survey.regional_ratings(_survey(spark, folder))


def regional_ratings_latest(spark: SparkSession, folder: str) -> DataFrame:
    return survey.regional_ratings_latest(_survey(spark, folder))


def industry_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return _exported(spark, "industry_breakdown", survey.industry_breakdown(_survey(spark, folder)))


def survey_region_match(spark: SparkSession, folder: str) -> DataFrame:
    return survey.survey_region_match(_survey(spark, folder), _dim(spark, folder))


# Survey joined with the indicator store

def enriched_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Export the enriched survey, and as ``enriched_survey_size`` its numbers of rows and columns."""
    dim = _dim(spark, folder)
    means = indicators.region_indicator_means(_facts(spark, folder), dim)
    enriched = _exported(spark, "enriched_survey", survey.enriched_survey(
        _survey(spark, folder), means, dim, list(indicators.REPORT_CODES.values())))
    _exported(spark, "enriched_survey_size", enriched.agg(F.count("*").alias("rows")).withColumn(
        "columns", F.lit(len(enriched.columns))))
    return enriched


def regional_overview(spark: SparkSession, folder: str) -> DataFrame:
    dim = _dim(spark, folder)
    staffing = indicators.staffing_means(_facts(spark, folder), dim)
    return _exported(spark, "regional_overview", survey.regional_overview(_survey(spark, folder), staffing, dim))


def backfill_regional_overview(spark: SparkSession, folder: str) -> DataFrame:
    return backfill.backfill_regional_overview(_survey(spark, folder), _facts(spark, folder), _pages(spark, folder),
                                               _dim(spark, folder))


# Jobs that write: streams, the load and the full run.  Output goes to a fresh
# folder under the session's shared work folder.

def _stream_result(query, path: str, spark: SparkSession) -> DataFrame:
    query.awaitTermination()
    return spark.read.parquet(path)


def survey_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    run = run_dir(spark, "survey_stream_ingest")
    query = streaming.survey_ingest(spark, tables.table_path(folder, tables.SURVEY),
                                    f"{run}/table", f"{run}/checkpoint")
    return _stream_result(query, f"{run}/table", spark)


def survey_stream_regional_wellness(spark: SparkSession, folder: str) -> DataFrame:
    run = run_dir(spark, "survey_stream_regional_wellness")
    query = streaming.survey_regional_wellness(spark, tables.table_path(folder, tables.SURVEY),
                                               f"{run}/table", f"{run}/checkpoint")
    query.awaitTermination()
    return store.read_latest(spark, f"{run}/table")


def indicator_payload_stream_extract(spark: SparkSession, folder: str) -> DataFrame:
    run = run_dir(spark, "indicator_payload_stream_extract")
    query = streaming.payload_extract(spark, tables.table_path(folder, tables.PAYLOADS),
                                      f"{run}/table", f"{run}/checkpoint")
    return _stream_result(query, f"{run}/table", spark)


def answer_associations(spark: SparkSession, folder: str) -> DataFrame:
    return answers.answer_associations(_survey(spark, folder))


def comment_words_by_condition(spark: SparkSession, folder: str) -> DataFrame:
    return answers.comment_words_by_condition(_survey(spark, folder))


def reidentification_groups(spark: SparkSession, folder: str) -> DataFrame:
    return answers.reidentification_groups(_survey(spark, folder))


def conform_survey_text(spark: SparkSession, folder: str) -> DataFrame:
    rows = _survey(spark, folder)
    return answers.conform_survey_text(rows, _exported(spark, "stray_spellings", answers.stray_spellings(rows)))


def survey_with_country_staffing(spark: SparkSession, folder: str) -> DataFrame:
    return answers.survey_with_country_staffing(
        _survey(spark, folder), tables.read_table(spark, folder, tables.POSTINGS), _facts(spark, folder))


def import_survey_files(spark: SparkSession, folder: str) -> DataFrame:
    """Add the usable records of new survey files to the survey of the live tables; returns those of all files.

    The other records are exported as ``survey_file_rejects`` with file, reason and raw fields.
    """
    live_folder = live.live_tables(spark, folder, "import_survey_files")
    live.publish(spark, live_folder, updates.imported_files(spark, live_folder))
    records = tables.read_table(spark, live_folder, updates.FILE_RECORDS)
    _exported(spark, "survey_file_rejects", records.where("reason is not null"))
    return records.where("reason is null").drop("reason", "fields")


def survey_file_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the usable records of all survey files with the stored survey."""
    return file_drift.survey_file_drift(import_survey_files(spark, folder), _survey(spark, folder))


def csv_survey_etl_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole survey part on raw CSV exports: import, profile, clean, score, report; returns the enriched survey.

    The records of the survey files take the place of the stored survey.
    """
    live_folder = live.live_tables(spark, folder, "csv_survey_etl_run")
    live.publish(spark, live_folder, updates.imported_files(spark, live_folder, alone=True))
    records = tables.read_table(spark, live_folder, updates.FILE_RECORDS)
    _exported(spark, "survey_file_rejects", records.where("reason is not null"))
    for job in (quality_profile, condition_share, support_by_region, wellbeing_correlation, wellness_summary,
                wellness_by_region):
        _exported(spark, job.__name__, job(spark, live_folder))
    for job in (clean_survey, regional_overview, industry_breakdown):
        job(spark, live_folder)
    return enriched_survey(spark, live_folder)


def wellness_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return answers.wellness_drivers(_survey(spark, folder))


def wellness_staffing_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return answers.wellness_staffing_correlation(survey_with_country_staffing(spark, folder))


def load_gate_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return load.load_gate_enriched(enriched_survey(spark, folder))


def load_gate_workforce(spark: SparkSession, folder: str) -> DataFrame:
    return load.load_gate_workforce(workforce_by_country_year(spark, folder))


def _results(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {
        "enriched_survey": enriched_survey(spark, folder),
        "industry_breakdown": industry_breakdown(spark, folder),
        "regional_overview": regional_overview(spark, folder),
        "workforce_by_country_year": workforce_by_country_year(spark, folder),
        "legislation_by_country_year": legislation_by_country_year(spark, folder),
        "life_expectancy_at_60": life_expectancy_at_60(spark, folder),
    }


def _process_database(name: str) -> tuple[str, dict[str, str]]:
    """An embedded in-memory database visible only to this Spark process (local mode)."""
    return (f"jdbc:derby:memory:{name};create=true",
            {"driver": "org.apache.derby.jdbc.EmbeddedDriver"})


def load_tables(spark: SparkSession, folder: str, url: str | None = None,
                properties: dict[str, str] | None = None) -> DataFrame:
    """Gate the six result tables and append them to the tables of a database, which must exist.

    Without ``url`` the target is a new in-process database, with tables made for the results.
    """
    run, embedded = run_dir(spark, "load_tables"), url is None
    if embedded:
        url, properties = _process_database("load_" + run.rsplit("-", 1)[-1])
    return load.load_tables(spark, _results(spark, folder), url, properties or {}, run, create_missing=embedded)


def full_etl_run(spark: SparkSession, folder: str, url: str | None = None,
                 properties: dict[str, str] | None = None) -> DataFrame:
    """Extract, clean, profile, report, export and load; returns what was written."""
    run, embedded = run_dir(spark, "full_etl_run"), url is None
    if embedded:
        url, properties = _process_database("etl_" + run.rsplit("-", 1)[-1])
    return etl.full_etl_run(spark, _survey(spark, folder), _facts(spark, folder), _pages(spark, folder),
                            _dim(spark, folder), run, url, properties or {}, create_missing=embedded)
