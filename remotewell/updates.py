"""Bringing live tables up to date: requests to the indicator feed, the merged store, new survey files.

Every answer of the feed, failures included, joins the stored fetches that all
extraction reports read.  Requests go out in lots, and each lot is committed when
it is answered: a run that was stopped goes on where it ended and asks for no
committed page again.  Lots grow with what is answered, so that their number stays
small however many pages there are.  Fetched pages are parsed once, into a table beside the
work folder's other results, to which each run adds only new fetches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remotewell.operators.joins import BROADCAST_ROW_LIMIT, check_dimension
from remotewell.plans import extract, indicators, survey
from remotewell.session import work_dir
from remotewell.sources import live, store, survey_files, tables
from remotewell.sources.feed import Fetch, fetch_pages

#: Turns requests (``code``, ``page`` and maybe more) into answers, adding ``requested_at``, ``status`` and ``body``.
Answer = Callable[[DataFrame], DataFrame]
#: Pages requested before the answers are committed: so many, or this part of those answered before if that is more.
TOGETHER, GROWTH = 1000, 1.0
#: Pages requested of a code before it is known whether it has more.
AHEAD = 4

ANSWER_SCHEMA = T.StructType([*tables.PAYLOADS_SCHEMA.fields, T.StructField("reason", T.StringType())])
PAGES_SCHEMA = T.StructType([
    *[f for f in tables.PAYLOADS_SCHEMA.fields if f.name != "body"],
    T.StructField("records", T.ArrayType(extract.RECORD_SCHEMA)), T.StructField("usable", T.BooleanType())])

# Entries of the live tables besides the tables themselves.
OPEN_RUN, UNMERGED, FILE_RECORDS = "answers of the open run", "store without fetches", "survey_file_records"
#: The store with its text parsed, see ``indicators.typed_store``; it goes when the store changes.
TYPED = "typed_store"


def parsed_pages(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The parsed form of the fetches stored under ``paths``, see ``extract.parse_pages``; only new fetches are parsed.

    A stored fetch never changes, so what was parsed of a path stays valid.
    """
    versions = []
    for path in paths:
        root = f"{work_dir(spark)}/parsed_pages/{live.short_key(path)}"
        earlier = store.complete_versions(spark, root)
        if earlier and store.is_version(path):  # its files never change, so nothing is new
            versions += earlier
            continue
        fetches = spark.read.schema(tables.PAYLOADS_SCHEMA).parquet(path)
        new = None
        if earlier:
            known = spark.read.schema(PAGES_SCHEMA).parquet(*earlier).select("fetch_id")
            new = fetches.select("fetch_id").join(known, "fetch_id", "left_anti")
            count = new.count()
            fetches = fetches.join(F.broadcast(new) if count <= BROADCAST_ROW_LIMIT else new, "fetch_id", "left_semi")
        if not earlier or count:
            # Parsing takes far longer than reading, and a file may hold very many pages: they are dealt out first.
            earlier = [*earlier, store.commit_version(extract.parse_pages(fetches.repartition("fetch_id")), root)]
        versions += earlier
    return spark.read.schema(PAGES_SCHEMA).parquet(*versions)


def all_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All stored fetches of a folder in their parsed form."""
    return parsed_pages(spark, tables.table_paths(spark, folder, tables.PAYLOADS))


def answers_from_table(feed: DataFrame) -> Answer:
    """A table of pages (``code``, ``page``, ``status``, ``body``) in place of a live feed."""
    held = feed.select("code", F.col("page").cast("int").alias("page"), F.col("status").cast("int").alias("status"), "body")
    return lambda requests: requests.join(held, ["code", "page"]).withColumn("requested_at", F.current_timestamp())


def answers_from_feed(base_url: str, fetch: Fetch | None = None, timeout: float = 30.0) -> Answer:
    """The live feed at ``base_url``, asked by the executors; ``fetch`` may replace the HTTP client."""
    def answer(requests: DataFrame) -> DataFrame:
        answered = fetch_pages(requests, base_url, fetch, timeout).drop("fetch_id")
        return requests.join(answered, ["code", "page"])
    return answer


def request_pages(spark: SparkSession, tables_folder: str, answer: Answer,
                  wanted: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Request pages until no more are wanted; returns all answers of this run.

    ``wanted`` gets the run's answers so far (parsed) and gives the pages still to
    request: ``code``, ``page`` and ``reason``.  The run stays open until
    ``finish_requests``; if it was stopped before, it is carried on.
    """
    while True:
        so_far = live.listed(spark, tables_folder).get(OPEN_RUN, [])
        parsed = parsed_pages(spark, so_far) if so_far else spark.createDataFrame([], PAGES_SCHEMA)
        lot = max(TOGETHER, int(parsed.count() * GROWTH))
        asked = store.commit_version(wanted(parsed).select("code", F.col("page").cast("int").alias("page"), "reason")
                                     .limit(lot), f"{tables_folder}/requests")
        requests = spark.read.schema("code string, page int, reason string").parquet(asked)
        if requests.isEmpty():
            break
        fetches = tables.table_paths(spark, tables_folder, tables.PAYLOADS)
        last = spark.read.schema(tables.PAYLOADS_SCHEMA).parquet(*fetches).agg(F.max("fetch_id")).first()[0] or 0
        answered = answer(requests).withColumn("fetch_id", F.monotonically_increasing_id() + F.lit(last + 1))
        version = store.commit_version(answered.select(*[F.col(f.name).cast(f.dataType) for f in ANSWER_SCHEMA.fields]),
                                       f"{tables_folder}/fetches")
        live.publish(spark, tables_folder, {tables.PAYLOADS: [*fetches, version], OPEN_RUN: [*so_far, version]})
    if not so_far:
        return spark.createDataFrame([], ANSWER_SCHEMA)
    return spark.read.schema(ANSWER_SCHEMA).parquet(*so_far)


def without_answered(pages: DataFrame, answers: DataFrame) -> DataFrame:
    return pages.join(answers.select("code", "page"), ["code", "page"], "left_anti")


def refresh_pages(spark: SparkSession, tables_folder: str, feed: DataFrame, answer: Answer) -> DataFrame:
    """Request the listed pages that are new, failed last time or changed since; returns the answers."""
    found = request_pages(spark, tables_folder, answer, lambda answers: without_answered(
        extract.pages_to_request(feed, all_pages(spark, tables_folder)), answers))
    live.publish(spark, tables_folder, {OPEN_RUN: []})
    return found


def next_pages(codes: DataFrame, answers: DataFrame) -> DataFrame:
    """The ``AHEAD`` next pages of every code that may have more.

    A code ends with an empty page, or when none of its last ``AHEAD`` pages gave records.
    """
    seen = answers.groupBy("code").agg(
        F.max("page").alias("last"), F.max(F.when(F.size("records") > 0, F.col("page"))).alias("filled"),
        F.coalesce(F.bool_or(F.when(F.col("usable"), F.size("records") == 0)), F.lit(False)).alias("ended"))
    more = F.col("last").isNull() | (~F.col("ended") & (F.coalesce("filled", F.lit(-AHEAD)) > F.col("last") - AHEAD))
    first = F.coalesce(F.col("last") + 1, F.lit(0))
    return (codes.select("code").distinct().join(seen, "code", "left").where(more)
            .select("code", F.explode(F.sequence(first, first + AHEAD - 1)).alias("page"), F.lit("listed").alias("reason")))


def fetch_indicator_feed(spark: SparkSession, folder: str, codes: DataFrame, base_url: str,
                         fetch: Fetch | None = None) -> DataFrame:
    """Fetch all pages of the given codes from a live feed into the stored fetches.

    ``folder`` holds live tables or stored ones, over which live tables are kept.
    Pages are followed from the first on until a code has no more.  Returns per code
    and status how many pages were requested (a null status is a timeout).
    """
    tables_folder = live.live_tables(spark, folder, "feed")
    found = request_pages(spark, tables_folder, answers_from_feed(base_url, fetch), lambda answers: next_pages(codes, answers))
    live.publish(spark, tables_folder, {OPEN_RUN: []})
    return found.groupBy("code", "status").agg(F.count("*").alias("pages"))


def mirror_feed(spark: SparkSession, tables_folder: str, feed: DataFrame, answer: Answer) -> tuple[DataFrame, DataFrame]:
    """Request every listed page and replace the store by what the feed has now.

    Returns the new store, and how many requests failed per code and status.
    """
    listed = feed.select("code", "page", F.lit("listed").alias("reason"))
    before = [p for p in tables.table_paths(spark, tables_folder, tables.PAYLOADS)
              if p not in live.listed(spark, tables_folder).get(OPEN_RUN, [])]
    answers = request_pages(spark, tables_folder, answer, lambda answers: without_answered(listed, answers))
    run = live.listed(spark, tables_folder).get(OPEN_RUN, [])
    parsed = parsed_pages(spark, run) if run else extract.parse_pages(answers)
    facts = tables.read_facts(spark, tables_folder)
    version = store.commit_version(extract.mirrored_store(facts, parsed_pages(spark, before), feed, parsed),
                                   f"{tables_folder}/{tables.FACTS}")
    live.publish(spark, tables_folder, {tables.FACTS: [version], TYPED: [], OPEN_RUN: [], UNMERGED: []})
    return spark.read.schema(tables.FACTS_SCHEMA).parquet(version), extract.skipped_fetches(parsed)


def merged_store(spark: SparkSession, tables_folder: str) -> dict[str, list[str]]:
    """Write the store merged with the latest usable fetch of every page; returns what to publish.

    The merge always starts from the store as it was before any fetch joined it, so
    repeating it gives the same rows.
    """
    unmerged = live.listed(spark, tables_folder).get(UNMERGED) or tables.table_paths(spark, tables_folder, tables.FACTS)
    facts = spark.read.schema(tables.FACTS_SCHEMA).parquet(*unmerged)
    version = store.commit_version(extract.upsert_indicator_store(facts, all_pages(spark, tables_folder)),
                                   f"{tables_folder}/{tables.FACTS}")
    return {tables.FACTS: [version], TYPED: [], UNMERGED: unmerged}


def current_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The indicator store; with its parsed columns, if the live tables have them."""
    typed = live.listed(spark, folder).get(TYPED)
    return spark.read.parquet(*typed) if typed else tables.read_facts(spark, folder)


def store_typed_facts(spark: SparkSession, tables_folder: str) -> DataFrame:
    """Parse the store's text once for all reports that read these live tables."""
    facts = tables.read_facts(spark, tables_folder)
    version = store.commit_version(indicators.typed_store(facts), f"{tables_folder}/{TYPED}")
    live.publish(spark, tables_folder, {TYPED: [version]})
    return current_facts(spark, tables_folder)


def imported_files(spark: SparkSession, tables_folder: str, alone: bool = False) -> dict[str, list[str]]:
    """Read the survey files not read before; returns what to publish.

    All records are kept with their file, bad ones with the reason and their raw
    fields.  Good ones join the survey's answers, or with ``alone`` are the whole
    survey.
    """
    held = live.listed(spark, tables_folder)
    records = held.get(FILE_RECORDS, [])
    answers = held.get(tables.SURVEY, []) if alone else tables.table_paths(spark, tables_folder, tables.SURVEY)
    files = tables.read_table(spark, tables_folder, tables.SURVEY_FILES)
    if records:
        files = files.join(spark.read.parquet(*records).select("file_id").distinct(), "file_id", "left_anti")
    new = store.commit_version(survey_files.parse_survey_files(files), f"{tables_folder}/{FILE_RECORDS}")
    good = spark.read.parquet(new).where("reason is null").select(*tables.SURVEY_SCHEMA.fieldNames())
    return {FILE_RECORDS: [*records, new],
            tables.SURVEY: [*answers, store.commit_version(good, f"{tables_folder}/{tables.SURVEY}")]}


def bring_up_to_date(spark: SparkSession, tables_folder: str, feed: DataFrame, answer: Answer) -> DataFrame:
    """Fetch what the feed has new, merge it, import new survey files and rebuild the regional overview.

    New fetches are kept as soon as they are answered.  The store, the survey and the
    overview are replaced together at the end, so a failed run leaves all three.
    """
    refresh_pages(spark, tables_folder, feed, answer)
    changed = {**merged_store(spark, tables_folder), **imported_files(spark, tables_folder)}
    facts = spark.read.schema(tables.FACTS_SCHEMA).parquet(*changed[tables.FACTS])
    answers = spark.read.schema(tables.SURVEY_SCHEMA).parquet(*changed[tables.SURVEY])
    dim = check_dimension(tables.read_country_regions(spark, tables_folder), "country")
    overview = survey.regional_overview(answers, indicators.staffing_means(facts, dim), dim)
    version = store.commit_version(overview, f"{tables_folder}/regional_overview")
    live.publish(spark, tables_folder, {**changed, "regional_overview": [version]})
    return spark.read.schema(overview.schema).parquet(version)
