"""The whole job, in order: extract, clean and profile, report and export, load.

1. Extract: flatten every usable fetched page into the long observation
   table, partitioned by code; when no fetch is usable the previous table is
   left in place.  Fetch outcomes per code are exported.
2. Store: merge the latest fetched records into the indicator store by
   record id and commit it as a new version, then keep a typed copy (year
   and value parsed once) that every report reads.
3. Survey: clean and rescale, profile the raw table, export both.
4. Reports: build and export every survey, indicator and combined report.
5. Load: gate the six result tables and append them to the database in one
   commit.

Every write is a distributed Spark write to ``out``; row counts are taken
while writing (``DataFrame.observe``), so no table is computed twice just to
be counted.  The returned DataFrame lists what was written.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remotewell.operators.joins import CheckedDimension
from remotewell.plans import extract, indicators, load, profile, survey
from remotewell.session import run_concurrently
from remotewell.sources import store
from remotewell.sources.csv import csv_sink


# Sort order of the small exported reports: groups ascend by key, shares
# descend by size (a leading '-' means descending).  Row-level exports (cleaned survey, enriched survey, life
# expectancy records) are written unsorted, which avoids a range shuffle of
# the whole table.
EXPORT_ORDER = {
    "industry_breakdown": ["industry", "region", "mental_condition"],
    "regional_overview": ["region"],
    "workforce_by_country_year": ["country", "year"],
    "legislation_by_country_year": ["country", "year"],
    "condition_share": ["-pct", "mental_condition"],
    "support_by_region": ["region"],
    "wellbeing_correlation": ["variable"],
    "wellness_by_region": ["region"],
    "region_coverage": ["code"],
    "indicator_by_region_sex": ["region", "sex", "code"],
    "indicator_by_year": ["year", "code"],
    "indicator_by_region_wide": ["region"],
    "payload_fetch_status": ["code"],
    "survey_domains": ["column", "value"],
}


def _flat(df: DataFrame) -> bool:
    return not any(isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) for f in df.schema.fields)


class _Log:
    def __init__(self) -> None:
        self.rows: list[tuple[str, str, str, int]] = []

    def write(self, step: str, name: str, df: DataFrame, path: str,
              partition_by: list[str] | None = None, fmt: str | None = None) -> None:
        obs = Observation(f"{step}_{name}")
        if name in EXPORT_ORDER:
            df = df.orderBy(*[F.desc(k[1:]) if k.startswith("-") else F.asc(k) for k in EXPORT_ORDER[name]])
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        fmt = fmt or ("csv" if _flat(df) else "json")
        if fmt == "csv":
            csv_sink(counted, path)
        else:
            writer = counted.write.mode("overwrite")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            getattr(writer, fmt)(path)
        self.rows.append((step, name, path, int(obs.get["rows"])))

    def note(self, step: str, name: str, path: str, rows: int) -> None:
        self.rows.append((step, name, path, rows))


def full_etl_run(spark: SparkSession, survey_df: DataFrame, facts: DataFrame, payloads: DataFrame,
                 dim: CheckedDimension, out: str, url: str, properties: Mapping[str, str],
                 create_missing: bool = False) -> DataFrame:
    log = _Log()

    # 1. Extract
    if not extract.parse_pages(payloads).where("usable").isEmpty():
        log.write("extract", "indicators", extract.extract_indicators(payloads),
                  f"{out}/indicators", partition_by=["code"], fmt="parquet")
    else:
        log.note("extract", "indicators", f"{out}/indicators", 0)
    log.write("extract", "payload_fetch_status", extract.payload_fetch_status(payloads),
              f"{out}/exports/payload_fetch_status")

    # 2. Store: upsert, commit a new version, keep the typed copy
    version = store.commit_version(extract.upsert_indicator_store(facts, payloads),
                                   f"{out}/indicator_store", partition_by=["code"])
    committed = spark.read.parquet(version)
    log.write("store", "typed_facts", indicators.typed_store(committed), f"{out}/typed_facts",
              partition_by=["code"], fmt="parquet")
    typed = spark.read.parquet(f"{out}/typed_facts")

    # 3. Survey: clean and profile
    exports = f"{out}/exports"
    log.write("survey", "clean_survey", survey.clean_survey(survey_df), f"{exports}/clean_survey")
    log.write("survey", "survey_sample", survey.survey_sample(survey_df), f"{exports}/survey_sample")
    log.write("survey", "survey_domains", survey.survey_domains(survey_df), f"{exports}/survey_domains")
    log.write("survey", "quality_profile", profile.quality_profile(survey_df), f"{exports}/quality_profile")

    # 4. Reports
    means = indicators.region_indicator_means(typed, dim)
    staffing = indicators.staffing_means(typed, dim)
    results = {
        "enriched_survey": survey.enriched_survey(survey_df, means, dim, list(indicators.REPORT_CODES.values())),
        "industry_breakdown": survey.industry_breakdown(survey_df),
        "regional_overview": survey.regional_overview(survey_df, staffing, dim),
        "workforce_by_country_year": indicators.workforce_by_country_year(typed),
        "legislation_by_country_year": indicators.legislation_by_country_year(typed),
        "life_expectancy_at_60": indicators.life_expectancy_at_60(typed, dim),
    }
    reports = {
        "condition_share": survey.condition_share(survey_df),
        "support_by_region": survey.support_by_region(survey_df),
        "wellbeing_correlation": survey.wellbeing_correlation(survey_df),
        "wellness_summary": survey.wellness_summary(survey_df),
        "wellness_by_region": survey.wellness_by_region(survey_df),
        "region_coverage": indicators.region_coverage(typed, dim),
        "indicator_by_region_sex": indicators.indicator_by_region_sex(typed, dim),
        "indicator_by_year": indicators.indicator_by_year(typed),
        "indicator_by_region_wide": means,
    }
    run_concurrently({name: (lambda n=name, d=df: log.write("report", n, d, f"{exports}/{n}"))
                           for name, df in {**results, **reports}.items()})

    # 5. Load
    counts = load.load_tables(spark, results, url, properties, f"{out}/load", create_missing)
    for row in counts.collect():
        log.note("load", row["table"], url, int(row["accepted"]))

    return spark.createDataFrame(log.rows, "step string, output string, path string, rows bigint")
