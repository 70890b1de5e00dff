"""Reports over the remote-work survey.

Ratings are 1-5 integers.  Means of rescaled ratings are computed from
integer sums and divided once, which keeps them exact and independent of
the order in which partial sums are combined; rounding is half to even.
Every grouping drops null keys but keeps '' and differently-cased text as
groups of their own, because the survey's text is reported as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remotewell.functions import (NO_ACTIVITY, NO_CONDITION, RATING_MAX, UNKNOWN_REGION,
                                  recode_exact, rescale, round_even, tokens_to_null,
                                  wellness_index)
from remotewell.operators.aggregates import (correlation_matrix, exact_quantiles,
                                             share_pct, value_share, value_share_within)
from remotewell.operators.joins import CheckedDimension, bounded_by_dimension
from remotewell.operators.profiling import numeric_values, text_columns
from remotewell.plans import sqltext as q
from remotewell.plans.indicators import REPORT_CODES
from remotewell.sources.tables import SURVEY_SCHEMA

RATINGS = {"balance_norm": "balance_rating", "isolation_norm": "isolation_rating",
           "support_norm": "support_rating"}


def recode_answers(survey: DataFrame) -> DataFrame:
    """The literal answer 'None' becomes descriptive text in the two answer columns."""
    return survey.withColumns({
        "mental_condition": recode_exact("mental_condition", "None", NO_CONDITION),
        "physical_activity": recode_exact("physical_activity", "None", NO_ACTIVITY),
    })


def clean_survey(survey: DataFrame) -> DataFrame:
    """Recoded answers plus the three ratings divided by 5 (not min-max scaling)."""
    return recode_answers(survey).withColumns(
        {name: rescale(rating) for name, rating in RATINGS.items()})


def with_wellness(cleaned: DataFrame) -> DataFrame:
    """Add the composite wellness index to a cleaned survey."""
    return cleaned.withColumn(
        "wellness_index", wellness_index("balance_norm", "isolation_norm", "support_norm"))


def wellness_scores(survey: DataFrame) -> DataFrame:
    """Per row: the three rescaled ratings and the wellness index, unrounded."""
    rows = survey.select("respondent_id", "submitted_at",
                         *[rescale(r).alias(n) for n, r in RATINGS.items()])
    return with_wellness(rows)


def _complete(survey_cols: tuple[str, str, str] = ("balance_rating", "isolation_rating", "support_rating")) -> Column:
    b, i, s = (F.col(c) for c in survey_cols)
    return b.isNotNull() & i.isNotNull() & s.isNotNull()


def wellness_mean() -> Column:
    """Mean wellness index over rows with all three ratings, from exact integer sums.

    mean((b/5 + 1 - i/5 + s/5) / 3) = (sum(b - i + s) + 5n) / (15n).
    """
    b, i, s = F.col("balance_rating"), F.col("isolation_rating"), F.col("support_rating")
    total = F.sum(F.when(_complete(), (b.cast("long") - i + s)))
    n = F.count_if(_complete())
    return F.try_divide(total + F.lit(RATING_MAX) * n, F.lit(3.0 * RATING_MAX) * n)


def rating_mean(rating: str) -> Column:
    """Mean of rating / 5 over non-null ratings (null when there are none)."""
    return F.avg(rating) / F.lit(RATING_MAX)


def survey_sample(survey: DataFrame, n: int = 20) -> DataFrame:
    """A small sample of raw rows for a first look; which rows is not fixed."""
    return survey.limit(n)


def survey_domains(survey: DataFrame) -> DataFrame:
    """Distinct values of the two recoded answer columns, null included."""
    return recoded_domains(recode_answers(survey))


def recoded_domains(recoded: DataFrame) -> DataFrame:
    """The same for a survey that is recoded already."""
    pairs = F.array(
        F.struct(F.lit("mental_condition").alias("column"), F.col("mental_condition").alias("value")),
        F.struct(F.lit("physical_activity").alias("column"), F.col("physical_activity").alias("value")),
    )
    return recoded.select(F.inline(pairs)).distinct()


def repeated_respondents(survey: DataFrame) -> DataFrame:
    """Respondents with several rows: rows, distinct rows and first / last submission.

    Grouping by every column collapses exact copies map-side; the second
    grouping by respondent sees one row per distinct answer.
    """
    distinct_rows = survey.groupBy(*survey.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (distinct_rows.groupBy("respondent_id").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min("submitted_at").alias("first_submitted"),
        F.max("submitted_at").alias("last_submitted"),
    ).where(F.col("rows") > 1))


def respondent_latest_answers(survey: DataFrame) -> DataFrame:
    """One row per respondent: the latest submission, and how many rows the respondent has.

    The latest row has the greatest ``submitted_at``; ties go to the later
    ``received_at`` and then to the greater remaining columns in table order
    (a value beats null).  The pick is an aggregate rather than a window, so
    each task reduces its share of a respondent's rows to one before the
    shuffle and a respondent with very many rows never lands whole in one task.
    """
    cols = survey.columns
    rest = [c for c in cols if c != "respondent_id"]
    latest = survey.groupBy("respondent_id").agg(
        F.max(F.struct(*rest)).alias("_latest"), F.count(F.lit(1)).alias("submissions"))
    return latest.select("respondent_id", *[F.col("_latest")[c].alias(c) for c in rest], "submissions")


def stress_by_meetings(survey: DataFrame) -> DataFrame:
    """Responses and share of each stress level among respondents with the same weekly meeting count.

    Stress levels are taken as written; rows with no meeting count or no
    stress level are left out.  Percentages have one decimal, half to even.
    """
    counts = (survey.where(F.col("virtual_meetings").isNotNull() & F.col("stress_level").isNotNull())
              .groupBy("virtual_meetings", "stress_level").agg(F.count(F.lit(1)).alias("responses")))
    total = F.sum("responses").over(Window.partitionBy("virtual_meetings"))
    return counts.select("virtual_meetings", "stress_level", "responses",
                         share_pct(F.col("responses"), total).alias("pct"))


def tokens_as_null(survey: DataFrame) -> DataFrame:
    """Every text column with the common missing-value tokens read as null."""
    return survey.withColumns({c: tokens_to_null(c) for c in text_columns(survey)})


def condition_share(survey: DataFrame) -> DataFrame:
    """Percentage of respondents per recoded mental-health condition, one decimal."""
    return value_share(recode_answers(survey), "mental_condition")


def activity_share(survey: DataFrame) -> DataFrame:
    """Percentage of respondents per recoded physical-activity answer, one decimal."""
    return value_share(recode_answers(survey), "physical_activity")


def condition_share_by_region(survey: DataFrame) -> DataFrame:
    """Share of each recoded condition within each region, one decimal."""
    return value_share_within(recode_answers(survey), "region", "mental_condition")


def support_by_region(survey: DataFrame) -> DataFrame:
    """Mean raw company-support rating per region, two decimals."""
    return (survey.where(F.col("region").isNotNull()).groupBy("region")
            .agg(round_even(F.avg("support_rating"), 2).alias("avg_support")))


def wellness_by_region(survey: DataFrame) -> DataFrame:
    """Mean wellness index per region, two decimals."""
    return (survey.where(F.col("region").isNotNull()).groupBy("region")
            .agg(round_even(wellness_mean(), 2).alias("wellness_index")))


def wellness_by(survey: DataFrame, key: str) -> DataFrame:
    """Responses and mean wellness index per non-null value of ``key``, two decimals."""
    return (survey.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("responses"),
                 round_even(wellness_mean(), 2).alias("wellness_index")))


def wellness_by_industry(survey: DataFrame) -> DataFrame:
    """Responses and mean wellness index per industry, two decimals."""
    return wellness_by(survey, "industry")


def wellness_by_work_location(survey: DataFrame) -> DataFrame:
    """Responses and mean wellness index per work location as written, two decimals."""
    return wellness_by(survey, "work_location")


def regional_rating_means(survey: DataFrame) -> DataFrame:
    """Unrounded means of the rescaled ratings and the wellness index per region."""
    return (survey.where(F.col("region").isNotNull()).groupBy("region")
            .agg(*[rating_mean(r).alias(n) for n, r in RATINGS.items()],
                 wellness_mean().alias("wellness_index")))


def regional_ratings(survey: DataFrame) -> DataFrame:
    """Means of the rescaled ratings and wellness index per region, two decimals."""
    means = regional_rating_means(survey)
    return means.select("region", *[round_even(c, 2).alias(c) for c in (*RATINGS, "wellness_index")])


def regional_ratings_latest(survey: DataFrame) -> DataFrame:
    """``regional_ratings`` over each respondent's latest answer only.

    Repeated and resubmitted questionnaires would otherwise weigh a
    respondent more than once; the region is the one of the latest answer.
    """
    return regional_ratings(respondent_latest_answers(survey).drop("submissions"))


def regional_overview(survey: DataFrame, staffing: DataFrame, dim: CheckedDimension) -> DataFrame:
    """Regional survey means beside that region's mean mental-health staffing, two decimals.

    ``staffing`` holds one row per dimension region, so it is broadcast to
    the (much larger) survey aggregate without a shuffle of survey rows.
    """
    ratings = regional_rating_means(survey)
    joined = ratings.join(bounded_by_dimension(staffing, dim), "region", "left")
    cols = (*RATINGS, "wellness_index", "psychologists", "psychiatrists", "nurses")
    return joined.select("region", *[round_even(c, 2).alias(c) for c in cols])


def wellness_summary(survey: DataFrame) -> DataFrame:
    """Count, mean, std, min, quartiles and max of the wellness index, two decimals.

    Quartiles are exact and computed without gathering the index in one task.
    """
    idx = wellness_index(rescale("balance_rating"), rescale("isolation_rating"), rescale("support_rating"))
    scored = survey.select(idx.alias("x"))
    one = scored.agg(
        F.count("x").cast("double").alias("count"),
        F.avg("x").alias("mean"),
        F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"),
        F.max("x").alias("max"),
    )
    # The long (column, x) form comes from a generator, so the column key stays a join key.
    quantiles = exact_quantiles(numeric_values(scored, ["x"]))
    # A global aggregate always gives one row, so the quartile rows exist (null) on empty input.
    quart = quantiles.agg(*[F.max(F.when(F.col("p") == F.lit(p), F.col("value"))).alias(name)
                            for p, name in ((0.25, "25%"), (0.5, "50%"), (0.75, "75%"))])

    def rows(frame: DataFrame, names: tuple[str, ...]) -> DataFrame:
        return frame.select(F.inline(F.array(*[
            F.struct(F.lit(n).alias("statistic"),
                     round_even(F.when(~F.isnan(F.col(f"`{n}`")), F.col(f"`{n}`")), 2).alias("wellness_index"))
            for n in names])))
    # Stacked in the order of a describe table: count, mean, std, min, quartiles, max.
    return (rows(one, ("count", "mean", "std", "min")).unionByName(rows(quart, ("25%", "50%", "75%")))
            .unionByName(rows(one, ("max",))))


def wellbeing_correlation(survey: DataFrame) -> DataFrame:
    """Pearson matrix of the three rescaled ratings over pairwise-complete rows, two decimals."""
    return correlation_matrix(survey, {n: rescale(r) for n, r in RATINGS.items()}, digits=2)


def industry_breakdown(survey: DataFrame, keep_no_condition: bool = False) -> DataFrame:
    """Mean raw ratings per industry, region and condition under default missing-value reading.

    Missing-value tokens are null in the three keys; a null region falls back
    to 'Desconhecida'; rows without industry or condition drop out, so the
    literal answer 'None' disappears here unless ``keep_no_condition`` keeps
    it as a condition of its own.
    """
    condition = tokens_to_null("mental_condition")
    if keep_no_condition:
        condition = F.when(F.col("mental_condition") == "None", F.col("mental_condition")).otherwise(condition)
    keyed = survey.select(
        tokens_to_null("industry").alias("industry"),
        F.coalesce(tokens_to_null("region"), F.lit(UNKNOWN_REGION)).alias("region"),
        condition.alias("mental_condition"),
        "support_rating", "balance_rating", "isolation_rating")
    return (keyed.where(F.col("industry").isNotNull() & F.col("mental_condition").isNotNull())
            .groupBy("industry", "region", "mental_condition")
            .agg(round_even(F.avg("support_rating"), 2).alias("avg_support"),
                 round_even(F.avg("balance_rating"), 2).alias("avg_balance"),
                 round_even(F.avg("isolation_rating"), 2).alias("avg_isolation")))


def survey_region_match(survey: DataFrame, dim: CheckedDimension) -> DataFrame:
    """Responses per written region value and whether it names a dimension region exactly."""
    names = dim.frame.select("region").distinct().withColumn("_known", F.lit(True))
    counts = survey.groupBy("region").agg(F.count(F.lit(1)).alias("responses"))
    return (counts.join(bounded_by_dimension(names, dim), "region", "left")
            .select("region", "responses", F.coalesce("_known", F.lit(False)).alias("matched")))


def enriched_survey(survey: DataFrame, region_means: DataFrame, dim: CheckedDimension,
                    mean_columns: list[str]) -> DataFrame:
    """Each cleaned survey row with its wellness index and its region's indicator means.

    The region means have one row per dimension region and are broadcast, so
    survey rows are enriched map-side; the row count never changes.
    """
    scored = with_wellness(clean_survey(survey))
    means = bounded_by_dimension(region_means.withColumnRenamed("region", "_region"), dim)
    joined = scored.join(means, scored["region"] == means["_region"], "left")
    return joined.select(*scored.columns, *mean_columns)


# Reference SQL (DuckDB) for the reports above, over views named after the tables.

_SURVEY_COLS = ", ".join(f.name for f in SURVEY_SCHEMA.fields)

_RECODED = """
SELECT * REPLACE (
  CASE WHEN mental_condition = 'None' THEN 'Nenhuma' ELSE mental_condition END AS mental_condition,
  CASE WHEN physical_activity = 'None' THEN 'Não faz' ELSE physical_activity END AS physical_activity)
FROM survey_responses
"""

CLEAN_SURVEY_SQL = f"""
SELECT *, balance_rating / 5.0 AS balance_norm, isolation_rating / 5.0 AS isolation_norm,
       support_rating / 5.0 AS support_norm
FROM ({_RECODED})
"""

WELLNESS_SCORES_SQL = f"""
SELECT respondent_id, submitted_at, balance_rating / 5.0 AS balance_norm,
       isolation_rating / 5.0 AS isolation_norm, support_rating / 5.0 AS support_norm,
       {q.wellness()} AS wellness_index
FROM survey_responses
"""

SURVEY_DOMAINS_SQL = f"""
SELECT DISTINCT 'mental_condition' AS "column", mental_condition AS value FROM ({_RECODED})
UNION
SELECT DISTINCT 'physical_activity', physical_activity FROM ({_RECODED})
"""

REPEATED_RESPONDENTS_SQL = f"""
WITH d AS (SELECT {_SURVEY_COLS}, count(*) AS n FROM survey_responses GROUP BY ALL)
SELECT respondent_id, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted
FROM d GROUP BY respondent_id HAVING sum(n) > 1
"""

_LATEST_ORDER = ", ".join(f"{f.name} DESC NULLS LAST" for f in SURVEY_SCHEMA.fields[1:])

RESPONDENT_LATEST_ANSWERS_SQL = f"""
SELECT {_SURVEY_COLS}, submissions FROM (
  SELECT *, count(*) OVER (PARTITION BY respondent_id)::BIGINT AS submissions,
         row_number() OVER (PARTITION BY respondent_id ORDER BY {_LATEST_ORDER}) AS k
  FROM survey_responses)
WHERE k = 1
"""

STRESS_BY_MEETINGS_SQL = """
WITH c AS (SELECT virtual_meetings, stress_level, count(*)::BIGINT AS responses FROM survey_responses
           WHERE virtual_meetings IS NOT NULL AND stress_level IS NOT NULL
           GROUP BY virtual_meetings, stress_level)
SELECT virtual_meetings, stress_level, responses,
       round_even(1000.0 * responses / sum(responses) OVER (PARTITION BY virtual_meetings), 0) / 10 AS pct
FROM c
"""

SURVEY_TOKENS_AS_NULL_SQL = "SELECT " + ", ".join(
    q.tokens_to_null(f.name) + f" AS {f.name}" if f.dataType.simpleString() == "string" else f.name
    for f in SURVEY_SCHEMA.fields
) + " FROM survey_responses"


def _share_sql(col: str) -> str:
    return f"""
WITH c AS (SELECT {col}, count(*) AS n FROM ({_RECODED}) WHERE {col} IS NOT NULL GROUP BY {col})
SELECT {col}, round_even(1000.0 * n / (SELECT sum(n) FROM c), 0) / 10 AS pct FROM c
"""


CONDITION_SHARE_SQL = _share_sql("mental_condition")
ACTIVITY_SHARE_SQL = _share_sql("physical_activity")

CONDITION_SHARE_BY_REGION_SQL = f"""
WITH c AS (SELECT region, mental_condition, count(*) AS n FROM ({_RECODED})
           WHERE region IS NOT NULL AND mental_condition IS NOT NULL
           GROUP BY region, mental_condition)
SELECT region, mental_condition,
       round_even(1000.0 * n / sum(n) OVER (PARTITION BY region), 0) / 10 AS pct
FROM c
"""

SUPPORT_BY_REGION_SQL = f"""
SELECT region, {q.round_even('avg(support_rating)')} AS avg_support
FROM survey_responses WHERE region IS NOT NULL GROUP BY region
"""

WELLNESS_BY_REGION_SQL = f"""
SELECT region, {q.round_even('avg(' + q.wellness() + ')')} AS wellness_index
FROM survey_responses WHERE region IS NOT NULL GROUP BY region
"""

WELLNESS_BY_INDUSTRY_SQL = f"""
SELECT industry, count(*)::BIGINT AS responses, {q.round_even('avg(' + q.wellness() + ')')} AS wellness_index
FROM survey_responses WHERE industry IS NOT NULL GROUP BY industry
"""

WELLNESS_BY_WORK_LOCATION_SQL = f"""
SELECT work_location, count(*)::BIGINT AS responses,
       {q.round_even('avg(' + q.wellness() + ')')} AS wellness_index
FROM survey_responses WHERE work_location IS NOT NULL GROUP BY work_location
"""

REGIONAL_RATINGS_SQL = f"""
SELECT region,
       {q.round_even('avg(balance_rating / 5.0)')} AS balance_norm,
       {q.round_even('avg(isolation_rating / 5.0)')} AS isolation_norm,
       {q.round_even('avg(support_rating / 5.0)')} AS support_norm,
       {q.round_even('avg(' + q.wellness() + ')')} AS wellness_index
FROM survey_responses WHERE region IS NOT NULL GROUP BY region
"""

REGIONAL_RATINGS_LATEST_SQL = REGIONAL_RATINGS_SQL.replace(
    "FROM survey_responses", f"FROM ({RESPONDENT_LATEST_ANSWERS_SQL})")

WELLNESS_SUMMARY_SQL = f"""
WITH x AS (SELECT {q.wellness()} AS w FROM survey_responses),
s AS (SELECT count(w)::DOUBLE AS c, avg(w) AS m, stddev_samp(w) AS sd, min(w) AS lo,
             quantile_cont(w, 0.25) AS q1, quantile_cont(w, 0.5) AS q2,
             quantile_cont(w, 0.75) AS q3, max(w) AS hi FROM x)
SELECT 'count' AS statistic, {q.round_even('c')} AS wellness_index FROM s
UNION ALL SELECT 'mean', {q.round_even('m')} FROM s
UNION ALL SELECT 'std', {q.round_even('sd')} FROM s
UNION ALL SELECT 'min', {q.round_even('lo')} FROM s
UNION ALL SELECT '25%', {q.round_even('q1')} FROM s
UNION ALL SELECT '50%', {q.round_even('q2')} FROM s
UNION ALL SELECT '75%', {q.round_even('q3')} FROM s
UNION ALL SELECT 'max', {q.round_even('hi')} FROM s
"""


def _corr_sql(a: str, b: str) -> str:
    return (f"{q.round_even(f'CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 '
                            f'THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END')}")


def _correlation_sql() -> str:
    names = list(RATINGS)
    parts = []
    for a in names:
        cells = ", ".join(f"{_corr_sql(a, b)} AS {b}" for b in names)
        parts.append(f"SELECT '{a}' AS variable, {cells} FROM n")
    body = "\nUNION ALL ".join(parts)
    return ("WITH n AS (SELECT balance_rating / 5.0 AS balance_norm, isolation_rating / 5.0 AS isolation_norm, "
            "support_rating / 5.0 AS support_norm FROM survey_responses)\n" + body)


WELLBEING_CORRELATION_SQL = _correlation_sql()

INDUSTRY_BREAKDOWN_SQL = f"""
SELECT industry, region, mental_condition,
       {q.round_even('avg(support_rating)')} AS avg_support,
       {q.round_even('avg(balance_rating)')} AS avg_balance,
       {q.round_even('avg(isolation_rating)')} AS avg_isolation
FROM (SELECT {q.tokens_to_null('industry')} AS industry,
             coalesce({q.tokens_to_null('region')}, 'Desconhecida') AS region,
             {q.tokens_to_null('mental_condition')} AS mental_condition,
             support_rating, balance_rating, isolation_rating FROM survey_responses)
WHERE industry IS NOT NULL AND mental_condition IS NOT NULL
GROUP BY industry, region, mental_condition
"""

SURVEY_REGION_MATCH_SQL = """
SELECT s.region, count(*)::BIGINT AS responses,
       coalesce(bool_or(k.region IS NOT NULL), false) AS matched
FROM survey_responses s
LEFT JOIN (SELECT DISTINCT region FROM country_regions) k ON s.region = k.region
GROUP BY s.region
"""

_MEANS = "SELECT r.region, " + ", ".join(
    f"avg(CASE WHEN f.code = '{code}' THEN {q.to_number('f.value')} END) AS {name}"
    for code, name in REPORT_CODES.items()
) + " FROM indicator_facts f JOIN country_regions r ON f.country = r.country GROUP BY r.region"

ENRICHED_SURVEY_SQL = f"""
SELECT c.*, {q.wellness('c.balance_rating', 'c.isolation_rating', 'c.support_rating')} AS wellness_index,
       m.mh_1_avg, m.mh_16_avg, m.mh_19_avg, m.mh_3_avg, m.mh_6_avg, m.mh_7_avg, m.mh_9_avg,
       m.life_expectancy_60_avg
FROM ({CLEAN_SURVEY_SQL}) c LEFT JOIN ({_MEANS}) m ON c.region = m.region
"""

REGIONAL_OVERVIEW_SQL = f"""
WITH s AS (
  SELECT region, avg(balance_rating / 5.0) AS b, avg(isolation_rating / 5.0) AS i,
         avg(support_rating / 5.0) AS su, avg({q.wellness()}) AS w
  FROM survey_responses WHERE region IS NOT NULL GROUP BY region),
st AS (
  SELECT r.region,
         avg(CASE WHEN f.code = 'MH_9' THEN {q.to_number('f.value')} END) AS psy,
         avg(CASE WHEN f.code = 'MH_6' THEN {q.to_number('f.value')} END) AS psi,
         avg(CASE WHEN f.code = 'MH_7' THEN {q.to_number('f.value')} END) AS nur
  FROM indicator_facts f JOIN country_regions r ON f.country = r.country
  WHERE f.code IN ('MH_9', 'MH_6', 'MH_7') GROUP BY r.region)
SELECT s.region, {q.round_even('s.b')} AS balance_norm, {q.round_even('s.i')} AS isolation_norm,
       {q.round_even('s.su')} AS support_norm, {q.round_even('s.w')} AS wellness_index,
       {q.round_even('st.psy')} AS psychologists, {q.round_even('st.psi')} AS psychiatrists,
       {q.round_even('st.nur')} AS nurses
FROM s LEFT JOIN st ON s.region = st.region
"""
