"""Reports on how survey answers hang together, and on the people behind them."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remotewell.functions import (NO_CONDITION, is_finite, recode_exact, rescale, round_even, strip_unicode, utc_date,
                                  wellness_index)
from remotewell.operators.aggregates import pearson
from remotewell.operators.regression import least_squares
from remotewell.plans.indicators import WORKFORCE_CODES, parsed
from remotewell.plans.survey import wellness_scores

#: Questions answered with one of a set of texts.
CATEGORY_QUESTIONS = ("gender", "job_role", "industry", "work_location", "stress_level", "mental_condition",
                      "mental_resources", "productivity_change", "satisfaction", "physical_activity",
                      "sleep_quality", "region")

#: What others may know about a respondent.
PERSONAL_TRAITS = ("age", "gender", "job_role", "industry", "years_experience", "region")


def answer_associations(survey: DataFrame) -> DataFrame:
    """Cramér's V of every pair of category questions, over the rows that answer both.

    Rows are counted per pair of answers first; everything after works on those counts.
    """
    pairs = F.array(*[F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(a).alias("a"),
                               F.col(b).alias("b")) for a, b in combinations(sorted(CATEGORY_QUESTIONS), 2)])
    key = ["column_a", "column_b"]
    cells = (survey.select(F.inline(pairs)).where("a is not null and b is not null")
             .groupBy(*key, "a", "b").agg(F.count("*").alias("n")))
    margins = cells.withColumns({f"n_{side}": F.sum("n").over(Window.partitionBy(*key, side)) for side in "ab"})
    # Chi-squared divided by the rows is the sum of n^2 / (n_a * n_b) over all cells, less 1.
    found = margins.groupBy(*key).agg(
        F.sum("n").alias("rows"), F.sum(F.col("n") / F.col("n_a") * (F.col("n") / F.col("n_b"))).alias("total"),
        F.least(F.countDistinct("a"), F.countDistinct("b")).alias("m"))
    every = survey.sparkSession.createDataFrame(list(combinations(sorted(CATEGORY_QUESTIONS), 2)), key)
    strength = F.sqrt(F.greatest(F.col("total") - 1, F.lit(0.0)) / (F.col("m") - 1))
    return every.join(found, key, "left").select(
        *key, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.when(F.col("m") > 1, F.least(strength, F.lit(1.0))).alias("cramers_v"))


def comment_words_by_condition(survey: DataFrame) -> DataFrame:
    """In how many comments of each condition a word occurs, as a share of them and of all comments."""
    comments = survey.where("comments is not null and mental_condition is not null").select(
        recode_exact("mental_condition", "None", NO_CONDITION).alias("mental_condition"), "comments")
    words = F.transform(F.regexp_extract_all("comments", F.lit(r"[\p{L}\p{M}]+"), F.lit(0)), F.lower)
    held = (comments.select("mental_condition", F.explode(F.array_distinct(words)).alias("word"))
            .groupBy("mental_condition", "word").agg(F.count("*").alias("comments")))
    totals = comments.groupBy("mental_condition").agg(F.count("*").alias("of_condition"))
    everywhere = F.sum("comments").over(Window.partitionBy("word"))
    return held.withColumn("everywhere", everywhere).join(totals, "mental_condition").select(
        "mental_condition", "word", "comments", (F.col("comments") / F.col("of_condition")).alias("share"),
        (F.col("everywhere") / totals.select(F.sum("of_condition")).scalar()).alias("overall_share"))


def reidentification_groups(survey: DataFrame) -> DataFrame:
    """Respondents and different conditions behind each combination of personal traits."""
    return survey.groupBy(*PERSONAL_TRAITS).agg(F.countDistinct("respondent_id").alias("respondents"),
                                                F.countDistinct("mental_condition").alias("conditions"))


def stray_spellings(survey: DataFrame) -> DataFrame:
    """``column``, ``value``, ``usual``: answers with a more usual spelling in the same column.

    Spellings are variants if they differ only in case and outer white space.
    """
    answers = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in CATEGORY_QUESTIONS])
    counts = (survey.select(F.inline(answers)).where("value is not null")
              .groupBy("column", "value").agg(F.count("*").alias("n")))
    usual = F.min_by("value", F.struct(-F.col("n"), F.col("value"))).over(Window.partitionBy("column", "folded"))
    return (counts.withColumn("folded", F.lower(strip_unicode("value"))).withColumn("usual", usual)
            .where("value != usual").select("column", "value", "usual"))


def conform_survey_text(survey: DataFrame, strays: DataFrame) -> DataFrame:
    """The survey with every stray spelling replaced by the usual one; ``strays`` as ``stray_spellings`` gives it.

    Store ``strays`` first: Spark then knows its size, and leaves the survey in place if it is small.
    """
    def conformed(df: DataFrame, column: str) -> DataFrame:
        own = strays.where(F.col("column") == column).select(F.col("value").alias(column), "usual")
        return df.join(own, column, "left").withColumn(column, F.coalesce("usual", column)).drop("usual")

    return reduce(conformed, CATEGORY_QUESTIONS, survey).select(survey.columns)


def survey_with_country_staffing(survey: DataFrame, postings: DataFrame, facts: DataFrame) -> DataFrame:
    """Each answer's wellness index beside the staffing of the country its respondent then worked in.

    Postings and yearly means become periods that don't overlap, so an answer meets at most one of each.
    """
    next_since = F.lead("since").over(Window.partitionBy("respondent_id").orderBy("since"))
    posted = (postings.groupBy("respondent_id", "since").agg(F.max("country").alias("country"))
              .withColumn("until", next_since))
    by_country = Window.partitionBy("country").orderBy("year")
    yearly = (facts.where(F.col("code").isin(*WORKFORCE_CODES) & F.col("country").isNotNull())
              .select("country", "code", parsed(facts, "year_int").alias("year"), parsed(facts, "value_num").alias("v"))
              .where("year is not null and v is not null").groupBy("country", "year")
              .agg(*[F.avg(F.when(F.col("code") == code, F.col("v"))).alias(n) for code, n in WORKFORCE_CODES.items()]))
    staffing = yearly.select("country", "year", F.lead("year").over(by_country).alias("next_year"),
                             *[F.last(n, ignorenulls=True).over(by_country).alias(n) for n in WORKFORCE_CODES.values()])
    answers = wellness_scores(survey).select("respondent_id", "submitted_at", "wellness_index")
    s, p, m = answers.alias("s"), posted.alias("p"), staffing.alias("m")
    at, year = F.col("s.submitted_at"), F.year(utc_date("s.submitted_at"))
    return (s.join(p, (F.col("s.respondent_id") == F.col("p.respondent_id")) & (at >= F.col("p.since"))
                   & (F.col("p.until").isNull() | (at < F.col("p.until"))), "left")
            .join(m, (F.col("p.country") == F.col("m.country")) & (year >= F.col("m.year"))
                  & (F.col("m.next_year").isNull() | (year < F.col("m.next_year"))), "left")
            .select("s.respondent_id", "s.submitted_at", "p.country", "s.wellness_index",
                    *[f"m.{n}" for n in WORKFORCE_CODES.values()]))


def wellness_drivers(survey: DataFrame) -> DataFrame:
    """How working conditions go with the wellness index when the others are held equal, by least squares."""
    index = wellness_index(rescale("balance_rating"), rescale("isolation_rating"), rescale("support_rating"))
    inputs = ("age", "years_experience", "hours_per_week", "virtual_meetings")
    return least_squares(survey, index, {name: F.col(name) for name in inputs}, "work_location")


def wellness_staffing_correlation(staffed: DataFrame) -> DataFrame:
    """Whether respondents feel better in countries with more staff: correlation over countries, per profession.

    ``staffed`` is the result of ``survey_with_country_staffing``.  A country counts
    once per profession, with its mean index and mean staffing, if it has both.
    """
    names = ("psychiatrists", "nurses", "psychologists")
    countries = (staffed.where("country is not null").groupBy("country")
                 .agg(F.avg("wellness_index").alias("index"), *[F.avg(n).alias(n) for n in names]))
    each = F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).alias("staff")) for n in names])
    pairs = countries.select("index", F.inline(each)).where(is_finite("index") & is_finite("staff"))

    def varies(c: str) -> Column:
        """Means of equal values may differ in their last digits."""
        return F.max(c) - F.min(c) > F.lit(1e-12) * F.max(F.abs(c))

    found = pairs.groupBy("measure").agg(F.count("*").alias("countries"), F.when(
        varies("index") & varies("staff"), round_even(pearson(F.col("index"), F.col("staff")), 2)).alias("correlation"))
    every = staffed.sparkSession.createDataFrame([(n,) for n in names], "measure string")
    return every.join(found, "measure", "left").select(
        "measure", F.coalesce("countries", F.lit(0)).cast("bigint").alias("countries"), "correlation")
