"""Reports over the long indicator store.

The store holds one row per observation with the measurement as text.  Every
report parses that text with the shared rules in ``remotewell.functions`` and
attaches regions through a broadcast lookup of the country dimension, so the
store itself is scanned once per report and shuffled only after map-side
partial aggregation.  A country that holds a large share of the rows (one
does) therefore costs nothing extra: its rows are combined before they move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remotewell.functions import (ASCII_SPACE, UNKNOWN_REGION, leading_number, round_even,
                                  to_int, to_number, yes_no_flag)
from remotewell.operators.aggregates import conditional_means
from remotewell.operators.joins import CheckedDimension, lookup, unmapped_keys
from remotewell.plans import sqltext as q

# The eight indicator codes used by the reports, with the column each becomes.
# WHOSIS_000015 is life expectancy at 60; MH_1 policy, MH_3 legislation,
# MH_6 psychiatrists, MH_7 nurses, MH_9 psychologists, MH_16 beds, MH_19 admissions.
REPORT_CODES = {
    "MH_1": "mh_1_avg",
    "MH_16": "mh_16_avg",
    "MH_19": "mh_19_avg",
    "MH_3": "mh_3_avg",
    "MH_6": "mh_6_avg",
    "MH_7": "mh_7_avg",
    "MH_9": "mh_9_avg",
    "WHOSIS_000015": "life_expectancy_60_avg",
}

# Mental-health workforce codes (per 100 000 inhabitants) and their report names.
STAFFING_CODES = {"MH_9": "psychologists", "MH_6": "psychiatrists", "MH_7": "nurses"}
WORKFORCE_CODES = {"MH_6": "psychiatrists", "MH_7": "nurses", "MH_9": "psychologists"}

LEGISLATION_CODE = "MH_3"
YES_NO_CODES = ("MH_1", "MH_3")
LIFE_EXPECTANCY_CODE = "WHOSIS_000015"

TYPED_COLUMNS = ("year_int", "value_num", "value_flag", "value_leading")


def parsed(facts: DataFrame, name: str) -> Column:
    """A parsed form of the store's text: reused when ``facts`` already carries it.

    The full job stores the typed table once (see ``typed_store``) and every
    report then reads the typed columns instead of parsing the text again.
    """
    if name in facts.columns:
        return F.col(name)
    parsers = {"value_num": lambda: to_number("value"), "year_int": lambda: to_int("year"),
               "value_flag": lambda: yes_no_flag("value"), "value_leading": lambda: leading_number("value")}
    return parsers[name]()


def typed_store(facts: DataFrame) -> DataFrame:
    """Every store column plus the four parsed columns; the form the full job keeps."""
    return facts.select(*[c for c in facts.columns], *[parsed(facts, n).alias(n) for n in TYPED_COLUMNS])


def raw_columns(facts: DataFrame) -> list[str]:
    return [c for c in facts.columns if c not in TYPED_COLUMNS]


def typed_facts(facts: DataFrame) -> DataFrame:
    """The store with its year and value parsed once into typed columns.

    year_int: whole-number year; value_num: strict number; value_flag: yes/no
    as 1/0; value_leading: the unsigned number opening the text.
    """
    return facts.select(
        "fact_id", "code", "country", parsed(facts, "year_int").alias("year_int"), "sex", "value",
        *[parsed(facts, n).alias(n) for n in ("value_num", "value_flag", "value_leading")])


def facts_with_region(facts: DataFrame, dim: CheckedDimension) -> DataFrame:
    """Every store row, unchanged, with the region of its exactly matching country."""
    return lookup(facts, dim).select(*raw_columns(facts), "region")


def country_region_lookup(facts: DataFrame, dim: CheckedDimension) -> DataFrame:
    """Each distinct non-null store country with its region, null when unmapped."""
    countries = facts.select("country").where(F.col("country").isNotNull()).distinct()
    return lookup(countries, dim).select("country", "region")


def unmapped_countries(facts: DataFrame, dim: CheckedDimension) -> DataFrame:
    """Store countries with no region, with their store row counts.

    The anti-join runs map-side against the broadcast dimension, so only the
    unmapped rows reach the aggregation.
    """
    return (unmapped_keys(facts.select("country"), dim, "country")
            .groupBy("country").agg(F.count(F.lit(1)).alias("rows")))


def region_coverage(facts: DataFrame, dim: CheckedDimension, sample_size: int = 10) -> DataFrame:
    """Per code: rows, rows without a region, a sorted sample of unmapped countries, regions found.

    The sample is a top-k per code over the distinct unmapped (code, country)
    pairs; Spark applies the row-number limit before the shuffle, so a code
    with many unmapped countries never gathers them all in one task.  The
    region list is bounded by the size of the (checked) dimension.
    """
    rows = lookup(facts.select("code", "country"), dim)
    counts = rows.groupBy("code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("region").isNull()).alias("n_unmapped"),
        F.array_sort(F.collect_set("region")).alias("regions"),
    )
    unmapped = (rows.where(F.col("region").isNull() & F.col("country").isNotNull())
                .select("code", "country").distinct())
    ranked = unmapped.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("code").orderBy("country")))
    sample = (ranked.where(F.col("_rank") <= sample_size)
              .groupBy("code")
              .agg(F.array_sort(F.collect_list("country")).alias("unmapped_sample")))
    return (counts.join(sample, "code", "left")
            .select("code", "n_rows", "n_unmapped",
                    F.coalesce("unmapped_sample", F.array().cast("array<string>")).alias("unmapped_sample"),
                    "regions"))


def indicator_by_region_sex(facts: DataFrame, dim: CheckedDimension) -> DataFrame:
    """Mean strict-number value per (region, sex, code); rows without region or sex dropped."""
    rows = facts.select("country", "sex", "code", parsed(facts, "value_num").alias("value_num"))
    return (lookup(rows, dim)
            .where(F.col("region").isNotNull() & F.col("sex").isNotNull())
            .groupBy("region", "sex", "code")
            .agg(F.avg("value_num").alias("value")))


def indicator_by_year(facts: DataFrame) -> DataFrame:
    """Mean strict-number value per (whole-number year, code) over all countries."""
    rows = facts.select(parsed(facts, "year_int").alias("year"), "code", parsed(facts, "value_num").alias("value_num"))
    return (rows.where(F.col("year").isNotNull())
            .groupBy("year", "code").agg(F.avg("value_num").alias("value")))


def region_indicator_means(facts: DataFrame, dim: CheckedDimension, parse: str = "strict") -> DataFrame:
    """One row per region with the unrounded mean of each report code as its own column.

    The long-to-wide pivot is one aggregation with a conditional mean per
    code, so every column exists even when a code has no rows.  ``parse``
    'strict' counts only text that is wholly a number, so intervals such as
    '18.2 [17.5-19.0]' are left out; 'leading' takes the number that opens
    the text instead.
    """
    if parse not in ("strict", "leading"):
        raise ValueError("parse must be 'strict' or 'leading'")
    number = parsed(facts, "value_num" if parse == "strict" else "value_leading")
    rows = (facts.where(F.col("code").isin(*REPORT_CODES))
            .select("country", "code", number.alias("value_num")))
    return (lookup(rows, dim).where(F.col("region").isNotNull())
            .groupBy("region").agg(*conditional_means("region", REPORT_CODES)))


def staffing_means(facts: DataFrame, dim: CheckedDimension) -> DataFrame:
    """Unrounded mean psychologists, psychiatrists and nurses per 100 000 per region."""
    rows = (facts.where(F.col("code").isin(*STAFFING_CODES))
            .select("country", "code", parsed(facts, "value_num").alias("value_num")))
    return (lookup(rows, dim).where(F.col("region").isNotNull())
            .groupBy("region").agg(*conditional_means("region", STAFFING_CODES)))


def staffing_by_region(facts: DataFrame, dim: CheckedDimension) -> DataFrame:
    """Staffing means per region rounded to two places, half to even."""
    means = staffing_means(facts, dim)
    return means.select("region", *[round_even(c, 2).alias(c) for c in STAFFING_CODES.values()])


def workforce_by_country_year(facts: DataFrame) -> DataFrame:
    """Unrounded mean psychiatrists, nurses and psychologists per exact country and year."""
    rows = (facts.where(F.col("code").isin(*WORKFORCE_CODES))
            .select("country", parsed(facts, "year_int").alias("year"), "code",
                    parsed(facts, "value_num").alias("value_num")))
    return (rows.where(F.col("country").isNotNull() & F.col("year").isNotNull())
            .groupBy("country", "year").agg(*conditional_means("country", WORKFORCE_CODES)))


def legislation_by_country_year(facts: DataFrame) -> DataFrame:
    """1 when any MH_3 record of the country and year says yes, else 0.

    Rows whose answer is neither yes nor no, or that lack a country or a
    whole-number year, are dropped.
    """
    rows = (facts.where(F.col("code") == LEGISLATION_CODE)
            .select("country", parsed(facts, "year_int").alias("year"), parsed(facts, "value_flag").alias("flag")))
    return (rows.where(F.col("flag").isNotNull() & F.col("country").isNotNull()
                       & F.col("year").isNotNull())
            .groupBy("country", "year").agg(F.max("flag").cast("int").alias("has_legislation")))


def legislation_change_years(facts: DataFrame) -> DataFrame:
    """Country-years whose legislation flag differs from the country's previous reported year.

    Built on the per-(country, year) flags of ``legislation_by_country_year``;
    a country's first reported year is not a change.  The window runs over
    one row per country and year, never over store rows, so a country that
    holds a large share of the store adds only its years to the window.
    """
    flags = legislation_by_country_year(facts)
    w = Window.partitionBy("country").orderBy("year")
    with_previous = flags.select(
        "country", "year", "has_legislation",
        F.lag("year").over(w).alias("previous_year"),
        F.lag("has_legislation").over(w).alias("previous_has_legislation"))
    return with_previous.where(F.col("previous_has_legislation").isNotNull()
                               & (F.col("previous_has_legislation") != F.col("has_legislation")))


def life_expectancy_at_60(facts: DataFrame, dim: CheckedDimension) -> DataFrame:
    """One row per usable WHOSIS_000015 record: leading number of the text, region or fallback.

    Not aggregated: sex is dropped, so (country, year) may repeat.
    """
    rows = (facts.where(F.col("code") == LIFE_EXPECTANCY_CODE)
            .select("country", "year", parsed(facts, "year_int").alias("year_int"),
                    parsed(facts, "value_leading").alias("life_expectancy_60"))
            .where(F.col("life_expectancy_60").isNotNull() & F.col("country").isNotNull()
                   & F.col("year").isNotNull() & (F.col("year") != "")))
    return (lookup(rows, dim)
            .select("country", F.col("year_int").alias("year"), "life_expectancy_60",
                    F.coalesce("region", F.lit(UNKNOWN_REGION)).alias("region")))


def life_expectancy_step_counts(facts: DataFrame) -> DataFrame:
    """Rows left after each cleaning step of the life-expectancy table, in one pass."""
    selected = F.col("code") == LIFE_EXPECTANCY_CODE
    has_number = selected & parsed(facts, "value_leading").isNotNull()
    complete = has_number & F.col("country").isNotNull() & F.col("year").isNotNull() & (F.col("year") != "")
    counts = facts.agg(F.count_if(selected).alias("selected"), F.count_if(has_number).alias("parsed"),
                       F.count_if(complete).alias("complete"))
    steps = [F.struct(F.lit(s).alias("step"), F.col(s).alias("rows")) for s in ("selected", "parsed", "complete")]
    return counts.select(F.inline(F.array(*steps)))


def indicator_value_kinds(facts: DataFrame) -> DataFrame:
    """Per code, how many values are missing, numbers, yes/no, leading-number text or other."""
    v = F.col("value")
    numeric = parsed(facts, "value_num").isNotNull()
    yes_no = parsed(facts, "value_flag").isNotNull()
    leading = v.rlike("^" + ASCII_SPACE + "*[0-9]")
    return facts.groupBy("code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("missing"),
        F.count_if(v.isNotNull() & numeric).alias("numeric"),
        F.count_if(v.isNotNull() & ~numeric & yes_no).alias("yes_no"),
        F.count_if(v.isNotNull() & ~numeric & ~yes_no & leading).alias("leading_only"),
        F.count_if(v.isNotNull() & ~numeric & ~yes_no & ~leading).alias("other"),
    )


def yes_no_values(facts: DataFrame) -> DataFrame:
    """Each distinct raw MH_1 / MH_3 text with its row count and the flag it yields."""
    return (facts.where(F.col("code").isin(*YES_NO_CODES))
            .groupBy("code", "value").agg(F.count(F.lit(1)).alias("rows"))
            .select("code", "value", "rows", parsed(facts, "value_flag").alias("flag")))


def indicator_country_coverage(facts: DataFrame) -> DataFrame:
    """Per code and whole-number year: rows, countries, and countries reporting a usable number.

    Shows where a mean rests on few countries.  Two partial aggregations:
    per (code, year, country) first, so a country with many rows is reduced
    to one before the per-year count.
    """
    rows = (facts.select("code", "country", parsed(facts, "year_int").alias("year"),
                         parsed(facts, "value_num").alias("value_num"))
            .where(F.col("year").isNotNull()))
    per_country = rows.groupBy("code", "year", "country").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(F.col("value_num").isNotNull()).alias("_usable"))
    return per_country.groupBy("code", "year").agg(
        F.sum("_rows").alias("rows"),
        F.count("country").alias("countries"),
        F.count_if(F.col("country").isNotNull() & F.col("_usable")).alias("reporting_countries"))


def staffing_trend_by_region(facts: DataFrame, dim: CheckedDimension) -> DataFrame:
    """Per region and year: mean staffing per 100 000 and the change from the region's previous year.

    Means are over the strict numbers of MH_6, MH_7 and MH_9 of the region's
    countries; the previous year is the region's nearest earlier year with
    any staffing record.  The window runs over the per-(region, year) means,
    never over store rows.  Values are rounded to two places after the change
    is taken.
    """
    rows = (facts.where(F.col("code").isin(*STAFFING_CODES))
            .select("country", parsed(facts, "year_int").alias("year"), "code",
                    parsed(facts, "value_num").alias("value_num")))
    means = (lookup(rows, dim).where(F.col("region").isNotNull() & F.col("year").isNotNull())
             .groupBy("region", "year").agg(*conditional_means("region", WORKFORCE_CODES)))
    w = Window.partitionBy("region").orderBy("year")
    cols = list(WORKFORCE_CODES.values())
    return means.select(
        "region", "year",
        *[round_even(c, 2).alias(c) for c in cols],
        *[round_even(F.col(c) - F.lag(c).over(w), 2).alias(f"{c}_change") for c in cols])


# Reference SQL (DuckDB) for the reports above, over views named after the tables.

_REGION_JOIN = "LEFT JOIN country_regions r ON f.country = r.country"

TYPED_INDICATOR_FACTS_SQL = f"""
SELECT fact_id, code, country, {q.to_int('year')} AS year_int, sex, value,
       {q.to_number('value')} AS value_num, {q.yes_no_flag('value')} AS value_flag,
       {q.leading_number('value')} AS value_leading
FROM indicator_facts
"""

FACTS_WITH_REGION_SQL = f"""
SELECT f.*, r.region FROM indicator_facts f {_REGION_JOIN}
"""

COUNTRY_REGION_LOOKUP_SQL = """
SELECT c.country, r.region
FROM (SELECT DISTINCT country FROM indicator_facts WHERE country IS NOT NULL) c
LEFT JOIN country_regions r ON c.country = r.country
"""

UNMAPPED_COUNTRIES_SQL = """
SELECT country, count(*)::BIGINT AS rows FROM indicator_facts
WHERE country IS NOT NULL AND country NOT IN (SELECT country FROM country_regions)
GROUP BY country
"""

REGION_COVERAGE_SQL = f"""
WITH m AS (SELECT f.code, f.country, r.region FROM indicator_facts f {_REGION_JOIN})
SELECT code, count(*)::BIGINT AS n_rows, count_if(region IS NULL)::BIGINT AS n_unmapped,
       coalesce(list_sort(list_distinct(list(country) FILTER (WHERE region IS NULL AND country IS NOT NULL)))[1:10],
                []) AS unmapped_sample,
       coalesce(list_sort(list_distinct(list(region) FILTER (WHERE region IS NOT NULL))), []) AS regions
FROM m GROUP BY code
"""

INDICATOR_BY_REGION_SEX_SQL = f"""
SELECT r.region, f.sex, f.code, avg({q.to_number('f.value')}) AS value
FROM indicator_facts f JOIN country_regions r ON f.country = r.country
WHERE f.sex IS NOT NULL
GROUP BY r.region, f.sex, f.code
"""

INDICATOR_BY_YEAR_SQL = f"""
SELECT year, code, avg(v) AS value FROM (
  SELECT {q.to_int('year')} AS year, code, {q.to_number('value')} AS v FROM indicator_facts)
WHERE year IS NOT NULL GROUP BY year, code
"""

INDICATOR_BY_REGION_WIDE_SQL = "SELECT r.region, " + ", ".join(
    f"avg(CASE WHEN f.code = '{code}' THEN {q.to_number('f.value')} END) AS {name}"
    for code, name in REPORT_CODES.items()) + """
FROM indicator_facts f JOIN country_regions r ON f.country = r.country
WHERE f.code IN (""" + ", ".join(f"'{c}'" for c in REPORT_CODES) + """)
GROUP BY r.region
"""

STAFFING_BY_REGION_SQL = "SELECT r.region, " + ", ".join(
    f"{q.round_even(f'avg(CASE WHEN f.code = {q.quote(code)} THEN ' + q.to_number('f.value') + ' END)')} AS {name}"
    for code, name in STAFFING_CODES.items()) + """
FROM indicator_facts f JOIN country_regions r ON f.country = r.country
WHERE f.code IN ('MH_9', 'MH_6', 'MH_7')
GROUP BY r.region
"""

WORKFORCE_BY_COUNTRY_YEAR_SQL = "SELECT country, year, " + ", ".join(
    f"avg(CASE WHEN code = '{code}' THEN v END) AS {name}" for code, name in WORKFORCE_CODES.items()) + f"""
FROM (SELECT country, {q.to_int('year')} AS year, code, {q.to_number('value')} AS v
      FROM indicator_facts WHERE code IN ('MH_6', 'MH_7', 'MH_9'))
WHERE country IS NOT NULL AND year IS NOT NULL
GROUP BY country, year
"""

LEGISLATION_BY_COUNTRY_YEAR_SQL = f"""
SELECT country, year, max(flag)::INTEGER AS has_legislation FROM (
  SELECT country, {q.to_int('year')} AS year, {q.yes_no_flag('value')} AS flag
  FROM indicator_facts WHERE code = 'MH_3')
WHERE flag IS NOT NULL AND country IS NOT NULL AND year IS NOT NULL
GROUP BY country, year
"""

LEGISLATION_CHANGE_YEARS_SQL = f"""
SELECT country, year, has_legislation, previous_year, previous_has_legislation FROM (
  SELECT country, year, has_legislation,
         lag(year) OVER (PARTITION BY country ORDER BY year) AS previous_year,
         lag(has_legislation) OVER (PARTITION BY country ORDER BY year) AS previous_has_legislation
  FROM ({LEGISLATION_BY_COUNTRY_YEAR_SQL}))
WHERE previous_has_legislation IS NOT NULL AND previous_has_legislation <> has_legislation
"""

LIFE_EXPECTANCY_AT_60_SQL = f"""
SELECT f.country, {q.to_int('f.year')} AS year, {q.leading_number('f.value')} AS life_expectancy_60,
       coalesce(r.region, 'Desconhecida') AS region
FROM indicator_facts f {_REGION_JOIN}
WHERE f.code = 'WHOSIS_000015' AND {q.leading_number('f.value')} IS NOT NULL
  AND f.country IS NOT NULL AND f.year IS NOT NULL AND f.year <> ''
"""

LIFE_EXPECTANCY_STEP_COUNTS_SQL = f"""
WITH c AS (
  SELECT count_if(code = 'WHOSIS_000015') AS selected,
         count_if(code = 'WHOSIS_000015' AND {q.leading_number('value')} IS NOT NULL) AS parsed,
         count_if(code = 'WHOSIS_000015' AND {q.leading_number('value')} IS NOT NULL
                  AND country IS NOT NULL AND year IS NOT NULL AND year <> '') AS complete
  FROM indicator_facts)
SELECT 'selected' AS step, selected::BIGINT AS rows FROM c
UNION ALL SELECT 'parsed', parsed::BIGINT FROM c
UNION ALL SELECT 'complete', complete::BIGINT FROM c
"""

INDICATOR_VALUE_KINDS_SQL = f"""
WITH k AS (
  SELECT code, value,
         {q.to_number('value')} IS NOT NULL AS num,
         {q.yes_no_flag('value')} IS NOT NULL AS yn,
         regexp_matches(value, '^[ \\t\\n\\r\\f\\x0B]*[0-9]') AS lead
  FROM indicator_facts)
SELECT code, count(*)::BIGINT AS rows,
       count_if(value IS NULL)::BIGINT AS missing,
       count_if(value IS NOT NULL AND num)::BIGINT AS numeric,
       count_if(value IS NOT NULL AND NOT num AND yn)::BIGINT AS yes_no,
       count_if(value IS NOT NULL AND NOT num AND NOT yn AND lead)::BIGINT AS leading_only,
       count_if(value IS NOT NULL AND NOT num AND NOT yn AND NOT lead)::BIGINT AS other
FROM k GROUP BY code
"""

YES_NO_VALUES_SQL = f"""
SELECT code, value, count(*)::BIGINT AS rows, {q.yes_no_flag('value')} AS flag
FROM indicator_facts WHERE code IN ('MH_1', 'MH_3')
GROUP BY code, value
"""

INDICATOR_COUNTRY_COVERAGE_SQL = f"""
WITH r AS (SELECT code, country, {q.to_int('year')} AS year, {q.to_number('value')} AS v FROM indicator_facts),
c AS (SELECT code, year, country, count(*) AS n, bool_or(v IS NOT NULL) AS usable
      FROM r WHERE year IS NOT NULL GROUP BY code, year, country)
SELECT code, year, sum(n)::BIGINT AS rows, count(country)::BIGINT AS countries,
       count_if(country IS NOT NULL AND usable)::BIGINT AS reporting_countries
FROM c GROUP BY code, year
"""

STAFFING_TREND_BY_REGION_SQL = f"""
WITH m AS (
  SELECT r.region, {q.to_int('f.year')} AS year,
         avg(CASE WHEN f.code = 'MH_6' THEN {q.to_number('f.value')} END) AS psychiatrists,
         avg(CASE WHEN f.code = 'MH_7' THEN {q.to_number('f.value')} END) AS nurses,
         avg(CASE WHEN f.code = 'MH_9' THEN {q.to_number('f.value')} END) AS psychologists
  FROM indicator_facts f JOIN country_regions r ON f.country = r.country
  WHERE f.code IN ('MH_6', 'MH_7', 'MH_9') AND {q.to_int('f.year')} IS NOT NULL
  GROUP BY r.region, {q.to_int('f.year')})
SELECT region, year, {q.round_even('psychiatrists')} AS psychiatrists, {q.round_even('nurses')} AS nurses,
       {q.round_even('psychologists')} AS psychologists,
       {q.round_even('psychiatrists - lag(psychiatrists) OVER (PARTITION BY region ORDER BY year)')}
           AS psychiatrists_change,
       {q.round_even('nurses - lag(nurses) OVER (PARTITION BY region ORDER BY year)')} AS nurses_change,
       {q.round_even('psychologists - lag(psychologists) OVER (PARTITION BY region ORDER BY year)')}
           AS psychologists_change
FROM m
"""
