"""Data-quality reports on the raw survey and the indicator store.

They run on the tables as stored, before any cleaning, and read the column
list from the schema.  See ``remotewell.operators.profiling`` for how each
counter is computed in a single distributed pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remotewell.operators import profiling as p
from remotewell.plans import sqltext as q
from remotewell.sources.tables import FACTS_SCHEMA, SURVEY_SCHEMA


def survey_shape(survey: DataFrame) -> DataFrame:
    """Row count, column names, positions and type names of a table."""
    return p.column_catalog(survey).withColumn("rows", p.row_count(survey))


def survey_null_counts(survey: DataFrame) -> DataFrame:
    return p.null_counts(survey)


def survey_distinct_counts(survey: DataFrame) -> DataFrame:
    return p.distinct_counts(survey)


def survey_duplicate_count(survey: DataFrame) -> DataFrame:
    return p.duplicate_summary(survey)


def survey_numeric_describe(survey: DataFrame) -> DataFrame:
    return p.numeric_describe(survey)


def survey_categorical_describe(survey: DataFrame) -> DataFrame:
    return p.categorical_describe(survey)


def survey_infinite_counts(survey: DataFrame) -> DataFrame:
    return p.infinite_counts(survey)


def survey_negative_counts(survey: DataFrame) -> DataFrame:
    return p.negative_counts(survey)


def survey_null_tokens(survey: DataFrame) -> DataFrame:
    return p.null_token_counts(survey)


def survey_distinct_counts_approx(survey: DataFrame) -> DataFrame:
    return p.approx_distinct_counts(survey)


def survey_quartiles_approx(survey: DataFrame) -> DataFrame:
    return p.approx_quartiles(survey)


def quality_profile(survey: DataFrame) -> DataFrame:
    """One row per column: type, missing and distinct counts, statistics, top value,
    infinities and negatives, plus the table's duplicate-row count on every row.

    One aggregation for every per-column counter and numeric statistic, one
    (column, value) count shared by the distinct counts and the most frequent
    values, the distributed exact quartiles, and one grouping of whole rows
    for duplicates.  The per-column results are joined on the column name.
    """
    types = {f.name: f.dataType for f in survey.schema.fields}
    numeric = set(p.numeric_columns(survey))
    text = set(p.text_columns(survey))
    null_bigint = F.lit(None).cast("bigint")
    null_double = F.lit(None).cast("double")

    def counters(c: str) -> dict[str, Column]:
        floating = p.is_floating(types[c])
        x = F.col(c).cast("double")
        if floating:
            x = F.when(~F.isnan(x), x)
        out = {"nulls": F.count_if(p.is_missing(F.col(c), floating))}
        if c in numeric:
            out.update({
                "count": F.count(x), "mean": p.non_nan(F.avg(x)), "std": p.non_nan(F.stddev_samp(x)),
                "min": F.min(x), "max": F.max(x),
                "infinities": (F.count_if(F.abs(x) == F.lit(float("inf"))) if floating
                               else F.lit(0).cast("bigint")),
                "negatives": F.count_if(F.col(c) < 0)})
        else:
            out.update({
                "count": null_bigint, "mean": null_double, "std": null_double, "min": null_double,
                "max": null_double,
                "infinities": null_bigint, "negatives": null_bigint})
        return out

    cols = survey.columns
    names = ["nulls", "count", "mean", "std", "min", "max", "infinities", "negatives"]
    one = survey.agg(*[expr.alias(f"_{i}_{n}") for i, c in enumerate(cols) for n, expr in counters(c).items()])
    rows = [F.struct(F.lit(c).alias("column"), *[F.col(f"_{i}_{n}").alias(n) for n in names])
            for i, c in enumerate(cols)]
    stats = one.select(F.inline(F.array(*rows)))

    values = p.value_counts(survey).groupBy("column").agg(
        F.count(F.lit(1)).alias("distinct"),
        F.min_by(F.col("value"), F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("_top"),
        F.max("n").alias("_freq"))
    is_text = F.col("column").isin(*text) if text else F.lit(False)
    dups = p.duplicate_summary(survey).select("duplicate_rows").scalar()
    out = (p.column_catalog(survey).join(stats, "column", "left").join(values, "column", "left")
           .join(p.quartiles(survey), "column", "left"))
    return out.select(
        "column", "data_type", "nulls", F.coalesce("distinct", F.lit(0).cast("bigint")).alias("distinct"),
        "count", "mean", "std", "min", "q25", "q50", "q75", "max",
        F.when(is_text, F.col("_top")).alias("top"), F.when(is_text, F.col("_freq")).alias("freq"),
        "infinities", "negatives", dups.alias("duplicate_rows"))


def indicator_store_profile(facts: DataFrame) -> DataFrame:
    """Per store column: type name, nulls, blank texts and distinct non-null values."""
    types = {f.name: f.dataType for f in facts.schema.fields}

    def blanks(c: str):
        if p.is_text(types[c]):
            return F.count_if(p.blank_text(F.col(c)))
        return F.lit(0).cast("bigint")

    counters = p._per_column(facts, facts.columns, {
        "nulls": lambda c: F.count_if(F.col(c).isNull()),
        "blanks": blanks,
    })
    distinct = p.distinct_counts(facts)
    return (p.column_catalog(facts).join(counters, "column", "left").join(distinct, "column", "left")
            .select("column", "data_type", "nulls", "blanks", "distinct"))


def store_duplicate_count(facts: DataFrame) -> DataFrame:
    """Repeated rows and repeated record ids in the store; nothing is removed.

    Exact copies collapse map-side in the first grouping; the second groups
    the distinct rows by record id.
    """
    per_row = facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_row.groupBy("fact_id").agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    zero = F.lit(0).cast("bigint")
    totals = per_id.agg(
        F.coalesce(F.sum("_rows"), zero).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_distinct"), zero).cast("bigint").alias("distinct_rows"),
        F.count("fact_id").alias("distinct_ids"),
        F.count_if(F.col("fact_id").isNotNull() & (F.col("_rows") > 1)).alias("repeated_ids"),
    )
    return totals.select("rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"),
                         "distinct_ids", "repeated_ids")


# Reference SQL (DuckDB) for the reports above, over views named after the tables.

def _float(name: str) -> bool:
    return SURVEY_SCHEMA[name].dataType.simpleString() in ("double", "float")


def _missing(name: str) -> str:
    return f"({name} IS NULL OR isnan({name}))" if _float(name) else f"({name} IS NULL)"


_NUMERIC = [f.name for f in SURVEY_SCHEMA.fields if f.dataType.simpleString() in ("int", "bigint", "double")]
_TEXT = [f.name for f in SURVEY_SCHEMA.fields if f.dataType.simpleString() == "string"]
_ALL = [f.name for f in SURVEY_SCHEMA.fields]


def _union(parts: list[str]) -> str:
    return "\nUNION ALL ".join(parts)


SURVEY_SHAPE_SQL = _union([
    f"SELECT {i + 1} AS position, '{f.name}' AS \"column\", '{f.dataType.simpleString()}' AS data_type, "
    f"(SELECT count(*) FROM survey_responses)::BIGINT AS rows"
    for i, f in enumerate(SURVEY_SCHEMA.fields)])

SURVEY_NULL_COUNTS_SQL = _union([
    f"SELECT '{c}' AS \"column\", count_if({_missing(c)})::BIGINT AS nulls FROM survey_responses"
    for c in _ALL])


def _distinct_expr(c: str) -> str:
    if _float(c):
        return f"count(DISTINCT CASE WHEN isnan({c}) THEN NULL WHEN {c} = 0 THEN 0.0 ELSE {c} END)"
    return f"count(DISTINCT {c})"


SURVEY_DISTINCT_COUNTS_SQL = _union([
    f"SELECT '{c}' AS \"column\", {_distinct_expr(c)}::BIGINT AS distinct FROM survey_responses"
    for c in _ALL])

SURVEY_DUPLICATE_COUNT_SQL = f"""
WITH d AS (SELECT count(*) AS n FROM survey_responses GROUP BY {', '.join(_ALL)})
SELECT coalesce(sum(n), 0)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       (coalesce(sum(n), 0) - count(*))::BIGINT AS duplicate_rows FROM d
"""


def _num(c: str) -> str:
    return f"(CASE WHEN NOT isnan({c}) THEN {c} END)" if _float(c) else f"CAST({c} AS DOUBLE)"


def _nan_null(x: str) -> str:
    return f"(CASE WHEN NOT isnan({x}) THEN {x} END)"


SURVEY_NUMERIC_DESCRIBE_SQL = _union([
    f"SELECT '{c}' AS \"column\", count({_num(c)})::BIGINT AS count, {_nan_null(f'avg({_num(c)})')} AS mean, "
    f"{_nan_null(f'stddev_samp({_num(c)})')} AS std, min({_num(c)}) AS min, "
    f"{_nan_null(f'quantile_cont({_num(c)}, 0.25)')} AS q25, {_nan_null(f'quantile_cont({_num(c)}, 0.5)')} AS q50, "
    f"{_nan_null(f'quantile_cont({_num(c)}, 0.75)')} AS q75, max({_num(c)}) AS max FROM survey_responses"
    for c in _NUMERIC])

SURVEY_CATEGORICAL_DESCRIBE_SQL = _union([
    f"""SELECT '{c}' AS "column", (SELECT count({c}) FROM survey_responses)::BIGINT AS count,
       (SELECT count(DISTINCT {c}) FROM survey_responses)::BIGINT AS distinct,
       (SELECT {c} FROM survey_responses WHERE {c} IS NOT NULL GROUP BY {c}
        ORDER BY count(*) DESC, {c} COLLATE "C" LIMIT 1) AS top,
       (SELECT count(*) FROM survey_responses WHERE {c} IS NOT NULL GROUP BY {c}
        ORDER BY count(*) DESC LIMIT 1)::BIGINT AS freq"""
    for c in _TEXT])

SURVEY_INFINITE_COUNTS_SQL = _union([
    f"SELECT '{c}' AS \"column\", "
    + (f"count_if(isinf({c}))::BIGINT" if _float(c) else "count_if(false)::BIGINT")
    + " AS infinities FROM survey_responses" for c in _NUMERIC])

SURVEY_NEGATIVE_COUNTS_SQL = _union([
    f"SELECT '{c}' AS \"column\", count_if({c} < 0)::BIGINT AS negatives FROM survey_responses"
    for c in _NUMERIC])

SURVEY_NULL_TOKENS_SQL = _union([
    f"SELECT '{c}' AS \"column\", count_if({c} IS NULL)::BIGINT AS literal_nulls, "
    f"count_if({c} IS NULL OR {c} IN {q.missing_tokens()})::BIGINT AS default_nulls FROM survey_responses"
    for c in _TEXT])

QUALITY_PROFILE_SQL = f"""
WITH cat AS ({SURVEY_SHAPE_SQL}), nl AS ({SURVEY_NULL_COUNTS_SQL}), di AS ({SURVEY_DISTINCT_COUNTS_SQL}),
nu AS ({SURVEY_NUMERIC_DESCRIBE_SQL}), ca AS ({SURVEY_CATEGORICAL_DESCRIBE_SQL}),
inf AS ({SURVEY_INFINITE_COUNTS_SQL}), neg AS ({SURVEY_NEGATIVE_COUNTS_SQL}), du AS ({SURVEY_DUPLICATE_COUNT_SQL})
SELECT cat."column", cat.data_type, nl.nulls, di.distinct, nu.count, nu.mean, nu.std, nu.min, nu.q25, nu.q50,
       nu.q75, nu.max, ca.top, ca.freq, inf.infinities, neg.negatives, (SELECT duplicate_rows FROM du) AS duplicate_rows
FROM cat LEFT JOIN nl USING ("column") LEFT JOIN di USING ("column") LEFT JOIN nu USING ("column")
LEFT JOIN ca USING ("column") LEFT JOIN inf USING ("column") LEFT JOIN neg USING ("column")
"""

_FACT_COLS = [f.name for f in FACTS_SCHEMA.fields]

INDICATOR_STORE_PROFILE_SQL = _union([
    f"SELECT '{f.name}' AS \"column\", '{f.dataType.simpleString()}' AS data_type, "
    f"count_if({f.name} IS NULL)::BIGINT AS nulls, "
    + (f"count_if(regexp_matches({f.name}, '^{p.UNICODE_SPACE}*$'))::BIGINT"
       if f.dataType.simpleString() == "string" else "count_if(false)::BIGINT")
    + f" AS blanks, count(DISTINCT {f.name})::BIGINT AS distinct FROM indicator_facts"
    for f in FACTS_SCHEMA.fields])

STORE_DUPLICATE_COUNT_SQL = f"""
WITH r AS (SELECT fact_id, count(*) AS n FROM indicator_facts GROUP BY {', '.join(_FACT_COLS)}),
i AS (SELECT fact_id, sum(n) AS rows, count(*) AS d FROM r GROUP BY fact_id)
SELECT coalesce(sum(rows), 0)::BIGINT AS rows, coalesce(sum(d), 0)::BIGINT AS distinct_rows,
       (coalesce(sum(rows), 0) - coalesce(sum(d), 0))::BIGINT AS duplicate_rows,
       count(fact_id)::BIGINT AS distinct_ids,
       count_if(fact_id IS NOT NULL AND rows > 1)::BIGINT AS repeated_ids
FROM i
"""
