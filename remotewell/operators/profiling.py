"""Column-by-column data-quality profiles of any DataFrame.

The column list always comes from the DataFrame's schema.  Per-column
counters for all columns are computed in one aggregation pass; distinct
counts and most-frequent values come from a long (column, value) form that
Spark de-duplicates map-side before shuffling, so a column dominated by one
value does not overload a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remotewell.functions import MISSING_TOKENS, UNICODE_SPACE, is_missing, non_nan
from remotewell.operators.aggregates import exact_quantiles, quantile_columns

FLOATING = (T.FloatType, T.DoubleType)
INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, FLOATING)


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, FLOATING + INTEGRAL + (T.DecimalType,))


def is_text(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StringType, T.VarcharType, T.CharType))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_text(f.dataType)]


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def column_catalog(df: DataFrame) -> DataFrame:
    """One row per column: position (from 1), column name and Spark type name.

    Built from the schema on the driver; it holds metadata only, never data.
    """
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return _spark(df).createDataFrame(rows, "position int, column string, data_type string")


def row_count(df: DataFrame) -> Column:
    """The table's row count as a scalar subquery column."""
    return df.select(F.count(F.lit(1))).scalar()


def _per_column(df: DataFrame, cols: list[str], metrics: dict[str, callable]) -> DataFrame:
    """Evaluate ``metrics[name](column)`` for every column in one pass, then go long.

    Output: ``column`` plus one column per metric.
    """
    if not cols:
        schema = "column string, " + ", ".join(f"{m} bigint" for m in metrics)
        return _spark(df).createDataFrame([], schema)
    aggs = []
    for i, c in enumerate(cols):
        for m, fn in metrics.items():
            aggs.append(fn(c).alias(f"_{i}_{m}"))
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), *[F.col(f"_{i}_{m}").alias(m) for m in metrics])
            for i, c in enumerate(cols)]
    return one.select(F.inline(F.array(*rows)))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column: null, or NaN in a floating column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return _per_column(df, df.columns, {
        "nulls": lambda c: F.count_if(is_missing(F.col(c), is_floating(types[c]))),
    })


def infinite_counts(df: DataFrame) -> DataFrame:
    """Values equal to +inf or -inf per numeric column; integer columns give 0."""
    types = {f.name: f.dataType for f in df.schema.fields}

    def inf(c: str) -> Column:
        if is_floating(types[c]):
            return F.count_if(F.abs(F.col(c)) == F.lit(float("inf")))
        return F.lit(0).cast("bigint")
    return _per_column(df, numeric_columns(df), {"infinities": inf})


def negative_counts(df: DataFrame) -> DataFrame:
    """Values strictly below zero per numeric column (-inf included, NaN not)."""
    return _per_column(df, numeric_columns(df), {"negatives": lambda c: F.count_if(F.col(c) < 0)})


def null_token_counts(df: DataFrame, tokens: tuple[str, ...] = MISSING_TOKENS) -> DataFrame:
    """Per text column: nulls as stored, and nulls when missing-value tokens count too."""
    return _per_column(df, text_columns(df), {
        "literal_nulls": lambda c: F.count_if(F.col(c).isNull()),
        "default_nulls": lambda c: F.count_if(F.col(c).isNull() | F.col(c).isin(*tokens)),
    })


def _comparable_text(c: str, dt: T.DataType) -> Column:
    """A text form of a value that is equal exactly when the values are equal.

    Floating -0.0 folds to 0.0 and NaN to null (NaN is a missing value).
    """
    col = F.col(c)
    if is_floating(dt):
        col = F.when(col == F.lit(0.0), F.lit(0.0)).otherwise(non_nan(col))
    return col.cast("string")


def _typed_key(c: str, dt: T.DataType) -> tuple[Column, Column, Column]:
    """(text, whole, real): the value in exactly one typed slot, the others null.

    Values are compared in their own type rather than formatted as text:
    integers, timestamps (epoch microseconds), dates and booleans as longs,
    floating values as doubles (NaN is missing; Spark groups -0.0 with 0.0),
    text as text.  Other types fall back to text.
    """
    col = F.col(c)
    none_text, none_whole, none_real = (F.lit(None).cast("string"), F.lit(None).cast("bigint"),
                                        F.lit(None).cast("double"))
    if is_text(dt):
        return col.cast("string"), none_whole, none_real
    if isinstance(dt, INTEGRAL):
        return none_text, col.cast("bigint"), none_real
    if is_floating(dt):
        return none_text, none_whole, non_nan(col.cast("double"))
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return none_text, F.unix_micros(col.cast("timestamp")), none_real
    if isinstance(dt, T.DateType):
        return none_text, F.unix_date(col).cast("bigint"), none_real
    if isinstance(dt, T.BooleanType):
        return none_text, col.cast("bigint"), none_real
    return col.cast("string"), none_whole, none_real


def long_values(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Every non-missing value as a (column, value, whole, real) row, compared in its own type.

    ``value`` holds text values, ``whole`` integral and time values, ``real``
    floating values.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = list(df.columns) if cols is None else cols
    pairs = []
    for c in cols:
        text, whole, real = _typed_key(c, types[c])
        pairs.append(F.struct(F.lit(c).alias("column"), text.alias("value"), whole.alias("whole"),
                              real.alias("real")))
    rows = df.select(*cols).select(F.inline(F.array(*pairs)))
    return rows.where(F.col("value").isNotNull() | F.col("whole").isNotNull() | F.col("real").isNotNull())


def value_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """(column, value, whole, real, n): how often each non-missing value occurs in each column."""
    return (long_values(df, cols).groupBy("column", "value", "whole", "real")
            .agg(F.count(F.lit(1)).alias("n")))


def _with_all_columns(df: DataFrame, stats: DataFrame, cols: list[str], zeros: dict[str, Column]) -> DataFrame:
    names = _spark(df).createDataFrame([(i, c) for i, c in enumerate(cols)], "_pos int, column string")
    out = names.join(stats, "column", "left")
    return out.select("_pos", "column", *[
        F.coalesce(F.col(k), v).alias(k) if v is not None else F.col(k) for k, v in zeros.items()
    ])


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact number of distinct non-missing values per column."""
    cols = list(df.columns)
    counts = value_counts(df, cols).groupBy("column").agg(F.count(F.lit(1)).alias("distinct"))
    out = _with_all_columns(df, counts, cols, {"distinct": F.lit(0).cast("bigint")})
    return out.select("column", "distinct")


def categorical_describe(df: DataFrame) -> DataFrame:
    """Per text column: non-null count, distinct count, most frequent value and its count.

    Ties for the most frequent value go to the smallest text by code point.
    """
    cols = text_columns(df)
    counts = value_counts(df, cols)
    stats = counts.groupBy("column").agg(
        F.sum("n").alias("count"),
        F.count(F.lit(1)).alias("distinct"),
        F.min_by(F.col("value"), F.struct((-F.col("n")).alias("neg"), F.col("value"))).alias("top"),
        F.max("n").alias("freq"),
    )
    zero = F.lit(0).cast("bigint")
    out = _with_all_columns(df, stats, cols, {"count": zero, "distinct": zero, "top": None, "freq": None})
    return out.select("column", "count", "distinct", "top", "freq")


def numeric_values(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Every non-missing numeric value as a (column, x double) row; NaN is missing."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = numeric_columns(df) if cols is None else cols

    def value(c: str) -> Column:
        x = F.col(c).cast("double")
        return non_nan(x) if is_floating(types[c]) else x
    pairs = [F.struct(F.lit(c).alias("column"), value(c).alias("x")) for c in cols]
    return df.select(F.inline(F.array(*pairs))).where(F.col("x").isNotNull())


def quartiles(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Exact quartiles (q25, q50, q75) per numeric column, computed without gathering a column."""
    return quantile_columns(exact_quantiles(numeric_values(df, cols)),
                            {0.25: "q25", 0.5: "q50", 0.75: "q75"})


def numeric_describe(df: DataFrame) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max per numeric column.

    Over non-missing values (NaN is missing), infinities included; NaN results become null.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = numeric_columns(df)
    if not cols:
        return _spark(df).createDataFrame(
            [], "column string, count bigint, mean double, std double, min double, "
                "q25 double, q50 double, q75 double, max double")
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        if is_floating(types[c]):
            x = non_nan(x)
        aggs += [
            F.count(x).alias(f"_{i}_count"),
            non_nan(F.avg(x)).alias(f"_{i}_mean"),
            non_nan(F.stddev_samp(x)).alias(f"_{i}_std"),
            F.min(x).alias(f"_{i}_min"),
            F.max(x).alias(f"_{i}_max"),
        ]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"),
                     *[F.col(f"_{i}_{m}").alias(m) for m in ("count", "mean", "std", "min", "max")])
            for i, c in enumerate(cols)]
    stats = one.select(F.inline(F.array(*rows)))
    return (stats.join(quartiles(df, cols), "column", "left")
            .select("column", "count", "mean", "std", "min", "q25", "q50", "q75", "max"))


def approx_quartiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per numeric column; rank error at most n / accuracy."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        if is_floating(types[c]):
            x = non_nan(x)
        aggs.append(F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"_{i}"))
    if not cols:
        return _spark(df).createDataFrame([], "column string, q25 double, q50 double, q75 double")
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"_{i}")[0].alias("q25"),
                     F.col(f"_{i}")[1].alias("q50"), F.col(f"_{i}")[2].alias("q75"))
            for i, c in enumerate(cols)]
    return one.select(F.inline(F.array(*rows)))


def approx_distinct_counts(df: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Approximate distinct non-missing values per column, in one pass.

    Each column has a theta sketch, which keeps up to 2^lg_entries hashed values
    and so counts smaller domains exactly; larger ones are within about 2%.
    Values carry a leading character, as the sketch skips empty text.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = list(df.columns)
    counts = df.agg(*[F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(
        F.concat(F.lit("="), _comparable_text(c, types[c])), lg_entries)), F.lit(0)).alias(f"_{i}")
        for i, c in enumerate(cols)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_{i}").cast("bigint").alias("distinct_approx"))
        for i, c in enumerate(cols)])))


def duplicate_summary(df: DataFrame) -> DataFrame:
    """rows, distinct_rows and duplicate_rows over all columns (null equals null, NaN equals NaN).

    Grouping by every column de-duplicates map-side first, so a row copied a
    million times is shuffled once per partition, not a million times.
    """
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select("rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"))


def blank_text(c: Column) -> Column:
    """Empty or only Unicode white space."""
    return c.rlike("^" + UNICODE_SPACE + "*$")
