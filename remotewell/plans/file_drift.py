"""How far the answers in new survey files differ from those already stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remotewell.operators.profiling import is_numeric

#: Columns that aren't answers to compare: keys, times and free text.
NOT_COMPARED = ("respondent_id", "submitted_at", "received_at", "comments")
#: The stored values of a numeric column are added up in about this many ranges at once.
RANGES = 64


def _answer(df: DataFrame, name: str) -> Column:
    """The column with NaN as missing; numbers as double."""
    if not is_numeric(df.schema[name].dataType):
        return F.col(name)
    return F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))


def _answered(df: DataFrame, keys: list[str], columns: list[str], answers: str, share: str) -> DataFrame:
    """Per group and column, the non-missing values and the share of missing ones."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("rows"), *[F.count(_answer(df, c)).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias(answers),
                               F.try_divide(F.col("rows") - F.col(c), F.col("rows")).alias(share)) for c in columns])
    return counts.select(*keys, F.inline(pairs))


def _values(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """How often each non-missing value occurs, per group and column."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), _answer(df, c).alias("value")) for c in columns])
    return (df.select(*keys, F.inline(pairs)).where("value is not null")
            .groupBy(*keys, "column", "value").agg(F.count("*").alias("n")))


def _text_distance(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Half the sum of absolute differences, which is what the smaller shares leave of 1."""
    total = Window.partitionBy("file_id", "column")
    stored = stored.withColumnRenamed("n", "stored_n")
    common = F.least(F.col("n") / F.col("answers"), F.coalesce("stored_n", F.lit(0)) / F.col("stored_answers"))
    return (new.withColumn("answers", F.sum("n").over(total)).join(stored, ["column", "value"], "left")
            .join(F.broadcast(_totals(stored, "stored_n")), "column")
            .groupBy("file_id", "column").agg(F.greatest(F.lit(0.0), 1 - F.sum(common)).alias("distance")))


def _totals(stored: DataFrame, count: str) -> DataFrame:
    """One row per column: its stored values."""
    return stored.groupBy("column").agg(F.sum(count).alias("stored_answers"))


def _number_distance(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Greatest distance of the two cumulative shares.

    Between two values of a file its own share stands still and the stored one only
    rises, so the greatest distance lies at a value of the file or just before one.
    The stored shares are added up within ranges first, then over the ranges.
    """
    cuts = stored.groupBy("column").agg(
        F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)], 10_000).alias("cuts"))
    points = stored.unionByName(new.select("column", "value", F.lit(0).cast("long").alias("n")))
    points = (points.groupBy("column", "value").agg(F.sum("n").alias("n")).join(F.broadcast(cuts), "column")
              .withColumn("range", F.size(F.filter("cuts", lambda cut: cut < F.col("value")))).drop("cuts"))
    ranges = points.groupBy("column", "range").agg(F.sum("n").alias("total"))
    before = Window.partitionBy("column").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("column", "range", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("lower"))
    within = Window.partitionBy("column", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    points = (points.withColumn("up_to", F.sum("n").over(within)).join(F.broadcast(ranges), ["column", "range"])
              .select("column", "value", (F.col("up_to") + F.col("lower")).alias("stored_up_to"), F.col("n").alias("stored_n")))
    whole = Window.partitionBy("file_id", "column")
    own = new.withColumn("answers", F.sum("n").over(whole)).withColumn(
        "up_to", F.sum("n").over(whole.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)))
    at = F.abs(F.col("up_to") / F.col("answers") - F.col("stored_up_to") / F.col("stored_answers"))
    just_before = F.abs((F.col("up_to") - F.col("n")) / F.col("answers")
                        - (F.col("stored_up_to") - F.col("stored_n")) / F.col("stored_answers"))
    return (own.join(points, ["column", "value"]).join(F.broadcast(_totals(stored, "n")), "column")
            .groupBy("file_id", "column").agg(F.max(F.greatest(at, just_before)).alias("distance")))


def survey_file_drift(records: DataFrame, survey: DataFrame) -> DataFrame:
    """One row per file and question, before the files' records join the stored survey.

    ``answers`` are the file's non-missing values, ``missing_share`` and
    ``stored_missing_share`` the missing ones by rows.  ``distance`` lies between 0
    (equal distributions) and 1: total variation for text, the greatest difference of
    the cumulative shares for numbers, and null if either side has no value.  Null and
    NaN are missing; infinities, empty texts and repeated rows count.  An empty stored
    survey has no missing share.
    """
    columns = [c for c in survey.columns if c not in NOT_COMPARED]
    numbers = [c for c in columns if is_numeric(survey.schema[c].dataType)]
    texts = [c for c in columns if c not in numbers]
    distances = _text_distance(_values(records, ["file_id"], texts), _values(survey, [], texts)).unionByName(
        _number_distance(_values(records, ["file_id"], numbers), _values(survey, [], numbers)))
    stored = _answered(survey, [], columns, "stored_answers", "stored_missing_share").drop("stored_answers")
    return (_answered(records, ["file_id"], columns, "answers", "missing_share")
            .join(F.broadcast(stored), "column").join(distances, ["file_id", "column"], "left")
            .select("file_id", "column", "answers", "missing_share", "stored_missing_share", "distance"))
