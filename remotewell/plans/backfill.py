"""The regional overview as it stood at the end of every past month.

Nothing is computed once per month.  Survey rows are added up per month of receipt
and region, and later months take the sums of earlier ones.  Of the indicator store,
rows that no fetch ever replaced are the same in all months and are added up once.
Only fetched records and the stored rows they replaced are followed by month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remotewell.functions import RATING_MAX, round_even, to_number, utc_date
from remotewell.operators.joins import CheckedDimension, lookup
from remotewell.plans.extract import is_kept, parse_pages
from remotewell.plans.indicators import STAFFING_CODES, parsed
from remotewell.plans.survey import RATINGS


def month_number(at: str) -> Column:
    """Months since the year 0 of a timestamp, in UTC."""
    day = utc_date(at)
    return F.year(day) * 12 + F.month(day) - 1


def monthly_answers(survey: DataFrame) -> DataFrame:
    """Sums and counts of the ratings per ``region`` and month of receipt (``month``)."""
    b, i, s = (F.col(c).cast("long") for c in RATINGS.values())
    whole = b - i + s  # null unless all three are there
    return survey.select("region", month_number("received_at").alias("month"), b.alias("b"), i.alias("i"), s.alias("s"),
                         whole.alias("w")).groupBy("region", "month").agg(
        *[f(c).alias(f"{name}_{c}") for c in "bisw" for name, f in (("sum", F.sum), ("n", F.count))])


def page_spans(pages: DataFrame, last: Column) -> DataFrame:
    """The months ``first`` to ``final`` for which a fetch is the latest usable one of its page, by ``fetch_id``."""
    in_month = pages.where("usable").groupBy("code", "page", month_number("requested_at").alias("first")).agg(
        F.max_by("fetch_id", F.struct("requested_at", "fetch_id")).alias("fetch_id"))
    following = F.lead("first").over(Window.partitionBy("code", "page").orderBy("first"))
    return in_month.select("fetch_id", "first", F.coalesce(following - 1, last).alias("final")).where("first <= final")


def monthly_staffing(facts: DataFrame, pages: DataFrame, dim: CheckedDimension, first: Column, last: Column) -> DataFrame:
    """Mean staffing per ``month`` and ``region`` over the store as it was at the end of that month."""
    spans = page_spans(pages, last).select("fetch_id", F.greatest("first", first).alias("first"), "final")
    records = (pages.join(spans.where("first <= final"), "fetch_id")
               .select("code", "first", "final", F.explode("records").alias("r")).where(is_kept(F.col("r")))
               .select("code", F.sequence("first", "final").alias("months"), F.col("r.Id").try_cast("bigint").alias("fact_id"),
                       F.col("r.SpatialDim").alias("country"), to_number(F.col("r.Value")).alias("value_num")))
    replaced = records.where("fact_id is not null").select("fact_id", F.explode("months").alias("month")).distinct()
    replaced = replaced.groupBy("fact_id").agg(F.collect_list("month").alias("replaced"))  # one per month at most

    every = F.sequence(first, last)
    stored = (facts.where(F.col("code").isin(*STAFFING_CODES))
              .select("fact_id", "code", "country", parsed(facts, "value_num").alias("value_num"))
              .join(replaced, "fact_id", "left"))
    rows = [stored.where("replaced is null").withColumn("month", F.lit(None).cast("int")),
            stored.where("replaced is not null").withColumn("month", F.explode(F.array_except(every, "replaced"))),
            records.where(F.col("code").isin(*STAFFING_CODES)).withColumn("month", F.explode("months"))]
    columns = ("country", "code", "month", "value_num")
    rows = lookup(rows[0].select(*columns).unionByName(rows[1].select(*columns)).unionByName(rows[2].select(*columns)), dim)
    sums = (rows.where("region is not null and value_num is not null").groupBy("region", "code", "month")
            .agg(F.sum("value_num").alias("total"), F.count("*").alias("n")))
    sums = sums.withColumn("month", F.explode(F.when(F.col("month").isNull(), every).otherwise(F.array("month"))))
    return sums.groupBy("month", "region").agg(*[
        F.try_divide(F.sum(F.when(F.col("code") == code, F.col("total"))), F.sum(F.when(F.col("code") == code, F.col("n"))))
        .alias(name) for code, name in STAFFING_CODES.items()])


def backfill_regional_overview(survey: DataFrame, facts: DataFrame, fetches: DataFrame, dim: CheckedDimension) -> DataFrame:
    """One regional overview per month from the first received answer's to the last one's, two decimals.

    Each month counts the answers received and the pages fetched before it ended
    (UTC).  The given store counts as known from the start.
    """
    received = monthly_answers(survey)
    first, last = (received.select(f("month")).scalar() for f in (F.min, F.max))
    sums = [c for c in received.columns if c not in ("region", "month")]
    so_far = (received.where("region is not null").withColumn("month", F.explode(F.sequence(F.col("month"), last)))
              .groupBy("month", "region").agg(*[F.sum(c).alias(c) for c in sums]))
    means = {name: F.try_divide(F.col(f"sum_{c}"), F.col(f"n_{c}")) / RATING_MAX for name, c in zip(RATINGS, "bis")}
    n = F.col("n_w")
    means["wellness_index"] = F.try_divide(F.col("sum_w") + RATING_MAX * n, 3 * RATING_MAX * n)
    staffing = monthly_staffing(facts, parse_pages(fetches), dim, first, last)
    day = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return so_far.join(staffing, ["month", "region"], "left").select(
        day.alias("month"), "region", *[round_even(c, 2).alias(name) for name, c in means.items()],
        *[round_even(c, 2).alias(c) for c in STAFFING_CODES.values()])
