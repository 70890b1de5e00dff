"""Structured Streaming jobs over arriving survey rows and feed payloads.

All three read the source folder as a file stream with a declared schema,
keep their progress in a checkpoint folder, and write through sinks that are
exactly-once across restarts: a stopped job restarted on the same
checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from remotewell.functions import RATING_MAX, round_even, utc_date
from remotewell.sources import store
from remotewell.sources.tables import PAYLOADS_SCHEMA, SURVEY_SCHEMA


def stream_path(spark: SparkSession, path: str) -> str:
    """The path to stream from: a folder as is, a single file through a glob matching only it.

    File streams watch folders for new files; a table stored as one file is
    read through a one-character glob so the stream still sees exactly it.
    """
    fs, hpath = store.filesystem(spark, path)
    if fs.getFileStatus(hpath).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def _read(spark: SparkSession, path: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(spark, path))


def _trigger(writer, once: bool, interval: str):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)


def survey_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                  once: bool = True, interval: str = "1 minute",
                  max_files: int | None = None) -> StreamingQuery:
    """Append arriving survey rows, unchanged, to a table partitioned by UTC receive date.

    Late rows are appended whenever they arrive: partitioning by the receive
    date, not the submission date, means no partition is ever closed.  Each
    batch is range-partitioned on (receive date, respondent) before writing,
    so a date's rows go to few tasks (about one file per date and task
    boundary rather than one per date per input task) while a date holding
    most of a batch, as today's date does in a live stream, is still split
    across tasks.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (_read(spark, source, SURVEY_SCHEMA, max_files)
            .withColumn("received_date", utc_date("received_at"))
            .repartitionByRange(tasks, "received_date", "respondent_id"))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .partitionBy("received_date").option("checkpointLocation", checkpoint))
    return _trigger(writer, once, interval).start(table)


def regional_wellness_state(rows: DataFrame) -> DataFrame:
    """Running per-region counters: responses, and exact integer sums for the mean index."""
    b, i, s = F.col("balance_rating"), F.col("isolation_rating"), F.col("support_rating")
    complete = b.isNotNull() & i.isNotNull() & s.isNotNull()
    return (rows.where(F.col("region").isNotNull()).groupBy("region").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum(F.when(complete, b.cast("long") - i + s)).alias("rating_sum"),
        F.count_if(complete).alias("complete_rows")))


def regional_wellness_view(state: DataFrame) -> DataFrame:
    """Region, responses and the mean wellness index (two decimals) from the counters."""
    n = F.col("complete_rows")
    mean = F.try_divide(F.col("rating_sum") + F.lit(RATING_MAX) * n, F.lit(3 * RATING_MAX) * n)
    return state.select("region", "responses", round_even(mean, 2).alias("wellness_index"))


def survey_regional_wellness(spark: SparkSession, source: str, table: str, checkpoint: str,
                             once: bool = True, interval: str = "1 minute",
                             max_files: int | None = None) -> StreamingQuery:
    """Keep a per-region response count and mean wellness index up to date.

    The counters live in the checkpointed state store.  After every batch the
    complete current result is committed as a new version of ``table`` (see
    ``remotewell.sources.store``), so readers of the newest complete version
    never see a half-written table, and a replayed batch publishes the same
    rows again rather than counting twice.  The version this query published
    for its previous batch is then removed.
    """
    state = regional_wellness_state(_read(spark, source, SURVEY_SCHEMA, max_files))
    published: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        version = store.commit_version(regional_wellness_view(batch), table)
        for old in published:
            store.remove_version(spark, old)
        published[:] = [version]

    writer = (state.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, once, interval).start()


# Reference SQL (DuckDB): the final result once the whole source has been read.

SURVEY_STREAM_INGEST_SQL = """
SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS received_date FROM survey_responses
"""

SURVEY_STREAM_REGIONAL_WELLNESS_SQL = """
SELECT region, count(*)::BIGINT AS responses,
       round_even(avg((balance_rating / 5.0 + (1 - isolation_rating / 5.0) + support_rating / 5.0) / 3.0) * 100, 0)
           / 100 AS wellness_index
FROM survey_responses WHERE region IS NOT NULL GROUP BY region
"""
