"""Reading the survey tool's CSV exports, each stored as one row of text.

The CSV text is split into records on the executors; types are checked by Spark.
Every record is kept: ``reason`` says why one can't be used, and is null otherwise.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from remotewell.sources.tables import SURVEY_SCHEMA

#: A quoted or plain field and what ends it.
FIELD = re.compile(r'(?:"([^"]*(?:""[^"]*)*)"|([^,\n]*?))(,|\r?\n|\Z)')
#: Records handed to Spark at once.
BATCH = 4096
#: Columns of a survey row that its file has, not the record.
OF_FILE = ("received_at",)
UTC_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
NUMBERS = {"int": r"^[+-]?[0-9]+\z", "double": r"^[+-]?[0-9]+(\.[0-9]+)?\z"}


def records(content: str) -> Iterator[list[str]]:
    """The records of a CSV text as lists of literal fields; empty lines are left out."""
    row: list[str] = []
    for found in FIELD.finditer(content, 1 if content.startswith("\ufeff") else 0):
        quoted, plain, end = found.groups()
        row.append(plain if quoted is None else quoted.replace('""', '"'))
        if end != ",":
            if len(row) > 1 or plain != "":
                yield row
            row = []


def parse_survey_files(files: DataFrame) -> DataFrame:
    """One row per record of every file: ``file_id``, ``reason``, ``fields`` and the typed survey columns.

    ``fields`` has the raw text of a record that can't be used, and is null otherwise.

    ``files`` has ``file_id``, ``received_at`` and ``content``.  A record can't be
    used if its number of fields is not the header's, it has no respondent, its
    time is not a UTC time, or a number is malformed or too large.
    """
    asked = [f for f in SURVEY_SCHEMA.fields if f.name not in OF_FILE]
    names = [f.name for f in asked]
    raw = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
                        T.StructField("whole", T.BooleanType()), T.StructField("fields", T.ArrayType(T.StringType())), *[T.StructField(n, T.StringType()) for n in names]])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, content in enumerate(batch["content"]):
                rows = records(content.as_py() or "")
                header = next(rows, [])
                place = [header.index(n) if n in header else None for n in names]

                def packed(held: list[list[str]], place: list = place, header: list = header, i: int = i,
                           batch: pa.RecordBatch = batch) -> pa.RecordBatch:
                    columns = [pa.array([r[p] if p is not None and p < len(r) else None for r in held], pa.string())
                               for p in place]
                    of_file = [batch[n].take(pa.array([i] * len(held), pa.int64())) for n in ("file_id", "received_at")]
                    whole = pa.array([len(r) == len(header) for r in held], pa.bool_())
                    fields = pa.array(held, pa.list_(pa.string()))
                    return pa.RecordBatch.from_arrays([*of_file, whole, fields, *columns],
                                                      ["file_id", "received_at", "whole", "fields", *names])

                held = []
                for row in rows:
                    held.append(row)
                    if len(held) == BATCH:
                        yield packed(held)
                        held = []
                if held:
                    yield packed(held)

    text = files.select("file_id", "received_at", "content").mapInArrow(split, raw)
    typed, reason = {}, F.when(~F.col("whole"), "number of fields").when(
        F.coalesce("respondent_id", F.lit("")) == "", "respondent_id")
    for field in asked:
        kind, column = field.dataType.simpleString(), F.col(field.name)
        if kind == "timestamp":
            typed[field.name] = F.when(column.rlike(UTC_TIME), column.try_cast(kind))
            reason = reason.when(typed[field.name].isNull(), field.name)
        elif kind in NUMBERS:
            typed[field.name] = F.when(column.rlike(NUMBERS[kind]), column.try_cast(kind))
            reason = reason.when((column != "") & typed[field.name].isNull(), field.name)
    return text.select("file_id", reason.alias("reason"), F.when(reason.isNotNull(), F.col("fields")).alias("fields"),
                       *[typed.get(n, F.col(n)).alias(n) for n in SURVEY_SCHEMA.fieldNames()])
