"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remotewell.session import run_dir


def key_and_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The key as ``doc_id`` and the text as ``text``; other columns can't clash any more."""
    return docs.select(F.col(f"`{key}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))


def pieces(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most ``rows`` rows, to hold few texts at a time.

    Arrow keeps the memory of earlier batches for later ones; workers live on, so it is given back.
    """
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)
        del batch
        pa.default_memory_pool().release_unused()


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Spark path and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back: computed once, safe from lost executors.

    The copy stays as long as the results that are read from it, so it is packed more tightly than by default.
    """
    path = f"{run_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
