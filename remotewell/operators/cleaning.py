"""Small table-shaping steps that Spark has no single call for.

Renames, literals, equality filters, null filters, fills and recodes are
plain DataFrame calls (``withColumnsRenamed``, ``lit``, ``where``,
``dropna``, ``fillna``, ``replace``) and are used directly.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remotewell.functions import is_finite
from remotewell.operators.profiling import is_floating, numeric_columns


def project_existing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep whichever of ``cols`` exist, in the given order; an empty input keeps its schema."""
    present = set(df.columns)
    return df.select(*[c for c in cols if c in present])


def project_numeric(df: DataFrame) -> DataFrame:
    """Keep the integer and floating columns."""
    return df.select(*numeric_columns(df))


def null_non_finite(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Turn NaN and infinities into null in floating columns (all, or those named)."""
    floating = [f.name for f in df.schema.fields if is_floating(f.dataType)]
    targets = [c for c in (cols or floating) if c in floating]
    return df.withColumns({c: F.when(is_finite(c), F.col(c)) for c in targets})


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates; a column missing in one is null there."""
    frames = list(frames)
    if not frames:
        raise ValueError("nothing to stack")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
