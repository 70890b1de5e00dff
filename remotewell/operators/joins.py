"""Lookups against the country-to-region dimension.

The dimension is small (one row per country) but the fact tables are not,
so every lookup is a map-side broadcast hash join: the facts are never
shuffled for it.  Broadcasting is only done after the dimension's size has
been measured; above the limit the join falls back to a shuffled join and
adaptive execution picks the strategy at run time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is copied to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


class DimensionError(ValueError):
    """The dimension does not hold exactly one row per key."""


@dataclass(frozen=True)
class CheckedDimension:
    """A dimension whose key was verified unique and whose row count is known."""

    frame: DataFrame
    key: str
    rows: int

    @property
    def broadcastable(self) -> bool:
        return self.rows <= BROADCAST_ROW_LIMIT

    def side(self, *cols: str) -> DataFrame:
        """The dimension projected to ``cols``, broadcast when its size allows."""
        frame = self.frame.select(*cols) if cols else self.frame
        return F.broadcast(frame) if self.broadcastable else frame


def check_dimension(dim: DataFrame, key: str) -> CheckedDimension:
    """Verify that ``key`` is unique and non-null in ``dim`` and measure its size.

    A dictionary lookup cannot multiply rows, but a join can: a repeated key
    would silently duplicate facts, so it is an error.
    """
    stats = dim.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col(key)).alias("keys"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
    ).first()
    if stats["null_keys"] or stats["rows"] != stats["keys"]:
        raise DimensionError(
            f"dimension must hold one row per {key}: {stats['rows']} rows, "
            f"{stats['keys']} distinct keys, {stats['null_keys']} null keys"
        )
    return CheckedDimension(dim, key, int(stats["rows"]))


def lookup(facts: DataFrame, dim: CheckedDimension, value: str = "region",
           on: str | None = None) -> DataFrame:
    """Add ``value`` from the dimension to every fact row by exact key match.

    Left join, so the row count never changes; unmatched and null keys get null.
    """
    key = on or dim.key
    right = dim.side(dim.key, value)
    if key != dim.key:
        right = right.withColumnRenamed(dim.key, key)
    return facts.join(right, on=key, how="left")


def unmapped_keys(facts: DataFrame, dim: CheckedDimension, key: str | None = None) -> DataFrame:
    """Fact rows whose non-null key has no exact match in the dimension."""
    key = key or dim.key
    right = dim.side(dim.key)
    if key != dim.key:
        right = right.withColumnRenamed(dim.key, key)
    return facts.where(F.col(key).isNotNull()).join(right, on=key, how="left_anti")


def bounded_by_dimension(summary: DataFrame, dim: CheckedDimension) -> DataFrame:
    """Broadcast a per-region summary: it has at most one row per dimension row."""
    return F.broadcast(summary) if dim.broadcastable else summary
