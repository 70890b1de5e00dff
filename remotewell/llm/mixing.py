"""Mixing sources to target weights by Sainte-Laguë apportionment.

Each source has a weight and a target in words, which may exceed its size (the
source repeats) up to a limit.  The mix is a whole number of blocks of equal
length.  Blocks go one by one to the highest quotient target / (2 x blocks held
+ 1), first between the sources and then, within each, between the output shards.
A source's documents in a shard stand in a seeded random order, and its quota
takes them from the front, beginning anew after the last.  So the mix is a random
choice of documents, and at most one document per source and shard is cut.

Only one row per source and shard reaches the driver.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remotewell.llm.common import pieces

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Words in a block: as many as a power of two allows with ``FINE`` blocks in the smallest target, within these limits.
LEAST_WORDS, MOST_WORDS = 1, 64
FINE = 16
SHARDS = 8
#: Parts of a shard whose documents are put in order by separate tasks.
PARTS = 32


def targets(sizes: np.ndarray, weights: np.ndarray, total: float, limit: float) -> np.ndarray:
    """Shares of ``total`` by weight, none above ``limit`` times its size; the excess is shared anew."""
    out, top = np.zeros(len(sizes)), sizes * float(limit)
    free = sizes > 0
    left = min(float(total), float(top.sum()))
    while free.any():
        share = left * weights / weights[free].sum()
        full = free & (share >= top)
        if not full.any():
            out[free] = share[free]
            break
        out[full] = top[full]
        left -= top[full].sum()
        free &= ~full
    return out


def apportion(shares: np.ndarray, seats: int) -> np.ndarray:
    """Whole quotas that add up to ``seats``, by highest quotients share / (2 x quota + 1).

    Giving each its share rounded to the nearest whole is right but for a few
    seats, which are then given or taken one at a time.
    """
    shares = np.asarray(shares, float)
    if seats <= 0 or not shares.sum() > 0:
        return np.zeros(len(shares), np.int64)
    quota = np.floor(shares * (seats / shares.sum()) + 0.5).astype(np.int64)
    while (missing := seats - int(quota.sum())) != 0:
        if missing > 0:
            quota[np.argmax(shares / (2 * quota + 1))] += 1
        else:
            last = np.where(quota > 0, shares / np.maximum(2 * quota - 1, 1), np.inf)
            quota[np.argmin(last)] -= 1
    return quota


def block_words(targets: np.ndarray) -> int:
    """The length of a block, so that no target above 0 is missed by more than a small share."""
    least = targets[targets > 0].min(initial=FINE * MOST_WORDS) / FINE
    return int(np.clip(2 ** np.floor(np.log2(max(1.0, least))), LEAST_WORDS, MOST_WORDS))


def within(quota: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Quotas cut to ``most`` each; what is cut goes to the others with room, from the first on."""
    kept = np.minimum(quota, most)
    room = most - kept
    return kept + np.clip(quota.sum() - kept.sum() - (np.cumsum(room) - room), 0, room)


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float = 1.5, limit: float = 2.0, seed: int = 0,
                key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    ``weights`` apply to the sources in code-point order, the null source last,
    and repeat if there are more sources.  The mix holds ``share`` times all
    words.  Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (of
    the source) and ``taken`` (at most ``limit``, rounded up, times the size; a document taken
    in part gives its first words), with all other columns of ``docs`` in front
    if their names differ.  Documents without words have size and taken 0.
    The same table and seed give the same mix, however the rows are stored.
    """
    made = ["doc_id", "size", "source_size", "target", "taken", "mix_source", "mix_order", "mix_shard", "mix_part",
            "mix_before", "mix_quota", "mix_length"]
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in made]
    words = F.coalesce(F.regexp_count(F.col(f"`{text}`"), F.lit(WORD)), F.lit(0)).cast("long")
    order = F.xxhash64(F.lit(seed), F.col(f"`{key}`"))
    # Empty for the null source, so that the window and the join below share one shuffle.
    name = F.coalesce(F.concat(F.lit("="), F.col(f"`{source}`")), F.lit(""))
    rows = docs.select(
        *kept, F.col(f"`{key}`").alias("doc_id"), words.alias("size"), name.alias("mix_source"),
        order.alias("mix_order"), F.pmod(order, F.lit(SHARDS)).cast("int").alias("mix_shard"),
        F.pmod(F.shiftright(order, 8), F.lit(PARTS)).cast("int").alias("mix_part"))
    parts = (rows.groupBy("mix_source", "mix_shard", "mix_part").agg(F.sum("size").alias("words")).toPandas()
             .sort_values(["mix_source", "mix_shard", "mix_part"], ignore_index=True))
    parts["mix_before"] = _before(parts, ["mix_source", "mix_shard"])
    streams = parts.groupby(["mix_source", "mix_shard"], as_index=False)["words"].sum()
    names = sorted(streams["mix_source"].unique(), key=lambda x: (x == "", x))  # Python orders text by code point
    own = streams["mix_source"].map({x: i for i, x in enumerate(names)}).to_numpy(np.int64)
    length = streams["words"].to_numpy(np.int64)
    sizes = np.bincount(own, length, len(names)).astype(np.int64)
    target = targets(sizes, np.resize(np.asarray(weights, float), len(names)), share * sizes.sum(), limit)
    block = block_words(target)
    quota = apportion(target, round(target.sum() / block)) * block
    streams["mix_quota"] = 0
    for i in range(len(names)):
        mine = np.flatnonzero(own == i)
        streams.loc[mine, "mix_quota"] = within(apportion(length[mine], int(quota[i]) // block) * block,
                                                np.floor(length[mine] * limit).astype(np.int64))
    streams["source_size"], streams["target"] = sizes[own], target[own]
    plan = parts.drop(columns="words").merge(streams.rename(columns={"words": "mix_length"}),
                                             on=["mix_source", "mix_shard"])
    plan = docs.sparkSession.createDataFrame(
        plan[["mix_source", "mix_shard", "mix_part", "mix_before", "mix_length", "mix_quota", "source_size", "target"]],
        "mix_source string, mix_shard int, mix_part int, mix_before long, mix_length long, mix_quota long, "
        "source_size long, target double")
    earlier = (Window.partitionBy("mix_source", "mix_shard", "mix_part").orderBy("mix_order", "doc_id", "size")
               .rowsBetween(Window.unboundedPreceding, -1))
    placed = rows.withColumn("mix_own", F.coalesce(F.sum("size").over(earlier), F.lit(0))).join(
        plan, ["mix_source", "mix_shard", "mix_part"])
    start = F.col("mix_before") + F.col("mix_own")

    def taken(passes: int):
        """Words of the document that lie within the quota on one pass over the stream."""
        return F.greatest(F.lit(0), F.least(F.col("size"), F.col("mix_quota") - passes * F.col("mix_length") - start))

    total = sum((taken(i) for i in range(math.ceil(limit))), F.lit(0))
    return placed.select(*kept, "doc_id", "size", "source_size", "target", total.cast("long").alias("taken"))


def _before(parts: pd.DataFrame, by: list[str]) -> pd.Series:
    return parts.groupby(by)["words"].cumsum() - parts["words"]


def mixed_documents(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The documents of a mix: whole copies, and the first words of one taken in part.

    Takes the result of ``mix_sources`` and returns its columns; documents of
    which nothing is taken are left out.
    """
    def copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1024):
            rows, texts = [], []
            place = batch.schema.get_field_index(text)
            for i, (content, size, taken) in enumerate(zip(*(batch[c].to_pylist() for c in (text, "size", "taken")))):
                whole, part = divmod(taken, size) if size else (0, 0)
                rows += [i] * (whole + (part > 0))
                texts += [content] * whole
                if part:
                    end = next(m.end() for n, m in enumerate(re.finditer(WORD, content), 1) if n == part)
                    texts.append(content[:end])
            out = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, x.type) if n == place else x for n, x in enumerate(out.columns)], schema=batch.schema)

    return mixed.where("taken > 0").mapInArrow(copies, mixed.schema)
