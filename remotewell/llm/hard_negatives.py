"""Hard negatives: for an anchor and a similar row of its label, the rows of other labels that score almost as high.

Scores are inner products of whole numbers.  Rows and anchors meet in blocks, each
pair of blocks in a task of its own.  First every block gives each anchor's best
rows of its own label, from which the positives are chosen.  Then every block
gives, per positive, the best rows of other labels in the range that its score
allows.  Nothing further down in a block can be among the results.

Both kinds of rows are shuffled by anchor and sorted by a packed key: anchor,
descending score, positives first, id.  A stream over the sorted rows opens a
window at each positive and gives it the negatives that follow, until it has
enough or scores fall below its range.  It holds no more than the open windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remotewell.llm.common import stored
from remotewell.llm.vectors import is_finite_vector

#: Rows, and anchors, in a block.
BLOCK_ROWS = 16_384
#: Anchors scored at once.
TOGETHER = 256


def best_of(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the ``k`` highest allowed scores of each row, ties to the smaller column."""
    held = np.where(allowed, scores, -np.inf)
    if held.shape[1] > k:
        bar = np.partition(held, -k, axis=1)[:, -k, None]
        above, level = held > bar, allowed & (held == bar)
        allowed = above | level & (np.cumsum(level, 1, dtype=np.int32) <= k - above.sum(1, keepdims=True))
    return np.nonzero(allowed)


def _matrix(table: pa.Table, column: str, scale: int) -> np.ndarray:
    held = table[column].combine_chunks()
    return np.floor(held.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale).reshape(len(held), -1)


def _blocks(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    return rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")), blocks


def _meet(rows: DataFrame, n_rows: int, anchors: DataFrame, n_anchors: int, scale: int,
          choose: Callable[[np.ndarray, np.ndarray, pa.Table], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Score every block of anchors with every block of rows: ``anchor_id``, ``vec_id`` and ``score`` of what is chosen.

    ``choose`` gets the scores of some anchors (NaN with themselves), whether labels
    agree, and the anchors' table, and gives anchor and row numbers of the chosen.
    """
    left = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_anchors - 1)))).groupBy("block", "part")
    # New names for the anchors' columns, as both sides come from one table.
    right = anchors.select(*[F.col(c).alias(c) for c in anchors.columns],
                           F.explode(F.sequence(F.lit(0), F.lit(n_rows - 1))).alias("block")).groupBy("block", "part")

    def scored(held: pa.Table, asking: pa.Table) -> pa.Table:
        out = []
        if held.num_rows and asking.num_rows:
            held = held.sort_by("vec_id")
            ids, labels, vec = held["vec_id"].to_numpy(), held["label"].combine_chunks(), _matrix(held, "vec", scale)
            names = pa.concat_arrays([labels, asking["label"].combine_chunks()]).dictionary_encode().indices.to_numpy()
            labels, own = names[:len(ids)], names[len(ids):]
            for i in range(0, asking.num_rows, TOGETHER):
                part = asking.slice(i, TOGETHER)
                scores = _matrix(part, "vec", scale) @ vec.T
                anchor_ids = part["vec_id"].to_numpy()
                scores[anchor_ids[:, None] == ids[None, :]] = np.nan  # no row is its own partner
                anchor, row = choose(scores, own[i:i + TOGETHER, None] == labels[None, :], part)
                out.append((anchor_ids[anchor], ids[row], scores[anchor, row].astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("anchor_id", "vec_id", "score"), columns)))

    return left.cogroup(right).applyInArrow(scored, "anchor_id long, vec_id long, score long")


def hard_negatives(df: DataFrame, asked: Column, positives: int = 5, negatives: int = 5, least: int = 80,
                   scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and positive the first ``negatives`` rows of other labels that are almost as close.

    ``asked`` is a condition on ``vec_id`` that selects the anchors.  Components
    become whole numbers, floor(``scale`` x component); scores are inner products,
    higher ones first, ties by the smaller key.  An anchor's positives are its first
    ``positives`` other rows of the same label.  A negative scores at least
    ``least`` percent of the positive's score and at most as much as it.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without key or label and those whose vector is null, empty or holds null or
    non-finite components take no part.  Vectors are of one length, keys are unique,
    and scores must stay below 2^46.  Other columns are ignored.
    """
    rows = df.select(F.col(f"`{key}`").cast("long").alias("vec_id"), F.col(f"`{label}`").alias("label"),
                     F.col(f"`{vector}`").alias("vec"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite_vector("vec"))
    (rows, n_rows), (anchors, n_anchors) = _blocks(rows, "block"), _blocks(rows.where(asked), "part")

    def same_label(scores: np.ndarray, same: np.ndarray, part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return best_of(scores, same & ~np.isnan(scores), positives)

    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = _meet(rows, n_rows, anchors, n_anchors, scale, same_label).withColumn("rank", F.row_number().over(order))
    near = stored(near.where(F.col("rank") <= positives).drop("rank"), "hard_negative_positives")

    def in_range(scores: np.ndarray, same: np.ndarray, part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        bars = np.full((len(scores), positives), np.nan)
        for i, held in enumerate(part["bars"].to_pylist()):
            bars[i, :len(held)] = held
        other = ~same & ~np.isnan(scores)
        chosen = np.zeros(scores.shape, bool)
        for bar in bars.T[:, :, None]:
            chosen[best_of(scores, other & (100 * scores <= 100 * bar) & (100 * scores >= least * bar), negatives)] = True
        return np.nonzero(chosen)

    bars = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("bars"))
    far = _meet(rows, n_rows, anchors.join(bars, "vec_id"), n_anchors, scale, in_range)

    def keyed(rows: DataFrame, negative: bool) -> DataFrame:
        return rows.select(F.struct("anchor_id", (-F.col("score")).alias("down"), F.lit(negative).alias("negative"),
                                    "vec_id").alias("key"))

    def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            out = []
            keys = batch["key"].flatten()
            for own, down, negative, vec_id in zip(*(x.to_pylist() for x in keys)):
                if own != anchor:
                    anchor, windows = own, []
                if not negative:
                    windows.append([vec_id, -down, 0])
                    continue
                windows = [w for w in windows if w[2] < negatives and -100 * down >= least * w[1]]
                for window in windows:
                    window[2] += 1
                    out.append((own, window[0], window[2], vec_id, window[1], -down))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int32() if i == 2 else pa.int64()) for i, x in enumerate(
                zip(*out) if out else [[]] * 6)], ["anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                                                   "negative_score"])

    ordered = keyed(near, False).unionByName(keyed(far, True)).repartition("key.anchor_id").sortWithinPartitions("key")
    return ordered.mapInArrow(streamed, "anchor_id long, positive_id long, rank int, negative_id long, "
                                        "positive_score long, negative_score long")
