"""Pairing a query set with a table of vectors, block by block.

The table is divided into shards, each turned into an index held in one row.  The
queries are stored in the work folder, in blocks of one row each.  The task that
builds an index reads them from there, block by block, so neither indexes nor
queries are copied for each other.  The best results of each query are merged.
The work folder must be on a file system that pyarrow knows.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remotewell.llm.common import filesystem, stored

#: Queries in a block.
BLOCK = 4096
#: Most tasks of a search.  Each sends on the best results it has for every query.
MOST_TASKS = 256


def is_finite_vector(vec: str, zero: bool = True) -> Column:
    """Whether a vector is not null or empty and holds only finite numbers; without ``zero``, also one that isn't 0."""
    top = F.lit(float("inf"))
    usable = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < top)) & (F.size(vec) > 0)
    if not zero:
        usable &= F.exists(vec, lambda x: x != 0)
    return F.col(vec).isNotNull() & usable


def finite_vectors(df: DataFrame, key: str, vector: str, zero: bool = True) -> DataFrame:
    """``vec_id`` and ``vec``: the rows whose vector is not null or empty and holds only finite numbers.

    Without ``zero``, vectors of zeros alone are left out as well.
    """
    rows = df.select(F.col(f"`{key}`").cast("long").alias("vec_id"), F.col(f"`{vector}`").alias("vec"))
    return rows.where(F.col("vec_id").isNotNull() & is_finite_vector("vec", zero))


def _dealt(rows: DataFrame, name: str, size: int) -> tuple[DataFrame, int]:
    """Rows dealt by key into groups of about ``size``, and the number of groups."""
    groups = max(1, -(-rows.count() // size))
    return rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")), groups


def stored_blocks(files: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and matrix of every block of queries stored in ``files``, one block in memory at a time."""
    for file in files:
        system, path = filesystem(file)
        with system.open_input_file(path) as source:
            for batch in pq.ParquetFile(source).iter_batches(1, columns=["block_data"]):
                yield pickle.loads(batch["block_data"][0].as_py())


def search_blocks(vectors: DataFrame, asked: Column, k: int, shard_rows: int,
                  build: Callable[[np.ndarray, np.ndarray], object],
                  search: Callable[[object, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]],
                  score: str, best: Column) -> DataFrame:
    """The ``k`` best results of each query over all shards.

    ``asked`` selects the queries among ``vectors`` (``vec_id``, ``vec``).
    ``build`` turns the ids and the matrix of a shard into an index; ``search``
    takes an index, query ids and the query matrix, and gives (query number, id,
    score) of candidates.  ``best`` orders scores; ties go to the smaller id.
    """
    held, shards = _dealt(vectors, "shard", shard_rows)
    queries, _ = _dealt(vectors.where(asked), "block", BLOCK)

    def packed(make: Callable[[np.ndarray, np.ndarray], object], name: str) -> Callable:
        def pack(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values("vec_id", kind="stable")
            made = make(group["vec_id"].to_numpy(np.int64), np.stack(group["vec"].to_list()))
            return pd.DataFrame({f"{name}_data": [pickle.dumps(made, protocol=5)]})
        return pack

    blocks = stored(queries.groupBy("block").applyInPandas(packed(lambda ids, vec: (ids, vec), "block"),
                                                           "block_data binary"), "search_queries").inputFiles()
    # Searching takes far longer than the size of the rows tells, so their number of partitions is set.
    index = (held.repartition(min(2 * shards, MOST_TASKS), "shard").groupBy("shard")
             .applyInPandas(packed(build, "shard"), "shard_data binary"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["shard_data"]:
                made = pickle.loads(shard.as_py())
                for ids, asking in stored_blocks(blocks):
                    query, found, scores = search(made, ids, asking)
                    yield pa.RecordBatch.from_pydict({"query_id": ids[query], "vec_id": found, "score": scores})

    found = index.mapInArrow(searched, f"query_id long, vec_id long, score {score}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(best, "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
