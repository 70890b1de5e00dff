"""Groups of vectors that are nearly parallel, found with navigable small-world graphs.

Equal vectors of a group (a label, say) are one class, compared once.  Classes are
dealt into shards, each with a graph of its own, and every shard is asked for the
neighbours of every other shard of its label and of itself.  A row with links beyond
half of its search beam may have more, so it is compared exactly with the shard: a
wider beam would take many times as long.  So are all rows if an audit, an exact comparison
of some queries, finds too many links missing.

A pair of shards gives, per class, the number of links and the smallest class it is
connected with there, not the links themselves.  So results stay small even where
thousands of vectors are all near each other.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remotewell.llm.common import stored
from remotewell.llm.components import connected_components
from remotewell.llm.neighbours import build_graph, nearest_nodes
from remotewell.llm.vectors import is_finite_vector

SHARD_ROWS = 8192
#: Width of the search beam, and how many times as many nodes a graph needs for a search to pay.
BEAM, LEAST_BEAMS = 16, 8
#: Queries of a shard that are compared exactly, and the share of their links that must be found.
AUDITED, RECALL = 128, 0.98


def build_shard(ids: np.ndarray, vec: np.ndarray, copies: np.ndarray) -> tuple[dict, dict]:
    """The classes of a shard with their vectors at length 1, and the graph over these."""
    exact = vec.astype(np.float64)
    exact /= np.abs(exact).max(1, keepdims=True)  # no square over- or underflows
    exact /= np.sqrt((exact * exact).sum(1, keepdims=True))
    return {"ids": ids, "copies": copies, "vec": exact}, build_graph(np.arange(len(ids)), exact.astype(np.float32))


def find_links(graph: dict, vec: np.ndarray, asked: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``vec`` (columns) each row of ``asked`` is linked with: found over the graph, checked exactly."""
    linked = np.zeros((len(asked), len(vec)), bool)
    audited = np.arange(0, len(asked), max(1, len(asked) // AUDITED))
    truth = asked[audited] @ vec.T >= threshold
    nodes, starts = len(graph["vec"]), np.concatenate([[0], graph["ends"][:-1]])
    full = np.full(len(asked), nodes < BEAM * LEAST_BEAMS)
    for i in range(0, 0 if full.all() else len(asked), 256):
        near = nearest_nodes(graph, asked[i:i + 256], BEAM)
        query, place = np.nonzero(near < nodes)
        node = near[query, place]
        count = graph["ends"][node] - starts[node]
        row = graph["ids"][np.repeat(starts[node] - np.cumsum(count) + count, count) + np.arange(count.sum())]
        query, place = np.repeat(query, count) + i, np.repeat(place, count)
        sure = np.einsum("nd,nd->n", asked[query], vec[row]) >= threshold
        linked[query[sure], row[sure]] = True
        full[query[sure & (place >= BEAM // 2)]] = True
    checked = ~full[audited]
    missing = (truth & ~linked[audited])[checked].sum() > (1 - RECALL) * truth[checked].sum()
    left = np.arange(len(asked)) if missing else np.flatnonzero(full)
    for i in range(0, len(left), 256):
        linked[left[i:i + 256]] = asked[left[i:i + 256]] @ vec.T >= threshold
    return linked


def smallest_reached(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a matrix of links the smallest id connected with it there, its own included."""
    row_root, column_root = rows.copy(), columns.copy()
    across = np.ascontiguousarray(linked.T)
    row_open, column_open = linked.any(1), linked.any(0)
    for start in np.flatnonzero(row_open):
        if not row_open[start]:
            continue
        own_rows, own_columns, new = [np.array([start])], [], np.array([start])
        row_open[start] = False
        while len(new):
            reached = np.flatnonzero(linked[new].any(0) & column_open)
            column_open[reached] = False
            own_columns.append(reached)
            new = np.flatnonzero(across[reached].any(0) & row_open) if len(reached) else reached
            row_open[new] = False
            own_rows.append(new)
        own_rows, own_columns = np.concatenate(own_rows), np.concatenate(own_columns)
        root = min(rows[own_rows].min(), columns[own_columns].min())
        row_root[own_rows], column_root[own_columns] = root, root
    return row_root, column_root


def _compared(threshold: float):
    """Turns pairs of shards into ``class_id``, ``links`` and ``root`` of every class with links in that pair."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same, graph, held, asking in zip(*(batch[c] for c in ("same", "graph", "held", "asking"))):
                held, asking = pickle.loads(held.as_py()), pickle.loads(asking.as_py())
                linked = find_links(pickle.loads(graph.as_py()), held["vec"], asking["vec"], threshold)
                if same.as_py():
                    linked |= linked.T.copy()
                    np.fill_diagonal(linked, False)
                roots = smallest_reached(linked, asking["ids"], held["ids"])
                sides = [(asking["ids"], linked @ held["copies"], roots[0])]
                if not same.as_py():
                    sides.append((held["ids"], asking["copies"] @ linked, roots[1]))
                for ids, links, root in sides:
                    some = links > 0
                    yield pa.RecordBatch.from_pydict({"class_id": ids[some], "links": links[some], "root": root[some]})
    return compare


def near_duplicate_vectors(df: DataFrame, threshold: float = 0.93, key: str = "vec_id", vector: str = "embedding",
                           label: str = "label") -> DataFrame:
    """Every vector with its number of links and the smallest key it is connected with over links.

    Two vectors of equal labels are linked if their cosine in double precision is
    ``threshold`` or more.  Returns ``vec_id``, ``n_links``, ``component_id`` and
    ``kept``, true for the one vector of each component that has the smallest key.
    Links found are exact; a few may be missed, see ``RECALL``.  Null, empty and
    zero vectors, those with null or non-finite components and rows without a label
    or key link with nothing and are kept.  Repeated rows are copies of each other.
    Vectors are of one length; other columns are ignored.
    """
    rows = df.select(F.col(f"`{key}`").cast("long").alias("vec_id"), F.col(f"`{label}`").alias("label"),
                     F.col(f"`{vector}`").alias("vec"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite_vector("vec", zero=False)
    classes = stored(rows.where(usable).groupBy("label", "vec").agg(F.min("vec_id").alias("class_id"),
                                                                    F.count("*").alias("copies")), "vector_classes")
    per_label = classes.groupBy("label").agg(F.ceil(F.count("*") / F.lit(SHARD_ROWS)).cast("int").alias("shards"))
    dealt = classes.join(per_label, "label").withColumn(
        "shard", F.pmod(F.xxhash64("class_id"), F.col("shards")).cast("int"))

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("class_id")
        made = build_shard(group["class_id"].to_numpy(np.int64), np.stack(group["vec"].to_list()),
                           group["copies"].to_numpy(np.int64))
        return group[["label", "shard", "shards"]].head(1).assign(**{
            name: [pickle.dumps(x, protocol=5)] for name, x in zip(("held", "graph"), made)})

    kind = rows.schema["label"].dataType.simpleString()
    index = stored(dealt.groupBy("label", "shard").applyInPandas(
        packed, f"label {kind}, shard int, shards int, held binary, graph binary"), "vector_graphs")
    asking = index.select("label", F.col("held").alias("asking"), F.col("shard").alias("other"),
                          F.explode(F.sequence(F.lit(0), "shard")).alias("shard"))
    met = index.withColumn("other", F.explode(F.sequence("shard", F.col("shards") - 1))).join(
        asking, ["label", "shard", "other"])
    found = stored(met.select((F.col("shard") == F.col("other")).alias("same"), "graph", "held", "asking").mapInArrow(
        _compared(threshold), "class_id long, links long, root long"), "vector_links")

    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    smallest = connected_components(found.select("class_id", "root")).withColumnRenamed("id", "class_id")
    known = (classes.join(links, "class_id", "left").join(smallest, "class_id", "left")
             .select("label", "vec", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "class_id").alias("component_id")))
    # Rows that are the only one of their class and have no links need no partner.
    known = known.where("n_links > 0")
    own = F.when(usable, F.col("vec"))  # null finds no partner
    joined = rows.withColumn("vec", own).join(known, ["label", "vec"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"),
                         F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
