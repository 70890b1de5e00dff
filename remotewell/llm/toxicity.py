"""Toxicity by the nearest labelled examples.

Texts are vectors over all terms that the examples hold.  A term weighs by TF-IDF,
and the more, the more surely it marks toxic examples.  The neighbours of a text are
the labelled examples with the highest cosine, found exactly: examples lie in
blocks, and the index keeps the largest weight of each common term per block.  A
block's common terms are read only for texts whose bound reaches the neighbours
they have by their rarer terms alone.  Neighbours vote by nearness, and their keys
are returned as evidence.

A text is read once, for the counts of its terms.  How rare a term is counts all
documents, not the examples alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remotewell.llm.common import key_and_text, pieces, stored

#: Most labelled examples used, about (a random choice by key), and the characters they hold together.  The index
#: over them is built on the driver and read by every task, so its size has this bound.
EXAMPLES, CHARACTERS = 20_000, 16_000_000
#: Characters of the longest text used as an example.
LONGEST = 200_000
WORD = re.compile(r"[^\W_]+")
NEIGHBOURS = 16
BLOCK = 64
#: Terms kept as dense columns: those in the most examples.
COMMON = 512
#: Texts looked up together.
TOGETHER = 32
#: More than single precision can be off in a cosine; neighbours are chosen among those within it in double precision.
SLACK = 1e-5
#: Weight of the overall toxic share among the votes, and of a neighbour at cosine 1.
PRIOR, NEAR = 1.0, 4.0


def example_terms(examples: DataFrame) -> pa.Table:
    """``doc_id``, ``label``, ``terms``, ``counts`` and ``places`` of every example.

    A place is a hash of the term with the words before and after it, where it stands first.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 512):
            terms, counts, places = [], [], []
            for text in batch["text"]:
                words = WORD.findall((text.as_py() or "").lower())
                first = dict(zip(reversed(words), range(len(words) - 1, -1, -1)))
                found = Counter(words)
                terms.append(list(found))
                counts.append(list(found.values()))
                around = (" ".join([x, *words[max(0, first[x] - 1):first[x] + 2]]) for x in found)
                places.append(np.fromiter(map(xxhash.xxh64_intdigest, around), np.uint64, len(found)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["label"], pa.array(terms, pa.list_(pa.string())),
                 pa.array(counts, pa.list_(pa.int32())), pa.array(places, pa.list_(pa.int64()))],
                ["doc_id", "label", "terms", "counts", "places"])

    kind = examples.schema["doc_id"].dataType.simpleString()
    return examples.select("doc_id", "label", "text").mapInArrow(
        read, f"doc_id {kind}, label int, terms array<string>, counts array<int>, places array<bigint>").toArrow()


def marking(terms: np.ndarray, places: np.ndarray, labels: np.ndarray, size: int) -> np.ndarray:
    """How surely each of ``size`` terms marks toxic examples: its log-likelihood ratio, 0 if it is no more
    frequent in them than in others.

    Copies of one toxic text would make all of its words suspect.  So equal places, as copies have them, count once.
    """
    _, first, same = np.unique(places, return_index=True, return_inverse=True)
    share = np.bincount(same, labels) / np.bincount(same)
    n, toxic = np.bincount(terms[first], minlength=size), np.bincount(terms[first], share, size)
    usual = toxic.sum() / max(1, n.sum())
    if not 0 < usual < 1:
        return np.zeros(size)
    calm = n - toxic
    ratio = 2 * (toxic * np.log(np.maximum(toxic, 1e-9) / np.maximum(n * usual, 1e-9))
                 + calm * np.log(np.maximum(calm, 1e-9) / np.maximum(n * (1 - usual), 1e-9)))
    return np.where(toxic > n * usual, np.maximum(ratio, 0), 0)


def term_counts(docs: DataFrame, numbers: dict[str, int]) -> DataFrame:
    """``doc_id`` with ``terms`` and ``counts``, the numbers of the known terms in the text and how often each occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 512):
            terms, counts = [], []
            for text in batch["text"]:
                words = Counter(WORD.findall((text.as_py() or "").lower()))
                found = sorted((numbers[x], n) for x, n in words.items() if x in numbers)
                terms.append([x for x, _ in found])
                counts.append([n for _, n in found])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(terms, pa.list_(pa.int32())),
                                              pa.array(counts, pa.list_(pa.int32()))], ["doc_id", "terms", "counts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, terms array<int>, counts array<int>")


def flat(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The row of every element of an array of lists, and the elements."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False)), lists.flatten()


class BlockMaxIndex:
    """Examples by term: the most common terms as dense blocks with their largest weights, the others as lists."""

    def __init__(self, weight: np.ndarray, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, size: int) -> None:
        self.weight, self.blocks = weight, -(-size // BLOCK)
        value, held = self.vectors(rows, terms, counts, size), np.bincount(terms, minlength=len(weight))
        self.column = np.full(len(weight), -1)
        common = np.argsort(-held, kind="stable")[:COMMON]
        self.column[common] = np.arange(len(common))
        dense = self.column[terms] >= 0
        self.dense = np.zeros((self.blocks, COMMON, BLOCK), np.float32)
        self.dense[rows[dense] // BLOCK, self.column[terms[dense]], rows[dense] % BLOCK] = value[dense]
        self.most = self.dense.max(2, initial=0).T
        order = np.flatnonzero(~dense)[np.argsort(terms[~dense], kind="stable")]
        self.rows, self.values = rows[order].astype(np.int32), value[order]
        self.held = np.where(self.column < 0, held, 0)
        self.start = np.cumsum(self.held) - self.held

    def vectors(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
        """The weights of the terms in ``size`` texts, each text's vector of length 1."""
        value = (1 + np.log(counts)) * self.weight[terms]
        return value / np.sqrt(np.bincount(rows, value * value, size))[rows]

    def nearest(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, size: int,
                k: int = NEIGHBOURS) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each of ``size`` texts the numbers and cosines of the ``k`` nearest examples that share a term,
        ties to the smaller number."""
        value, width = self.vectors(rows, terms, counts, size), self.blocks * BLOCK
        column = self.column[terms]
        asked = np.zeros((size, COMMON), np.float32)
        asked[rows[column >= 0], column[column >= 0]] = value[column >= 0]
        length = self.held[terms]
        at = np.repeat(self.start[terms] - np.cumsum(length) + length, length) + np.arange(length.sum())
        rare = np.bincount(np.repeat(rows * width, length) + self.rows[at],
                           np.repeat(value, length) * self.values[at], size * width)
        score = rare.astype(np.float32).reshape(size, self.blocks, BLOCK)
        rare, last = rare.reshape(size, width), max(0, self.blocks - k)
        # Common terms only add to a score.  So the k-th best block without them is a lower limit for the k-th neighbour.
        best = score.max(2)
        least = np.partition(best, last, 1)[:, last] if self.blocks >= k else np.zeros(size)
        reached = best + asked @ self.most >= least[:, None] - SLACK
        for block in np.flatnonzero(reached.any(0)):
            texts = np.flatnonzero(reached[:, block])
            score[texts, block] += asked[texts] @ self.dense[block]
        least = np.partition(score.max(2), last, 1)[:, last] if self.blocks >= k else np.zeros(size)
        out = []
        for i in range(size):
            own = score[i].ravel()
            near = np.flatnonzero(own >= max(least[i] - SLACK, 1e-30))
            if len(near) > k:
                near = near[own[near] >= np.partition(own[near], -k)[-k] - SLACK]
            cosine = rare[i, near] + self.dense[near // BLOCK, :, near % BLOCK].astype(float) @ asked[i].astype(float)
            cosine = np.round(cosine, 12)
            order = np.argsort(-cosine, kind="stable")[:k]
            out.append((near[order], cosine[order]))
        return out


def score_toxicity(docs: DataFrame, examples: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", characters: str | None = None) -> DataFrame:
    """The toxicity of every document, from 0 to 1.

    ``examples`` has texts with a label of 0 or 1 (null: skipped); about as many are
    used as ``EXAMPLES`` and ``CHARACTERS`` allow, none over ``LONGEST``.  ``characters``
    names a column of ``examples`` with the length of the text, if there is one: examples
    joined from two tables can then be counted without moving their texts.  Returns ``doc_id``, ``score`` and
    ``evidence``, the keys of the neighbours, nearest first.  A text that shares
    no term with any example, as a null or empty one, gets the toxic share of all
    examples and has no evidence.  Without examples every score is 0.  Repeated
    rows are kept; other columns are ignored.
    """
    known = examples.select(F.col(f"`{key}`").alias("doc_id"), F.col(f"`{text}`").alias("text"),
                            F.col(f"`{label}`").cast("int").alias("label"),
                            F.coalesce(F.col(f"`{characters}`") if characters else F.length(F.col(f"`{text}`")),
                                       F.lit(0)).alias("size")).where("label is not null")
    known = known.where(F.col("size") <= LONGEST)
    rows, total = known.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    share = min(1.0, EXAMPLES / max(1, rows), CHARACTERS / max(1, total))
    known = example_terms(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)))
    order = pc.sort_indices(known, [("doc_id", "ascending"), ("label", "ascending")]).to_numpy()
    names, labels = known["doc_id"].combine_chunks().take(pa.array(order)), known["label"].to_numpy()[order].astype(float)
    owner, words = flat(known["terms"].combine_chunks())
    owner = np.argsort(order).astype(np.int32)[owner]
    words = words.dictionary_encode()
    numbers, terms = {x: i for i, x in enumerate(words.dictionary.to_pylist())}, words.indices.to_numpy()
    counts, places = (flat(known[x].combine_chunks())[1].to_numpy() for x in ("counts", "places"))
    del known, words
    sure = marking(terms, places, labels[owner], len(numbers))
    # Sorted by term and in the smallest types, as every task reads them.
    order, each = np.lexsort([owner, terms]), np.bincount(terms, minlength=len(numbers))
    owner = owner[order].astype(np.min_scalar_type(len(labels)))
    counts = counts[order].astype(np.min_scalar_type(counts.max(initial=0)))
    del places, terms, order
    prior = float(labels.mean()) if len(labels) else 0.0

    rows = key_and_text(docs, key, text)
    kind = rows.schema["doc_id"].dataType.simpleString()
    counted = stored(term_counts(rows, numbers), "toxicity_counts")
    found = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    held = np.zeros(len(numbers))
    held[found["term"].to_numpy()] = found["count"].to_numpy()
    weight = (1 + np.log((1 + counted.count()) / (1 + held))) * (1 + sure)


    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = np.repeat(np.arange(len(each), dtype=np.int32), each)
        index = BlockMaxIndex(weight, owner.astype(np.int32), terms, counts.astype(np.float32),
                              len(labels)) if len(labels) else None
        for batch in pieces(batches, TOGETHER):
            own, asked = flat(batch["terms"])
            near = index.nearest(own, asked.to_numpy(), flat(batch["counts"])[1].to_numpy(),
                                 batch.num_rows) if index else [(np.zeros(0, int), np.zeros(0))] * batch.num_rows
            votes = [1 / (1 / NEAR + 1 - cosine) for _, cosine in near]
            scores = [(v @ labels[x] + PRIOR * prior) / (v.sum() + PRIOR) for v, (x, _) in zip(votes, near)]
            ends = np.cumsum([0, *(len(x) for x, _ in near)])
            evidence = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                names.take(pa.array(np.concatenate([x for x, _ in near]))))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64()), evidence],
                                             ["doc_id", "score", "evidence"])

    return counted.mapInArrow(judge, f"doc_id {kind}, score double, evidence array<{kind}>")
