"""How far the words of a language's sources differ from each other and from the whole language.

Each source of a language is a distribution over the terms the language keeps.
Sources are compared in unordered pairs: a task gets both sides' sorted arrays of
term numbers and counts, finds the shared terms by searching the shorter array's
numbers in the longer one, and prices shared, one-sided and absent terms in both
directions.  Absent terms all cost the same, so none is listed.  Vocabularies are
cut into slices of bounded size, compared apart and added up.

A share is a whole number of billionths, and all arithmetic is exact.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remotewell.llm.common import stored

#: Runs of letters in UTF-8: ASCII letters and all other characters outside ASCII.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Documents of a language that a term must be in, to be kept.
LEAST_DOCUMENTS = 3
#: Terms in a slice of a vocabulary, about.
SLICE_TERMS = 1 << 20
#: Terms that a task counts, over all groups, before it passes the counts on.
HELD_TERMS = 400_000
WHOLE = 1_000_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, ``n``, ``docs``: occurrences and documents.

    Every group also has the term '' with no occurrence, so groups without terms are known.
    """
    def passed_on(found: dict[tuple, tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (occurrences, documents) in found.items():
            terms = [b"", *occurrences]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(lang, pa.string()), len(terms)), pa.repeat(pa.scalar(source, pa.string()), len(terms)),
                 pa.array(terms, pa.binary()).cast(pa.string()), pa.array([0, *occurrences.values()], pa.int64()),
                 pa.array([0, *(documents[t] for t in occurrences)], pa.int64())],
                ["lang", "source", "term", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))
        held = 0
        for batch in batches:
            groups = zip(batch["lang"].to_pylist(), batch["source"].to_pylist())
            for group, text in zip(groups, batch["text"].cast(pa.binary())):
                words = Counter(TERM.findall(text.as_py().lower()))  # lower() of bytes changes A-Z alone
                occurrences, documents = found[group]
                held -= len(occurrences)
                occurrences.update(words)
                documents.update(words.keys())
                held += len(occurrences)
                if held >= HELD_TERMS:
                    yield from passed_on(found)
                    found.clear()
                    held = 0
        yield from passed_on(found)

    return (docs.mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def shares(count: np.ndarray | int, total: int) -> np.ndarray | int:
    """1 + floor(``WHOLE`` x (count + 1) / total), three digits at a time so that no product overflows."""
    quotient, rest = np.divmod(np.asarray(count, np.int64) + 1, total)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, total)
        quotient = quotient * 1000 + more
    return 1 + quotient


def price(a: np.ndarray, n_a: np.ndarray, total_a: int, b: np.ndarray, n_b: np.ndarray, total_b: int,
          size: int) -> tuple[int, int]:
    """The divergence of side a from side b and of b from a over a slice of ``size`` terms.

    ``a`` and ``b`` are ascending term numbers, ``n_a`` and ``n_b`` their counts.
    """
    if not size:
        return 0, 0
    if len(a) > len(b):
        return price(b, n_b, total_b, a, n_a, total_a, size)[::-1]
    at = np.searchsorted(b, a)
    shared = at < len(b)
    shared[shared] = b[at[shared]] == a[shared]
    alone = np.ones(len(b), bool)
    alone[at[shared]] = False
    p, q = shares(n_a, total_a), shares(n_b, total_b)
    p0, q0 = shares(0, total_a), shares(0, total_b)
    absent = size - len(a) - int(alone.sum())

    def cost(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) * (p - q) // q

    pairs = [(p[shared], q[at[shared]]), (p[~shared], q0), (p0, q[alone])]
    return (sum(int(cost(x, y).sum()) for x, y in pairs) + absent * int(cost(p0, q0)),
            sum(int(cost(y, x).sum()) for x, y in pairs) + absent * int(cost(q0, p0)))


def _priced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prices pairs of a slice: one row per direction."""
    def side(row: pa.StructScalar | pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        held = row.values
        if held is None:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        return tuple(held.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))

    for batch in batches:
        out = []
        for i, row in enumerate(batch.select(["lang", "a", "b", "total_a", "total_b", "size"]).to_pylist()):
            forth, back = price(*side(batch["terms_a"][i]), row["total_a"], *side(batch["terms_b"][i]), row["total_b"],
                                row["size"])
            out += [(row["lang"], row["a"], row["b"], forth), (row["lang"], row["b"], row["a"], back)]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64() if i == 3 else pa.string()) for i, x in enumerate(
            zip(*out) if out else [[]] * 4)], ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, terms: int = 200, text: str = "text", lang: str = "lang",
                      source: str = "source") -> DataFrame:
    """Per source of each language: its divergence from every other source, and the terms that mark it.

    A language keeps the terms in at least ``LEAST_DOCUMENTS`` of its documents.  A
    term's share p of a group is 1 + floor(1e9 x (count + 1) / (N + V)), N being the
    group's occurrences of the V kept terms.  Against a share q, it adds
    floor((p - q)^2 / q).  Rows of part ``pair`` have the other source as ``item``
    and the sum over all kept terms; rows of part ``term`` have a term that is more
    frequent in the source than in the whole language, and its summand, for the
    first ``terms`` ranks.  Ranks go by value, descending, then by item.

    Null texts, languages and sources are read as ''.  Groups without any kept term
    are compared too.  Repeated documents count each time.
    """
    docs = docs.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name)
                         for c, name in ((text, "text"), (lang, "lang"), (source, "source"))])
    counted = stored(term_counts(docs), "divergence_counts")
    kept = (counted.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("everywhere"),
                                                                    F.sum("docs").alias("docs"))
            .where(F.col("docs") >= LEAST_DOCUMENTS))
    kept = stored(kept, "divergence_terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("v"), F.sum("everywhere").alias("n_lang"))
    slices = F.ceil(F.col("v") / F.lit(SLICE_TERMS)).cast("int")
    numbered = (kept.join(langs, "lang").withColumn("slice", F.pmod(F.xxhash64("term"), slices).cast("int"))
                .repartition("lang", "slice")  # else a whole language is numbered in one task
                .withColumn("number", F.row_number().over(Window.partitionBy("lang", "slice").orderBy("term")) - 1))
    held = stored(counted.join(numbered.select("lang", "term", "slice", "number", "everywhere"), ["lang", "term"]),
                  "divergence_held")
    sizes = held.groupBy("lang", "slice").agg((F.max("number") + 1).alias("size"))
    groups = stored(counted.where("term = ''").select("lang", "source")
                    .join(held.groupBy("lang", "source").agg(F.sum("n").alias("n_group")), ["lang", "source"], "left")
                    .join(langs, "lang", "left").na.fill(0), "divergence_groups")

    arrays = stored(held.groupBy("lang", "slice", "source").agg(
        F.array_sort(F.collect_list(F.struct("number", "n"))).alias("terms")), "divergence_arrays")
    sides = [groups.select("lang", F.col("source").alias(x), (F.col("n_group") + F.col("v")).alias(f"total_{x}"))
             for x in "ab"]
    pairs = (sides[0].join(sides[1], "lang").where("a < b").join(sizes, "lang", "left")
             .withColumn("size", F.coalesce("size", F.lit(0))))
    for x in "ab":
        pairs = pairs.join(arrays.select("lang", "slice", F.col("source").alias(x), F.col("terms").alias(f"terms_{x}")),
                           ["lang", "slice", x], "left")
    between = pairs.select("lang", "a", "b", "total_a", "total_b", "size", "terms_a", "terms_b").mapInArrow(
        _priced, "lang string, source string, item string, value long")
    between = between.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    def share(count: str, total: str) -> str:
        return f"1 + (cast({WHOLE} as decimal(10, 0)) * ({count} + 1)) div ({total})"

    marks = (held.where("n > 0").join(groups, ["lang", "source"])
             .withColumns({"p": F.expr(share("n", "n_group + v")), "q": F.expr(share("everywhere", "n_lang + v"))})
             .where("p > q").select("lang", "source", F.col("term").alias("item"),
                                    F.expr("(p - q) * (p - q) div q").alias("value")))

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value",
                           F.row_number().over(order).alias("rank"))

    return ranked(between, "pair").unionByName(ranked(marks, "term").where(F.col("rank") <= terms))


#: The same for DuckDB, over a view ``documents``.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
                  translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
           FROM documents),
w AS (SELECT id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d),
k AS (SELECT lang, term, count(*) AS n FROM w GROUP BY ALL HAVING count(DISTINCT id) >= 3),
v AS (SELECT lang, count(*) AS v, sum(n) AS n FROM k GROUP BY lang),
c AS (SELECT lang, source, term, count(*) AS n FROM w SEMI JOIN k USING (lang, term) GROUP BY ALL),
g AS (SELECT lang, source, coalesce(sum(n), 0) AS n FROM (SELECT DISTINCT lang, source FROM d)
      LEFT JOIN c USING (lang, source) GROUP BY ALL),
p AS (SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n,
             1 + 1000000000::HUGEINT * (coalesce(c.n, 0) + 1) // (g.n + v.v) AS p,
             1 + 1000000000::HUGEINT * (k.n + 1) // (v.n + v.v) AS q
      FROM g JOIN v USING (lang) JOIN k USING (lang) LEFT JOIN c USING (lang, source, term)),
r AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(x.value, 0) AS value
      FROM g a JOIN g b ON a.lang = b.lang AND a.source != b.source
      LEFT JOIN (SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
                 FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source != b.source GROUP BY ALL) x
             ON x.lang = a.lang AND x.source = a.source AND x.item = b.source
      UNION ALL
      SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM p WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM r QUALIFY part = 'pair' OR rank <= 200
"""
