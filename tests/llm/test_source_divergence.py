"""Divergence of sources against SQL over the stored documents and against plain arithmetic on a few."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

import duckdb
import numpy as np
import pytest

from remotewell.llm import source_divergence as divergence


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_equals_sql(spark, data_root, tables):
    path = f"{data_root}/{tables}/documents.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}'")
    expected = con.execute(divergence.SOURCE_DIVERGENCE_SQL).fetchall()
    assert sorted(map(tuple, divergence.source_divergence(spark.read.parquet(path)).collect())) == sorted(expected)


def _plain(docs: list[tuple]) -> set[tuple]:
    """``lang``, ``source``, ``part``, ``item``, ``value`` in plain Python."""
    counts, spread, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        words = re.findall("[^\\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(words)
        spread[lang or ""].update(set(words))
        sources[lang or ""].add(source or "")
    out = set()
    for lang, names in sources.items():
        kept = {t for t, n in spread[lang].items() if n >= 3}
        own = {s: {t: counts[lang, s][t] for t in kept} for s in names}
        own[None] = {t: sum(own[s][t] for s in names) for t in kept}
        p = {s: {t: 1 + 10**9 * (n + 1) // (sum(c.values()) + len(kept)) for t, n in c.items()} for s, c in own.items()}
        for a, b in permutations(names, 2):
            out.add((lang, a, "pair", b, sum((p[a][t] - p[b][t])**2 // p[b][t] for t in kept)))
        out |= {(lang, s, "term", t, (p[s][t] - p[None][t])**2 // p[None][t]) for s in names for t in kept
                if own[s][t] and p[s][t] > p[None][t]}
    return out


def test_slices_odd_groups_and_letters(monkeypatch, spark):
    """All texts are made up."""
    docs = [("Über ÜBER über a b don't X1y", "de", "s"), ("über x y Ü", "de", None), ("über X, x; Y z z", "de", "t"),
            ("x y z", "de", "t"), ("a z b", "de", "u"), ("a z", "de", "u"), ("a", "de", "u"), (None, "de", "v"), ("12", None, None),
            ("", None, "w"), ("q q q", "one", "s"), ("q", "one", "s"), ("q r", "one", "s"), ("\U0001f600 漢字", "one", "s")] * 2
    monkeypatch.setattr(divergence, "SLICE_TERMS", 2)
    df = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, source string, number int")
    found = divergence.source_divergence(df).collect()
    assert {tuple(r)[:5] for r in found} == _plain(docs) and len(found) == len(_plain(docs))
    ranks = defaultdict(list)
    for r in found:
        ranks[r.lang, r.source, r.part].append((r.rank, (-r.value, r.item.encode())))
    assert all([k for _, k in sorted(x)] == sorted(k for _, k in x) and sorted(n for n, _ in x) == list(range(1, len(x) + 1))
               for x in ranks.values())


def test_shares_of_very_large_counts():
    count, total = 123_456_789_012_345, 987_654_321_098_765
    assert divergence.shares(np.array([count]), total)[0] == 1 + 10**9 * (count + 1) // total


def test_empty_table(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
