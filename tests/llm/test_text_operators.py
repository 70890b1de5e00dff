"""Text operators on small tables: odd rows, exact round trips, brute force and held-out accuracy."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from remotewell.llm import languages, licenses, mixing, packing, sharding, simhash, token_files, tokens, toxicity
from remotewell.session import run_dir

SCHEMA = "doc_id long, text string, source string, start string, size string"
LONG = "a rather long text of many words " * 4000
# Made-up texts: null, empty, repeated, very long, with unusual white space.
ODD = [(1, None, "a", "x", "y"), (2, "", None, "x", "y"), (3, "One two  three\nfour.", "a", None, None),
       (4, "One two  three\nfour.", "b", "x", "y"), (5, LONG, "b", "x", "y"), (6, "tab\tand space   end\t", "a", "", ""),
       (7, "😀 Été 中文".encode("utf-16", "surrogatepass").decode("utf-16"), "", "x", "y")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_ids_equal_plain_encoding():
    # Made up: texts that break rules for words, blanks, case or added tokens.
    texts = ["don't it'sok. 're'll, x'S CamelCase-words",
             "İstanbul, İ. ıI ſſ. ẞ ß, ŉ! ǅ.", "Éa\u0301b, e\u0301, ΣΑΣ. “foo”, foo“, bar”.",
             "a_b __x__ x\u0338 <|endoftext|> a<|endoftext|>b, c", "a\tb, c\r\nd!\n\n\nfoo\n bar  baz\n", "日本語, ab日本. abc日,",
             "x²,y³. ½a 12,5 (3rd)", "", "\n", " ", "word" * 5000 + "!!"]
    for name in ("word_bpe_49k", "byte_bpe_50k"):
        encode = tokens.Encoder(tokenizer(f"{name}.json"))
        assert encode.by_stretch and encode.spells
        for _ in range(2):  # the second time from memory
            assert [x.tolist() for x in encode([*texts, None])] == [x.tolist() for x in encode._encode([*texts, ""])]


def test_stretches_end_where_no_token_crosses():
    texts = ["a.b  c", "", "é...x\n\n 12y… z.b", ".", "x×,y İ,z Ɏ,z \n"]
    found, ends = tokens.stretches(texts)
    assert found.to_pylist() == ["a", ".b", "  c", "é", "...x", "\n\n 12y…", " z", ".b", ".", "x×,y", " İ,z", " Ɏ", ",z", " \n"]
    assert ends.tolist() == [3, 3, 8, 9, 14]
    assert [len(x) for x in tokens.stretches(["", ""])] == [0, 2]


@pytest.mark.parametrize("name", ["word_bpe_49k", "byte_bpe_50k"])
def test_new_words_reach_the_model_many_at_a_time(name):
    # Made-up words.
    words = [" " * (i % 2) + "".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyzéßŁ", k=1 + i % 12)) for i in range(1000)]
    encode = tokens.Encoder(tokenizer(f"{name}.json"))
    calls, lines = [], encode.lines

    class Counted:
        def encode_batch_fast(self, texts, **options):
            calls.extend(texts)
            return lines.encode_batch_fast(texts, **options)

    encode.lines = Counted()
    ids, ends = encode._word_ids(words)
    plain = [encode.tokenizer.encode(w, add_special_tokens=False).ids for w in words]
    assert [x.tolist() for x in np.split(ids, ends)[:-1]] == plain
    assert len(calls) <= len(words) // 100


def test_packing_holds_every_token_once(odd, empty):
    path = tokenizer("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    rows = packing.pack_documents(odd, path).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for key, text, *_ in ODD:
        assert sum((ids for _, ids in sorted(pieces[key])), []) == \
            plain.encode(text or "", add_special_tokens=False).ids + [1]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.WINDOW
    assert packing.pack_documents(empty, path).count() == 0


def test_workers_keep_no_stretches_after_packing(odd):
    """Python workers are used again by later queries, which need the memory."""
    path = tokenizer("word_bpe_49k.json")

    def remembered(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(tokens.encoder(path).codes)] * batch.num_rows})

    packing.pack_documents(odd, path).collect()
    assert odd.select("doc_id").mapInArrow(remembered, "n long").agg({"n": "max"}).first()[0] == 0


def test_packing_leaves_little_padding():
    lengths = np.random.default_rng(1).integers(1, 3000, 2000)
    _, _, size, sequence, _ = packing.pack_block(lengths)
    filled = np.bincount(sequence, size)
    assert filled.max() <= packing.WINDOW and size.sum() == lengths.sum()
    assert size.sum() > 0.98 * len(filled) * packing.WINDOW


def test_token_files_round_trip_and_keyed_access(spark, odd, empty):
    path, file = run_dir(spark, "token_test"), tokenizer("byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    extra = spark.createDataFrame([(None, "no key", None, None, None), (3, "same key", None, None, None)], SCHEMA)
    token_files.write_tokens(odd.union(extra), path, file)
    rows = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 2, 3, 3, 4, 5, 6, 7]
    texts = {key: text for key, text, *_ in ODD}
    at = 0
    for r in rows:
        assert r.start == at and r.n_tokens * 4 == len(r.ids)
        at += r.n_tokens
        if r.doc_id not in (None, 3):
            assert np.frombuffer(r.ids, "<u4").tolist() == \
                plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
    names = [r.file for r in spark.read.parquet(f"{path}/files").collect()]
    found = [ids for name in names if (ids := token_files.TokenFile(name).get(5)) is not None]
    assert len(found) == 1 and found[0].tolist() == plain.encode(LONG, add_special_tokens=False).ids + [0]
    assert all(token_files.TokenFile(name).get(99) is None for name in names)
    none = run_dir(spark, "token_test")
    token_files.write_tokens(empty, none, file)
    assert token_files.read_tokens(spark, none).count() == 0


def test_shards_are_even_and_slots_gapless(spark, odd, empty):
    rows = sharding.assign_shards(odd, 3).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {
        key: (len((text or "").encode()) + 8, zlib.crc32((text or "").encode())) for key, text, *_ in ODD}
    many = spark.range(20_000).selectExpr("id as doc_id", "repeat('x', cast(id % 50 as int)) as text")
    placed = sharding.assign_shards(many, 7).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() < 0.01 * sizes.mean()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in placed.groupby("shard")["slot"])
    assert sharding.assign_shards(empty, 3).count() == 0


def test_one_more_shard_moves_few_points():
    weights = np.random.default_rng(2).integers(900, 1100, sharding.POINTS)
    before, after = sharding.place_points(weights, 10), sharding.place_points(weights, 11)
    assert (before != after).mean() < 0.35


def test_apportionment_equals_one_seat_at_a_time():
    shares = np.array([50.0, 31.0, 12.5, 6.0, 0.0])
    for seats in range(0, 60, 7):
        quota = np.zeros(5, int)
        for _ in range(seats):
            quota[np.argmax(shares / (2 * quota + 1))] += 1
        assert mixing.apportion(shares, seats).tolist() == quota.tolist()


def test_mix_meets_its_targets(spark, odd, empty):
    docs = spark.range(6000).selectExpr(
        "id as doc_id", "repeat('word ', cast(20 + id % 90 as int)) as text",
        "case when id % 3 = 0 then 'hot' when id % 50 = 1 then null else concat('s', id % 4) end as source")
    rows = mixing.mix_sources(docs, (3, 1, 2)).toPandas()
    by = rows.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by["target"].sum() - 1.5 * by["size"].sum()) < 1
    assert ((by["taken"] - by["target"]).abs() < 0.02 * by["target"] + 600).all()
    assert (rows["taken"] <= 2 * rows["size"]).all()
    again = mixing.mix_sources(docs.repartition(5), (3, 1, 2)).toPandas()
    assert again.set_index("doc_id")["taken"].to_dict() == rows.set_index("doc_id")["taken"].to_dict()
    mixed = mixing.mixed_documents(mixing.mix_sources(docs, (3, 1, 2)))
    assert mixed.selectExpr("sum(size(split(trim(text), ' ')))").first()[0] == rows["taken"].sum()
    assert mixing.mix_sources(odd, (1,)).count() == len(ODD)
    assert mixing.mix_sources(empty, (1,)).count() == 0


def test_near_duplicates_equal_brute_force(spark, odd, empty):
    draw = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(draw.choices(words, k=60)) for _ in range(150)]
    texts += [t.replace("w1 ", "w2 ") for t in texts[:60]] + texts[:20] + ["", None, "W5", "w5"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs, bits=6).collect()}
    codes = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= 6 and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert [int(rows[i].fingerprint, 16) for i in range(len(texts))] == codes
    assert simhash.near_duplicates(odd).count() == len(ODD)
    assert simhash.near_duplicates(empty).count() == 0


def test_vantage_shards_bring_all_near_pairs_together():
    draw = np.random.default_rng(4)
    codes = draw.integers(0, 2**63, 3000, dtype=np.uint64)
    flipped = codes[:500] ^ (np.uint64(1) << draw.integers(0, 63, 500).astype(np.uint64)) ^ np.uint64(5)
    every = np.concatenate([codes, flipped])
    entry, shard, home = simhash.route(every, *simhash.vantage_tree(codes[::10], 5), 3)
    assert sorted(entry[home]) == list(range(len(every)))
    seen = {(e, s) for e, s in zip(entry.tolist(), shard.tolist())}
    own = dict(zip(entry[home].tolist(), shard[home].tolist()))
    assert all((i, own[3000 + i]) in seen or (3000 + i, own[i]) in seen for i in range(500))


def test_languages_of_made_up_words(spark, odd, empty):
    draw = random.Random(5)
    # Invented languages, told apart by their syllables.
    parts = {"xx": ["ka", "to", "mi"], "yy": ["sch", "ung", "er"], "zz": ["ou", "eau", "que"]}

    def text(lang: str, n: int) -> str:
        return " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(n))

    rows = [(i, text(lang, 30), lang) for i, lang in enumerate(draw.choices(list(parts), k=240))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, text("xx", 20)), (2, text("yy", 90) + " " + text("zz", 30)), (3, "12 + 3"),
                                   (4, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in languages.identify_languages(asked, docs).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["xx", "yy", "und", "und"]
    assert 0.15 < found[2].shares["zz"] < 0.35 and found[4].score == 0
    assert languages.identify_languages(odd, docs).count() == len(ODD)
    assert {r.lang_pred for r in languages.identify_languages(odd, docs.limit(0)).collect()} == {"und"}
    assert languages.identify_languages(empty, docs).count() == 0


def test_chain_in_pieces_equals_the_plain_recursion():
    draw = np.random.default_rng(6)
    potential, move = draw.random((300, 3)).astype(np.float32) + 0.1, draw.random((3, 3)).astype(np.float32) + 0.1
    state, want = np.full(3, 1 / 3), []
    for i, p in enumerate(potential):
        state = (np.full(3, 1 / 3) if i in (0, 200) else state) @ move * p
        state = state / state.sum()
        want.append(state)
    assert np.allclose(languages.chain(potential, move, np.array([200, 0, 100])), want, atol=1e-4)


def test_toxicity_of_made_up_words(spark, odd, empty):
    draw = random.Random(7)
    words = [f"word{i}" for i in range(400)]

    def text(bad: bool) -> str:
        return " ".join([*draw.choices(words, k=40), *(draw.choices(["blarg", "zonk"], k=2) if bad else []),
                         *draw.choices(words, k=5)])

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(300)]
    examples = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([(1, text(True)), (2, text(False)), (3, None), (4, "Zonk!")], "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.score_toxicity(asked, examples).collect()}
    assert found[1].score > 0.5 and found[4].score > 0.5 and found[1].evidence[0] % 5 == 0
    assert found[2].score < 0.5 and found[3].score < 0.5 and found[3].evidence == []
    assert toxicity.score_toxicity(odd, examples).count() == len(ODD)
    assert {r.score for r in toxicity.score_toxicity(odd, examples.limit(0)).collect()} == {0.0}
    assert toxicity.score_toxicity(empty, examples).count() == 0


def test_toxicity_takes_the_length_of_examples_from_their_column(spark):
    """The second example counts as too long, though its text is short: texts are not read to count the examples."""
    examples = spark.createDataFrame([(1, "one two", 1, 7), (2, "one two", 0, toxicity.LONGEST + 1)],
                                     "doc_id long, text string, toxic int, n long")
    found = toxicity.score_toxicity(examples.select("doc_id", "text"), examples, characters="n").collect()
    assert [r.evidence for r in found] == [[1], [1]]


def test_toxicity_learns_rare_words_and_finds_neighbours_of_any_text(spark):
    draw = random.Random(8)
    words = [f"word{i}" for i in range(400)]
    # Made-up texts; the made-up insult stands in five examples only.
    rows = [(i, " ".join([*draw.choices(words, k=20), *(["grumk"] if i < 5 else []), *draw.choices(words, k=20)]),
             int(i < 60)) for i in range(300)]
    examples = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([(1, "word1 grumk word2"), (2, rows[200][1])], "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.score_toxicity(asked, examples).collect()}
    assert set(found[1].evidence[:5]) == set(range(5)) and found[1].score > found[2].score
    assert found[2].evidence[0] == 200 and len(found[2].evidence) == toxicity.NEIGHBOURS


def test_nearest_examples_equal_brute_force(monkeypatch):
    monkeypatch.setattr(toxicity, "COMMON", 20)
    draw = np.random.default_rng(9)
    counts = draw.poisson(3 / np.arange(1, 301), (2000, 300))
    counts[:, 0] += 1
    counts[50:60] = counts[1500]
    weight = draw.random(300) * np.where(np.arange(300) % 50 == 49, 40, 1) + 0.1
    rows, terms = np.nonzero(counts)
    index = toxicity.BlockMaxIndex(weight, rows, terms, counts[rows, terms], len(counts))
    vectors = np.where(counts > 0, 1 + np.log(np.maximum(counts, 1)), 0) * weight
    vectors /= np.sqrt((vectors ** 2).sum(1, keepdims=True))
    own, asked = np.nonzero(counts[1480:1520])
    for i, (near, cosine) in enumerate(index.nearest(own, asked, counts[1480 + own, asked], 40)):
        every = vectors @ vectors[1480 + i]
        assert np.allclose(cosine, np.sort(every)[::-1][:toxicity.NEIGHBOURS], atol=1e-6)
        assert np.allclose(every[near], cosine, atol=1e-6)


def test_licenses_by_notice_and_by_text(spark, odd, empty):
    terms = licenses.SENTENCES
    bsd = "\n".join(f"{i}. {terms[x]}." for i, x in enumerate(["bsd-source", "bsd-binary"], 1))
    texts = ["Some words.\nReleased under the MIT License.\nMore.", f"{terms['mit-grant']}:\n\n{terms['mit-notice']}.",
             f"{terms['bsd-grant']}:\n{bsd}\n\n{terms['bsd-as-is']}.",
             f"{terms['bsd-grant']}:\n{bsd}\n3. {terms['bsd-names']}.\n\n{terms['bsd-as-is']}.",
             "# SPDX-License-Identifier: Apache-2.0", "A driving license is needed.", None]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.licenses for r in sorted(rows)] == [["MIT"], ["MIT"], ["BSD-2-Clause"], ["BSD-3-Clause"], ["Apache-2.0"],
                                                  [], []]
    assert licenses.scan_licenses(odd).count() == len(ODD) and licenses.scan_licenses(empty).count() == 0


def found_licenses(spark, texts: list[str]) -> list[list[str]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.licenses for r in sorted(licenses.scan_licenses(docs).collect())]


def test_licenses_with_dotted_versions_in_running_text(spark):
    mpl = ("This Source Code Form is subject to the terms of the Mozilla Public\n{0}License, v. 2.0. If a copy of the MPL "
           "was not distributed with this\n{0}file, You can obtain one at https://mozilla.org/MPL/2.0/.")
    apache = ("Licensed under the Apache License, Version 2.0 (the \"License\");{0}you may not use this file except in"
              "{0}compliance with the License.{0}You may obtain a copy of the License at")
    grant, notice = (licenses.SENTENCES[x].replace(" to ", "\nto ") for x in ("mit-grant", "mit-notice"))
    assert found_licenses(spark, [
        mpl.format(""), "/* " + mpl.format(" * ") + " */", apache.format(" "),
        "# Copyright 2020 A. Writer\n#\n# " + apache.format("\n# "), "; Copyright 2020 A. Writer\n; " + apache.format("\n; "),
        "Some words. Licensed under the Apache License, Version 2.0. More words.",
        "Some words. This work is licensed under a Creative Commons Attribution 4.0 International License. More.",
        f"MIT License\n\nCopyright (c) 2020 A. Writer\n\n{grant}:\n\n{notice}.",
    ]) == [["MPL-2.0"]] * 2 + [["Apache-2.0"]] * 4 + [["CC-BY-4.0"], ["MIT"]]


def test_every_known_sentence_passes_the_first_look(spark):
    assert all(re.search(licenses.SIGNS, x) for x in licenses.known_sentences())
    assert found_licenses(spark, ["Released under GPL v3.", "Distributed under CC BY 4.0.", "Made available\n# under MIT.",
                                  "This is free and unencumbered software released into the public\ndomain."]) == [
        ["GPL-3.0"], ["CC-BY-4.0"], ["MIT"], ["Unlicense"]]


def test_licenses_of_the_gnu_family(spark):
    header = ("This {0} is free software{1} you can redistribute it and/or\n * modify it under the terms of the GNU {2}\n"
              " * as published by the Free Software Foundation{3} either\n * version {4} of the License, or (at your option) "
              "any later version.\n *\n * This is distributed in the hope that it will be useful.")
    lesser, affero = "Lesser General Public License", "Affero General Public License"
    assert found_licenses(spark, [
        header.format("library", ";", lesser, ";", "2.1"), header.format("library", ":", lesser, ",", "3"),
        header.format("program", ":", affero, ",", "3"), header.format("program", ";", "General Public License", ";", "2"),
        "// SPDX-License-Identifier: GPL-3.0-or-later", "SPDX-License-Identifier: LGPL-2.1-only", "Licensed under LGPL v2.1.",
    ]) == [["LGPL-2.1"], ["LGPL-3.0"], ["AGPL-3.0"], ["GPL-2.0"], ["GPL-3.0"], ["LGPL-2.1"], ["LGPL-2.1"]]


def test_licenses_behind_abbreviations_expressions_and_titles(spark):
    terms = licenses.SENTENCES
    names = terms["bsd-names"].replace("the copyright holder", "Google Inc.")
    clauses = [terms["bsd-grant"] + ":", "1. " + terms["bsd-source"], "2. " + terms["bsd-binary"]]
    other = "All advertising materials must name the makers"
    long_name = "The program " + "with a very long name " * 9
    gnu = terms["gpl-3"]
    assert found_licenses(spark, [
        "\n".join([". ".join([*clauses, "3. " + names, terms["bsd-as-is"]]) + "."]),
        ". ".join([*clauses, terms["bsd-as-is"]]) + ".", ". ".join([*clauses, "3. " + other, terms["bsd-as-is"]]) + ".",
        "# SPDX-License-Identifier: (MIT OR Apache-2.0)", "/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */",
        "This project is licensed under the MIT license - see the LICENSE file for details.", "The MIT License (MIT)",
        f"{long_name} is free software: {gnu}."]) == [
            ["BSD-3-Clause"], ["BSD-2-Clause"], [], ["Apache-2.0", "MIT"], ["GPL-2.0"], ["MIT"], ["MIT"], ["GPL-3.0"]]


def test_rare_characters_that_are_no_letters(spark):
    """A flag and a private-use character give no language; a rare ideograph is a letter."""
    known = spark.createDataFrame([(i, "kato mika toka " * 9, "xx") for i in range(5)], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(1, "\U0001f1e9\U0001f1ea"), (2, "\U00100000"), (3, "\U00031350")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in languages.identify_languages(asked, known).collect()}
    assert found == {1: "und", 2: "und", 3: "xx"}


def test_small_sources_come_near_their_targets(spark):
    rows = [(f"{source}{i}", "w " * words, source) for source, count, words in (
        ("a", 1, 3), ("b", 4, 5), ("c", 1, 100), ("d", 40, 500)) for i in range(count)]
    df = spark.createDataFrame(rows, "doc_id string, text string, source string")
    for r in mixing.mix_sources(df, (3, 1, 2)).groupBy("source").agg({"taken": "sum", "target": "max"}).collect():
        assert abs(r["sum(taken)"] - r["max(target)"]) <= max(1, 0.05 * r["max(target)"]), r
