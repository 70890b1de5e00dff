"""Licences named or quoted in documents, recognised by their sentences.

Sentences are normalised (lower case, letters and digits only) and mapped to the
identifiers of known licence sentences.  The identifiers of a document, in order
and without the sentences between them, are then matched against rules: a rule
is the ordered run of identifiers that stands for one licence.  So the two- and
the three-clause form of one licence differ although they share most sentences.

Text is read once by its lines and once by its sentences, as short notices
stand on a line of their own and long ones are wrapped over several lines.
Everything is a column expression: no shuffle, no Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remotewell.llm.common import key_and_text

#: The GNU licences: short name, name and versions.
GNU = [("GPL", "General Public License", ("2.0", "3.0")), ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
       ("AGPL", "Affero General Public License", ("3.0",))]
#: Licence identifiers with the names by which notices call them.
NAMES = {
    "MIT": ["MIT", "MIT License", "Expat License"],
    "ISC": ["ISC", "ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, Version 2.0"],
    "Unlicense": ["Unlicense"],
    **{f"{short}-{version}": [f"GNU {name}, version {version.removesuffix('.0')}", f"GNU {name} v{version}",
                              f"GNU {name} v{version.removesuffix('.0')}", f"{short} v{version.removesuffix('.0')}",
                              f"{short}v{version.removesuffix('.0')}", f"{short}-{version}-only",
                              f"{short}-{version}-or-later"]
       for short, name, versions in GNU for version in versions},
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    **{f"CC-{terms}-{version}": [f"CC {terms} {version}", f"Creative Commons {name} {version} International License",
                                 f"Creative Commons {name} {version} License"]
       for terms, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                           ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                           ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                           ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
       for version in ("3.0", "4.0")},
}
#: How a notice may lead up to the licence's name; all forms count as the last one.
NOTICE = r"^(this \w+ is )?(licensed|released|distributed|made available) under (the |a |an )?"
LEAD = "licensed under "

GNU_TERMS = "you can redistribute it and/or modify it under the terms of the GNU"
#: Sentences of licence texts and their standard headers.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the Software",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                 "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                 "in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions "
                  "and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                 "or promote products derived from this software without specific prior written permission",
    "bsd-as-is": "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR "
                 "IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND "
                 "FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-use": "you may not use this file except in compliance with the License",
    "mpl-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    **{f"{short.lower()}-terms": f"{GNU_TERMS} {name} as published by the Free Software Foundation"
       for short, name, _ in GNU},
    **{f"gnu-{version}": f"either version {version} of the License, or (at your option) any later version"
       for version in ("2", "2.1", "3")},
    **{f"gnu-{version}-only": f"version {version} of the License" for version in ("2", "2.1", "3")},
    **{f"{short.lower()}-{version.removesuffix('.0')}{end}":
       f"{GNU_TERMS} {name} as published by the Free Software Foundation, {text.format(version.removesuffix('.0'))}"
       for short, name, versions in GNU for version in versions
       for end, text in (("", "either version {} of the License, or (at your option) any later version"),
                         ("-only", "version {} of the License"), ("-alone", "version {}"))},
    "unlicense-free": "This is free and unencumbered software released into the public domain",
}
#: Runs of identifiers that stand for a licence.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-as-is"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "bsd-as-is"]),
    ("Apache-2.0", ["apache-grant", "apache-use"]),
    ("MPL-2.0", ["mpl-terms"]),
    # A header may have a semicolon before the version, which then is a sentence of its own.
    *((f"{short}-{version}", run) for short, _, versions in GNU for version in versions
      for number in (version.removesuffix(".0"),) for end in ("", "-only", "-alone")
      for run in ([f"{short.lower()}-{number}{end}"], [f"{short.lower()}-terms", f"gnu-{number}{end}"])
      if run[-1] in SENTENCES),
    ("Unlicense", ["unlicense-free"]),
    *((license_id, [f"named-{license_id}"]) for license_id in NAMES),
]
#: Every known sentence holds one of these, so a text without them needs no further look.
SIGNS = (r"(?i)licen[cs]e|permission|redistribut|copyright[^a-z0-9]+holder|public[^a-z0-9]+domain"
         r"|(released|distributed|available)[^a-z0-9]+under")


#: Where a sentence ends: at white space after punctuation (but not within "v. 2.0", nor after "Inc." and the like or
#: a comment mark) or at an empty line, comment marks aside.
SENTENCE_END = r"(?<=[^\s;][.!?;:])(?<!\b(?:[vV]|[Ii]nc|[Ll]td|[Cc]orp|[Cc]o|[Nn]o)\.)\s+|\n[\s#*/;]*\n"
#: A licence expression behind its tag, and what separates the licences in it; an exception follows WITH.
EXPRESSION = r"SPDX-License-Identifier:[ \t]*([^\n*]*[ \t](?:OR|AND|WITH)[ \t][^\n*]*)"
SEPARATOR = r"[ \t]+(?:OR|AND)[ \t]+|[()]+|[ \t]+WITH[ \t]+[^ \t()]+"
#: What a sentence is called that isn't known.
OTHER = "?"
#: Licences whose sentences are all in a longer one: no other sentence may lie between them.
WITHOUT_GAPS = ("BSD-2-Clause",)
#: A line that names the holder of a copyright, which has no full stop before the licence begins.
HOLDER = r"(?im)^[ \t#*/;]*copyright\b[^\n]*\b\d{4}\b[^\n]*$"


def normalised(sentence: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()


def known_sentences() -> dict[str, str]:
    """Normalised sentence to identifier."""
    table = {re.sub(NOTICE, LEAD, normalised(text)): name for name, text in SENTENCES.items()}
    for license_id, names in NAMES.items():
        for name in (*names, license_id):
            table[LEAD + normalised(name)] = f"named-{license_id}"
            table[normalised(f"SPDX-License-Identifier: {name}")] = f"named-{license_id}"
        table[normalised(f"SPDX-License-Identifier: {license_id}")] = f"named-{license_id}"
    for title in ("MIT License", "The MIT License", "The MIT License (MIT)"):
        table[normalised(title)] = "named-MIT"
    return table


def identifiers(sentences: Column) -> Column:
    """The identifiers of an array of sentences, in order, ``OTHER`` for unknown ones; empty sentences are left out."""
    known = F.create_map(*(F.lit(x) for pair in known_sentences().items() for x in pair))

    def normal(sentence: Column) -> Column:
        plain = F.trim(F.regexp_replace(F.lower(sentence), r"[^a-z0-9]+", " "))
        plain = F.regexp_replace(plain, r"^(\d+( |$))+", "")  # the number of a list item
        plain = F.regexp_replace(plain, NOTICE, LEAD)
        plain = F.regexp_replace(plain, r" see (the )?[a-z ]*\b(file|details|information)\b[a-z ]*$", "")
        plain = F.regexp_replace(plain, r"^.*is free software you can", "you can")
        return F.regexp_replace(plain, r"^neither the name of .+ nor the names of",
                                "neither the name of the copyright holder nor the names of")

    def identified(plain: Column) -> Column:
        return F.when(plain != "", F.coalesce(F.element_at(known, plain), F.lit(OTHER)))

    return F.array_compact(F.transform(F.transform(sentences, normal), identified))


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with the licences it names or quotes.

    ``doc_id``, ``licenses`` (sorted, each once) and ``license_sentences`` (the
    identifiers found, in order).  Both are empty for null and empty texts and
    for texts without a known licence sentence.  Repeated rows are kept; other
    columns are ignored.
    """
    rows = key_and_text(docs, key, text)
    body = F.when(F.col("text").rlike(SIGNS), F.col("text"))
    unsigned = F.regexp_replace(body, HOLDER, "\n")
    tagged = F.flatten(F.transform(F.regexp_extract_all(body, F.lit(EXPRESSION), F.lit(1)), lambda x: F.transform(
        F.split(x, SEPARATOR), lambda y: F.concat(F.lit("SPDX-License-Identifier: "), y))))
    none = F.array().cast("array<string>")
    found = rows.select("doc_id", *(
        F.coalesce(identifiers(part), none).alias(name)
        for name, part in (("by_line", F.concat(F.split(body, "\n"), tagged)),
                           ("by_sentence", F.split(unsigned, SENTENCE_END)))))

    # Runs of unknown sentences count as one.
    found = found.withColumns({f"{c}_run": F.regexp_replace(F.concat(F.lit(","), F.array_join(c, ","), F.lit(",")),
                                                            r"(,\?)+,", ",?,") for c in ("by_line", "by_sentence")})
    found = found.withColumns({**{c: F.array_remove(c, OTHER) for c in ("by_line", "by_sentence")},
                               **{f"{c}_known": F.replace(f"{c}_run", F.lit(",?,"), F.lit(","))
                                  for c in ("by_line", "by_sentence")}})

    def matches(column: str, license_id: str, rule: list[str]) -> Column:
        run = F.col(f"{column}_run" if license_id in WITHOUT_GAPS else f"{column}_known")
        return run.contains(f",{','.join(rule)},")

    rules = F.array(*(F.when(matches("by_line", license_id, ids) | matches("by_sentence", license_id, ids), license_id)
                      for license_id, ids in RULES))
    longer = F.size("by_sentence") > F.size("by_line")
    return found.select("doc_id", F.sort_array(F.array_distinct(F.array_compact(rules))).alias("licenses"),
                        F.when(longer, F.col("by_sentence")).otherwise(F.col("by_line")).alias("license_sentences"))
