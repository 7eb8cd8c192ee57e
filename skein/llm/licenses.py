"""Finding licence notices by their sentences.

Texts are normalised to lower-case words, so neither wrapping nor comment signs nor punctuation matter.
Every known licence sentence has an identifier, and one pass over a text looks all of them up at once
(an Aho-Corasick automaton: the longest known sentence at each place), so the cost does not grow with
the number of rules.  What is left of a text is a short ordered list of identifiers.  A licence is found
where that list holds the sentences of one of its rules in order and next to each other; of the rules
that fit at one place the longest counts.  Other text may stand in between; identifiers may not.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.words import small_batches
from skein.sources.tables import read_table

Rule = tuple[str, list[str]]

# SPDX identifiers that source files carry, with the name under which the licence is reported.
SPDX = {
    "MIT": "MIT", "MIT-0": "MIT-0", "ISC": "ISC", "Zlib": "Zlib", "Unlicense": "Unlicense", "0BSD": "0BSD", "BSL-1.0": "BSL-1.0",
    "Apache-2.0": "Apache-2.0", "BSD-2-Clause": "BSD-2-Clause", "BSD-3-Clause": "BSD-3-Clause", "BSD-4-Clause": "BSD-4-Clause",
    "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0", "EPL-1.0": "EPL-1.0", "EPL-2.0": "EPL-2.0", "CDDL-1.0": "CDDL-1.0",
    "CC0-1.0": "CC0-1.0", "CC-BY-4.0": "CC-BY-4.0", "CC-BY-SA-4.0": "CC-BY-SA-4.0", "CC-BY-NC-4.0": "CC-BY-NC-4.0",
    **{f"{name}{ending}": name for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")
       for ending in ("", "+", "-only", "-or-later")},
}
# What a licence is called after "licensed under" and "released under".
TITLES = {
    "the MIT License": "MIT", "an MIT license": "MIT", "the ISC License": "ISC", "the zlib License": "Zlib", "the Unlicense": "Unlicense",
    "the Apache License, Version 2.0": "Apache-2.0", "the Apache License 2.0": "Apache-2.0", "the Apache 2.0 license": "Apache-2.0",
    "the BSD 2-Clause License": "BSD-2-Clause", "the BSD 3-Clause License": "BSD-3-Clause",
    "the Mozilla Public License 2.0": "MPL-2.0", "the Mozilla Public License, Version 2.0": "MPL-2.0",
    "the Eclipse Public License 2.0": "EPL-2.0", "the Eclipse Public License v1.0": "EPL-1.0",
    "the GNU General Public License, version 2": "GPL-2.0", "the GNU General Public License, version 3": "GPL-3.0",
    "the GNU General Public License v2.0": "GPL-2.0", "the GNU General Public License v3.0": "GPL-3.0",
    "the GNU Lesser General Public License v2.1": "LGPL-2.1", "the GNU Lesser General Public License v3.0": "LGPL-3.0",
    "the GNU Affero General Public License v3.0": "AGPL-3.0",
    "CC0 1.0": "CC0-1.0", "CC BY 4.0": "CC-BY-4.0", "CC BY-SA 4.0": "CC-BY-SA-4.0", "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "a Creative Commons Attribution 4.0 International License": "CC-BY-4.0",
    "a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
    "a Creative Commons Attribution-NonCommercial 4.0 International License": "CC-BY-NC-4.0",
}
# Name in the notice, version in the notice, name of the licence.
GNU = [("", "2", "GPL-2.0"), ("", "3", "GPL-3.0"), ("Lesser ", "2.1", "LGPL-2.1"), ("Lesser ", "3", "LGPL-3.0"), ("Affero ", "3", "AGPL-3.0")]
GNU_TERMS = ("you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
             "as published by the Free Software Foundation")
GNU_VERSION = "either version {} of the License, or (at your option) any later version"

BSD_TERMS = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
             "provided that the following conditions are met")
BSD_ADVERTISING = "All advertising materials mentioning features or use of this software must display the following acknowledgement"
# Whatever name the notice protects stands between these two.
BSD_NAMES = ["Neither the name of", "may be used to endorse or promote products derived from this software without specific prior written permission"]

# Licence, then the sentences of one notice in their order.
RULES: list[Rule] = [
    *[(name, [f"SPDX-License-Identifier: {identifier}"]) for identifier, name in SPDX.items()],
    *[(name, [f"{verb} under {title}"]) for title, name in TITLES.items() for verb in ("licensed", "released")],
    *[(name, [GNU_TERMS.format(kind), GNU_VERSION.format(version)]) for kind, version, name in GNU],
    *[(name, [GNU_TERMS.format(kind), f"version {version} of the License"]) for kind, version, name in GNU],
    ("GPL-2.0", ["This program is free software", GNU_VERSION.format("2")]),
    ("GPL-3.0", ["This program is free software", GNU_VERSION.format("3")]),
    ("MIT", ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
             "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"]),
    ("ISC", ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
             "provided that the above copyright notice and this permission notice appear in all copies"]),
    ("ISC", ["Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
             "provided that the above copyright notice and this permission notice appear in all copies"]),
    ("Zlib", ["Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software"]),
    ("Unlicense", ["This is free and unencumbered software released into the public domain"]),
    ("MPL-2.0", ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"]),
    ("EPL-2.0", ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"]),
    ("EPL-2.0", ["This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0"]),
    ("EPL-1.0", ["This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0"]),
    ("BSD-2-Clause", [BSD_TERMS]),
    ("BSD-3-Clause", [BSD_TERMS, *BSD_NAMES]),
    ("BSD-4-Clause", [BSD_TERMS, BSD_ADVERTISING, *BSD_NAMES]),
    ("CC0-1.0", ["This work is dedicated to the public domain"]),
]


def normalised(text: Column) -> Column:
    """A text's words of letters and digits in lower case, each between two control characters.

    So a sentence matches whole words only, and sentences that touch have no character in common.
    """
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", "\x02\x01")
    return F.regexp_replace(F.concat(F.lit("\x01"), words, F.lit("\x02")), "\x01\x02", "")


class Notices:
    """Known sentences with their identifiers, and the rules over these."""

    def __init__(self, sentences: dict[str, str], rules: dict[tuple[str, ...], str]) -> None:
        self.rules, self.longest = rules, max(map(len, rules), default=0)
        self.automaton = ahocorasick.Automaton()
        for words, sentence in sentences.items():
            self.automaton.add_word(words, sentence)
        if sentences:
            self.automaton.make_automaton()

    def sentences(self, text: str) -> list[str]:
        """The known sentences of a normalised text in order, the longest at each place."""
        return [sentence for _, sentence in self.automaton.iter_long(text)] if len(self.automaton) else []

    def licenses(self, met: list[str]) -> list[str]:
        found, at = set(), 0
        while at < len(met):
            for length in range(min(self.longest, len(met) - at), 0, -1):
                if name := self.rules.get(tuple(met[at:at + length])):
                    found.add(name)
                    break
            at += length if name else 1
        return sorted(found)


def find_licenses(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``(doc_id, licenses, sentences)`` for each row of ``docs`` (``doc_id, text``).

    ``sentences`` are the known sentences met, in order and as the rules have them, and ``licenses`` the
    sorted names of the licences whose rules they fulfil.  Both are empty for texts without notice and
    for null or empty ones.
    """
    known = list(dict.fromkeys(sentence for _, sentences in rules for sentence in sentences))
    forms = docs.sparkSession.createDataFrame([(s,) for s in known], "sentence string").select("sentence", normalised(F.col("sentence")).alias("words"))
    # Sentences that differ only in punctuation or case are one.
    words_of = {r.sentence: r.words for r in forms.collect()}
    sentence_of = {words_of[s]: s for s in reversed(known)}
    named = {tuple(sentence_of[words_of[s]] for s in sentences): name for name, sentences in rules}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = Notices(sentence_of, named)
        for batch in small_batches(batches):
            met = [notices.sentences(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(lists, pa.list_(pa.string())) for lists in (list(map(notices.licenses, met)), met))],
                ["doc_id", "licenses", "sentences"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", normalised(F.col("text"))).mapInArrow(run, f"doc_id {kind}, licenses array<string>, sentences array<string>")


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices in all ``documents``."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
