"""Corpus operators against brute force, exact round trips and held-out figures on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skein.llm import (
    bpe,
    chat_format,
    embedding_dedup,
    exact_dedup,
    language_model,
    licenses,
    near_dedup,
    sharding,
    source_mix,
    toxicity,
)

SCHEMA = "doc_id long, text string, source string, kept string, score double"


def words(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(400)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, repeated rows, null and empty ones, one very long."""
    rng = random.Random(5)
    base = [" ".join(words(rng, rng.randrange(1, 160))) for _ in range(40)]
    near = [re.sub(r"w7\b", "other", t) for t in base[:20]]
    spaced = [t.replace(" ", " \n ") for t in base[:5]]
    texts = [*base, *near, *spaced, base[3], None, "", " \t", "one", " ".join(words(rng, 30_000)), "x" * 70_000]
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 4}", "extra", 0.5) for i, t in enumerate(texts)]
    rows += [rows[2], rows[2], (None, base[1], "s1", None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> frozenset:
    own = re.findall(r"[^\x20\x09-\x0d]+", (text or "").lower())
    return frozenset(tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))) if own else frozenset()


def test_exact_duplicates(docs, empty):
    plain = docs.select("doc_id", exact_dedup.one_blank(F.col("text")).alias("text"))
    rows, got = plain.collect(), exact_dedup.exact_duplicates(plain).collect()
    size = Counter(r.text for r in rows)
    least = {t: min((r.doc_id for r in rows if r.text == t and r.doc_id is not None), default=None) for t in size}
    want = Counter((r.doc_id, least[r.text], size[r.text], hashlib.sha256(r.text.encode()).hexdigest()) for r in rows)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter({r.text_sha256 for r in got})
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_chunk_store_rebuilds_texts(docs):
    store = {bytes(r.id): bytes(r.content) for r in exact_dedup.chunk_store(docs).collect()}
    for r in exact_dedup.recipes(docs.select("text", F.col("text").alias("copy"))).collect():
        assert b"".join(store[bytes(i)] for i in r.recipe).decode() == (r.copy or "")


def test_near_duplicates_match_all_pairs(docs, empty):
    rows = docs.select("doc_id", "text").collect()
    sets = [shingles(r.text) for r in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                root = [root[j] if x == root[i] else x for x in root]
    ids = [r.doc_id for r in rows]
    want = Counter()
    for i, r in enumerate(rows):
        group = [ids[j] for j in range(len(rows)) if root[j] == root[i] and ids[j] is not None]
        want[r.doc_id, len(sets[i]), min(group, default=None)] += 1
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()) == want
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_duplicates_in_large_groups(spark, monkeypatch):
    """A group over many blocks, chained so that no document resembles all, and a separate pair beside it."""
    monkeypatch.setattr(near_dedup, "BLOCK_SKETCHES", 8)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 2000)
    rng = random.Random(5)
    text, chain = words(rng, 300), []
    for at in range(60):
        text = [*text[6:], *words(rng, 6)]
        chain.append(" ".join(text))
    pair = words(rng, 200)
    texts = [*chain, " ".join(pair), " ".join([*pair, "end"])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: 0 if i < 60 else 60 for i in range(62)}


def test_shared_sentences_bring_no_neighbourhoods(spark):
    """Different documents made of common sentences meet in lists, but full texts aren't compared."""
    rng = random.Random(6)
    sentences = [" ".join(words(rng, 12)) for _ in range(600)]
    texts = [" ".join(rng.sample(sentences, 12)) for _ in range(800)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = near_dedup.sketches(docs).select("set_id", "n_shingles", "sketch")
    assert near_dedup.inverted_lists(classes).count() > 800
    assert near_dedup.neighbourhoods(classes).count() < 20


def test_mix_meets_targets(docs, empty):
    rows = source_mix.mix_sources(source_mix.sized(docs)).collect()
    by: dict = {}
    for r in rows:
        by.setdefault(r.source, []).append(r)
    total = sum(r.size for r in rows)
    assert sum(own[0].target for own in by.values()) == pytest.approx(total)
    for own in by.values():
        assert own[0].source_size == sum(r.size for r in own) and own[0].target <= 3 * own[0].source_size + 1e-6
        assert abs(sum(r.size * r.epochs for r in own) - own[0].target) <= max(r.size for r in own) / 2 + 1
        assert max(r.epochs for r in own) <= 3
    assert source_mix.mix_sources(source_mix.sized(empty)).count() == 0


def test_shards_are_even_and_keep_equal_rows_together(spark):
    rows = spark.range(4_000).selectExpr("id", "id % 7 AS a", "pmod(xxhash64(id), 1000) / 10D AS b", "id % 13 + 1 AS size",
                                         "id DIV 2 AS pair").withColumn("a", F.col("pair") % 7).withColumn("b", F.col("pair") / 9)
    got = sharding.with_slots(sharding.kd_shards(rows, ["a", "b"], "size", "pair", 6), "shard", "id").collect()
    sums = Counter()
    for r in got:
        sums[r["shard"]] += r["size"]
    assert len(got) == 4_000 and set(sums) == set(range(6)) and max(sums.values()) - min(sums.values()) < 0.02 * sum(sums.values())
    assert len({(r["pair"], r["shard"]) for r in got}) == 2_000
    for shard in range(6):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_language_model(docs, empty):
    # A made-up corpus in which each word names the next one.
    chain = docs.sparkSession.range(600).select(F.col("id").alias("doc_id"), F.expr(
        "array_join(transform(sequence(0, 30), i -> concat('k', pmod(id + i * 7, 50))), ' ')").alias("text"))
    rows = language_model.score_texts(chain).collect()
    held = [r for r in rows if r.held_out]
    assert held and sum(r.score for r in held) > 0.4 * sum(r.base_score for r in held)
    odd = language_model.score_texts(docs).collect()
    assert len(odd) == docs.count() and all(math.isfinite(r.score) and r.n_tokens >= 1 for r in odd)
    assert language_model.score_texts(empty).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns, some with control strings of this and other templates.
    texts = ["hi", "<|end|>", "<\\|turn|>x<|text|>", "</s>[INST] ok [/INST]", "[\\INST] <<s>", "", None, "a\n<|next|>"]
    turns = [(c, t, "user" if (t + c) % 3 else "assistant", texts[(t * 3 + c) % 8]) for c in range(8) for t in range(9)]
    turns += [(9, None, None, "x"), (9, 1, "assistant", "y"), (9, 1, "assistant", "y"), (None, 0, "user", "z")]
    formatted = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = formatted.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"),
                            chat_format.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()
    for r in read:
        own = sorted((t for t in turns if t[0] == r.conv_id), key=lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or ""))
        assert [(t.role, t.text) for t in r.turns] == [(t[2] or "", t[3] or "") for t in own]
        assert r.learned == "".join(t[3] or "" for t in own if t[2] == "assistant")


def test_bpe_equals_library(docs):
    path = bpe.default_vocabulary()
    library, encoder = Tokenizer.from_file(path), bpe.TextEncoder(bpe.Vocabulary(path))
    rng = random.Random(1)
    parts = ["a", "É", "ß", " ", "  ", "\n", "'ll", "12", "²", "中", "😀", "\x1c", "\x85", "-", "$$", "<|endoftext|>", "\x00", "ing"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(15))) for _ in range(3_000)]
    assert encoder.encode(pa.array(texts)).to_pylist() == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    back = bpe.decode(bpe.encode(docs.withColumn("copy", F.col("text")), path), path)
    assert back.where("text != coalesce(copy, '')").isEmpty() and back.count() == docs.count()
    # Ids in any order often join to bytes that aren't valid UTF-8.
    lists = [[rng.randrange(library.get_vocab_size()) for _ in range(rng.randrange(6))] for _ in range(2_000)]
    decoded = bpe.decode(docs.sparkSession.createDataFrame([(i, x) for i, x in enumerate([*lists, None])], "at int, ids array<int>"), path)
    assert [r.text for r in decoded.orderBy("at").collect()] == [*library.decode_batch(lists, skip_special_tokens=False), ""]


def test_toxicity_on_held_out_texts(spark, docs, empty):
    # Made-up texts; every tenth word of the toxic ones is an insult.
    rng = random.Random(2)
    rows = []
    for i in range(1_500):
        own = words(rng, 60)
        if i % 5 == 0:
            own[::10] = [rng.choice(["idiot", "loser", "scum"]) for _ in own[::10]]
        rows.append((i, " ".join(own).replace("7", "x"), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    held = toxicity.fold(F.col("doc_id"), 3) == 1
    model = toxicity.ToxicityModel.fit(table, table, ~held)
    got = model.score(table.where(held)).collect()
    assert sum((r.score >= toxicity.THRESHOLD) == (r.toxic == 1) for r in got) > 0.97 * len(got)
    scored = model.score(docs, score="toxic")
    assert scored.columns == [*docs.columns, "toxic"] and scored.where("toxic BETWEEN 0 AND 1").count() == docs.count()
    assert toxicity.ToxicityModel.fit(docs, table.limit(0), F.lit(True)).score(empty, score="toxic").count() == 0


def test_rare_toxic_labels_are_learned_from(spark):
    """Made-up texts: one in a hundred is toxic, and the sample holds a twentieth of all."""
    rng = random.Random(3)
    rows = [(i, " ".join([*words(rng, 20), *(["grobian", "lout"] if i % 100 == 0 else [])]), int(i % 100 == 0)) for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.ToxicityModel.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"), F.lit(True), most_rows=200)
    means = {r.toxic: r.score for r in model.score(table).groupBy("toxic").agg(F.avg("score").alias("score")).collect()}
    assert means[1] > 0.8 and means[0] < 0.05


def test_licenses(spark):
    rows = [(1, "Code.\nReleased under the MIT License.\nEnd"), (2, "mit license"), (3, None),
            (4, "This program is free software; you may\neither version 3 of the License, or (at your option) any later version."),
            (5, "Licensed under the Apache License, Version 2.0. Licensed under CC BY-NC 4.0.")]
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["MIT"], 2: [], 3: [], 4: ["GPL-3.0"], 5: ["Apache-2.0", "CC-BY-NC-4.0"]}


MIT = """Copyright (c) <year> <copyright holders>

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD_2 = """Copyright (c) <year>, <copyright holder>
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_3 = BSD_2 + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
GPL_3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
"""
GPL_2 = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.
"""
LGPL_3 = GPL_2.replace("GNU General", "GNU Lesser General").replace("version 2", "version 3")


@pytest.mark.parametrize("form", ["wrapped", "comment", "windows", "paragraphs", "one line"])
def test_standard_notices(spark, form):
    change = {"wrapped": lambda t: t, "comment": lambda t: re.sub("(?m)^", " * ", t), "windows": lambda t: t.replace("\n", "\r\n"),
              "paragraphs": lambda t: re.sub(r"(?<!\n)\n(?!\n) *", " ", t), "one line": lambda t: " ".join(t.split())}[form]
    notices = [("MIT", MIT), ("BSD-2-Clause", BSD_2), ("BSD-3-Clause", BSD_3), ("GPL-3.0", GPL_3), ("GPL-2.0", GPL_2), ("LGPL-3.0", LGPL_3),
               ("BSD-3-Clause", BSD_3.replace("the copyright holder nor", "Example Inc. nor"))]
    rows = [(i, change(text)) for i, (_, text) in enumerate(notices)]
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: [name] for i, (name, _) in enumerate(notices)}


@pytest.mark.parametrize("text, names", [
    (BSD_3 * 2, ["BSD-3-Clause"]), (BSD_3 * 3, ["BSD-3-Clause"]), (BSD_2 + BSD_3, ["BSD-2-Clause", "BSD-3-Clause"]),
    (BSD_3.replace("the copyright holder nor", "Example Inc. " * 5_000 + "nor"), ["BSD-3-Clause"]),
    ("This project is licensed under the MIT License.", ["MIT"]), ("// SPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]),
    ("# SPDX-License-Identifier: GPL-2.0-only\n", ["GPL-2.0"]), ("SPDX-License-Identifier: GPL-3.0-only", ["GPL-3.0"]),
    ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. */", ["MPL-2.0"]),
    ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
     "copyright notice and this permission notice appear in all copies.", ["ISC"]),
    ("words " * 200_000 + MIT, ["MIT"]), ("unlicensed under the MIT licensees", []), ("", []), (None, [])])
def test_notices_in_other_text(spark, text, names):
    rows = spark.createDataFrame([(1, text, "x")], "doc_id long, text string, licenses string")
    assert licenses.find_licenses(rows).first().licenses == names


def test_no_documents_have_no_licences(empty):
    assert licenses.find_licenses(empty).collect() == []


def test_similar_vectors_recall(spark):
    rng = random.Random(4)
    centres = [[rng.gauss(0, 1) for _ in range(16)] for _ in range(120)]
    vectors = [(i, [x + rng.gauss(0, 0.15) for x in centres[i % 120]], i % 120 % 3) for i in range(900)]
    vectors += [(900, vectors[0][1], 0), (901, vectors[0][1], None), (902, None, 0), (903, [0.0] * 16, 0), (904, [float("nan")] * 16, 0)]
    got = {r.vec_id: r.n_links for r in embedding_dedup.similar_vectors(
        spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int")).collect()}

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a) * sum(y * y for y in b))

    usable = vectors[:901]
    true = {a[0]: sum(b[2] == a[2] and b[0] != a[0] and cosine(a[1], b[1]) >= 0.93 for b in usable) for a in usable}
    assert sum(true.values()) > 500 and 0.9 * sum(true.values()) <= sum(got.values()) <= sum(true.values()) + 2
    assert all(got[i] == 0 for i in range(901, 905))


@pytest.mark.parametrize("pairs, dense", [(40, 0), (200, 900)])
def test_rare_similar_pairs_are_found(spark, pairs, dense):
    """Pairs near the least similarity among unrelated vectors, alone or beside one dense group."""
    rng = np.random.default_rng(7)

    def near(unit, cosine):
        other = rng.normal(size=unit.shape)
        other -= (other * unit).sum(1, keepdims=True) * unit
        return cosine * unit + math.sqrt(1 - cosine**2) * other / np.linalg.norm(other, axis=1, keepdims=True)

    single = rng.normal(size=(2000, 64))
    single /= np.linalg.norm(single, axis=1, keepdims=True)
    group = near(np.repeat(single[-1:], dense, 0), 0.995)
    vectors = np.concatenate([single, near(single[:pairs], 0.935), group])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    got = {r.vec_id: r.component_id for r in embedding_dedup.similar_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert sum(got[2000 + i] == i for i in range(pairs)) >= 0.98 * pairs
