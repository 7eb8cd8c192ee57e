"""Shared lines, conversation prefixes and whitening against plain Python on small made-up rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skein.llm import line_dedup, prefix_trie, whitening

DOCS = "doc_id long, text string, line string, key_a string, row int"
TURNS = "conv_id long, turn long, role string, text string, depth string, weight int"


def line_key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))


@pytest.fixture(scope="module")
def lined(spark):
    """Made-up documents: lines of very different frequency, blanks, cases, repeated rows, nulls."""
    rng = random.Random(3)
    pool = [f"Línea {i} É" for i in range(60)] + ["", "  ", "\tMENU \r", "menu", " menu"]
    texts = ["\n".join(rng.choice(pool[: rng.randrange(1, 66)]) for _ in range(rng.randrange(1, 12))) for _ in range(150)]
    texts += [None, "", "\n", "\n\n", "menu\n", "\n".join(f"own {i}" for i in range(20_000)) + "\nMenu"]
    rows = [(i, t, "x", "y", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], rows[4], (None, texts[5], None, None, None)], DOCS).repartition(3)


def without_shared(texts: list[str | None], least: int) -> list[tuple[int, int, str]]:
    found = Counter(k for t in texts for k in {line_key(line) for line in (t or "").split("\n")} if k)
    kept = [[line for line in (t or "").split("\n") if found[line_key(line)] < least] for t in texts]
    return [(t_lines, t_lines - len(k), "\n".join(k)) for t_lines, k in zip((len((t or "").split("\n")) for t in texts), kept)]


@pytest.mark.parametrize("batches", [1, 2, 5, 9])
def test_shared_lines_go_whatever_the_batches(lined, batches):
    rows = lined.collect()
    want = Counter(zip((r.doc_id for r in rows), without_shared([r.text for r in rows], 10)))
    got = Counter((r.doc_id, (r.n_lines, r.n_dropped, r.text)) for r in line_dedup.drop_shared_lines(lined, batches=batches).collect())
    assert got == want
    assert any(dropped for _, (_, dropped, _) in got)


def test_runs_are_merged_in_levels_and_hold_no_settled_lines(spark, lined):
    runs = line_dedup.LineRuns(spark, min_documents=2)
    same = spark.createDataFrame([("a\nb",), ("a\nc",)], "text string")
    runs.add(same)
    runs.add(same)
    assert [len(level) for level in runs.levels] == [2]
    # "a" was settled by the first batch, so the second run counts only the others.
    assert sorted(spark.table(name).count() for name in runs.levels[0]) == [2, 3]
    assert runs.shared().count() == 3
    runs.add(same)
    assert [len(level) for level in runs.levels] == [0, 1]
    names = runs.levels[1]
    runs.release()
    assert not any(spark.catalog.tableExists(name) for name in names)


def test_no_documents_have_no_lines(spark):
    assert line_dedup.drop_shared_lines(spark.createDataFrame([], DOCS)).collect() == []


def trie(conversations: dict[int, tuple]) -> Counter:
    members, children, leaves, saved = defaultdict(set), defaultdict(set), {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].add(c)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    ends = lambda node: hashlib.sha256(",".join(str(c) for c in sorted(members[node]) if conversations[c] == node).encode()).hexdigest()
    return Counter((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n], ends(n))
                   for n, m in members.items())


def test_prefix_trie_matches_a_plain_trie(spark):
    rng = random.Random(8)
    # Made-up turns: few different ones, so that conversations share beginnings.
    rows = [(c, t or None, rng.choice(["user", None, ""]), rng.choice(["hi", "héllo", "", None]), "x", 1)
            for c in range(-3, 120) for t in range(rng.randrange(0, 6))]
    rows += [(c, 0, "user", "same", "x", 1) for c in range(500, 600)] + [(700, t, "user", str(t), "x", 1) for t in range(300)]
    rows += [(5, 2, "user", "tie b", None, None), (5, 2, "user", "tie a", None, None), (6, 1, "a", "twice", None, None),
             (6, 1, "a", "twice", None, None), (None, 1, "user", "nobody's", None, None)]
    plain = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        if c is not None:
            plain[c].append((turn is not None, turn or 0, role or "", text or ""))
    want = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in plain.items()} | {900: ()}
    further = spark.createDataFrame([(900,), (5,), (None,)], "conv_id long")
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(5), further)
    assert Counter(tuple(r) for r in got.collect()) == trie(want)


def test_no_conversations_have_no_nodes(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).collect() == []


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string, place int")


@pytest.mark.parametrize("width", [3, 12, 90])
def test_whitening_matches_a_dense_solver(spark, width):
    rng = np.random.default_rng(width)
    # Every direction has its own spread, so only signs are free.
    data = (rng.normal(size=(700, width)) * np.linspace(0.1, 2, width)).astype(np.float32)
    rows = [(i, row.tolist(), "x", 1) for i, row in enumerate(data)]
    odd = [(9_000, None, "", 0), (9_001, [None] * width, "", 0), (9_002, [float("nan")] * width, "", 0),
           (9_003, [float("inf")] * width, "", 0), (9_004, [], "", 0), (9_005, [1.0], "", 0)]
    got = whitening.whiten(vectors(spark, rows + odd).repartition(4)).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(data.astype(np.float64) * 1024).astype(np.int64) + 100_000
    n, sums, k = len(x), x.sum(0), min(8, width)
    centred = x - sums / n
    values, directions = (a[..., ::-1][..., :k] for a in np.linalg.eigh(centred.T @ centred / n))
    white, want = got.whitened.to_numpy().reshape(n, k), centred @ directions / np.sqrt(values)
    assert np.allclose(white * np.sign((white * want).sum(0)), want, atol=1e-9)
    assert np.allclose(got.explained[:k], values / np.trace(centred.T @ centred / n), rtol=1e-12)
    assert (got.deviation.to_numpy().reshape(n, k) == ((n * x - sums) ** 2).sum(1)[:, None]).all()
    assert got.identity_error.max() < 1e-12 and set(got.n) == {n}


def test_vectors_that_spread_in_few_directions_have_few_components(spark):
    flat = [(i, [float(i % 5), float(i % 7), 1.0, 1.0], "", 0) for i in range(100)]
    assert {r.component for r in whitening.whiten(vectors(spark, flat)).collect()} == {1, 2}
    assert whitening.whiten(vectors(spark, [flat[0]] * 3)).collect() == []
    assert whitening.whiten(vectors(spark, [])).collect() == []


def test_deviations_beyond_64_bits_are_null(spark):
    far = [(i, [float(i % 2) * 1e9, 0.5], "", 0) for i in range(10)]
    got = whitening.whiten(vectors(spark, far)).where(F.col("component") == 1).collect()
    assert len(got) == 10 and all(r.deviation is None for r in got)
    assert sorted({round(r.whitened * r.whitened, 9) for r in got}) == [1.0]
