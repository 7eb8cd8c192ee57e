"""Every stage of the corpus pipeline on small made-up documents: odd rows, clashing columns, no rows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as cp

# Column names that stages might use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, _toxic int, _features int, row int, score double, bin int, rest string"
EXTRA = ("keep", 1, 2, 3, 0.5, 4, "x")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    plain = [" ".join(f"w{rng.randrange(900)}" for _ in range(rng.randrange(20, 80))) for _ in range(120)]
    return [*plain, *(t + " more" for t in plain[:10]), *(t.replace(" ", "  ") for t in plain[10:20]), None, "", "one"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 11 == 0 else f"s{i % 3}", 1, *EXTRA) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[4], None, None, None, *EXTRA)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Made-up labels: every fifth document counts as toxic."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, i % 2, int(i % 5 == 0)) for i in range(140)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.mark.parametrize("name, stage", cp.STAGES)
def test_stages_keep_all_columns_and_take_odd_rows(spark, docs, tables, name, stage):
    got = stage(spark, docs, tables)
    assert [c for c in got.columns if c != "ids"] and set(docs.columns) <= set(got.columns)
    rows = got.collect()
    assert rows and all(tuple(r[c] for c in ("_row", "_toxic", "_features", "row", "score", "bin", "rest")) == EXTRA for r in rows)
    assert stage(spark, docs.limit(0), tables).collect() == []


def test_deduplication_keeps_one_of_each_group(spark, docs, tables, texts):
    exact = Counter(" ".join((r.text or "").split()) for r in cp.drop_copies(spark, docs, tables).collect())
    assert exact == Counter({" ".join((t or "").split()): 1 for t in texts})
    near = {r.doc_id for r in cp.drop_near_copies(spark, docs, tables).collect()}
    assert all((i in near) + (120 + i in near) == 1 for i in range(10))


def test_encoding_decodes_to_the_same_texts(spark, docs, tables):
    assert Counter(r.text or "" for r in docs.collect()) == Counter(r.text for r in cp.encode(spark, docs, tables).collect())
