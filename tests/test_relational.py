"""Employee/department and measurement queries against SQL, plus the user-function operators."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from skein.operators.custom import RunningCounts, cogroup, flat_map, reduce_groups
from skein.operators.relational import equi_join, tagged_union
from skein.plans import departments as dp
from skein.plans import measurements as ms
from tests.compare import assert_same_rows, duck

CASES = [
    (dp.scan_tagged_inputs, dp.SCAN_TAGGED_INPUTS_SQL),
    (dp.employee_department_join_keyed_text, dp.EMPLOYEE_DEPARTMENT_JOIN_KEYED_TEXT_SQL),
    (dp.employee_department_join_script, dp.EMPLOYEE_DEPARTMENT_JOIN_SCRIPT_SQL),
    (dp.employee_department_join_sql, dp.EMPLOYEE_DEPARTMENT_JOIN_SQL_SQL),
    (dp.cogroup_employees_departments, dp.COGROUP_EMPLOYEES_DEPARTMENTS_SQL),
    (dp.employee_department_join_audit, dp.EMPLOYEE_DEPARTMENT_JOIN_AUDIT_SQL),
    (dp.department_headcount, dp.DEPARTMENT_HEADCOUNT_SQL),
    (ms.keyed_mean, ms.KEYED_MEAN_SQL),
    (ms.sum_by_key, ms.SUM_BY_KEY_SQL),
    (ms.reduce_groups_user_function, ms.REDUCE_GROUPS_USER_FUNCTION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_sql(spark, request, folder, query, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(query(spark, tables), duck(tables, sql), digits=6)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_group_rows_to_bag_as_multisets(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = sorted((r.dno is None, r.dno, sorted(repr(tuple(x)) for x in r.rows))
                 for r in dp.group_rows_to_bag(spark, tables).collect())
    want = duck(tables, "SELECT dno, list(struct_pack(name := name, dno := dno, address := address)) AS rows "
                        "FROM employees GROUP BY dno")
    exp = sorted((dno is None, dno, sorted(repr((x["name"], x["dno"], x["address"])) for x in rows))
                 for dno, rows in want.rows)
    assert got == exp


def test_join_example(spark):
    emp = spark.createDataFrame([("Ona", 1), ("Pell", 2), ("Rusk", 1), ("Tam", None)], "name string, dno int")
    dep = spark.createDataFrame([("Optics", 1), ("Freight", 2), ("Optics Lab", 1)], "dname string, dno int")
    want = sorted([("Ona", "Optics"), ("Ona", "Optics Lab"), ("Rusk", "Optics"), ("Rusk", "Optics Lab"),
                   ("Pell", "Freight")])
    for strategy in ("broadcast", "merge", "shuffle_hash", None):
        got = equi_join(emp, dep, "dno", strategy=strategy).select("name", "dname").collect()
        assert sorted(tuple(r) for r in got) == want

    def pair(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        m = left.merge(right, on="dno")
        return m[["name", "dname"]]

    got = cogroup(emp, dep, "dno", pair, "name string, dname string").collect()
    assert sorted(tuple(r) for r in got) == want


def test_cogroup_condenses_a_busy_key_where_its_rows_lie(spark):
    busy = spark.range(0, 4_000, numPartitions=8).select(F.when(F.col("id") % 10 > 0, 1).cast("int").alias("dno"))
    other = spark.createDataFrame([(1,), (1,), (7,), (None,)], "dno int")

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        return rows[["dno"]].head(1).assign(n=len(rows))

    def both(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([a, b])[["dno"]].head(1).assign(slices=len(a), a=int(a["n"].sum()), b=int(b["n"].sum()))

    rows = cogroup(busy, other, "dno", both, "dno int, slices int, a long, b long",
                   partials=(count, count), partial_schemas=("dno int, n long",) * 2).collect()
    # The final function sees one row per slice of the busy key, never its 3,600 rows.
    assert {tuple(r) for r in rows} == {(1, 8, 3_600, 2), (None, 8, 400, 1), (7, 0, 0, 1)}
    with pytest.raises(ValueError, match="partial_schemas"):
        cogroup(busy, other, "dno", both, "dno int", partials=(count, count))


def test_tagged_union_keeps_shapes(spark):
    a = spark.createDataFrame([(1, "x")], "k int, s string")
    b = spark.createDataFrame([(2.5,)], "d double")
    rows = tagged_union({"A": a, "B": b}).orderBy("tag").collect()
    assert [r.tag for r in rows] == ["A", "B"] and rows[1].k is None and rows[0].d is None


def test_keyed_mean_example_and_output_files(spark, scratch):
    path = os.path.join(scratch, "m.parquet")
    # Rows 5,1.5 6,2.0 5,2.5 7,NULL 6,4.0 plus a NaN key.
    spark.createDataFrame([(5, 1.5), (6, 2.0), (5, 2.5), (7, None), (6, 4.0), (8, float("nan"))],
                          "key int, value double").write.parquet(path)
    out = os.path.join(scratch, "out")
    got = {r.key: r.mean for r in ms.keyed_mean_job(spark, path, out).collect()}
    assert got[5] == 2.0 and got[6] == 3.0 and got[7] is None and got[8] != got[8]
    lines = sorted(spark.read.text(out).collect())
    assert ("5\t2.0",) in [tuple(r) for r in lines] and ("7\t",) in [tuple(r) for r in lines]


def test_reduce_groups_splits_hot_keys(spark):
    rows = [(1, float(i)) for i in range(500)] + [(2, 1.0), (2, None)]
    df = spark.createDataFrame(rows, "key int, value double").repartition(4)

    def partial(pdf):
        return pd.DataFrame({"key": [pdf.key.iloc[0]], "s": [pdf.value.sum()], "n": [pdf.value.count()]})

    def final(pdf):
        return pd.DataFrame({"key": [pdf.key.iloc[0]], "mean": [pdf.s.sum() / pdf.n.sum()],
                             "parts": [len(pdf)]})

    got = {r.key: r for r in reduce_groups(df, "key", final, "key int, mean double, parts int",
                                           partial=partial, partial_schema="key int, s double, n long").collect()}
    assert got[1].mean == pytest.approx(249.5) and got[1].parts > 1 and got[2].mean == 1.0


def test_flat_map_with_partition_state(spark):
    df = spark.createDataFrame([(i % 3,) for i in range(30)], "k long").repartition(4)

    def count(batch, state):
        for k, n in batch["k"].value_counts().items():
            state[k] = state.get(k, 0) + n
        return None

    def flush(state):
        return pd.DataFrame({"k": list(state), "n": list(state.values())})

    partials = flat_map(df, count, "k long, n long", init=dict, flush=flush)
    assert sorted(tuple(r) for r in partials.groupBy("k").agg(F.sum("n")).collect()) == [(0, 10), (1, 10), (2, 10)]


def test_running_counts_merge_in_bulk_and_stay_bounded():
    import pandas as pd

    counts, merges, total = RunningCounts(most=150_000), 0, {}
    merge = counts._merge

    def counted():
        nonlocal merges
        merges += 1
        merge()

    counts._merge = counted
    taken = []
    for start in range(0, 400_000, 1_000):
        full = counts.add(pd.Series(range(start, start + 1_000)))
        assert len(counts.ids) <= 150_000
        taken += [full] if full is not None else []
    for ids, n in [*taken, counts.take()]:
        for i, c in zip(ids.tolist(), n.tolist()):
            total[i] = total.get(i, 0) + c
    assert merges < 10 and taken and total == dict.fromkeys(range(400_000), 1)
