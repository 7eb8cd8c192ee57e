"""Employee and department queries: tagged scans, the equi-join in three forms, co-grouping,
head counts and nested rows.

``employees(name, dno, address)`` and ``departments(name, dno)``.  The join on ``dno`` is
many-to-many (some departments are listed twice under different names) and NULL ``dno`` never
matches.  Names are never trimmed or case-folded.

Spark broadcasts the department table while it is small, so employees are not shuffled for the join
and a department holding a quarter of them causes no skew.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.formatting import keyed_line
from skein.operators.custom import cogroup
from skein.operators.relational import equi_join, group_rows
from skein.session import cut_lineage, scratch_path
from skein.sources.catalog import create_table, drop_table, load_table
from skein.sources.sinks import write_delimited, write_lines
from skein.sources.tables import read_table, table_path
from skein.sources.text import read_tagged

EMPLOYEE_SCHEMA = "name string, dno int, address string"
DEPARTMENT_SCHEMA = "name string, dno int"


def tagged_inputs(spark: SparkSession, employees_path: str, departments_path: str,
                  fmt: str = "parquet") -> DataFrame:
    """Employees (tag ``E``) and departments (tag ``D``) as one dataset."""
    return read_tagged(spark, {"E": (employees_path, EMPLOYEE_SCHEMA),
                               "D": (departments_path, DEPARTMENT_SCHEMA)}, fmt=fmt)


def scan_tagged_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees and departments read as one dataset, each row tagged by its input."""
    return tagged_inputs(spark, table_path(tables_dir, "employees"),
                         table_path(tables_dir, "departments")).select("tag", "name", "dno", "address")


SCAN_TAGGED_INPUTS_SQL = """
SELECT 'E' AS tag, name, dno, address FROM employees
UNION ALL
SELECT 'D', name, dno, NULL FROM departments
"""


def _matched(tagged: DataFrame) -> DataFrame:
    emp = tagged.where(F.col("tag") == "E").select(
        F.col("name").alias("employee_name"), "dno", "address")
    dep = tagged.where(F.col("tag") == "D").select(
        F.col("name").alias("department_name"), "dno")
    return equi_join(emp, dep, "dno")


def keyed_text_join_job(spark: SparkSession, employees_path: str, departments_path: str,
                        output_path: str, fmt: str = "parquet") -> DataFrame:
    """The whole keyed join job: read both inputs in one tagged pass, match on ``dno`` and write
    ``dno<TAB>employee department`` lines.  Returns the matched rows with their lines."""
    pairs = _matched(tagged_inputs(spark, employees_path, departments_path, fmt))
    out = cut_lineage(pairs.select("dno", "employee_name", "department_name",
                                   keyed_line("dno", "employee_name", "department_name").alias("line")))
    write_lines(out, "line", output_path)
    return out


def employee_department_join_keyed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed join job over the employee and department tables, writing to a scratch folder."""
    return keyed_text_join_job(spark, table_path(tables_dir, "employees"),
                               table_path(tables_dir, "departments"),
                               scratch_path(spark, "join-keyed-text"))


EMPLOYEE_DEPARTMENT_JOIN_KEYED_TEXT_SQL = """
SELECT e.dno, e.name AS employee_name, d.name AS department_name,
       e.dno || chr(9) || e.name || ' ' || d.name AS line
FROM employees e JOIN departments d ON e.dno = d.dno
"""


def script_join_job(spark: SparkSession, employees_path: str, departments_path: str,
                    output_path: str, fmt: str = "parquet") -> DataFrame:
    """Script-style join: ``ename,dname,address`` per matched pair, stored comma-separated with
    NULL as an empty field."""
    tagged = tagged_inputs(spark, employees_path, departments_path, fmt)
    out = cut_lineage(_matched(tagged).select(F.col("employee_name").alias("ename"),
                                              F.col("department_name").alias("dname"), "address"))
    write_delimited(out, output_path, sep=",")
    return out


def employee_department_join_script(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The script-style join over the employee and department tables, stored comma-separated."""
    return script_join_job(spark, table_path(tables_dir, "employees"),
                           table_path(tables_dir, "departments"),
                           scratch_path(spark, "join-script"))


EMPLOYEE_DEPARTMENT_JOIN_SCRIPT_SQL = """
SELECT e.name AS ename, d.name AS dname, e.address
FROM employees e JOIN departments d ON e.dno = d.dno
"""

JOIN_SQL = """
SELECT e.name AS ename, d.name AS dname
FROM IDENTIFIER(:employees) e JOIN IDENTIFIER(:departments) d ON e.dno = d.dno
"""


def sql_join_job(spark: SparkSession, employees: DataFrame, departments: DataFrame,
                 employees_table: str, departments_table: str, location: str) -> DataFrame:
    """Create the two catalog tables (dropping earlier ones), load them replacing their
    contents, and run the join in SQL."""
    for name in (employees_table, departments_table):
        drop_table(spark, name)
    create_table(spark, employees_table, EMPLOYEE_SCHEMA, f"{location}/employees")
    create_table(spark, departments_table, DEPARTMENT_SCHEMA, f"{location}/departments")
    load_table(employees.select("name", "dno", "address"), employees_table)
    load_table(departments.select("name", "dno"), departments_table)
    return spark.sql(JOIN_SQL, args={"employees": employees_table, "departments": departments_table})


def employee_department_join_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL join over freshly created and loaded employee and department catalog tables."""
    location = scratch_path(spark, "join-sql")
    suffix = location.rsplit("-", 1)[-1]
    return sql_join_job(spark, read_table(spark, tables_dir, "employees"),
                        read_table(spark, tables_dir, "departments"),
                        f"employees_{suffix}", f"departments_{suffix}", location)


EMPLOYEE_DEPARTMENT_JOIN_SQL_SQL = """
SELECT e.name AS ename, d.name AS dname FROM employees e JOIN departments d ON e.dno = d.dno
"""


def _names_side_by_side(employees: pd.DataFrame, departments: pd.DataFrame) -> pd.DataFrame:
    dno = (employees if len(employees) else departments)["dno"].iloc[0]
    return pd.DataFrame({"dno": [dno], "employees": [sorted(employees["name"])],
                         "departments": [sorted(departments["name"])]})


def cogroup_employees_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each department number, the employee names and department names that carry it.

    A user function gets both tables' rows of one number at once.
    """
    sides = [read_table(spark, tables_dir, t).select("dno", "name").where(F.col("dno").isNotNull())
             for t in ("employees", "departments")]
    return cogroup(*sides, "dno", _names_side_by_side,
                   "dno int, employees array<string>, departments array<string>")


COGROUP_EMPLOYEES_DEPARTMENTS_SQL = """
WITH e AS (SELECT dno, list_sort(list(name)) AS employees FROM employees WHERE dno IS NOT NULL GROUP BY dno),
d AS (SELECT dno, list_sort(list(name)) AS departments FROM departments WHERE dno IS NOT NULL GROUP BY dno)
SELECT coalesce(e.dno, d.dno) AS dno, coalesce(e.employees, []) AS employees,
       coalesce(d.departments, []) AS departments
FROM e FULL OUTER JOIN d ON e.dno = d.dno
"""


def _row_count(rows: pd.DataFrame) -> pd.DataFrame:
    return rows[["dno"]].head(1).assign(n=len(rows))


def _audit(employees: pd.DataFrame, departments: pd.DataFrame) -> pd.DataFrame:
    own = (employees if len(employees) else departments)[["dno"]].head(1)
    n_employees, n_departments = int(employees["n"].sum()), int(departments["n"].sum())
    # A missing number matches nothing, not even another missing one.
    pairs = 0 if own["dno"].isna().any() else n_employees * n_departments
    return own.assign(n_employees=n_employees, n_departments=n_departments, n_pairs=pairs)


def employee_department_join_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the join of employees and departments loses or multiplies rows.

    Per department number of either table: its rows in both, and the rows that the join makes of them.
    """
    sides = [read_table(spark, tables_dir, t).select("dno") for t in ("employees", "departments")]
    return cogroup(*sides, "dno", _audit, "dno int, n_employees bigint, n_departments bigint, n_pairs bigint",
                   partials=(_row_count, _row_count), partial_schemas=("dno int, n bigint",) * 2)


EMPLOYEE_DEPARTMENT_JOIN_AUDIT_SQL = """
WITH e AS (SELECT dno, count(*) AS n FROM employees GROUP BY dno),
d AS (SELECT dno, count(*) AS n FROM departments GROUP BY dno)
SELECT coalesce(e.dno, d.dno) AS dno, coalesce(e.n, 0) AS n_employees, coalesce(d.n, 0) AS n_departments,
       CASE WHEN e.dno = d.dno THEN e.n * d.n ELSE 0 END AS n_pairs
FROM e FULL OUTER JOIN d ON e.dno IS NOT DISTINCT FROM d.dno
"""


def department_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee rows per department row (dno, name), departments without employees included."""
    counts = (read_table(spark, tables_dir, "employees").where(F.col("dno").isNotNull())
              .groupBy("dno").agg(F.count(F.lit(1)).alias("n")))
    depts = read_table(spark, tables_dir, "departments").select("dno", "name").distinct()
    return (depts.join(counts, "dno", "left")
            .select("dno", F.col("name").alias("department_name"),
                    F.coalesce(F.col("n"), F.lit(0)).alias("n_employees")))


DEPARTMENT_HEADCOUNT_SQL = """
SELECT d.dno, d.name AS department_name, count(e.dno) AS n_employees
FROM (SELECT DISTINCT dno, name FROM departments) d LEFT JOIN employees e ON e.dno = d.dno
GROUP BY d.dno, d.name
"""


def group_rows_to_bag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee row nested under its department number (NULL forms its own group).

    Rows inside a group are sorted so that the result does not depend on scan order.
    """
    nested = group_rows(read_table(spark, tables_dir, "employees").select("name", "dno", "address"), "dno")
    return nested.select("dno", F.array_sort("rows").alias("rows"))


GROUP_ROWS_TO_BAG_SQL = """
SELECT dno, list_sort(list({'name': name, 'dno': dno, 'address': address})) AS rows
FROM employees GROUP BY dno
"""
