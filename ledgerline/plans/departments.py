"""Employee lookup against the department file, and department views.

Lines are split on TAB with trailing empty fields dropped; integers are an
optional sign and ASCII digits within the signed 32-bit range. A department
line is valid with 2+ fields and an integer number; for each number the valid
line with the largest line_id carries the current name. An employee line is
valid with 4+ fields and integer age and dep_no.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import render_record
from ledgerline.operators.aggregates import last_value_per_key
from ledgerline.operators.joins import anti_join, lookup_join
from ledgerline.plans.sql_text import int_sql, split_sql
from ledgerline.sources import attempts
from ledgerline.sources.parsers import parse_dept_lines, parse_emp_lines, valid_dept_lines, valid_emp_lines
from ledgerline.sources.sinks import write_lines, write_quarantine
from ledgerline.sources.tables import read_table
from ledgerline.sources.text_files import scan_ordered_lines


def _emp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "emp_lines")


def _dept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "dept_lines")


def valid_departments(dept_lines: DataFrame) -> DataFrame:
    """``[line_id, dep_no, dep_name]`` of the valid department lines."""
    return valid_dept_lines(dept_lines)


def current_names(dept_lines: DataFrame) -> DataFrame:
    """``[dep_no, dep_name, line_id]``: the last valid line of every number."""
    return last_value_per_key(valid_departments(dept_lines), "dep_no", "line_id", ["dep_name"])


def valid_employees(emp_lines: DataFrame) -> DataFrame:
    """``[line_id, name, sex, age, dep_no]`` of the valid employee lines."""
    return valid_emp_lines(emp_lines)


def enrich(emp_lines: DataFrame, dept_lines: DataFrame) -> DataFrame:
    """One row per valid employee line with its department's current name (null on a miss)."""
    names = current_names(dept_lines).select("dep_no", "dep_name")
    return lookup_join(valid_employees(emp_lines), names, "dep_no").select(
        "line_id", "name", "sex", "age", "dep_no", "dep_name")


def employee_department_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid employee line enriched with its department name."""
    return enrich(_emp(spark, tables_dir), _dept(spark, tables_dir))


def employee_lookup_job(emp_lines: DataFrame, dept_lines: DataFrame, output_dir: str) -> None:
    """Write ``EmpJoinDep [Name=, Sex=, Age=, DepName=]`` lines and quarantine
    the invalid lines of both files with their file and line_id. An
    ``output_dir`` that exists is left alone and fails the job."""
    attempts.require_absent(emp_lines.sparkSession, output_dir)
    emp = parse_emp_lines(emp_lines)
    dept = parse_dept_lines(dept_lines)
    bad = (emp.where(~F.col("valid")).select(F.lit("emp_lines").alias("file"), "line_id", "raw")
           .unionByName(dept.where(~F.col("valid")).select(F.lit("dept_lines").alias("file"), "line_id", "raw")))
    write_quarantine(bad, f"{output_dir}/quarantine")
    rows = enrich(emp_lines, dept_lines)
    text = render_record("EmpJoinDep", {"Name": "name", "Sex": "sex", "Age": "age", "DepName": "dep_name"})
    write_lines(rows.orderBy("line_id"), [text], f"{output_dir}/joined")


def employee_lookup_text_job(spark: SparkSession, employees: str, departments: str, output_dir: str) -> None:
    """``employee_lookup_job`` from text files; the last line of a department in its file gives the name."""
    employee_lookup_job(scan_ordered_lines(spark, employees), scan_ordered_lines(spark, departments), output_dir)


def current_department_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current name per department number: the last valid line wins."""
    return current_names(_dept(spark, tables_dir))


def department_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees and average age per department number, with its current name."""
    per_dep = valid_employees(_emp(spark, tables_dir)).groupBy("dep_no").agg(
        F.count(F.lit(1)).alias("employees"), F.avg("age").alias("avg_age"))
    names = current_names(_dept(spark, tables_dir)).select("dep_no", "dep_name")
    return lookup_join(per_dep, names, "dep_no").select("dep_no", "dep_name", "employees", "avg_age")


def employees_without_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid employee lines whose number matches no valid department line."""
    emps = valid_employees(_emp(spark, tables_dir))
    deps = valid_departments(_dept(spark, tables_dir))
    return anti_join(emps, deps, "dep_no").select("line_id", "name", "dep_no")


def department_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers defined by two or more valid lines: every name in line order and the winner."""
    deps = valid_departments(_dept(spark, tables_dir))
    grouped = deps.groupBy("dep_no").agg(
        F.count(F.lit(1)).cast("int").alias("n_lines"),
        F.sort_array(F.collect_list(F.struct("line_id", "dep_name"))).alias("_lines"),
        F.max_by("dep_name", "line_id").alias("current_name"))
    return grouped.where(F.col("n_lines") >= 2).select(
        "dep_no", "n_lines", F.col("_lines.dep_name").alias("names"), "current_name")


def parse_employee_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee line with its typed fields (null when invalid) and a validity flag."""
    return parse_emp_lines(_emp(spark, tables_dir)).select(
        "line_id", "name", "sex", "age", "dep_no", "valid")


# ------------------------------------------------------------ DuckDB statements of the results

_DEPT_CTE = f"""df AS (SELECT line_id, {split_sql('line', 9)} AS f FROM dept_lines),
dv AS (SELECT line_id, {int_sql('f[1]', 'INTEGER')} AS dep_no, f[2] AS dep_name, len(f) AS nf FROM df),
dept AS (SELECT line_id, dep_no, dep_name FROM dv WHERE nf >= 2 AND dep_no IS NOT NULL),
cur AS (SELECT dep_no, arg_max(dep_name, line_id) AS dep_name, max(line_id) AS line_id FROM dept GROUP BY dep_no)"""

_EMP_CTE = f"""ef AS (SELECT line_id, {split_sql('line', 9)} AS f FROM emp_lines),
ev AS (SELECT line_id, f[1] AS name, f[2] AS sex, {int_sql('f[3]', 'INTEGER')} AS age,
              {int_sql('f[4]', 'INTEGER')} AS dep_no, len(f) AS nf FROM ef),
emp AS (SELECT line_id, name, sex, age, dep_no FROM ev WHERE nf >= 4 AND age IS NOT NULL AND dep_no IS NOT NULL)"""

EMPLOYEE_DEPARTMENT_LOOKUP_SQL = f"""WITH {_DEPT_CTE}, {_EMP_CTE}
SELECT e.line_id, e.name, e.sex, e.age, e.dep_no, c.dep_name FROM emp e LEFT JOIN cur c USING (dep_no)"""

CURRENT_DEPARTMENT_NAMES_SQL = f"""WITH {_DEPT_CTE} SELECT dep_no, dep_name, line_id FROM cur"""

DEPARTMENT_HEADCOUNT_SQL = f"""WITH {_DEPT_CTE}, {_EMP_CTE}
SELECT e.dep_no, c.dep_name, count(*) AS employees, avg(e.age) AS avg_age
FROM emp e LEFT JOIN cur c USING (dep_no) GROUP BY e.dep_no, c.dep_name"""

EMPLOYEES_WITHOUT_DEPARTMENT_SQL = f"""WITH {_DEPT_CTE}, {_EMP_CTE}
SELECT line_id, name, dep_no FROM emp WHERE dep_no NOT IN (SELECT dep_no FROM dept)"""

DEPARTMENT_KEY_CONFLICTS_SQL = f"""WITH {_DEPT_CTE}
SELECT dep_no, CAST(count(*) AS INTEGER) AS n_lines, list(dep_name ORDER BY line_id) AS names,
       arg_max(dep_name, line_id) AS current_name
FROM dept GROUP BY dep_no HAVING count(*) >= 2"""

PARSE_EMPLOYEE_LINES_SQL = f"""WITH {_EMP_CTE.split(', emp AS')[0]}
SELECT line_id,
       CASE WHEN ok THEN name END AS name, CASE WHEN ok THEN sex END AS sex,
       CASE WHEN ok THEN age END AS age, CASE WHEN ok THEN dep_no END AS dep_no, ok AS valid
FROM (SELECT *, coalesce(nf >= 4 AND age IS NOT NULL AND dep_no IS NOT NULL, false) AS ok FROM ev)"""
