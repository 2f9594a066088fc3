"""Employee directory reports: manager lookup, salary rankings, birth-date rendering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.config import run_dir
from lakemill.functions.dates import parse_dmy_slash
from lakemill.operators.hierarchy import tree_totals
from lakemill.operators.windows import rank_within
from lakemill.sources.files import read_json_loose, write_json_loose
from lakemill.sources.tables import read_table


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


def employee_hierarchy(spark: SparkSession, data_dir: str, top_label: str = "level-1") -> DataFrame:
    """Each employee with the name of their manager (one level); ``top_label`` when none."""
    e = employees(spark, data_dir).alias("e")
    m = employees(spark, data_dir).select(F.col("eid").alias("m_eid"), F.col("ename").alias("m_name"))
    out = e.join(m, F.col("e.mid") == F.col("m_eid"), "left")
    return out.select(
        "eid", "ename", "dept", "mid",
        F.coalesce(F.col("m_name"), F.lit(top_label)).alias("manager_name"),
    )


def employee_salary_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row number, rank and dense rank of salary (descending, NULL last) within each dept."""
    e = employees(spark, data_dir).select("eid", "dept", "salary")
    ranked = rank_within(e, ["dept"], "salary", tiebreak=["eid"], descending=True)
    return ranked.select("eid", "dept", "salary", "rn", "rnk", "drnk")


LANDED_SCHEMA = "eid bigint, ename string, mid bigint, dept string, salary int, age int, dob string"


def employee_json_load(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Employees landed as loosely written JSON and loaded into typed rows.

    Birth dates are read as text and parsed afterwards, so that a bad one leaves the rest of its row.
    """
    path = f"{out_root or run_dir(spark, 'employee_json')}/employees"
    columns = [c.split()[0] for c in LANDED_SCHEMA.split(", ")]
    write_json_loose(employees(spark, data_dir).select(*columns), path)
    return read_json_loose(spark, path, LANDED_SCHEMA).withColumn("dob", parse_dmy_slash(F.col("dob")))


def employee_dob_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Birth date parsed from ``dd/MM/yyyy`` and rendered as ``MMM/dd/yyyy``, ``yyyyMMdd``, year, weekday."""
    e = employees(spark, data_dir).select("eid", "dob")
    d = parse_dmy_slash(F.col("dob"))
    e = e.withColumn("dob_date", d)
    dd = F.col("dob_date")
    return e.select(
        "eid", "dob", "dob_date",
        F.date_format(dd, "MMM/dd/yyyy").alias("dob_text"),
        F.date_format(dd, "yyyyMMdd").cast("int").alias("dob_int"),
        F.date_format(dd, "yyyy").alias("birth_year"),
        F.dayofweek(dd).alias("birth_weekday"),
    )


def employee_org_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level and top manager of every employee, with the size and salary cost of all below.

    Employees who manage each other in a circle, and everyone below them, have no level.
    """
    staff = employees(spark, data_dir)
    tree = tree_totals(staff, "eid", "mid", "salary")
    return staff.select("eid", "ename").join(tree, "eid").select(
        "eid", "ename", "level", F.col("root").alias("top_eid"), F.col("below").alias("team_size"),
        F.col("value_below").alias("team_salary"))


ORG_CHART_SQL = """
WITH RECURSIVE below AS (
  SELECT m.eid AS top, e.eid AS eid FROM employees e JOIN employees m ON e.mid = m.eid
  UNION SELECT b.top, e.eid FROM below b JOIN employees e ON e.mid = b.eid),
teams AS (SELECT top, count(*) AS n, sum(coalesce(salary, 0)) AS pay
          FROM below b JOIN employees e ON b.eid = e.eid WHERE b.top <> b.eid GROUP BY top),
levels AS (
  SELECT eid, 1 AS level, eid AS top FROM employees WHERE mid IS NULL OR mid NOT IN (SELECT eid FROM employees)
  UNION ALL SELECT e.eid, l.level + 1, l.top FROM levels l JOIN employees e ON e.mid = l.eid)
SELECT e.eid, e.ename, l.level, l.top AS top_eid, coalesce(t.n, 0) AS team_size, coalesce(t.pay, 0)::BIGINT AS team_salary
FROM employees e LEFT JOIN levels l ON e.eid = l.eid LEFT JOIN teams t ON e.eid = t.top
"""

HIERARCHY_SQL = """
SELECT e.eid, e.ename, e.dept, e.mid, coalesce(m.ename, 'level-1') AS manager_name
FROM employees e LEFT JOIN employees m ON e.mid = m.eid
"""

JSON_LOAD_SQL = """
SELECT eid, ename, mid, dept, salary, age,
       CASE WHEN regexp_full_match(dob, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(dob, '%d/%m/%Y')::DATE END AS dob
FROM employees
"""

SALARY_RANK_SQL = """
SELECT eid, dept, salary,
  row_number() OVER (PARTITION BY dept ORDER BY salary DESC NULLS LAST, eid) AS rn,
  rank() OVER (PARTITION BY dept ORDER BY salary DESC NULLS LAST) AS rnk,
  dense_rank() OVER (PARTITION BY dept ORDER BY salary DESC NULLS LAST) AS drnk
FROM employees
"""

DOB_RENDER_SQL = """
WITH e AS (SELECT eid, dob, CASE WHEN regexp_full_match(dob, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                             THEN try_strptime(dob, '%d/%m/%Y')::DATE END AS d FROM employees)
SELECT eid, dob, d AS dob_date, strftime(d, '%b/%d/%Y') AS dob_text,
       strftime(d, '%Y%m%d')::INT AS dob_int, strftime(d, '%Y') AS birth_year,
       dayofweek(d) + 1 AS birth_weekday
FROM e
"""
