"""Readers on small made-up files: positional CSV, permissive CSV, lenient JSON, globs."""

import datetime as dt

from helpers import SMALL, assert_same_rows
from lakemill.plans import employees
from lakemill.sources.files import (
    read_csv_exact,
    read_csv_permissive,
    read_csv_positional,
    read_file,
    read_json_lenient,
    read_json_loose,
    write_csv_exact,
    write_json_loose,
)

TEXTS = ["", None, " ", "O'Neil", 'say "x"', "a\\b\\", "\\'", "two\nlines\r\n", "tab\t\x01", "ünï 日本 \U0001f600", "{a: 'b'}", "# no comment", "null", "~'|,", "␀x"]


def _write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_positional_and_multi_path(spark, tmp_path):
    # Made-up customer files.
    _write(tmp_path / "in/sales1.csv", "1,Ann,30\n2,Bo,40\n")
    _write(tmp_path / "in/sales2.csv", "3,Cy,50\n")
    _write(tmp_path / "in/sub/other.txt", "9,Zed,1\n")
    df = read_csv_positional(spark, str(tmp_path / "in/sales1.csv"), ["custid", "name", "age"])
    assert df.columns == ["custid", "name", "age"] and df.count() == 2
    assert read_file(spark, "csv", [str(tmp_path / "in/sales1.csv"), str(tmp_path / "in/sales2.csv")]).count() == 3
    assert read_file(spark, "csv", str(tmp_path / "in/sales*")).count() == 3
    deep = read_file(spark, "csv", str(tmp_path / "in"), recursiveFileLookup=True, pathGlobFilter="*.txt")
    assert deep.count() == 1


def test_permissive_keeps_raw_line(spark, tmp_path):
    # Made-up student rows: three valid, two with a bad year or too few fields.
    _write(tmp_path / "s.csv", "1,a,cs,2001\n2,b,ee,xx\n3,c,me,2003\n4,d\n5,e,cs,2005\n")
    df = read_csv_permissive(spark, str(tmp_path / "s.csv"), "sid int, sname string, dept string, yearofbirth int").persist()
    assert df.count() == 5
    bad = df.filter("error_rec IS NOT NULL")
    assert sorted(r["error_rec"] for r in bad.collect()) == ["2,b,ee,xx", "4,d"]
    assert df.filter("error_rec IS NULL").count() == 3
    df.unpersist()


def test_lenient_multiline_json(spark, tmp_path):
    # Made-up employee records with unquoted keys and single quotes.
    _write(tmp_path / "e.json", "[{id: 1, 'name': 'Ann', dob: '10/06/1979'},\n {id: 2, 'name': 'Bo', dob: '01/01/1990'}]")
    df = read_json_lenient(spark, str(tmp_path / "e.json"), schema="id int, name string, dob date",
                           date_format="dd/MM/yyyy")
    rows = sorted(df.collect())
    assert rows[0]["dob"] == dt.date(1979, 6, 10) and rows[1]["name"] == "Bo"


def test_any_text_survives_csv_and_loose_json(spark, tmp_path):
    rows = [(i, t, None if i % 3 else i, TEXTS[-1 - i]) for i, t in enumerate(TEXTS)]
    schema = "id bigint, a string, n int, b string"
    df = spark.createDataFrame(rows, schema)
    write_csv_exact(df, f"{tmp_path}/csv", quote="'", escape="~", sep="|")
    assert sorted(map(tuple, read_csv_exact(spark, f"{tmp_path}/csv", schema, quote="'", escape="~", sep="|", comment="#").collect())) == rows
    write_json_loose(df.coalesce(1), f"{tmp_path}/json")
    assert sorted(map(tuple, read_json_loose(spark, f"{tmp_path}/json", schema).collect())) == rows
    (part,) = (tmp_path / "json").glob("part-*")
    assert part.read_text(newline="").split("\x1e")[3] == "{\n  id: 3,\n  a: 'O\\'Neil',\n  n: 3,\n  b: '# no comment'\n}"


def test_employees_from_loose_json(spark, tmp_path):
    assert_same_rows(employees.employee_json_load(spark, SMALL), employees.JSON_LOAD_SQL, SMALL)
    # Made-up employees, one with a day that doesn't exist.
    rows = [(1, "A", None, "", 5, 30, "29/02/2023"), (2, "B", 1, None, None, 31, "29/02/2024"), (3, "C", 1, "x", 5, None, "1/2/2024")]
    spark.createDataFrame(rows, employees.LANDED_SCHEMA).write.parquet(f"{tmp_path}/employees.parquet")
    found = sorted(tuple(r) for r in employees.employee_json_load(spark, str(tmp_path)).collect())
    assert found == [(*rows[0][:6], None), (*rows[1][:6], dt.date(2024, 2, 29)), (*rows[2][:6], None)]
