"""Generic line readers, SQL over named tables and n-grams."""

import pytest

from murmuration.functions.text import char_ngrams
from murmuration.operators.relational import sql_over
from murmuration.sources.archive import read_capture_files
from murmuration.sources.lines import read_lines, typed_fields


def test_read_lines_keeps_order(spark, scratch):
    with open(f"{scratch}/log.txt", "w", encoding="utf-8") as fh:
        fh.write("  INFO  a\n\n\tat x\nlast")
    rows = read_lines(spark, f"{scratch}/log.txt", with_order=True).orderBy("line_order").collect()
    assert [r["value"] for r in rows] == ["  INFO  a", "", "\tat x", "last"]


def test_typed_fields_modes(spark):
    # Made-up lines, two of them unreadable on purpose.
    lines = spark.createDataFrame([("1,a, 2.5",), ("x,b,1",), ("3,c",)], "line string")
    spec = [("id", "int"), ("name", "string"), ("score", "double")]
    assert [tuple(r)[1:] for r in typed_fields(lines, ",", spec).collect()] == [(1, "a", 2.5)]
    assert typed_fields(lines, ",", spec, on_error="keep").where("NOT _valid").count() == 2
    with pytest.raises(Exception):
        typed_fields(lines, ",", spec, on_error="fail").collect()


def test_sql_over_named_tables(spark):
    users = spark.createDataFrame([("ann", 31), ("bo", None)], "name string, age bigint")
    got = sql_over(spark, "SELECT * FROM people", people=users).collect()
    assert sorted(tuple(r) for r in got) == [("ann", 31), ("bo", None)]


def test_char_ngrams(spark):
    df = spark.createDataFrame([("abcd",), ("ab",), ("",)], "t string")
    got = [r["g"] for r in df.select(char_ngrams("t", 3).alias("g")).collect()]
    assert got == [["abc", "bcd"], ["ab"], []]


def test_capture_files_with_declared_schema(spark, scratch):
    with open(f"{scratch}/c.json", "w", encoding="utf-8") as fh:
        fh.write('{"name": "a", "age": 3}\n{"name": "b"}\n')
    rows = read_capture_files(spark, f"{scratch}/c.json", "name string, age bigint").orderBy("name").collect()
    assert [tuple(r) for r in rows] == [("a", 3), ("b", None)]
