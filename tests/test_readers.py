"""Line readers: positional fields, lenient dates, rejects and the capture reader."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from murmuration.sources import ratings as S
from murmuration.sources.archive import parse_archived_posts
from murmuration.sources.clickstream import parse_registrations, parse_visits


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_rating_lines(spark):
    # Made-up lines, malformed on purpose.
    lines = _lines(spark, ["0::5::?::1", "0::5", "0::5::3::1::extra", "1:: 7 ::4.5::-3\r", "", "2::3::0::10", "2::3::0::10"])
    parsed = S.parse_ratings(lines)
    rows = sorted(tuple(r) for r in parsed.rows.collect())
    assert rows == [(0, 5, 3.0, 1), (1, 7, 4.5, -3), (2, 3, 0.0, 10), (2, 3, 0.0, 10)]
    rejects = {r["line"]: r["occurrences"] for r in S.rating_rejects(lines).collect()}
    assert rejects == {"0::5::?::1": 1, "0::5": 1, "": 1}


def test_rating_ids_must_fit_32_bits(spark):
    # Made-up lines with an id too large for 32 bits.
    rows = S.parse_ratings(_lines(spark, ["3000000000::1::4::1", "1::1::4::99999999999"])).rows.collect()
    assert [tuple(r) for r in rows] == [(1, 1, 4.0, 99999999999)]


def test_titles_last_line_wins(spark):
    # Made-up catalogue lines, including a repeated id, a bare id and an empty line.
    lines = spark.createDataFrame(
        [("7::First (1990)::Drama", 0), ("9::Odd: a, \"title\" (2001)::X", 1), ("7::Second (1991)::Drama", 2), ("12", 3), ("", 4)],
        "line string, row long",
    ).select("line", F.struct(F.lit("f").alias("file"), F.col("row")).alias("line_order"))
    catalog = S.parse_titles(lines)
    assert sorted(tuple(r) for r in catalog.titles.collect()) == [(7, "Second (1991)"), (9, 'Odd: a, "title" (2001)')]
    assert [r["item_id"] for r in catalog.repeated_ids.collect()] == [7]
    assert sorted(r["line"] for r in catalog.rejects.collect()) == ["", "12"]


def test_personal_ratings_fail_when_none_positive(spark):
    # Made-up personal ratings.
    with pytest.raises(ValueError):
        S.read_personal_ratings(_lines(spark, ["0::1::0::5", "0::2::?::5"]))
    kept = S.read_personal_ratings(_lines(spark, ["0::1::0::5", "1::2::4::5", "1::2::4::5"]))
    assert sorted(tuple(r) for r in kept.collect()) == [(1, 2, 4.0), (1, 2, 4.0)]


def test_lenient_dates_and_registration_rejects(spark):
    # Made-up registration lines, several deliberately broken.
    lines = spark.createDataFrame(
        [
            (1, "2014-02-30\tu1\t7\t1.5\t2.5"),
            (2, "2014-3-4\tu2\t\t1\t2"),
            (3, "2014-13-01xyz\tu3\t9\t-1.25\t3\textra"),
            (4, "03/04/2014\tu4\t1\t1\t1"),
            (5, "2014-01-01\tu5\t1\tabc\t1"),
            (6, "2014-01-01\tu6\t1"),
            (7, ""),
            (8, "2014-01-01\tu8\t1\t1\t2.5\r"),
        ],
        "line_id long, line string",
    )
    parsed = parse_registrations(lines)
    rows = {r["line_id"]: r for r in parsed.rows.collect()}
    assert rows[1]["d"] == dt.date(2014, 3, 2)
    assert rows[2]["d"] == dt.date(2014, 3, 4) and rows[2]["cust_id"] == ""
    assert rows[3]["d"] == dt.date(2015, 1, 1)
    assert rows[8]["lng"] == pytest.approx(2.5)
    assert sorted(r["line_id"] for r in parsed.rejects.collect()) == [4, 5, 6, 7]


def test_visit_pages_trimmed(spark):
    # Made-up visit lines, several deliberately broken.
    lines = spark.createDataFrame(
        [(1, "2014-01-01\tAB\t  11"), (2, "2014-01-01\tab\tx"), (3, "2014-01-01\tab"), (4, "2014-01-01\tab\t")],
        "line_id long, line string",
    )
    parsed = parse_visits(lines)
    assert [(r["line_id"], r["uuid"], r["landing_page"]) for r in parsed.rows.collect()] == [(1, "AB", 11)]
    assert sorted(r["line_id"] for r in parsed.rejects.collect()) == [2, 3, 4]


def test_capture_reader(spark):
    # Made-up capture lines, one cut off mid-object and one empty.
    lines = spark.createDataFrame(
        [
            (1, '{"id": 5, "createdAt": "May 20, 2024 3:04:05 PM", "text": "a \\u003cb\\u003e", "user": {"id": 2, "lang": "en"}, "hashtagEntities": [{"text": "x"}, {"text": "y"}]}'),
            (1, '{"id": 6, "text": "cut'),
            (2, ""),
            (2, '{"id": 7, "hashtagEntities": []}'),
        ],
        "batch_ms long, line string",
    )
    parsed = parse_archived_posts(lines)
    rows = {r["id"]: r for r in parsed.rows.collect()}
    assert set(rows) == {5, 7}
    assert rows[5]["created_at"] == dt.datetime(2024, 5, 20, 15, 4, 5)
    assert rows[5]["text"] == "a <b>" and rows[5]["hashtags"] == ["x", "y"] and rows[5]["user_name"] is None
    assert rows[7]["hashtags"] == [] and rows[7]["user_lang"] is None
    assert parsed.rejects.count() == 2
