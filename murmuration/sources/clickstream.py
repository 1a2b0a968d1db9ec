"""Readers for tab-separated registration and landing-page visit lines.

- registrations: ``date, uuid, cust_id, lat, lng``
- visits: ``date, uuid, landing_page``

Fields are read by position and later fields are ignored. Dates are lenient (see
``functions.dates``). uuid and cust_id are kept exactly as written. Unreadable lines are set
aside with their line_id so that rows and rejects partition the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmuration.functions.dates import lenient_date
from murmuration.sources.fields import field, floating, integer, split_fields
from murmuration.sources.ratings import Parsed

TAB = "\t"


def parse_registrations(lines: DataFrame) -> Parsed:
    """Registrations (line_id, d, uuid, cust_id, lat, lng) and rejected (line_id, line)."""
    f = split_fields(F.col("line"), TAB)
    parsed = lines.select(
        "line_id",
        "line",
        (F.size(f) >= 5).alias("_enough"),
        lenient_date(field(f, 0)).alias("d"),
        field(f, 1).alias("uuid"),
        field(f, 2).alias("cust_id"),
        floating(field(f, 3)).alias("lat"),
        floating(field(f, 4)).alias("lng"),
    )
    ok = F.col("_enough") & F.col("d").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull()
    parsed = parsed.withColumn("_valid", F.coalesce(ok, F.lit(False)))
    rows = parsed.where("_valid").select("line_id", "d", "uuid", "cust_id", "lat", "lng")
    return Parsed(rows, parsed.where(~F.col("_valid")).select("line_id", "line"))


def parse_visits(lines: DataFrame) -> Parsed:
    """Visits (line_id, d, uuid, landing_page) and rejected (line_id, line)."""
    f = split_fields(F.col("line"), TAB)
    parsed = lines.select(
        "line_id",
        "line",
        (F.size(f) >= 3).alias("_enough"),
        lenient_date(field(f, 0)).alias("d"),
        field(f, 1).alias("uuid"),
        integer(field(f, 2)).alias("landing_page"),
    )
    ok = F.col("_enough") & F.col("d").isNotNull() & F.col("landing_page").isNotNull()
    parsed = parsed.withColumn("_valid", F.coalesce(ok, F.lit(False)))
    rows = parsed.where("_valid").select("line_id", "d", "uuid", "landing_page")
    return Parsed(rows, parsed.where(~F.col("_valid")).select("line_id", "line"))
