"""Lenient ``year-month-day`` dates.

Feeds written by hand-rolled exporters hold dates such as ``2014-02-30`` or ``2014-3-4``
with trailing text. The lenient rule reads the leading three digit groups and rolls
overflow forward (``2014-02-30`` is 2014-03-02, ``2014-13-01`` is 2015-01-01); any other
shape, and a date past the year 9999, gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LAST_YEAR = 9999
_YMD = r"^(\d+)-(\d+)-(\d+)"


def lenient_date(text: Column) -> Column:
    """Date from the leading ``y-m-d`` digit groups of ``text``, overflow rolled forward."""
    matched = F.regexp_extract(text, _YMD, 0) != F.lit("")
    y, m, d = (F.regexp_extract(text, _YMD, i).try_cast("bigint") for i in (1, 2, 3))
    # More months or days than these lead past the year 9999, the last one that a date has.
    in_range = matched & y.between(1, 9999) & (m <= LAST_YEAR * 12) & (d <= LAST_YEAR * 366)
    jan_first = F.try_to_date(F.format_string("%04d-01-01", y), "yyyy-MM-dd")
    rolled = F.date_add(F.add_months(jan_first, (m - 1).cast("int")), (d - 1).cast("int"))
    return F.when(in_range & (F.year(rolled) <= LAST_YEAR), rolled)


def strict_date(text: Column) -> Column:
    """Date of a text that is exactly ``yyyy-MM-dd`` and a real calendar day, else null."""
    return F.try_to_date(text, "yyyy-MM-dd")
