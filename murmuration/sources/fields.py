"""Typed fields from delimited text lines, read by position.

Lines are split on a literal separator; a field is read by its 0-based position and is
null when the line is too short. Numbers are read after removing surrounding white space
and must have the whole field in the expected shape: a field that does not, or that
overflows its type, reads as null and makes the line invalid.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def split_fields(line: Column, sep: str) -> Column:
    """All fields of ``line`` split on the literal ``sep`` (trailing empty fields kept)."""
    return F.split(line, re.escape(sep), -1)


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based), null when the line has fewer fields."""
    return F.get(fields, i)


def stripped(value: Column) -> Column:
    """``value`` without surrounding white space (spaces, tabs, carriage returns, ...)."""
    return F.regexp_replace(value, r"^\s+|\s+$", "")


def integer(value: Column, type_name: str = "int") -> Column:
    """Whole-field integer of ``type_name`` ('int' or 'bigint'), else null."""
    v = stripped(value)
    return F.when(v.rlike(_INTEGER), v.try_cast(type_name))


def decimal_number(value: Column) -> Column:
    """Whole-field decimal number such as ``4``, ``3.5`` or ``-0.5`` as a double, else null."""
    v = stripped(value)
    return F.when(v.rlike(_DECIMAL), v.try_cast("double"))


def floating(value: Column, type_name: str = "float") -> Column:
    """Floating-point number after removing surrounding white space, else null."""
    return stripped(value).try_cast(type_name)
