"""Whole-row JSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marker of a place carrying coordinates in a serialised post.
BOUNDING_BOX_MARKER = "boundingBoxCoordinates"

_JSON_OPTIONS = {"ignoreNullFields": "true", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def row_json(df: DataFrame) -> Column:
    """One JSON object per row holding every column; null fields are omitted at every level."""
    return F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), _JSON_OPTIONS)
