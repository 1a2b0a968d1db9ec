"""Locating and scanning the stored tables, in batch or as a stream.

A table is either one Parquet file ``<root>/<name>.parquet`` or a folder of that name
holding many Parquet files. Batch reads are plain ``spark.read.parquet`` scans, so
column pruning and filter pushdown reach the files. Streams read the same files with the
file source; a single-file table is read through its folder with a file-name filter,
because the file source lists folders.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


BATCH_BYTES = 8 << 30
"""Stored bytes that one micro-batch of a table stream takes at most; one larger file is a batch of its own."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def line_order() -> Column:
    """Position of a row in table order: (file path, row index within the file)."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def read_table_in_order(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan that also carries ``line_order``, for rules like "the last line wins"."""
    return read_table(spark, root, name).withColumn("line_order", line_order())


def read_table_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = BATCH_BYTES
) -> DataFrame:
    """Table ``name`` read as an unbounded stream of its files (schema from the stored table).

    A backlog comes in batches of so many files, or of so many bytes if no number of files is given.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if _is_single_file(spark, path):
        return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))
    return reader.parquet(path)


def read_folder_stream(
    spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder of Parquet files read as a stream, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    files = spark.read.parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(posixpath.basename(path))
