"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from murmuration.storage import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back.

    Later steps then start from files that every executor can read, so a lost executor
    costs its own tasks only, and steps that use the table twice don't work it out twice.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_by(df: DataFrame, name: str, key: str) -> DataFrame:
    """As ``stored``, in buckets of ``key``: joins and groups by it then need no shuffle of this table.

    The session's catalog knows the table only while it is written; the files stay.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    table = f"bucketed_{path.rsplit('/', 1)[1]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", path).saveAsTable(table)
    try:
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")
