"""SQL over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame under its keyword name and answer ``query`` with Spark SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
