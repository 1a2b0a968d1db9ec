"""Per-batch sinks and readers for streaming results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

BatchFn = Callable[[DataFrame, int], None]


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet", files: int | None = None) -> None:
    """Write one micro-batch's rows to ``root/batch_id=N``, replacing an earlier attempt."""
    out = df.repartition(files) if files else df
    out.write.mode("overwrite").format(fmt).save(batch_dir(root, batch_id))


def discard(batch: DataFrame, batch_id: int) -> None:
    """foreachBatch function that works out a batch and keeps nothing."""
    batch.write.format("noop").mode("overwrite").save()


def changelog(root: str) -> BatchFn:
    """foreachBatch function appending each batch's rows under ``root/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, batch_id)

    return write


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All rows written by ``changelog`` or ``write_batch``, with their ``batch_id``."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    try:
        return reader.parquet(root)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            if schema:
                return spark.createDataFrame([], schema)
        raise


def await_done(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``availableNow`` and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {err}")
    return query


def start(stream: DataFrame, fn: BatchFn, checkpoint: str, trigger: dict, name: str | None = None, mode: str = "update"):
    """Start ``stream`` with ``fn`` as its foreachBatch sink."""
    writer = stream.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**trigger).start()
