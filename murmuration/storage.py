"""Where jobs keep durable intermediate data.

Streaming checkpoints, pane stores, archives and saved models must live on storage that
every executor and a restarted driver can reach. The cluster names that shared folder in
``spark.checkpoint.dir``; jobs read it from the session and never fall back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (``spark.checkpoint.dir``)."""
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    active = spark.sparkContext.getCheckpointDir()
    if active:
        return active.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: point it at a folder shared by all executors "
        "(for example an HDFS or object-store path) before running durable jobs"
    )


def run_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """The folder under the shared root for the run of ``job`` with this name; without one, a fresh folder."""
    return f"{shared_root(spark)}/murmuration/{job}/{run or uuid.uuid4().hex}"


def state_reader(spark: SparkSession, checkpoint: str, **options: str) -> DataFrame:
    """What the last stateful step of a streaming query holds after its last finished batch."""
    return spark.read.format("statestore").options(**options).load(checkpoint)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared root if it is not set yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that Spark writes to."""
    try:
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select().limit(1).count()
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return False
        raise
    return True
