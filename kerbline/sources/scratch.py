"""Intermediate results that survive the loss of executors, kept in the folder named by ``spark.checkpoint.dir``."""

import atexit
import re
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from kerbline.sources.filesystem import FileSystem


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it if needed. Only local mode may use a temporary fallback."""
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or current_dir
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="kerbline-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not current_dir or urlparse(checkpoint_dir).path.strip("./") not in current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the checkpoint directory. It is deleted when the application exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    return FileSystem(spark, checkpoint_dir).make_temporary_folder(
        checkpoint_dir, prefix
    )


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory and truncate their lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(rows: DataFrame, *aggregates: Column) -> tuple:
    """Return the checkpointed rows followed by the value of each aggregate, all computed in one job."""
    observation = Observation()
    metric_exprs = {f"figure_{index}": expr for index, expr in enumerate(aggregates)}
    rows = checkpoint_rows(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
    )
    metrics = observation.get
    return rows, *(metrics[name] for name in metric_exprs)


@contextmanager
def spooled(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialize ``rows`` as Parquet in the checkpoint directory and yield them as read back through ``spark``.

    Downstream reads then get column pruning, and Spark has accurate size statistics for join planning.
    The files are deleted when the context exits.
    """
    spark = spark or rows.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    with FileSystem(spark, checkpoint_dir).working_folder(
        checkpoint_dir, "spool"
    ) as spool_dir:
        rows.write.parquet(f"{spool_dir}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{spool_dir}/rows")
