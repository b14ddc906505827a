"""Task-level I/O on shared storage for file formats that have no Spark writer.

A set of files is committed once its manifest exists. The manifest is a Parquet table that Spark commits after the
last task finishes. A retried task writes new files, and the manifest lists only those from the successful attempt.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.sources.filesystem import FileSystem

_BYTES_PER_READER = 64 * 2**20
_BUFFER_BYTES = 2**20


class ShardFolder:
    """A directory of shard ``files`` and their ``manifest``, which has at least the columns ``file`` and ``bytes``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._uri = FileSystem(spark, path).uri(f"{path}/files")

    def commit(self, manifest_df: DataFrame) -> None:
        """Run the write tasks and commit their manifest. Raises ``FileExistsError`` if a manifest already exists."""
        if FileSystem(manifest_df.sparkSession, self.path).count(
            f"{self.path}/manifest/*.parquet"
        ):
            raise FileExistsError(f"{self.path} already holds a finished set of files")
        manifest_df.write.mode("append").parquet(f"{self.path}/manifest")

    def manifest(self, spark: SparkSession) -> DataFrame:
        """Read the manifest, resolving ``file`` to a full URI. Only names are stored, so the directory can be moved."""
        return spark.read.parquet(f"{self.path}/manifest").withColumn(
            "file", F.concat(F.lit(f"{self._uri}/"), "file")
        )

    @staticmethod
    def new_name(file_index: int, suffix: str) -> str:
        """Generate a unique file name for the current task. Names sort by partition ID, then by ``file_index``."""
        return f"{TaskContext.get().partitionId():07d}-{file_index:05d}-{uuid.uuid4().hex}{suffix}"

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        fs, dir_path = _resolve_filesystem(self._uri)
        fs.create_dir(dir_path)
        with fs.open_output_stream(
            f"{dir_path}/{name}", compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            yield stream


def open_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


def reader_count(files_df: DataFrame) -> int:
    """Return the number of read tasks to use, based on the file count and total ``bytes``."""
    num_files, total_bytes = files_df.selectExpr(
        "count(*)", "coalesce(sum(bytes), 0)"
    ).first()
    return max(
        1,
        min(
            num_files,
            max(
                files_df.sparkSession.sparkContext.defaultParallelism,
                total_bytes // _BYTES_PER_READER,
            ),
        ),
    )


def _resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow filesystem and path for ``uri``, mapping Hadoop's s3a scheme to Arrow's s3."""
    return arrow_fs.FileSystem.from_uri(re.sub(r"^s3a:", "s3:", uri))
