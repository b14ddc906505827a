"""Replay archived inputs into landing directories, so that they go through the same readers as live data."""

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.operators.ordered import compute_id_ranges
from kerbline.sources.filesystem import FileSystem
from kerbline.sources.scratch import create_scratch_dir
from kerbline.sources.tables import read_archive


def land_pages(spark: SparkSession, data_dir: str) -> str:
    """Write the archived API pages as JSON Lines files to a new scratch directory and return its path."""
    landing_dir = f"{create_scratch_dir(spark, 'landing')}/pages"
    read_archive(spark, data_dir, "api_pages").write.json(landing_dir)
    return landing_dir


def land_csv_files(spark: SparkSession, data_dir: str) -> str:
    """Write each archived CSV file, byte for byte, to a new scratch directory and return its path."""
    landing_dir = create_scratch_dir(spark, "landing")
    # Spark's writers choose their own file names, so the tasks write through Arrow, which uses s3 in place of s3a.
    landing_uri = re.sub(
        r"^s3a:", "s3:", FileSystem(spark, landing_dir).uri(landing_dir)
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, output_dir = arrow_fs.FileSystem.from_uri(landing_uri)
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"]):
                # Readers skip names that start with a dot, so a failed task never exposes a partial file.
                temp_path = f"{output_dir}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{output_dir}/requests_{file_id}.csv")
            yield batch.select(["file_id"])

    archive = read_archive(spark, data_dir, "csv_files").select("file_id", "content")
    archive.mapInArrow(write_files, "file_id bigint").write.format("noop").mode(
        "append"
    ).save()
    return landing_dir


def land_in_waves(
    rows: DataFrame, id_column: str, landing_dir: str, file_format: str, num_waves: int
) -> Iterator[int]:
    """Write rows in roughly equal batches (waves) ordered by ``id_column``, yielding each wave's number once it lands.

    Each wave is a subdirectory of ``landing_dir``. Rows with the same id share a wave, and empty input produces
    one empty wave.
    """
    spark = rows.sparkSession
    lower_bounds = [start for start, _ in compute_id_ranges(rows, id_column, num_waves)]
    if not lower_bounds:
        rows.write.format(file_format).save(f"{landing_dir}/wave-00000")
        yield 0
        return
    # Write all waves to a staging directory in one pass, then publish each with a rename.
    staging_dir = f"{create_scratch_dir(spark, 'waves')}/rows"
    wave_expr = F.expr(
        " + ".join(f"int({id_column} >= {start}L)" for start in lower_bounds)
    )
    rows.withColumn("wave", wave_expr).write.partitionBy("wave").format(
        file_format
    ).save(staging_dir)
    fs = FileSystem(spark, landing_dir)
    for wave_number in range(1, len(lower_bounds) + 1):
        if fs.exists(f"{staging_dir}/wave={wave_number}"):
            fs.move(
                f"{staging_dir}/wave={wave_number}",
                f"{landing_dir}/wave-{wave_number:05d}",
            )
            yield wave_number
