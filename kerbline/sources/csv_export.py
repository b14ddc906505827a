"""CSV exports with a fixed schema of the twelve request columns.

An export is a directory of CSV files at a fixed path. It is written to a hidden staging directory and moved into place
only once complete, so a failed export never destroys the previous one. The previous export is kept in a sibling
directory, ``.NAME.replaced-...``, which is hidden from readers of the path and of its parent.
"""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerbline.schema import COLUMNS, RAW_TYPES, to_ddl
from kerbline.sources.filesystem import FileSystem
from kerbline.sources.tables import empty_table

logger = logging.getLogger(__name__)

EXPORT_NO = "export_no"

# Escape quotes by doubling instead of with backslashes, and disable trimming, so that any text round-trips.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvExport:
    folder: str
    rows: int
    rows_by_name: dict[str, int] | None = None


def write_export(
    records: DataFrame, output_dir: str, names: Sequence[str] = ()
) -> CsvExport:
    """Write raw records as CSV files with a header. Reading the files in name order preserves record order.

    With ``names``, write one export per name under ``output_dir`` in a single pass. Each record's ``export_no`` then
    gives the index of its export in ``names``, and the records must be sorted by that column first.

    Null and '' both become an empty field. Raises ``FileExistsError`` if a target holds anything but an earlier export.
    """
    fs = FileSystem(records.sparkSession, output_dir)
    paths = [f"{output_dir}/{name}" for name in names] or [output_dir]
    for path in paths:
        if fs.count(f"{path}/[^._]*") > fs.count(f"{path}/part-*"):
            raise FileExistsError(f"{path} holds files that are not an export")
    if not names:
        staging_dir = _make_hidden_sibling_path(fs, output_dir, "draft")
        observation = Observation()
        _write_csv(
            records.select(*COLUMNS).observe(observation, F.count("*").alias("rows")),
            staging_dir,
        )
        _publish_export(fs, staging_dir, output_dir, observation.get["rows"])
        return CsvExport(output_dir, observation.get["rows"])
    with fs.working_folder(output_dir, ".drafts") as work_dir:
        row_counts = _write_staged_exports(fs, records, f"{work_dir}/rows", len(names))
        for path, (staging_dir, row_count) in zip(paths, row_counts.items()):
            _publish_export(fs, staging_dir, path, row_count)
    return CsvExport(
        output_dir, sum(row_counts.values()), dict(zip(names, row_counts.values()))
    )


def _write_staged_exports(
    fs: FileSystem, records: DataFrame, base_dir: str, num_exports: int
) -> dict[str, int]:
    """Stage a complete export for each ``export_no`` below ``num_exports``, and return row counts by staging path."""
    observation = Observation()
    count_exprs = [
        F.count_if(F.col(EXPORT_NO) == idx).alias(str(idx))
        for idx in range(num_exports)
    ]
    _write_csv(
        records.select(*COLUMNS, EXPORT_NO).observe(observation, *count_exprs),
        base_dir,
        EXPORT_NO,
    )
    metrics = observation.get
    row_counts = {
        f"{base_dir}/{EXPORT_NO}={idx}": metrics[str(idx)] for idx in range(num_exports)
    }
    # Spark writes _SUCCESS only to the base directory, and creates no partition directory for an empty export.
    for staging_dir, row_count in row_counts.items():
        if row_count:
            fs.create_text(f"{staging_dir}/_SUCCESS", "")
        else:
            _write_csv(empty_table(records.sparkSession, RAW_TYPES), staging_dir)
    return row_counts


def _write_csv(records: DataFrame, path: str, *partition_columns: str) -> None:
    records.write.partitionBy(*partition_columns).csv(
        path, emptyValue="", **_CSV_OPTIONS
    )


def _publish_export(
    fs: FileSystem, staging_dir: str, output_dir: str, row_count: int
) -> None:
    if fs.exists(output_dir):
        fs.move(output_dir, _make_hidden_sibling_path(fs, output_dir, "replaced"))
    fs.make_parent(output_dir)
    fs.move(staging_dir, output_dir)
    logger.info("Wrote %d rows to %s", row_count, output_dir)


def _make_hidden_sibling_path(fs: FileSystem, path: str, label: str) -> str:
    parent, name = fs.qualified(path).rsplit("/", 1)
    return f"{parent}/.{name}.{label}-{uuid.uuid4().hex}"


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as raw strings, with '' for empty fields."""
    return (
        spark.read.schema(to_ddl(RAW_TYPES))
        .csv(path, multiLine=True, lineSep="\n", **_CSV_OPTIONS)
        .fillna("")
    )
