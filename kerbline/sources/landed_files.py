"""List landed files in load order."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbline.sources.filesystem import FileSystem
from kerbline.sources.scratch import checkpoint_with_metrics

_NUMERIC_SUFFIX_PATTERN = r"(?:\A|_)(-?[0-9]+)(?:\.[a-zA-Z]\w*)+\z"
_FILE_NUMBER_SQL = f"try_cast(nullif(regexp_extract(file_name, r'{_NUMERIC_SUFFIX_PATTERN}', 1), '') AS bigint)"
# Replace slashes with NUL, the lowest code point, so that paths sort component by component.
_NAME_SORT_KEY_SQL = "replace(file_name, '/', char(0))"


class LandedFiles:
    """The files at a path, which may be a single file, a directory (listed recursively) or a glob pattern.

    ``files`` lists each file's ``file_id``, relative ``file_name``, ``file_size`` and ``modified_at``.
    The id defines the load order. If the names differ only in a numeric suffix, as in ``requests_237.csv``, the id
    is that number. Otherwise, or with ``by_name``, files are numbered from 1 by name in code point order.
    """

    def __init__(self, spark: SparkSession, path: str, by_name: bool = False):
        self._spark = spark
        self._path = path
        self._depth = FileSystem(spark, path).folder_depth(path)
        self._contents = spark.read.load(
            path, format="binaryFile", recursiveFileLookup=True
        )
        stem = f"regexp_replace(file_name, r'{_NUMERIC_SUFFIX_PATTERN}', '')"
        listing, is_numbered = checkpoint_with_metrics(
            self._listing(),
            F.expr(
                f"count({_FILE_NUMBER_SQL}) = count(*) AND min({stem}) <=> max({stem})"
            ),
        )
        if (
            is_numbered
            and not by_name
            and listing.groupBy(F.expr(_FILE_NUMBER_SQL))
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            self.order = file_id = F.expr(_FILE_NUMBER_SQL)
        else:
            self.order = F.expr(_NAME_SORT_KEY_SQL)
            # An unpartitioned window is safe here because there is only one small row per file.
            file_id = F.row_number().over(Window.orderBy(self.order)).cast("bigint")
        self.files = listing.select(file_id.alias("file_id"), "*")

    def contents(self) -> DataFrame:
        """Return each file's full ``content`` with the columns of ``files`` except the id. Empty files are omitted."""
        return self._contents.select(
            *self._file_columns(), F.col("content").cast("string")
        )

    def lines(self) -> DataFrame:
        """Like :meth:`contents`, but return one row per ``line``, with the offset of its input split as ``block``."""
        scan = self._spark.read.text(self._path, lineSep="\n", recursiveFileLookup=True)
        block = F.col("_metadata.file_block_start").alias("block")
        return scan.select(*self._file_columns(), block, F.col("value").alias("line"))

    def _file_columns(self) -> list[Column]:
        """Return the file metadata columns. Filters on these prune whole files."""
        name = self._name_of("_metadata.file_path")
        return [
            name,
            F.col("_metadata.file_size"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
        ]

    def _name_of(self, uri_column: str) -> Column:
        relative_path = F.regexp_replace(
            uri_column, rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{self._depth}}}/", ""
        )
        return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        )

    def _listing(self) -> DataFrame:
        """List all files. Scans skip empty files, so names come from Spark's file index, without leaving the JVM."""
        jvm = self._spark._jvm
        uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            self._contents._jdf.inputFiles()
        )
        index_jdf = self._spark._jsparkSession.createDataset(
            uris, jvm.org.apache.spark.sql.Encoders.STRING()
        ).toDF()
        metadata = self._contents.select(*self._file_columns()).coalesce(
            self._spark.sparkContext.defaultParallelism
        )
        return (
            DataFrame(index_jdf, self._spark)
            .select(
                self._name_of("value"),
                F.expr("0L AS file_size"),
                F.expr("timestamp_seconds(0) AS modified_at"),
            )
            .union(metadata)
            .groupBy("file_name")
            .agg(*(F.max(name).alias(name) for name in ("file_size", "modified_at")))
        )
