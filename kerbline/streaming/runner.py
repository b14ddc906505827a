"""Read a landing directory as a stream and commit each micro-batch to a store.

Spark retries any micro-batch it has not recorded as complete. A batch's writes are committed in one
transaction together with its batch ID, so retries are detected and each batch is applied exactly once.

No job sets a watermark, because events can arrive weeks late and must still be processed.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbline.schema import INPUT_TYPES, to_ddl
from kerbline.sources.replay import land_in_waves
from kerbline.sources.scratch import create_scratch_dir
from kerbline.sources.store import Store, Transaction
from kerbline.sources.tables import read_archive, read_table

# Maps each streaming source to its landing file format and the ID column that defines arrival order.
LANDING_SOURCES = {
    "api_pages": ("json", "page_id"),
    "csv_files": ("parquet", "file_id"),
    "request_feed": ("parquet", "arrival_id"),
}

# State is never evicted and would outgrow the heap, so keep it on disk in RocksDB and checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchHandler = Callable[[Transaction, DataFrame], object]
StreamJob = Callable[[DataFrame, Store], StreamingQuery]


def read_stream(
    spark: SparkSession, source: str, path: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream a source's files from a directory. With a batch size limit, a backlog is processed oldest first."""
    file_format, _ = LANDING_SOURCES[source]
    reader = spark.readStream.format(file_format).schema(to_ddl(INPUT_TYPES[source]))
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.load(path, recursiveFileLookup=True, mode="FAILFAST")


def start_stream(
    stream_df: DataFrame,
    store: Store,
    target_table: str,
    batch_handler: BatchHandler,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query in which ``batch_handler`` updates ``target_table`` in one transaction per micro-batch.

    For aggregations, the handler receives only the updated groups.
    With an ``interval`` such as '1 minute' the query keeps running; otherwise it processes available data and stops.
    The checkpoint is kept inside the store, so the two are moved or restored together.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        idempotency_key = f"{store.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"
        with store.transaction() as transaction:
            if (
                target_table in transaction
                and transaction.tables[target_table].last_batch == idempotency_key
            ):
                # The batch is already committed, but it must still be evaluated for Spark's state store to advance.
                batch_df.write.format("noop").mode("append").save()
                return
            batch_handler(transaction, batch_df)
            transaction.tables[target_table].last_batch = idempotency_key

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _apply_state_defaults(stream_df.sparkSession):
        return (
            stream_df.writeStream.foreachBatch(commit_batch)
            .outputMode("update")
            .option("checkpointLocation", f"{store.root}/checkpoints/{target_table}")
            .trigger(**trigger)
            .start()
        )


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings while a query starts and copies the session config."""
    # The state partition count is fixed on the first run and never adapts, so default it to the number of cores.
    defaults = {
        **_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
    }
    missing_keys = defaults.keys() - spark.conf.getAll.keys()
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def replay(
    spark: SparkSession,
    data_dir: str,
    source: str,
    job: StreamJob,
    num_batches: int = 3,
) -> Store:
    """Replay an archived source through a streaming job in batches, restarting the query for each batch."""
    store = Store.temporary(spark)
    landing_dir = create_scratch_dir(spark, "landing")
    file_format, order_col = LANDING_SOURCES[source]
    read_source = read_table if source == "request_feed" else read_archive
    for _ in land_in_waves(
        read_source(spark, data_dir, source),
        order_col,
        landing_dir,
        file_format,
        num_batches,
    ):
        job(read_stream(spark, source, landing_dir), store).awaitTermination()
    return store
