"""Input schemas, a file source and an exactly-once store sink for the streaming jobs.

The jobs accept any streaming DataFrame with the expected schema, for example from Kafka.
``read_feed`` creates one from a directory of incoming Parquet files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termtrail.session import default_settings
from termtrail.storage.store import Store

DOCUMENT_FEED_SCHEMA = "doc_id long, url string, fetched_at timestamp, text string"
LINE_FEED_SCHEMA = (
    "line_id long, line string, clicked_at timestamp, received_at timestamp"
)
CLICK_FEED_SCHEMA = (
    "query string, url string, clicked_at timestamp, received_at timestamp"
)
FETCH_FEED_SCHEMA = (
    "fetch_id long, doc_id long, url string, fetched_at timestamp, received_at timestamp, "
    "gone boolean, payload binary"
)

# Use RocksDB unless the session overrides it. Spark's default provider keeps all state on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, path: str, schema: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the Parquet files under ``path``, oldest first."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_batch
    )
    return reader.parquet(path, recursiveFileLookup=True)


def write_to_store(
    stream: DataFrame,
    store_path: str,
    apply_batch: Callable[[Store, DataFrame], None],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to a store as exactly one commit.

    Each commit records the batch ID, so a batch replayed after a restart is not applied twice.
    The query's checkpoint is kept inside the store, so the two are moved and restored together.

    Args:
        interval: Trigger interval, such as ``"5 minutes"``. If ``None``, the query processes all
            available data and stops.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, store_path)
        if batch_id == store.batch_id:
            # This batch is already committed, but must still run to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()
            return
        if batch_id != store.batch_id + 1:
            raise RuntimeError(f"{store_path} does not belong with its checkpoint")
        apply_batch(store, batch_df)
        store.batch_id = batch_id
        store.commit()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store_path}/_checkpoint")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
    )
    with default_settings(stream.sparkSession, STATE_STORE_SETTINGS):
        return writer.start()
