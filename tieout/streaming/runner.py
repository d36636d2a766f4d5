"""Shared settings and helpers for starting streaming queries."""

from collections.abc import Mapping, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tieout.session import session_settings
from tieout.sources.stored import StoredTable

# State with one row per day or hour is tiny. Rows are pre-aggregated before the shuffle, so a few partitions suffice.
CALENDAR_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}

# Keep state that grows with the data on disk, and checkpoint only its changelog.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# By default the file source ignores files a week older than the newest it has seen. Late files must still be processed.
FILE_SOURCE_OPTIONS = {"maxFileAge": "36500d", "recursiveFileLookup": "true"}

# Prevents queries that start concurrently from inheriting each other's settings.
_QUERY_START_LOCK = Lock()


def get_result_table(
    spark: SparkSession, store: str, partition_by: str | None = None
) -> StoredTable:
    """Return the result table in a job's ``store`` folder."""
    return StoredTable(spark, f"{store}/result", partition_by)


def build_large_state_settings(num_partitions: int | None) -> dict[str, str]:
    """Build settings for large state. ``num_partitions`` defaults to the session's value and is fixed at first start."""
    return ROCKSDB_STATE_SETTINGS | (
        {"spark.sql.shuffle.partitions": str(num_partitions)} if num_partitions else {}
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    store: str,
    interval: str | None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query with its own ``settings``, applied temporarily because a query copies the session config at startup."""
    writer = writer.option("checkpointLocation", f"{store}/checkpoint")
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _QUERY_START_LOCK, session_settings(spark, settings or {}):
        return writer.start()


def start_aggregate_upsert(
    aggregate_df: DataFrame, keys: Sequence[str], store: str, interval: str | None
) -> StreamingQuery:
    """Upsert the changed rows of a daily or hourly streaming aggregate. Replaying a batch is idempotent."""
    table = get_result_table(aggregate_df.sparkSession, store).created(
        aggregate_df.schema
    )
    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df, keys)
    )
    return start(
        aggregate_df.sparkSession, writer, store, interval, CALENDAR_STATE_SETTINGS
    )
