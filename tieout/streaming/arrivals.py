"""Reconcile each day as its extract lands."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tieout.functions.dates import extract_name_to_date
from tieout.operators.folder import SUMMARY_SCHEMA, summarize_files
from tieout.operators.joins import collect_days
from tieout.sales import DATE_COLUMN
from tieout.sources.filesystem import escape_glob
from tieout.sources.landing import LandingFolder
from tieout.sources.scratch import scratch_scope
from tieout.streaming.runner import FILE_SOURCE_OPTIONS, get_result_table, start

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def reconcile_on_arrival(
    spark: SparkSession,
    folder: str,
    table: str,
    store: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert one summary per day as complete extracts arrive in ``folder``.

    The stream reads only paths; each batch's files are then read in full, with as many tasks as needed. The file
    source emits no row for a zero-byte file or one redelivered under the same name. A heartbeat therefore forces a
    batch on every trigger, including the first after startup, and each batch also checks for those files. Processed
    file versions are committed with the results. A malformed file produces an error row.
    """
    landing = LandingFolder(spark, folder)
    result_table = get_result_table(spark, store).created(
        StructType.fromDDL(SUMMARY_SCHEMA)
    )

    def reconcile_batch(batch_df: DataFrame, _batch_id: int) -> None:
        days = set(collect_days(batch_df))
        processed_versions = result_table.bookmark()
        files = [
            file
            for file in landing.dated_files()
            if (file.day in days or not file.size or file.name in processed_versions)
            and processed_versions.get(file.name) != file.edition
        ]
        if files:
            new_versions = {file.name: file.edition for file in files}
            if spark.catalog.tableExists(table):
                spark.catalog.refreshTable(table)
            with scratch_scope():
                result_table.upsert(
                    summarize_files(landing, files, spark.table(table)),
                    [DATE_COLUMN],
                    processed_versions | new_versions,
                )

    reader = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_LISTING_SCHEMA)
        .options(**FILE_SOURCE_OPTIONS)
    )
    arrivals = reader.load(escape_glob(folder)).select(
        extract_name_to_date(landing.entry_of()).alias(DATE_COLUMN)
    )
    heartbeat = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    triggers = arrivals.unionByName(
        heartbeat.select(F.lit(None).cast("date").alias(DATE_COLUMN))
    )
    return start(
        spark, triggers.writeStream.foreachBatch(reconcile_batch), store, interval
    )
