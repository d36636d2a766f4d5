"""Load the landing folder into tables."""

from collections.abc import Sequence
from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.conventions import EXTRACT_COLUMNS
from tieout.functions.amounts import total
from tieout.functions.dates import is_in_dates
from tieout.operators.intake import blocks_day, get_rejected_rows
from tieout.operators.joins import cluster_by_day, collect_days
from tieout.sales import DATE_COLUMN, is_settled
from tieout.sources.landing import LandingFile, LandingFolder
from tieout.sources.scratch import materialize
from tieout.sources.stored import StoredTable
from tieout.sources.tables import create_local_df


class Quarantine:
    """Stores rejected lines to return to the producer. Reprocessing a file overwrites its partition."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        # Partition by a hash of the file name, since unexpected files can have arbitrary names.
        self._table = StoredTable(spark, path, partition_by="file_digest")

    def store(self, typed_df: DataFrame, files: Sequence[LandingFile]) -> None:
        rejected_df = get_rejected_rows(typed_df).withColumn(
            "file_digest", F.sha2("file_name", 256)
        )
        self._table.replace(
            rejected_df, [sha256(file.name.encode()).hexdigest() for file in files]
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("file_digest")


def ingest_folder(landing: LandingFolder, store: str) -> DataFrame:
    """Load new and redelivered files into ``<store>/rows``, partitioned by day, and return that table.

    Rejected rows go to ``<store>/quarantine`` instead. The bookmark of loaded files is committed with the valid rows,
    after the quarantine write, so reruns and restarts are idempotent. A redelivered file overwrites its partition even
    if all its rows are now rejected. A file that can't be opened fails the job before anything is written.
    """
    table = StoredTable(landing.spark, f"{store}/rows", partition_by=DATE_COLUMN)
    loaded_versions = table.bookmark()
    files = [
        file
        for file in landing.files()
        if loaded_versions.get(file.name) != file.edition
    ]
    if files or not table.exists():
        is_rejected = F.isnotnull("reason")
        typed_df = materialize(
            landing.typed_rows(files).withColumn(
                "line_text", F.when(is_rejected, F.col("line_text"))
            )
        )
        Quarantine(landing.spark, f"{store}/quarantine").store(typed_df, files)
        table.replace(
            typed_df.filter(~is_rejected).select(DATE_COLUMN, *EXTRACT_COLUMNS),
            [file.day for file in files if file.day],
            bookmark=loaded_versions | {file.name: file.edition for file in files},
            clustered=True,
        )
    return table.read()


def refresh_archive(
    landing: LandingFolder, archive: DataFrame, store: str
) -> DataFrame:
    """Overwrite day partitions in a working copy of the archive with the folder's valid extracts.

    An extract is valid if no settled row has a malformed number. All partitions are replaced in one commit. Returns
    each day's ``origin``, its row counts before and after, and its settled totals after the refresh.
    """
    working_copy = StoredTable(landing.spark, store, partition_by=DATE_COLUMN)
    if not working_copy.exists():
        working_copy.replace(cluster_by_day(archive), clustered=True)
    extracts = landing.extracts()
    typed_df = materialize(landing.typed_rows(extracts).drop("line_text"))
    valid_days = {file.day for file in extracts} - set(
        collect_days(typed_df.filter(blocks_day()))
    )
    valid_df = typed_df.filter(
        F.isnull("reason") & is_in_dates(DATE_COLUMN, valid_days)
    ).withColumnRenamed("modified_at", "received_at")
    working_copy.replace(valid_df.to(archive.schema), valid_days, clustered=True)
    return _build_refresh_summary(archive, working_copy.read(), valid_days)


def _build_refresh_summary(
    before_df: DataFrame, after_df: DataFrame, replaced_days: set[date]
) -> DataFrame:
    origins_df = create_local_df(
        before_df.sparkSession,
        [(day, "landing") for day in replaced_days],
        f"{DATE_COLUMN} date, origin string",
    )
    before_counts_df = before_df.groupBy(DATE_COLUMN).agg(
        F.count("*").alias("rows_before")
    )
    after_stats_df = after_df.groupBy(DATE_COLUMN).agg(
        F.count("*").alias("rows_after"),
        total(F.when(is_settled(), F.col("quantity"))).alias("settled_volume"),
        total(F.when(is_settled(), F.col("revenue"))).alias("settled_revenue"),
    )
    return (
        origins_df.join(before_counts_df, DATE_COLUMN, "full")
        .join(after_stats_df, DATE_COLUMN, "full")
        .fillna(0)
        .fillna("archive")
    )
