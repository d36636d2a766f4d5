"""Validation and ingestion jobs for the landing folder."""

import logging
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.ingest import Quarantine, ingest_folder, refresh_archive
from tieout.operators.intake import audit_folder, inferred_types, resent_differences
from tieout.operators.restatements import reconcile_three_ways
from tieout.sources.landing import (
    LandingFolder,
    NameFilter,
    any_name,
    build_extract_name_filter,
)
from tieout.sources.scratch import create_scratch_folder
from tieout.sources.snapshot import restored_landing
from tieout.sources.tables import InputTables


def landing_folder_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit landing files for invalid extract names, schema drift and rows with the wrong field count."""
    return audit_folder(_open_landing_folder(spark, data_dir))


def csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file, showing where a malformed value causes a measure to be read as a string."""
    return inferred_types(_open_landing_folder(spark, data_dir))


def landing_ingest(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest the extracts into a typed table partitioned by date, quarantining invalid rows."""
    return ingest_folder(
        _open_landing_folder(spark, data_dir),
        store or create_scratch_folder(spark, "ingest"),
    )


def landing_quarantine(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Validate every raw row and quarantine invalid ones with a rejection reason for the producer."""
    landing = _open_landing_folder(spark, data_dir)
    quarantine = Quarantine(spark, store or create_scratch_folder(spark, "quarantine"))
    files = landing.files()
    quarantine.store(landing.typed_rows(files), files)
    return quarantine.read()


def resent_extract_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each day's archived extract against its re-sent version in the landing folder."""
    return resent_differences(
        _open_landing_folder(spark, data_dir, build_extract_name_filter()),
        InputTables(spark, data_dir).read("extract_rows"),
    )


def archive_refresh_merge(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Merge re-sent extracts into a copy of the archive. Each valid file overwrites all rows for its date."""
    archive_df = InputTables(spark, data_dir).read("extract_rows")
    return refresh_archive(
        _open_landing_folder(spark, data_dir, build_extract_name_filter()),
        archive_df,
        store or create_scratch_folder(spark, "archive"),
    )


def three_way_reconcile(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Reconcile the archive, re-sent files and target table to distinguish load faults from restatements.

    Each run writes the skipped file names and reasons to a new timestamped Parquet directory under ``left_out``.
    """
    tables = InputTables(spark, data_dir)
    archive_dfs = tables.read("extract_rows"), tables.read("extract_deliveries")
    result = reconcile_three_ways(
        _open_landing_folder(spark, data_dir),
        *archive_dfs,
        tables.in_catalog("processed_rows"),
    )
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex}"
    result.left_out.write.parquet(
        f"{store or create_scratch_folder(spark, 'three-way')}/left_out/run={run_id}"
    )
    for file_name, reason in result.left_out.collect():
        logging.getLogger(__name__).warning("%r is left out: %s", file_name, reason)
    return result.findings


def _open_landing_folder(
    spark: SparkSession, data_dir: str, wanted: NameFilter = any_name
) -> LandingFolder:
    return LandingFolder(spark, restored_landing(InputTables(spark, data_dir), wanted))
