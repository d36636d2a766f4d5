"""Maintenance jobs: incremental updates to stored results and corrections to the processed table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.corrections import repair_target_copy, write_corrections
from tieout.operators.release import ReleaseGate
from tieout.operators.results import update_register, update_results
from tieout.sales import DATE_COLUMN, VARIANCES
from tieout.sources.scratch import create_scratch_folder
from tieout.sources.tables import InputTables

EARLIER_RUN = datetime(2024, 5, 1)


def incremental_reconcile(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    earlier_run: datetime = EARLIER_RUN,
) -> DataFrame:
    """Store the results as of ``earlier_run``, then reprocess only the days that have changed since."""
    archive = InputTables(spark, data_dir).archive()
    store = store or create_scratch_folder(spark, "results")
    update_results(*archive, store, until=earlier_run)
    return update_results(*archive, store).select(
        DATE_COLUMN, "status", "previous_status", "last_run", *VARIANCES
    )


def break_register_merge(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    earlier_run: datetime = EARLIER_RUN,
) -> DataFrame:
    """Register breaks as of ``earlier_run``, then merge current ones, marking new, changed, unchanged or resolved."""
    sides = InputTables(spark, data_dir).sides()
    store = store or create_scratch_folder(spark, "register")
    update_register(*sides, store, until=earlier_run)
    return update_register(*sides, store)


def correction_entries(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Generate adjusting entries that reconcile every delivered day when appended to the processed table."""
    return write_corrections(
        *InputTables(spark, data_dir).archive(),
        store or create_scratch_folder(spark, "corrections")
    )


def repair_processed_table(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Repair a copy of the processed table by inserting, updating and deleting only mismatched line items."""
    return repair_target_copy(
        *InputTables(spark, data_dir).archive(),
        store or create_scratch_folder(spark, "repair")
    )


def publish_reconciled_days(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Publish the processed rows of reconciled days and quarantine all other rows with a hold reason."""
    release_gate = ReleaseGate(spark, store or create_scratch_folder(spark, "release"))
    release_gate.release(*InputTables(spark, data_dir).archive())
    return release_gate.read()
