"""Use the daily reconciliation as a release gate for the processed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.operators.joins import broadcast_days, cluster_by_day
from tieout.operators.totals import (
    ERROR,
    MISMATCH,
    build_archive_entries,
    summarize_days,
    has_status,
)
from tieout.sales import DATE_COLUMN, SALES_SPEC
from tieout.sources.scratch import materialize, scratch_scope
from tieout.sources.stored import StoredTable

_TARGET_DATE_COLUMN = SALES_SPEC.day.target


class ReleaseGate:
    """Maintain two date-partitioned tables: ``published`` rows, and ``held`` rows with their ``hold_reason``."""

    def __init__(self, spark: SparkSession, store: str) -> None:
        self.published = StoredTable(
            spark, f"{store}/published", partition_by=_TARGET_DATE_COLUMN
        )
        self.held = StoredTable(
            spark, f"{store}/held", partition_by=_TARGET_DATE_COLUMN
        )

    def release(
        self, source: DataFrame, target: DataFrame, deliveries: DataFrame
    ) -> None:
        """Publish the target rows for days whose totals match, and quarantine the rest in ``held``.

        The target is snapshotted first, so the published rows are the validated rows even during concurrent loads.
        Each table is replaced in a single commit, which publishes or withdraws whole days. ``held`` is committed
        last, so if the job stops between the two commits it remains stale until the next run.
        """
        with scratch_scope():
            snapshot = materialize(target)
            summary = summarize_days(
                build_archive_entries(source, snapshot, deliveries, excluded=False)
            )
            daily_statuses = materialize(
                summary.select(F.col(DATE_COLUMN).alias(_TARGET_DATE_COLUMN), "status")
            )
            hold_reason = F.when(has_status(ERROR), "no_extract").when(
                has_status(MISMATCH), MISMATCH
            )
            hold_reasons = broadcast_days(
                daily_statuses.select(
                    _TARGET_DATE_COLUMN, hold_reason.alias("hold_reason")
                )
            )
            classified_df = snapshot.join(
                hold_reasons, _TARGET_DATE_COLUMN, "left"
            ).withColumn(
                "hold_reason",
                F.when(F.isnull(_TARGET_DATE_COLUMN), "undated").otherwise(
                    F.col("hold_reason")
                ),
            )
            valid_df = classified_df.filter(F.isnull("hold_reason")).drop("hold_reason")
            self.published.replace(
                cluster_by_day(valid_df, _TARGET_DATE_COLUMN), clustered=True
            )
            self.held.replace(
                cluster_by_day(
                    classified_df.filter(F.isnotnull("hold_reason")),
                    _TARGET_DATE_COLUMN,
                ),
                clustered=True,
            )

    def read(self) -> DataFrame:
        """Return all held and published rows. ``hold_reason`` is null for published rows."""
        return self.held.read().unionByName(
            self.published.read(), allowMissingColumns=True
        )
