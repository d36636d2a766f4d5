"""Distinguish load errors from upstream restatements with a three-way comparison of archive, file and table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import total
from tieout.functions.dates import is_in_dates
from tieout.operators.entries import (
    MALFORMED,
    SOURCE,
    TARGET,
    on_side,
    build_side_entries,
    union_entries,
)
from tieout.operators.folder import read_extracts
from tieout.operators.intake import check_file_metadata
from tieout.operators.joins import collect_days
from tieout.operators.totals import UNREADABLE
from tieout.sales import DATE_COLUMN, ITEM_KEYS, MEASURES
from tieout.sources.landing import LandingFile, LandingFolder
from tieout.sources.tables import create_local_df

ARCHIVE, FILE = "archive", "file"
NOT_DELIVERED = "not_delivered"

# Maps each pair of matching sides to the finding that explains why the third differs.
FINDINGS = {
    (ARCHIVE, FILE): "load_fault",
    (ARCHIVE, TARGET): "restated",
    (FILE, TARGET): "archive_stale",
}


@dataclass(frozen=True)
class ThreeWayResult:
    """Item-level ``findings`` and the skipped files (``left_out``), each with a ``reason``."""

    findings: DataFrame
    left_out: DataFrame


def reconcile_three_ways(
    landing: LandingFolder, archive: DataFrame, deliveries: DataFrame, table_name: str
) -> ThreeWayResult:
    """Compare the items of every delivered day that has a valid extract in the landing folder, in one shuffle.

    Key matching is null-safe, and null measures and missing sides count as 0. Each extract is read once.
    """
    delivered_days = set(collect_days(deliveries))
    landing_files = landing.listing()
    extract_entries, attempted_files = read_extracts(
        landing, [file for file in landing_files if file.day in delivered_days]
    )
    valid_days = {file.day for file in attempted_files if file.is_extract} - set(
        collect_days(extract_entries.filter(on_side(MALFORMED)))
    )

    archive_entries = build_side_entries(archive, SOURCE).withColumn(
        "side", F.lit(ARCHIVE)
    )
    file_entries = extract_entries.filter(on_side(SOURCE)).withColumn(
        "side", F.lit(FILE)
    )
    entries_df = union_entries(
        union_entries(archive_entries, file_entries),
        build_side_entries(landing.spark.table(table_name), TARGET),
    )
    sides = ARCHIVE, FILE, TARGET
    sums = {
        f"{side}_{name}": total(F.when(on_side(side), F.col(name)))
        for name in MEASURES
        for side in sides
    }
    items = (
        entries_df.filter(is_in_dates(DATE_COLUMN, valid_days))
        .groupBy(*ITEM_KEYS)
        .agg(*(value.alias(name) for name, value in sums.items()))
    )
    finding = F.coalesce(
        *(F.when(_measures_match(*pair), name) for pair, name in FINDINGS.items()),
        F.lit("all_differ"),
    )
    all_match = _measures_match(ARCHIVE, FILE) & _measures_match(FILE, TARGET)
    findings = items.filter(~all_match).select(
        *ITEM_KEYS, finding.alias("finding"), *sums
    )

    def get_skip_reason(file: LandingFile) -> str:
        if file.day and file.read_error:
            return UNREADABLE
        return check_file_metadata(file) or (
            UNREADABLE if file.day in delivered_days else NOT_DELIVERED
        )

    skipped_files = [
        (file.name, get_skip_reason(file))
        for file in landing_files
        if file.day not in valid_days
    ]
    return ThreeWayResult(
        findings,
        create_local_df(
            landing.spark, skipped_files, "file_name string, reason string"
        ),
    )


def _measures_match(left_side: str, right_side: str) -> Column:
    return F.expr(
        " AND ".join(f"{left_side}_{name} = {right_side}_{name}" for name in MEASURES)
    )
