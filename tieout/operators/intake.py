"""Data quality checks on landing files, run before reconciliation or ingestion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.conventions import EXTRACT_COLUMNS
from tieout.functions.csv_fields import INFERRED_TYPES, infer_type_rank
from tieout.functions.dates import is_in_dates
from tieout.operators.totals import INVALID_DATE, SCHEMA_MISMATCH
from tieout.sales import DATE_COLUMN, is_settled
from tieout.sources.landing import LandingFile, LandingFolder, name_token
from tieout.sources.tables import create_local_df

MALFORMED_NUMBER_REASONS = ("bad_order_id", "bad_quantity", "bad_revenue")


def blocks_day() -> Column:
    """Whether a typed row keeps its day from being reconciled: it is settled and has a malformed number."""
    return F.col("reason").isin(*MALFORMED_NUMBER_REASONS) & is_settled()


def audit_folder(landing: LandingFolder) -> DataFrame:
    """Return one row per file with a ``verdict`` on its name and header, and its total, short and long row counts."""
    files = landing.files()
    files_df = create_local_df(
        landing.spark,
        [
            (
                f.name,
                f.day,
                check_file_metadata(f),
                ",".join(f.missing_columns),
                len(f.columns),
            )
            for f in files
        ],
        f"file_name string, {DATE_COLUMN} date, verdict string, missing_columns string, header_fields int",
    )
    counts_df = (
        landing.raw_rows(files)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.size("fields") < F.col("header_fields")).alias("short_rows"),
            F.count_if(F.size("fields") > F.col("header_fields")).alias("long_rows"),
        )
    )
    verdict = F.coalesce(
        "verdict", F.when(F.col("row_count") == 0, "header_only").otherwise("ok")
    )
    return (
        files_df.join(counts_df, "file_name", "left")
        .fillna(0)
        .withColumn("verdict", verdict)
    )


def inferred_types(landing: LandingFolder) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, per file and column, in one pass over all files."""
    files = landing.files()
    columns_df = create_local_df(
        landing.spark,
        [
            (file.name, index + 1, name or None)
            for file in files
            for index, name in enumerate(file.columns)
        ],
        "file_name string, column_no int, column_name string",
    )
    padded_fields = F.slice(
        F.concat("fields", F.array_repeat(F.lit(""), "header_fields")),
        1,
        F.col("header_fields"),
    )
    has_value = F.col("field") != ""
    column_stats_df = (
        landing.raw_rows(files)
        .select("file_name", F.posexplode(padded_fields).alias("position", "field"))
        .groupBy("file_name", (F.col("position") + 1).alias("column_no"))
        .agg(
            F.max(F.when(has_value, infer_type_rank(F.col("field")))).alias("rank"),
            F.count_if(has_value).alias("filled_fields"),
            F.count_if(~has_value).alias("null_fields"),
        )
    )
    inferred_type = F.coalesce(
        F.get(F.lit(list(INFERRED_TYPES)), "rank"), F.lit("string")
    )
    return (
        columns_df.join(column_stats_df, ["file_name", "column_no"], "left")
        .select(
            *columns_df.columns,
            inferred_type.alias("inferred_type"),
            "filled_fields",
            "null_fields",
        )
        .fillna(0)
    )


def get_rejected_rows(typed_df: DataFrame) -> DataFrame:
    """Return each file's distinct rejected lines verbatim, with their ``reason`` and occurrence count (``copies``)."""
    return (
        typed_df.filter(F.isnotnull("reason"))
        .groupBy("file_name", "line_text", "reason")
        .agg(F.count("*").alias("copies"), F.bool_or(blocks_day()).alias("blocks_day"))
    )


def resent_differences(landing: LandingFolder, archive: DataFrame) -> DataFrame:
    """Return rows whose occurrence count differs between a day's landing extract and the archive."""
    extracts = landing.extracts()
    compare_columns = [DATE_COLUMN, *EXTRACT_COLUMNS]
    resent_df = (
        landing.typed_rows(extracts)
        .filter(F.isnull("reason"))
        .select(*compare_columns, F.lit(True).alias("resent"))
    )
    archived_df = archive.filter(_matches_file_days(extracts)).select(
        *compare_columns, F.lit(False).alias("resent")
    )
    return (
        resent_df.unionByName(archived_df)
        .groupBy(*compare_columns)
        .agg(
            F.count_if(~F.col("resent")).alias("archive_count"),
            F.count_if("resent").alias("file_count"),
        )
        .filter("archive_count != file_count")
        .withColumn(
            "change",
            F.when(F.expr("file_count > archive_count"), "added").otherwise("removed"),
        )
    )


def _matches_file_days(files: Sequence[LandingFile]) -> Column:
    return is_in_dates(DATE_COLUMN, (file.day for file in files))


def check_file_metadata(file: LandingFile) -> str | None:
    """Validate a file's name and header. Return an error code, or ``None`` if both are valid."""
    if name_token(file.name) is None:
        return "foreign_name"
    if file.day is None:
        return INVALID_DATE
    return SCHEMA_MISMATCH if file.missing_columns else None
