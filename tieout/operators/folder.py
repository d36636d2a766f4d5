"""Reconcile the CSV extracts in a folder against a table in the catalog."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.dates import is_in_dates, parse_date_token, token_to_date
from tieout.operators.entries import (
    DELIVERY,
    MALFORMED,
    SOURCE,
    TARGET,
    metric_column_names,
    on_side,
    build_side_entries,
    union_entries,
)
from tieout.operators.items import Reconciliation, find_differing_items, reconcile
from tieout.operators.joins import collect_days
from tieout.operators.totals import (
    ERROR,
    ERROR_DETAILS,
    INVALID_DATE,
    MISMATCH,
    MISSING_FILE,
    SCHEMA_MISMATCH,
    UNREADABLE,
    summarize_days,
    has_status,
    with_day_results,
)
from tieout.sales import DATE_COLUMN
from tieout.sources.landing import (
    Folder,
    LandingFile,
    LandingFolder,
    UnreadableFileError,
    build_extract_name_filter,
)
from tieout.sources.scratch import materialize
from tieout.sources.tables import create_local_df
from tieout.spec import Field

logger = logging.getLogger(__name__)

SUMMARY_SCHEMA = (
    f"{DATE_COLUMN} date, status string, error_kind string, error_detail string, "
    + ", ".join(f"{name} decimal(38,2)" for name in metric_column_names())
)


def reconcile_day(
    spark: SparkSession, date_token: str, folder: Folder, table_name: str
) -> Reconciliation:
    """Reconcile one day, given as ``yyMMdd``. The table is not accessed if the extract fails to load.

    Each side is materialized once to scratch storage, so totals and items come from the same snapshot even
    if the file is redelivered or a concurrent load commits.
    """
    day = parse_date_token(date_token)
    landing, files = _open(spark, folder, [day] if day else [])
    if day is None:
        return _build_failure_result(landing, day, INVALID_DATE)
    if not files:
        return _build_failure_result(landing, day, MISSING_FILE)
    source_df, (file,) = read_extracts(landing, files)
    if not file.is_extract:
        return _build_failure_result(landing, *_describe_file_error(file))
    if not source_df.filter(on_side(MALFORMED)).isEmpty():
        return _build_failure_result(landing, day, UNREADABLE)
    return reconcile(
        union_entries(
            source_df, materialize(_read_target_entries(spark.table(table_name), files))
        )
    )


def reconcile_folder(
    spark: SparkSession,
    folder: Folder,
    table_name: str,
    days: Iterable[date] | None = None,
) -> Reconciliation:
    """Reconcile every day that has a file in the folder in one job, optionally limited to ``days``.

    An invalid file produces an error row without affecting the others. All totals are computed in a single pass;
    only the files and table partitions of mismatched days are read again for the item-level comparison.
    """
    (landing, files), target_df = _open(spark, folder, days), spark.table(table_name)
    summary_df = summarize_files(landing, files, target_df)
    mismatched_days = set(collect_days(summary_df.filter(has_status(MISMATCH))))
    mismatched_files = [file for file in files if file.day in mismatched_days]
    return Reconciliation(
        summary_df,
        find_differing_items(_read_both_sides(landing, mismatched_files, target_df)),
    )


def find_all_differing_items(
    spark: SparkSession, folder: Folder, table_name: str
) -> DataFrame:
    """Return only the items of :func:`reconcile_folder`. Raises on unreadable files, which the items can't report."""
    result = reconcile_folder(spark, folder, table_name)
    is_read_error = (F.col("error_kind") == UNREADABLE) & (
        F.col("error_detail") != ERROR_DETAILS[UNREADABLE]
    )
    if failures := [
        f"the extract of {row[DATE_COLUMN]}: {row.error_detail}"
        for row in result.summary.filter(is_read_error).collect()
    ]:
        raise UnreadableFileError("; ".join(failures))
    return result.items


def read_extracts(
    landing: LandingFolder, files: Sequence[LandingFile]
) -> tuple[DataFrame, Sequence[LandingFile]]:
    """Return the materialized entries of the extracts in ``files``, and the file list with read failures marked."""
    return _materialize_readable(
        landing, files, lambda extracts: _read_source_entries(landing, extracts)
    )


def summarize_files(
    landing: LandingFolder, files: Sequence[LandingFile], target_df: DataFrame
) -> DataFrame:
    """Return one summary row for each of the dated ``files``."""
    return _summarize(
        landing, files, lambda extracts: _read_both_sides(landing, extracts, target_df)
    )


def reconcile_tokens(
    tokens_df: DataFrame, folder: Folder, table_name: str
) -> DataFrame:
    """Return the summary for each distinct value of the ``token`` column. Invalid tokens produce error rows."""
    requested_df = _parse_requested_days(tokens_df)
    landing, files = _open(tokens_df.sparkSession, folder, collect_days(requested_df))
    return with_day_results(
        requested_df, summarize_files(landing, files, landing.spark.table(table_name))
    )


def find_load_errors(tokens_df: DataFrame, folder: Folder) -> DataFrame:
    """Return the distinct tokens whose extract fails to load, with error details. No target table is required."""
    requested_df = _parse_requested_days(tokens_df)
    landing, files = _open(tokens_df.sparkSession, folder, collect_days(requested_df))
    summary_df = _summarize(
        landing, files, lambda extracts: _read_source_entries(landing, extracts)
    )
    failed_df = with_day_results(requested_df, summary_df).filter(has_status(ERROR))
    return failed_df.select("token", DATE_COLUMN, "error_kind", "error_detail")


def _open(
    spark: SparkSession, folder: Folder, days: Iterable[date] | None
) -> tuple[LandingFolder, list[LandingFile]]:
    days = None if days is None else list(days)
    landing = LandingFolder(
        spark,
        folder if isinstance(folder, str) else folder(build_extract_name_filter(days)),
    )
    return landing, landing.dated_files(days)


def _parse_requested_days(tokens_df: DataFrame) -> DataFrame:
    return materialize(
        tokens_df.select("token")
        .dropna()
        .distinct()
        .withColumn(DATE_COLUMN, token_to_date(F.col("token")))
    )


def _read_source_entries(
    landing: LandingFolder, extracts: Sequence[LandingFile]
) -> DataFrame:
    """Return the extracts' settled rows, tagged ``SOURCE`` or ``MALFORMED``, plus one ``DELIVERY`` marker per file."""
    settled_df = build_side_entries(
        landing.typed_rows(extracts), SOURCE, carry=[Field.named("reason")]
    )
    entries_df = settled_df.withColumn(
        "side", F.when(F.isnull("reason"), SOURCE).otherwise(MALFORMED)
    ).drop("reason")
    deliveries_df = create_local_df(
        landing.spark,
        [(DELIVERY, file.day) for file in extracts],
        f"side string, {DATE_COLUMN} date",
    )
    return entries_df.unionByName(deliveries_df, allowMissingColumns=True)


def _read_target_entries(
    target_df: DataFrame, extracts: Sequence[LandingFile]
) -> DataFrame:
    return build_side_entries(target_df, TARGET).filter(
        is_in_dates(DATE_COLUMN, (file.day for file in extracts))
    )


def _read_both_sides(
    landing: LandingFolder, extracts: Sequence[LandingFile], target_df: DataFrame
) -> DataFrame:
    return union_entries(
        _read_source_entries(landing, extracts),
        _read_target_entries(target_df, extracts),
    )


def _summarize(
    landing: LandingFolder,
    files: Sequence[LandingFile],
    read_entries: Callable[[Sequence[LandingFile]], DataFrame],
) -> DataFrame:
    summary_df, files = _materialize_readable(
        landing, files, lambda extracts: summarize_days(read_entries(extracts))
    )
    errors = [_describe_file_error(file) for file in files if not file.is_extract]
    for day, _, detail in errors:
        logger.warning("the extract of %s is not reconciled: %s", day, detail)
    return summary_df.unionByName(_build_error_rows(landing.spark, errors))


def _materialize_readable(
    landing: LandingFolder,
    files: Sequence[LandingFile],
    build_df: Callable[[Sequence[LandingFile]], DataFrame],
) -> tuple[DataFrame, Sequence[LandingFile]]:
    """Materialize ``build_df`` over the extracts in ``files``. If one fails mid-read, mark it and retry without it.

    Spark's ``ignoreCorruptFiles`` would keep the rows read so far, so the day would be reconciled on partial data.
    """
    while True:
        extracts = [file for file in files if file.is_extract]
        logger.info(
            "reading %d of %d dated files in %s",
            len(extracts),
            len(files),
            landing.path,
        )
        try:
            return materialize(build_df(extracts)), files
        except (Py4JJavaError, PySparkException) as error:
            failed_file = landing.blamed_file(error, extracts)
            if failed_file is None:
                raise
            logger.warning("going on without %s: %s", failed_file.path, error)
            marked_file = replace(
                failed_file, read_error="the extract could not be read to its end"
            )
            files = [marked_file if file is failed_file else file for file in files]


def _describe_file_error(file: LandingFile) -> tuple[date, str, str]:
    if file.read_error:
        return file.day, UNREADABLE, file.read_error
    return (
        file.day,
        SCHEMA_MISMATCH,
        f"the extract has no column {', '.join(file.missing_columns)}",
    )


def _build_error_rows(
    spark: SparkSession, errors: Iterable[tuple[date | None, str, str]]
) -> DataFrame:
    null_metrics = [None] * len(metric_column_names())
    return create_local_df(
        spark,
        [(day, ERROR, kind, detail, *null_metrics) for day, kind, detail in errors],
        SUMMARY_SCHEMA,
    )


def _build_failure_result(
    landing: LandingFolder, day: date | None, kind: str, detail: str | None = None
) -> Reconciliation:
    summary_df = _build_error_rows(
        landing.spark, [(day, kind, detail or ERROR_DETAILS[kind])]
    )
    return Reconciliation(
        summary_df, find_differing_items(_read_source_entries(landing, []))
    )
