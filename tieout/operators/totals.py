"""Daily control totals and their reconciliation status: match, mismatch or error."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.operators.entries import (
    DELIVERY,
    MALFORMED,
    entries,
    metric_column_names,
    has_variance,
    on_side,
    aggregate_sides,
    with_variances,
)
from tieout.operators.joins import broadcast_days
from tieout.sales import ARRIVAL_FIELD, DATE_COLUMN, SALES_SPEC
from tieout.spec import Field, ReconSpec, SpecError

MATCH = "match"
MISMATCH = "mismatch"
ERROR = "error"

INVALID_DATE = "invalid_date"
MISSING_FILE = "missing_file"
SCHEMA_MISMATCH = "schema_mismatch"
UNREADABLE = "unreadable"

ERROR_DETAILS = {
    INVALID_DATE: "the date must be six digits that name a real day as yyMMdd",
    MISSING_FILE: "the extract has not arrived yet",
    UNREADABLE: "a settled row of the extract holds a malformed number",
}


def has_status(status: str) -> Column:
    return F.col("status") == status


def build_archive_entries(
    source: DataFrame,
    target: DataFrame,
    deliveries: DataFrame,
    spec: ReconSpec = SALES_SPEC,
    *,
    carry: Sequence[Field] = (),
    excluded: bool = True,
) -> DataFrame:
    """Union the source and target entries with one marker entry per delivered day.

    The markers distinguish an empty delivery, which can match, from a missing delivery, which is an error.
    Excluded rows are kept by default so that a day with only excluded rows is still reported.
    """
    if not spec.day or (spec.day.source, "date") not in deliveries.dtypes:
        raise SpecError(
            "the deliveries must list days in a date column named like the source's"
        )
    columns = [
        F.lit(DELIVERY).alias("side"),
        F.col(spec.day.source).alias(spec.day.name),
    ]
    if ARRIVAL_FIELD in carry:
        columns.append(F.col("delivered_at").alias(ARRIVAL_FIELD.name))
    entries_df = entries(source, target, spec, carry=carry, excluded=excluded)
    return entries_df.unionByName(deliveries.select(*columns), allowMissingColumns=True)


def compute_daily_sums(
    entries_df: DataFrame, spec: ReconSpec = SALES_SPEC
) -> DataFrame:
    """Compute unrounded daily sums, setting ``error_kind`` for days that cannot be compared."""
    error_kind = F.when(~F.bool_or(on_side(DELIVERY)), MISSING_FILE).when(
        F.bool_or(on_side(MALFORMED)), UNREADABLE
    )
    return aggregate_sides(entries_df, spec.day_names, spec, error_kind=error_kind)


def totals_status(spec: ReconSpec = SALES_SPEC) -> Column:
    """Return ``match`` if all rounded totals are equal, else ``mismatch``. No tolerance applies; row counts are ignored."""
    return F.when(has_variance(spec), MISMATCH).otherwise(MATCH)


def day_status(spec: ReconSpec = SALES_SPEC) -> Column:
    return F.when(F.isnotnull("error_kind"), ERROR).otherwise(totals_status(spec))


def summarize_days(entries_df: DataFrame, spec: ReconSpec = SALES_SPEC) -> DataFrame:
    """Aggregate entries to one row per day with ``status``, ``error_kind``, ``error_detail``, totals and variances.

    Metrics are null for days with an error.
    """
    is_valid = F.isnull("error_kind")
    return with_variances(compute_daily_sums(entries_df, spec), spec).select(
        *spec.day_names,
        day_status(spec).alias("status"),
        "error_kind",
        _default_error_detail().alias("error_detail"),
        *(
            F.when(is_valid, F.col(name)).alias(name)
            for name in metric_column_names(spec)
        ),
    )


def control_totals(
    source: DataFrame, target: DataFrame, spec: ReconSpec = SALES_SPEC
) -> DataFrame:
    """Compute totals, variances and ``status`` for each day with rows, or overall if the spec has no day field."""
    totals = with_variances(
        aggregate_sides(entries(source, target, spec), spec.day_names, spec), spec
    )
    return totals.select(
        *spec.day_names, totals_status(spec).alias("status"), *metric_column_names(spec)
    )


def with_day_results(requests: DataFrame, summary: DataFrame) -> DataFrame:
    """Join requests to daily summaries, flagging null dates as ``invalid_date`` and unmatched dates as ``missing_file``."""
    error_kind = (
        F.when(F.isnull(DATE_COLUMN), INVALID_DATE)
        .when(F.isnull("status"), MISSING_FILE)
        .otherwise(F.col("error_kind"))
    )
    return (
        requests.join(broadcast_days(summary), DATE_COLUMN, "left")
        .withColumns(
            {"error_kind": error_kind, "status": F.coalesce("status", F.lit(ERROR))}
        )
        .withColumn("error_detail", F.coalesce("error_detail", _default_error_detail()))
    )


def _default_error_detail() -> Column:
    details = F.create_map(
        *(F.lit(text) for pair in ERROR_DETAILS.items() for text in pair)
    )
    return F.try_element_at(details, "error_kind")
