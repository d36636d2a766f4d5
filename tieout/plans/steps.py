"""Individual steps of the daily reconciliation, run over all days to trace how each status was derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.amounts import zero_if_null, round_half_up
from tieout.functions.dates import (
    is_in_dates,
    date_to_extract_name,
    parse_date_token,
    token_to_date,
)
from tieout.operators.entries import (
    SOURCE,
    TARGET,
    entries,
    build_side_entries,
    aggregate_sides,
    sum_column_names,
    with_variances,
    with_zero_measures,
)
from tieout.operators.folder import find_load_errors
from tieout.operators.items import aggregate_line_items, find_paired_items, reconcile
from tieout.operators.joins import collect_days
from tieout.operators.payloads import paginate_items
from tieout.operators.questions import get_reconciliation_calls
from tieout.operators.totals import build_archive_entries, control_totals
from tieout.sales import DATE_COLUMN, ITEM_KEYS, MEASURES, VARIANCES, is_settled
from tieout.sources.landing import LandingFolder, build_extract_name_filter
from tieout.sources.snapshot import (
    lazy_landing_folder,
    restore_headers,
    restored_landing,
)
from tieout.sources.tables import InputTables, create_lookup_df


def parse_business_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct date token requested by the assistant. Invalid tokens yield a null date."""
    tokens_df = (
        _read_reconciliation_calls(InputTables(spark, data_dir))
        .select("token")
        .dropna()
        .distinct()
    )
    return tokens_df.withColumn(DATE_COLUMN, token_to_date(F.col("token")))


def daily_file_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested date, its extract file name and whether the file exists in the landing folder."""
    tables = InputTables(spark, data_dir)
    files = LandingFolder(
        spark,
        restore_headers(tables.read("landing_files"), build_extract_name_filter()),
    ).dated_files()
    available_dates_df = create_lookup_df(
        spark,
        [(file.day, True) for file in files],
        f"{DATE_COLUMN} date, found boolean",
    )
    requested_dates_df = (
        _read_reconciliation_calls(tables).select(DATE_COLUMN).dropna().distinct()
    )
    return (
        requested_dates_df.withColumn("file_name", date_to_extract_name(DATE_COLUMN))
        .join(available_dates_df, DATE_COLUMN, "left")
        .fillna(False)
    )


def csv_scan(spark: SparkSession, data_dir: str, token: str = "240527") -> DataFrame:
    """Read one day's extract, taking column names from the header and inferring the schema."""
    business_date = parse_date_token(token)
    return LandingFolder(
        spark,
        restored_landing(
            InputTables(spark, data_dir), build_extract_name_filter([business_date])
        ),
    ).inferred_rows(business_date)


def source_load_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested tokens whose extract can't be loaded, and why, without reading the processed table."""
    tables = InputTables(spark, data_dir)
    return find_load_errors(
        _read_reconciliation_calls(tables), lazy_landing_folder(tables)
    )


def catalog_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the processed table from the catalog by name, validate it and standardize its column names."""
    target_df = spark.table(InputTables(spark, data_dir).in_catalog("processed_rows"))
    return build_side_entries(target_df, TARGET, undated=True).drop("side")


def settled_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract rows in scope for reconciliation: those whose status is exactly 'settled'."""
    return InputTables(spark, data_dir).read("extract_rows").filter(is_settled())


def fill_null_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settled rows with null measures filled with 0."""
    return with_zero_measures(_read_side_entries(spark, data_dir, SOURCE)).drop("side")


def settlement_date_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the processed rows to the settlement dates requested by the assistant."""
    tables = InputTables(spark, data_dir)
    return tables.read("processed_rows").filter(
        is_in_dates("settlement_date", collect_days(_read_reconciliation_calls(tables)))
    )


def source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rounded daily totals of settled volume and revenue."""
    return _compute_daily_totals(
        with_zero_measures(_read_side_entries(spark, data_dir, SOURCE))
    ).select(DATE_COLUMN, *_side_sum_columns(SOURCE))


def target_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rounded daily totals of processed volume and revenue. A total is null if all its values are null."""
    return _compute_daily_totals(_read_side_entries(spark, data_dir, TARGET)).select(
        DATE_COLUMN, *_side_sum_columns(TARGET)
    )


def round_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact sums per day and side, along with the rounded values used for comparison."""
    entries_df = entries(*InputTables(spark, data_dir).sides())
    totals_df = entries_df.groupBy(DATE_COLUMN, "side").agg(
        *(zero_if_null(F.sum(name)).alias(f"exact_{name}") for name in MEASURES)
    )
    return totals_df.withColumns(
        {name: round_half_up(f"exact_{name}") for name in MEASURES}
    )


def totals_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source and target totals for every known day, with null where a side has no data."""
    return _compute_daily_totals(
        build_archive_entries(*InputTables(spark, data_dir).archive())
    )


def empty_total_as_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source and target totals compared for every known day, with 0 where a side has no data."""
    totals_df = aggregate_sides(
        build_archive_entries(*InputTables(spark, data_dir).archive()), [DATE_COLUMN]
    )
    return with_variances(totals_df).select(DATE_COLUMN, *sum_column_names())


def totals_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance (source total minus target total) for each day that has rows."""
    return control_totals(*InputTables(spark, data_dir).sides()).select(
        DATE_COLUMN, *VARIANCES
    )


def totals_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match status of the control totals for each day that has rows."""
    return control_totals(*InputTables(spark, data_dir).sides()).select(
        DATE_COLUMN, "status"
    )


def source_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the settled rows by day, order and product."""
    return aggregate_line_items(_read_side_entries(spark, data_dir, SOURCE)).select(
        *ITEM_KEYS, *_side_sum_columns(SOURCE)
    )


def target_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the processed rows by day, order and product."""
    return aggregate_line_items(_read_side_entries(spark, data_dir, TARGET)).select(
        *ITEM_KEYS, *_side_sum_columns(TARGET)
    )


def line_item_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items present in both source and target, with each side's sums."""
    return find_paired_items(entries(*InputTables(spark, data_dir).sides()))


def mismatch_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and source and target sums of mismatched items for every archived day whose totals differ."""
    return reconcile(
        build_archive_entries(*InputTables(spark, data_dir).archive())
    ).items


def mismatch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the mismatched items as ordered JSON records, in pages of bounded size."""
    return paginate_items(mismatch_projection(spark, data_dir))


def _read_reconciliation_calls(tables: InputTables) -> DataFrame:
    return get_reconciliation_calls(tables.read("tool_calls"))


def _read_side_entries(spark: SparkSession, data_dir: str, side: str) -> DataFrame:
    return build_side_entries(
        InputTables(spark, data_dir).read(
            "extract_rows" if side == SOURCE else "processed_rows"
        ),
        side,
    )


def _side_sum_columns(side: str) -> list[str]:
    return [f"{side}_{name}" for name in MEASURES]


def _compute_daily_totals(entries_df: DataFrame) -> DataFrame:
    return aggregate_sides(entries_df, [DATE_COLUMN]).select(
        DATE_COLUMN, *(round_half_up(name).alias(name) for name in sum_column_names())
    )
