"""Integration tests for daily reconciliation using real CSV files and a catalog table."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.builders import (
    HEADER,
    MAY_27,
    make_processed_rows,
    create_catalog_table,
    sold,
    write_extract,
)
from tests.compare import to_sorted_tuples
from tieout import (
    day_payload,
    day_reports,
    reconcile_day,
    reconcile_folder,
    reconcile_tokens,
)
from tieout.sources.filesystem import FileSystem
from tieout.sources.snapshot import restored_landing
from tieout.sources.tables import InputTables, create_local_df

EXTRACT = [
    "1045,A-101,settled,6,600.00",
    "1045,A-101,settled,4,400.00",
    "1046,B-202,settled,140,14000.00",
]
UNSETTLED = "1047,C-303,pending,3,300.00"

# (source rows, target rows, status, volume variance, revenue variance, listed item count)
EDGE_CASES = {
    "errors cancel": ("1,A,2,20; 2,A,4,40", "1,A,4,40; 2,A,2,20", "match", "0", "0", 0),
    "missing order": ("1,A,2,20; 2,A,4,40", "1,A,2,20", "mismatch", "4", "40", 0),
    "extra order": ("1,A,2,20", "1,A,2,20; 2,A,4,40", "mismatch", "-4", "-40", 0),
    "null source measure": ("1,A,,20", "1,A,2,20", "mismatch", "-2", "0", 1),
    "null target measure": ("1,A,2,20", "1,A,,20", "mismatch", "2", "0", 0),
    "null target measure, other differs": (
        "1,A,2,20",
        "1,A,,15",
        "mismatch",
        "2",
        "5",
        1,
    ),
    "null key": ("1,,2,20", "1,,1,10", "mismatch", "1", "10", 0),
    "sum before rounding": (
        "1,A,1,0.004; 1,A,1,0.004",
        "1,A,2,0.01",
        "match",
        "0",
        "0",
        0,
    ),
    "totals of unrounded items": (
        "1,A,1,0.004; 2,A,1,0.004",
        "1,A,1,0; 2,A,1,0",
        "mismatch",
        "0",
        "0.01",
        0,
    ),
    "half goes up": ("1,A,1,1.005", "1,A,1,1.01", "match", "0", "0", 0),
    "negative half goes down": ("1,A,1,-0.125", "1,A,1,-0.13", "match", "0", "0", 0),
    "status in other case": (
        "1,A,2,20,Settled",
        "1,A,2,20",
        "mismatch",
        "-2",
        "-20",
        0,
    ),
    "nothing settled": ("1,A,2,20,pending", "", "match", "0", "0", 0),
    "header only": ("", "", "match", "0", "0", 0),
    "loaded twice": ("1,A,2,20", "1,A,2,20; 1,A,2,20", "mismatch", "-2", "-20", 1),
    "reversal nets off": ("1,A,2,20; 1,A,-2,-20", "", "match", "0", "0", 0),
    "leading zeros stay": ("1,007,2,20", "1,7,1,10", "mismatch", "1", "10", 0),
    "NaN is null": ("1,A,NaN,20", "1,A,0,20", "match", "0", "0", 0),
}


@pytest.fixture(scope="module")
def table(spark):
    rows = make_processed_rows(
        "1045,A-101,5,500; 1046,B-202,140,14000"
    ) + make_processed_rows("1044,A-101,9,900", date(2024, 5, 26))
    return create_catalog_table(spark, rows)


@pytest.fixture(scope="module")
def edge_results(spark, tmp_path_factory):
    """Reconcile all edge cases in a single job, using a separate business date for each."""
    folder = tmp_path_factory.mktemp("cases")
    table_rows = []
    date_by_case = {
        name: MAY_27 + timedelta(days=offset) for offset, name in enumerate(EDGE_CASES)
    }
    for name, (source_rows, target_rows, *_) in EDGE_CASES.items():
        lines = (
            ",".join("" if value is None else str(value) for value in row[:5])
            for row in sold(source_rows)
        )
        write_extract(folder, f"{date_by_case[name]:%y%m%d}", *lines)
        table_rows += make_processed_rows(target_rows, date_by_case[name])
    rows = (
        reconcile_folder(spark, str(folder), create_catalog_table(spark, table_rows))
        .flattened()
        .collect()
    )
    return {
        name: [row for row in rows if row.business_date == day]
        for name, day in date_by_case.items()
    }


@pytest.mark.parametrize("name", EDGE_CASES)
def test_reconciliation_edge_case(edge_results, name):
    *_, status, volume_variance, revenue_variance, item_count = EDGE_CASES[name]
    rows = edge_results[name]
    assert {
        (row.status, row.volume_variance, row.revenue_variance) for row in rows
    } == {(status, Decimal(volume_variance), Decimal(revenue_variance))}
    assert (len(rows), sum(row.order_id is not None for row in rows)) == (
        max(item_count, 1),
        item_count,
    )


def test_json_payload_lists_partially_loaded_order(spark, tmp_path, table):
    write_extract(tmp_path, "240527", *EXTRACT, UNSETTLED)
    measures = dict(
        source_volume=10, table_volume=5, source_revenue=1000, table_revenue=500
    )
    assert json.loads(day_payload(spark, "240527", str(tmp_path), table)) == {
        "status": "mismatch",
        "date": "240527",
        "source_revenue": 15000,
        "delta_revenue": 14500,
        "source_volume": 150,
        "delta_volume": 145,
        "revenue_variance": 500,
        "volume_variance": 5,
        "mismatched_orders": [{"order_id": 1045, "product_id": "A-101", **measures}],
    }


def test_report_lists_partially_loaded_order_even_after_file_is_overwritten(
    spark, tmp_path, table
):
    write_extract(tmp_path, "240527", *EXTRACT, UNSETTLED)
    result = reconcile_day(spark, "240527", str(tmp_path), table)
    write_extract(tmp_path, "240527", "1046,B-202,settled,1,1")
    assert day_reports(result).first().report.splitlines() == [
        "The reconciliation for May 27, 2024 (2024-05-27) shows a **mismatch**.",
        "",
        "* **Source Revenue:** 15000.00 | **Table Revenue:** 14500.00 (Variance: 500.00)",
        "* **Source Volume:** 150.00 | **Table Volume:** 145.00 (Variance: 5.00)",
        "",
        "**Mismatched Orders:**",
        "",
        "| Order ID | Product ID | Source Vol | Table Vol | Source Rev | Table Rev |",
        "|---|---|---|---|---|---|",
        "| 1045 | A-101 | 10.00 | 5.00 | 1000.00 | 500.00 |",
    ]


@pytest.mark.parametrize(
    ("token", "content", "error_kind"),
    [
        ("240230", HEADER, "invalid_date"),
        ("20240527", HEADER, "invalid_date"),
        ("2405*", HEADER, "invalid_date"),
        ("240527\n", HEADER, "invalid_date"),
        ("240528", HEADER, "missing_file"),
        ("240527", "", "schema_mismatch"),
        ("240527", HEADER.replace("revenue", "net_amount"), "schema_mismatch"),
        ("240527", f"{HEADER}\n1,A,settled,n/a,1", "unreadable"),
    ],
)
def test_failed_load_returns_error_without_reading_target_table(
    spark, tmp_path, token, content, error_kind
):
    (tmp_path / "Sales_Out_240527.csv").write_text(content)
    (row,) = (
        reconcile_day(spark, token, str(tmp_path), "no_such_table")
        .flattened()
        .collect()
    )
    assert (row.status, row.error_kind, row.source_volume, row.order_id) == (
        "error",
        error_kind,
        None,
        None,
    )


def test_error_payload_includes_date_token(spark, tmp_path, table):
    assert json.loads(
        day_payload(spark, "950102", str(tmp_path / "absent"), table)
    ) == {
        "error": "Could not load source file for date 950102. Details: the extract has not arrived yet"
    }


def test_missing_table_raises_instead_of_reporting_missing_file(spark, tmp_path):
    write_extract(tmp_path, "240527", *EXTRACT)
    with pytest.raises(AnalysisException):
        reconcile_day(spark, "240527", str(tmp_path), "no_such_table")


def test_maps_columns_per_file_header_and_isolates_corrupt_files(
    spark, tmp_path, table
):
    reordered_header = "REVENUE,note,quantity,transaction_status,product_id,order_id"
    write_extract(
        tmp_path,
        "240526",
        '900,"a, b",9,settled,A-101,1044',
        "n/a,,1,pending,X,1",
        header=reordered_header,
    )
    write_extract(tmp_path, "240527", *EXTRACT)
    # Deliberately corrupt two files so their checksums fail: one in the header, the other far into the data.
    for token, offset in (("240528", 3), ("240529", 900_000)):
        path = tmp_path / f"Sales_Out_{token}.csv"
        FileSystem(spark, str(path)).write_new(
            str(path), HEADER + "\n1,A,settled,1,1" * 60_000
        )
        with path.open("r+b") as file:
            file.seek(offset)
            file.write(b"#")

    tokens = ["240526", "240527", "240527", "240528", "240529", "240530", "*", None]
    results_df = reconcile_tokens(
        create_local_df(spark, zip(tokens), "token string"), str(tmp_path), table
    )
    assert to_sorted_tuples(
        results_df.select(
            "token", "status", "error_kind", F.col("volume_variance").cast("int")
        )
    ) == [
        ("*", "error", "invalid_date", None),
        ("240526", "match", None, 0),
        ("240527", "mismatch", None, 5),
        ("240528", "error", "unreadable", None),
        ("240529", "error", "unreadable", None),
        ("240530", "error", "missing_file", None),
    ]


def test_reconcile_day_matches_reconcile_folder(spark, sample_root):
    tables = InputTables(spark, str(sample_root / "sf0.001"))
    inputs = restored_landing(tables), tables.in_catalog("processed_rows")
    folder_rows = to_sorted_tuples(reconcile_folder(spark, *inputs).flattened())
    date_by_outcome = {row[1:3]: row[0] for row in folder_rows}
    assert len(date_by_outcome) == 4
    for day in date_by_outcome.values():
        day_df = reconcile_day(spark, f"{day:%y%m%d}", *inputs).flattened()
        assert to_sorted_tuples(day_df) == [row for row in folder_rows if row[0] == day]


def test_item_comparison_scans_only_files_for_mismatched_days(spark, tmp_path, table):
    write_extract(tmp_path, "240526", "1044,A-101,settled,9,900")
    write_extract(tmp_path, "240527", *EXTRACT)
    items_df = reconcile_folder(spark, str(tmp_path), table).items
    assert [
        path.rpartition("/")[2]
        for path in items_df.inputFiles()
        if path.endswith(".csv")
    ] == ["Sales_Out_240527.csv"]
