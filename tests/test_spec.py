"""Tests for comparing tables with a custom ReconSpec and for rejecting invalid specs."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import MAY_27, make_processed_rows, delivered, sides, sold
from tests.compare import to_sorted_tuples
from tieout import Field, ReconSpec, SpecError, compare_tables, control_totals
from tieout.operators.items import reconcile
from tieout.operators.results import backfill_results
from tieout.operators.totals import build_archive_entries
from tieout.sources.tables import create_local_df

PAYMENTS_SPEC = ReconSpec(
    keys=(Field("account", "iban", "account no"),),
    measures=(Field("amount", "paid", "posted"),),
    source_filter="state = 'cleared'",
    target_filter="NOT draft",
    places=1,
)


@pytest.fixture(scope="module")
def bank(spark):
    rows = [
        ("a", 0.1, "cleared"),
        ("a", 0.2, "cleared"),
        ("b", 1.04, "cleared"),
        ("b", 9.0, "held"),
    ]
    rows += [
        ("c", 2.0, "cleared"),
        ("d", float("nan"), "cleared"),
        (None, 5.0, "cleared"),
    ]
    return create_local_df(
        spark, rows, "iban string, paid double, state string"
    ).withColumn("paid_on", F.lit(MAY_27))


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [
        ("a", "0.30", False),
        ("b", "1.00", False),
        ("c", "2.05", False),
        ("e", "7", True),
        (None, "5", False),
    ]
    df = create_local_df(
        spark, rows, "`account no` string, posted string, draft boolean"
    )
    return df.withColumns(
        {"posted": F.col("posted").cast("decimal(10,2)"), "posted_on": F.lit(MAY_27)}
    )


def test_keys_measures_filters_and_rounding_are_configurable(bank, ledger):
    assert to_sorted_tuples(compare_tables(bank, ledger, PAYMENTS_SPEC)) == [
        ("c", "differs", 2, Decimal("2.1"), Decimal("-0.1")),
        ("d", "source_only", 0, None, 0),
    ]
    assert [
        row[0]
        for row in to_sorted_tuples(
            compare_tables(bank, ledger, replace(PAYMENTS_SPEC, places=2))
        )
    ] == ["b", "c", "d"]


def test_control_totals_without_date_field_return_single_row(bank, ledger):
    assert to_sorted_tuples(
        control_totals(bank, ledger, replace(PAYMENTS_SPEC, places=0))
    ) == [("match", 8, 8, 0)]


def test_daily_reconciliation_supports_custom_spec(spark, bank, ledger):
    spec = replace(PAYMENTS_SPEC, day=Field("day", "paid_on", "posted_on"))
    deliveries_df = create_local_df(
        spark, [(MAY_27,), (date(2024, 5, 28),)], "paid_on date"
    )
    result_df = reconcile(
        build_archive_entries(bank, ledger, deliveries_df, spec), spec
    ).flattened()
    assert to_sorted_tuples(result_df.select("day", "status", "account")) == [
        (MAY_27, "mismatch", "c"),
        (date(2024, 5, 28), "match", None),
    ]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"keys": (Field("account", "iban", "nope"),)}, "target has no column nope"),
        (
            {"measures": (Field("amount", "nope", "posted"),)},
            "source has no column nope",
        ),
        ({"measures": (Field("amount", "state", "posted"),)}, "must be a number"),
        ({"keys": (Field("account", "iban", "posted"),)}, "can't be compared"),
        ({"source_filter": "nope = 1"}, "source filter"),
        ({"target_filter": "draft ="}, "target filter"),
        ({"keys": ()}, "at least one key"),
        ({"keys": (Field("amount", "iban", "account no"),)}, "distinct"),
        ({"places": 7}, "between 0 and 6"),
    ],
)
def test_invalid_spec_is_rejected(bank, ledger, change, complaint):
    with pytest.raises(SpecError, match=complaint):
        compare_tables(bank, ledger, replace(PAYMENTS_SPEC, **change))


def test_backfill_rejects_invalid_inputs_before_writing(spark, tmp_path):
    source_df, target_df = sides(spark, sold("1,A,1,1"), make_processed_rows("1,A,1,1"))
    deliveries_df = delivered(spark, MAY_27)
    timestamp_target_df = target_df.withColumn("settlement_date", F.col("loaded_at"))
    for inputs in (
        (source_df, timestamp_target_df, deliveries_df),
        (source_df.drop("transaction_status"), target_df, deliveries_df),
        (source_df.drop("revenue"), target_df, deliveries_df),
        (source_df, target_df, deliveries_df.drop("business_date")),
    ):
        with pytest.raises(SpecError):
            backfill_results(*inputs, str(tmp_path))
    assert not list(tmp_path.iterdir())
