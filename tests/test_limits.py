"""Hand-computed boundary cases for each threshold and tie-breaking rule."""

from datetime import timedelta
from decimal import Decimal

from tests.builders import (
    MAY_27,
    NEXT_MORNING,
    make_processed_rows,
    make_df,
    sides,
    sold,
)
from tests.compare import to_sorted_tuples
from tieout.operators.breaks import apply_tolerance
from tieout.operators.causes import classify_breaks
from tieout.operators.entries import entries
from tieout.operators.matching import find_date_shifted_items
from tieout.operators.quality import find_price_outliers
from tieout.operators.sampling import monetary_unit_sample
from tieout.operators.timeline import age_breaks
from tieout.operators.timeliness import build_delivery_report


def day(offset):
    return MAY_27 + timedelta(days=offset)


def make_daily_entries(spark, cases):
    """Build entries with one day per case. Each case starts with the source and target "quantity,revenue" strings."""
    source = [
        row
        for offset, case in enumerate(cases)
        for row in sold(f"1,A,{case[0]}", day(offset))
    ]
    target = [
        row
        for offset, case in enumerate(cases)
        for row in make_processed_rows(f"1,A,{case[1]}", day(offset))
    ]
    return entries(*sides(spark, source, target))


def test_tolerance_boundaries_are_exact(spark):
    cases = [
        ("1,1", "1,1.004", "clean"),
        ("1,1", "1.01,1.05", "tolerated"),
        ("1,1", "1.02,1", "material"),
        ("1,1", "1,1.06", "material"),
        ("1,11.99", "1,12.05", "material"),
        ("1,-12", "1,-12.06", "tolerated"),
    ]
    assert [
        row[1]
        for row in to_sorted_tuples(apply_tolerance(make_daily_entries(spark, cases)))
    ] == [case[2] for case in cases]


def test_break_is_classified_by_first_matching_rule(spark):
    cases = [
        ("1,5", "1,", "null_measure"),
        ("0.01,0.01", "0.02,0.02", "rounding"),
        ("1,5", "-1,-5", "sign_flip"),
        ("1,5", "2,10.01", "doubled"),
        ("1,5", "2,10.02", "other"),
        ("1,5", "1,500.50", "cents_as_units"),
        ("1,5", "1,500.51", "revenue_only"),
        ("1,0", "1,0.40", "revenue_only"),
        ("1,5", "3,5", "volume_only"),
    ]
    assert [
        row[1]
        for row in to_sorted_tuples(classify_breaks(make_daily_entries(spark, cases)))
    ] == [case[2] for case in cases]


def test_date_shift_is_limited_to_seven_days_and_ties_prefer_later_date(spark):
    shifts = {1: (-2, 2), 2: (-1, 2), 3: (-7, 8), 4: (-8, 8)}
    target = [
        row
        for order_id, offsets in shifts.items()
        for offset in offsets
        for row in make_processed_rows(f"{order_id},A,1,1", day(offset))
    ]
    shifted_df = find_date_shifted_items(
        entries(*sides(spark, sold("1,A,1,1; 2,A,1,1; 3,A,1,1; 4,A,1,1"), target))
    )
    assert to_sorted_tuples(
        shifted_df.select("order_id", "shift_days", "candidates")
    ) == [(1, 2, 2), (2, -1, 2), (3, -7, 1)]


def test_price_outliers_use_lower_median_and_require_twenty_rows(spark):
    twenty_rows = (
        "1,A,2,16;" * 8 + "1,A,1,9;" * 8 + "2,A,1,1; 3,A,1,0.99; 4,A,1,64; 5,A,1,64.01"
    )
    nineteen_rows = "1,B,1,8;" * 18 + "6,B,1,800"
    outliers_df = find_price_outliers(
        make_df(spark, "extract_rows", sold(twenty_rows) + sold(nineteen_rows))
    )
    assert to_sorted_tuples(
        outliers_df.select("order_id", "median_price", "direction")
    ) == [(3, 8, "low"), (5, 8, "high")]


def test_sampling_interval_includes_upper_bound(spark):
    source_df, target_df = sides(
        spark,
        sold(",A,1,1; 1,A,1,0; 2,A,1,-2; 900,A,1,1"),
        make_processed_rows("2,A,1,7"),
    )
    sample_df = monetary_unit_sample(source_df, target_df, points=2)
    assert to_sorted_tuples(sample_df) == [
        (MAY_27, None, "A", 1, 1, 0),
        (MAY_27, 2, "A", 1, -2, 7),
    ]


def test_break_age_is_measured_from_latest_reopening(spark):
    def timestamp_after(days, microseconds=0):
        return NEXT_MORNING + timedelta(days=days, microseconds=microseconds)

    source = (
        sold("1,A,1,1; 2,A,1,1")
        + sold("3,A,1,1", at=timestamp_after(0, 1))
        + sold("4,A,0,0", at=timestamp_after(91))
    )
    target = (
        make_processed_rows("2,A,1,1", at=timestamp_after(10))
        + make_processed_rows("2,A,1,1", at=timestamp_after(60))
        + make_processed_rows("2,A,1,1", at=timestamp_after(70))
    )
    ages_df = age_breaks(*sides(spark, source, target)).select(
        "order_id", "age_days", "age_band"
    )
    assert to_sorted_tuples(ages_df) == [
        (1, 91, "91+"),
        (2, 31, "31-60"),
        (3, 90, "61-90"),
    ]


def test_extract_is_late_immediately_after_six_am_deadline(spark):
    delays = {0: timedelta(), 1: timedelta(microseconds=1), 3: timedelta(seconds=119)}
    deliveries = [
        (day(n), NEXT_MORNING + timedelta(days=n, hours=1) + delay)
        for n, delay in delays.items()
    ]
    source = sold(
        "1,A,1,0.005; 2,A,1,9,pending", at=NEXT_MORNING + timedelta(hours=2)
    ) + sold("3,A,1,1", day(2))
    report_df = build_delivery_report(
        make_df(spark, "extract_rows", source),
        make_df(spark, "extract_deliveries", deliveries),
    )
    assert [row[1:] for row in to_sorted_tuples(report_df)] == [
        ("on_time", 0, 2, 2, Decimal("0.01")),
        ("late", 0, 0, 0, 0),
        ("missing", None, 1, 0, 0),
        ("late", 1, 0, 0, 0),
    ]
