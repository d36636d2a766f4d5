"""Tests for jobs that SQL alone cannot verify: free-form text, iterative algorithms, approximations and models."""

import json
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations
from math import ceil, floor

import pytest

from tests.compare import assert_tables_equal, run_sql, to_sorted_tuples
from tieout.operators.cases import drill_down
from tieout.operators.entries import entries
from tieout.plans import (
    assistant,
    assistant_sql,
    daily,
    diagnosis,
    learning,
    learning_sql,
    screens,
    screens_sql,
)
from tieout.plans.daily_sql import RECONCILE_HISTORY
from tieout.plans.intake_sql import CSV_INFERRED_TYPES, LANDING_FOLDER_AUDIT
from tieout.plans.steps import csv_scan
from tieout.plans.steps_sql import MISMATCH_PROJECTION
from tieout.plans.strict_sql import STRICT_BREAKS
from tieout.sources.tables import InputTables

pytestmark = pytest.mark.usefixtures("awkward_as_if_large")


def query_days_with_items(data_dir):
    items_by_date = defaultdict(list)
    for day, *item in to_sorted_tuples(run_sql(data_dir, MISMATCH_PROJECTION)):
        items_by_date[day].append(item)
    summaries = run_sql(data_dir, RECONCILE_HISTORY).to_pylist()
    return {
        summary["business_date"]: (summary, items_by_date[summary["business_date"]])
        for summary in summaries
    }


def query_strict_breaks(data_dir):
    columns = [
        "business_date",
        "order_id",
        "product_id",
        "volume_variance",
        "revenue_variance",
    ]
    return to_sorted_tuples(run_sql(data_dir, STRICT_BREAKS).select(columns))


def test_payloads_contain_full_daily_result_with_ordered_keys(spark, data_dir):
    expected = query_days_with_items(data_dir)
    results = to_sorted_tuples(daily.result_json(spark, data_dir))
    assert [row[0] for row in results] == sorted(expected)
    item_keys = [
        "order_id",
        "product_id",
        "source_volume",
        "table_volume",
        "source_revenue",
        "table_revenue",
    ]
    for business_date, status, listed_items, payload in results:
        (summary, items), token = expected[business_date], f"{business_date:%y%m%d}"
        fields = json.loads(payload, parse_float=Decimal, object_pairs_hook=list)
        assert (status, listed_items) == (summary["status"], len(items))
        if status == "error":
            detail = "the extract has not arrived yet"
            assert fields == [
                (
                    "error",
                    f"Could not load source file for date {token}. Details: {detail}",
                )
            ]
        elif status == "match":
            message = "All settled transactions match successfully between CSV and Delta Table."
            assert fields == [
                ("status", "match"),
                ("date", token),
                ("message", message),
            ]
        else:
            assert fields == [
                ("status", "mismatch"),
                ("date", token),
                ("source_revenue", summary["source_revenue"]),
                ("delta_revenue", summary["target_revenue"]),
                ("source_volume", summary["source_volume"]),
                ("delta_volume", summary["target_volume"]),
                ("revenue_variance", summary["revenue_variance"]),
                ("volume_variance", summary["volume_variance"]),
                ("mismatched_orders", [list(zip(item_keys, item)) for item in items]),
            ]


def test_reports_show_totals_and_first_twenty_items(spark, data_dir):
    expected = query_days_with_items(data_dir)
    results = to_sorted_tuples(daily.markdown_report(spark, data_dir))
    assert [row[0] for row in results] == sorted(expected)
    for business_date, status, listed_items, omitted_items, report in results:
        summary, items = expected[business_date]
        assert (status, listed_items, omitted_items) == (
            summary["status"],
            len(items),
            len(items[20:]),
        )
        assert str(business_date) in report
        assert {
            "error": "hasn't arrived yet",
            "match": "**match**",
            "mismatch": "**mismatch**",
        }[status] in report
        if status == "mismatch":
            assert all(str(value) in report for value in summary.values())
        expected_cells = [
            [
                "null" if value is None else str(value).replace("|", r"\|")
                for value in item
            ]
            for item in items[:20]
        ]
        assert [
            line[2:-2].split(" | ")
            for line in report.splitlines()
            if line.startswith("| ")
        ][1:] == expected_cells


def test_returns_daily_status_and_report_for_each_request(spark, data_dir):
    answers = assistant.answer_requests(spark, data_dir).toArrow()
    assert_tables_equal(
        answers.drop_columns("report"),
        run_sql(data_dir, assistant_sql.REQUEST_STATUSES),
    )
    for _, day, status, report in to_sorted_tuples(answers):
        assert ("Which day" if status == "no_date" else str(day)) in report


def test_chat_answers_cover_all_named_and_implied_dates(spark, data_dir):
    named = to_sorted_tuples(run_sql(data_dir, assistant_sql.REQUEST_DATES))
    implied = to_sorted_tuples(run_sql(data_dir, assistant_sql.REQUEST_DATE_RANGES))
    referenced = to_sorted_tuples(assistant.request_meant_days(spark, data_dir))
    assert set(referenced) >= {
        (request_id, day) for request_id, day, _ in named if day
    } | {(r, day) for r, _, day in implied}

    dates_by_request = {request_id: [] for request_id, *_ in named}
    for request_id, day in referenced:
        dates_by_request[request_id].append(str(day))
    answers = to_sorted_tuples(assistant.model_chat_answers(spark, data_dir))
    assert [answer[:2] for answer in answers] == [
        (request_id, ",".join(dates)) for request_id, dates in dates_by_request.items()
    ]
    assert all(
        day in answer
        for request_id, _, answer, _ in answers
        for day in dates_by_request[request_id]
    )


def test_csv_scan_reads_all_rows_with_schema_inferred_per_file(spark, data_dir):
    audit, types = (
        run_sql(data_dir, sql).to_pylist()
        for sql in (LANDING_FOLDER_AUDIT, CSV_INFERRED_TYPES)
    )
    extracts = sorted(
        (file for file in audit if file["verdict"] == "ok"),
        key=lambda file: file["row_count"],
    )
    for file in extracts[-3:]:
        df = csv_scan(spark, data_dir, f"{file['business_date']:%y%m%d}")
        assert Counter(day for day, *_ in df.collect()) == {
            file["business_date"]: file["row_count"]
        }
        file_columns = [
            column
            for column in types
            if column["file_name"] == file["file_name"] and column["column_name"]
        ]
        assert set(df.dtypes[1:]) <= {
            (column["column_name"].lower(), column["inferred_type"])
            for column in file_columns
        }


def test_break_cases_match_brute_force_connected_components(spark, data_dir):
    breaks = query_strict_breaks(data_dir)
    components = {item: {item} for item in breaks}
    for a, b in combinations(breaks, 2):
        same_order = a[1] is not None and a[1] == b[1]
        offsetting = a[2] is not None and (a[0], a[2], a[3] + b[3], a[4] + b[4]) == (
            b[0],
            b[2],
            0,
            0,
        )
        if (same_order or offsetting) and components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    sort_index = {item: index for index, item in enumerate(breaks)}
    assert to_sorted_tuples(diagnosis.break_cases(spark, data_dir)) == [
        (
            *item[:3],
            *min(component, key=sort_index.get)[:3],
            len(component),
            sum(member[4] for member in component),
        )
        for item, component in components.items()
    ]


def greedy_set_cover(breaks, max_steps):
    def get_segments(item):
        return [
            (name, str(value))
            for name, value in zip(("day", "order", "product"), item)
            if value is not None
        ]

    selected = []
    while breaks and len(selected) < max_steps:
        break_counts = Counter(
            segment for item in breaks for segment in get_segments(item)
        )
        best_segment = min(
            break_counts, key=lambda segment: (-break_counts[segment], segment)
        )
        gross_variance = sum(
            abs(item[4]) for item in breaks if best_segment in get_segments(item)
        )
        breaks = [item for item in breaks if best_segment not in get_segments(item)]
        selected.append(
            (
                len(selected) + 1,
                *best_segment,
                break_counts[best_segment],
                gross_variance,
                len(breaks),
            )
        )
    return selected


def test_drilldown_matches_greedy_set_cover(spark, data_dir):
    assert to_sorted_tuples(
        diagnosis.variance_drilldown(spark, data_dir)
    ) == greedy_set_cover(query_strict_breaks(data_dir), 30)


def test_drilldown_is_exact_when_shortlist_is_exhausted(spark, data_dir):
    drilldown_df = drill_down(
        entries(*InputTables(spark, data_dir).sides()), steps=8, shortlist=3
    )
    assert to_sorted_tuples(drilldown_df) == greedy_set_cover(
        query_strict_breaks(data_dir), 8
    )


def test_approx_order_counts_are_within_five_percent(spark, data_dir):
    exact = to_sorted_tuples(run_sql(data_dir, screens_sql.EXACT_ORDER_COVERAGE))
    for approx_row, exact_row in zip(
        to_sorted_tuples(screens.approx_order_coverage(spark, data_dir)),
        exact,
        strict=True,
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05)


def test_approx_variance_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    exact = to_sorted_tuples(run_sql(data_dir, screens_sql.SORTED_VARIANCES_PER_MONTH))
    estimates = to_sorted_tuples(screens.approx_variance_quantiles(spark, data_dir))
    for (month, count, *quantiles, max_variance), (expected_month, variances) in zip(
        estimates, exact, strict=True
    ):
        assert (month, count, max_variance) == (
            expected_month,
            len(variances),
            variances[-1],
        )
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            low = max(floor((probability - 0.01) * count), 1)
            high = min(ceil((probability + 0.01) * count), count)
            assert variances[low - 1] <= quantile <= variances[high - 1]


def test_missing_key_screen_has_no_false_positives_and_few_false_negatives(
    spark, data_dir
):
    reported = to_sorted_tuples(screens.missing_key_screen(spark, data_dir))
    missing = to_sorted_tuples(run_sql(data_dir, screens_sql.ALL_MISSING_KEYS))
    assert len(set(reported)) == len(reported) and set(reported) <= set(missing)
    assert len(missing) - len(reported) <= max(0.02 * len(missing), 5)


def test_fingerprints_match_if_and_only_if_contents_match(spark, data_dir):
    fingerprints = screens.day_fingerprints(spark, data_dir).toArrow()
    expected = run_sql(data_dir, screens_sql.DAY_CONTENT_COMPARISON)
    assert_tables_equal(
        fingerprints.drop_columns(["source_print", "target_print"]), expected
    )
    assert all(
        len(source) == len(target) == 32
        for *_, source, target, _ in to_sorted_tuples(fingerprints)
    )


def test_intent_model_scores_every_holdout_request(spark, data_dir):
    scored = learning.request_intent_model(spark, data_dir).toArrow()
    assert_tables_equal(
        scored.select(["request_id", "label"]),
        run_sql(data_dir, learning_sql.INTENT_LABELS),
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in to_sorted_tuples(scored)
    )


def test_risk_model_scores_every_holdout_item(spark, data_dir):
    scored = learning.break_risk_model(spark, data_dir).toArrow()
    assert_tables_equal(
        scored.drop_columns("score"), run_sql(data_dir, learning_sql.BREAK_LABELS)
    )
    assert all(0 <= score <= 1 for score in scored["score"].to_pylist())


def test_size_forecast_starts_after_four_weeks(spark, data_dir):
    forecasts = to_sorted_tuples(learning.expected_extract_size(spark, data_dir))
    assert [row[:2] for row in forecasts] == to_sorted_tuples(
        run_sql(data_dir, learning_sql.SETTLED_ROWS_PER_DELIVERY)
    )
    assert all(row[2:] == (None, False) for row in forecasts[:28])
    assert all(
        expected >= 0 and too_small == (actual < 0.6 * expected)
        for _, actual, expected, too_small in forecasts[28:]
    )
