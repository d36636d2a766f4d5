"""Small cases with hand-calculated results, covering ties and nulls. All chat messages are synthetic."""

import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.builders import (
    HEADER,
    MAY_27,
    NEXT_MORNING,
    make_processed_rows,
    sold,
    write_tables,
)
from tests.compare import to_sorted_tuples
from tieout.jobs import JOBS

DAY = [MAY_27 + timedelta(days=offset) for offset in range(8)]
HOUR = [NEXT_MORNING + timedelta(hours=offset) for offset in range(6)]

# A day whose rows arrive before the extract is delivered and that reconciles after three loads.
SLOW_DAY = dict(
    extract_rows=sold("1,A,1,10"),
    extract_deliveries=[(MAY_27, HOUR[1])],
    processed_rows=make_processed_rows("1,A,0,4", at=HOUR[1])
    + make_processed_rows("1,A,,1", at=HOUR[2])
    + make_processed_rows("1,A,1,5", at=HOUR[3]),
)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, extract_rows=(), processed_rows=(), **tables):
        folder = write_tables(
            tmp_path, extract_rows=extract_rows, processed_rows=processed_rows, **tables
        )
        rows = to_sorted_tuples(JOBS[job](spark, folder))
        return [
            tuple(
                float(value) if isinstance(value, Decimal) else value for value in row
            )
            for row in rows
        ]

    return run_job


def deliveries(*days):
    return [(day, NEXT_MORNING) for day in days]


def call(call_id, request_id, token, called_at=NEXT_MORNING):
    return (
        call_id,
        request_id,
        called_at,
        "reconciliation_menu",
        json.dumps({"target_date": token}),
    )


def landing(files):
    """Build the landing snapshot tables from a mapping of file name to ``[header, *lines]``."""
    lines = [(name, line) for name, (_, *rows) in files.items() for line in rows]
    return dict(
        landing_files=[
            (name, NEXT_MORNING, header) for name, (header, *_) in files.items()
        ],
        landing_lines=[(line_id, *line) for line_id, line in enumerate(lines)],
    )


def test_variance_bridge(run):
    source = sold(",A,1,10; 1,A,2,20; 3,A,3,30; 4,A,4,40.004; 5,A,0,0.004")
    assert run(
        "variance_bridge",
        source,
        make_processed_rows(",A,1,9; 2,A,7,70; 3,A,,25; 4,A,4,40; 5,A,0,0"),
    ) == [
        (MAY_27, "revenue", -43.99, 1, 20, -70, 0, 5, 0.01),
        (MAY_27, "volume", -2, 0, 2, -7, 3, 0, 0),
    ]


def test_row_level_diff(run):
    source = sold("1,A,2,20; ,,,5; 2,A,1,1")
    target = make_processed_rows("1,A,1,10; 1,A,1,10; ,,0,5; 2,A,1,1; 2,A,1,1")
    assert run("row_level_diff", source, target) == [
        (MAY_27, 1, "A", 1, 10, 0, 2, 2),
        (MAY_27, 1, "A", 2, 20, 1, 0, -1),
        (MAY_27, 2, "A", 1, 1, 1, 2, 1),
    ]


def test_order_reconcile(run):
    target = make_processed_rows("1,B,1,10; 2,A,1,", DAY[1]) + make_processed_rows(
        "3,A,1,1", None
    )
    assert run("order_reconcile", sold("1,A,1,10; 2,A,1,0.005; ,A,9,9"), target) == [
        (2, DAY[0], DAY[1], 1, 1, 0, 0.01, 0, 0.01),
        (3, None, None, 0, 1, -1, 0, 1, -1),
    ]


def test_top_breaks_per_day(run):
    source = sold(
        "1,A,1,5; 2,A,2,5; ,A,1,5;"
        + ";".join(f"{order},A,0,1" for order in range(10, 18))
    )
    assert run(
        "top_breaks_per_day",
        source + sold("1,A,1,0", DAY[1]),
        make_processed_rows("3,A,0,7"),
    ) == [
        (DAY[0], 1, 3, "A", 0, -7, 7 / 30),
        (DAY[0], 2, 2, "A", 2, 5, 5 / 30),
        (DAY[0], 3, None, "A", 1, 5, 5 / 30),
        (DAY[0], 4, 1, "A", 1, 5, 5 / 30),
        *((DAY[0], rank, rank + 5, "A", 0, 1, 1 / 30) for rank in range(5, 11)),
        (DAY[1], 1, 1, "A", 1, 0, None),
    ]


def test_product_variance_ranking(run):
    source = sold("1,A,1,5; 2,B,1,10; 3,,1,0; 4,A,1,1; 5,C,1,1")
    assert run(
        "product_variance_ranking",
        source,
        make_processed_rows("4,A,1,1; 5,C,1,1")
        + make_processed_rows("1,A,1,5", DAY[1]),
    ) == [
        (None, 1, 1, 1, 0, 0, 3, 1.0),
        ("A", 3, 2, 2, 0, 10, 1, 1.0),
        ("B", 1, 1, 1, 10, 10, 1, 1.0),
    ]


def test_period_close_rollup(run):
    march_31 = date(2024, 3, 31)
    source = (
        sold("1,A,,0.004", march_31) + sold("1,A,1,0.004") + sold("1,A,0,0.004", DAY[1])
    )
    march = (1, 0, 0, 0, 0, 0, 0, 0, 0)
    may = (0, 1, 1, 1, 2, -1, 0.01, 0, 0.01)
    assert run(
        "period_close_rollup",
        source,
        make_processed_rows("1,A,2,"),
        extract_deliveries=deliveries(march_31, MAY_27),
    ) == [
        ("all", None, 1, 1, 1, 1, 2, -1, 0.01, 0, 0.01),
        ("month", date(2024, 3, 1), *march),
        ("month", date(2024, 5, 1), *may),
        ("quarter", date(2024, 1, 1), *march),
        ("quarter", date(2024, 4, 1), *may),
    ]


def test_running_variance(run):
    assert run(
        "running_variance",
        sold("1,A,1,10"),
        make_processed_rows("1,A,1,10", DAY[7]) + make_processed_rows("2,A,5,5", None),
    ) == [
        (DAY[0], 1, 10, 1, 10, 10),
        *((day, 0, 0, 1, 10, 10) for day in DAY[1:7]),
        (DAY[7], -1, -10, 0, 0, -10),
    ]


def test_mismatch_streaks(run):
    source = sold("1,A,0,5") + sold("1,A,0,9", DAY[2]) + sold("1,A,,1", DAY[3])
    deliveries_with_gap = deliveries(*DAY[:2], *DAY[3:])
    result = run(
        "mismatch_streaks",
        source,
        make_processed_rows("1,A,0,5", DAY[1]),
        extract_deliveries=deliveries_with_gap,
    )
    assert result == [
        (DAY[0], DAY[1], 2, 0, 10, DAY[0]),
        (DAY[3], DAY[3], 1, 1, 1, DAY[3]),
    ]


def test_duplicate_loads(run):
    target = make_processed_rows("1,A,1,10; 9,A,1,1; 9,A,1,1") + make_processed_rows(
        "1,A,1,10; 1,A,1,10; ,,0,3; ,,,3; 8,A,1,1", at=HOUR[1]
    )
    assert run("duplicate_loads", sold("1,A,1,10; 1,A,1,10; ,,,3"), target) == [
        (MAY_27, HOUR[1], 5, 2, 1, 13)
    ]


def test_unsettled_rows_loaded(run):
    source = sold(
        "1,A,1,10,pending; 1,A,1,10,; 1,A,2,7,failed; 2,A,1,1; 2,A,1,1,pending; ,,,4,Settled"
    )
    assert run(
        "unsettled_rows_loaded", source, make_processed_rows("1,A,1,10; 2,A,1,1; ,,0,4")
    ) == [
        (MAY_27, None, None, "Settled", 0, 4, 0, -4),
        (MAY_27, 1, "A", "(null)|pending", 4, 27, -1, -10),
    ]


def test_status_breakdown(run):
    assert run(
        "status_breakdown",
        sold("1,A,1,1; 2,A,1,0.005,Settled; 3,A,,1, SETTLED; 4,A,1,1,; 5,A,1,1,void"),
    ) == [
        (MAY_27, "blank", 1, 0, 1, 1, 0.2),
        (MAY_27, "near_settled", 2, 2, 1, 1.01, 0.4),
        (MAY_27, "other", 1, 1, 1, 1, 0.2),
        (MAY_27, "settled", 1, 1, 1, 1, 0.2),
    ]


def test_miscoded_products(run):
    source = sold("1,007,1,5; 2,A,1,5; 3,A,1,5; 3,B,1,5; ,A,1,5") + sold(
        "1,007,2,6", DAY[1]
    )
    target = make_processed_rows(
        "1,7,1,5; 2,B,1,5; 3,C,1,5; ,B,1,5"
    ) + make_processed_rows("1,7,2,6", DAY[1])
    assert run("miscoded_products", source, target) == [
        ("007", "7", True, 2, 11, DAY[0], DAY[1]),
        ("A", "B", False, 1, 5, DAY[0], DAY[0]),
    ]


def test_multi_pass_matching(run):
    source = sold("1,A,1,1; 1,A,1,1; 2,A,1,2; 3,A,1,3; 4,A,,4") + sold(
        "2,A,1,2", DAY[1]
    )
    assert run(
        "multi_pass_matching",
        source,
        make_processed_rows("1,A,1,1; 3,B,1,3; 5,A,0,4")
        + make_processed_rows("2,A,1,2", None),
    ) == [
        ("source", DAY[0], 0, 1, 1),
        *(
            ("source", DAY[0], pass_number, 1, pass_number)
            for pass_number in (1, 2, 3, 4)
        ),
        ("source", DAY[1], 0, 1, 2),
        ("target", None, 2, 1, 2),
        *(("target", DAY[0], pass_number, 1, pass_number) for pass_number in (1, 3, 4)),
    ]


def test_undated_row_recovery(run):
    source = [row for day in DAY[:2] for row in sold("1,A,1,1; 2,A,1,1; ,A,1,1", day)]
    target = make_processed_rows(
        "1,A,1,1; 1,A,,2; 2,A,1,1; ,A,1,1", None
    ) + make_processed_rows("1,A,1,1", DAY[1])
    assert run("undated_row_recovery", source, target) == [
        (None, "A", 1, 1, 1, 0, None),
        (1, "A", 2, 1, 3, 1, DAY[0]),
        (2, "A", 1, 1, 1, 2, None),
    ]


def test_completeness_profile(run):
    source = sold("1,A,,1; 1,A,,1; 1,a,0,-1; ,,1,; 9,Z,1,1,pending")
    assert run(
        "completeness_profile", source, make_processed_rows("1,A,1,1", None)
    ) == [
        ("source", MAY_27, 4, 1, 1, 2, 1, 1, 1, 1, 2),
        ("target", None, 1, 0, 0, 0, 0, 0, 0, 1, 1),
    ]


def test_load_latency(run):
    source = (
        sold("1,A,1,1; 2,A,1,1; 3,A,1,1; 4,A,1,1; ,A,1,1")
        + sold("1,A,1,1", DAY[1])
        + sold("1,A,1,1", DAY[2])
    )
    target = [
        row
        for order, hour in [(1, 0), (2, 1), (2, 5), (3, 2)]
        for row in make_processed_rows(f"{order},A,9,9", at=HOUR[hour])
    ]
    assert run(
        "load_latency",
        source,
        target
        + make_processed_rows("1,A,1,1", DAY[2], HOUR[0] - timedelta(microseconds=1)),
    ) == [
        (DAY[0], 3, 1, 3600, 7200, 7200, 7200),
        (DAY[1], 0, 1, None, None, None, None),
        (DAY[2], 1, 0, -1, -1, -1, -1),
    ]


def test_status_history(run):
    assert run("status_history", **SLOW_DAY) == [
        (MAY_27, HOUR[0], HOUR[1], "error", None),
        (MAY_27, HOUR[1], HOUR[3], "mismatch", 6),
        (MAY_27, HOUR[3], None, "match", 0),
    ]


def test_load_impact(run):
    assert run("load_impact", **SLOW_DAY) == [
        (MAY_27, HOUR[1], 1, "error", "mismatch", 10, 6),
        (MAY_27, HOUR[2], 1, "mismatch", "mismatch", 6, 5),
        (MAY_27, HOUR[3], 1, "mismatch", "match", 5, 0),
    ]


def test_stale_answers(run):
    calls = [call(1, 1, "240527")] * 2 + [
        call(2, 9, 240527, HOUR[1]),
        call(3, 1, "240527", HOUR[3]),
        call(4, 1, None),
    ]
    result = run(
        "stale_answers",
        **SLOW_DAY,
        tool_calls=calls,
        chat_requests=[(1, 7, NEXT_MORNING, None)] * 2,
    )
    assert result == [
        (1, 7, MAY_27, "error", "match"),
        (2, None, MAY_27, "mismatch", "match"),
    ]


def test_tool_call_audit(run):
    texts = ["May 27 and 240528", None, "May 27", "hi"]
    requests = [
        (request_id, None, NEXT_MORNING, text)
        for request_id, text in enumerate(texts, 1)
    ]
    call_args = [
        (1, "240527"),
        (1, "240527"),
        (1, "24*"),
        (2, "240527"),
        (3, "240528"),
        (9, "240527"),
    ]
    calls = [call(call_id, *args) for call_id, args in enumerate(call_args)]
    assert run("tool_call_audit", chat_requests=requests * 2, tool_calls=calls * 2) == [
        (1, 2, 1, 1, 1, "missed"),
        (2, 0, 1, 0, 0, "extra"),
        (3, 1, 1, 0, 0, "wrong"),
        (4, 0, 0, 0, 0, "agree"),
    ]


def test_resent_extract_diff(run):
    files = landing(
        {
            "Sales_Out_240527.csv": [
                HEADER,
                '1,"A",settled,2.5,1',
                "2,A,settled,,1",
                "3,A,settled,?,1",
            ]
        }
    )
    assert run(
        "resent_extract_diff",
        sold("1,A,2.50,1; 1,A,2.5,1; 2,A,0,1") + sold("1,A,1,1", DAY[1]),
        **files,
    ) == [
        (MAY_27, 1, "A", "settled", 2.5, 1, 2, 1, "removed"),
        (MAY_27, 2, "A", "settled", None, 1, 0, 1, "added"),
        (MAY_27, 2, "A", "settled", 0, 1, 1, 0, "removed"),
    ]


def test_csv_inferred_types(run):
    files = landing(
        {
            "x.txt": ['a,"b",,d,e', "007,2147483648,NaN,1,", "-1,1,1e3,n/a"],
            "empty.csv": [None],
        }
    )
    assert run("csv_inferred_types", **files) == [
        ("x.txt", 1, "a", "int", 2, 0),
        ("x.txt", 2, "b", "bigint", 2, 0),
        ("x.txt", 3, None, "double", 2, 0),
        ("x.txt", 4, "d", "string", 2, 0),
        ("x.txt", 5, "e", "string", 0, 2),
    ]


def test_landing_folder_audit(run):
    files = {
        "Sales_Out_240230.csv": [HEADER],
        "Sales_Out_240527.csv": [
            HEADER.upper(),
            "1,A",
            " ",
            HEADER.upper(),
            '1,"A,B",settled,1,1',
            "1,A,x,1,1,more",
        ],
        "Sales_Out_240528.csv": [None],
        "Sales_Out_240529.csv": [HEADER],
        "sales_out_240527.csv": ["order_id,product_id,revenue", "1,A,1"],
    }
    assert run("landing_folder_audit", **landing(files)) == [
        ("Sales_Out_240230.csv", None, "invalid_date", "", 5, 0, 0, 0),
        ("Sales_Out_240527.csv", DAY[0], "ok", "", 5, 3, 1, 1),
        (
            "Sales_Out_240528.csv",
            DAY[1],
            "schema_mismatch",
            ",".join(sorted(HEADER.split(","))),
            0,
            0,
            0,
            0,
        ),
        ("Sales_Out_240529.csv", DAY[2], "header_only", "", 5, 0, 0, 0),
        (
            "sales_out_240527.csv",
            None,
            "foreign_name",
            "quantity,transaction_status",
            3,
            1,
            0,
            0,
        ),
    ]


def test_three_way_reconcile(run, caplog):
    files = {
        "Sales_Out_240527.csv": [
            HEADER,
            "1,A,settled,1,1",
            "2,A,settled,1,2",
            ",,settled,,2",
            "5,A,settled,1,1.004",
        ],
        "Sales_Out_240528.csv": [HEADER, "1,A,settled,?,1"],
        "Sales_Out_240529.csv": [HEADER, "1,A,settled,1,1"],
        "notes.txt": ["hello"],
    }
    archive = sold("1,A,1,1; 2,A,1,1; ,,0,1; 4,A,1,1; 5,A,1,1") + sold(
        "1,A,1,1", DAY[1]
    )
    target = make_processed_rows("2,A,1,1; ,,0,2; 4,A,2,2; 5,A,1,1")
    assert run(
        "three_way_reconcile",
        archive,
        target,
        extract_deliveries=deliveries(*DAY[:2]),
        **landing(files),
    ) == [
        (MAY_27, None, None, "archive_stale", 0, 0, 0, 1, 2, 2),
        (MAY_27, 1, "A", "load_fault", 1, 1, 0, 1, 1, 0),
        (MAY_27, 2, "A", "restated", 1, 1, 1, 1, 2, 1),
        (MAY_27, 4, "A", "all_differ", 1, 0, 2, 1, 0, 2),
    ]
    skip_reasons = dict(
        zip(list(files)[1:], ["unreadable", "not_delivered", "foreign_name"])
    )
    assert all(
        f"{name!r} is left out: {reason}" in caplog.messages
        for name, reason in skip_reasons.items()
    )


def test_three_way_reconcile_records_skipped_files_as_parquet_per_run(spark, tmp_path):
    folder = write_tables(tmp_path, **landing({"notes.txt": ["hello"]}))
    store = tmp_path / "store"
    for _ in range(2):
        JOBS["three_way_reconcile"](spark, folder, str(store))
    run_paths = list((store / "left_out").iterdir())
    assert len(run_paths) == 2
    assert all(
        to_sorted_tuples(spark.read.parquet(str(path)))
        == [("notes.txt", "foreign_name")]
        for path in run_paths
    )


def test_unmatched_reversals(run):
    source = sold("1,A,-1,-5; 2,A,-1,-5; 2,A,1,5; 3,A,-0.001,; ,A,-1,-1") + sold(
        "1,A,3,9; 3,A,,1", DAY[1]
    )
    assert run("unmatched_reversals", source) == [
        (1, "A", DAY[0], -1, 2, 4, True),
        (3, "A", DAY[0], -0.001, -0.001, 1, False),
    ]
