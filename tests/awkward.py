"""Small input tables that cover the edge cases the table formats allow.

Keys, amounts and timestamps have low cardinality, so ties, nulls and collisions are common. All data is synthetic,
including the chat messages, tool arguments and corrupted lines.
"""

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from tests.builders import HEADER

# Non-contiguous dates around a daylight saving time transition, a month end and a quarter end.
DAYS_BY_MONTH = {3: (8, 9, 10, 31), 4: (1, 29, 30), 5: (1, 2, 27), 6: (1, 2)}
DAYS = [date(2024, month, day) for month, days in DAYS_BY_MONTH.items() for day in days]
ORDERS = [None, 12, 21, 13, 11, 112, 121, -2, 0, 2**63 - 1]
PRODUCTS = [None, "", "A", "a", " A ", "007", "7", "B,1", "É", "é", "😀", "ｚ", "x|y"]
STATUSES = ["settled"] * 14 + [
    None,
    "",
    " ",
    "Settled",
    " settled ",
    "pending",
    "réglé",
    "(null)x",
    "ſettled",
]
AMOUNTS = [
    None,
    *map(Decimal, "0 1 1 1 1 2 2 -1 0.004 0.005 -0.005 1.005 100 12.34".split()),
]
MAX_AMOUNT = Decimal("9" * 22 + ".999999")
DELAYS = [
    timedelta(hours=h, microseconds=us)
    for h in (0, 0, 2.5, 6, 24, 30, 48, 800)
    for us in (0, 0, 1, -1)
]

TEXTS = [
    None,
    "",
    "what can you do?",
    "May 27, 2024",
    "MAY  27TH and may 27 and 240527",
    "march 9st 2024,2024-03-10;240308",
    "February 29, 2023 or February 30 or 2024-13-01 or 241301",
    "February 29",
    "xMay 27 May 27x 1240527 2024-05-271 a240527 May 277",
    "é240501é _240502_ May\t27 May\n1",
    "May 27, 1999 and May 1, 2124 and May 2 1045",
    "May 27, 20245",
    "May 27 2024-06-01",
    "May 27,2023 Jun 3 27 June 2024 5/27/24 ٢٤٠٥٢٧",
    "April 29 through May 2 THROUGH 240504",
    "May 2 through April 29; 2024-01-01 through 2025-01-02; February 30 through March 3",
    "2023-01-01  through  2024-01-02",
    "yesterday, Yesterdays, last monday, LAST  Sunday, blast friday, last fri",
    "last monday last tuesday last wednesday last thursday last friday last saturday last sunday",
    "log line\n" * 2000 + "950102 and June 2",
]
ARGUMENTS = [
    None,
    "",
    "{}",
    "240527",
    '{"target_date": 240527}',
    '{"target_date": 240527.0}',
    '{"target_date": "240527 "}',
    '{"target_date": "240527\\n"}',
    '{"target_date": "2405*"}',
    '{"target_date": "../240527"}',
    '{"target_date": "240230"}',
    '{"target_date": "950102"}',
    '{"target_date": ""}',
    '{"target_date": null}',
    '{"target_date": true}',
    '{"target_date": "true"}',
    '{"target_date": ["240527"]}',
    '{"target_date": {"target_date": "240527"}}',
    '{"Target_Date": "240527"}',
    '{"options": {"target_date": "240527"}}',
    '[{"target_date": "240527"}]',
    "{'target_date': '240527'}",
    '{"target_date": "240527"',
    '{"target_date": "240527"} thanks',
    '{"target_date": "240527"}]',
    '{"target_date": "240527"},{"target_date": "240501"}',
    ' {"a": 1, "a": [2], "target\\u005fdate": "24\\u0030527"}\n',
]

FILES = {
    "Sales_Out_240527.csv": "note,REVENUE,Quantity,transaction_status,product_id,order_id,revenue",
    "Sales_Out_240308.csv": "\N{BYTE ORDER MARK}" + HEADER,
    "Sales_Out_240309.csv": '"order_id","product_id",,"transaction_status","quantity","revenue","a,b"',
    "Sales_Out_240310.csv": HEADER,
    "Sales_Out_240331.csv": HEADER,
    "Sales_Out_240401.csv": HEADER.replace(",", ";"),
    "Sales_Out_240429.csv": HEADER.replace(",revenue", ", revenue"),
    "Sales_Out_240430.csv": None,
    "Sales_Out_240502.csv": "",
    "Sales_Out_240704.csv": HEADER,
    "Sales_Out_990527.csv": HEADER,
    **dict.fromkeys(
        ["Sales_Out_240230.csv", "sales_out_240601.csv", "Sales_Out_240602.csv.gz"],
        HEADER,
    ),
    **dict.fromkeys(
        [
            "_SUCCESS",
            ".hidden",
            "../up.csv",
            "a [1]*{x}:é%20+.csv",
            "copy (2).csv",
            "%%x%%",
        ],
        HEADER,
    ),
}
HEADER_ONLY_FILE = "Sales_Out_240501.csv"
MALFORMED_FILE = "Sales_Out_240331.csv"
EDGE_CASE_NUMBERS = ["NaN", '""', '"2.50"', "-0", "0" * 21 + "7", str(MAX_AMOUNT)]
MALFORMED_NUMBERS = [
    "n/a",
    "$4.20",
    " 1",
    "+1",
    "1.",
    ".5",
    "1e3",
    "nan",
    "1.0000001",
    "9" * 23,
    "٣",
    "\t",
]


def tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    source = [
        _generate_sale(rng, day)
        for day in DAYS[:-1]
        for _ in range(rng.choice((3, 50, 90)))
    ]
    source += rng.sample(source, 40)
    source += [
        (5, "big", "settled", MAX_AMOUNT, MAX_AMOUNT, DAYS[1], _after(rng, DAYS[1]))
    ] * 3
    source += [(6, "A", "pending", None, None, date(2024, 7, 9), _after(rng, DAYS[0]))]
    target = [row for sale in source for row in _simulate_load(rng, sale)]
    deliveries = [
        (day, _after(rng, day)) for day in [*DAYS[:4], *DAYS[5:], date(2024, 2, 28)]
    ]
    prices = [
        None,
        float("nan"),
        float("inf"),
        1e22,
        -1e22,
        9e21,
        0.0,
        0.1,
        0.2,
        1.005,
        0.0049995,
        0.0049994,
    ]
    return {
        "extract_rows": source,
        "processed_rows": target,
        "extract_deliveries": deliveries,
        **_generate_landing_tables(rng, source),
        **_generate_chat_tables(rng),
        "lineitem": [(rng.randrange(60), rng.choice(prices)) for _ in range(100)],
        "orders": [(key, rng.choice(prices)) for key in range(10, 70)],
    }


def _after(rng: Random, day: date) -> datetime:
    return datetime.combine(day + timedelta(days=1), time()) + rng.choice(DELAYS)


def _generate_sale(rng: Random, day: date) -> tuple:
    order_id = rng.choice(ORDERS)
    product_id = rng.choice(PRODUCTS + ["A"] * 8)
    if rng.random() < 0.3:
        order_id = rng.randrange(100, 140)
        quantity = Decimal(1)
        revenue = Decimal(2)
    else:
        quantity, revenue = rng.choices(AMOUNTS, k=2)
    return (
        order_id,
        product_id,
        rng.choice(STATUSES),
        quantity,
        revenue,
        day,
        _after(rng, day),
    )


def _simulate_load(rng: Random, sale: tuple) -> list[tuple]:
    """Return the processed rows for one extract row, injecting random load faults on all but two dates."""
    order_id, product_id, status, quantity, revenue, day, received_at = sale
    row = dict(
        order=order_id, product=product_id, quantity=quantity, revenue=revenue, day=day
    )
    faults = [
        [],
        [{}, {}],
        [{}, {}, {}],
        [{"day": None}],
        [{"day": day + timedelta(days=rng.choice((-8, -7, -1, 1, 7, 8)))}],
        [{"day": day - timedelta(days=2)}, {"day": day + timedelta(days=2)}],
        [{"order": rng.choice([*ORDERS, *range(100, 140, 3)])}],
        [{"product": rng.choice(PRODUCTS)}],
        [{"quantity": rng.choice(AMOUNTS)}],
        [{"revenue": rng.choice(AMOUNTS)}],
        [{"quantity": quantity and -quantity, "revenue": revenue and -revenue}],
        [{}, {}, {"quantity": quantity and -quantity, "revenue": revenue and -revenue}],
    ]
    inject_fault = day not in (DAYS[3], DAYS[10]) and rng.random() < 0.5
    overrides = rng.choice(faults) if inject_fault else [{}] * (status == "settled")
    return [
        (*(row | override).values(), received_at + rng.choice(DELAYS))
        for override in overrides
    ]


def _generate_landing_tables(
    rng: Random, source: list[tuple]
) -> dict[str, list[tuple]]:
    lines = [
        ("not listed.csv", "1,A,settled,1,1"),
        (HEADER_ONLY_FILE, HEADER),
        (HEADER_ONLY_FILE, "  "),
    ]
    for name, header in FILES.items():
        columns = [
            column.strip('"\N{BYTE ORDER MARK}').lower()
            for column in (header or HEADER).split(",")
        ]
        sales = [
            sale
            for sale in source
            if f"{sale[5]:%y%m%d}" in name and rng.random() < 0.9
        ] or source[:4]
        for sale in sales:
            values = {
                column: _format_csv_field(value)
                for column, value in zip(HEADER.split(","), sale)
            }
            if rng.random() < 0.15:
                values[rng.choice(("quantity", "revenue"))] = rng.choice(
                    EDGE_CASE_NUMBERS
                )
            if rng.random() < 0.6 and (sale[2] != "settled" or name == MALFORMED_FILE):
                values[rng.choice(("order_id", "quantity", "revenue"))] = rng.choice(
                    MALFORMED_NUMBERS
                )
            fields = [
                values.pop(column, rng.choice(("1", "-2147483648", "+7")))
                for column in columns
            ]
            lines.append(
                (
                    name,
                    ",".join(
                        (fields + ["surplus"])[
                            : rng.choice((2, 4, -1, -1, -1, -1, None))
                        ]
                    ),
                )
            )
        lines += [
            (name, text) for text in ("", "   ", header or "", ",,,,", lines[-1][1])
        ]
    lines += [
        (MALFORMED_FILE, text)
        for text in (
            f"{2**63},A,settled,1,1",
            "NaN,A,settled,1,1",
            "\t",
            HEADER.upper(),
        )
    ]
    rng.shuffle(lines)
    files = FILES | {HEADER_ONLY_FILE: HEADER}
    return {
        "landing_files": [
            (name, _after(rng, rng.choice(DAYS)), header)
            for name, header in files.items()
        ],
        "landing_lines": [(index - 50, *line) for index, line in enumerate(lines)],
    }


def _format_csv_field(value: object) -> str:
    text = "" if value is None else str(value)
    return f'"{text}"' if "," in text else text


def _generate_chat_tables(rng: Random) -> dict[str, list[tuple]]:
    requests = [
        (request_id, rng.choice((None, 1, 2)), _after(rng, rng.choice(DAYS)), text)
        for request_id, text in enumerate(TEXTS * 3)
    ]
    valid_arguments = [(f'{{"target_date": "{day:%y%m%d}"}}', day) for day in DAYS * 8]
    calls = [
        (
            call_id,
            rng.randrange(len(requests) + 5),
            _after(rng, day),
            "reconciliation_menu",
            arguments,
        )
        for call_id, (arguments, day) in enumerate(
            valid_arguments + [(text, DAYS[9]) for text in ARGUMENTS]
        )
    ]
    calls.append(
        (
            -1,
            0,
            _after(rng, DAYS[0]),
            "Reconciliation_Menu",
            '{"target_date": "240101"}',
        )
    )
    return {
        "chat_requests": requests + rng.sample(requests, 9),
        "tool_calls": calls + rng.sample(calls, 20),
    }
