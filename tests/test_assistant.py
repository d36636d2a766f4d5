"""Tests for request parsing and answer generation. All chat turns, model replies, URLs and keys are synthetic."""

import io
import json
from datetime import date, datetime
from urllib.error import HTTPError

import pytest
from pyspark.errors import PythonException

from tests.builders import (
    MAY_27,
    make_processed_rows,
    create_catalog_table,
    delivered,
    make_df,
    sides,
    sold,
    write_extract,
)
from tests.compare import to_sorted_tuples
from tieout import answer_requests, day_payload
from tieout.models import chat_client
from tieout.models.chat import chat_answers
from tieout.models.chat_client import ChatEndpoint, RequestRejectedError
from tieout.operators.answers import ToolAnswers
from tieout.operators.questions import (
    extract_implied_days,
    extract_referenced_days,
    named_days,
    get_reconciliation_calls,
)

MONDAY = datetime(2024, 6, 3, 23, 59)

# (request text, explicit dates in a standard format, additional inferred dates)
PHRASES = [
    ("Please check May 27, 2024.", "2024-05-27", ""),
    ("check may 27th", "2024-05-27", ""),
    ("231025", "2023-10-25", ""),
    ("950102", "2095-01-02", ""),
    ("February 29, 2023", "", ""),
    ("ticket 1240527 and x240527", "", ""),
    ("May 27 2023-06-01", "2023-05-27 2023-06-01", ""),
    ("May 30 through June 2", "2024-05-30 2024-06-02", "2024-05-31 2024-06-01"),
    ("yesterday or last Monday", "", "2024-05-27 2024-06-02"),
    ("Jun 3, Sept. 4 and feb 29 2023", "", "2024-06-03 2024-09-04"),
    ("27 May 2023 and the 3rd of August", "", "2023-05-27 2024-08-03"),
    ("5/27/24, 12/1/2023 and 27/5/24", "", "2023-12-01 2024-05-27"),
    ("jan 30 through 2/1/24", "", "2024-01-30 2024-01-31 2024-02-01"),
    ("top 10 May 27", "2024-05-27", ""),
    ("2024-03-04 may be wrong", "2024-03-04", ""),
    ("the day before yesterday", "", "2024-06-01"),
    ("the top 10 may differ, and 3 may not", "", ""),
    ("from May 27 to May 30", "2024-05-27 2024-05-30", "2024-05-28 2024-05-29"),
    ("between 2024-02-28 and March 1", "2024-02-28 2024-03-01", "2024-02-29"),
    ("compare May 27 to May 30", "2024-05-27 2024-05-30", ""),
    ("May 27-30", "2024-05-27", "2024-05-28 2024-05-29 2024-05-30"),
    ("27\N{EN DASH}29 May 2023", "", "2023-05-27 2023-05-28 2023-05-29"),
    ("Dec 30 through Jan 2", "", "2023-12-30 2023-12-31 2024-01-01 2024-01-02"),
    ("Dec 31, 2020 - Jan 1", "", "2020-12-31 2021-01-01"),
    ("June 2 through May 30", "2024-05-30 2024-06-02", ""),
    ("today, 2024/05/27 or 3 days ago", "", "2024-05-27 2024-05-31 2024-06-03"),
    (
        "last week",
        "",
        "2024-05-27 2024-05-28 2024-05-29 2024-05-30 2024-05-31 2024-06-01 2024-06-02",
    ),
    ("this month", "", "2024-06-01 2024-06-02 2024-06-03"),
    ("the past 2 days", "", "2024-06-01 2024-06-02"),
]


def make_requests_df(spark, *texts):
    return make_df(
        spark,
        "chat_requests",
        [(request_id, None, MONDAY, text) for request_id, text in enumerate(texts)],
    )


def tool_calls(spark, *arguments):
    return make_df(
        spark,
        "tool_calls",
        [
            (n, n, MONDAY, "reconciliation_menu", text)
            for n, text in enumerate(arguments)
        ],
    )


@pytest.fixture(scope="module")
def found_days(spark):
    requests_df = make_requests_df(spark, *(text for text, *_ in PHRASES))
    return to_sorted_tuples(named_days(requests_df)), to_sorted_tuples(
        extract_referenced_days(requests_df)
    )


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("extracts")
    write_extract(folder, "240527", "1,A,settled,2,20")
    write_extract(folder, "240528", "1,A,settled,n/a,20")
    write_extract(folder, "230527")
    return str(folder), create_catalog_table(spark, make_processed_rows("1,A,1,10"))


@pytest.mark.parametrize(
    "number", range(len(PHRASES)), ids=[text for text, *_ in PHRASES]
)
def test_extracts_explicit_and_inferred_dates(found_days, number):
    _, explicit, inferred = PHRASES[number]
    named, referenced = (
        [str(day) for request_id, day in rows if request_id == number and day]
        for rows in found_days
    )
    assert (named, referenced) == (
        explicit.split(),
        sorted(explicit.split() + inferred.split()),
    )


def test_referenced_date_range_has_no_length_limit(spark):
    requests_df = make_requests_df(spark, "2023-01-01 through 2024-06-30")
    assert (
        extract_referenced_days(requests_df).count(),
        extract_implied_days(requests_df).count(),
    ) == (365 + 182, 0)


def test_rejects_arguments_that_close_enclosing_json_array(spark):
    suffixes = [
        '{"target_date":"end of the arguments"}]',
        '{"target_date":"end of the arguments"}',
        "{}",
    ]
    calls_df = tool_calls(
        spark, *(f'{{"target_date":"240527"}},{suffix}' for suffix in suffixes)
    )
    assert (
        to_sorted_tuples(get_reconciliation_calls(calls_df).select("token"))
        == [(None,)] * 3
    )


def test_duplicate_argument_key_resolves_to_either_value(spark):
    calls_df = get_reconciliation_calls(
        tool_calls(spark, '{"target_date": "240527", "target_date": 240528}')
    )
    assert calls_df.first().token in ("240527", "240528")


def test_answers_use_default_year_and_distinguish_malformed_from_missing_files(
    spark, shop
):
    requests_df = make_requests_df(
        spark, "May 27", "240527", "240528", "240529", "May 27, 1924"
    )
    answers = to_sorted_tuples(answer_requests(requests_df, *shop, default_year=2023))
    assert [status for _, _, status, _ in answers] == [
        "match",
        "mismatch",
        "error",
        "error",
        "error",
    ]
    phrases = [
        "**match**",
        "| 1 | A | 2.00 | 1.00 |",
        "malformed number",
        "hasn't arrived",
        "hasn't arrived",
    ]
    assert all(phrase in report for phrase, (*_, report) in zip(phrases, answers))


def test_fetches_stored_payload_by_call_id(spark, tmp_path):
    calls_df = tool_calls(
        spark,
        '{"target_date": "240527"}',
        '{"target_date": 240528}',
        '{"target_date": "24*"}',
        "{",
    )
    archive = *sides(
        spark, sold("1,A,2,20"), make_processed_rows("1,A,,10")
    ), delivered(spark, MAY_27)
    ToolAnswers(spark, str(tmp_path)).answer(calls_df, *archive)

    answer_store = ToolAnswers(spark, str(tmp_path))
    mismatch, missing, invalid, malformed = (
        json.loads(answer_store.payload(call_id)) for call_id in range(4)
    )
    assert [list(item.values()) for item in mismatch["mismatched_orders"]] == [
        [1, "A", 2, None, 20, 10]
    ]
    assert "date 240528. Details: the extract has not arrived" in missing["error"]
    assert "date 24*." in invalid["error"] and list(malformed) == ["error"]
    assert answer_store.payload(0, page=1) == answer_store.payload(0)
    with pytest.raises(KeyError):
        answer_store.payload(99)


def scripted_model(messages, tools):
    """Stub a language model with scripted responses."""
    question = messages[1]["content"]
    if "refused" in question or ("flaky" in question and not tools):
        raise RequestRejectedError("the conversation is too long")
    if not tools:
        return {
            "content": "In short: "
            + " / ".join(m["content"] for m in messages if m["role"] == "tool")
        }
    if "Feiertag" in question:
        calls = [
            ("reconciliation_menu", "240527"),
            ("reconciliation_menu", "24*"),
            ("list_files", "240528"),
        ]
        functions = [
            {"name": name, "arguments": json.dumps({"target_date": token})}
            for name, token in calls
        ]
        return {
            "content": None,
            "tool_calls": [{"id": "c", "function": function} for function in functions],
        }
    return {"content": "Hello!"}


def test_model_selects_dates_and_generates_answers_with_rule_based_fallback(
    spark, shop
):
    requests_df = make_requests_df(
        spark,
        "Stimmt der Feiertag?",
        "I am away on May 27",
        "refused: 230527?",
        "flaky Feiertag",
        None,
    )
    answers = to_sorted_tuples(
        chat_answers(requests_df.union(requests_df), *shop, scripted_model)
    )
    assert [(days, answered_by) for _, days, _, answered_by in answers] == [
        ("2024-05-27", "model"),
        ("", "model"),
        ("2023-05-27", "rules"),
        ("2024-05-27", "rules"),
        ("", "model"),
    ]
    invalid, mismatch = map(
        json.loads, answers[0][2].removeprefix("In short: ").split(" / ")
    )
    assert invalid["error"].startswith("Could not load source file for date 24*.")
    assert mismatch == json.loads(day_payload(spark, "240527", *shop))
    assert (
        answers[1][2] == "Hello!"
        and "**match**" in answers[2][2]
        and "**mismatch**" in answers[3][2]
    )


def test_model_can_paginate_all_mismatched_orders(spark, tmp_path):
    write_extract(
        tmp_path, "240527", *(f"{order_id},A,settled,2,2" for order_id in range(70))
    )
    table = create_catalog_table(
        spark,
        make_processed_rows(";".join(f"{order_id},A,1,1" for order_id in range(70))),
    )

    def paginating_model(messages, tools):
        pages = [
            json.loads(message["content"])
            for message in messages
            if message["role"] == "tool"
        ]
        if not tools:
            return {
                "content": json.dumps(
                    [
                        item["order_id"]
                        for page in pages
                        for item in page["mismatched_orders"]
                    ]
                )
            }
        arguments = json.dumps(
            {"target_date": "240527", "page": pages[-1]["page"] + 1 if pages else 1}
        )
        return {
            "tool_calls": [
                {"function": {"name": "reconciliation_menu", "arguments": arguments}}
            ]
        }

    answer = chat_answers(
        make_requests_df(spark, "list them all"), str(tmp_path), table, paginating_model
    ).first()
    assert (answer.business_dates, json.loads(answer.answer)) == (
        "2024-05-27",
        list(range(70)),
    )


def test_invalid_api_key_fails_job(spark, shop):
    def unauthorized_model(messages, tools):
        raise HTTPError("https://chat.example", 401, "made up", {}, None)

    with pytest.raises(PythonException, match="HTTP Error 401"):
        chat_answers(make_requests_df(spark, "240527"), *shop, unauthorized_model)


def test_model_is_called_once_per_distinct_question_and_step(spark, shop, tmp_path):
    log_path = tmp_path / "calls.log"

    def logging_model(messages, tools):
        with log_path.open("a") as file:
            file.write(f"{len(tools)} {messages[1]['content']}\n")
        return scripted_model(messages, tools)

    assert (
        chat_answers(
            make_requests_df(spark, "Feiertag", "Feiertag", "hi", "hi"),
            *shop,
            logging_model,
        ).count()
        == 4
    )
    assert sorted(log_path.read_text().splitlines()) == [
        "0 Feiertag",
        "1 Feiertag",
        "1 hi",
    ]


def test_falls_back_to_rules_when_no_model_is_configured(spark, shop):
    assert ChatEndpoint.from_session(spark) is None
    requests_df = make_requests_df(
        spark, "last monday and 27 May 2023", "hi", "Jan 1-3"
    )
    first, second, third = to_sorted_tuples(chat_answers(requests_df, *shop, None))
    assert (first[1], first[3]) == (f"{date(2023, 5, 27)},{MAY_27}", "rules")
    assert first[2].index("**match**") < first[2].index("**mismatch**") and second[
        2
    ].startswith("Which day")
    assert "hasn't arrived yet for 2024-01-01, 2024-01-02, 2024-01-03," in third[2]


def test_endpoint_retries_rate_limited_but_not_rejected_requests(
    spark, settings, monkeypatch
):
    sent_requests = []
    status_codes = [429, 200, 401, 413]

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        if (status_code := status_codes.pop(0)) != 200:
            raise HTTPError(request.full_url, status_code, "made up", {}, None)
        return io.BytesIO(b'{"choices": [{"message": {"content": "Hello!"}}]}')

    monkeypatch.setattr(chat_client, "urlopen", fake_urlopen)
    monkeypatch.setattr(chat_client, "sleep", lambda seconds: None)
    monkeypatch.setenv("TIEOUT_CHAT_KEY", "made-up-key")
    settings(
        {
            "spark.tieout.chat.url": "https://chat.example/v1/chat/completions",
            "spark.tieout.chat.model": "m",
        }
    )
    endpoint = ChatEndpoint.from_session(spark)
    messages = [{"role": "user", "content": "hi"}]

    assert endpoint(messages, []) == {"content": "Hello!"}
    assert json.loads(sent_requests[1].data) == {"model": "m", "messages": messages}
    assert sent_requests[1].get_header("Authorization") == "Bearer made-up-key"
    with pytest.raises(HTTPError):
        endpoint(messages, [])
    settings({"spark.tieout.chat.keyHeader": "api-key"})
    with pytest.raises(RequestRejectedError):
        ChatEndpoint.from_session(spark)(messages, [])
    assert len(sent_requests) == 4
    assert (
        sent_requests[3].get_header("Api-key"),
        sent_requests[3].get_header("Authorization"),
    ) == ("made-up-key", None)
