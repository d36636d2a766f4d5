"""Answer a log of chat questions in batch.

An LLM reads each distinct question and calls the reconciliation tool. Spark executes all tool calls as a batch and
returns JSON results, and the model then requests more pages or summarizes them. Model calls run on the executors
and their results are materialized, so downstream steps don't repeat them.

If no model is configured, or it rejects a question or returns no answer, the job falls back to rule-based date
parsing and answers with the daily reports. ``answered_by`` records which path was used. Connection and
authentication errors fail the job.
"""

import json
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.conventions import TOOL_ARGUMENT, TOOL_NAME
from tieout.functions.casual_dates import parse_all_dates
from tieout.functions.dates import has_date_token
from tieout.functions.text import concat_ordered
from tieout.models.chat_client import ChatModel, Message
from tieout.models.chat_tool import TOOL_DEFINITION, ReconciliationTool, call_of
from tieout.operators.answers import build_report_lookup
from tieout.operators.folder import reconcile_folder
from tieout.operators.joins import collect_days, join_per_key, join_to_aggregate
from tieout.operators.payloads import PAGE_ARGUMENT
from tieout.operators.questions import DEFAULT_YEAR
from tieout.operators.reports import NO_DATE_REPLY, missing_files_report
from tieout.sales import DATE_COLUMN
from tieout.sources.landing import Folder
from tieout.sources.scratch import materialize, materialize_result

SYSTEM_PROMPT = (
    "You help a finance team check whether each day's sales extract agrees with the processed table. "
    "Today is {today}; a date without a year lies in {year}. Call the tool once for every day that the user "
    "wants checked, and not at all if they want none. Fetch further pages only if the question needs them. Then sum "
    "up the results briefly in the user's language, keep every figure exactly as given, show mismatched orders as a "
    "small table, and say so if a day's file has not arrived yet."
)
MAX_CONCURRENT_CALLS_PER_TASK = 8

_REPLY_SCHEMA = "content string, tool_calls array<struct<function: struct<name: string, arguments: string>>>"
_TOOL_RESULTS_TYPE = f"array<struct<call: struct<token: string, page_no: bigint>, {DATE_COLUMN}: date, payload: string>>"
_QUESTION_COLUMNS = ["question_id", "today", "text"]


def chat_answers(
    requests: DataFrame,
    folder: Folder,
    table: str,
    model: ChatModel | None,
    default_year: int = DEFAULT_YEAR,
) -> DataFrame:
    """Return one row per request with its reconciled ``business_dates``, ``answer`` and ``answered_by``."""
    keyed_requests = requests.select(
        "request_id", F.col("asked_at").cast("date").alias("today"), "text"
    ).fillna("", "text")
    keyed_requests = keyed_requests.withColumn(
        "question_id", F.sha2(F.concat_ws(" ", "today", "text"), 256)
    )
    questions = keyed_requests.select(_QUESTION_COLUMNS).dropDuplicates(["question_id"])
    parsed_dates = parse_all_dates(F.col("text"), F.col("today"), default_year)

    def build_answers() -> DataFrame:
        if model is None:
            return _answer_with_rules(questions, parsed_dates, folder, table)
        conversations = _run_conversations(
            questions, model, ReconciliationTool(folder, table), default_year
        )
        tool_dates = F.sort_array(
            F.array_distinct(F.array_compact(F.col("results")[DATE_COLUMN]))
        )
        reply_text = F.col("reply.content")
        model_answers = conversations.where(reply_text.isNotNull()).select(
            _answer_columns(tool_dates, reply_text, "model")
        )
        dates = F.when(F.array_size("results") > 0, tool_dates).otherwise(parsed_dates)
        return model_answers.unionByName(
            _answer_with_rules(
                conversations.where(reply_text.isNull()), dates, folder, table
            )
        )

    answers = materialize_result(requests.sparkSession, build_answers)
    return join_to_aggregate(
        keyed_requests.select("request_id", "question_id").distinct(),
        answers,
        ["question_id"],
    ).drop("question_id")


def _answer_columns(dates: Column, text: Column, answered_by: str) -> list[Column]:
    business_dates = F.array_join(dates.cast("array<string>"), ",").alias(
        "business_dates"
    )
    return [
        F.col("question_id"),
        business_dates,
        text.alias("answer"),
        F.lit(answered_by).alias("answered_by"),
    ]


def _answer_with_rules(
    questions: DataFrame, dates: Column, folder: Folder, table: str
) -> DataFrame:
    """Answer with a report for each date that has an extract, and list the other dates as missing.

    The number of reports per answer is therefore bounded by the folder's contents.
    """
    requested = materialize(
        questions.select("question_id", F.explode_outer(dates).alias(DATE_COLUMN))
    )
    result = reconcile_folder(
        requested.sparkSession,
        folder,
        table,
        collect_days(requested.where(has_date_token(DATE_COLUMN))),
    )
    question_reports = (
        join_per_key(requested, build_report_lookup(result), [DATE_COLUMN], "left")
        .groupBy("question_id")
        .agg(
            F.sort_array(F.collect_list(DATE_COLUMN)).alias("days"),
            F.sort_array(
                F.collect_list(F.when(F.isnull("report"), F.col(DATE_COLUMN)))
            ).alias("missing"),
            F.nullif(
                concat_ordered(F.col("report"), F.col(DATE_COLUMN), "\n\n"), F.lit("")
            ).alias("reports"),
        )
    )
    notice = F.when(F.array_size("missing") > 0, missing_files_report(F.col("missing")))
    text = F.concat_ws(
        "\n\n", "reports", notice.when(F.array_size("days") == 0, NO_DATE_REPLY)
    )
    return question_reports.select(_answer_columns(F.col("days"), text, "rules"))


def _run_conversations(
    questions: DataFrame, model: ChatModel, tool: ReconciliationTool, default_year: int
) -> DataFrame:
    """Run the tool-calling loop and return each question with its tool ``results`` and the model's final ``reply``.

    The tool is available on the first turn and after any result that has more pages. Duplicate tool calls are
    ignored, so every conversation terminates.
    """
    turns = questions.withColumns(
        {"results": F.array().cast(_TOOL_RESULTS_TYPE), "may_call": F.lit(True)}
    )
    completed = []
    function_calls = F.filter(
        F.col("reply.tool_calls.function"),
        lambda function: function["name"] == TOOL_NAME,
    )
    new_calls = F.array_except(
        F.transform(function_calls["arguments"], call_of), F.col("results")["call"]
    )
    should_continue = F.col("may_call") & (F.array_size("calls") > 0).eqNullSafe(True)
    while True:
        replies = materialize(_with_model_reply(turns, model, default_year)).withColumn(
            "calls", new_calls
        )
        completed.append(replies.where(~should_continue))
        pending = replies.where(should_continue)
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, completed)
        result = F.struct(
            F.struct("token", "page_no").alias("call"), DATE_COLUMN, "payload"
        )
        tool_results = (
            tool.answer(pending.select("question_id", F.inline("calls")))
            .groupBy("question_id")
            .agg(
                F.sort_array(F.collect_list(result)).alias("latest"),
                F.bool_or(F.col("page_no").between(1, F.col("page_count") - 1)).alias(
                    "may_call"
                ),
            )
        )
        with_results = pending.drop("may_call").join(tool_results, "question_id")
        turns = with_results.select(
            *_QUESTION_COLUMNS,
            F.concat("results", "latest").alias("results"),
            "may_call",
        )


def _build_messages(turn: dict, default_year: int) -> list[Message]:
    messages = [
        {
            "role": "system",
            "content": SYSTEM_PROMPT.format(today=turn["today"], year=default_year),
        },
        {"role": "user", "content": turn["text"]},
    ]
    for i, result in enumerate(turn["results"]):
        arguments = {
            TOOL_ARGUMENT: result["call"].get("token"),
            PAGE_ARGUMENT: result["call"]["page_no"],
        }
        function = {"name": TOOL_NAME, "arguments": json.dumps(arguments)}
        call = {"id": f"call_{i}", "type": "function", "function": function}
        messages.append({"role": "assistant", "content": None, "tool_calls": [call]})
        messages.append(
            {"role": "tool", "tool_call_id": call["id"], "content": result["payload"]}
        )
    return messages


def _with_model_reply(
    turns: DataFrame, model: ChatModel, default_year: int
) -> DataFrame:
    """Add the model's ``reply`` to each turn, or null if the request is rejected or the response can't be parsed."""
    # Model latency dominates, so repartition across all cores regardless of data size.
    repartitioned = turns.repartition(
        turns.sparkSession.sparkContext.defaultParallelism, "question_id"
    )
    turn_json = F.to_json(F.struct("today", "text", "results", "may_call"))
    return repartitioned.withColumn(
        "reply",
        F.from_json(_make_chat_udf(model, default_year)(turn_json), _REPLY_SCHEMA),
    )


def _make_chat_udf(model: ChatModel, default_year: int) -> Callable[[Column], Column]:
    def call_model(turn_json: str) -> str | None:
        turn = json.loads(turn_json)
        messages = _build_messages(turn, default_year)
        try:
            return json.dumps(
                model(messages, [TOOL_DEFINITION] if turn["may_call"] else [])
            )
        except (ValueError, LookupError) as error:
            logging.getLogger(__name__).warning(
                "the model gave no answer, so the rules do: %r", error
            )
            return None

    @F.pandas_udf("string")
    def call_model_batch(turns: pd.Series) -> pd.Series:
        with ThreadPoolExecutor(MAX_CONCURRENT_CALLS_PER_TASK) as pool:
            return pd.Series(list(pool.map(call_model, turns)), dtype=object)

    return call_model_batch.asNondeterministic()
