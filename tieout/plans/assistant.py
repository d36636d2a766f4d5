"""Jobs for serving and auditing the chat assistant."""

from pyspark.sql import DataFrame, SparkSession

from tieout.functions.dates import date_to_token
from tieout.models.chat import chat_answers
from tieout.models.chat_client import ChatEndpoint
from tieout.operators import answers, questions
from tieout.operators.entries import metric_column_names
from tieout.operators.timeline import find_stale_answers
from tieout.sales import DATE_COLUMN
from tieout.sources.scratch import create_scratch_folder
from tieout.sources.snapshot import lazy_landing_folder
from tieout.sources.tables import InputTables


def request_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the explicit dates in each request, with their date tokens."""
    days = questions.named_days(InputTables(spark, data_dir).read("chat_requests"))
    return days.withColumn("token", date_to_token(DATE_COLUMN))


def request_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve date ranges and relative dates ("yesterday", "last Monday") in each request to individual dates."""
    return questions.extract_implied_days(
        InputTables(spark, data_dir).read("chat_requests")
    )


def request_meant_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all dates each request references, including informal formats such as "Jun 3", "27 May" or "5/27/24"."""
    return questions.extract_referenced_days(
        InputTables(spark, data_dir).read("chat_requests")
    )


def request_json_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each tool call's arguments and resolve them to a date and its extract file."""
    tables = InputTables(spark, data_dir)
    return questions.resolve_calls(
        tables.read("tool_calls"), tables.read("landing_files")
    )


def answer_tool_calls(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute the result of every logged tool call and make its JSON response available in the store."""
    tables = InputTables(spark, data_dir)
    answer_store = answers.ToolAnswers(
        spark, store or create_scratch_folder(spark, "tool-answers")
    )
    results = answer_store.answer(tables.read("tool_calls"), *tables.archive())
    return results.select(
        "call_id",
        "request_id",
        DATE_COLUMN,
        "status",
        "error_kind",
        *metric_column_names()
    )


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a status and report for every date named in each request, using the landing folder's extracts."""
    tables = InputTables(spark, data_dir)
    target_table = tables.in_catalog("processed_rows")
    return answers.answer_requests(
        tables.read("chat_requests"), lazy_landing_folder(tables), target_table
    )


def model_chat_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each request with the session's configured language model, or with rules and templates if none is set."""
    tables = InputTables(spark, data_dir)
    target_table = tables.in_catalog("processed_rows")
    endpoint = ChatEndpoint.from_session(spark)
    return chat_answers(
        tables.read("chat_requests"),
        lazy_landing_folder(tables),
        target_table,
        endpoint,
    )


def tool_call_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the model reconciled the dates named in each request."""
    tables = InputTables(spark, data_dir)
    return questions.audit_calls(
        tables.read("chat_requests"), tables.read("tool_calls")
    )


def stale_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find answers invalidated by later deliveries or loads, and the users to notify."""
    tables = InputTables(spark, data_dir)
    return find_stale_answers(
        tables.read("tool_calls"), tables.read("chat_requests"), *tables.archive()
    )
