"""Extract the dates referenced in user requests and in the assistant's tool calls.

Both logs may contain duplicate rows. Deduplication runs after the text is parsed, so that only ids and dates
are shuffled, never the messages.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.conventions import TOOL_NAME
from tieout.functions import written_dates
from tieout.functions.casual_dates import parse_all_dates
from tieout.functions.dates import (
    extract_name_to_date,
    date_to_extract_name,
    token_to_date,
)
from tieout.functions.text import evaluate_once
from tieout.functions.tool_arguments import extract_date_argument
from tieout.operators.joins import broadcast_days
from tieout.operators.totals import INVALID_DATE, MISSING_FILE
from tieout.sales import DATE_COLUMN

DEFAULT_YEAR = 2024


def named_days(requests: DataFrame, default_year: int = DEFAULT_YEAR) -> DataFrame:
    """Return one row per request and explicit date in its text, or one row with a null date if it has none."""
    dates = written_dates.parse_single_dates(F.col("text"), default_year)
    return requests.select(
        "request_id", F.explode_outer(dates).alias(DATE_COLUMN)
    ).distinct()


def extract_implied_days(
    requests: DataFrame, default_year: int = DEFAULT_YEAR, max_range_days: int = 366
) -> DataFrame:
    """Expand date ranges and phrases relative to ``asked_at`` into one row per request, ``form`` and date.

    A range that ends more than ``max_range_days`` days after its start is treated as a typo.
    """
    text = F.col("text")
    request_date = F.col("asked_at").cast("date")
    dates_by_form = {
        "range": written_dates.parse_date_ranges(text, default_year, max_range_days),
        "yesterday": written_dates.parse_yesterday(text, request_date),
        "weekday": written_dates.parse_last_weekdays(text, request_date),
    }
    unpivoted = requests.withColumns(dates_by_form).unpivot(
        "request_id", list(dates_by_form), "form", "days"
    )
    return unpivoted.select(
        "request_id", "form", F.explode("days").alias(DATE_COLUMN)
    ).distinct()


def extract_referenced_days(
    requests: DataFrame, default_year: int = DEFAULT_YEAR
) -> DataFrame:
    """Return one row per request and date referenced in any supported format, including informal ones."""
    dates = parse_all_dates(F.col("text"), F.col("asked_at").cast("date"), default_year)
    return requests.select("request_id", F.explode(dates).alias(DATE_COLUMN)).distinct()


def get_reconciliation_calls(tool_calls: DataFrame) -> DataFrame:
    """Return logged reconciliation tool calls, including duplicates, with their ``token`` and its parsed date."""
    date_token = extract_date_argument(F.col("arguments"))
    return (
        tool_calls.filter(F.col("tool_name") == TOOL_NAME)
        .select(
            "call_id",
            "request_id",
            "called_at",
            evaluate_once(date_token).alias("token"),
        )
        .withColumn(DATE_COLUMN, token_to_date(F.col("token")))
    )


def resolve_calls(tool_calls: DataFrame, files: DataFrame) -> DataFrame:
    """Return each call's token, date and extract file name, with a ``verdict`` on whether it is in ``files``."""
    calls = (
        get_reconciliation_calls(tool_calls)
        .select("call_id", "token", DATE_COLUMN)
        .distinct()
    )
    extracts = files.select(
        extract_name_to_date(F.col("file_name")).alias(DATE_COLUMN),
        F.lit(True).alias("found"),
    ).dropna()
    verdict = (
        F.when(F.isnull("token"), "no_token")
        .when(F.isnull(DATE_COLUMN), INVALID_DATE)
        .when(F.isnull("found"), MISSING_FILE)
        .otherwise("found")
    )
    resolved = calls.join(broadcast_days(extracts), DATE_COLUMN, "left").withColumn(
        "file_name", date_to_extract_name(DATE_COLUMN)
    )
    return resolved.select(
        "call_id", "token", DATE_COLUMN, "file_name", verdict.alias("verdict")
    )


def audit_calls(
    requests: DataFrame, tool_calls: DataFrame, default_year: int = DEFAULT_YEAR
) -> DataFrame:
    """For each request, compare the dates the model reconciled with the explicit dates in the request text."""
    mentions = named_days(requests, default_year).withColumn("named", F.lit(True))
    calls = (
        get_reconciliation_calls(tool_calls)
        .select("call_id", "request_id", DATE_COLUMN)
        .distinct()
    )
    per_day = (
        mentions.unionByName(calls, allowMissingColumns=True)
        .groupBy("request_id", DATE_COLUMN)
        .agg(F.bool_or("named").alias("named"), F.count("call_id").alias("calls"))
    )
    is_named = F.col("named") & F.isnotnull(DATE_COLUMN)
    is_called = (F.col("calls") > 0) & F.isnotnull(DATE_COLUMN)
    per_request = per_day.groupBy("request_id").agg(
        F.bool_or("named").alias("known"),
        F.count_if(is_named).alias("named_days"),
        F.count_if(is_called).alias("called_days"),
        F.count_if(is_named & is_called).alias("shared_days"),
        F.sum(F.when(F.isnull(DATE_COLUMN), F.col("calls")).otherwise(0)).alias(
            "bad_calls"
        ),
    )
    all_called = F.expr("shared_days = named_days")
    all_named = F.expr("shared_days = called_days")
    verdict = (
        F.when(all_called & all_named, "agree")
        .when(all_named, "missed")
        .when(all_called, "extra")
    )
    return (
        per_request.filter("known")
        .drop("known")
        .withColumn("verdict", verdict.otherwise("wrong"))
    )
