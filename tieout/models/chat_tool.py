"""The reconciliation tool definition exposed to the LLM, and batch execution of its tool calls."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.conventions import TOOL_ARGUMENT, TOOL_NAME
from tieout.functions.dates import token_to_date
from tieout.functions.tool_arguments import extract_date_argument
from tieout.operators.folder import reconcile_folder
from tieout.operators.joins import collect_days
from tieout.operators.payloads import PAGE_ARGUMENT, paginate_items, with_paged_payloads
from tieout.operators.totals import with_day_results
from tieout.sales import DATE_COLUMN
from tieout.sources.landing import Folder
from tieout.sources.scratch import materialize

ITEMS_PER_CALL = 50

TOOL_DEFINITION = {
    "type": "function",
    "function": {
        "name": TOOL_NAME,
        "description": "Reconcile one business day and report its totals, variances and differing orders.",
        "parameters": {
            "type": "object",
            "properties": {
                TOOL_ARGUMENT: {
                    "type": "string",
                    "description": "The day as six digits, yyMMdd.",
                },
                PAGE_ARGUMENT: {
                    "type": "integer",
                    "description": "Which page of a long list of orders, from 1.",
                },
            },
            "required": [TOOL_ARGUMENT],
        },
    },
}


def call_of(arguments: Column) -> Column:
    """Parse a tool call's JSON arguments into a date ``token`` (possibly invalid) and a ``page_no``."""
    page = F.get_json_object(arguments, f"$.{PAGE_ARGUMENT}").try_cast("bigint")
    return F.struct(
        extract_date_argument(arguments).alias("token"),
        F.coalesce(page, F.lit(1)).alias("page_no"),
    )


class ReconciliationTool:
    """Executes tool calls against a landing folder and a table.

    Each date is reconciled once and cached, so all of its pages come from the same snapshot.
    """

    def __init__(self, folder: Folder, table: str) -> None:
        self._folder, self._table = folder, table
        self._days: set[date] = set()
        self._results: list[tuple[DataFrame, DataFrame]] = []

    def answer(self, calls: DataFrame) -> DataFrame:
        """Add the business date, ``page_count`` and JSON ``payload`` to rows with a ``token`` and a ``page_no``."""
        calls = materialize(
            calls.withColumn(DATE_COLUMN, token_to_date(F.col("token")))
        )
        new_days = set(collect_days(calls)) - self._days
        if new_days or not self._results:
            result = reconcile_folder(
                calls.sparkSession, self._folder, self._table, new_days
            )
            self._results.append(
                (
                    result.summary,
                    materialize(paginate_items(result.items, ITEMS_PER_CALL)),
                )
            )
            self._days |= new_days
        summary, pages = (
            reduce(DataFrame.unionByName, dfs) for dfs in zip(*self._results)
        )
        responses = with_paged_payloads(
            with_day_results(calls, summary), pages, F.col("token")
        )
        return responses.select(*calls.columns, "page_count", "payload")
