"""Build the JSON payloads for the chat assistant: an error, a match, or a mismatch with its items."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.conventions import (
    LOAD_ERROR_MESSAGE,
    MATCH_MESSAGE,
    MISMATCH_ITEM_KEYS,
    MISMATCH_KEYS,
    MISMATCH_LIST_KEY,
)
from tieout.functions.amounts import zero_if_null
from tieout.functions.dates import date_to_token
from tieout.functions.text import concat_ordered
from tieout.operators.joins import broadcast_days, join_to_aggregate
from tieout.operators.running import with_running_totals
from tieout.operators.totals import ERROR, MATCH, has_status
from tieout.sales import DATE_COLUMN, KEYS

PAGE_ITEMS = 1000
PAGE_ARGUMENT = "page"


def paginate_items(items: DataFrame, page_items: int = PAGE_ITEMS) -> DataFrame:
    """Paginate each day's items in key order. ``records`` is a JSON array of ``item_count`` objects.

    No single task has to sort or hold a whole day, so this scales to mismatch lists of any length.
    """
    numbered = with_running_totals(
        items.withColumn("item", F.lit(1)), [DATE_COLUMN], KEYS, ["item"]
    )
    records = concat_ordered(
        _to_json_object(*_alias_columns(MISMATCH_ITEM_KEYS)), F.col("running_item"), ","
    )
    return numbered.groupBy(
        DATE_COLUMN,
        F.expr(f"(running_item - 1) div {page_items:d} + 1").alias("page_no"),
    ).agg(
        F.count("*").alias("item_count"),
        F.format_string("[%s]", records).alias("records"),
    )


def with_payloads(
    summary: DataFrame, pages: DataFrame, date_token: Column | None = None
) -> DataFrame:
    """Add ``payload`` and ``listed_items`` to each summary row. ``date_token`` is the date as given in the request.

    Each payload is a single string containing all of the day's items, built by concatenating the serialized pages.
    Above roughly ten million items per day it exceeds the maximum string size, so serve the pages instead.
    """
    date_token = date_to_token(DATE_COLUMN) if date_token is None else date_token
    item_lists = pages.groupBy(DATE_COLUMN).agg(
        F.sum("item_count").alias("listed_items"),
        concat_ordered(F.btrim("records", F.lit("[]")), F.col("page_no"), ",").alias(
            "records"
        ),
    )
    # Force a sort-merge join: the lists have few rows but grow with the data, so they must never be broadcast.
    joined = summary.join(item_lists.hint("merge"), DATE_COLUMN, "left")
    listed_items = zero_if_null("listed_items").alias("listed_items")
    return joined.select(
        *summary.columns,
        listed_items,
        _build_payload(date_token, F.col("records")).alias("payload"),
    )


def with_paged_payloads(
    page_requests: DataFrame, pages: DataFrame, date_token: Column
) -> DataFrame:
    """Add ``page_count`` and a single-page ``payload`` to summary rows that each specify a ``page_no``.

    ``pages`` is a stored table. The payload includes the ``page`` and ``pages`` fields unless the requested page is
    the day's only page. An out-of-range page has no items.
    """
    page_counts = pages.groupBy(DATE_COLUMN).agg(F.max("page_no").alias("page_count"))
    requested_pages = pages.join(
        page_requests.select(DATE_COLUMN, "page_no").distinct(),
        [DATE_COLUMN, "page_no"],
        "left_semi",
    )
    joined = join_to_aggregate(
        page_requests, requested_pages, [DATE_COLUMN, "page_no"], "left"
    ).join(broadcast_days(page_counts), DATE_COLUMN, "left")
    records = F.btrim("records", F.lit("[]"))
    page = F.col("page_no")
    page_count = F.coalesce("page_count", F.lit(1))
    paged_payload = _build_payload(
        date_token, records, page.alias(PAGE_ARGUMENT), page_count.alias("pages")
    )
    payload = F.when(
        (page == 1) & (page_count == 1), _build_payload(date_token, records)
    ).otherwise(paged_payload)
    return joined.select(
        *page_requests.columns, page_count.alias("page_count"), payload.alias("payload")
    )


def _build_payload(
    date_token: Column, records: Column, *pagination_fields: Column
) -> Column:
    header_fields = [F.col("status"), date_token.alias("date")]
    totals_json = F.rtrim(
        _to_json_object(
            *header_fields, *_alias_columns(MISMATCH_KEYS), *pagination_fields
        ),
        F.lit("}"),
    )
    return (
        F.when(
            has_status(ERROR),
            _to_json_object(
                F.format_string(LOAD_ERROR_MESSAGE, date_token, "error_detail").alias(
                    "error"
                )
            ),
        )
        .when(
            has_status(MATCH),
            _to_json_object(*header_fields, F.lit(MATCH_MESSAGE).alias("message")),
        )
        .otherwise(
            F.concat_ws(
                "",
                totals_json,
                F.lit(f',"{MISMATCH_LIST_KEY}":['),
                records,
                F.lit("]}"),
            )
        )
    )


def _alias_columns(columns_by_key: Mapping[str, str]) -> list[Column]:
    return [F.col(column).alias(key) for key, column in columns_by_key.items()]


def _to_json_object(*fields: Column) -> Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
