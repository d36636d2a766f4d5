"""Builders for small test inputs: tables, table directories and CSV extracts."""

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

MAY_27 = date(2024, 5, 27)
NEXT_MORNING = datetime(2024, 5, 28, 5)
HEADER = "order_id,product_id,transaction_status,quantity,revenue"

_ID = pa.int64()
_TEXT = pa.string()
_AMOUNT = pa.decimal128(28, 6)
_DAY = pa.date32()
_TIME = pa.timestamp("us")
SCHEMAS = {
    "extract_rows": dict(
        order_id=_ID,
        product_id=_TEXT,
        transaction_status=_TEXT,
        quantity=_AMOUNT,
        revenue=_AMOUNT,
        business_date=_DAY,
        received_at=_TIME,
    ),
    "processed_rows": dict(
        order_id=_ID,
        product_id=_TEXT,
        processed_quantity=_AMOUNT,
        processed_revenue=_AMOUNT,
        settlement_date=_DAY,
        loaded_at=_TIME,
    ),
    "extract_deliveries": dict(business_date=_DAY, delivered_at=_TIME),
    "landing_files": dict(file_name=_TEXT, modified_at=_TIME, header_line=_TEXT),
    "landing_lines": dict(line_id=_ID, file_name=_TEXT, line_text=_TEXT),
    "chat_requests": dict(request_id=_ID, user_id=_ID, asked_at=_TIME, text=_TEXT),
    "tool_calls": dict(
        call_id=_ID, request_id=_ID, called_at=_TIME, tool_name=_TEXT, arguments=_TEXT
    ),
    "lineitem": dict(l_orderkey=_ID, l_extendedprice=pa.float64()),
    "orders": dict(o_orderkey=_ID, o_totalprice=pa.float64()),
}


def make_arrow_table(table_name: str, rows: Sequence[Sequence]) -> pa.Table:
    schema = pa.schema(SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(
    spark: SparkSession, table_name: str, rows: Sequence[Sequence]
) -> DataFrame:
    table = make_arrow_table(table_name, rows)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def write_tables(folder: Path, **rows_by_table: Sequence[Sequence]) -> str:
    """Write all input tables as Parquet. Tables that aren't provided are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows_by_table.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def sold(text: str, day: date = MAY_27, at: datetime = NEXT_MORNING) -> list[tuple]:
    """Build extract rows from "order,product,quantity,revenue[,status]; ...". Empty values become null."""
    return [
        (*row[:2], row[4] if len(row) > 4 else "settled", *row[2:4], day, at)
        for row in _parse_rows(text)
    ]


def make_processed_rows(
    text: str, day: date | None = MAY_27, at: datetime = NEXT_MORNING
) -> list[tuple]:
    """Build processed rows from "order,product,quantity,revenue; ..."."""
    return [(*row, day, at) for row in _parse_rows(text)]


def sides(
    spark: SparkSession, source: list[tuple], target: list[tuple]
) -> tuple[DataFrame, DataFrame]:
    return make_df(spark, "extract_rows", source), make_df(
        spark, "processed_rows", target
    )


def delivered(
    spark: SparkSession, *days: date, at: datetime = NEXT_MORNING
) -> DataFrame:
    return make_df(spark, "extract_deliveries", [(day, at) for day in days])


def create_catalog_table(spark: SparkSession, rows: list[tuple]) -> str:
    """Save processed rows as a catalog table partitioned by settlement date, and return its name."""
    table_name = f"processed_{uuid4().hex}"
    make_df(spark, "processed_rows", rows).coalesce(1).write.partitionBy(
        "settlement_date"
    ).saveAsTable(table_name)
    return table_name


def write_extract(
    folder: Path, date_token: str, *lines: str, header: str = HEADER
) -> Path:
    path = folder / f"Sales_Out_{date_token}.csv"
    folder.mkdir(exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in (header, *lines)), encoding="utf-8")
    return path


def _parse_rows(text: str) -> list[tuple]:
    rows = (row.strip().split(",") for row in text.split(";") if row.strip())
    field_types = (int, str, Decimal, Decimal, str)
    return [
        tuple(
            field_type(value) if value else None
            for field_type, value in zip(field_types, row)
        )
        for row in rows
    ]
