"""Parse the fields of CSV extract lines and validate their numeric formats.

Fields are comma-delimited, and double-quoted fields may contain commas. No trimming or escape
handling is applied, and empty fields are read as null.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.functions.amounts import AMOUNT_TYPE
from tieout.functions.text import is_full_match

NOT_A_NUMBER = "NaN"

# Ordered from narrowest to widest: each type accepts every value of the preceding types.
INFERRED_TYPES = ("int", "bigint", "double", "string")

_FIELD_AND_COMMA = r'(?s)("?)(.*?)\1,'
_ORDER_ID = "-?[0-9]+"
_AMOUNT = r"-?[0-9]{1,22}(?:\.[0-9]{1,6})?"
_INTEGER = "[+-]?[0-9]++"
_FLOAT = rf"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|{NOT_A_NUMBER}"


def split_header(line: str) -> list[str]:
    return [field for _, field in re.findall(_FIELD_AND_COMMA, line + ",")]


def split_line(line: Column) -> Column:
    """Split a line into unquoted fields. Most lines contain no quotes and only need a plain split."""
    parsed_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA), 2
    )
    return F.when(line.contains('"'), parsed_fields).otherwise(F.split(line, ","))


def get_field(fields: Column, index: Column) -> Column:
    """Return the field at a zero-based index, or null if it is empty or out of bounds."""
    return F.nullif(F.get(fields, index), F.lit(""))


def parse_order_id(field: Column) -> Column:
    """Parse a plain 64-bit integer, or return null. A cast alone would accept whitespace and a plus sign."""
    return F.when(is_full_match(field, _ORDER_ID), field.try_cast("bigint"))


def parse_amount(field: Column) -> Column:
    """Parse a plain decimal, returning null if it is malformed or does not fit without rounding."""
    return F.when(is_full_match(field, _AMOUNT), field.try_cast(AMOUNT_TYPE))


def infer_type_rank(field: Column) -> Column:
    """Return the index in :data:`INFERRED_TYPES` of the narrowest type that fits a non-empty field."""
    integer_rank = (
        F.when(field.try_cast("decimal(19,0)").between(-(2**31), 2**31 - 1), 0)
        .when(field.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
    return (
        F.when(is_full_match(field, _INTEGER), integer_rank)
        .when(is_full_match(field, _FLOAT), 2)
        .otherwise(3)
    )
