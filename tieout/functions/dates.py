"""Helpers for date tokens, extract names and time arithmetic that is independent of the session time zone."""

import re
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.conventions import EXTRACT_NAME_TEMPLATE, DATE_TOKEN_FORMAT
from tieout.functions.text import is_full_match

DATE_TOKEN_PATTERN = "[0-9]{6}"
EXTRACT_PATTERN = re.escape(EXTRACT_NAME_TEMPLATE) % f"({DATE_TOKEN_PATTERN})"
FIRST_TOKEN_YEAR, LAST_TOKEN_YEAR = 2000, 2099


def parse_date_token(token: str | None) -> date | None:
    """Parse a ``yyMMdd`` token into a date. Return None for any other input, such as a glob."""
    if token is None or not re.fullmatch(DATE_TOKEN_PATTERN, token):
        return None
    try:
        return date(FIRST_TOKEN_YEAR + int(token[:2]), int(token[2:4]), int(token[4:]))
    except ValueError:
        return None


def try_make_date(year: Column, month: Column, day: Column) -> Column:
    """Build a date from its parts, or return null if the date is invalid. The year must have four digits."""
    date_string = F.concat_ws("-", year, month, day)
    return F.when(~date_string.startswith("0000"), date_string.try_cast("date"))


def token_to_date(token: Column) -> Column:
    """Column expression equivalent of :func:`parse_date_token`."""
    year = token.substr(1, 2).try_cast("int") + FIRST_TOKEN_YEAR
    return F.when(
        is_full_match(token, DATE_TOKEN_PATTERN),
        try_make_date(year, token.substr(3, 2), token.substr(5, 2)),
    )


def date_to_token(day: Column | str) -> Column:
    return F.date_format(day, DATE_TOKEN_FORMAT)


def has_date_token(day: Column | str) -> Column:
    """Check whether the date can be represented as a token, and therefore in an extract name."""
    return F.year(day).between(FIRST_TOKEN_YEAR, LAST_TOKEN_YEAR)


def date_to_extract_name(day: Column | str) -> Column:
    """Return the extract name for a date, or null if the date is outside the token range."""
    return F.when(
        has_date_token(day), F.format_string(EXTRACT_NAME_TEMPLATE, date_to_token(day))
    )


def extract_name_to_date(name: Column) -> Column:
    """Parse the date from an extract name. Return null unless the whole name matches the template."""
    return token_to_date(F.regexp_extract(name, rf"\A{EXTRACT_PATTERN}\z", 1))


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Build an ``IN`` filter from date literals, which allows predicate pushdown and partition pruning."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return F.expr(f"`{column}` IN ({literals})") if literals else F.lit(False)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def hours(count: int) -> Column:
    return F.make_dt_interval(hours=F.lit(count))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return F.floor((end - start).cast("decimal(18,6)")).cast("bigint")
