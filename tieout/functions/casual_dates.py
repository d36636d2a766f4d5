"""Extract dates from free text, including the informal formats used in chat messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.functions.dates import DATE_TOKEN_PATTERN
from tieout.functions.text import bind_value
from tieout.functions.written_dates import (
    OPTIONAL_YEAR,
    DAY_NUMBER,
    FULL_MONTH,
    ISO_DATE,
    MONTHS,
    date_sequence,
    parse_last_weekdays,
    extract_phrases,
    parse_date_phrase,
    parse_single_dates,
    expand_range_phrases,
)

_START = "(?i)(?<![A-Za-z0-9])"
_END = "(?![A-Za-z0-9])"
_MONTH = rf"(?:{FULL_MONTH}|(?:sept|{'|'.join(month[:3] for month in MONTHS)})\.?)"

# Avoid false positives: a number after a count prefix is a count or ID, and "may" before these words is a verb.
_COUNT_PREFIXES = (
    "top|first|last|order|orders|item|items|ticket|row|rows|line|these|those|all|only"
)
_VERBS = "be|have|not|differ|need|show|contain|include|still|also|well|fail|match|change|help|come|go|take|cause"

# Matches 2024-05-27, 2024/5/27, Jun 3, 27 May 2024, 3rd of June and 5/27/24 (month first).
_WRITTEN_DATE = (
    f"(?:{ISO_DATE}|[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}|{_MONTH} +{DAY_NUMBER}{OPTIONAL_YEAR}"
    f"|(?=[0-9])(?<![-/])(?<!(?:{_COUNT_PREFIXES}) ){DAY_NUMBER} +(?!may +(?:{_VERBS}){_END})(?:of +)?{_MONTH}"
    f"(?! +{DAY_NUMBER}{_END}){OPTIONAL_YEAR}"
    "|(?<!/)[0-9]{1,2}/[0-9]{1,2}/(?:[0-9]{4}|[0-9]{2}))"
)
_DATE = f"(?:{_WRITTEN_DATE}|{DATE_TOKEN_PATTERN})"
_BARE_NUMBER = f"{DAY_NUMBER}(?![A-Za-z0-9:/-]| +(?:of +)?{_MONTH}{_END})"
_DASH = " *[-\N{EN DASH}] *"
_RANGE_SEPARATOR = f"(?: +(?:thru|through|until|till|to) +|{_DASH})"

# Regex replacements that normalize other range formats to "<day> through <day>".
_RANGE_REWRITES = {
    f"between +({_DATE}) +and +(?={_DATE}{_END})": "$1 through ",
    f"from +({DATE_TOKEN_PATTERN}){_RANGE_SEPARATOR}(?={_DATE}{_END})": "$1 through ",
    f"(?<!compare )({_WRITTEN_DATE}){_RANGE_SEPARATOR}(?={_WRITTEN_DATE}{_END})": "$1 through ",
    f"({_MONTH}) +({DAY_NUMBER}){_RANGE_SEPARATOR}(?={_BARE_NUMBER})": "$1 $2 through $1 ",
    f"(?<![-/])({DAY_NUMBER}){_DASH}(?={DAY_NUMBER} +({_MONTH}){_END})": "$1 $2 through ",
}

_RELATIVE_DATE = (
    "today|day +before +yesterday|(?<!day before )yesterday|[0-9]{1,4} +days +ago"
    "|(?:last|past) +[0-9]{1,4} +days|(?:last|this) +(?:week|month)"
)


def parse_all_dates(text: Column, today: Column, default_year: int) -> Column:
    """Parse single dates, ranges of any length and phrases relative to ``today`` into sorted, distinct dates."""
    for pattern, replacement in _RANGE_REWRITES.items():
        text = F.regexp_replace(text, _START + pattern, replacement)
    range_pattern = f"{_DATE} +through +{_DATE}"

    def extract_dates(text: Column) -> Column:
        return F.concat(
            expand_range_phrases(
                extract_phrases(text, range_pattern),
                lambda phrase: _parse_date_range(phrase, today, default_year),
            ),
            parse_single_dates(
                F.regexp_replace(text, _START + range_pattern + _END, ";"),
                default_year,
                _DATE,
            ),
            expand_range_phrases(
                extract_phrases(text, _RELATIVE_DATE),
                lambda phrase: _parse_relative_dates(phrase, today),
            ),
            parse_last_weekdays(text, today),
        )

    return F.sort_array(F.array_distinct(bind_value(text, extract_dates)))


def _parse_date_range(phrase: Column, today: Column, default_year: int) -> Column:
    """Expand "<day> through <day>" into dates. If it is reversed or a bound is invalid, return only the valid bounds.

    A bound without a year inherits it from the other. If the end month is more than six months before the start
    month, the range crosses a year boundary. When neither bound has a year, such a range starts in ``default_year``
    if that start date is on or before ``today``, and in the previous year otherwise.
    """
    bound_texts = F.split(phrase, " +through +")
    has_year = [bound_texts[i].rlike("^[^ ]+$|[0-9]{4}") for i in (0, 1)]

    def resolve_years(bounds: Column) -> Column:
        year_offset = F.coalesce(
            (F.month(bounds[0]) - F.month(bounds[1]) > 6).cast("int"), F.lit(0)
        )
        year_from_start = F.when(
            has_year[0] | (~has_year[1] & (bounds[0] <= today)), F.year(bounds[0])
        )
        start_year = F.coalesce(
            year_from_start, F.year(bounds[1]) - year_offset, F.lit(default_year)
        )
        return F.transform(
            bound_texts,
            lambda bound, i: parse_date_phrase(bound, start_year + i * year_offset),
        )

    bounds = bind_value(
        F.transform(
            bound_texts, lambda bound: parse_date_phrase(bound, F.lit(default_year))
        ),
        resolve_years,
    )
    return bind_value(
        bounds,
        lambda bounds: F.coalesce(
            date_sequence(bounds[0], bounds[1]), F.array_compact(bounds)
        ),
    )


def _parse_relative_dates(phrase: Column, today: Column) -> Column:
    """Expand a relative date phrase into an array of dates.

    Weeks start on Monday. "Last 3 days" ends yesterday; "this week" and "this month" end today.
    """
    num_days = F.regexp_substr(phrase, F.lit("[0-9]+")).cast("int")
    days_back = F.coalesce(
        num_days,
        F.when(phrase == "today", 0).when(phrase == "yesterday", 1).otherwise(2),
    )
    unit = F.regexp_substr(phrase, F.lit("week|month"))

    def truncate_to_unit(day: Column) -> Column:
        return F.call_function("trunc", day, unit)

    end_date = (
        F.when(phrase.startswith("this"), today)
        .when(unit.isNotNull(), F.date_sub(truncate_to_unit(today), 1))
        .otherwise(
            F.date_sub(today, F.when(phrase.endswith("days"), 1).otherwise(days_back))
        )
    )
    return date_sequence(
        F.coalesce(truncate_to_unit(end_date), F.date_sub(today, days_back)), end_date
    )
