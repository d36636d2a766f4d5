"""Parse formally written dates from free text. Each text parser returns an array of distinct dates."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.functions.dates import DATE_TOKEN_PATTERN, try_make_date, token_to_date

# English month and weekday names in calendar order.
MONTHS = "january february march april may june july august september october november december".split()
WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()

ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
DAY_NUMBER = "[0-9]{1,2}(?:st|nd|rd|th)?"
OPTIONAL_YEAR = "(?:,? +[0-9]{4})?"
FULL_MONTH = f"(?:{'|'.join(MONTHS)})"

# 2024-05-27, 240527, May 27th, May 27, 2024.
_FORMAL_DATE = (
    f"(?:{ISO_DATE}|{DATE_TOKEN_PATTERN}|{FULL_MONTH} +{DAY_NUMBER}{OPTIONAL_YEAR})"
)


def parse_single_dates(
    text: Column, default_year: int, pattern: str = _FORMAL_DATE
) -> Column:
    """Parse the dates that match ``pattern``, dropping invalid ones such as February 30."""
    return phrases_to_dates(
        extract_phrases(text, pattern),
        lambda phrase: parse_date_phrase(phrase, F.lit(default_year)),
    )


def parse_date_ranges(text: Column, default_year: int, max_span_days: int) -> Column:
    """Expand each "<date> through <date>", unless it is reversed or ends over ``max_span_days`` after its start."""

    def expand_range(phrase: Column) -> Column:
        start, end = (
            parse_date_phrase(F.split(phrase, " +through +")[i], F.lit(default_year))
            for i in (0, 1)
        )
        return F.when(
            F.datediff(end, start) <= max_span_days, date_sequence(start, end)
        )

    return expand_range_phrases(
        extract_phrases(text, f"{_FORMAL_DATE} +through +{_FORMAL_DATE}"), expand_range
    )


def parse_yesterday(text: Column, today: Column) -> Column:
    return phrases_to_dates(
        extract_phrases(text, "yesterday"), lambda _: F.date_sub(today, 1)
    )


def parse_last_weekdays(text: Column, today: Column) -> Column:
    """Resolve each "last <weekday>" to its most recent occurrence strictly before ``today``."""

    def resolve_weekday(phrase: Column) -> Column:
        return F.call_function(
            "next_day", F.date_sub(today, 8), F.substring_index(phrase, " ", -1)
        )

    return phrases_to_dates(
        extract_phrases(text, f"last +(?:{'|'.join(WEEKDAYS)})"), resolve_weekday
    )


def date_sequence(start: Column, end: Column) -> Column:
    """Return every date from ``start`` to ``end`` inclusive, or null if ``start`` is after ``end``."""
    return F.when(
        start <= end,
        F.transform(
            F.sequence(F.unix_date(start), F.unix_date(end)), F.date_from_unix_date
        ),
    )


def extract_phrases(text: Column, pattern: str) -> Column:
    """Extract and lowercase all matches that are not adjacent to an ASCII letter or digit.

    Matches are captured in a zero-width lookahead, so phrases may overlap: the middle date
    of "A through B through C" ends one range and starts the next.
    """
    bounded_pattern = f"(?i)(?<![A-Za-z0-9])(?=({pattern})(?![A-Za-z0-9]))"
    return F.transform(F.regexp_extract_all(text, F.lit(bounded_pattern), 1), F.lower)


def phrases_to_dates(phrases: Column, parse: Callable[[Column], Column]) -> Column:
    return F.array_distinct(F.array_compact(F.transform(phrases, parse)))


def expand_range_phrases(phrases: Column, parse: Callable[[Column], Column]) -> Column:
    return F.array_distinct(
        F.flatten(F.array_compact(F.transform(F.array_distinct(phrases), parse)))
    )


def parse_date_phrase(phrase: Column, default_year: Column) -> Column:
    """Parse a lowercase phrase that is already known to match a formal or informal date format."""

    def extract_part(pattern: str) -> Column:
        return F.regexp_substr(phrase, F.lit(pattern))

    leading = extract_part("^[0-9]+")
    middle = extract_part("(?<=[-/])[0-9]+")
    trailing = extract_part("[0-9]+$")
    month_name_date = try_make_date(
        F.coalesce(
            extract_part("[0-9]{4}"), F.lpad(default_year.cast("string"), 4, "0")
        ),
        F.find_in_set(
            extract_part(r"\b[a-z]{3}"), F.lit(",".join(month[:3] for month in MONTHS))
        ),
        extract_part("[0-9]+"),
    )
    return (
        F.when(phrase.contains(" "), month_name_date)
        .when(phrase.rlike("^[0-9]{4}[-/]"), try_make_date(leading, middle, trailing))
        .when(
            phrase.contains("/"),
            try_make_date(F.lpad(trailing, 4, "20"), leading, middle),
        )
        .otherwise(token_to_date(phrase))
    )
