"""Small string helpers."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only, so the result is independent of locale and Unicode version."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the whole string matches. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row. The optimizer would inline a plain expression into every downstream filter."""
    return F.explode(F.array(value))


def bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def concat_ordered(text: Column, sort_key: Column, separator: str) -> Column:
    """Aggregate a group's strings by concatenating them in ``sort_key`` order. The caller must bound group sizes."""
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(sort_key.alias("place"), text.alias("text")))
    )
    return F.array_join(sorted_entries["text"], separator)
