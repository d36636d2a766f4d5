"""Linear-time detection of email addresses, IP addresses, card numbers and international phone numbers."""

import re
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "name")

_MAILBOX_CHARACTERS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_OR_AT_SIGN = re.compile(r"[0-9@]")


class Span(NamedTuple):
    """A code point range ``[start, end)``. ``kind`` is an index into ``KINDS``. Spans sort by start, then kind."""

    start: int
    kind: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation.

    A match that fails validation is not retried with a shorter span.
    """
    if not _DIGIT_OR_AT_SIGN.search(text):
        return []
    spans_by_kind = (
        _find_emails(text),
        (
            match.span()
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        (match.span() for match in _CARD.finditer(text) if _is_card(_digits(match[0]))),
        (
            match.span()
            for match in _PHONE.finditer(text)
            if 10 <= len(_digits(match[0])) <= 15
        ),
    )
    return sorted(
        Span(start, kind, end)
        for kind, spans in enumerate(spans_by_kind)
        for start, end in spans
    )


def luhn_sum(digits: str) -> int:
    return sum(
        sum(divmod(int(digit) * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(digits))
    )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning outwards from each @. Trying every start would be quadratic in word length."""
    match_end = domain_start = 0
    for domain in _DOMAIN.finditer(text):
        min_start = max(match_end, domain_start)
        domain_start = domain.start()
        start = min_start + len(
            text[min_start:domain_start].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain_start:
            match_end = domain.end()
            yield start, match_end


def _digits(number: str) -> str:
    return re.sub(r"[^0-9]", "", number)


def _is_octet(part: str) -> bool:
    return len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255


def _is_card(digits: str) -> bool:
    return 14 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
