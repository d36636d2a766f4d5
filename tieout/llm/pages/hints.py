"""Infer hints about an element's role in the page from its names or leading heading."""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import takewhile

# Keywords for each hint. If several hints match, the first takes precedence.
HINT_WORDS = {
    "hidden": "hidden invisible offscreen",
    "comments": "comment comments reply replies respond responses discussion feedback disqus",
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion",
    "notice": "cookie cookies consent gdpr notice alert alertdialog dialog modal popup overlay paywall disclaimer",
    "form": "form search login signup newsletter subscribe subscription",
    "menu": "nav navigation menu breadcrumb breadcrumbs pagination pager toolbar skip tags links",
    "sidebar": "sidebar side aside rail widget widgets complementary related recommended popular share sharing social",
    "footer": "footer foot contentinfo copyright legal colophon bottom",
    "header": "header head masthead banner topbar logo brand",
    "content": "article main content post entry story body text prose",
}

# Prefixes and suffixes that may be joined to a keyword, as in "topnav" or "commentlist".
_FILLER_WORDS = "top main site page user global left right bar box list area slot wrap wrapper container block section panel"

# Words after these describe an element's contents or styling, not its role, as in "has-sidebar" or "margin-bottom".
_QUALIFIERS = frozenset(
    "has with without no not tag category margin padding border align overflow".split()
)

# Patterns for headings that introduce boilerplate. Each must match the entire heading.
_CAPTIONS = {
    "comments": r"(reader |user |no )?(comments?|replies|kommentare|commentaires|comentarios)|leave a (comment|reply)",
    "advert": r"advertisement|sponsored( content| links)?|anzeige|publicité|publicidad",
    "sidebar": r"(related|recent|popular|more) (articles|posts|stories)|most (popular|read)|you (may|might) also like",
}
_MAX_CAPTION_LENGTH = 200

_ARTICLE_HEADER = re.compile(r"(article|entry|post|story)[-_]*head(er)?", re.IGNORECASE)
_FILLER = f"(?:{'|'.join(_FILLER_WORDS.split())})?"
_NAME_PATTERNS = {
    hint: re.compile(f"{_FILLER}(?:{'|'.join(words.split())}){_FILLER}")
    for hint, words in HINT_WORDS.items()
}
_CAPTION = re.compile(
    "|".join(f"(?P<{hint}>{phrases})" for hint, phrases in _CAPTIONS.items())
)


@lru_cache(maxsize=4096)
def hint_of_names(names: str) -> str | None:
    """Return the hint for whitespace-separated class names, ids or roles. Article headers count as content."""
    words = set(_extract_keywords(_ARTICLE_HEADER.sub(r"\1", names)))
    return next(
        (
            hint
            for hint, pattern in _NAME_PATTERNS.items()
            if any(map(pattern.fullmatch, words))
        ),
        None,
    )


def classify_heading(text: str) -> str | None:
    """Return the hint for a heading such as "12 Comments", ignoring digits, punctuation and symbols."""
    if len(text) > _MAX_CAPTION_LENGTH:
        return None
    match = _CAPTION.fullmatch(" ".join(re.findall(r"[^\W\d_]+", text.lower())))
    return match and match.lastgroup


def _extract_keywords(names: str) -> Iterator[str]:
    for name in names.split():
        words = map(str.lower, re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name))
        yield from takewhile(lambda word: word not in _QUALIFIERS, words)
