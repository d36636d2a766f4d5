"""Brute-force reference implementations of the operators."""

import re
from collections.abc import Hashable, Iterable, Mapping, Sequence
from itertools import combinations, groupby

type Corpus = Mapping[int, str | None]


def mask_to_spans(mask: Sequence[bool]) -> list[tuple[int, int]]:
    runs = [
        list(indices)
        for is_set, indices in groupby(range(len(mask)), mask.__getitem__)
        if is_set
    ]
    return [(indices[0], indices[-1] + 1) for indices in runs]


def repeated_bytes(
    texts: Corpus, threshold: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each document."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed = [False] * len(data)
        for start in range(len(data) - threshold + 1):
            if (window := data[start : start + threshold]) in seen:
                removed[start : start + threshold] = [True] * threshold
            seen.add(window)
        result[doc_id] = mask_to_spans(removed), bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
    return result


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(tokens: Sequence, width: int) -> list[tuple]:
    return [
        tuple(tokens[start : start + width]) for start in range(len(tokens) - width + 1)
    ]


def remove_repeated_words(
    texts: Corpus, width: int
) -> dict[int, tuple[list[tuple[int, int]], list[str]]]:
    """Return the removed spans and remaining words for each document."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words = tokenize(texts[doc_id])
        removed = [False] * len(words)
        for start, window in enumerate(ngrams(words, width)):
            if window in seen:
                removed[start : start + width] = [True] * width
        seen.update(ngrams(words, width))
        result[doc_id] = mask_to_spans(removed), [
            word for word, is_removed in zip(words, removed) if not is_removed
        ]
    return result


def shingle_set(tokens: Sequence, width: int) -> set[tuple]:
    return set(ngrams(tokens, width)) or {tuple(tokens)}


def find_similar_pairs(sets: Mapping[Hashable, set], threshold: float) -> list[tuple]:
    pairs = combinations(sets.items(), 2)
    return [
        (key_a, key_b)
        for (key_a, a), (key_b, b) in pairs
        if len(a & b) / len(a | b) >= threshold
    ]


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def cluster_similar_documents(
    texts: Corpus, threshold: float = 0.8, width: int = 5
) -> dict[int, tuple[int, int]]:
    """Return each document's cluster ID and its degree in the similarity graph."""
    sets = {
        doc_id: shingle_set(tokenize(text.lower()), width)
        for doc_id, text in texts.items()
        if tokenize(text)
    }
    edges = find_similar_pairs(sets, threshold)
    endpoints = [node for edge in edges for node in edge]
    return {
        doc_id: (cluster_id, endpoints.count(doc_id))
        for doc_id, cluster_id in find_connected_components(texts, edges).items()
    }


def deduplicate_similar_lines(
    texts: Corpus, threshold: float = 0.8, width: int = 5
) -> dict[int, str | None]:
    lines = {
        doc_id: list(enumerate(text.split("\n")))
        for doc_id, text in texts.items()
        if text is not None
    }
    sets = {
        (doc_id, index): shingle_set(line, width)
        for doc_id in lines
        for index, line in lines[doc_id]
        if line.strip()
    }
    duplicates = {
        key
        for key, first_key in find_connected_components(
            sets, find_similar_pairs(sets, threshold)
        ).items()
        if first_key != key
    }
    deduped = {
        doc_id: "\n".join(
            line for index, line in lines[doc_id] if (doc_id, index) not in duplicates
        )
        for doc_id in lines
    }
    return {doc_id: deduped.get(doc_id) for doc_id in texts}


def compute_containment_scores(
    texts: Corpus, items: Corpus, threshold: float, width: int = 5
) -> dict[tuple[int, int], float]:
    def build_shingle_sets(corpus: Corpus) -> dict[int, set]:
        return {
            key: set(ngrams(re.findall(r"[^\W_]+", (text or "").lower()), width))
            for key, text in corpus.items()
        }

    shingles_by_item = build_shingle_sets(items)
    return {
        (doc_id, item_id): score
        for doc_id, doc_shingles in build_shingle_sets(texts).items()
        for item_id, item_shingles in shingles_by_item.items()
        if item_shingles
        and (score := len(item_shingles & doc_shingles) / len(item_shingles))
        >= threshold
    }


def find_pattern_matches(text: str) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` for each PII match that passes validation, ordered by start and then rule order."""

    def extract_digits(match: str) -> list[int]:
        return [int(character) for character in match if character.isdigit()]

    def passes_luhn(digits: list[int]) -> bool:
        return (
            sum(digits[::-2])
            + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    matches = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(matches, key=lambda span: span[1])
