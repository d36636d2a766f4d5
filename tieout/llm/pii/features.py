"""Token features and graph edges for the PII conditional random field (CRF)."""

import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa

from tieout.llm.arrays import (
    GOLDEN_GAMMA,
    HashSet,
    Lists,
    counts_to_offsets,
    concat_ranges,
    find_runs,
)
from tieout.llm.pii.patterns import KINDS, Span
from tieout.llm.tokens import to_code_points, hash_slices, tokenize_by_mask

# Label 0 means not PII. Any other label is an index into KINDS plus one.
LABEL_COUNT = len(KINDS) + 1
MAX_VOCABULARY_SIZE = 1000

_LOWER, _UPPER, _DIGIT = 1, 2, 3
_SEPARATORS = "\n .,:-+()@/"
_LINE_BREAK = 0
_BLANK = 1
_SIGN_COUNT = len(_SEPARATORS) + 1

# Shape IDs: 0 is no token, 1-3 are lowercase, capitalised and uppercase words, and 4-11 are numbers bucketed by length.
_NUMBER_SHAPES = np.array([0, 4, 5, 6, 7, 8, 9, 9, 9, 10, 10, 10, 10, 11])
_SHAPE_COUNT = 12
_LONG_RUN = 4
_GAP_COUNT = 3 * _SIGN_COUNT**2
_WORD_ID_COUNT = MAX_VOCABULARY_SIZE + 1
_TEMPLATE_SIZES = [
    _SHAPE_COUNT * LABEL_COUNT,
    2 * _GAP_COUNT,
    2 * _GAP_COUNT,
    _WORD_ID_COUNT,
    6 * _WORD_ID_COUNT,
    6 * _WORD_ID_COUNT,
    *[3 * _SHAPE_COUNT**2] * 2,
    4,
]
_TEMPLATE_OFFSETS = counts_to_offsets(_TEMPLATE_SIZES)

# Prior scale of each feature's weight. Known cue words and long runs are strong signals, whereas
# capitalisation and punctuation are also common in headings and noisy text.
FEATURE_SCALES = np.full((_TEMPLATE_OFFSETS[-1], 1), 0.5, np.float32)
FEATURE_SCALES[np.r_[: _TEMPLATE_OFFSETS[1]]] = 1
FEATURE_SCALES[
    np.r_[
        _TEMPLATE_OFFSETS[4] + 6 : _TEMPLATE_OFFSETS[5],
        _TEMPLATE_OFFSETS[5] + 6 : _TEMPLATE_OFFSETS[6],
        _TEMPLATE_OFFSETS[8] + 2 : _TEMPLATE_OFFSETS[9],
    ]
] = 3


class Tokens:
    """Candidate PII tokens in a batch of texts: capitalised words, numbers and pattern matches.

    Tokens are alphanumeric runs. Other words only provide context: ``cues`` holds the hashes of the unigram and
    bigram preceding each token. ``starts`` and ``ends`` are code point offsets into the concatenated texts.
    """

    def __init__(self, texts: pa.Array, matches: Sequence[Sequence[Span]]) -> None:
        self._characters, lengths = to_code_points(texts)
        classes, folded, _ = _build_character_tables()
        self._classes = classes.take(self._characters, mode="clip")
        self._all = tokenize_by_mask(
            Lists(folded.take(self._characters, mode="clip"), lengths),
            self._classes > 0,
        )
        self.text_offsets = counts_to_offsets(lengths)

        pattern_labels = self._labels(matches, self._all.starts, self._all.ends)
        self._places = np.flatnonzero(
            (self._classes[self._all.starts] != _LOWER) | (pattern_labels > 0)
        )
        self.starts, self.ends, self.matched = (
            column[self._places] for column in (*self._all[1:3], pattern_labels)
        )
        self.text = np.searchsorted(self.text_offsets, self.starts, "right") - 1
        self.words, prev_hashes = self._words_at(0), self._words_at(-1)
        self.cues = [prev_hashes, prev_hashes + self._words_at(-2) * GOLDEN_GAMMA]

    def labels_of(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Convert per-text spans to one label per token."""
        return self._labels(spans, self.starts, self.ends)

    def features(self, vocabulary: HashSet) -> np.ndarray:
        """Return feature IDs with one row per template and one column per token."""
        word_id, prev_word_id, prev_bigram_id = (
            _lookup_word_ids(vocabulary, hashes) for hashes in (self.words, *self.cues)
        )
        (gap, gap_class), (next_gap, next_gap_class) = self._gaps_before(
            0
        ), self._gaps_before(1)
        shape = self._shapes_at(0)
        is_number = self._classes[self.starts] == _DIGIT
        run_lengths = find_runs(np.cumsum(~self.follows_closely()), is_number)[1]
        templates = [
            shape * LABEL_COUNT + self.matched,
            gap * 2 + is_number,
            next_gap * 2 + is_number,
            word_id,
            (prev_word_id * 3 + gap_class) * 2 + is_number,
            (prev_bigram_id * 3 + gap_class) * 2 + is_number,
            (self._shapes_at(-1) * _SHAPE_COUNT + shape) * 3 + gap_class,
            (self._shapes_at(1) * _SHAPE_COUNT + shape) * 3 + next_gap_class,
            np.repeat(run_lengths > _LONG_RUN, run_lengths) * 2 + is_number,
        ]
        return np.array(templates) + _TEMPLATE_OFFSETS[:-1, None]

    def follows_closely(self) -> np.ndarray:
        """Flag tokens that follow the previous token on the same line after one separator, or two if the first is ")"."""
        first_sep, last_sep, width = self._signs_before(0)
        adjacent = (np.diff(self._places, prepend=-2) == 1) & (last_sep != _LINE_BREAK)
        return adjacent & (width <= 1 + (first_sep == _SEPARATORS.index(")")))

    def chain_edges(self) -> np.ndarray:
        targets = np.flatnonzero(self.follows_closely())
        return np.stack([targets - 1, targets])

    def skip_edges(self, vocabulary: HashSet) -> np.ndarray:
        """Return edges from a rare token's first occurrence in a text to each later one, ignoring case and accents.

        Only the local part of an email address is linked. The star topology needs one edge per repeat and keeps any
        two occurrences within two hops, however often a word is repeated. Single letters and numbers of fewer than
        three digits repeat by chance, so they are excluded, as are the common words in ``vocabulary``.
        """
        in_email = self.matched == KINDS.index("email") + 1
        _, last_sep, _ = self._signs_before(0)
        after_at = last_sep == _SEPARATORS.index("@")
        part_start = np.maximum.accumulate(
            np.arange(len(last_sep))
            * (after_at | (last_sep <= _BLANK) | ~np.roll(in_email, 1))
        )
        has_min_length = self.ends - self.starts >= np.where(
            self._classes[self.starts] == _DIGIT, 3, 2
        )
        linkable = (
            ~(in_email & after_at[part_start])
            & has_min_length
            & ~vocabulary.holds(self.words)
        )
        nodes = np.flatnonzero(linkable)
        nodes = nodes[np.argsort(self.words[nodes], kind="stable")]
        starts, counts = find_runs(self.words[nodes], self.text[nodes])
        first_mentions = np.repeat(nodes[starts], counts)
        return np.stack([first_mentions, nodes])[:, first_mentions != nodes]

    def _labels(
        self, spans: Sequence[Sequence[Span]], starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        flat_spans = [
            (text_idx, *span)
            for text_idx, text_spans in enumerate(spans)
            for span in text_spans
        ]
        text_idx, start, kind, end = np.array(flat_spans, int).reshape(-1, 4).T
        first_tokens = np.searchsorted(
            ends, self.text_offsets[text_idx] + start, "right"
        )
        token_counts = np.maximum(
            np.searchsorted(starts, self.text_offsets[text_idx] + end) - first_tokens, 0
        )
        labels = np.zeros(len(starts), np.int8)
        labels[concat_ranges(first_tokens, token_counts)] = np.repeat(
            kind + 1, token_counts
        )
        return labels

    def _neighbours(self, offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end of the word ``offset`` words from each token, and whether it is in the same text."""
        indices = self._places + offset
        starts = self._all.starts.take(indices, mode="clip")
        ends = self._all.ends.take(indices, mode="clip")
        in_text = (starts >= self.text_offsets[self.text]) & (
            starts < self.text_offsets[self.text + 1]
        )
        return (
            starts,
            ends,
            in_text & (indices >= 0) & (indices < len(self._all.starts)),
        )

    def _words_at(self, offset: int) -> np.ndarray:
        starts, ends, exists = self._neighbours(offset)
        return hash_slices(self._all.data, starts, ends) * exists

    def _shapes_at(self, offset: int) -> np.ndarray:
        starts, ends, exists = self._neighbours(offset)
        first_class = self._classes[starts]
        last_class = self._classes[ends - 1]
        word_shape = first_class + ((first_class == _UPPER) & (last_class != _LOWER))
        return (
            np.where(
                first_class == _DIGIT,
                _NUMBER_SHAPES.take(ends - starts, mode="clip"),
                word_shape,
            )
            * exists
        )

    def _signs_before(self, offset: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first and last separator IDs and the width of the gap before the word at ``offset``.

        Text boundaries count as line breaks.
        """
        (_, start, has_left), (end, _, has_right) = self._neighbours(
            offset - 1
        ), self._neighbours(offset)
        separator_ids = _build_character_tables()[2]
        between_words = has_left & has_right
        first_sep, last_sep = (
            separator_ids.take(self._characters.take(pos, mode="clip"), mode="clip")
            for pos in (start, end - 1)
        )
        return (
            first_sep * between_words,
            last_sep * between_words,
            np.where(between_words, end - start, 1),
        )

    def _gaps_before(self, offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode the gap before the word at ``offset`` as a fine-grained ID and a coarse class.

        The class is 0 if the gap starts with a space, 1 if it has at most two characters and ends in a space or
        line break, and 2 otherwise.
        """
        first_sep, last_sep, width = self._signs_before(offset)
        gap_class = np.where(
            first_sep == _BLANK, 0, 1 + ((last_sep > _BLANK) | (width > 2))
        )
        return (first_sep * _SIGN_COUNT + last_sep) * 3 + np.minimum(
            width, 3
        ) - 1, gap_class


def _lookup_word_ids(vocabulary: HashSet, word_hashes: np.ndarray) -> np.ndarray:
    word_ids = np.zeros(len(word_hashes), int)
    known, rank = vocabulary.find(word_hashes)
    word_ids[known] = rank + 1
    return word_ids


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build Basic Multilingual Plane lookup tables: character class, case- and accent-folded byte, and separator ID."""
    characters = [chr(code) for code in range(2**16)]
    class_by_category = {"Lu": _UPPER, "Lt": _UPPER, "Nd": _DIGIT} | dict.fromkeys(
        ["Ll", "Lm", "Lo", "Mn", "Mc"], _LOWER
    )
    classes = np.array(
        [
            class_by_category.get(unicodedata.category(character), 0)
            for character in characters
        ],
        np.uint8,
    )
    folded = np.array(
        [
            ord(unicodedata.normalize("NFD", character.lower())[0])
            for character in characters
        ]
    )
    separator_ids = np.array(
        [_SEPARATORS.find(character) % _SIGN_COUNT for character in characters]
    )
    return (
        classes,
        np.where(folded < 128, folded, folded | 128).astype(np.uint8),
        separator_ids,
    )
