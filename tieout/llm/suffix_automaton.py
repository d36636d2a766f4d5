"""Build a suffix automaton from a reference text and greedily parse other texts into its substrings."""

from dataclasses import dataclass

import numpy as np

# This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF


@dataclass(frozen=True)
class SuffixAutomaton:
    """A suffix automaton that matches the substrings of a text, stored as an edge list (at most three edges per byte)."""

    text_bytes: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> "SuffixAutomaton":
        """Build the automaton with the online algorithm of Blumer et al. (1985). State 0 is the initial state."""
        transitions: list[dict[int, int]] = [{}]
        suffix_links, max_lengths, last = [-1], [0], 0
        for symbol in text:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            max_lengths.append(max_lengths[state] + 1)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = transitions[state][symbol]
            if max_lengths[target] == max_lengths[state] + 1:
                suffix_links[last] = target
                continue
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
        edge_list = [
            (state, symbol, target)
            for state, outgoing in enumerate(transitions)
            for symbol, target in outgoing.items()
        ]
        return cls(len(text), *np.array(edge_list, np.int32).reshape(-1, 3).T)

    def count_phrases(self, segments: np.ndarray) -> np.ndarray:
        """Count the phrases in a greedy longest-match parse of each column of bytes.

        An unknown byte counts as its own phrase. Each step is vectorised across all columns.
        """
        table, byte_to_column, width = self._parsing_table()
        state = np.full(segments.shape[1], (width - 1) * width, np.int32)
        phrase_counts = np.zeros(segments.shape[1], np.int32)
        for symbols in segments:
            state = table.take(state + byte_to_column.take(symbols))
            phrase_counts += state < width * width
        return phrase_counts

    def _parsing_table(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Build a dense transition table in which each state is encoded as its row offset.

        A missing transition leads to one of the first ``width`` rows, which represent starting a new phrase with
        that byte. All unknown bytes map to the last column.
        """
        alphabet = np.unique(self.symbols[self.sources == 0])
        width = len(alphabet) + 1
        byte_to_column = np.full(256, width - 1)
        byte_to_column[alphabet] = np.arange(width - 1)
        table = np.tile(
            np.arange(width, dtype=np.int32) * width,
            (width + self.targets.max(initial=0) + 1, 1),
        )
        table[width + self.sources, byte_to_column[self.symbols]] = (
            width + self.targets
        ) * width
        table[: width - 1] = table[table[width, :-1] // width]
        return table.ravel(), byte_to_column, width
