"""Cross-parse texts into the longest phrases found in a sample text (Ziv and Merhav, 1993)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from seepmeter.llm.batches import lengths_to_offsets

WINDOW_BYTES = 512
# Pads the last window of a text. This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF


def build_suffix_automaton(sample: bytes) -> np.ndarray:
    """Return the transitions (state, byte, next state) of the sample's suffix automaton.

    A string can be read from state 0 if and only if it occurs in the sample. There are at most two
    states and three transitions per byte (Blumer et al., 1985).
    """
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0

    def add_state(length: int, suffix_link: int, outgoing: dict[int, int]) -> int:
        transitions.append(outgoing)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in sample:
        state, last = last, add_state(lengths[last] + 1, 0, {})
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                lengths[state] + 1, suffix_links[target], dict(transitions[target])
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    triples = [
        (state, *edge)
        for state, outgoing in enumerate(transitions)
        for edge in outgoing.items()
    ]
    return np.array(triples, np.int32).reshape(-1, 3)


class TextWindows:
    """Complete, non-empty texts split into fixed-size windows for vectorised parsing.

    The automaton resets in each window, so a longer text widens each step instead of adding
    steps. A phrase that spans a window boundary counts once.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        window_counts = [-(-len(text) // WINDOW_BYTES) for text in texts]
        padded = (
            text.ljust(n * WINDOW_BYTES, bytes([_PADDING_BYTE]))
            for text, n in zip(texts, window_counts)
        )
        windows = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW_BYTES)
        self._steps = np.ascontiguousarray(windows.T)
        self._firsts = lengths_to_offsets(window_counts)[:-1]

    def phrase_counts(self, transitions: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each text. An unknown byte counts as one phrase."""
        table, byte_to_column = _build_parsing_table(transitions)
        state = np.zeros(self._steps.shape[1], np.int32)
        boundary_counts = np.zeros_like(state)
        for step in self._steps:
            transition = table.take(state + byte_to_column.take(step))
            boundary_counts += transition & 1
            state = transition >> 1
        return 1 + np.add.reduceat(boundary_counts, self._firsts)


def _build_parsing_table(transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat transition table that restarts when a match ends, and a byte-to-column map.

    Each cell holds twice the offset of the next state's row, plus 1 if a new phrase begins.
    """
    sources, symbols, targets = transitions.T
    alphabet = np.flatnonzero(np.bincount(symbols, minlength=256))
    width = len(alphabet) + 2
    byte_to_column = np.full(256, len(alphabet), np.int32)
    byte_to_column[alphabet] = np.arange(len(alphabet))
    byte_to_column[_PADDING_BYTE] = width - 1

    unknown_byte_state = targets.max(initial=0) + 1
    restart_row = np.full(width, 2 * width * unknown_byte_state, np.int32)
    restart_row[byte_to_column[symbols[sources == 0]]] = (
        2 * width * targets[sources == 0]
    )
    table = np.tile(restart_row + 1, (unknown_byte_state + 1, 1))
    table[0] = restart_row
    table[sources, byte_to_column[symbols]] = 2 * width * targets
    table[:, -1] = 0
    return table.ravel(), byte_to_column
