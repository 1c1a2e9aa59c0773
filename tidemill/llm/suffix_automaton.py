"""Suffix automata stored as flat transition tables for vectorized longest-match parsing."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

# Pads the end of a text without adding a phrase. Input texts must not contain this byte.
_PADDING = b"\0"
_LANE_BYTES = 256


def build_transition_tables(reference: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte-to-column mapping and a flat (state, column) table of next-state row offsets.

    When a match cannot be extended, the transition starts a new phrase with the current byte and
    leads to a copy of that byte's single-byte state. These copies occupy the first rows, one per
    column, so a low offset signals the start of a phrase. Column 0 represents bytes absent from the
    reference, each of which is its own phrase, and its row is the initial state.
    """
    transitions = _build_suffix_automaton(reference)
    alphabet = sorted(transitions[0])
    width = len(alphabet) + 2
    byte_to_column = np.zeros(256, np.uint8)
    byte_to_column[[*alphabet, _PADDING[0]]] = range(1, width)

    table = np.tile(np.arange(width, dtype=np.int32), (width + len(transitions), 1))
    edges = [
        (state, *edge)
        for state, out_edges in enumerate(transitions)
        for edge in out_edges.items()
    ]
    sources, symbols, targets = np.array(edges).T
    table[width + sources, byte_to_column[symbols]] = width + targets
    table[1 : width - 1] = table[table[width, 1 : width - 1]]
    table[:, -1] = width
    return byte_to_column, (table * np.int32(width)).ravel()


class Lanes:
    """Texts split into fixed-length chunks (lanes), so each step processes one byte per lane."""

    def __init__(self, texts: Sequence[bytes], length: int = _LANE_BYTES) -> None:
        lane_counts = [math.ceil(len(text) / length) for text in texts]
        padded = b"".join(
            text.ljust(n * length, _PADDING) for text, n in zip(texts, lane_counts)
        )
        self._texts = len(texts)
        self._steps = np.ascontiguousarray(
            np.frombuffer(padded, np.uint8).reshape(-1, length).T
        )
        self._owners = np.repeat(np.arange(len(texts)), lane_counts)
        self._continues = np.diff(self._owners, prepend=-1) == 0

    def count_phrases(
        self, byte_to_column: np.ndarray, table: np.ndarray
    ) -> np.ndarray:
        """Count each text's greedy longest matches, with the same result as a sequential parse.

        Parses that start at different offsets converge quickly, so the second half of each lane is
        used to predict the next lane's start state. After a misprediction, the text is reparsed
        from that lane until the states agree.
        """
        phrase_start_limit = (int(byte_to_column[_PADDING[0]]) + 1) ** 2

        def parse_all_lanes(
            steps: np.ndarray, states: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            phrase_counts = np.zeros_like(states)
            for symbols in steps:
                states = table.take(states + byte_to_column.take(symbols))
                phrase_counts += states < phrase_start_limit
            return states, phrase_counts

        def parse_lane(lane: int, state: int) -> tuple[int, int]:
            phrase_count = 0
            for column in byte_to_column.take(self._steps[:, lane]).tolist():
                state = table.item(state + column)
                phrase_count += state < phrase_start_limit
            return state, phrase_count

        second_halves = self._steps[len(self._steps) // 2 :]
        predicted_states, _ = parse_all_lanes(
            second_halves, np.zeros(len(self._owners), np.int32)
        )
        start_states = np.roll(predicted_states, 1) * self._continues
        end_states, phrase_counts = parse_all_lanes(self._steps, start_states)
        for lane in np.flatnonzero(
            self._continues & (start_states != np.roll(end_states, 1))
        ).tolist():
            while (
                lane < len(end_states)
                and self._continues[lane]
                and start_states[lane] != end_states[lane - 1]
            ):
                start_states[lane] = end_states[lane - 1]
                end_states[lane], phrase_counts[lane] = parse_lane(
                    lane, start_states.item(lane)
                )
                lane += 1
        return np.bincount(self._owners, phrase_counts, self._texts)


def _build_suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Build the minimal suffix automaton (Blumer et al.); paths from state 0 are the substrings."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0

    def add_state(out_edges: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(out_edges)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(suffix_links) - 1

    for symbol in text:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[last] = suffix_links[target] = clone
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions
