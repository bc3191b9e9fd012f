"""An Aho-Corasick automaton over integer token IDs, stored in flat arrays (16 bytes per state)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_LANE_SYMBOLS = 96


@dataclass(frozen=True)
class Automaton:
    """Finds all occurrences of multiple patterns in one pass. Patterns must not contain symbol 0.

    State 0 is the root. Other states are numbered breadth-first, which keeps ``edges`` sorted.

    Attributes:
        n_symbols: The alphabet size (the largest symbol plus one).
        depth: The length of the longest pattern.
        edges: The incoming edge of each state, encoded as ``parent * n_symbols + symbol``.
        failures: Failure links: the state for each state's longest proper suffix.
        reports: Output links: the first accepting state on each state's failure chain, or 0.
    """

    n_symbols: int
    depth: int
    edges: np.ndarray
    failures: np.ndarray
    reports: np.ndarray

    @classmethod
    def of(
        cls, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[Automaton, np.ndarray]:
        """Return an automaton matching the given ``symbols`` ranges, and their accepting states."""
        n_symbols = int(symbols.max(initial=0)) + 1
        depth = int(lengths.max(initial=1))
        edges = np.zeros(lengths.sum() + 1, np.int64)
        failure_links, output_links = np.zeros((2, len(edges)), np.int32)
        pattern_states = np.zeros(len(starts), np.int64)

        automaton = cls(n_symbols, depth, edges[:1], failure_links, output_links)
        for level in range(depth):
            active = np.flatnonzero(lengths > level)
            keys = pattern_states[active] * n_symbols + symbols[starts[active] + level]
            keys, children = np.unique(keys, return_inverse=True)
            new_states = slice(len(automaton.edges), len(automaton.edges) + len(keys))
            edges[new_states], pattern_states[active] = (
                keys,
                new_states.start + children,
            )
            if level:
                failure_links[new_states] = automaton._step(
                    failure_links[keys // n_symbols], keys % n_symbols
                )
            output_links[new_states] = output_links[failure_links[new_states]]
            accepting_states = pattern_states[lengths == level + 1]
            output_links[accepting_states] = accepting_states
            automaton = cls(
                n_symbols, depth, edges[: new_states.stop], failure_links, output_links
            )
        return automaton, pattern_states

    def matches(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's inclusive end position and accepting state, sorted by position."""
        output_states = self.reports[self._states(symbols)]
        positions = [np.flatnonzero(output_states)]
        states = [output_states[positions[0]]]
        while len(states[-1]):
            suffix_states = self.reports[self.failures[states[-1]]]
            positions.append(positions[-1][suffix_states > 0])
            states.append(suffix_states[suffix_states > 0])
        positions = np.concatenate(positions)
        states = np.concatenate(states)
        order = np.argsort(positions, kind="stable")
        return positions[order], states[order]

    def _states(self, symbols: np.ndarray) -> np.ndarray:
        """Return the state reached after each symbol.

        A state depends only on the last ``depth`` symbols, so the input is split into lanes that
        overlap by ``depth - 1`` symbols, and each step is vectorized across all lanes.
        """
        overlap = self.depth - 1
        padded = np.pad(symbols, (overlap, _LANE_SYMBOLS))
        lanes = sliding_window_view(padded, overlap + _LANE_SYMBOLS)[::_LANE_SYMBOLS]
        states = [np.zeros(len(lanes), np.int32)]
        for column in np.ascontiguousarray(lanes.T):
            states.append(self._step(states[-1], column))
        return np.stack(states[overlap + 1 :], axis=1).ravel()[: len(symbols)]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each state by one symbol, following failure links when no edge matches."""
        next_states = np.zeros_like(states)
        pending = np.flatnonzero(symbols)
        states = states[pending]
        while len(pending):
            keys = states.astype(np.int64) * self.n_symbols + symbols[pending]
            children = np.searchsorted(self.edges, keys, side="right") - 1
            has_edge = self.edges[children] == keys
            next_states[pending[has_edge]] = children[has_edge]
            needs_fallback = ~has_edge & (states > 0)
            pending = pending[needs_fallback]
            states = self.failures[states[needs_fallback]]
        return next_states
