"""Test that the automaton returns exactly the same matches as a brute-force search."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.automaton import Automaton
from tillhouse.llm.batches import lengths_to_offsets


@settings(deadline=None)
@given(
    patterns=st.lists(st.lists(st.integers(1, 3), min_size=1, max_size=6), max_size=12),
    n_symbols=st.integers(0, 700),
    seed=st.integers(0, 1000),
)
def test_finds_nested_and_overlapping_patterns_across_lanes(patterns, n_symbols, seed):
    symbols = np.array([symbol for pattern in patterns for symbol in pattern], int)
    lengths = np.array([len(pattern) for pattern in patterns], int)
    automaton, states = Automaton.of(symbols, lengths_to_offsets(lengths)[:-1], lengths)
    text = np.random.default_rng(seed).choice(np.append(symbols, 0), n_symbols).tolist()

    expected = {
        (start + len(pattern) - 1, state)
        for pattern, state in zip(patterns, states, strict=True)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    }
    assert sorted(zip(*automaton.matches(np.array(text, int)), strict=True)) == sorted(
        expected
    )
