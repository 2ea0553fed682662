"""An Aho-Corasick automaton (1975), vectorised with NumPy to scan many text segments at once."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from tripyard.llm import arrays

NO_MATCH = -1

_ROOT = 0
_ALPHABET_SIZE = 1 << 16
_LANE_SYMBOLS = 256


class AhoCorasick:
    """Finds the longest pattern that ends at each position. Patterns are identified by index."""

    def __init__(self, patterns: Sequence[str]):
        transitions = {}
        depths = [0]
        terminal_matches = {}
        for index, pattern in enumerate(patterns):
            state = _ROOT
            for depth, symbol in enumerate(map(ord, pattern), 1):
                state = transitions.setdefault(
                    state * _ALPHABET_SIZE + symbol, len(depths)
                )
                if state == len(depths):
                    depths.append(depth)
            terminal_matches[state] = index

        failure_links = [_ROOT] * len(depths)
        matches = [NO_MATCH] * len(depths)
        for transition, state in sorted(
            transitions.items(), key=lambda item: depths[item[1]]
        ):
            suffix_state, symbol = divmod(transition, _ALPHABET_SIZE)
            while suffix_state != _ROOT and failure_links[state] == _ROOT:
                suffix_state = failure_links[suffix_state]
                failure_links[state] = transitions.get(
                    suffix_state * _ALPHABET_SIZE + symbol, _ROOT
                )
            matches[state] = terminal_matches.get(state, matches[failure_links[state]])

        # Transition n leads to state n + 1, so a missing transition (index -1) leads to the root.
        self._moves = pd.Index([*transitions])
        self._fallbacks = np.array(failure_links)
        self._matches = np.array(matches)
        self._memory = max(depths)

    def longest_matches(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the longest match ending at each position of a text segmented at `starts`.

        Long segments are split into lanes that are scanned in parallel. Each lane first reads
        enough of the preceding symbols to initialise its automaton state.
        """
        lane_counts = -(np.diff(starts, append=len(symbols)) // -_LANE_SYMBOLS)
        offsets = (
            arrays.concat_ranges(np.zeros_like(starts), lane_counts) * _LANE_SYMBOLS
        )
        lane_start = np.repeat(starts, lane_counts) + offsets
        lane_end = np.append(lane_start[1:], len(symbols))
        position = lane_start - offsets.clip(max=self._memory)
        state = np.full(len(lane_start), _ROOT)
        position_states = np.full(len(symbols), _ROOT)
        while len(state):
            next_state = (
                self._moves.get_indexer(state * _ALPHABET_SIZE + symbols[position]) + 1
            )
            in_lane = position >= lane_start
            position_states[position[in_lane]] = next_state[in_lane]
            should_advance = (next_state != _ROOT) | (state == _ROOT)
            state = np.where(should_advance, next_state, self._fallbacks[state])
            position = position + should_advance
            active = np.flatnonzero(position < lane_end)
            state = state[active]
            position = position[active]
            lane_start = lane_start[active]
            lane_end = lane_end[active]
        return self._matches[position_states]
