"""A suffix automaton over words (Blumer et al., 1985), with matching statistics."""

from collections.abc import Hashable, Iterable

NO_MATCH = -1


class SuffixAutomaton:
    """Recognizes every contiguous word sequence in the passages added so far.

    Word positions are global across passages, with one reserved for a separator after each. For
    every input word, `add` and `match` find the longest match ending at that word and return the
    end position of its first occurrence, or `NO_MATCH` if it is shorter than `min_length` words.
    """

    def __init__(self, min_length: int):
        self.size = 0
        self._min_length = min_length
        self._moves: list[dict[Hashable, int]] = [{}]
        self._suffix = [-1]
        self._longest = [0]
        self._first_end = [NO_MATCH]
        self._last = 0

    def add(self, words: Iterable[str]) -> list[int]:
        """Add a passage and match it against all preceding words, including its own prefix."""
        transitions = self._moves
        suffix_link = self._suffix
        max_length = self._longest
        first_end = self._first_end
        last, matches = self._last, []
        separator = object()
        for position, word in enumerate((*words, separator), self.size):
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            max_length.append(position + 1)
            first_end.append(position)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = suffix_link[state]
            if state >= 0:
                is_solid_edge = max_length[target] == max_length[state] + 1
                suffix_link[last] = (
                    target if is_solid_edge else self._split(state, word, target)
                )
            is_duplicate = max_length[suffix_link[last]] >= self._min_length
            matches.append(first_end[suffix_link[last]] if is_duplicate else NO_MATCH)
        self._last, self.size = last, self.size + len(matches)
        return matches[:-1]

    def match(self, words: Iterable[str]) -> list[int]:
        """Stream a passage through the automaton, tracking the longest match at each word."""
        transitions = self._moves
        suffix_link = self._suffix
        max_length = self._longest
        first_end = self._first_end
        state, length, matches = 0, 0, []
        for word in words:
            while state and word not in transitions[state]:
                state = suffix_link[state]
                length = max_length[state]
            state = transitions[state].get(word, 0)
            length = length + 1 if state else 0
            matches.append(first_end[state] if length >= self._min_length else NO_MATCH)
        return matches

    def _split(self, state: int, word: Hashable, target: int) -> int:
        """Clone `target` for its shorter substrings, which now have more end positions."""
        clone = len(self._moves)
        self._moves.append(self._moves[target].copy())
        self._suffix.append(self._suffix[target])
        self._longest.append(self._longest[state] + 1)
        self._first_end.append(self._first_end[target])
        self._suffix[target] = clone
        while state >= 0 and self._moves[state][word] == target:
            self._moves[state][word] = clone
            state = self._suffix[state]
        return clone
