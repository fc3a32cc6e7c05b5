"""Generalized suffix automaton that recognizes every substring of a set of token sequences (Blumer et al., 1987)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """Suffix automaton in which each state represents the substrings that share the same end positions.

    For each state, ``ends`` lists those positions as (sequence index, end) pairs, and ``whole_suffixes`` lists the
    sequences that are suffixes of its longest substring.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        for sequence in sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self.moves]
        for seq_idx, sequence in enumerate(sequences):
            for end, (state, _) in enumerate(self.matching_statistics(sequence), 1):
                while state != ROOT:
                    self.ends[state].append((seq_idx, end))
                    state = self.link[state]
        self.whole_suffixes: list[list[int]] = [[] for _ in self.moves]
        for state in sorted(range(1, len(self.moves)), key=self.longest.__getitem__):
            exact_matches = [
                seq_idx
                for seq_idx, end in self.ends[state]
                if end == len(sequences[seq_idx]) == self.longest[state]
            ]
            self.whole_suffixes[state] = (
                exact_matches + self.whole_suffixes[self.link[state]]
            )

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest matching substring that ends at each token."""
        state, length = ROOT, 0
        for token in tokens:
            while state != ROOT and token not in self.moves[state]:
                state = self.link[state]
                length = self.longest[state]
            if token in self.moves[state]:
                state = self.moves[state][token]
                length = length + 1
            yield state, length

    def _extend(self, state: int, token: int) -> int:
        if token in self.moves[state]:
            return self._exact_target(state, token)
        new_state = self._new_state({}, ROOT, self.longest[state] + 1)
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self.moves[state][token]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._new_state(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _new_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
