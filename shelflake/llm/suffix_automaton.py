"""Generalised suffix automaton (Blumer et al., 1987) for indexing all substrings of multiple sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Incremental substring index with at most two states per indexed token.

    Each state represents the substrings that share a set of end positions. `moves[state]` holds its transitions
    and `lengths[state]` the token count of its longest substring. `links[state]` is its suffix link: the state
    of the longest suffix that also ends at other positions. State 0 is the initial state.
    """

    def __init__(self):
        self.moves: list[dict[Hashable, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]

    def add(self, tokens: Iterable[Hashable]) -> None:
        """Add a sequence to the index. Matches never cross sequence boundaries."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        last = 0
        for token in tokens:
            if token in transitions[last]:
                last = self._exact_target(last, token)
                continue
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and token not in transitions[state]:
                transitions[state][token] = last
                state = links[state]
            if state >= 0:
                links[last] = self._exact_target(state, token)

    def longest_matches(self, tokens: Iterable[Hashable]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each token."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        root_transitions = transitions[0]
        state = length = 0
        for token in tokens:
            if token in root_transitions:
                while token not in transitions[state]:
                    state = links[state]
                    length = lengths[state]
                state = transitions[state][token]
                length = length + 1
            else:
                state = length = 0
            yield state, length

    def match_end(self, tokens: Sequence[Hashable], start: int) -> int:
        """Return the exclusive end position of the longest indexed substring starting at `tokens[start]`."""
        transitions, state = self.moves, 0
        for position in range(start, len(tokens)):
            state = transitions[state].get(tokens[position])
            if state is None:
                return position
        return len(tokens)

    def _exact_target(self, state: int, token: Hashable) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning the target if needed."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        target = transitions[state][token]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = len(transitions)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(lengths[state] + 1)
        links[target] = clone
        while state >= 0 and transitions[state].get(token) == target:
            transitions[state][token] = clone
            state = links[state]
        return clone
