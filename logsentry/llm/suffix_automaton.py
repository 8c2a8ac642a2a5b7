"""A generalised suffix automaton (Blumer et al., 1987) over sequences of word ids."""

from collections.abc import Iterator, Sequence

_INFINITY = 1 << 62


class SuffixAutomaton:
    """Indexes every substring (run of consecutive words) of a set of items.

    Each state represents the substrings that share a set of end positions. Its suffix link points
    to the state of their longest suffix with more end positions. Each item has a window length, and
    the states of its substrings of that length are marked with the item's index.
    """

    def __init__(
        self, items: Sequence[Sequence[int]], window_lengths: Sequence[int]
    ) -> None:
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        for item in items:
            state = 0
            for word in item:
                state = self._extend(state, word)
        self._windows = window_lengths
        self._marks: dict[int, set[int]] = {}
        for item_index, item in enumerate(items):
            self._mark(item_index, item)
        # Precompute the shortest marked window and nearest marked state on each suffix-link chain.
        self._shortest, self._nearest = [_INFINITY] * len(self._link), [0] * len(
            self._link
        )
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            link = self._link[state]
            marked_lengths = [window_lengths[i] for i in self._marks.get(state, ())]
            self._shortest[state] = min([self._shortest[link], *marked_lengths])
            self._nearest[state] = state if marked_lengths else self._nearest[link]

    def matches(self, words: Sequence[int]) -> Iterator[tuple[int, int, int]]:
        """Scan `words`, tracking the longest match. Every word must occur in the indexed items.

        Yields `(words consumed, state, match length)` at each position where a window ends.
        """
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        min_windows = self._shortest
        state = length = 0
        for stop, word in enumerate(words, 1):
            while word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][word]
            length += 1
            if length >= min_windows[state]:
                yield stop, state, length

    def windows_ending(self, state: int, length: int) -> tuple[int, set[int]]:
        """Return the maximum length and the item indices of windows that are suffixes of a match."""
        items = set()
        while state := self._nearest[state]:
            items.update(
                item for item in self._marks[state] if self._windows[item] <= length
            )
            state = self._link[state]
        return max(self._windows[item] for item in items), items

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _extend(self, state: int, word: int) -> int:
        if word in self._moves[state]:
            return self._exact_successor(state, word)
        new_state = self._add_state({}, 0, self._longest[state] + 1)
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of `state` plus `word`, cloning if needed."""
        target = self._moves[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _mark(self, item_index: int, item: Sequence[int]) -> None:
        state = 0
        window_length = self._windows[item_index]
        for prefix_length, word in enumerate(item, 1):
            state = self._moves[state][word]
            while self._longest[self._link[state]] >= window_length:
                state = self._link[state]
            if prefix_length >= window_length:
                self._marks.setdefault(state, set()).add(item_index)
