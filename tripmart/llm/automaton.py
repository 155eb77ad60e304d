"""A generalised suffix automaton over the words of benchmark items (Blumer et al., 1987).

It accepts exactly the contiguous word sequences that occur in some item, with at most two states
per word. While scanning a text, it tracks the longest match ending at each position.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Matches item windows: ``window`` consecutive words, or all words of a shorter item.

    Words are encoded as integers. Items are identified by their index in ``items``.
    """

    def __init__(self, items: Sequence[Sequence[int]], window: int):
        self.window = window
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for item in items:
            state = _ROOT
            for word in item:
                state = self._extend(state, word)

        # A state represents one word sequence per length in its range, so (state, length)
        # uniquely identifies a window.
        states_by_length = sorted(
            range(1, len(self._link)), key=self._longest.__getitem__
        )
        self._window_state = list(range(len(self._link)))
        for state in states_by_length:
            if self._longest[self._link[state]] >= window:
                self._window_state[state] = self._window_state[self._link[state]]

        items_by_window = defaultdict(set)
        for item_index, item in enumerate(items):
            for state, length in self.follow(item):
                if length >= min(window, len(item)):
                    items_by_window[self._window_state[state], min(length, window)].add(
                        item_index
                    )
        self.items_with = {
            key: tuple(indices) for key, indices in items_by_window.items()
        }

        self._short_item = [_ROOT] * len(self._link)
        for state in states_by_length:
            length = self._longest[state]
            is_item = length < window and (state, length) in self.items_with
            self._short_item[state] = (
                state if is_item else self._short_item[self._link[state]]
            )

    def follow(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        state = length = _ROOT
        for word in words:
            while state != _ROOT and word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if word in transitions[state]:
                state = transitions[state][word]
                length += 1
            yield state, length

    def windows_ending(self, state: int, length: int) -> list[tuple[int, int]]:
        """Return the windows that end a match, as ``(state, length)`` keys of ``items_with``."""
        windows = (
            [(self._window_state[state], self.window)] if length >= self.window else []
        )
        short_item_state = self._short_item[state]
        while short_item_state != _ROOT:
            if self._longest[short_item_state] <= length:
                windows.append((short_item_state, self._longest[short_item_state]))
            short_item_state = self._short_item[self._link[short_item_state]]
        return windows

    def _extend(self, last_state: int, word: int) -> int:
        if word in self._moves[last_state]:
            return self._exact_target(last_state, word)
        new_state = self._add({}, _ROOT, self._longest[last_state] + 1)
        while last_state != -1 and word not in self._moves[last_state]:
            self._moves[last_state][word] = new_state
            last_state = self._link[last_state]
        if last_state != -1:
            self._link[new_state] = self._exact_target(last_state, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Return the target state for ``word``, cloned if it also represents longer sequences."""
        target = self._moves[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while state != -1 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._link) - 1
