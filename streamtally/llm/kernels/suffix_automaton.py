"""Generalized suffix automaton over the words of multiple test items (Blumer et al., 1987)."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

_ROOT_STATE = 0


class Matches(NamedTuple):
    """Overlap between one text and the test items.

    Attributes:
        longest: Length in words of the longest contiguous match with any item.
        spans: Start and exclusive end word offsets of the matched n-grams. Spans may overlap.
        items: IDs of the items that contain any of the matched n-grams.
    """

    longest: int
    spans: list[tuple[int, int]]
    items: set[str | None]


class SuffixAutomaton:
    """Matches any contiguous word sequence in the items, using at most two states per word.

    Items are indexed by their n-grams (windows) of `ngram_size` words. A shorter item is indexed
    as a single n-gram.
    """

    def __init__(
        self, items: Iterable[tuple[str | None, Sequence[bytes]]], ngram_size: int
    ):
        self.tokens: dict[bytes, int] = {}
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        encoded_items = [
            (item_id, self._add(words)) for item_id, words in items if words
        ]
        self._shortest = min(
            [ngram_size, *(len(tokens) for _, tokens in encoded_items)]
        )
        self._holders: dict[int, dict[int, set[str | None]]] = {}
        for item_id, tokens in encoded_items:
            self._mark_windows(item_id, tokens, min(ngram_size, len(tokens)))
        # For each state, the nearest state on its suffix link path where an n-gram ends.
        self._nearest = [_ROOT_STATE] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._length.__getitem__):
            ends_ngram = state in self._holders
            self._nearest[state] = (
                state if ends_ngram else self._nearest[self._link[state]]
            )

    def scan(self, tokens: Iterable[int]) -> Matches:
        """Find the matches in a stream of token IDs, where 0 is an out-of-vocabulary word."""
        transitions = self._moves
        link = self._link
        length = self._length
        min_size = self._shortest
        state = match_len = max_match_len = 0
        spans, matched_ngrams = [], set()
        for end, token in enumerate(tokens, 1):
            if not token:
                state = match_len = _ROOT_STATE
                continue
            while token not in transitions[state]:
                state = link[state]
                match_len = length[state]
            state = transitions[state][token]
            match_len += 1
            if match_len > max_match_len:
                max_match_len = match_len
            if match_len >= min_size and (
                ngrams := list(self._windows_ending(state, match_len))
            ):
                spans.append((end - max(size for _, size in ngrams), end))
                matched_ngrams.update(ngrams)
        item_id_sets = (
            self._holders[end_state][size] for end_state, size in matched_ngrams
        )
        return Matches(max_match_len, spans, set().union(*item_id_sets))

    def _windows_ending(self, state: int, match_len: int) -> Iterator[tuple[int, int]]:
        while state := self._nearest[state]:
            yield from (
                (state, size) for size in self._holders[state] if size <= match_len
            )
            state = self._link[state]

    def _mark_windows(self, item_id: str | None, tokens: list[int], size: int) -> None:
        state = _ROOT_STATE
        for end, token in enumerate(tokens, 1):
            state = self._moves[state][token]
            while self._length[self._link[state]] >= size:
                state = self._link[state]
            if end >= size:
                self._holders.setdefault(state, {}).setdefault(size, set()).add(item_id)

    def _add(self, words: Sequence[bytes]) -> list[int]:
        tokens = [self.tokens.setdefault(word, len(self.tokens) + 1) for word in words]
        last_state = _ROOT_STATE
        for token in tokens:
            last_state = self._extend(last_state, token)
        return tokens

    def _extend(self, state: int, token: int) -> int:
        if token in self._moves[state]:
            return self._exact_successor(state, token)
        new_state = self._new_state({}, _ROOT_STATE, self._length[state] + 1)
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor on `token`, cloning it unless its length is that of `state` + 1."""
        target = self._moves[state][token]
        length = self._length[state] + 1
        if self._length[target] == length:
            return target
        clone = self._new_state(dict(self._moves[target]), self._link[target], length)
        self._link[target] = clone
        while state >= 0 and self._moves[state][token] == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _new_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._length.append(length)
        return len(self._link) - 1
