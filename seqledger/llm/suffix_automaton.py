"""A word-level suffix automaton (Blumer et al., 1985) for computing matching statistics."""

from __future__ import annotations

import pickle
from collections.abc import Hashable, Iterable, Iterator
from typing import NamedTuple

from seqledger.llm.tasks import compress, decompress


class SuffixAutomaton(NamedTuple):
    """An automaton that accepts every substring of a text. All four lists are indexed by state.

    A state represents the substrings that share a set of end positions. ``length`` is the length
    of the longest one, ``first_end`` is the earliest end position, and ``link`` is the suffix link.
    """

    edges: list[dict[Hashable, int]]
    link: list[int]
    length: list[int]
    first_end: list[int]

    @classmethod
    def of(cls, symbols: Iterable[Hashable]) -> SuffixAutomaton:
        """Build the automaton in linear time, with under two states and three edges per symbol."""
        edges = [{}]
        link = [-1]
        length = [0]
        first_end = [-1]
        last = 0
        for position, symbol in enumerate(symbols):
            state, last = last, len(edges)
            edges.append({})
            link.append(0)
            length.append(position + 1)
            first_end.append(position)
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol] = last
                state = link[state]
            if state < 0:
                continue
            next_state = edges[state][symbol]
            if length[next_state] == length[state] + 1:
                link[last] = next_state
                continue
            clone = len(edges)
            edges.append(edges[next_state].copy())
            link.append(link[next_state])
            length.append(length[state] + 1)
            first_end.append(first_end[next_state])
            while state >= 0 and edges[state][symbol] == next_state:
                edges[state][symbol] = clone
                state = link[state]
            link[next_state] = link[last] = clone
        return cls(edges, link, length, first_end)

    @classmethod
    def from_bytes(cls, compressed: bytes) -> SuffixAutomaton:
        return cls(*pickle.loads(decompress(compressed)))

    def to_bytes(self) -> bytes:
        return compress(pickle.dumps(tuple(self)))

    def matching_statistics(
        self, symbols: Iterable[Hashable], max_length: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the longest substring match ending at each symbol, capped at ``max_length``.

        Each match is a tuple of its length and the end position of its first occurrence in the text.
        """
        edges, link, length, first_end = self
        state = match_length = 0
        for symbol in symbols:
            while state and symbol not in edges[state]:
                state = link[state]
                match_length = length[state]
            state = edges[state].get(symbol, 0)
            if state and match_length < max_length:
                match_length += 1
            elif state and length[link[state]] >= max_length:
                state = link[state]
            yield match_length, first_end[state]
