"""Derive the trigrams that a text must contain to match a regular expression.

The analysis follows Cox, "Regular Expression Matching with a Trigram Index" (2012). It is
conservative: anything it cannot enumerate is treated as matching any text, so a query may produce
false positives but never false negatives. Trigrams are lowercase printable ASCII.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable, Iterator
from re import _parser as syntax
from typing import NamedTuple

AND, OR = "and", "or"

# A subpattern that matches more strings than this is not enumerated.
MAX_EXACT_STRINGS = 16

# Spark uses Java regex syntax. Python interprets octal escapes, nested or intersected character
# classes and the Unicode case flag differently.
_INCOMPATIBLE_SYNTAX_PATTERN = re.compile(r"\\0|&&|\[(\\.|[^]\\])*\[|\(\?[a-z]*u")


class Clause(NamedTuple):
    """A conjunction or disjunction of trigrams and nested clauses."""

    operator: str
    parts: frozenset[Query]


Query = str | Clause
ExactStrings = set[str]

MATCH_ALL = Clause(AND, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build a query that all matching texts satisfy, or ``MATCH_ALL`` if no trigram is required."""
    if _INCOMPATIBLE_SYNTAX_PATTERN.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            parsed = syntax.parse(pattern, re.ASCII)
    except (re.error, FutureWarning):
        return MATCH_ALL
    return _as_query(_analyze_sequence(parsed))


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by the query."""
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def combine(operator: str, queries: Iterable[Query]) -> Query:
    """Combine queries with ``AND`` or ``OR``, flattening redundant nesting."""
    parts: set[Query] = set()
    for query in queries:
        has_same_operator = isinstance(query, Clause) and query.operator == operator
        parts |= query.parts if has_same_operator else {query}
    if operator == OR and MATCH_ALL in parts:
        return MATCH_ALL
    return parts.pop() if len(parts) == 1 else Clause(operator, frozenset(parts))


def _analyze_sequence(nodes: Iterable[tuple]) -> ExactStrings | Query:
    """Return the exact strings a node sequence matches if few enough, or else its trigram query."""
    required, exact_strings = [], {""}
    for piece in _analyze_nodes(nodes):
        if not isinstance(piece, set):
            required += [_as_query(exact_strings), piece]
            exact_strings = {""}
        elif len(exact_strings) * len(piece) > MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = piece
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in piece
            }
    return (
        combine(AND, [*required, _as_query(exact_strings)])
        if required
        else exact_strings
    )


def _analyze_nodes(nodes: Iterable[tuple]) -> Iterator[ExactStrings | Query]:
    for opcode, argument in nodes:
        match opcode:
            case syntax.LITERAL:
                yield _analyze_character_class([(opcode, argument)])
            case syntax.IN:
                yield _analyze_character_class(argument)
            case syntax.SUBPATTERN:
                yield from _analyze_nodes(argument[-1])
            case syntax.BRANCH:
                yield _analyze_alternation(map(_analyze_sequence, argument[1]))
            case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
                yield from _analyze_repetition(*argument)
            case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
                yield {""}
            case _:
                yield MATCH_ALL


def _analyze_repetition(
    min_count: int, max_count: int, body: Iterable[tuple]
) -> Iterator[ExactStrings | Query]:
    """Unroll a repetition up to three times, since further copies add no new trigrams."""
    if (min_count, max_count) == (0, 1):
        yield _analyze_alternation([{""}, _analyze_sequence(body)])
        return
    copies = list(_analyze_nodes(body)) * min(min_count, 3)
    yield from copies
    if max_count > min(min_count, 3):
        yield from (MATCH_ALL, *copies)


def _analyze_alternation(
    alternatives: Iterable[ExactStrings | Query],
) -> ExactStrings | Query:
    branches = list(alternatives)
    if all(isinstance(branch, set) for branch in branches):
        exact_strings = set().union(*branches)
        if len(exact_strings) <= MAX_EXACT_STRINGS:
            return exact_strings
    return combine(OR, map(_as_query, branches))


def _analyze_character_class(members: Iterable[tuple]) -> ExactStrings | Query:
    chars = set()
    for opcode, argument in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return MATCH_ALL
        first, last = argument if opcode is syntax.RANGE else (argument, argument)
        if first < ord(" ") or last > ord("~"):
            return MATCH_ALL
        chars |= {chr(code).lower() for code in range(first, last + 1)}
    return chars if len(chars) <= MAX_EXACT_STRINGS else MATCH_ALL


def _as_query(piece: ExactStrings | Query) -> Query:
    if not isinstance(piece, set):
        return piece
    trigram_lists = (
        [text[start : start + 3] for start in range(len(text) - 2)] for text in piece
    )
    return combine(OR, (combine(AND, trigrams) for trigrams in trigram_lists))
