"""Compile a regular expression into a boolean query over the trigrams a matching text must contain.

See Cox, "Regular Expression Matching with a Trigram Index" (2012). Trigrams are lowercase
ASCII, so the same query works for case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# A subpattern that matches more strings than this is treated as matching anything.
_MAX_STRINGS = 16


@dataclass(frozen=True)
class Query:
    """Boolean query over ``parts`` (trigrams or subqueries): AND if ``needs_all`` is true, otherwise OR."""

    needs_all: bool
    parts: frozenset[Query | str]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            )
        )


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Return a query satisfied by every matching text, or :data:`MATCH_ALL` if no trigram is required."""
    return _query_for_sequence(syntax.parse(pattern))


def _all_of(parts: Iterable[Query | str]) -> Query:
    return Query(True, frozenset(parts) - {MATCH_ALL})


def _any_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts)
    return MATCH_ALL if MATCH_ALL in parts else Query(False, parts)


def _query_for_strings(strings: set[str]) -> Query:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in strings
    )


def _query_for_sequence(sequence: Iterable[tuple]) -> Query:
    """Expand segments with few possible matches into literal strings, and require one string per segment."""
    parts, segment_strings = [], {""}
    for operator, argument in sequence:
        strings = _enumerate_strings([(operator, argument)])
        if strings is None:
            parts += [
                _query_for_strings(segment_strings),
                _query_for_operator(operator, argument),
            ]
            segment_strings = {""}
            continue
        if len(segment_strings) * len(strings) > _MAX_STRINGS:
            parts.append(_query_for_strings(segment_strings))
            segment_strings = {""}
        segment_strings = {
            prefix + suffix for prefix in segment_strings for suffix in strings
        }
    return _all_of([*parts, _query_for_strings(segment_strings)])


def _query_for_operator(operator: object, argument: tuple) -> Query:
    match operator:
        case syntax.BRANCH:
            return _any_of(map(_query_for_sequence, argument[1]))
        case syntax.SUBPATTERN:
            return _query_for_sequence(argument[3])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT if (
            argument[0] > 0
        ):
            return _query_for_sequence(list(argument[2]) * min(argument[0], 3))
    return MATCH_ALL


def _enumerate_strings(sequence: Iterable[tuple]) -> set[str] | None:
    """Return all strings the sequence matches, lowercased, or None if there are too many or any is non-ASCII."""
    strings = {""}
    for operator, argument in sequence:
        options = _enumerate_alternatives(operator, argument)
        if None in options:
            return None
        strings = {
            prefix + suffix
            for prefix in strings
            for option in options
            for suffix in option
        }
        if len(strings) > _MAX_STRINGS:
            return None
    return strings


def _enumerate_alternatives(operator: object, argument) -> list[set[str] | None]:
    match operator:
        case syntax.LITERAL if argument < 0x80:
            return [{chr(argument).lower()}]
        case syntax.RANGE if argument[1] < 0x80:
            return [
                {
                    chr(code_point).lower()
                    for code_point in range(argument[0], argument[1] + 1)
                }
            ]
        case syntax.IN:
            return [_enumerate_strings([member]) for member in argument]
        case syntax.BRANCH:
            return [_enumerate_strings(alternative) for alternative in argument[1]]
        case syntax.SUBPATTERN:
            return [_enumerate_strings(argument[3])]
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT if argument[1] <= 3:
            return [
                _enumerate_strings(list(argument[2]) * repeats)
                for repeats in range(argument[0], argument[1] + 1)
            ]
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return [{""}]
    return [None]
