"""Derive the trigrams that a text must contain for a regular expression to match it.

Follows Cox, "Regular Expression Matching with a Trigram Index", 2012. Trigrams are lowercase ASCII.
Constructs that cannot be analyzed add no constraints, so a query never produces false negatives.
"""

import re
import warnings
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

# Subpatterns that match more strings than this are not enumerated.
MAX_EXACT_STRINGS = 12


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean query over trigrams and subqueries: AND if ``needs_all``, otherwise OR."""

    needs_all: bool
    terms: frozenset["str | TrigramQuery"]

    @property
    def trigrams(self) -> set[str]:
        return set().union(
            *({term} if isinstance(term, str) else term.trigrams for term in self.terms)
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def all_of(terms: Iterable[str | TrigramQuery]) -> TrigramQuery:
    return _combine(True, set(terms))


def any_of(terms: Iterable[str | TrigramQuery]) -> TrigramQuery:
    terms = set(terms)
    return MATCH_ALL if MATCH_ALL in terms else _combine(False, terms)


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies, or return ``MATCH_ALL`` if no trigram is required.

    Java-only syntax, such as ``\\p{L}`` or nested character classes, also yields ``MATCH_ALL``.
    """
    try:
        with warnings.catch_warnings(action="error", category=FutureWarning):
            return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except (re.error, FutureWarning):
        return MATCH_ALL


def _combine(needs_all: bool, terms: set) -> TrigramQuery:
    flattened = set()
    for term in terms:
        can_flatten = isinstance(term, TrigramQuery) and (
            term.needs_all == needs_all or len(term.terms) == 1
        )
        flattened |= term.terms if can_flatten else {term}
    if len(flattened) == 1 and isinstance(
        single_term := next(iter(flattened)), TrigramQuery
    ):
        return single_term
    return TrigramQuery(needs_all, frozenset(flattened))


# The result of analyzing a subpattern: the exact set of strings it matches, or a query they all satisfy.
_MatchInfo = set[str] | TrigramQuery


def _as_query(info: _MatchInfo) -> TrigramQuery:
    if isinstance(info, TrigramQuery):
        return info
    return any_of(
        all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in info
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    return _concatenate(
        [part for opcode, argument in nodes for part in _analyze_node(opcode, argument)]
    )


def _concatenate(parts: list[_MatchInfo]) -> _MatchInfo:
    conditions, exact_strings = [], {""}
    for part in parts:
        if isinstance(part, TrigramQuery):
            conditions += [_as_query(exact_strings), part]
            exact_strings = {""}
        elif len(exact_strings) * len(part) > MAX_EXACT_STRINGS:
            conditions.append(_as_query(exact_strings))
            exact_strings = part
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in part
            }
    return (
        all_of([*conditions, _as_query(exact_strings)]) if conditions else exact_strings
    )


def _merge_alternatives(branches: list[_MatchInfo]) -> _MatchInfo:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(set().union(*branches)) <= MAX_EXACT_STRINGS
    ):
        return set().union(*branches)
    return any_of(map(_as_query, branches))


def _expand_char_range(first: int, last: int) -> _MatchInfo:
    is_printable = 0x20 <= first and last < 0x7F
    return (
        {chr(code).lower() for code in range(first, last + 1)}
        if is_printable
        else MATCH_ALL
    )


def _analyze_node(opcode, argument) -> list[_MatchInfo]:
    """Analyze one regex parse tree node and return the parts to concatenate."""
    match opcode:
        case syntax.LITERAL:
            return [_expand_char_range(argument, argument)]
        case syntax.RANGE:
            return [_expand_char_range(*argument)]
        case syntax.IN:
            return [
                _merge_alternatives(
                    [_analyze_sequence([member]) for member in argument]
                )
            ]
        case syntax.BRANCH:
            return [
                _merge_alternatives(
                    [_analyze_sequence(branch) for branch in argument[1]]
                )
            ]
        case syntax.SUBPATTERN:
            return [_analyze_sequence(argument[-1])]
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return []
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if (min_repeats, max_repeats) == (0, 1):
                return [_merge_alternatives([{""}, _analyze_sequence(body)])]
            required = [_analyze_sequence(body)] * min(min_repeats, 3)
            return (
                required
                if max_repeats == len(required)
                else [*required, MATCH_ALL, *required]
            )
        case _:
            return [MATCH_ALL]
