"""Find SPDX tags and licence notices in a single Aho-Corasick pass per document, regardless of catalog size."""

import re
from collections.abc import Iterator, Sequence
from math import prod
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from screenforge.llm.kernels import bytes_of, make_value_udf
from screenforge.llm.licenses.catalog import (
    NOTICES,
    TAG_PHRASE,
    Notice,
    Terms,
    family_of,
)
from screenforge.llm.licenses.expressions import (
    PRECEDENCE,
    Expression,
    combine,
    evaluate,
    tokenize_expression,
)
from screenforge.llm.words import normalize_bytes

_FINDINGS_SCHEMA = (
    "n_words bigint, matches array<struct<word: bigint, phrase: string, label: string>>, "
    "labels array<string>, expression string, terms string, score double"
)
_SPDX_TAG = Notice(TAG_PHRASE, "spdx", 0.99)
_AFTER_TAG = re.compile(rb"[ \t:=\"']*")
# Matches the text between two alternative licence notices, as in "MIT License or the Apache License".
_LICENSE_CHOICE_PATTERN = re.compile(
    r"(?: (?:version|v?[0-9]+|license|international|only|or later))* or"
    r"(?: (?:at your option|under|the|terms of|gnu))* "
)


class _Match(NamedTuple):
    """A matched notice, with its starting character offset and word index in the normalised, space-joined text."""

    start: int
    word: int
    notice: Notice

    @property
    def end(self) -> int:
        return self.start + len(self.notice.phrase)


def scan_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the licence findings for each document, without a shuffle.

    - ``matches``: all phrase matches, including overlapping ones, ordered by ``word`` index.
    - ``labels``: the sorted, distinct labels of those matches and of the licences in SPDX tags.
    - ``expression``: all detected expressions joined with AND. A tag contributes its expression, or
      ``unknown`` if malformed. A notice contributes its licence unless a longer notice contains it,
      and notices joined by "or" in the text are treated as alternatives.
    - ``terms``: the lowercase name of the ``Terms`` member that the expression evaluates to.
    - ``score``: the confidence, from 0 to 1, that the text contains licence terms.

    If nothing matches, as with null or empty text, the score is 0 and the expression and terms are null.
    """
    scan_udf = make_value_udf(lambda: LicenseScanner(notices).scan, _FINDINGS_SCHEMA)
    return docs.select("doc_id", scan_udf(bytes_of()).alias("found")).select(
        "doc_id", "found.*"
    )


class LicenseScanner:
    """Scans documents with an Aho-Corasick automaton that is built once per task."""

    def __init__(self, notices: Sequence[Notice]):
        self._automaton = ahocorasick.Automaton()
        for notice in (*notices, _SPDX_TAG):
            self._automaton.add_word(f" {notice.phrase} ", notice)
        self._automaton.make_automaton()

    def scan(self, text: bytes) -> tuple:
        words = normalize_bytes(text).split()
        normalized_text = b" ".join([b"", *words, b""]).decode(errors="replace")
        matches = list(self._matches(normalized_text))
        if not matches:
            return len(words), [], [], None, None, 0.0

        tags, covered_indices = _parse_spdx_tags(
            text, [match.word for match in matches if match.notice == _SPDX_TAG]
        )
        prose_matches = [
            match for match in matches if match.word not in covered_indices
        ]
        expressions = {
            _evaluate_or_unknown(tokens)
            for tokens in {*tags, *_parse_notices(normalized_text, prose_matches)}
        }
        combined = combine("and", sorted(expressions))

        notices = {match.notice for match in matches}
        labels = {notice.label for notice in notices}.union(
            *map(_get_license_families, tags)
        )
        score = 1 - prod(sorted(1 - notice.confidence for notice in notices))
        match_rows = [
            (match.word, match.notice.phrase, match.notice.label) for match in matches
        ]
        return (
            len(words),
            match_rows,
            sorted(labels),
            combined.text,
            combined.terms.name.lower(),
            score,
        )

    def _matches(self, normalized_text: str) -> Iterator[_Match]:
        """Yield matches ordered by start offset, longest first on ties."""
        hits = (
            (end - len(notice.phrase), -end, notice)
            for end, notice in self._automaton.iter(normalized_text)
        )
        prev_start, word_index = 1, 0
        for start, _, notice in sorted(hits):
            word_index += normalized_text.count(" ", prev_start, start)
            prev_start = start
            yield _Match(start, word_index, notice)


def _parse_spdx_tags(
    text: bytes, tag_word_indices: list[int]
) -> tuple[set[tuple[str, ...]], set[int]]:
    """Return each SPDX tag's expression tokens, read from the raw text, and the word indices the tags cover."""
    tags, covered_indices = set(), set()
    if tag_word_indices:
        in_word = np.frombuffer(normalize_bytes(text), np.uint8) != ord(" ")
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False, append=False))
            .reshape(-1, 2)
            .T.copy()
        )
        for word_index, limit in zip(
            tag_word_indices, [*starts[tag_word_indices[1:]], len(text)]
        ):
            start = _AFTER_TAG.match(
                text, ends[word_index + TAG_PHRASE.count(" ")]
            ).end()
            tokens = list(tokenize_expression(text, start, limit))
            tags.add(tuple(token for token, _ in tokens))
            covered_indices.update(
                range(
                    word_index,
                    np.searchsorted(starts, tokens[-1][1] if tokens else start),
                )
            )
    return tags, covered_indices


def _parse_notices(
    normalized_text: str, matches: list[_Match]
) -> Iterator[tuple[str, ...]]:
    """Yield expression tokens for each prose statement: a single notice, or alternatives joined by ``or``."""
    tokens, prev_end = [], 0
    for match in matches:
        if match.end <= prev_end:
            continue
        if tokens and _LICENSE_CHOICE_PATTERN.fullmatch(
            normalized_text, prev_end, match.start
        ):
            tokens.append("or")
        elif tokens:
            yield tuple(tokens)
            tokens = []
        tokens.append(match.notice.label)
        prev_end = match.end
    if tokens:
        yield tuple(tokens)


def _evaluate_or_unknown(tokens: Sequence[str]) -> Expression:
    try:
        return evaluate(tokens)
    except ValueError:
        return Expression("unknown", Terms.UNKNOWN)


def _get_license_families(tokens: Sequence[str]) -> set[str]:
    operands = (
        token
        for prev_token, token in zip(["", *tokens], tokens)
        if prev_token != "with"
    )
    return {
        family_of(token) for token in operands if token not in (*PRECEDENCE, "(", ")")
    }
