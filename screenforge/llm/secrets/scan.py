"""The rules for secrets, and the scan that verifies them on the candidates of the index."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenforge.llm.kernels import text_of
from screenforge.llm.secrets.trigram_index import candidates, build_trigram_postings
from screenforge.llm.secrets.trigram_query import MATCH_ALL, build_trigram_query
from screenforge.llm.sieve import Sieve


class Rule(NamedTuple):
    """A Java regular expression that cannot match the empty text.

    Its matches are taken leftmost first and without overlap. Those whose ``group`` has fewer than
    ``min_chars`` characters are then dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
_KEY_LABEL = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
# Header lines and Base64, perhaps with escaped line ends. A key that is cut off is marked by its first line.
_KEY_BODY = (
    r"(?:\s++[A-Za-z][A-Za-z-]{0,30}: [^\r\n]{0,200}+){0,8}+[\sA-Za-z0-9+/=\\]*+"
)
# The published formats of widely used credentials.
FORMAT_RULES = (
    Rule(
        "private_key", rf"-----BEGIN {_KEY_LABEL}(?:{_KEY_BODY}-----END {_KEY_LABEL})?"
    ),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"(?i)authorization: bearer [\w.~+/=-]{16,}"),
    Rule("url_password", r"://[^\s/:@]{1,64}:[^\s/:@]{3,128}@"),
)
RULES = GENERIC_RULES + FORMAT_RULES

_SPANS_SCHEMA = "array<struct<start: int, rule: int, end: int>>"
_SUM_BLOCK_SIZE = 128


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, postings: DataFrame | None = None
) -> DataFrame:
    """Per row: ``doc_id`` and ``spans``, the ``kind``, ``start`` and ``end`` of each match of a rule.

    Places count code points from 0, ends are exclusive, and spans are ordered by start and then by
    rule. A rule is run only on the documents whose trigrams allow a match, or on all if it has no
    mandatory trigram. ``postings`` is a stored ``trigram_postings`` of ``docs``, if there is one.

    A null or empty text has no spans. Rows with the same id, null included, share their postings but
    are verified one by one, so each gets the spans of its own text.
    """
    queries = {
        number: build_trigram_query(rule.pattern) for number, rule in enumerate(rules)
    }
    queries = {number: query for number, query in queries.items() if query != MATCH_ALL}
    texts = docs.select("doc_id", text_of().alias("text"))
    is_candidate = dict.fromkeys(range(len(rules)), F.lit(True))
    if queries:
        if postings is None:
            postings = build_trigram_postings(
                texts, set().union(*(query.trigrams for query in queries.values()))
            )
        sieve = Sieve.of(candidates(postings, queries), F.col("query"))
        texts = sieve.attach(texts)
        is_candidate |= {number: sieve.may_hold(number) for number in queries}

    verified = [
        F.when(is_candidate[number], _find_match_spans(number, rule))
        for number, rule in enumerate(rules)
    ]
    found = F.sort_array(
        F.flatten(F.array_compact(F.array(F.lit(None).cast(_SPANS_SCHEMA), *verified)))
    )
    kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")

    def named(span: Column) -> Column:
        return F.struct(
            kinds[span.rule].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    return texts.select("doc_id", F.transform(found, named).alias("spans"))


def _find_match_spans(number: int, rule: Rule) -> Column:
    """The places of a rule's matches, or null if there is none.

    SQL gives the matches and the gaps between them but not their places, so the lengths are added up.
    """

    def lengths(group: int) -> Column:
        return F.transform(
            F.regexp_extract_all("text", F.lit(rule.pattern), group),
            lambda s: F.length(s),
        )

    def span(end: Column, length: Column) -> Column:
        return F.struct(
            (end - length).alias("start"), F.lit(number).alias("rule"), end.alias("end")
        )

    def place(matched: Column) -> Column:
        gaps = F.slice(F.split("text", rule.pattern), 1, F.size(matched))
        steps = F.zip_with(gaps, matched, lambda gap, length: F.length(gap) + length)
        spans = F.zip_with(_let(steps, _cumulative_sums), matched, span)
        if rule.min_chars:
            spans = F.zip_with(
                spans,
                lengths(rule.group),
                lambda s, size: F.when(size >= rule.min_chars, s),
            )
        return F.when(F.size(matched) > 0, F.array_compact(spans))

    return _let(lengths(0), place)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _cumulative_sums(values: Column) -> Column:
    """The cumulative sums of an array. Appending copies an array, so long ones are summed in blocks."""

    def scan(numbers: Column, start: Column) -> Column:
        initial = F.array(start).cast("array<int>")
        return F.aggregate(
            numbers,
            initial,
            lambda sums, n: F.array_append(sums, F.element_at(sums, -1) + n),
        )

    def block(start: Column) -> Column:
        return F.slice(values, start, _SUM_BLOCK_SIZE)

    def block_sums(offsets: Column) -> Column:
        return F.transform(
            starts,
            lambda start, i: F.slice(
                scan(block(start), offsets[i]), 2, _SUM_BLOCK_SIZE
            ),
        )

    starts = F.sequence(F.lit(1), F.size(values), F.lit(_SUM_BLOCK_SIZE))
    totals = F.transform(
        starts, lambda start: F.aggregate(block(start), F.lit(0), lambda a, b: a + b)
    )
    return F.flatten(_let(scan(totals, F.lit(0)), block_sums))
