"""Labeling functions (LFs) for weak supervision. Each fires on a text or abstains; no accuracy is assumed."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from screenforge.llm.toxicity.terms import TermIndex

# Each text's votes are packed into a signed 64-bit bitmask.
MAX_LABELING_FUNCTIONS = 63


class Lexicon(NamedTuple):
    """Labeling function that fires if at least ``min_words`` distinct words in the text match its terms."""

    name: str
    terms: Sequence[str]
    votes_toxic: bool = True
    min_words: int = 1


class Pattern(NamedTuple):
    """Labeling function that fires if the text matches an RE2 regular expression."""

    name: str
    expression: str
    votes_toxic: bool = True


LabelingFunction = Lexicon | Pattern

# General English heuristics. Lexicons mined from labelled texts cover other languages and local slang.
DEFAULT_LABELING_FUNCTIONS = (
    Lexicon(
        "insults",
        "idiot* moron* imbecil* cretin dimwit halfwit jerk loser losers clown fool".split(),
    ),
    Lexicon(
        "contempt",
        "stupid dumb pathetic worthless useless disgusting repulsive vile".split(),
    ),
    Lexicon(
        "degrading", "scum scumbag trash garbage vermin filth parasite subhuman".split()
    ),
    Lexicon(
        "swearing",
        "fuck* shit* bullshit asshole* arsehole bastard* bitch* crap damn".split(),
    ),
    Lexicon(
        "courtesy",
        "please thanks thank kindly welcome grateful sincerely regards".split(),
        False,
    ),
    Lexicon(
        "scholarly",
        "furthermore moreover hypothesis methodology theorem appendix".split(),
        False,
    ),
    Pattern(
        "name_calling",
        r"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:idiot|moron|loser|fool|stupid)",
    ),
    Pattern(
        "dismissal",
        r"(?i)\b(?:shut up|go to hell|get lost|drop dead|nobody likes you)\b",
    ),
    Pattern(
        "threat",
        r"(?i)\b(?:(?:will|gonna|going to) (?:kill|hurt|destroy) you|kill yourself)\b",
    ),
    Pattern(
        "masked_swearing", r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole)"
    ),
    Pattern("shouting", r"\b[A-Z]{3,} [A-Z]{3,} [A-Z]{3,}\b"),
    Pattern("exclamations", r"[!?]{3}"),
)


@dataclass(frozen=True)
class LabelingFunctionSet:
    """A set of labeling functions that are applied together."""

    voters: Sequence[LabelingFunction]

    def __post_init__(self):
        if len(self.voters) > MAX_LABELING_FUNCTIONS:
            raise ValueError(f"a panel has at most {MAX_LABELING_FUNCTIONS} voters")

    @property
    def terms(self) -> list[str]:
        return sorted(
            {term for lf in self.voters if isinstance(lf, Lexicon) for term in lf.terms}
        )

    @property
    def toxic_terms(self) -> list[str]:
        return LabelingFunctionSet([lf for lf in self.voters if lf.votes_toxic]).terms

    def ballots(self, texts: pa.Array) -> np.ndarray:
        """Return each text's vote pattern: a bitmask with bit ``n`` set if labeling function ``n`` fires."""
        terms = self.terms
        matrix = TermIndex(texts).count(terms)
        vote_patterns = np.zeros(len(texts), np.int64)
        for bit, lf in enumerate(self.voters):
            if isinstance(lf, Lexicon):
                lexicon_counts = (
                    matrix.counts * np.isin(terms, list(lf.terms))[matrix.terms]
                )
                is_match = (
                    np.bincount(matrix.texts, lexicon_counts, len(texts))
                    >= lf.min_words
                )
            else:
                is_match = pc.match_substring_regex(texts, lf.expression).to_numpy(
                    zero_copy_only=False
                )
            vote_patterns[is_match] |= 1 << bit
        return vote_patterns
