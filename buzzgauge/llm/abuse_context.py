"""Use the context of an offensive term to distinguish direct abuse from quotation."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from buzzgauge.llm.fitting import sigmoid
from buzzgauge.llm.words import TokenizedTexts, lookup_indices

# Cue words for reported or discussed speech and for direct address, in English, German, French and Spanish.
REPORTING_WORDS = """
    said says wrote writes told called calling quote quoted quotes reported shouted word words term terms phrase slur
    insult means sagte schrieb nannte wort zitat écrit appelé traité mot citation dijo escribió llamó palabra
""".split()
SECOND_PERSON_WORDS = "you your yours yourself u ur dich dein deine bist tu toi vous eres tú usted".split()

# Context window size and maximum distance to an enclosing quotation mark, in tokens on each side of a term.
_WINDOW, _QUOTATION_REACH = 6, 40
# Intercept and feature weights for the log odds that a term is used abusively.
_PLAIN = 2.5
_QUOTED = -3.0
_REPORTED = -2.0
_ADDRESSED = 1.5

_NORMALIZATION_RULES = [
    (r"(\pL)[*!@$#](\pL)", r"\1_\2"),
    (r"""["“”„«»]""", ' " '),
    (r"""[^\pL\pM\pN_" ]+""", " "),
]


def tokenize_with_quotes(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase words and double quotation marks. Masked words such as "st*pid" remain one token."""
    return TokenizedTexts.of(pc.utf8_lower(texts), _NORMALIZATION_RULES)


def abuse_scores(tokens: TokenizedTexts, positions: np.ndarray) -> np.ndarray:
    """Estimate from context the probability that each token at `positions` is abusive rather than quoted."""
    offsets = tokens.offsets()
    doc_indices = np.searchsorted(offsets, positions, "right") - 1
    doc_starts = offsets[doc_indices]
    doc_ends = offsets[doc_indices + 1]

    def find_positions(terms: list[str]) -> np.ndarray:
        return np.flatnonzero(
            (lookup_indices(tokens.vocabulary, terms) >= 0)[tokens.codes]
        )

    def count_in_window(
        matches: np.ndarray, preceding: int | np.ndarray, following: int
    ) -> np.ndarray:
        start = np.maximum(positions - preceding, doc_starts)
        end = np.minimum(positions + following + 1, doc_ends)
        return np.searchsorted(matches, end) - np.searchsorted(matches, start)

    quotes = find_positions(['"'])
    has_open_quote = count_in_window(quotes, positions - doc_starts, 0) % 2 == 1
    is_quoted = (
        has_open_quote
        & (count_in_window(quotes, _QUOTATION_REACH, 0) > 0)
        & (count_in_window(quotes, 0, _QUOTATION_REACH) > 0)
    )
    is_reported = count_in_window(find_positions(REPORTING_WORDS), _WINDOW, _WINDOW) > 0
    is_addressed = (
        count_in_window(find_positions(SECOND_PERSON_WORDS), _WINDOW, _WINDOW) > 0
    )
    return sigmoid(
        _PLAIN
        + _QUOTED * is_quoted
        + _REPORTED * is_reported
        + _ADDRESSED * is_addressed
    )
