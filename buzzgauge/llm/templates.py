"""Canonical text templates, with numbers, names and units replaced by typed placeholders (*slots*)."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from buzzgauge.llm.arrays import to_list_array, window_hashes
from buzzgauge.llm.words import TokenizedTexts, hash_strings, lookup_indices

# English number words, units of measure and currency, and words capitalised only at the start of a sentence.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
UNIT_NAMES = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile milligram gram kilogram ounce
    pound ton milliliter liter millilitre litre pint gallon second minute hour day week month year cent dollar euro
    degree watt volt byte
""".split()
UNITS = [
    *UNIT_NAMES,
    *(f"{name}s" for name in UNIT_NAMES),
    *"inch inches foot feet percent yen mm cm m km ft mg g kg oz lb lbs ml l sec min h hr mph kph % $ € £ ¥ °".split(),
]
SENTENCE_STARTERS = """
    a after an and are as at but by calculate can compute did do does each every explain find for from given he her his
    how if in is it let of on she so solve suppose that the their then there these they this to was we what when where
    which while who why with write you
""".split()

# A window that is mostly slots, such as a sequence of numbers, is too generic to identify a template.
_MAX_SLOT_FRACTION = 5 / 8
_PLACEHOLDERS = ["<number>", "<unit>", "<name>"]
_NORMALIZATION_RULES = [
    (r"(\d)[.,:/](\d)", r"\1_\2"),
    (r"(\d)(\pL)", r"\1 \2"),
    (r"[%$€£¥°]", r" \0 "),
    (r"[^\pL\pM\pN_%$€£¥° ]+", " "),
]


class Templates:
    """Tokenized texts, lowercased and stripped of punctuation, in both literal and placeholder form.

    A name is any capitalised word that is not a number, unit or common sentence starter.
    """

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts.of(texts, _NORMALIZATION_RULES)
        lowercased = pc.utf8_lower(words.vocabulary)

        def match_vocabulary(pattern: str) -> np.ndarray:
            return pc.match_substring_regex(words.vocabulary, pattern).to_numpy(
                zero_copy_only=False
            )

        slot_type_masks = [
            match_vocabulary(r"^\d[\d_]*$")
            | (lookup_indices(lowercased, NUMBER_WORDS) >= 0),
            lookup_indices(lowercased, UNITS) >= 0,
            match_vocabulary(r"^\p{Lu}\p{Ll}")
            & (lookup_indices(lowercased, SENTENCE_STARTERS) < 0),
        ]
        word_hashes = hash_strings(lowercased)
        self.lengths = words.lengths
        self._offsets = words.offsets()
        self._literal = word_hashes[words.codes]
        self._canonical = np.select(
            slot_type_masks, hash_strings(pa.array(_PLACEHOLDERS)), word_hashes
        )[words.codes]

    def windows(
        self, width: int, may_match: Callable[[np.ndarray], np.ndarray] | None = None
    ) -> pa.RecordBatch:
        """Return each sliding window of `width` words in literal form and, if it has slots, in template form.

        The columns are the text index (`owner`), the word offset in that text (`start`), the `window` hash, and the
        hashes of the slot values (`slots`, empty for literal windows). `may_match` prefilters windows by hash.
        """
        return pa.concat_batches(
            [
                self._windows(width, may_match, as_template)
                for as_template in [False, True]
            ]
        )

    def _windows(
        self, width: int, may_match: Callable | None, as_template: bool
    ) -> pa.RecordBatch:
        tokens = self._canonical if as_template else self._literal
        hashes = window_hashes(tokens, width)
        starts = (
            np.flatnonzero(may_match(hashes)) if may_match else np.arange(len(hashes))
        )
        text_indices = np.searchsorted(self._offsets, starts, "right") - 1
        token_indices = starts[:, None] + np.arange(width)
        is_slot = tokens[token_indices] != self._literal[token_indices]
        slot_counts = is_slot.sum(axis=1)
        is_valid = (
            (starts + width <= self._offsets[text_indices + 1])
            & (slot_counts >= as_template)
            & (slot_counts <= _MAX_SLOT_FRACTION * width)
        )
        return pa.record_batch(
            {
                "owner": text_indices[is_valid],
                "start": (starts - self._offsets[text_indices])[is_valid],
                "window": hashes[starts[is_valid]].view(np.int64),
                "slots": to_list_array(
                    self._literal[token_indices[is_slot & is_valid[:, None]]].view(
                        np.int64
                    ),
                    slot_counts[is_valid],
                ),
            }
        )
