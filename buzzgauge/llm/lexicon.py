"""Fuzzy-match words against a lexicon by running Levenshtein automata over its trie."""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from buzzgauge.llm.arrays import parent_indices, concat_ranges

# Leaves room for three extra characters and the start state in a word's 32-bit automaton.
MAX_TERM_LENGTH = 28
# A term with this suffix is a *stem*, which matches any longer word by prefix.
STEM_WILDCARD = "*"
_MAX_EDIT_DISTANCE = 2
# Words are searched in chunks to cap the size of the character bitmask table, even for large alphabets.
_CELLS_PER_CHUNK = 2**24


def is_stem(term: str) -> bool:
    """Return whether the term is a stem, which matches longer words by prefix."""
    return term.endswith(STEM_WILDCARD)


def allowed_edits(term: str) -> int:
    """Return the term's maximum edit distance. Short terms and stems allow no edits, to avoid false positives."""
    return 0 if is_stem(term) else (len(term) >= 5) + (len(term) >= 9)


@dataclass
class _Node:
    children: dict[str, "_Node"] = field(default_factory=dict)
    term: int | None = None
    stem: int | None = None
    # Maximum edit distance allowed by any term in this node's subtree.
    edits: int = 0


class Lexicon:
    """A trie of distinct terms, each 1 to `MAX_TERM_LENGTH` characters long."""

    def __init__(self, terms: Sequence[str]):
        self.terms = list(terms)
        self._alphabet = sorted(set("".join(terms)))
        self._root = _Node()
        for term_id, term in enumerate(terms):
            chars = term.removesuffix(STEM_WILDCARD)
            if not 0 < len(chars) <= MAX_TERM_LENGTH:
                raise ValueError(
                    f"The term {term!r} must have 1 to {MAX_TERM_LENGTH} characters."
                )
            node = self._root
            for char in chars:
                node = node.children.setdefault(char, _Node())
                node.edits = max(node.edits, allowed_edits(term))
            if is_stem(term):
                node.stem = term_id
            else:
                node.term = term_id

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's nearest term index and edit distance. The index is -1 if no term is within its edit limit.

        Each word has a Wu-Manber bit-parallel automaton: bit i of state e is set if the current trie path is within
        e edits of the word's first i characters. All automata traverse the trie together, and each is pruned from a
        branch once it has no active states. Ties go to the earlier term.

        A word with no exact match that matches one or more stems gets the longest stem. Its suffix counts as one edit.
        """
        chunk_size = _CELLS_PER_CHUNK // (len(self._alphabet) + 1)
        results = [
            self._search(words[start : start + chunk_size])
            for start in range(0, max(len(words), 1), chunk_size)
        ]
        term_ids, edits = np.concatenate(results, axis=1)
        return term_ids, edits

    def _search(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Truncation is safe: a word this long can't match a full term, and later characters don't affect stem matches.
        words = pc.utf8_slice_codeunits(
            words, 0, MAX_TERM_LENGTH + _MAX_EDIT_DISTANCE + 1
        )
        lengths = pc.utf8_length(words).to_numpy()
        char_masks = self._letter_bits(words, lengths)
        accept_bit = np.uint32(1) << lengths.astype(np.uint32)
        length_masks = accept_bit | accept_bit - 1
        term_ids = np.full(len(words), -1)
        edits = np.full(len(words), _MAX_EDIT_DISTANCE + 1)
        stem_ids = np.full(len(words), -1)

        def traverse(
            parent: _Node, active: np.ndarray, prev_states: list[np.ndarray]
        ) -> None:
            length_mask = length_masks[active]
            for char, node in parent.children.items():
                match_mask = char_masks[char][active]
                states = [prev_states[0] << 1 & match_mask]
                for dist in range(node.edits):
                    edit_transitions = (
                        prev_states[dist] | (prev_states[dist] | states[dist]) << 1
                    )
                    states.append(
                        prev_states[dist + 1] << 1 & match_mask
                        | edit_transitions & length_mask
                    )
                nonzero = np.flatnonzero(states[-1] != 0)
                remaining, states = active[nonzero], [
                    state[nonzero] for state in states
                ]
                if node.stem is not None:
                    stem_ids[remaining[states[0] & ~accept_bit[remaining] != 0]] = (
                        node.stem
                    )
                if node.term is not None:
                    for dist in range(allowed_edits(self.terms[node.term]) + 1):
                        hits = remaining[states[dist] & accept_bit[remaining] != 0]
                        hits = hits[
                            (edits[hits] > dist)
                            | (edits[hits] == dist) & (term_ids[hits] > node.term)
                        ]
                        term_ids[hits], edits[hits] = node.term, dist
                if len(remaining):
                    traverse(node, remaining, states)

        traverse(
            self._root,
            np.arange(len(words)),
            [
                length_masks & ((2 << dist) - 1)
                for dist in range(_MAX_EDIT_DISTANCE + 1)
            ],
        )
        is_stem_match = (stem_ids >= 0) & (edits > 0)
        return np.where(is_stem_match, stem_ids, term_ids), np.where(
            is_stem_match, 1, edits
        )

    def _letter_bits(
        self, words: pa.Array, lengths: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Map each lexicon character to per-word bitmasks of the 1-based positions where it occurs."""
        alphabet = self._alphabet
        codepoint_to_row = np.zeros(ord(max(alphabet, default="a")) + 2, np.intp)
        codepoint_to_row[[ord(char) for char in alphabet]] = np.arange(
            1, len(alphabet) + 1
        )
        joined = "".join(words.to_numpy(zero_copy_only=False))
        char_rows = codepoint_to_row.take(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32), mode="clip"
        )
        masks = np.zeros((len(alphabet) + 1, len(words)), np.uint32)
        positions = concat_ranges(np.ones_like(lengths), lengths).astype(np.uint32)
        np.add.at(
            masks.ravel(),
            char_rows * len(words) + parent_indices(lengths),
            np.uint32(1) << positions,
        )
        return dict(zip(alphabet, masks[1:], strict=True))
