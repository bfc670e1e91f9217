"""Lookup tables for a trained SentencePiece model, plus the executor-side steps before and after the lattice search."""

import os
from collections.abc import Mapping
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from buzzgauge.llm.arrays import (
    to_list_array,
    to_string_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from buzzgauge.llm.words import lookup_indices

DEFAULT_MODEL = "piece_bpe_32k.model"
# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"
# Lattice cost is quadratic in word length, so longer words are split at a piece boundary.
MAX_WORD_LENGTH = 1024
# Path values at or above this offset encode a piece as `id * MAX_WORD_LENGTH + start`. Lower values are costs.
PIECE_MARK = 2**60


def default_model_path() -> str:
    """Return the path of `DEFAULT_MODEL` in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


class PieceModel:
    """The vocabulary of a unigram or BPE model, with a cost for each piece.

    Single characters have zero cost. A longer unigram piece costs its negative log probability minus that of its
    characters. A BPE piece's cost is the list of merges that build it, each as `rank * MAX_WORD_LENGTH + position`.
    User-defined symbols aren't supported.
    """

    def __init__(self, model_proto: bytes):
        self._processor = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model_proto
        )
        ids = range(processor.get_piece_size())
        special_checks = [
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        ]
        self.ids = {
            processor.id_to_piece(i): i
            for i in ids
            if not any(check(i) for check in special_checks)
        }
        self._byte_ids = [i for i in ids if processor.is_byte(i)]
        self.unknown_id = processor.unk_id()
        self.is_unigram = _supports_nbest(processor)
        self.adds_space = processor.normalize("a").startswith(SPACE_MARK)

        bigrams = np.array(
            [(ord(a), ord(b)) for piece in self.ids for a, b in pairwise(piece)], int
        ).reshape(-1, 2)
        alphabet = np.unique(bigrams)
        # Index 0 covers all characters found in no multi-character piece, including those past the end of the table.
        self._letters = np.zeros(
            alphabet.max(initial=0) + 2, np.min_scalar_type(len(alphabet))
        )
        self._letters[alphabet] = np.arange(1, len(alphabet) + 1)
        self._joinable = np.zeros((len(alphabet) + 1,) * 2, bool)
        self._joinable[tuple(self._letters[bigrams].T)] = True

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a `.model` file. The model is serialized with the tasks, so executors don't need the file."""
        return cls(Path(path or default_model_path()).read_bytes())

    def piece_table(self) -> pa.Table:
        """Return every multi-character `piece` that encoding can produce, with the `step` it adds to a lattice path.

        A step is the piece's cost followed by its encoded id and start, both for a piece at the start of the word.
        """
        costs = {
            piece: round(-self._processor.get_score(i) * 2**24)
            for piece, i in self.ids.items()
        }
        rank_by_cost = {
            cost: rank for rank, cost in enumerate(sorted(set(costs.values())))
        }
        ranks = {piece: rank_by_cost[cost] for piece, cost in costs.items()}
        steps = {}
        for piece in (piece for piece in costs if len(piece) > 1):
            cost = (
                [costs[piece] - sum(map(costs.get, piece))]
                if self.is_unigram
                else _trace_bpe_merges(piece, ranks)
            )
            if cost is not None:
                steps[piece] = [*cost, PIECE_MARK + self.ids[piece] * MAX_WORD_LENGTH]
        return pa.table({"piece": list(steps), "step": list(steps.values())})

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Normalize texts and pre-tokenize them into words, splitting between characters never adjacent in a piece.

        Texts that still have a word longer than `MAX_WORD_LENGTH` are split further. No split changes the token ids.
        """
        normalized = [self._processor.normalize(text) for text in texts.to_pylist()]
        offsets = lengths_to_offsets(np.array([len(text) for text in normalized]))
        joined = "".join(normalized)
        char_ids = self._letters.take(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32), mode="clip"
        )
        is_boundary = np.ones(len(joined) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[char_ids[:-1], char_ids[1:]]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        for text_id in np.unique(
            np.searchsorted(
                offsets, bounds[:-1][np.diff(bounds) > MAX_WORD_LENGTH], "right"
            )
            - 1
        ):
            is_boundary[
                offsets[text_id] + self._further_cuts(texts[text_id].as_py())
            ] = True
        bounds = np.flatnonzero(is_boundary)

        encoded = np.frombuffer(joined.encode() + b" ", np.uint8)
        words = to_string_array(encoded, np.flatnonzero(encoded & 0xC0 != 0x80)[bounds])
        return to_list_array(words, np.diff(np.searchsorted(bounds, offsets)))

    def spell(self, words: pa.Array, paths: pa.ListArray) -> pa.ListArray:
        """Return each word's token ids: the pieces in its path, with single characters or byte fallback in the gaps."""
        lengths = pc.utf8_length(words).to_numpy()
        joined = "".join(words.to_numpy(zero_copy_only=False))
        encoded = np.frombuffer(joined.encode(), np.uint8)
        offsets = np.append(np.flatnonzero(encoded & 0xC0 != 0x80), len(encoded))
        piece_lengths = np.ones(self._processor.get_piece_size(), int)
        piece_lengths[list(self.ids.values())] = [len(piece) for piece in self.ids]

        characters = to_string_array(encoded, offsets)
        ids = np.array([*self.ids.values(), self.unknown_id], np.int32)[
            lookup_indices(characters, self.ids)
        ]
        piece_ids, starts = np.divmod(
            paths.flatten().to_numpy() - PIECE_MARK, MAX_WORD_LENGTH
        )
        starts += lengths_to_offsets(lengths)[paths.value_parent_indices().to_numpy()]
        ids[starts] = piece_ids

        use_bytes = (ids == self.unknown_id) & bool(self._byte_ids)
        counts = np.where(use_bytes, np.diff(offsets), 1)
        counts[concat_ranges(starts + 1, piece_lengths[piece_ids] - 1)] = 0
        tokens = np.repeat(ids, counts)
        tokens[np.repeat(use_bytes, counts)] = np.take(
            self._byte_ids, encoded[np.repeat(use_bytes, np.diff(offsets))]
        )
        return to_list_array(tokens, segment_sums(counts, lengths))

    def surfaces(self) -> list[bytes]:
        """Return the surface form of each piece as UTF-8 bytes, indexed by id."""
        return [self._surface(i) for i in range(self._processor.get_piece_size())]

    def _further_cuts(self, text: str) -> np.ndarray:
        """Return offsets of SentencePiece token boundaries in the normalized text, less than `MAX_WORD_LENGTH` apart.

        No merge and no edge of the best path crosses these boundaries, so each side can be segmented independently.
        """

        def count_characters(piece: str) -> int:
            is_byte = self._processor.is_byte(self._processor.piece_to_id(piece))
            return int(piece[3:5], 16) & 0xC0 != 0x80 if is_byte else len(piece)

        end_offsets = np.cumsum(
            [
                count_characters(piece)
                for piece in self._processor.encode(text, out_type=str)
            ]
        )
        return end_offsets[
            np.unique(end_offsets // (MAX_WORD_LENGTH // 4), return_index=True)[1]
        ]

    def _surface(self, piece_id: int) -> bytes:
        piece = self._processor.id_to_piece(piece_id)
        if self._processor.is_byte(piece_id):
            return bytes.fromhex(piece[3:5])
        if self._processor.is_control(piece_id) or self._processor.is_unknown(piece_id):
            return self._processor.decode([piece_id]).encode()
        return piece.replace(SPACE_MARK, " ").encode()


def _supports_nbest(processor: sentencepiece.SentencePieceProcessor) -> bool:
    """Check for n-best encoding, which only unigram models support. SentencePiece doesn't expose the model type."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True


def _trace_bpe_merges(piece: str, ranks: Mapping[str, int]) -> list[int] | None:
    """Return the BPE merges that build the piece from its characters, or None if the piece is unreachable."""
    bounds, merges = list(range(len(piece) + 1)), []
    while len(bounds) > 2:
        pairs = (
            (piece[start:end], middle)
            for start, middle, end in zip(bounds, bounds[1:], bounds[2:], strict=False)
        )
        candidates = [(ranks[pair], middle) for pair, middle in pairs if pair in ranks]
        if not candidates:
            return None
        rank, middle = min(candidates)
        if merges and rank < merges[-1] // MAX_WORD_LENGTH:
            raise ValueError(
                f"The piece {piece!r} is ranked before one of its parts, which BPE training never does."
            )
        merges.append(rank * MAX_WORD_LENGTH + middle)
        bounds.remove(middle)
    return merges
