"""A SentencePiece vocabulary as bytes, with the lookup tables used to build a segmentation lattice."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece

from tillroll.errors import InputError
from tillroll.llm.workers import flatten_bytes

SPACE_MARK = "▁"
NO_PIECE = -1
# Any non-identity normaliser changes this text, which contains a full-width letter, two spaces and a tab.
_PROBE = "Ａ  b\t"


class TrieTables(NamedTuple):
    """A trie of the normal pieces, with derived lookup tables.

    `steps[256 * state + byte]` is the next state, or 0, and `piece_at` maps a state to its piece id.
    `shorter` maps each piece to the longest piece that is a proper prefix of it. `joined[256 * a + b]`
    is true if any piece contains byte a followed by byte b.
    """

    steps: np.ndarray
    piece_at: np.ndarray
    shorter: np.ndarray
    joined: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """The bytes and log-probability of each piece, plus the ids of the normal and 256 byte-fallback pieces."""

    pieces: Sequence[bytes]
    log_probabilities: np.ndarray
    ordinary_ids: Sequence[int]
    byte_ids: np.ndarray
    unknown_id: int
    prefix: bytes

    @classmethod
    def load(cls, model_path: str, sharpness: float = 1.0) -> Vocabulary:
        """Load a model, which must use the identity normaliser and byte fallback so that tokenisation is lossless.

        Unigram model scores are log-probabilities. BPE scores are only ranks, so they are converted to
        probabilities using Zipf's law. `sharpness` is an exponent applied to the probabilities (an inverse
        temperature): lower values give more varied segmentations.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
        ids = range(model.get_piece_size())
        byte_ids = [i for i in ids if model.is_byte(i)]
        normalised = model.normalize(_PROBE).replace(SPACE_MARK, " ")
        if len(byte_ids) != 256 or not normalised.endswith(_PROBE):
            raise InputError(
                f"{model_path} must use byte fallback and the identity normaliser"
            )
        if not 0 <= sharpness <= 2:
            raise InputError("sharpness must be from 0 to 2")

        def id_to_bytes(i: int) -> bytes:
            if model.is_byte(i):
                return bytes([int(model.id_to_piece(i)[1:-1], 16)])
            is_special = model.is_control(i) or model.is_unknown(i)
            return (
                model.decode([i])
                if is_special
                else model.id_to_piece(i).replace(SPACE_MARK, " ")
            ).encode()

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ordinary_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        scores = np.array([model.get_score(i) for i in ordinary_ids])
        if (scores == np.round(scores)).all():
            frequencies = 1 / np.arange(1, len(ordinary_ids) + 1)
            scores = np.log(frequencies / frequencies.sum())
        log_probabilities = np.full(len(ids), scores.min())
        log_probabilities[ordinary_ids] = scores
        pieces = list(map(id_to_bytes, ids))
        byte_to_id = np.array(sorted(byte_ids, key=pieces.__getitem__))
        prefix = normalised.removesuffix(_PROBE).encode()
        return cls(
            pieces,
            sharpness * log_probabilities,
            ordinary_ids,
            byte_to_id,
            model.unk_id(),
            prefix,
        )

    def decode(self, sequences: pa.ListArray) -> list[bytes]:
        """Decode each list of ids to bytes. Null and out-of-vocabulary ids decode as the unknown token."""
        ids = sequences.flatten().fill_null(NO_PIECE).to_numpy()
        valid_ids = np.where(
            (ids >= 0) & (ids < len(self.pieces)), ids, self.unknown_id
        )
        data, offsets = flatten_bytes(self._spellings.take(valid_ids))
        bounds = offsets[
            np.cumulative_sum(
                sequences.value_lengths().fill_null(0).to_numpy(), include_initial=True
            )
        ]
        return [
            data[start:end].tobytes().removeprefix(self.prefix)
            for start, end in zip(bounds, bounds[1:])
        ]

    @cached_property
    def tables(self) -> TrieTables:
        """The trie tables, built once per worker because they are a hundred times the size of the model."""
        piece_to_id = {self.pieces[i]: i for i in self.ordinary_ids}
        states = {b"": 0}
        longest_prefix_ids = np.full(len(self.pieces), NO_PIECE)
        for piece, piece_id in piece_to_id.items():
            for length in range(1, len(piece) + 1):
                states.setdefault(piece[:length], len(states))
                longest_prefix_ids[piece_id] = piece_to_id.get(
                    piece[: length - 1], longest_prefix_ids[piece_id]
                )

        transitions = np.zeros(256 * len(states), np.min_scalar_type(len(states)))
        has_byte_pair = np.zeros(256 * 256, bool)
        for prefix, state in list(states.items())[1:]:
            transitions[256 * states[prefix[:-1]] + prefix[-1]] = state
            if len(prefix) > 1:
                has_byte_pair[256 * prefix[-2] + prefix[-1]] = True
        state_to_piece = np.array(
            [piece_to_id.get(prefix, NO_PIECE) for prefix in states]
        )
        return TrieTables(
            transitions,
            state_to_piece,
            longest_prefix_ids,
            has_byte_pair,
            np.array(list(map(len, self.pieces))),
        )

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(self.pieces, pa.large_binary())
