"""Sample distinct text segmentations using the Gumbel top-k trick, implemented as A* search over a lattice.

Adding Gumbel noise to every path's log-probability and taking the top k samples k paths without
replacement. The noise can be drawn lazily (Maddison, Tarlow and Minka, 2014; Kool, van Hoof and
Welling, 2019). A hypothesis represents all paths with a given prefix, and its priority is their
maximum perturbed score: a Gumbel variable located at their total log-probability, which the lattice
computes exactly, truncated at the parent's priority. The best child inherits its parent's priority,
so each popped hypothesis can be rolled out directly to the end of the text. Rollouts are vectorised
across all words of all texts.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillroll.llm.vocabulary import NO_PIECE, Vocabulary
from tillroll.llm.workers import to_binary_array, flatten_bytes

# This byte never occurs in valid UTF-8, so no piece can span it.
END_OF_WORD = 0xFF
# Words are traversed byte by byte, so longer unbroken runs are split at this interval.
MAX_WORD_BYTES = 1024


class Sample(NamedTuple):
    """A segmentation with its log-probability given the text and its log inclusion probability."""

    ids: np.ndarray
    log_probability: float
    log_inclusion: float


class Path(NamedTuple):
    """Piece ids from the start of a text, with each piece's log-probability given the preceding ones."""

    ids: np.ndarray
    steps: np.ndarray


class Hypothesis(NamedTuple):
    """All paths that share the first `depth` pieces of an emitted `path` and whose next piece is not `excluded`."""

    negative_priority: float
    path: int
    depth: int
    excluded: tuple[int, ...]


def sample_segmentations(
    vocabulary: Vocabulary, texts: Sequence[bytes], seeds: Sequence[int], k: int
) -> list[list[Sample]]:
    """Sample up to `k` distinct segmentations per text, in draw order. Each text uses only its own seed."""
    texts = [vocabulary.prefix + text if text else text for text in texts]
    bounds = np.cumulative_sum(
        np.fromiter(map(len, texts), np.int64), include_initial=True
    )
    lattice = Lattice(vocabulary, np.frombuffer(b"".join(texts), np.uint8), bounds)
    searches = [
        _Search(lattice, start, seed) for start, seed in zip(bounds.tolist(), seeds)
    ]

    draws, ends = np.empty(bounds[-1]), bounds[1:]
    with np.errstate(divide="ignore"):
        for remaining in range(k, 0, -1):
            active_rows = [row for row, search in enumerate(searches) if search.agenda]
            starts = ends.copy()
            for row in active_rows:
                starts[row] = searches[row].take_best()
                searches[row].random.random(out=draws[starts[row] : ends[row]])
            offsets, ids, log_probs = lattice.run_to_ends(starts, draws)
            for row in active_rows:
                searches[row].emit(
                    Path(
                        ids[offsets[row] : offsets[row + 1]],
                        log_probs[offsets[row] : offsets[row + 1]],
                    ),
                    remaining,
                )
    return [search.samples() for search in searches]


class Lattice:
    """Segmentation lattice for a batch of texts, concatenated in `data` and delimited by `bounds`.

    Texts are split into words at positions that no piece can span, and identical words share nodes.
    Each node is one byte of a distinct word. Its edges are the longest piece starting there and all
    pieces that are prefixes of it. `_rest` holds each node's backward score: the log of the total
    probability of all continuations.
    """

    def __init__(self, vocabulary: Vocabulary, data: np.ndarray, bounds: np.ndarray):
        self._tables = vocabulary.tables
        self._log_probabilities = vocabulary.log_probabilities
        self._bounds = bounds
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._tables.joined[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[bounds] = True
        breaks = np.flatnonzero(is_boundary)
        for run in np.flatnonzero(np.diff(breaks) > MAX_WORD_BYTES):
            is_boundary[breaks[run] : breaks[run + 1] : MAX_WORD_BYTES] = True
        self._word_bounds = np.flatnonzero(is_boundary)
        self._words_per_text = np.diff(np.searchsorted(self._word_bounds, bounds))

        words = to_binary_array(data, self._word_bounds).dictionary_encode()
        word_bytes, offsets = flatten_bytes(words.dictionary)
        word_bytes = np.insert(word_bytes, offsets[1:], END_OF_WORD)
        offsets = offsets + np.arange(len(offsets))
        # Subtracting a word's shift from a byte position in that word gives the node index.
        self._shift = self._word_bounds[:-1] - offsets[words.indices.to_numpy()]
        self._longest = self._longest_pieces(word_bytes, vocabulary.byte_ids)
        self._longest[offsets[1:] - 1] = NO_PIECE
        self._rest = np.zeros(len(word_bytes))
        self._sum_backwards(offsets[1:] - 2)

    def edges(self, position: int) -> dict[int, float]:
        """Return the pieces that can start at byte `position`, mapped to their log-probabilities."""
        node = (
            position
            - self._shift[self._word_bounds.searchsorted(position, "right") - 1]
        )
        edges, piece = {}, self._longest[node]
        while piece != NO_PIECE:
            edges[int(piece)] = self._through(node, piece) - self._rest[node]
            piece = self._tables.shorter[piece]
        return edges

    def length_of(self, ids: np.ndarray) -> int:
        """Return the total byte length of the given pieces."""
        return int(self._tables.lengths[ids].sum())

    def run_to_ends(
        self, starts: np.ndarray, draws: np.ndarray
    ) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Sample each text's remaining pieces from its position in `starts`, using per-position uniform `draws`.

        Returns per-text offsets, followed by the two arrays they index: piece ids and log-probabilities.
        """
        position = np.maximum(
            self._word_bounds[:-1], np.repeat(starts, self._words_per_text)
        )
        pending = position < self._word_bounds[1:]
        position = position[pending]
        node = position - self._shift[pending]
        piece, draw = self._longest[node], draws[position]
        sampled_ids = np.full(len(draws), NO_PIECE, np.int32)
        log_probs = np.empty(len(draws))
        while len(position):
            # Try one piece per word: accept it, or fall back to a shorter one at the same position.
            sampled_ids[position] = piece
            log_probs[position] = log_prob = (
                self._through(node, piece) - self._rest[node]
            )
            draw -= np.exp(log_prob)
            shorter = self._tables.shorter[piece]
            accepted = (draw < 0) | (shorter == NO_PIECE)
            advance = self._tables.lengths[piece] * accepted
            position += advance
            node += advance
            piece = np.where(accepted, self._longest[node], shorter)
            draw = np.where(accepted, draws.take(position, mode="clip"), draw)
            active = np.flatnonzero(piece != NO_PIECE)
            position = position[active]
            node = node[active]
            piece = piece[active]
            draw = draw[active]
        piece_starts = np.flatnonzero(sampled_ids != NO_PIECE)
        return (
            np.searchsorted(piece_starts, self._bounds).tolist(),
            sampled_ids[piece_starts],
            log_probs[piece_starts],
        )

    def _through(self, node: np.ndarray, piece: np.ndarray) -> np.ndarray:
        return (
            self._log_probabilities[piece]
            + self._rest[node + self._tables.lengths[piece]]
        )

    def _longest_pieces(
        self, word_bytes: np.ndarray, byte_ids: np.ndarray
    ) -> np.ndarray:
        longest = byte_ids[word_bytes]
        node = np.arange(len(word_bytes))
        state = np.zeros(len(word_bytes), np.intp)
        length = 0
        while len(node):
            state = self._tables.steps[256 * state + word_bytes[length:][node]]
            active = np.flatnonzero(state)
            node = node[active]
            state = state[active].astype(np.intp)
            length = length + 1
            piece = self._tables.piece_at[state]
            matched = np.flatnonzero(piece != NO_PIECE)
            longest[node[matched]] = piece[matched]
        return longest

    def _sum_backwards(self, node: np.ndarray) -> None:
        while len(node):
            piece = self._longest[node]
            base_score = self._through(node, piece)
            ratio = np.ones(len(node))
            active = np.arange(len(node))
            while len(
                remaining := np.flatnonzero(
                    (piece := self._tables.shorter[piece]) != NO_PIECE
                )
            ):
                active = active[remaining]
                piece = piece[remaining]
                ratio[active] += np.exp(
                    self._through(node[active], piece) - base_score[active]
                )
            self._rest[node] = base_score + np.log(ratio)
            node = node[self._longest[node - 1] != NO_PIECE] - 1


class _Search:
    """A* search state for one text: a priority queue of hypotheses and the paths emitted so far."""

    def __init__(self, lattice: Lattice, start: int, seed: int):
        self._lattice, self._start = lattice, start
        self.random = np.random.default_rng(seed)
        self._taken = Hypothesis(-self.random.gumbel(), -1, 0, ())
        self.agenda = [self._taken]
        self._paths: list[Path] = []
        self._prefix = Path(np.empty(0, np.int32), np.empty(0))
        self._untried: float | None = None

    def take_best(self) -> int:
        """Pop the best hypothesis, sample its next piece and return the position where its rollout starts."""
        self._taken = heapq.heappop(self.agenda)
        if not self._paths:
            return self._start
        ids, log_probs = (
            values[: self._taken.depth + 1].copy()
            for values in self._paths[self._taken.path]
        )
        edges = self._lattice.edges(self._start + self._lattice.length_of(ids[:-1]))
        allowed = {
            piece: log_prob
            for piece, log_prob in edges.items()
            if piece not in self._taken.excluded
        }
        piece = max(allowed, key=lambda piece: allowed[piece] + self.random.gumbel())
        ids[-1], log_probs[-1] = piece, allowed.pop(piece)
        self._prefix, self._untried = Path(ids, log_probs), sum(
            map(math.exp, allowed.values())
        )
        return self._start + self._lattice.length_of(ids)

    def emit(self, rollout: Path, remaining: int) -> None:
        """Record the completed path and enqueue its top `remaining` branches, as no others can still be popped."""
        path = Path(*map(np.concatenate, zip(self._prefix, rollout)))
        self._paths.append(path)
        depth = self._taken.depth
        branch_probs = -np.expm1(np.minimum(path.steps[depth:], 0))
        if self._untried is not None:
            branch_probs[0] = self._untried
        log_mass = (path.steps.cumsum() - path.steps)[depth:] + np.log(branch_probs)
        perturbed = log_mass - np.log(
            self.random.standard_exponential(len(branch_probs))
        )
        for _ in range(min(remaining, len(branch_probs))):
            if perturbed[offset := int(perturbed.argmax())] == -math.inf:
                break
            truncated = np.logaddexp(self._taken.negative_priority, -perturbed[offset])
            excluded = (
                *(() if offset else self._taken.excluded),
                int(path.ids[depth + offset]),
            )
            heapq.heappush(
                self.agenda,
                Hypothesis(truncated, len(self._paths) - 1, depth + offset, excluded),
            )
            perturbed[offset] = -math.inf

    def samples(self) -> list[Sample]:
        """Return the emitted paths as samples, using the best remaining priority as the inclusion threshold."""
        threshold = -self.agenda[0].negative_priority if self.agenda else -math.inf
        log_probs = [float(path.steps.sum()) for path in self._paths]
        return [
            Sample(path.ids, log_prob, _gumbel_log_survival(log_prob - threshold))
            for path, log_prob in zip(self._paths, log_probs)
        ]


def _gumbel_log_survival(margin: float) -> float:
    """Return the log-probability that a standard Gumbel variable exceeds `-margin`."""
    return margin if margin < -30 else math.log(-math.expm1(-math.exp(min(margin, 30))))
