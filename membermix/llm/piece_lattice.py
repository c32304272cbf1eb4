"""SentencePiece segmentation as a best-path search that can be split into independent chunks.

A path is a sequence of pieces, and its score is the sum of its step scores. In a unigram model, a
step's score is the log probability of its piece. In a BPE model, it is zero if running BPE on the
previous and current piece concatenated yields the same two pieces, and negative infinity otherwise.
The BPE segmentation is the only path in which every adjacent pair meets this condition.

The *state* at a chunk boundary is the piece containing the last character before it. A chunk's
transfer matrix holds the best score from each entry state to each exit state. The max-plus product
of two adjacent chunks' matrices is the transfer matrix of their concatenation.
"""

import re
from collections import defaultdict
from functools import cached_property, lru_cache, reduce
from itertools import batched, pairwise
from math import inf

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

_WORD_END_PATTERN = re.compile(f"(?<=[^{SPACE_MARKER}]){SPACE_MARKER}")

# A unigram model scores an unknown character as its lowest piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0

# Appending this protobuf field to a serialized model disables its normalizer: no character map,
# no dummy prefix space, and no whitespace collapsing.
_IDENTITY_NORMALIZER_SPEC = bytes.fromhex("1a06 1200 1800 2000")

# Start and end offsets of a piece in a text.
Span = tuple[int, int]


class PieceModel:
    """A unigram or BPE model with no user-defined symbols and no pieces that span words."""

    def __init__(self, serialized: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=serialized)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        ]
        self.scores = {
            processor.id_to_piece(i): processor.get_score(i) for i in regular_ids
        }
        if any(map(_WORD_END_PATTERN.search, self.scores)):
            raise ValueError("the model has pieces that span words")
        self.longest = max(map(len, self.scores))
        self._unknown_score = min(self.scores.values()) - _UNKNOWN_PENALTY
        self._is_unigram = _supports_nbest(processor)
        self._merged = lru_cache(maxsize=100_000)(self._merge)
        self._verbatim = SentencePieceProcessor(
            model_proto=serialized + _IDENTITY_NORMALIZER_SPEC
        )

    def normalize(self, text: str) -> str:
        return self._processor.normalize(text)

    def word_ids(self, normalized_text: str) -> list[int]:
        """Encode whole words, whose token ids do not depend on the surrounding text."""
        return self._verbatim.encode(normalized_text)

    def step_score(self, prev_piece: str, piece: str) -> float:
        if self._is_unigram:
            return self.scores.get(piece, self._unknown_score)
        expected_pieces = [prev_piece, piece] if prev_piece else [piece]
        return 0.0 if self._merged(prev_piece + piece) == expected_pieces else -inf

    def step_ids(self, prev_piece: str, piece: str) -> list[int]:
        """Encode a piece. Unknown characters use byte fallback, or else one unknown id per run."""
        piece_to_id = self._processor.piece_to_id
        unk_id = self._processor.unk_id()
        if piece in self.scores:
            return [piece_to_id(piece)]
        if piece_to_id("<0x00>") != unk_id:
            return [piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode()]
        return [] if prev_piece and prev_piece not in self.scores else [unk_id]

    @cached_property
    def surfaces(self) -> pa.Array:
        """The surface form of each token as UTF-8 bytes, indexed by token id."""

        def decode_token(token_id: int) -> bytes:
            piece = self._processor.id_to_piece(token_id)
            if self._processor.is_byte(token_id):
                return bytes.fromhex(piece[3:5])
            text = piece if piece in self.scores else self._processor.decode([token_id])
            return text.replace(SPACE_MARKER, " ").encode()

        return pa.array(map(decode_token, range(len(self._processor))), pa.binary())

    def _merge(self, text: str) -> list[str]:
        symbols = list(text)
        while scores := [
            self.scores.get(left + right, -inf) for left, right in pairwise(symbols)
        ]:
            if max(scores) == -inf:
                break
            best_idx = scores.index(max(scores))
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]
        return symbols


@lru_cache(maxsize=1)
def loaded_model(serialized: bytes) -> PieceModel:
    """Load the model, caching it for reuse across a worker's tasks."""
    return PieceModel(serialized)


class Chunk:
    """The `start` to `end` slice of a normalized `text` with one max piece length of context per side.

    Whole words add the same score to every path, so they are excluded and the lattice covers only
    the two words split by the chunk boundaries. For text without spaces, it covers the whole chunk.
    """

    def __init__(self, model: PieceModel, text: str, start: int, end: int):
        word_ends = [
            match.start() for match in _WORD_END_PATTERN.finditer(text, start, end)
        ] or [start]
        self._model, self._joint = model, word_ends[0]
        self._whole_words = text[word_ends[0] : word_ends[-1]]
        self._text = text[: word_ends[0]] + text[word_ends[-1] :]
        self._end = end - len(self._whole_words)
        self._entries, self._exits = self._states(start), self._states(self._end)

    def transfer_matrix(self) -> list[list[float]]:
        paths_by_entry = map(self._best_paths, self._entries)
        return [
            [best_paths.get(state, (-inf,))[0] for state in self._exits]
            for best_paths in paths_by_entry
        ]

    def ids(self, entry_state: int, exit_state: int) -> list[int]:
        """Return the ids of pieces that start in this chunk, on the best path between two states."""
        best_paths = self._best_paths(self._entries[entry_state])
        span = self._exits[exit_state]
        head, tail = [], []
        while prev_span := best_paths[span][1]:
            ids = self._model.step_ids(self._piece(prev_span), self._piece(span))
            (head if span[0] < self._joint else tail).extend(reversed(ids))
            span = prev_span
        return head[::-1] + self._model.word_ids(self._whole_words) + tail[::-1]

    def _piece(self, span: Span) -> str:
        return self._text[span[0] : span[1]]

    def _spans_from(self, start: int) -> list[Span]:
        ends = range(start + 2, min(start + self._model.longest, len(self._text)) + 1)
        multi_char_spans = [
            (start, end) for end in ends if self._text[start:end] in self._model.scores
        ]
        return [(start, start + 1), *multi_char_spans]

    def _states(self, boundary: int) -> list[Span]:
        starts = range(max(0, boundary - self._model.longest), boundary)
        spans = [
            span
            for start in starts
            for span in self._spans_from(start)
            if span[1] >= boundary
        ]
        return spans or [(0, 0)]

    def _best_paths(self, entry_span: Span) -> dict[Span, tuple[float, Span | None]]:
        """Run Viterbi from `entry_span`; map each reachable span to its best score and backpointer."""
        best_paths = {entry_span: (0.0, None)}
        spans_by_end = defaultdict(list, {entry_span[1]: [entry_span]})
        for start in range(entry_span[1], self._end):
            predecessors = spans_by_end.pop(start, [])
            for span in self._spans_from(start) if predecessors else []:
                piece, step_score = self._piece(span), self._model.step_score
                best_step = max(
                    (best_paths[prev][0] + step_score(self._piece(prev), piece), prev)
                    for prev in predecessors
                )
                if best_step[0] > -inf:
                    best_paths[span] = best_step
                    spans_by_end[span[1]].append(span)
        return best_paths


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right).max(axis=1)


def compute_boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the best path's state at every boundary of consecutive chunks, including both ends.

    A bottom-up tree reduction multiplies adjacent matrices. A top-down pass then uses each
    product's entry and exit states to determine the state between its two factors.
    """
    levels = [matrices]
    while len(levels[-1]) > 1:
        levels.append([reduce(max_plus, pair) for pair in batched(levels[-1], 2)])
    states = [0, int(levels.pop()[0][0].argmax())]
    for level in reversed(levels):
        level_states = [0]
        for pair, (entry_state, exit_state) in zip(batched(level, 2), pairwise(states)):
            if len(pair) == 2:
                level_states.append(
                    int((pair[0][entry_state] + pair[1][:, exit_state]).argmax())
                )
            level_states.append(exit_state)
        states = level_states
    return states


def _supports_nbest(processor: SentencePieceProcessor) -> bool:
    """Return whether the model supports n-best encoding, which only unigram models do."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True
