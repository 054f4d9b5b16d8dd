"""An array-backed SentencePiece BPE model, with a pair check that reduces BPE to a path search.

The BPE encoding is not the path with the highest total score. It is the unique path through the
piece lattice in which every adjacent pair, encoded in isolation, yields the same two pieces.
"""

import numpy as np
import pyarrow as pa
import sentencepiece

SPACE_MARKER = "▁"

_CACHE_BITS = 20


def _merge_history(
    piece: str, scores: dict[str, float]
) -> list[tuple[str, str, float]] | None:
    """Run BPE on a piece and return the first part, last part and next merge score at each step.

    Return ``None`` if the merges never produce the piece, so it cannot appear in any encoding.
    """
    parts, history = list(piece), []
    while len(parts) > 1:
        pair_scores = [
            scores.get(left + right, -np.inf) for left, right in zip(parts, parts[1:])
        ]
        if (best_score := max(pair_scores)) == -np.inf:
            return None
        history.append((parts[0], parts[-1], best_score))
        pos = pair_scores.index(best_score)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [*history, (piece, piece, -np.inf)]


class Vocabulary:
    """A model's pieces, with space markers replaced by spaces. Arrays are indexed by piece ID."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor) -> None:
        self.size = model.get_piece_size()
        self.unknown = model.unk_id()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
            for piece_id in range(self.size)
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        if self.unknown in self.byte_ids or any(
            " " in piece.lstrip(" ") for piece in ids
        ):
            raise ValueError(
                "The model needs byte fallback, and no piece that spans two words"
            )
        piece_bytes = {piece_id: piece.encode() for piece, piece_id in ids.items()}
        piece_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        self.spellings = pa.array(
            [piece_bytes.get(piece_id, b"") for piece_id in range(self.size)],
            pa.large_binary(),
        )
        scores = {piece: model.get_score(piece_id) for piece, piece_id in ids.items()}
        self._tabulate_pieces(ids, scores)
        self._tabulate_merges(ids, scores)

    def _tabulate_pieces(self, ids: dict[str, int], scores: dict[str, float]) -> None:
        shape = self.size, max(map(len, ids))
        self.points, self._firsts, self._lasts = (
            np.zeros(shape, np.int32) for _ in range(3)
        )
        self._next_scores = np.full(shape, -np.inf, np.float32)
        self._firsts[self.unknown] = self._lasts[self.unknown] = self.unknown
        self.lengths = np.ones(self.size, np.int32)
        usable_ids = []
        for piece, piece_id in sorted(ids.items()):
            if all(char in ids for char in piece) and (
                history := _merge_history(piece, scores)
            ):
                first_parts, last_parts, self._next_scores[piece_id, : len(piece)] = (
                    zip(*history)
                )
                self._firsts[piece_id, : len(piece)] = [
                    ids[part] for part in first_parts
                ]
                self._lasts[piece_id, : len(piece)] = [ids[part] for part in last_parts]
                self.points[piece_id, : len(piece)] = list(map(ord, piece))
                self.lengths[piece_id] = len(piece)
                usable_ids.append(piece_id)
        self.usable = np.array(usable_ids, np.int32)

    def _tabulate_merges(self, ids: dict[str, int], scores: dict[str, float]) -> None:
        merges = sorted(
            (ids[piece[:split]] * self.size + ids[piece[split:]], score)
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        pair_keys, merge_scores = zip(*merges, (self.size**2, -np.inf))
        self._pairs, self._pair_scores = np.array(pair_keys), np.array(
            merge_scores, np.float32
        )

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's concatenated text as the same two pieces.

        Replays the merges within both pieces, highest score first and leftmost on a tie, and checks
        at each step whether a merge across their boundary would take priority.
        """
        compatible = np.ones(len(left), bool)
        active = np.arange(len(left))
        left_step = right_step = np.zeros(len(left), np.int64)
        while len(active):
            left_idx = (left[active], left_step)
            right_idx = (right[active], right_step)
            pair_keys = (
                self._lasts[left_idx].astype(np.int64) * self.size
                + self._firsts[right_idx]
            )
            pos = np.searchsorted(self._pairs, pair_keys)
            boundary_score = np.where(
                self._pairs[pos] == pair_keys, self._pair_scores[pos], -np.inf
            )
            left_score = self._next_scores[left_idx]
            right_score = self._next_scores[right_idx]
            merges_across = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            compatible[active[merges_across]] = False
            still_active = ~merges_across & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left_step = (left_step + (left_score >= right_score))[still_active]
            right_step = (right_step + (left_score < right_score))[still_active]
            active = active[still_active]
        return compatible


class PairCache:
    """A fixed-size cache for ``Vocabulary.stay_apart``, since only a few pairs are frequent."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._entries = np.full(2**_CACHE_BITS, -1, np.int64)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes each pair's concatenated text as the same two pieces."""
        pair_keys = left.astype(np.int64) * self._vocabulary.size + right
        slots = (pair_keys * 0x9E3779B1 >> 12) & (2**_CACHE_BITS - 1)
        entries = self._entries[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            compatible = self._vocabulary.stay_apart(left[misses], right[misses])
            self._entries[slots[misses]] = entries[misses] = (
                pair_keys[misses] << 1 | compatible
            )
        return entries & 1 == 1
