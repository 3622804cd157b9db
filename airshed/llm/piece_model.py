"""SentencePiece vocabulary and the piece lookup table used to build segmentation lattices."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import pyarrow as pa

from airshed.llm.shipping import read_vocabulary

NO_MERGE_RANK = 2**31 - 1

_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary with byte fallback. Pieces use plain spaces instead of the U+2581 marker.

    `pieces` maps each normal piece to its id and score, and `byte_ids` holds the ids of the 256 byte tokens. All
    other ids, such as control symbols, are never emitted and are skipped when decoding. If `merges` is true,
    scores are BPE merge priorities; otherwise they are unigram log-probabilities.
    """

    pieces: Mapping[str, tuple[int, float]]
    byte_ids: Sequence[int]
    merges: bool
    dummy_prefix: bool = True

    @classmethod
    def load(cls, path: Path | str) -> "PieceModel":
        """Load a unigram or BPE `.model` file. The model must use byte fallback and no text normalization."""
        # Import lazily, because executors use the model but never parse the file.
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

        proto = ModelProto.FromString(read_vocabulary(path))
        trainer = proto.trainer_spec
        normalizer = proto.normalizer_spec
        if (
            trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE)
            or not trainer.byte_fallback
            or trainer.treat_whitespace_as_suffix
            or normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces
            or any(
                entry.type in (entry.USER_DEFINED, entry.UNUSED)
                for entry in proto.pieces
            )
        ):
            raise ValueError(
                f"{path} needs byte fallback, no normalisation and no user-defined symbols"
            )
        entries = list(enumerate(proto.pieces))
        pieces = {
            e.piece.replace(_SPACE_MARKER, " "): (token_id, e.score)
            for token_id, e in entries
            if e.type == e.NORMAL
        }
        byte_ids = [
            token_id
            for _, token_id in sorted(
                (e.piece, token_id) for token_id, e in entries if e.type == e.BYTE
            )
        ]
        return cls(
            pieces,
            byte_ids,
            trainer.model_type == TrainerSpec.BPE,
            normalizer.add_dummy_prefix,
        )

    @property
    def unknown_score(self) -> float:
        """The unigram score of an out-of-vocabulary character."""
        return (
            min((score for _, score in self.pieces.values()), default=0.0)
            - _UNKNOWN_PENALTY
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes of each token, indexed by id."""
        bytes_by_id = {
            token_id: piece.encode() for piece, (token_id, _) in self.pieces.items()
        }
        bytes_by_id |= {
            token_id: bytes([value]) for value, token_id in enumerate(self.byte_ids)
        }
        return [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]

    def table(self) -> pa.Table:
        """Return one row per `piece` with its `id` and either its `score` (unigram) or its merge history (BPE).

        For BPE, merges with a lower `rank` are applied first. `head` and `tail` track the piece's first and last
        symbol during merging. For a symbol of `n` characters, element `2 n - 2` is the highest rank applied up to
        its creation, and the next element is the highest rank applied from then until it is consumed. Both
        are -1 if no such symbol ever existed. Pieces that no merge sequence can produce are omitted.
        """
        if not self.merges:
            rows = [
                {"piece": piece, "id": token_id, "score": score}
                for piece, (token_id, score) in self.pieces.items()
            ]
            return pa.Table.from_pylist(
                rows, pa.schema({"piece": "string", "id": "int32", "score": "float64"})
            )
        rank_by_score = {
            score: rank
            for rank, score in enumerate(
                sorted({s for _, s in self.pieces.values()}, reverse=True)
            )
        }
        ranks = {
            piece: rank_by_score[score] for piece, (_, score) in self.pieces.items()
        }
        rows = [
            {
                "piece": piece,
                "id": token_id,
                "rank": ranks[piece],
                "head": histories[0],
                "tail": histories[1],
            }
            for piece, (token_id, _) in self.pieces.items()
            if (histories := _boundary_merge_histories(piece, ranks))
        ]
        history_type = pa.list_(pa.int32())
        schema = pa.schema(
            {
                "piece": "string",
                "id": "int32",
                "rank": "int32",
                "head": history_type,
                "tail": history_type,
            }
        )
        return pa.Table.from_pylist(rows, schema)


def _boundary_merge_histories(
    piece: str, ranks: Mapping[str, int]
) -> tuple[list[int], list[int]] | None:
    """Run BPE on `piece` alone and return its head and tail merge histories, or None if BPE cannot produce it."""
    symbols, max_rank = list(piece), -1
    head = [-1] * 2 * len(piece)
    tail = [-1] * 2 * len(piece)
    while len(symbols) > 1:
        rank, idx = min(
            (ranks.get(left + right, NO_MERGE_RANK), idx)
            for idx, (left, right) in enumerate(pairwise(symbols))
        )
        if rank == NO_MERGE_RANK:
            return None
        max_rank = max(max_rank, rank)
        previous_ends = (symbols[0], symbols[-1])
        symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        for history, old, new in zip(
            (head, tail), previous_ends, (symbols[0], symbols[-1])
        ):
            history[2 * len(old) - 1] = max(history[2 * len(old) - 1], rank)
            if new != old:
                history[2 * len(new) - 2] = max_rank
    head[-1] = tail[-1] = NO_MERGE_RANK
    return head, tail
