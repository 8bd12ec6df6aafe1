"""Load a SentencePiece model file (Kudo and Richardson 2018) into a vocabulary table and text-processing rules."""

import struct
from collections import defaultdict
from dataclasses import dataclass
from enum import IntEnum
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece

from stocktide.errors import InputError

# SentencePiece's whitespace marker. Words and pieces here use a plain space, which takes one byte instead of three.
SPACE_MARK = "▁"

_INFINITE_RANK = 2**31 - 1
_UNKNOWN_PENALTY = 10.0

# `tails` for a single character: its only tail is itself, and it has no internal merges.
SINGLE_CHAR_TAIL = [_INFINITE_RANK, _INFINITE_RANK]


class _PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    BYTE = 6


class _MergeHistory(NamedTuple):
    """Summary of the BPE merges that form a piece. A merge's time is the highest rank merged up to that point.

    The final merge has a right half of length `right_size`, formed at time `right_formed`. The trailing symbol grows as
    merges are applied. For each of its lengths, `tails` stores two values: the time it is merged into a longer symbol,
    and the highest rank merged while it exists (-1 if it never exists).
    """

    right_size: int
    right_formed: int
    tails: list[int]


@dataclass(frozen=True, eq=False)
class TextRules:
    """The model data that executors need to normalise text, split it into words and decode token ids.

    `joinable[256 * a + b]` is true if byte `b` can follow byte `a` within a single character or piece.
    """

    adds_space: bool
    normalizer: sentencepiece.SentencePieceProcessor | None
    joinable: np.ndarray
    spellings: pa.Array
    is_control: np.ndarray
    starts_word: np.ndarray
    unknown_id: int

    def normalize(self, text: bytes) -> bytes:
        """Normalise text to the form used in the vocabulary."""
        if self.normalizer is not None:
            text = self.normalizer.normalize(text.decode()).encode()
        elif self.adds_space and text:
            text = b" " + text
        return text.replace(SPACE_MARK.encode(), b" ")


@dataclass(frozen=True, eq=False)
class PieceModel:
    """A parsed model. `pieces` has `piece, id`, plus `score` (unigram) or `rank` and `_MergeHistory` fields (BPE)."""

    pieces: pa.Table
    merges_pairs: bool
    longest_piece: int
    unknown_score: float
    byte_ids: list[int]
    rules: TextRules


@cache
def load_piece_model(path: str) -> PieceModel:
    """Load a unigram or BPE `.model` file. Other model types and user-defined or unused pieces raise `InputError`."""
    data = Path(path).read_bytes()
    # Indices are the field numbers of ModelProto, TrainerSpec and NormalizerSpec in SentencePiece's protobuf schema.
    model = _fields(data)
    trainer = _fields(b"".join(model[2]))
    normalizer = _fields(b"".join(model[3]))
    model_type = _last_or_default(trainer[3], 1)
    has_suffix_spaces = _last_or_default(trainer[24], 0)
    adds_space = _last_or_default(normalizer[3], 1)
    needs_normalizer = _last_or_default(normalizer[2], b"") or _last_or_default(
        normalizer[4], 1
    )
    entries = [_fields(entry) for entry in model[1]]
    texts = [entry[1][0].decode().replace(SPACE_MARK, " ") for entry in entries]
    scores = np.array(
        [
            struct.unpack("<f", _last_or_default(entry[2], bytes(4)))[0]
            for entry in entries
        ]
    )
    piece_types = np.array(
        [_last_or_default(entry[3], _PieceType.NORMAL) for entry in entries]
    )
    if (
        model_type not in (1, 2)
        or has_suffix_spaces
        or not np.isin(piece_types, list(_PieceType)).all()
    ):
        raise InputError(
            f"{path} is not a unigram or BPE model made of ordinary, byte and control pieces."
        )

    ids = np.flatnonzero(piece_types == _PieceType.NORMAL).astype(np.int32)
    pieces = pa.table(
        {
            "piece": [texts[piece_id] for piece_id in ids],
            "id": ids,
            "score": scores[ids],
        }
    )
    rules = TextRules(
        adds_space=bool(adds_space),
        normalizer=(
            sentencepiece.SentencePieceProcessor(model_proto=data)
            if needs_normalizer
            else None
        ),
        joinable=_joinable_bytes(pieces["piece"].to_pylist()),
        spellings=pa.array(map(_piece_to_bytes, texts, piece_types), pa.binary()),
        is_control=piece_types == _PieceType.CONTROL,
        starts_word=np.array([text.startswith(" ") for text in texts]),
        unknown_id=int(np.argmax(piece_types == _PieceType.UNKNOWN)),
    )
    return PieceModel(
        pieces=_with_merge_histories(pieces) if model_type == 2 else pieces,
        merges_pairs=model_type == 2,
        longest_piece=max(len(texts[piece_id]) for piece_id in ids),
        unknown_score=float(scores[ids].min()) - _UNKNOWN_PENALTY,
        byte_ids=sorted(
            np.flatnonzero(piece_types == _PieceType.BYTE).tolist(),
            key=texts.__getitem__,
        ),
        rules=rules,
    )


def _piece_to_bytes(text: str, kind: int) -> bytes:
    if kind == _PieceType.BYTE:
        return bytes([int(text[1:-1], 16)])
    return {_PieceType.UNKNOWN: " ⁇ ", _PieceType.CONTROL: ""}.get(kind, text).encode()


def _joinable_bytes(pieces: list[str]) -> np.ndarray:
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        joinable[pair] = True
    return joinable.ravel()


def _with_merge_histories(pieces: pa.Table) -> pa.Table:
    """Return the pieces reachable through BPE merges, with their merge rank and merge history."""
    texts = pieces["piece"].to_pylist()
    ranks = dict(
        zip(
            texts,
            np.unique(-pieces["score"].to_numpy(), return_inverse=True)[1].tolist(),
        )
    )
    rows = [
        {"piece": text, "id": piece_id, "rank": ranks[text]} | history._asdict()
        for text, piece_id in zip(texts, pieces["id"].to_pylist())
        if (history := _merge_history(text, ranks))
    ]
    int_fields = dict.fromkeys(["id", "rank", "right_size", "right_formed"], pa.int32())
    return pa.Table.from_pylist(
        rows,
        pa.schema({"piece": pa.string(), **int_fields, "tails": pa.list_(pa.int32())}),
    )


def _merge_history(piece: str, ranks: dict[str, int]) -> _MergeHistory | None:
    """Return a piece's merge history, or None if its characters never merge into a single symbol."""
    symbols = list(piece)
    formed_at = [-1] * len(piece)
    right_half = (0, -1)
    merged_at = [_INFINITE_RANK] * len(piece)
    max_ranks = [-1] * (len(piece) - 1) + [_INFINITE_RANK]
    while len(symbols) > 1:
        rank, pos = min(
            (ranks.get(left + right, _INFINITE_RANK), pos)
            for pos, (left, right) in enumerate(pairwise(symbols))
        )
        if rank == _INFINITE_RANK:
            return None
        right_half = (len(symbols[-1]), formed_at[-1])
        tail_index = len(symbols[-1]) - 1
        merged_at[tail_index], max_ranks[tail_index] = max(rank, *formed_at), max(
            rank, max_ranks[tail_index]
        )
        symbols[pos : pos + 2], formed_at[pos : pos + 2] = [
            symbols[pos] + symbols[pos + 1]
        ], [max(rank, *formed_at[pos : pos + 2])]
    return _MergeHistory(
        *right_half, [value for pair in zip(merged_at, max_ranks) for value in pair]
    )


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values keyed by field number: integers for varints, otherwise bytes."""
    fields, pos = defaultdict(list), 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        fields[tag >> 3].append(value)
    return fields


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _last_or_default(values: list, default):
    return values[-1] if values else default
