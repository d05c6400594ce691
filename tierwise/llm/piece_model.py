"""Reading a SentencePiece model file and rebuilding it as a tokenizer of the ``tokenizers`` library.

SentencePiece turns every space of a text into the metaspace marker that its pieces hold. Here the marker is turned into
a space instead, in pieces and texts alike. The ids are the same, and an ordinary text needs no replacing either way.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

METASPACE = "▁"

# Field numbers in the model file's protobuf messages: the model, a piece, the trainer spec and the normaliser spec.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5

# Protobuf wire types: varint, length-delimited, and the fixed-width types mapped to their sizes in bytes.
_VARINT = 0
_SIZED = 2
_FIXED_WIDTHS = {1: 8, 5: 4}


class Algorithm(IntEnum):
    """The subword segmentation algorithm of a model."""

    UNIGRAM = 1
    BPE = 2


class PieceType(IntEnum):
    """The type of a vocabulary entry."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry."""

    text: str
    score: float
    kind: PieceType

    @property
    def name(self) -> str:
        """The piece's key in the converted vocabulary.

        Unknown and control pieces must never match input, so they are prefixed with the metaspace marker, which does
        not occur in normalised text.
        """
        return (
            METASPACE + self.text
            if self.kind in (PieceType.UNKNOWN, PieceType.CONTROL)
            else self.text
        )


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and settings of a SentencePiece model. A piece's index in ``pieces`` is its token id."""

    pieces: tuple[Piece, ...]
    algorithm: Algorithm
    byte_fallback: bool
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool
    unknown_surface: str

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse the bytes of a model file. Raises ``ValueError`` if the model cannot be converted faithfully."""
        pieces = []
        settings = {_TRAINER: {}, _NORMALIZER: {}}
        for field_number, value in _iter_proto_fields(serialized):
            if field_number == _PIECES:
                pieces.append(_parse_piece(dict(_iter_proto_fields(value))))
            elif field_number in settings:
                settings[field_number].update(_iter_proto_fields(value))
        if not any(piece.kind is PieceType.UNKNOWN for piece in pieces):
            raise ValueError("not a SentencePiece model")
        trainer = settings[_TRAINER]
        normalizer = settings[_NORMALIZER]
        if trainer.get(_SPACE_AS_SUFFIX) or not normalizer.get(_MARK_SPACES, True):
            raise ValueError(
                "only models that mark the space before a word are supported"
            )
        if any(piece.kind is PieceType.UNUSED for piece in pieces):
            raise ValueError("models with unused pieces are not supported")
        return cls(
            pieces=tuple(pieces),
            algorithm=Algorithm(trainer.get(_ALGORITHM, Algorithm.UNIGRAM)),
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )

    def tokenizer(self) -> Tokenizer:
        """Build the equivalent ``tokenizers`` tokenizer."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm is Algorithm.UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = normalizers.Sequence(list(self._normalizer_steps()))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(list(self._cuts()))
        tokenizer.decoder = decoders.Sequence(list(self._decoder_steps()))
        return tokenizer

    def texts_of(self, piece_type: PieceType) -> list[str]:
        """Return the text of every piece of the given type."""
        return [piece.text for piece in self.pieces if piece.kind is piece_type]

    def _unknown(self) -> Piece:
        return next(piece for piece in self.pieces if piece.kind is PieceType.UNKNOWN)

    def _unigram(self) -> models.Unigram:
        """Build the unigram model.

        Unscored pieces get the minimum score, from which both libraries derive the unknown token's score.

        User-defined pieces are isolated by the pre-tokenizer and scored 0 so that they are not split further. When two
        can overlap, SentencePiece chooses between them by score instead, so such models are rejected.
        """
        if _can_overlap(self.texts_of(PieceType.USER_DEFINED)):
            raise ValueError(
                "unigram models whose user-defined pieces can overlap are not supported"
            )
        min_score = min(
            piece.score for piece in self.pieces if piece.kind is PieceType.NORMAL
        )
        scores = [
            (
                piece.name,
                {PieceType.NORMAL: piece.score, PieceType.USER_DEFINED: 0.0}.get(
                    piece.kind, min_score
                ),
            )
            for piece in self.pieces
        ]
        return models.Unigram(
            scores, self.pieces.index(self._unknown()), self.byte_fallback
        )

    def _bpe(self) -> models.BPE:
        """Build the BPE model, deriving the merges from the vocabulary because the file does not store them.

        Any two pieces that concatenate to a third form a merge, ranked by descending score. SentencePiece breaks ties
        by merging the leftmost pair. Ranking longer left sides first is equivalent, as it extends a piece before
        starting the next. User-defined pieces are isolated by the pre-tokenizer and looked up whole.
        """
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind is PieceType.NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
        return models.BPE(
            {piece.name: token_id for token_id, piece in enumerate(self.pieces)},
            merges,
            unk_token=self._unknown().name,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            ignore_merges=bool(self.texts_of(PieceType.USER_DEFINED)),
        )

    def _normalizer_steps(self) -> Iterator[normalizers.Normalizer]:
        if self.character_map:
            yield normalizers.Precompiled(self.character_map)
        if self.squeeze_spaces:
            yield normalizers.Replace(Regex(rf"\A +|[ {METASPACE}]+\z|(?<= ) +"), "")
        if self.dummy_prefix:
            yield normalizers.Prepend(" ")
        yield normalizers.Replace(METASPACE, " ")

    def _cuts(self) -> Iterator[pre_tokenizers.PreTokenizer]:
        user_defined = sorted(
            self.texts_of(PieceType.USER_DEFINED), key=len, reverse=True
        )
        if user_defined:
            yield pre_tokenizers.Split(
                Regex("|".join(map(re.escape, user_defined))), "isolated"
            )
        if not any(" " in text.lstrip(" ") for text in self.texts_of(PieceType.NORMAL)):
            # No piece spans two words, so split at a word boundary after 200 characters. Splitting per word is slower.
            yield pre_tokenizers.Split(Regex("(?m).{1,200} *[^ ]*"), "isolated")
        if self.byte_fallback and (self.algorithm is Algorithm.UNIGRAM or user_defined):
            # Byte pieces cannot be renamed, so split literal text such as "<0x41>" to keep it from matching one.
            yield pre_tokenizers.Split(
                Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
            )

    def _decoder_steps(self) -> Iterator[decoders.Decoder]:
        yield decoders.ByteFallback()
        yield decoders.Fuse()
        if self.dummy_prefix:
            yield decoders.Strip(" ", left=1)
        yield decoders.Replace(self._unknown().name, self.unknown_surface)


def _can_overlap(texts: list[str]) -> bool:
    """Return whether a proper prefix of any text is also a proper suffix of any text, including itself."""
    splits = [(text[:i], text[i:]) for text in texts for i in range(1, len(text))]
    return not {prefix for prefix, _ in splits}.isdisjoint(
        suffix for _, suffix in splits
    )


def _parse_piece(fields: dict[int, int | bytes]) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode().replace(METASPACE, " "),
        score,
        PieceType(fields.get(_KIND, PieceType.NORMAL)),
    )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == _SIZED
                else (_FIXED_WIDTHS.get(wire_type), pos)
            )
            if size is None or pos + size > len(message):
                raise ValueError("not a SentencePiece model")
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for pos in range(start, len(message)):
        value |= (message[pos] & 0x7F) << 7 * (pos - start)
        if message[pos] < 0x80:
            return value, pos + 1
    raise ValueError("not a SentencePiece model")
