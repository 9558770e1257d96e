"""Parse a SentencePiece model file and build an equivalent encoder with the tokenizers library."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import cached_property
from io import BytesIO
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers

from pursewatch.primitives.shipping import register_module_by_value

register_module_by_value(__name__)

METASPACE = "▁"

# Field numbers and enum values from SentencePiece's ModelProto, TrainerSpec and NormalizerSpec.
_PIECE, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2


class Kind(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: int

    @property
    def matches_text(self) -> bool:
        """Whether the piece represents its literal text, unlike ``<s>`` or ``<0x0A>``."""
        return self.kind in (Kind.NORMAL, Kind.USER_DEFINED)


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, ordered by token ID, with its encoding and decoding settings."""

    pieces: tuple[Piece, ...]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: bytes
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> "PieceModel":
        """Parse the protobuf of a unigram or BPE model that prefixes words with a space marker."""
        fields = list(_fields(model_bytes))
        sections = dict(fields)
        trainer_spec = dict(_fields(sections.get(_TRAINER, b"")))
        normalizer_spec = dict(_fields(sections.get(_NORMALISER, b"")))
        if (
            trainer_spec.get(_ALGORITHM, _UNIGRAM) not in (_UNIGRAM, _BPE)
            or _PIECE not in sections
        ):
            raise ValueError("Only unigram and BPE SentencePiece models are supported.")
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not normalizer_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError(
                "Only models that mark spaces at the start of words are supported."
            )
        entries = (
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        )
        return cls(
            pieces=tuple(map(_parse_piece, entries)),
            is_unigram=trainer_spec.get(_ALGORITHM, _UNIGRAM) == _UNIGRAM,
            byte_fallback=bool(trainer_spec.get(_BYTE_FALLBACK)),
            unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
            character_map=normalizer_spec.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer_spec.get(_SQUEEZE_SPACES, True)),
        )

    def encodes_words_apart(self) -> bool:
        """Return whether words encode independently, so 'a b' always encodes as 'a' then 'b'."""
        spans_words = any(
            METASPACE in piece.text.lstrip(METASPACE) for piece in self.pieces
        )
        may_add_spaces = self.character_map and not self.squeeze_spaces
        has_space_piece = any(piece.text == METASPACE for piece in self.pieces)
        return (
            self.dummy_prefix
            and has_space_piece
            and not spans_words
            and not may_add_spaces
        )

    def free_cuts(self, text: str, min_gap: int) -> Iterator[int]:
        """Yield split offsets in ``text``, at least ``min_gap`` apart, that no merge can cross.

        Yields nothing for models with a character map or for unigram models, which round a running
        sum of scores, because no split is known to be safe for them.
        """
        if self.character_map or self.is_unigram:
            return
        offset = min_gap
        while offset < len(text):
            bigram = text[offset - 1 : offset + 1]
            if bigram in self._neighbours or " " in bigram or METASPACE in bigram:
                offset += 1
            else:
                yield offset
                offset += min_gap

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer with the same normalizer, space marker, scores, byte fallback and IDs."""
        tokenizer = Tokenizer(self._unigram() if self.is_unigram else self._bpe())
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeeze_spaces:
            steps.append(normalizers.Replace(Regex(r"\A +|(?<= ) +"), ""))
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(METASPACE))
        steps.append(normalizers.Replace(" ", METASPACE))
        if self.squeeze_spaces:
            steps.append(normalizers.Replace(Regex(rf"{METASPACE}+\z"), ""))
        tokenizer.normalizer = normalizers.Sequence(steps)
        return tokenizer

    def surface(self, piece: Piece) -> bytes:
        """Return the decoded bytes of a piece."""
        if piece.kind == Kind.BYTE:
            return bytes([int(piece.text[1:-1], 16)])
        if piece.kind == Kind.UNKNOWN:
            return self.unknown_surface
        return (
            b""
            if piece.kind == Kind.CONTROL
            else piece.text.replace(METASPACE, " ").encode()
        )

    @cached_property
    def _neighbours(self) -> set[str]:
        """All character bigrams that occur in the vocabulary."""
        texts = (piece.text for piece in self.pieces)
        return {text[i : i + 2] for text in texts for i in range(len(text) - 1)}

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(Kind.UNKNOWN)

    def _unigram(self) -> models.Unigram:
        """Build a unigram model, penalizing special pieces so regular ones are always preferred."""
        penalty = min(piece.score for piece in self.pieces) - 1
        vocab = [
            (
                piece.text,
                piece.score if piece.matches_text else penalty * len(piece.text),
            )
            for piece in self.pieces
        ]
        return models.Unigram(vocab, self._unknown_id(), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build a BPE model, deriving merges from the vocabulary since the file stores none.

        Any two pieces that concatenate to a third form a merge, ranked by descending score.
        SentencePiece breaks ties leftmost first, so it keeps extending the same piece. Preferring
        the longer left part reproduces this.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.matches_text
        }
        merges = sorted(
            (-score, -split, text[:split], text[split:])
            for text, score in scores.items()
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        )
        return models.BPE(
            {piece.text: token_id for token_id, piece in enumerate(self.pieces)},
            [merge[2:] for merge in merges],
            cache_capacity=0,
            unk_token=self.pieces[self._unknown_id()].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _parse_piece(entry: dict) -> Piece:
    (score,) = struct.unpack("<f", entry.get(_SCORE, bytes(4)))
    return Piece(entry[_TEXT].decode(), score, entry.get(_KIND, Kind.NORMAL))


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field in a protobuf message."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        elif wire_type == 2:
            yield field_number, stream.read(_read_varint(stream))
        elif wire_type in (1, 5):
            yield field_number, stream.read(8 if wire_type == 1 else 4)
        else:
            raise ValueError("This is not a SentencePiece model.")


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while byte := stream.read(1):
        value |= (byte[0] & 0x7F) << shift
        if byte[0] < 0x80:
            return value
        shift += 7
    raise ValueError("The SentencePiece model is cut short.")
