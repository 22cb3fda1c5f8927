"""Convert a SentencePiece model into equivalent components of the tokenizers library."""

from __future__ import annotations

import re

from sentencepiece import sentencepiece_model_pb2 as schema
from tokenizers import (
    AddedToken,
    Regex,
    Tokenizer,
    decoders,
    models,
    normalizers,
    pre_tokenizers,
)

from starsift.llm.word_encoding import SPACE_MARKER


def parse_model(model: bytes) -> schema.ModelProto:
    """Parse the model protobuf, raising ``ValueError`` for models that cannot be converted exactly."""
    proto = schema.ModelProto.FromString(model)
    if proto.trainer_spec.model_type not in (
        schema.TrainerSpec.UNIGRAM,
        schema.TrainerSpec.BPE,
    ):
        raise ValueError("Only unigram and BPE models are supported")
    if (
        proto.trainer_spec.treat_whitespace_as_suffix
        or not proto.normalizer_spec.escape_whitespaces
    ):
        raise ValueError("Only models that mark the space before a word are supported")
    return proto


def pieces_of_type(proto: schema.ModelProto, *type_names: str) -> dict[str, int]:
    """Return a piece-to-id mapping for the given piece types, such as ``NORMAL`` or ``BYTE``."""
    piece_types = {
        schema.ModelProto.SentencePiece.Type.Value(name) for name in type_names
    }
    return {
        piece.piece: piece_id
        for piece_id, piece in enumerate(proto.pieces)
        if piece.type in piece_types
    }


def build_normaliser(proto: schema.ModelProto) -> normalizers.Normalizer | None:
    """Build the normaliser for character mapping and extra whitespace removal, or ``None`` if neither applies."""
    spec, steps = proto.normalizer_spec, []
    if spec.precompiled_charsmap:
        steps.append(normalizers.Precompiled(spec.precompiled_charsmap))
    if spec.remove_extra_whitespaces:
        steps.append(
            normalizers.Replace(
                Regex(rf"\A +|(?<= ) +|(?<![ {SPACE_MARKER}])[ {SPACE_MARKER}]+\z"), ""
            )
        )
    return normalizers.Sequence(steps) if steps else None


def build_tokenizer(proto: schema.ModelProto) -> Tokenizer:
    """Build a tokenizer that applies the space marker, the subword model and byte fallback.

    Input must already be normalised and include its leading space. Control, unknown and byte pieces keep their ids,
    but literal occurrences of their names are treated as ordinary text.
    """
    is_unigram = proto.trainer_spec.model_type == schema.TrainerSpec.UNIGRAM
    tokenizer = Tokenizer(
        _build_unigram_model(proto) if is_unigram else _byte_pairs(proto)
    )
    tokenizer.normalizer = normalizers.Replace(" ", SPACE_MARKER)
    if is_unigram:
        tokenizer.pre_tokenizer = _build_special_piece_splitter(proto)
    tokenizer.add_tokens(
        [
            AddedToken(piece, normalized=True)
            for piece in pieces_of_type(proto, "USER_DEFINED")
        ]
    )
    steps = [
        decoders.Replace(SPACE_MARKER, " "),
        decoders.ByteFallback(),
        decoders.Fuse(),
    ]
    tokenizer.decoder = decoders.Sequence(steps)
    return tokenizer


def _build_unigram_model(proto: schema.ModelProto) -> models.Unigram:
    regular_pieces = pieces_of_type(proto, "NORMAL", "USER_DEFINED")
    # Score special pieces below any regular segmentation of their names, so that the segmentation is always preferred.
    special_score = min(0.0, *(piece.score for piece in proto.pieces)) * 100 - 1000
    vocab = [
        (piece.piece, piece.score if piece.piece in regular_pieces else special_score)
        for piece in proto.pieces
    ]
    (unk_id,) = pieces_of_type(proto, "UNKNOWN").values()
    return models.Unigram(vocab, unk_id, proto.trainer_spec.byte_fallback)


def _build_special_piece_splitter(proto: schema.ModelProto) -> pre_tokenizers.Split:
    """Build a pre-tokenizer that splits special piece names at a position that no regular piece can span.

    A low score alone is not enough, because segmenting a name with unknown characters scores even lower.
    """
    regular_pieces = pieces_of_type(proto, "NORMAL", "USER_DEFINED")
    bigrams = {
        piece[i - 1 : i + 1] for piece in regular_pieces for i in range(1, len(piece))
    }
    prefix_patterns = {
        name: f"{re.escape(name[:i])}(?={re.escape(name[i:])})"
        for name in pieces_of_type(proto, "UNKNOWN", "CONTROL", "BYTE")
        for i in range(1, len(name))
        if name[i - 1 : i + 1] not in bigrams
    }
    return pre_tokenizers.Split(
        Regex("|".join(prefix_patterns.values()) or "(?!)"), "merged_with_previous"
    )


def _byte_pairs(proto: schema.ModelProto) -> models.BPE:
    """Build a BPE model, deriving merges from the vocabulary because the model file does not store them.

    Two adjacent pieces merge if their concatenation is also a piece, highest score first.
    """
    normal_pieces = pieces_of_type(proto, "NORMAL")
    # SentencePiece merges tied scores (e.g. runs of spaces) left to right. Preferring the longer left part matches that.
    ranked_merges = sorted(
        (
            -proto.pieces[piece_id].score,
            -split_idx,
            piece[:split_idx],
            piece[split_idx:],
        )
        for piece, piece_id in normal_pieces.items()
        for split_idx in range(1, len(piece))
        if piece[:split_idx] in normal_pieces and piece[split_idx:] in normal_pieces
    )
    (unk_token,) = pieces_of_type(proto, "UNKNOWN")
    return models.BPE(
        {piece.piece: piece_id for piece_id, piece in enumerate(proto.pieces)},
        [(left, right) for _, _, left, right in ranked_merges],
        unk_token=unk_token,
        fuse_unk=True,
        byte_fallback=proto.trainer_spec.byte_fallback,
    )


def build_decode_table(proto: schema.ModelProto, tokenizer: Tokenizer) -> list[bytes]:
    """Build a lookup table from piece id to decoded bytes."""
    decoded = [
        text.encode()
        for text in tokenizer.decode_batch(
            [[piece_id] for piece_id in range(len(proto.pieces))]
        )
    ]
    for piece, piece_id in pieces_of_type(proto, "BYTE").items():
        decoded[piece_id] = bytes([int(piece[1:-1], 16)])
    for piece_id in pieces_of_type(proto, "CONTROL").values():
        decoded[piece_id] = b""
    for piece_id in pieces_of_type(proto, "UNKNOWN").values():
        decoded[piece_id] = proto.trainer_spec.unk_surface.encode()
    return decoded


def strip_normaliser(proto: schema.ModelProto) -> bytes:
    """Serialise the model without normalisation, so it takes the same input as the ``build_tokenizer`` tokenizer."""
    stripped = schema.ModelProto()
    stripped.CopyFrom(proto)
    stripped.DiscardUnknownFields()
    stripped.normalizer_spec.precompiled_charsmap = b""
    stripped.normalizer_spec.add_dummy_prefix = (
        stripped.normalizer_spec.remove_extra_whitespaces
    ) = False
    return stripped.SerializeToString()
