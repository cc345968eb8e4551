"""Conversion of SentencePiece models to Hugging Face ``tokenizers`` tokenizers."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from marginwise.errors import InputError
from marginwise.llm.character_map import CharacterMap

SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

_Piece = ModelProto.SentencePiece


def rebuild_tokenizer(model: ModelProto) -> Tokenizer:
    """Build a ``Tokenizer`` from a parsed SentencePiece model.

    Reproduces the normaliser, space marker, piece scores, byte fallback and decoder. Unigram models
    use the scores directly; BPE models use them to rank merges. Raises ``InputError`` for word and
    character models, and for models that do not mark the start of words.

    Apply the function returned by ``rebuild_character_map`` to each text before tokenizing it.
    """
    spec = model.normalizer_spec
    trainer = model.trainer_spec
    builders = {
        TrainerSpec.UNIGRAM: _build_unigram_model,
        TrainerSpec.BPE: _build_bpe_model,
    }
    if trainer.model_type not in builders:
        raise InputError("Only unigram and BPE SentencePiece models can be rebuilt")
    if trainer.treat_whitespace_as_suffix or not spec.escape_whitespaces:
        raise InputError(
            "Only SentencePiece models that mark the start of words can be rebuilt"
        )

    tokenizer = Tokenizer(builders[trainer.model_type](model))
    tokenizer.normalizer = _build_normalizer(model)
    tokenizer.pre_tokenizer = _build_pre_tokenizer(model)
    tokenizer.decoder = _build_decoder(model)
    return tokenizer


def rebuild_character_map(model: ModelProto) -> Callable[[str], str]:
    """Return a function that applies the model's character map, the first normalisation step.

    A non-empty text that maps to an empty string keeps its leading space marker.
    """
    spec = model.normalizer_spec
    if not spec.precompiled_charsmap:
        return str
    char_map = CharacterMap(
        spec.precompiled_charsmap, _vocab_keys_of_type(model, _Piece.USER_DEFINED)
    )
    prefix = " " if spec.add_dummy_prefix else ""
    return lambda text: text and prefix + char_map.apply(text)


def get_text_piece_scores(model: ModelProto) -> dict[str, float]:
    """Return the score of each piece that can match input text (normal or user-defined)."""
    piece_types = (_Piece.NORMAL, _Piece.USER_DEFINED)
    return {
        piece.piece: piece.score for piece in model.pieces if piece.type in piece_types
    }


def _build_normalizer(model: ModelProto) -> normalizers.Normalizer:
    spec, steps = model.normalizer_spec, []
    has_prefix = spec.precompiled_charsmap and not spec.remove_extra_whitespaces
    if spec.remove_extra_whitespaces:
        steps.append(
            normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
        )
    if spec.add_dummy_prefix and not has_prefix:
        steps.append(normalizers.Prepend(" "))
    return normalizers.Sequence(steps)


def _build_pre_tokenizer(model: ModelProto) -> pre_tokenizers.PreTokenizer:
    steps = [
        pre_tokenizers.Metaspace(SPACE_MARKER, prepend_scheme="never", split=False)
    ]
    if user_defined := _vocab_keys_of_type(model, _Piece.USER_DEFINED):
        steps.append(
            pre_tokenizers.Split(_build_alternation_regex(user_defined), "isolated")
        )
    if model.trainer_spec.byte_fallback and not any(
        "<0" in piece for piece in get_text_piece_scores(model)
    ):
        # Split literal text such as "<0x41>" so it is not matched as a byte-fallback piece.
        steps.append(
            pre_tokenizers.Split(Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous")
        )
    return pre_tokenizers.Sequence(steps)


def _build_decoder(model: ModelProto) -> decoders.Decoder:
    steps = [decoders.ByteFallback(), decoders.Fuse()]
    if control_tokens := _vocab_keys_of_type(model, _Piece.CONTROL):
        steps.append(decoders.Replace(_build_alternation_regex(control_tokens), ""))
    if model.normalizer_spec.add_dummy_prefix:
        steps.append(decoders.Strip(SPACE_MARKER, 1, 0))
    [unknown_token] = _vocab_keys_of_type(model, _Piece.UNKNOWN)
    steps.append(decoders.Replace(unknown_token, model.trainer_spec.unk_surface))
    return decoders.Sequence([*steps, decoders.Replace(SPACE_MARKER, " ")])


def _vocab_key(piece: _Piece) -> str:
    """Return the vocabulary key for a piece.

    Control and unknown pieces get a leading space so they never match pre-tokenized text, in
    which every space has been replaced by the marker.
    """
    return (
        f" {piece.piece}"
        if piece.type in (_Piece.CONTROL, _Piece.UNKNOWN)
        else piece.piece
    )


def _vocab_keys_of_type(model: ModelProto, piece_type: int) -> list[str]:
    return [_vocab_key(piece) for piece in model.pieces if piece.type == piece_type]


def _build_alternation_regex(texts: Iterable[str]) -> Regex:
    longest_first = sorted(texts, key=len, reverse=True)
    return Regex(
        "|".join("".join(rf"\x{{{ord(c):x}}}" for c in text) for text in longest_first)
    )


def _unknown_id(model: ModelProto) -> int:
    return next(
        index
        for index, piece in enumerate(model.pieces)
        if piece.type == _Piece.UNKNOWN
    )


def _build_unigram_model(model: ModelProto) -> models.Model:
    """Build the unigram model.

    Non-text pieces are scored below any other segmentation of their literal names.
    """
    scores = get_text_piece_scores(model)
    unknown_score = min(scores.values()) - 10
    vocabulary = [
        (
            _vocab_key(piece),
            scores.get(piece.piece, unknown_score * (len(piece.piece) + 1)),
        )
        for piece in model.pieces
    ]
    return models.Unigram(
        vocabulary, _unknown_id(model), model.trainer_spec.byte_fallback
    )


def _build_bpe_model(model: ModelProto) -> models.Model:
    """Build the BPE model, ranking merges by piece score.

    Ties prefer the longer left part, so runs of repeated characters merge from left to right.
    """
    scores = {
        piece.piece: piece.score
        for piece in model.pieces
        if piece.type == _Piece.NORMAL
    }
    merges = sorted(
        (-score, -split_index, piece[:split_index], piece[split_index:])
        for piece, score in scores.items()
        for split_index in range(1, len(piece))
        if piece[:split_index] in scores and piece[split_index:] in scores
    )
    return models.BPE(
        {_vocab_key(piece): index for index, piece in enumerate(model.pieces)},
        [(left, right) for _, _, left, right in merges],
        unk_token=_vocab_key(model.pieces[_unknown_id(model)]),
        fuse_unk=True,
        byte_fallback=model.trainer_spec.byte_fallback,
        ignore_merges=len(get_text_piece_scores(model)) > len(scores),
    )
