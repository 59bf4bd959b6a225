"""The pieces of a SentencePiece model file, as a lexicon for unigram segmentation.

Texts are segmented word by word, where a word takes the spaces before it along. No piece reaches from
a word into the spaces behind it, so the best segmentation of a text is that of its words.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

from sentencepiece import sentencepiece_model_pb2

SPACE = "▁"
#: Words of a text with its leading space.
WORD = r" *[^ ]+| +\Z"
#: What an unknown character costs beyond the rarest piece.
UNKNOWN_PENALTY = 10.0
NORMAL, CONTROL_TYPES, BYTE = 1, (2, 3, 5), 6


@dataclass(frozen=True)
class Lexicon:
    """``pieces`` holds ``(text, id, score)`` with spaces for the model's space marks; ``byte_ids`` has
    the pieces for the bytes of unknown characters."""
    pieces: tuple[tuple[str, int, float], ...]
    byte_ids: tuple[int, ...]
    unknown_score: float

    @property
    def longest(self) -> int:
        return max(len(text) for text, _, _ in self.pieces)


def rank_score(rank: float) -> float:
    """Zipf's law as a log probability. Multiples of 1/1024 add up exactly, so ties are true ties."""
    return round(-math.log(rank + 2) * 1024) / 1024


def load_lexicon(model_file: str | None = None) -> Lexicon:
    """Read a model; by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.

    Unigram models hold log probabilities, which are used as they are. BPE models hold merge ranks,
    which are turned into log probabilities by ``rank_score``. The model must fall back to bytes and
    leave texts as they are but for a space put in front.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    return lexicon_of(model)


def lexicon_of(model) -> Lexicon:
    rules, trained = model.normalizer_spec, model.trainer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix \
            or not trained.byte_fallback:
        raise ValueError("only models with byte fallback and without text normalisation are supported")
    if any(p.type not in (NORMAL, *CONTROL_TYPES, BYTE) for p in model.pieces):
        raise ValueError("user-defined pieces are not supported")
    is_bpe = trained.model_type == 2
    pieces = tuple((p.piece.replace(SPACE, " "), i, rank_score(-p.score) if is_bpe else p.score)
                   for i, p in enumerate(model.pieces) if p.type == NORMAL)
    if any(" " in text.lstrip(" ") for text, _, _ in pieces):
        raise ValueError("a piece reaches across words")
    return Lexicon(pieces, tuple(i for i, p in enumerate(model.pieces) if p.type == BYTE),
                   min(score for _, _, score in pieces) - UNKNOWN_PENALTY)
