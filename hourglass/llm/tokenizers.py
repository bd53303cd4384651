"""Access to SentencePiece models and tokenizer files from tasks: loaded once per Python worker."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

SPACE = "▁"


def model_path(name: str) -> str:
    """A model's path: ``name`` itself if absolute, else below the folder in TOKENIZER_DIR."""
    return name if os.path.isabs(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load(name: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=model_path(name))


@lru_cache(maxsize=4)
def piece_lengths(name: str) -> np.ndarray:
    """Characters each token id stands for.

    The tokens of a character spelled in bytes count 1 for its first byte and 0 for the others.
    """
    model = load(name)
    lengths = np.array([len(model.id_to_piece(i)) for i in range(model.get_piece_size())], dtype=np.int64)
    for i in range(len(lengths)):
        if model.is_byte(i):
            lengths[i] = not 0x80 <= int(model.id_to_piece(i)[3:5], 16) < 0xC0
    return lengths


@lru_cache(maxsize=4)
def joined_pairs(name: str) -> frozenset[str]:
    """All pairs of neighbouring characters inside the vocabulary's pieces.

    No piece spans two characters that are not such a pair, so merges never cross between
    them and the tokens on either side do not depend on the other side.
    """
    model = load(name)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()) if not model.is_byte(i))
    return frozenset(p[k : k + 2] for p in pieces for k in range(len(p) - 1))


@lru_cache(maxsize=4)
def load_words(name: str) -> Tokenizer:
    """A tokenizer file's tokenizer; it leaves parallel work to Spark and neither cuts nor fills up texts."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(model_path(name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=4)
def word_pieces(name: str) -> pa.Array:
    """The piece of every token id of a tokenizer file, added tokens included."""
    pieces = load_words(name).get_vocab(with_added_tokens=True)
    table = [None] * (max(pieces.values()) + 1)
    for piece, i in pieces.items():
        table[i] = piece
    return pa.array(table, pa.string())
