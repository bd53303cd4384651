"""Token counts of whole texts, with huge texts encoded in overlapping chunks.

A text longer than a chunk is encoded chunk by chunk, each with some of the text that
follows. Neighbouring chunks are spliced inside their overlap, at a position where both
encodings start a token and where no vocabulary piece can span the two characters. Merges
never cross such a position, so the spliced count equals that of the text encoded whole.
If an overlap has no such position it is doubled, up to the rest of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm import tokenizers, words

CHUNK_CHARS, OVERLAP_CHARS = 1 << 15, 256


def token_starts(model: str, text: str) -> np.ndarray:
    """The character at which each token of a text starts; the model's own leading space is at -1."""
    ids = np.array(tokenizers.load(model).encode(text), dtype=np.int64)
    lengths = tokenizers.piece_lengths(model)[ids]
    return np.cumsum(lengths) - np.maximum(lengths, 1) - 1


def count_in_chunks(model: str, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """Tokens of one text, encoding no more than a chunk and its overlap at a time."""
    total, at, spliced = 0, 0, -1
    starts = token_starts(model, text[: chunk + overlap])
    while at + chunk + overlap < len(text):
        following, wider = at + chunk, overlap
        while True:
            ahead = following + token_starts(model, text[following : following + chunk + wider])
            end = min(len(text), following + wider)
            position = _splice(model, text, starts, ahead, following + 1, end)
            if position is not None:
                break
            if end == len(text):
                return total + int(np.count_nonzero(at + token_starts(model, text[at:]) >= spliced))
            wider *= 2
            starts = at + token_starts(model, text[at : following + wider])
        total += int(np.count_nonzero((starts >= spliced) & (starts < position)))
        starts, at, spliced, overlap = ahead, following, position, wider
    return total + int(np.count_nonzero(starts >= spliced))


def _splice(model: str, text: str, left: np.ndarray, right: np.ndarray, low: int, high: int) -> int | None:
    """The first position in [low, high) where both encodings start a token that nothing can join to the last."""
    joined = tokenizers.joined_pairs(model)
    for position in np.intersect1d(left[(left >= low) & (left < high)], right):
        if text[position - 1 : position + 1].replace(" ", tokenizers.SPACE) not in joined:
            return int(position)
    return None


def token_counts(
    docs: DataFrame, model: str = "piece_bpe_32k.model", limit: int = 4096,
    chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS,
) -> DataFrame:
    """Bytes and tokens of every text: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    ``model`` is a SentencePiece model file, by absolute path or by its name below the folder
    in TOKENIZER_DIR. Begin and end tokens are not counted. A null text counts as empty and
    has no tokens. Every input row gives one output row, repeated and null ids included;
    other columns are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in words.blocks(batch.column(1)):
                texts = texts.fill_null("")
                values = texts.to_pylist()
                n_tokens = np.zeros(len(values), dtype=np.int64)
                short = [i for i, t in enumerate(values) if len(t) <= chunk + overlap]
                encoded = tokenizers.load(model).encode([values[i] for i in short], num_threads=1)
                n_tokens[short] = [len(ids) for ids in encoded]
                for i in set(range(len(values))).difference(short):
                    n_tokens[i] = count_in_chunks(model, values[i], chunk, overlap)
                n_bytes = pc.binary_length(texts).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(values)), n_bytes, pa.array(n_tokens), pa.array(n_tokens > limit)],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return docs.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")
