"""Languages of words and documents by a linear-chain conditional random field.

Every word gets a score per language from its prefixes, suffixes, letter triples and, as a
lexicon, itself. Learned transitions say how likely a text goes on in the same language, so
that the words around it settle a word that exists in several. Forward-backward gives each
word's probabilities; a document's language is the one that most of its words have.

Words of a training text all carry the text's language. Training sequences are put together
from pieces of different texts, from which the field learns what a change of language looks like.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm import words
from hourglass.llm.frames import even_share

#: Most labelled texts that a model is trained on, and the size of its hashed feature table.
TRAINING_TEXTS, FEATURE_BITS = 3000, 18
#: Training: steps, sequences per step, pieces per sequence, words per piece.
STEPS, SEQUENCES, PIECES, PIECE_WORDS = 250, 64, 3, 24

UNKNOWN = "und"

_BYTES = np.arange(256)
_SEPARATOR = ~(((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122) & (_BYTES < 128) | (_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57)))


class LanguageModel(NamedTuple):
    """A trained field; without languages it knows none."""

    languages: list[str]
    weights: np.ndarray  # hashed feature x language
    transitions: np.ndarray  # language x following language


def find_language_words(texts: pa.Array) -> tuple[np.ndarray, words.Words]:
    data, offsets = words.text_bytes(texts)
    return data, words.find_words(data, offsets, words.FOLDED_CODES, _SEPARATOR)


def word_features(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of words, and the word each belongs to."""
    size = end - start
    first = np.r_[0, np.cumsum(size)]
    data = data[np.repeat(start - first[:-1], size) + np.arange(first[-1])]  # only the bytes of these words
    start, end, word = first[:-1], first[1:], np.arange(len(size))
    inside = np.arange(len(data))
    owner = np.repeat(word, size)
    triples = inside + 3 <= end[owner]
    spans = [(start, end, word), (inside[triples], inside[triples] + 3, owner[triples])]
    spans += [(start, np.minimum(start + k, end), word) for k in (1, 2, 3)]
    spans += [(np.maximum(end - k, start), end, word) for k in (1, 2, 3, 4)]
    kind = np.repeat(np.arange(len(spans), dtype=np.uint64), [len(s[0]) for s in spans])
    low, high, owner = (np.concatenate(column) for column in zip(*spans, strict=True))
    hashes = words.span_hashes(data, low, high, words.FOLDED_CODES)
    return (words.mix64(hashes + kind) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), owner


def _word_scores(features: np.ndarray, owner: np.ndarray, n: int, weights: np.ndarray) -> np.ndarray:
    columns = [np.bincount(owner, weights=weights[features, k], minlength=n) for k in range(weights.shape[1])]
    return np.stack(columns, axis=1)


def forward_backward(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of every word, and expected label changes, for sequences that start at ``first``.

    All sequences advance together, word by word; ``first`` also holds the end of the last one.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    alive = np.searchsorted(-length[order], -np.arange(length.max(initial=0)), side="left")
    start = first[:-1][order]
    seen = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
    step = np.exp(transitions - transitions.max())
    forward, backward = seen.copy(), np.ones_like(seen)
    for t, n in enumerate(alive):
        at = start[:n] + t
        reached = forward[at - 1] @ step * seen[at] if t else seen[at]
        forward[at] = reached / reached.sum(axis=1, keepdims=True)
    for t in range(len(alive) - 2, -1, -1):
        at = start[: alive[t + 1]] + t
        ahead = (seen[at + 1] * backward[at + 1]) @ step.T
        backward[at] = ahead / ahead.sum(axis=1, keepdims=True)
    labels = forward * backward
    labels /= labels.sum(axis=1, keepdims=True)
    joined = np.ones(len(scores), dtype=bool)
    joined[first[:-1][length > 0]] = False
    at = np.flatnonzero(joined)
    pairs = forward[at - 1][:, :, None] * step * (seen[at] * backward[at])[:, None, :]
    pairs /= pairs.sum(axis=(1, 2), keepdims=True)
    return labels, pairs.sum(axis=0)


def fit_field(texts: pa.Array, languages: list[str], seed: int = 7) -> LanguageModel:
    """Train on texts that each have one language, by gradient steps on random sequences."""
    names = sorted(set(languages))
    label_of = {name: k for k, name in enumerate(names)}
    data, found = find_language_words(texts)
    shape = (1 << FEATURE_BITS, len(names))
    weights, transitions = np.zeros(shape, dtype=np.float32), np.zeros((len(names),) * 2)
    if not len(found.hash):
        return LanguageModel([], weights, transitions)
    label = np.array([label_of[name] for name in languages])[found.text]
    _, pick, word = np.unique(found.hash, return_index=True, return_inverse=True)
    features, owner = word_features(data, found.start[pick], found.end[pick])
    order = np.argsort(owner, kind="stable")
    features, bounds = features[order], np.r_[0, np.cumsum(np.bincount(owner, minlength=len(pick)))]

    # Pieces start in texts of every language equally often.
    rng = np.random.default_rng(seed)
    by_label = [np.flatnonzero(label == k) for k in range(len(names))]
    by_label = [places for places in by_label if len(places)]
    squares, change_squares = np.full(shape, 1e-6, dtype=np.float32), np.full(transitions.shape, 1e-6)
    first = np.arange(SEQUENCES + 1) * PIECES * PIECE_WORDS
    for _ in range(STEPS):
        begin = np.array([rng.choice(by_label[k]) for k in rng.integers(len(by_label), size=SEQUENCES * PIECES)])
        at = np.minimum(begin[:, None] + np.arange(PIECE_WORDS), len(word) - 1).reshape(-1)
        used = word[at]
        count = bounds[used + 1] - bounds[used]
        ends = np.cumsum(count)
        mine = features[np.repeat(bounds[used] - ends + count, count) + np.arange(ends[-1])]
        belongs = np.repeat(np.arange(len(at)), count)
        labels, changes = forward_backward(_word_scores(mine, belongs, len(at), weights), first, transitions)

        truth = label[at]
        error = -labels
        error[np.arange(len(at)), truth] += 1
        inner = np.ones(len(at), dtype=bool)
        inner[first[:-1]] = False
        follows = np.flatnonzero(inner)
        real = np.zeros_like(transitions)
        np.add.at(real, (truth[follows - 1], truth[follows]), 1)
        touched, place = np.unique(mine, return_inverse=True)
        slope = _word_scores(belongs, place, len(touched), error) / len(at)
        squares[touched] += slope**2
        weights[touched] += 0.2 * slope / np.sqrt(squares[touched])
        slope = (real - changes) / len(at)
        change_squares += slope**2
        transitions += 0.2 * slope / np.sqrt(change_squares)
    return LanguageModel(names, weights, transitions)


def train_languages(docs: DataFrame, texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit a model on rows with ``text`` and ``lang``, at most ``texts`` different ones, chosen by their hash.

    Each language gives equally many, or all it has, and at least one. Rows with a null in either are ignored.
    """
    known = docs.select("text", "lang").dropna().withColumn("h", F.xxhash64("text", "lang"))
    counts = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count_distinct("h").alias("n")).collect()}
    if not counts:
        return fit_field(pa.array([], pa.string()), [])
    share = even_share(list(counts.values()), texts)
    # The hashes alone decide which texts come to the driver: a few more than needed, of which the first stay.
    bounds = [(lang, min(1.0, (share + 6 * share**0.5 + 12) / n)) for lang, n in counts.items()]
    bounds = docs.sparkSession.createDataFrame(bounds, "lang string, bound double")
    chance = F.pmod("h", F.lit(1 << 52)) / F.lit(float(1 << 52))
    drawn = known.join(F.broadcast(bounds), "lang").where((F.col("bound") == 1) | (chance < F.col("bound")))
    rows, taken = [], dict.fromkeys(counts, 0)
    for r in sorted(drawn.dropDuplicates(["h"]).collect(), key=lambda r: (r["h"] % (1 << 52), r["h"])):
        if taken[r["lang"]] < share:
            taken[r["lang"]] += 1
            rows.append(r)
    return fit_field(pa.array([r["text"] for r in rows], pa.string()), [r["lang"] for r in rows])


def label_words(texts: pa.Array, model: LanguageModel) -> tuple[words.Words, np.ndarray]:
    """All words of texts with their probability of belonging to each of the model's languages."""
    data, found = find_language_words(texts)
    if not len(found.hash):
        return found, np.zeros((0, len(model.languages)))
    _, pick, word = np.unique(found.hash, return_index=True, return_inverse=True)
    features, owner = word_features(data, found.start[pick], found.end[pick])
    scores = _word_scores(features, owner, len(pick), model.weights)[word]
    first = np.searchsorted(found.text, np.arange(len(texts) + 1))
    return found, forward_backward(scores, first, model.transitions)[0]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every document: ``doc_id``, ``lang``, ``score`` and ``switches``.

    ``score`` is the mean probability of the language over all words, and ``switches`` counts the words
    whose likeliest language differs from that of the word before. A text that is null or has no
    letter gets the language ``und`` and a score of 0, as does every text if the model knows no language.
    Every input row gives one row, repeated and null ids included; other columns are ignored.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in words.blocks(batch.column(1)):
                n = len(texts)
                lang, score, switches = np.full(n, UNKNOWN, dtype=object), np.zeros(n), np.zeros(n, dtype=np.int64)
                found, chance = label_words(texts, model) if model.languages else (None, np.zeros((0, 0)))
                if len(chance):
                    count = np.bincount(found.text, minlength=n)
                    share = np.stack([np.bincount(found.text, weights=c, minlength=n) for c in chance.T], axis=1)
                    share /= np.maximum(count, 1)[:, None]
                    likeliest = chance.argmax(axis=1)
                    changed = (likeliest[1:] != likeliest[:-1]) & (found.text[1:] == found.text[:-1])
                    switches = np.bincount(found.text[1:][changed], minlength=n)
                    known = count > 0
                    lang[known] = np.array(model.languages, dtype=object)[share.argmax(axis=1)][known]
                    score[known] = np.minimum(share.max(axis=1), 1)[known]
                columns = [pa.array(lang, pa.string()), pa.array(score), pa.array(switches)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), *columns], names=["doc_id", "lang", "score", "switches"])

    # A text without letters is treated like an empty one.
    text = F.col("text").cast("string")
    docs = docs.select(F.col("doc_id").cast("bigint"), F.when(text.rlike(r"\p{L}"), text).alias("text"))
    return docs.mapInArrow(build, "doc_id bigint, lang string, score double, switches bigint")
