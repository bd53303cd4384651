"""Toxicity scores from gradient-boosted trees over a few dense features of a text.

The features are densities, not words: how much of a text an abuse lexicon covers, how
close its hits stand to second-person pronouns, and the rates of capitals, punctuation and
disguised spellings. A short list of insults grows by the words that stand out in labelled
toxic documents. The trees are learned from other documents than the lexicon, and an isotonic
curve that turns their output into probabilities from others again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from hourglass.llm import words
from hourglass.llm.frames import cut, even_share

#: Most labelled documents that a model is trained on.
TRAINING_ROWS = 20_000
#: A lexicon word occurs in at least so many toxic training texts, so many standard deviations above its expected share.
LEXICON_TEXTS, LEXICON_DEVIATIONS = 8, 6.0
#: Words on either side of a hit in which a second-person pronoun counts as near.
NEAR_WORDS = 5

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself yourselves u ur du dich dir dein deine deinen ihr euch euer eure "
    "tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros vosotras os"
)

# Common insults in English, German, French and Spanish, known before any label is seen.
INSULTS = (
    "idiot idiots moron morons stupid dumb loser losers pathetic scum trash worthless disgusting clown imbecile fool jerk "
    "bastard bitch asshole idiotisch dumm trottel depp arschloch abschaum schlampe connard connasse salope abruti débile "
    "imbécile ordure idiota idiotas estúpido estúpida imbécil cabrón basura asqueroso patético"
)
#: Log odds of a listed insult, unless labels say otherwise.
INSULT_ODDS = 3.0

#: Letters that digits stand for in disguised spellings.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}

_CODES = words.FOLDED_CODES.copy()
for _digit, _letter in LOOKALIKES.items():
    _CODES[ord(_digit)] = _CODES[ord(_letter)]

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _CAPITAL | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SEPARATOR = ~(_LETTER | _DIGIT)
_MARK = _SEPARATOR & ~words.SPACES
_OUTCRY = np.isin(_BYTES, [ord("!"), ord("?")])
_DISGUISE = _DIGIT | np.isin(_BYTES, [ord(c) for c in "*@$!"])

FEATURES = (
    "hits_per_100_words", "hits", "weight_per_word", "hits_near_second_person", "second_person_per_word",
    "capitals_per_letter", "outcries_per_word", "marks_per_word", "disguises_per_word", "words",
)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, words.Words]:
    data, offsets = words.text_bytes(texts)
    return data, offsets, words.find_words(data, offsets, _CODES, _SEPARATOR)


def _listed(listed: str) -> np.ndarray:
    return np.unique(_words(pa.array([listed]))[2].hash)


def text_features(texts: pa.Array, lexicon: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text; ``lexicon`` holds sorted word hashes, ``weights`` their log odds."""
    data, offsets, found = _words(texts)
    n = len(texts)

    def per_text(flags: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(flags)]
        return sums[offsets[1:]] - sums[offsets[:-1]]

    place = np.minimum(np.searchsorted(lexicon, found.hash), max(0, len(lexicon) - 1))
    hit = lexicon[place] == found.hash if len(lexicon) else np.zeros(len(found.hash), dtype=bool)
    addressed = np.isin(found.hash, _listed(SECOND_PERSON))
    ends = np.searchsorted(found.text, np.arange(n + 1))
    before = np.r_[0, np.cumsum(addressed)]
    at = np.flatnonzero(hit)
    low = np.maximum(at - NEAR_WORDS, ends[found.text[at]])
    high = np.minimum(at + NEAR_WORDS + 1, ends[found.text[at] + 1])
    near = before[high] > before[low]

    count = np.diff(ends)
    some = np.maximum(count, 1)
    hits = np.bincount(found.text[at], minlength=n)
    weight = np.bincount(found.text[at], weights=weights[place[at]], minlength=n) if len(at) else np.zeros(n)
    letters = _LETTER[data]
    disguised = np.zeros(len(data), dtype=bool)
    disguised[1:-1] = _DISGUISE[data[1:-1]] & letters[:-2] & letters[2:]
    columns = (
        100 * hits / some, hits, weight / some, np.bincount(found.text[at[near]], minlength=n),
        np.bincount(found.text[addressed], minlength=n) / some, per_text(_CAPITAL[data]) / np.maximum(per_text(letters), 1),
        per_text(_OUTCRY[data]) / some, per_text(_MARK[data]) / some, per_text(disguised) / some, np.log1p(count),
    )
    return np.stack([np.asarray(c, dtype=np.float64) for c in columns], axis=1)


class ToxicityModel(NamedTuple):
    """A trained model; without trees (one kind of label only) every text gets the base rate."""

    lexicon: list[tuple[int, float]]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base_rate: float


def _with_features(texts: DataFrame, lexicon: list[tuple[int, float]]) -> DataFrame:
    """Replace ``text`` by its features, as a vector; other columns are carried along."""
    hashes = np.array([h for h, _ in lexicon], dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    hashes, weights = hashes[order], np.array([w for _, w in lexicon], dtype=np.float64)[order]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, block in words.blocks(batch.column(batch.num_columns - 1)):
                rows = text_features(block, hashes, weights)
                offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(FEATURES))
                lists = pa.ListArray.from_arrays(offsets, pa.array(rows.reshape(-1)))
                others = [column.slice(first, len(rows)) for column in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*others, lists], names=[*batch.schema.names[:-1], "f"])

    texts = texts.select(*(c for c in texts.columns if c != "text"), F.col("text").cast("string"))
    schema = StructType([*texts.schema.fields[:-1], StructField("f", ArrayType(DoubleType()))])
    return texts.mapInArrow(build, schema).withColumn("features", array_to_vector("f")).drop("f")


def _learn_lexicon(labelled: DataFrame) -> list[tuple[int, float]]:
    """The listed insults and the words that stand out in toxic texts, as (hash, log odds)."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(0).to_numpy()
            for first, block in words.blocks(batch.column(1)):
                found = _words(block)[2]
                pairs = np.unique(np.stack([found.text.astype(np.uint64), found.hash], axis=1), axis=0)
                label = toxic[first + pairs[:, 0].astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(pairs[:, 1].view(np.int64))], names=["label", "word"])

    listed = {int(h): INSULT_ODDS for h in _listed(INSULTS).view(np.int64)}
    totals = labelled.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    if not (totals[0] and totals[1]):
        return list(listed.items())
    seen = labelled.select("label", "text").mapInArrow(distinct, "label double, word bigint")
    counts = seen.groupBy("word").agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c"))
    odds = F.log((F.col("t") + 0.5) / (totals[0] + 1.0)) - F.log((F.col("c") + 0.5) / (totals[1] + 1.0))
    share = totals[0] / (totals[0] + totals[1])
    expected = share * (F.col("t") + F.col("c"))
    counts = counts.withColumn("odds", odds).withColumn("deviation", (F.col("t") - expected) / F.sqrt(expected * (1 - share)))
    counts = counts.where((F.col("t") >= LEXICON_TEXTS) & (F.col("deviation") >= LEXICON_DEVIATIONS))
    return list((listed | {r["word"]: r["odds"] for r in counts.collect()}).items())


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit a model on documents labelled toxic (1) or not (0).

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either are ignored. At most
    ``rows`` labels are used, chosen by a hash of the id, equally many of either kind as far as there are;
    the calibration weighs them by their true share. Without both kinds of labels in each part of the training,
    the model has no trees and scores every text with the share of toxic labels, 0 if there are none.
    """
    chosen = labels.select("doc_id", F.col("toxic").cast("double").alias("label")).dropna()
    counts = {r["label"]: r["count"] for r in chosen.groupBy("label").count().collect()}
    share = even_share(list(counts.values()), rows) if counts else 0
    drawn = [
        chosen.where(F.col("label") == kind).orderBy(F.xxhash64("doc_id", F.lit(8)), "doc_id").limit(share)
        .withColumn("weight", F.lit(max(1.0, count / share)))
        for kind, count in sorted(counts.items())
    ]
    chosen = reduce(DataFrame.union, drawn, chosen.withColumn("weight", F.lit(1.0)).limit(0))
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    known = cut(known.select("text", "label", "weight", F.pmod(F.xxhash64("doc_id", F.lit(88)), F.lit(10)).alias("part")))
    n, toxic = (x or 0.0 for x in known.agg(F.sum("weight"), F.sum(F.col("label") * F.col("weight"))).first())
    if not 0 < toxic < n:
        return ToxicityModel([], None, None, toxic / max(n, 1))

    lexicon = _learn_lexicon(known.where("part < 4"))
    examples = _with_features(known.where("part >= 4").repartition(4), lexicon).persist()
    fitting = examples.where("part < 8")
    # Both the trees and the curve need labels of either kind.
    if examples.groupBy(F.col("part") < 8).agg(F.countDistinct("label").alias("kinds")).where("kinds = 2").count() < 2:
        return ToxicityModel([], None, None, toxic / n)
    trees = GBTClassifier(maxIter=16, maxDepth=3, stepSize=0.3, minInstancesPerNode=5, seed=8).fit(fitting)
    judged = _margin(trees, examples.where("part >= 8"))
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label", weightCol="weight").fit(judged.select("margin", "label", "weight"))
    examples.unpersist()
    return ToxicityModel(lexicon, trees, calibration, toxic / n)


def _margin(trees: GBTClassificationModel, examples: DataFrame) -> DataFrame:
    return trees.transform(examples).withColumn("margin", vector_to_array("probability")[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The probability that each document is toxic: ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 from 0.5 on).

    Whole texts are scored. A null or blank text gets the score of a text without any sign of
    abuse. Every input row gives one row, repeated and null ids included; other columns are ignored.
    """
    if model.trees is None:
        scored = docs.select("doc_id", F.lit(float(model.base_rate)).alias("score"))
    else:
        judged = _margin(model.trees, _with_features(docs.select("doc_id", "text"), model.lexicon))
        scored = model.calibration.transform(judged.select("doc_id", "margin"))
        scored = scored.select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "prediction")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
