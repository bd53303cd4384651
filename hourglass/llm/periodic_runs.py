"""Passages in which the same words come round again and again, and texts without the repetition.

A run is a stretch of words with a period: words that many places apart are the same. Runs come
from a dictionary of basic factors, which names every factor of 1, 2, 4, 8 ... words so that equal
factors have equal names; the names of one length are pairs of names of half that length. Where
the next occurrence of a factor follows so soon that both lie within twice its length, their
distance is a period. In a run, one factor after the other recurs at the same distance, and these
progressions, extended by the factor's own length, are the runs. A factor that occurs only once
in its text is no part of a longer one that recurs, so few are left after the first lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourglass.llm import words

#: Words and periods that a run has at least.
LEAST_WORDS, LEAST_PERIODS = 24, 3

FOUND = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def find_runs(text: np.ndarray, codes: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs as rows of (text, start, length, period), sorted.

    ``text`` numbers the text of each word in ascending order and ``codes`` its word; starts count over
    all texts. A run has at least ``least`` words and three of its smallest periods, and cannot be extended.
    """
    n, length, found = len(codes), 1, [np.zeros((0, 4), dtype=np.int64)]
    at, name = np.arange(n), text * (int(codes.max(initial=0)) + 1) + codes
    while len(at):
        order = np.argsort(name, kind="stable")
        again = np.r_[False, np.diff(name[order]) == 0, False]
        distance = np.zeros(len(at), dtype=np.int64)
        distance[order[:-1]] = np.where(again[1:-1], np.diff(at[order]), 0)

        # Shorter periods were found with shorter factors.
        close = np.flatnonzero((distance <= length) & (2 * distance > length))
        opens = np.r_[True, (np.diff(at[close]) != 1) | (np.diff(distance[close]) != 0)][: len(close)]
        first = np.flatnonzero(opens)
        period = distance[close[first]]
        size = np.diff(np.r_[first, len(close)]) + length - 1 + period
        start = at[close[first]]
        runs = np.stack([text[start], start, size, period], axis=1)
        found.append(runs[size >= np.maximum(least, LEAST_PERIODS * period)])

        # A longer factor recurs only where both of its halves do.
        names = np.full(n + length, -1, dtype=np.int64)
        names[at[order]] = np.where(again[1:] | again[:-1], np.cumsum(~again[:-1]), -1)
        at = at[(names[at] >= 0) & (names[at + length] >= 0)]
        name = names[at] * (len(order) + 1) + names[at + length]
        length *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 3], runs[:, 1]))]


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """The runs of every text, and the text with each run cut down to its first period.

    Returns ``doc_id``, ``n_words``, ``runs`` (``start`` as word number from 0, ``length`` and ``period`` in
    words, sorted by start and period) and ``collapsed``: the words that are left, joined by blanks.
    Words are separated by ASCII white space. A word goes if any run holds it after that run's first period.

    Whole texts are searched. A null or blank text has no words, no runs and an empty collapsed text.
    Every input row gives one row, repeated and null ids included; other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in words.blocks(batch.column(1)):
                text, held = words.split_words(texts)
                runs = find_runs(text, held.dictionary_encode().indices.to_numpy().astype(np.int64), least)
                begins = np.searchsorted(text, np.arange(len(texts) + 1))
                inside = np.zeros(len(text) + 1, dtype=np.int64)
                np.add.at(inside, runs[:, 1] + runs[:, 3], 1)
                np.add.at(inside, runs[:, 1] + runs[:, 2], -1)
                kept = np.flatnonzero(np.cumsum(inside[:-1]) == 0)
                lines = pa.ListArray.from_arrays(pa.array(np.searchsorted(kept, begins).astype(np.int32)), held.take(pa.array(kept)))
                fields = (runs[:, 1] - begins[runs[:, 0]], runs[:, 2], runs[:, 3])
                structs = pa.StructArray.from_arrays([pa.array(f) for f in fields], names=["start", "length", "period"])
                bounds = pa.array(np.searchsorted(runs[:, 0], np.arange(len(texts) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(np.diff(begins)),
                     pa.ListArray.from_arrays(bounds, structs), pc.binary_join(lines, " ")],
                    names=["doc_id", "n_words", "runs", "collapsed"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(search, FOUND)


def most_repeated(runs: str) -> Column:
    """The run with the most periods; of equal ones the first, then that with the shortest period. Null without runs."""
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    return F.aggregate(runs, F.element_at(F.slice(runs, 1, 1), 1), lambda best, run: F.when(more(best, run), run).otherwise(best))


def run_digests(found: DataFrame) -> DataFrame:
    """What :func:`periodic_runs` found, in figures of fixed size.

    Returns ``doc_id``, ``n_runs``, the most repeated run as ``start``, ``length``, ``period`` and
    ``exponent_milli`` (thousandths of a period, rounded down; four nulls without runs), ``runs_sha256`` (of a line
    ``start,length,period`` per run) and ``collapsed_sha256``.
    """
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    top = F.when(F.size("runs") > 0, most_repeated("runs"))
    return found.withColumn("top", top).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
