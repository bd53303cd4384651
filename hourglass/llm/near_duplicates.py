"""Near-duplicate documents by similarity sketches, banding and exact verification.

A document is the set of its word shingles. Its sketch has one coordinate per bin:
in round after round every shingle is hashed into a bin with a value, and each bin keeps
the smallest value of the first round that reached it. If bins are still empty after as
many rounds as there are bins, the next rounds send all shingles to one bin each, so that
every coordinate is filled for sets of any size. Two sketches agree in a coordinate with a
probability equal to the sets' Jaccard similarity, and the share of equal coordinates is
concentrated around it.

Documents that agree in all coordinates of a band meet in a bucket. Candidates are
verified on their full shingle sets, in two steps that never list all pairs of a group:

1. every member of a bucket against the bucket's smallest id;
2. in buckets that still hold several components, members of different components
   against each other, in cells of bounded size that report no more links than they hold components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm import words
from hourglass.llm.components import connected_components
from hourglass.llm.frames import cut, small_side

#: Sketch coordinates per band, and bands. At a similarity of 0.8 a pair misses all bands once in 300,000 pairs.
BAND_ROWS, BANDS = 5, 32
BINS = BAND_ROWS * BANDS
#: Bounds of one comparison cell: members and shingles of one side.
CELL_MEMBERS, CELL_SHINGLES = 1024, 1 << 20

_UNSET = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEP = 0x9E3779B97F4A7C15


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted, as (text number, hash) columns.

    A text of fewer than ``width`` words has its whole word sequence as its only shingle.
    """
    data, offsets = words.text_bytes(texts)
    found = words.find_words(data, offsets, words.FOLDED_CODES)
    hashes, first = words.window_hashes(found.hash, found.text, width)
    text = found.text[first]
    counts = np.bincount(found.text, minlength=len(texts))
    for k in range(1, width):
        short = counts[found.text] == k
        if short.any():
            h, at = words.window_hashes(found.hash[short], found.text[short], k)
            hashes, text = np.r_[hashes, words.mix64(h + np.uint64(k))], np.r_[text, found.text[short][at]]
    order = np.argsort(hashes)
    order = order[np.argsort(text[order].astype(np.uint16 if len(texts) < 1 << 16 else np.int64), kind="stable")]
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return text[new], hashes[new]


def similarity_sketches(text: np.ndarray, hashes: np.ndarray, n: int, bins: int = BINS) -> np.ndarray:
    """An n x bins array of sketch coordinates; rows of empty sets stay unset."""
    sketch = np.full((n, bins), _UNSET, dtype=np.uint64)
    flat = sketch.reshape(-1)
    for turn in range(2 * bins):
        if not len(hashes):
            break
        value = words.mix64(hashes + np.uint64(turn * _STEP & 0xFFFFFFFFFFFFFFFF))
        place = (value % np.uint64(bins)).astype(np.int64) if turn < bins else turn - bins
        np.minimum.at(flat, text * bins + place, value >> np.uint64(12) | np.uint64(turn) << np.uint64(52))
        held = np.unique(text)
        unfilled = np.zeros(n, dtype=bool)
        unfilled[held] = (sketch[held] == _UNSET).any(axis=1)
        keep = unfilled[text]
        text, hashes = text[keep], hashes[keep]
    return sketch


def band_keys(sketch: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    """One 64-bit key per sketch and band; keys of different bands differ."""
    bands = sketch.shape[1] // rows
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(sketch), bands)).copy()
    for k in range(rows):
        key = words.mix64(key * np.uint64(_STEP) + sketch[:, k::rows])
    return key


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    offsets = np.zeros(len(counts) + 1, dtype=np.int32)
    np.cumsum(counts, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


FEATURES = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"


def document_features(docs: DataFrame, width: int) -> DataFrame:
    """Set size, set fingerprint and band keys of every document, without the shingles themselves."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in words.blocks(batch.column(1)):
                n = len(texts)
                text, hashes = shingle_sets(texts, width)
                size = np.bincount(text, minlength=n)
                filled = size > 0
                ends = np.r_[0, np.cumsum(size)]
                sums = [np.r_[np.uint64(0), np.cumsum(words.mix64(hashes + np.uint64(k)), dtype=np.uint64)] for k in (1, 2)]
                keys = band_keys(similarity_sketches(text, hashes, n)[filled]).reshape(-1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, n),
                        pa.array(size),
                        *(pa.array((s[ends[1:]] - s[ends[:-1]]).view(np.int64)) for s in sums),
                        _lists(keys, filled * BANDS),
                    ],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(features, FEATURES)


def document_sets(docs: DataFrame, width: int) -> DataFrame:
    """The full shingle set of every document: ``doc_id``, ``shingles``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in words.blocks(batch.column(1)):
                text, hashes = shingle_sets(texts, width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), _lists(hashes, np.bincount(text, minlength=len(texts)))],
                    names=["doc_id", "shingles"],
                )

    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return docs.mapInArrow(sets, "doc_id bigint, shingles array<bigint>")


def similar(a: str, b: str, percent: int):
    """Whether two shingle arrays have 100 * intersection >= percent * union."""
    least, most = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (100 * least >= percent * most) & ((100 + percent) * shared >= percent * (least + most))


def links_across(component: np.ndarray, shingles: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """Pairs that connect the components with similar members, from the members' concatenated shingle sets.

    Components that are linked directly or through others are each paired with the smallest one among them, so
    there are fewer pairs than components.
    """
    m = len(size)
    member = np.repeat(np.arange(m), size)
    values, column = np.unique(shingles, return_inverse=True)
    shared = np.zeros((m, m), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    member, column = member[order], column[order]
    step = max(1, (1 << 22) // m)
    for at in range(0, len(values), step):
        low, high = np.searchsorted(column, (at, at + step))
        held = np.zeros((m, step), dtype=np.float32)
        held[member[low:high], column[low:high] - at] = 1
        shared += held @ held.T
    linked = (100 + percent) * shared.astype(np.int64) >= percent * (size[:, None] + size[None, :])
    ids, own = np.unique(component, return_inverse=True)
    smallest = np.arange(len(ids))
    while True:
        reached = np.where(linked, smallest[own], len(ids)).min(axis=1)
        lower = smallest.copy()
        np.minimum.at(lower, own, reached)
        lower = lower[lower]
        if (lower == smallest).all():
            break
        smallest = lower
    joined = np.flatnonzero(smallest != np.arange(len(ids)))
    return np.stack([ids[smallest[joined]], ids[joined]], axis=1)


def _remaining_links(crowded: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different components within buckets, as pairs of component ids."""
    members = crowded.where("members > 2").join(roots, crowded.rep == roots.node, "left")
    members = members.select("key", "rep", F.coalesce("root", "rep").alias("component"), "n_shingles")
    split = members.groupBy("key").agg(
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.greatest(F.ceil(F.count("*") / CELL_MEMBERS), F.ceil(F.sum("n_shingles") / CELL_SHINGLES)).alias("slices"),
    )
    split = cut(split.where("low != high").select("key", "slices"))
    side = F.pmod(F.xxhash64("rep"), F.col("slices"))
    cells = members.join(small_side(split), "key").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    cells = cells.select("key", F.least(side, "other").alias("x"), F.greatest(side, "other").alias("y"), "rep", "component")
    cells = cells.join(sets, cells.rep == sets.doc_id).groupBy("key", "x", "y")
    cells = cells.agg(F.collect_list(F.struct("component", "shingles")).alias("m")).select("m.component", "m.shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, 2), dtype=np.int64)]
            for k in range(batch.num_rows):
                held = batch.column(1).slice(k, 1).flatten()
                component = batch.column(0).slice(k, 1).flatten().to_numpy()
                found.append(links_across(component, held.flatten().to_numpy(), held.value_lengths().to_numpy(), percent))
            pairs = np.concatenate(found)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return cells.mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    id reachable over links, its own included) and ``kept`` (whether it is that smallest id).

    A null or blank text has no shingles and is linked with nothing. A row with a null id is
    never linked: its component is null and it is kept. Rows that share an id count as one
    document. Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    features = cut(document_features(docs, width))
    own = features.where("doc_id IS NOT NULL AND n_shingles > 0")

    # Equal sets form a class that its smallest id stands for.
    fingerprint = ["n_shingles", "set_a", "set_b"]
    classes = own.groupBy(*fingerprint).agg(F.min("doc_id").alias("class_id"), F.max("doc_id").alias("last"))
    classes = small_side(cut(classes.where("class_id != last").drop("last")))
    rows = features.join(classes, fingerprint, "left")
    rows = rows.withColumn("rep", F.when(F.col("n_shingles") > 0, F.coalesce("class_id", "doc_id")).otherwise(F.col("doc_id")))

    entries = rows.where("rep = doc_id").select(F.explode("bands").alias("key"), "rep", "n_shingles").distinct()
    buckets = entries.groupBy("key").agg(
        F.min("rep").alias("pivot"), F.count("*").alias("members"), F.bit_xor(F.xxhash64("rep")).alias("who")
    )
    # The same documents often meet in several bands; one bucket of each such set is enough.
    buckets = buckets.where("members > 1").groupBy("pivot", "members", "who").agg(F.min("key").alias("key")).drop("who")
    crowded = cut(entries.join(small_side(cut(buckets)), "key"))

    needed = small_side(cut(crowded.select(F.col("rep").alias("doc_id")).distinct()))
    sets = cut(document_sets(docs.join(needed, "doc_id", "left_semi"), width))
    stars = crowded.where("rep != pivot").select("rep", "pivot").distinct()
    stars = stars.join(sets.toDF("rep", "a"), "rep").join(sets.toDF("pivot", "b"), "pivot")
    roots = cut(connected_components(stars.where(similar("a", "b", percent)), "rep", "pivot"))
    merged = connected_components(_remaining_links(crowded, roots, sets, percent), "a", "b")

    roots, merged = small_side(roots), small_side(cut(merged.toDF("root", "top")))
    rows = rows.join(roots.withColumnRenamed("node", "rep"), "rep", "left").withColumn("root", F.coalesce("root", "rep"))
    component = F.coalesce("top", "root")
    return rows.join(merged, "root", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )
