"""Hard negatives for contrastive training: rows of other labels that score almost like a positive.

Scores are exact inner products of vectors of integers, by the method of the Four Russians. An
anchor's components are taken in groups of eight, and a table holds the sum of every subset of a
group. A candidate is stored as bit planes: one byte per group holds one bit of each of its eight
components, and looks up its share of the score in the group's table. Shifting and adding the
planes gives the full score without a multiplication.

Anchors and candidates meet in blocks, every anchor with every row. A block of candidates reports
only its best rows per anchor, so what is shuffled does not grow with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.frames import cut

#: Rows of one block, and anchors scored at once, which keeps the tables in the processor's cache.
BLOCK_ROWS, TABLE_ANCHORS = 1 << 14, 128
#: Scaled components are held within this bound, so that scores of up to 2048 dimensions fit into a long.
LARGEST = 1 << 26


def pack_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes of integer vectors in two's complement, the sign first: rows x planes x groups of eight components."""
    bits = values[:, None, :] >> np.arange(planes - 1, -1, -1)[None, :, None] & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def unpack_planes(packed: np.ndarray) -> np.ndarray:
    """The integer vectors that :func:`pack_planes` packed, filled up with zeros to whole groups."""
    bits = np.unpackbits(packed, axis=2, bitorder="little").astype(np.int64)
    weights = 1 << np.arange(packed.shape[1] - 1, -1, -1, dtype=np.int64)
    weights[0] = -weights[0]
    return np.einsum("rpc,p->rc", bits, weights)


def subset_sums(anchors: np.ndarray, dtype: type) -> np.ndarray:
    """For every group of eight components, each subset's sum for each anchor: groups x 256 x anchors."""
    groups = anchors.T.reshape(-1, 8, len(anchors)).astype(dtype)
    sums = np.zeros((len(groups), 256, len(anchors)), dtype=dtype)
    for k in range(8):
        np.add(sums[:, : 1 << k], groups[:, k, None], out=sums[:, 1 << k : 2 << k])
    return sums


def scores(anchors: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """Exact inner products of packed candidates with integer anchors: candidates x anchors."""
    planes, groups = packed.shape[1:]
    small = 2 * (planes - 1) + (8 * groups).bit_length() < 31
    sums = subset_sums(anchors, np.int32 if small else np.int64)
    out = np.zeros((len(packed), len(anchors)), dtype=sums.dtype)
    for at in range(0, len(packed), 1024):
        rows, total = packed[at : at + 1024], out[at : at + 1024]
        found = np.empty_like(total)
        for plane in range(planes):
            total <<= 1
            for group in range(groups):
                np.take(sums[group], rows[:, plane, group], axis=0, out=found, mode="clip")
                total += found
            if plane == 0:  # the sign counts against the others
                np.negative(total, out=total)
    return out


def _first(anchor: np.ndarray, fits: np.ndarray, most: int) -> np.ndarray:
    """Places of the first ``most`` fitting entries of every anchor, in lists sorted by anchor."""
    count = np.r_[0, np.cumsum(fits)]
    earlier = count[:-1] - count[np.searchsorted(anchor, anchor)]
    return np.flatnonzero(fits & (earlier < most))


def _columns(block: pa.StructArray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and bit planes of a block's rows."""
    ids, labels, packed = (block.field(k) for k in range(3))
    size = len(packed[0].as_py())
    start = packed.buffers()[1]
    first = int(np.frombuffer(start, dtype=np.int32)[packed.offset])
    data = np.frombuffer(packed.buffers()[2], dtype=np.uint8)[first : first + size * len(ids)]
    return ids.to_numpy(), labels.to_numpy(), data.reshape(len(ids), -1, groups)


PAIRS = "anchor_id bigint, positive_id bigint, positive_score bigint, other_id bigint, score bigint"


def _score_blocks(cells: DataFrame, groups: int, most: int, same: bool, low: int = 0, high: int = 0) -> DataFrame:
    """The best rows of each pair of blocks, as ``PAIRS``.

    With ``same`` the others of an anchor's label; else rows of other labels for each of its positives,
    within ``low`` to ``high`` percent of the positive's score.
    """

    def best(anchors: pa.StructArray, rows: pa.StructArray) -> Iterator[list[np.ndarray]]:
        anchor_id, anchor_label, anchor_planes = _columns(anchors, groups)
        ids, label, packed = _columns(rows, groups)
        order = np.argsort(ids)
        if same:  # an anchor is scored only against the range of labels that its table covers
            order = np.lexsort((ids, label))
        ids, label, packed = ids[order], label[order], packed[order]
        by_label = np.argsort(anchor_label, kind="stable")
        for at in range(0, len(by_label), TABLE_ANCHORS):
            chosen = by_label[at : at + TABLE_ANCHORS]
            own, name = anchor_label[chosen], anchor_id[chosen]
            low_row, high_row = 0, len(ids)
            if same:
                low_row, high_row = np.searchsorted(label, own[0], "left"), np.searchsorted(label, own[-1], "right")
            found = scores(unpack_planes(anchor_planes[chosen]), packed[low_row:high_row]).T
            others, kind = ids[low_row:high_row], label[low_row:high_row]
            if same:
                fits = (kind == own[:, None]) & (others != name[:, None])
                if found.shape[1] > most:
                    least = np.where(fits, found, np.iinfo(found.dtype).min)
                    fits &= found >= np.partition(least, -most, axis=1)[:, -most, None]
                bounds = [(None, None, None, None)]
            else:
                bounds = list(_score_ranges(anchors, chosen, low, high))
                floor, top = (f(b, axis=0) for f, b in ((np.min, [b[2] for b in bounds]), (np.max, [b[3] for b in bounds])))
                fits = (kind != own[:, None]) & (found >= floor[:, None]) & (found <= top[:, None])
            anchor, other = np.nonzero(fits)
            score = found[anchor, other].astype(np.int64)
            order = np.lexsort((-score, anchor))  # equal scores stay in order of their ids
            anchor, other, score = anchor[order], others[other[order]], score[order]
            for positive, positive_score, floor, top in bounds:
                fits = np.ones(len(anchor), dtype=bool) if same else (score >= floor[anchor]) & (score <= top[anchor])
                kept = _first(anchor, fits, most)
                a = anchor[kept]
                pair = (other[kept], score[kept]) if same else (positive[a], positive_score[a])
                yield [name[a], *pair, other[kept], score[kept]]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                for columns in best(*(batch.column(c).slice(k, 1).flatten() for c in (0, 1))):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in columns], names=["anchor_id", "positive_id", "positive_score", "other_id", "score"]
                    )

    return cells.mapInArrow(compare, PAIRS)


def _score_ranges(anchors: pa.StructArray, chosen: np.ndarray, low: int, high: int) -> Iterator[tuple]:
    """For the first, second ... positive of the chosen anchors: ids, scores, and the least and greatest score of a negative."""
    lists = anchors.field(3).take(pa.array(chosen))
    sizes, held = lists.value_lengths().to_numpy(), lists.flatten()
    ids, score = held.field(0).to_numpy(), held.field(1).to_numpy()
    begins = np.cumsum(sizes) - sizes
    for k in range(int(sizes.max(initial=1))):
        there = sizes > k
        at = np.where(there, begins + k, 0)
        whole, rest = np.divmod(score[at], 100)
        least, most = low * whole - (-low * rest) // 100, high * whole + high * rest // 100
        # A range that holds nothing stands for a missing positive.
        yield ids[at], score[at], np.where(there, least, LARGEST), np.where(there, most, -LARGEST)


def _in_blocks(rows: DataFrame, n: int, *more: str) -> DataFrame:
    """Rows gathered in blocks of about ``BLOCK_ROWS``, by a hash of their ids."""
    blocks = max(1, -(-n // BLOCK_ROWS))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).repartition(blocks, "block")
    return cut(rows.groupBy("block").agg(F.collect_list(F.struct("vec_id", "label", "planes", *more)).alias("rows")).select("rows"))


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100, scale: int = 256
) -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that score nearly as high.

    ``vectors`` has ``vec_id``, ``label`` (an integer) and ``embedding``; ``anchors`` is a condition on its rows.
    Components are multiplied by ``scale`` and rounded down; a score is the inner product of such vectors. An
    anchor's positives are the ``positives`` rows of its label with the highest scores, itself left out. A negative
    has ``low`` to ``high`` percent of the positive's score; the best ``negatives`` are returned. Of equal scores
    the smaller id comes first.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.
    Rows with a null id, label or vector, or a null or non-finite component, take no part. A shorter vector is filled
    up with zeros. Rows that share an id count once, with the smallest label and vector. Other columns are ignored.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rounded = lambda x: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST) - 1), x.cast("double") * scale))).cast("int")
    rows = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(F.forall("embedding", finite))
    rows = rows.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.transform("embedding", rounded).alias("v"), anchors.alias("anchor"))
    extent = F.greatest(-F.array_min("v") - 1, F.array_max("v"))
    n, largest, size = rows.agg(F.count("*"), F.max(extent), F.max(F.size("v"))).first()
    planes, groups = int(largest or 0).bit_length() + 1, max(1, -(-(size or 0) // 8))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            length = lists.value_lengths().to_numpy()
            values = np.zeros((len(lists), 8 * groups), dtype=np.int64)
            values[np.arange(8 * groups) < length[:, None]] = lists.flatten().to_numpy()
            packed = pack_planes(values, planes).reshape(len(lists), -1)
            offsets = np.arange(len(lists) + 1, dtype=np.int32) * planes * groups
            binary = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], binary, batch.column(3)], names=["vec_id", "label", "planes", "anchor"])

    packed = rows.mapInArrow(pack, "vec_id bigint, label bigint, planes binary, anchor boolean")
    once = packed.groupBy("vec_id").agg(F.min(F.struct("label", "planes", "anchor")).alias("r")).select("vec_id", "r.*")
    once = cut(once)
    chosen = once.where("anchor")
    count = chosen.count()
    candidates = _in_blocks(once, n).withColumnRenamed("rows", "candidates")

    # The anchors are a query set that meets all rows, block by block.
    best = _score_blocks(_in_blocks(chosen, count).crossJoin(candidates), groups, positives, same=True)
    ranked = lambda *key: F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("score"), "other_id"))
    best = best.withColumn("rank", ranked("anchor_id")).where(F.col("rank") <= positives)
    best = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("other_id", "score")).alias("positives"))

    cells = _in_blocks(chosen.join(best, "vec_id"), count, "positives").crossJoin(candidates)
    found = _score_blocks(cells, groups, negatives, same=False, low=low, high=high)
    found = found.withColumn("rank", ranked("anchor_id", "positive_id")).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
