"""Documents dealt to shards of near-equal size, by sampled splitters.

Documents are ordered by a hash of their text, so equal texts lie next to each other. A
sample drawn in proportion to size gives splitters that cut this order into many ranges of
about equal bytes; ranges that turn out overfull in bytes or rows, such as a text with very many
copies, are divided again by document. Each range is then small enough to be ordered by one task, and the
ranges' exact totals place every document in the order of all documents, which is cut into
shards of equal bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourglass.llm.frames import cut

#: Least number of ranges, rows that a range should hold at most, and sampled rows per range.
RANGES, RANGE_ROWS, SAMPLES = 512, 1_000_000, 16

#: The order of all documents; ``tie`` tells repeated rows apart.
ORDER = ("text_hash", "doc_id", "tie")


def _sample(rows: DataFrame, n: int, total: int, seed: int) -> list[Row]:
    """About ``n`` keys in order, each row drawn with a chance in proportion to its size among ``total`` bytes."""
    chance = F.pmod(F.xxhash64(*ORDER, F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return sorted(rows.where(chance * F.lit(float(total)) < F.lit(float(n)) * F.col("size")).select(*ORDER).collect())


def _range_of(splitters: list[tuple[int, int, int]]) -> Column:
    """The number of splitters at or below a row's key, by binary search."""
    if not splitters:
        return F.lit(0)
    parts = [F.split(F.lit(",".join(str(s[k]) for s in splitters)), ",").cast("array<bigint>") for k in range(3)]
    key = F.struct(*(F.col(c) for c in ORDER))
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(splitters).bit_length()))))

    def advance(low: Column, step: Column) -> Column:
        splitter = F.struct(*(F.get(part, low + step - 1).alias(c) for part, c in zip(parts, ORDER, strict=True)))
        return F.when((low + step <= len(splitters)) & (splitter <= key), low + step).otherwise(low)

    return F.aggregate(steps, F.lit(0), advance)


def _quantiles(sample: list[Row], n: int) -> set[tuple[int, int, int]]:
    """Keys that cut an ordered sample into ``n`` parts of about equal count."""
    return {tuple(sample[len(sample) * k // n][:3]) for k in range(1, n)} if sample else set()


def _divide(rows: DataFrame, total: int, ranges: int, most: int = RANGE_ROWS) -> tuple[DataFrame, dict[int, tuple[int, int]]]:
    """Rows with the ``range`` that each lies in, and the bytes and rows of every range.

    A range of several rows holds at most twice its share of bytes, and at most ``most`` rows.
    """
    splitters, seed = _quantiles(_sample(rows, SAMPLES * ranges, total, 0), ranges), 0
    while True:
        cuts = sorted(splitters)
        ranged = rows.withColumn("range", _range_of(cuts))
        held = {r[0]: r[1:] for r in ranged.groupBy("range").agg(F.sum("size"), F.count("*")).collect()}
        overfull = {k: size for k, (size, count) in held.items() if size * ranges > 2 * total and count > 1}
        # Ranges of too many small rows are divided by row.
        long = {k: count for k, (_, count) in held.items() if count > most and k not in overfull}
        if not overfull and not long:
            break
        seed += 1
        again = []
        for listed, size in ((overfull, F.col("size")), (long, F.lit(1))):
            if listed:
                crowded = ranged.where(F.col("range").isin(list(listed))).withColumn("size", size)
                again += _sample(crowded, SAMPLES * ranges, sum(listed.values()), seed)
        parts = {k: 1 + size * ranges // max(1, total) for k, size in overfull.items()}
        parts |= {k: 1 + 2 * count // most for k, count in long.items()}
        for k, n_parts in parts.items():
            low, high = cuts[k - 1] if k else None, cuts[k] if k < len(cuts) else None
            inside = [r for r in again if (low is None or tuple(r[:3]) > low) and (high is None or tuple(r[:3]) < high)]
            splitters |= _quantiles(inside, max(2, n_parts))
        if len(splitters) == len(cuts):
            break
    return ranged, held


def shard_documents(docs: DataFrame, shards: int = 8, ranges: int = RANGES) -> DataFrame:
    """Place every document in one of ``shards`` shards whose sizes in bytes are near equal.

    A document's size is the UTF-8 length of its text plus one. Returns ``doc_id``, ``size``,
    ``text_crc32``, ``shard`` and ``slot``, the place within the shard, without gaps from 0.
    Shards differ by at most the size of one document. Equal texts share a shard except
    where a boundary falls among them. A null text counts as empty; null ids come first among
    equal texts; repeated rows are placed one by one. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").alias("given_id"),
        F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))).cast("bigint").alias("doc_id"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        F.monotonically_increasing_id().alias("tie"),
    )
    rows = cut(rows)
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = max(ranges, n // RANGE_ROWS)

    ranged, held = _divide(rows, total, ranges)

    before, passed = [], 0
    for k in sorted(held):
        before.append((k, passed))
        passed += held[k][0]
    spark = docs.sparkSession
    starts = spark.createDataFrame(before, "range int, before bigint")
    ordered = Window.partitionBy("range").orderBy(*ORDER)
    placed = ranged.withColumn("place", F.row_number().over(ordered)).withColumn("end", F.sum("size").over(ordered))
    middle = 2 * (F.col("before") + F.col("end")) - F.col("size")
    shard = F.least(F.lit(shards - 1), F.floor(middle * shards / F.lit(max(1, 2 * total)))).cast("int")
    placed = cut(placed.join(F.broadcast(starts), "range").withColumn("shard", shard))

    filled, shifts = [0] * shards, []
    parts = placed.groupBy("range", "shard").agg(F.min("place").alias("first"), F.count("*").alias("n")).collect()
    for part in sorted(parts):
        shifts.append((part["range"], part["shard"], filled[part["shard"]] - part["first"]))
        filled[part["shard"]] += part["n"]
    shifts = spark.createDataFrame(shifts, "range int, shard int, shift bigint")
    return placed.join(F.broadcast(shifts), ["range", "shard"]).select(
        F.col("given_id").alias("doc_id"), "size", "text_crc32", "shard", (F.col("place") + F.col("shift")).alias("slot")
    )
