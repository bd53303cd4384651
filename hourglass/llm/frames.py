"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.session import new_run_dir, work_dir

#: Rows, and bytes of the texts in them, that may be sent to every executor.
BROADCAST_ROWS, BROADCAST_BYTES = 500_000, 64 << 20


def cut(df: DataFrame) -> DataFrame:
    """Write a frame to the session's shared checkpoint folder and go on from there.

    Later stages then read files that outlive any executor instead of repeating the work.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a frame for broadcasting if it has at most ``rows`` rows and ``BROADCAST_BYTES`` of texts.

    The frame should be cheap to read, such as one that :func:`cut` returned. A larger
    frame comes back as it is and is joined by a shuffle.
    """
    texts = {"string": lambda c: F.octet_length(c), "array<string>": lambda c: F.octet_length(F.array_join(c, ""))}
    size = sum((F.coalesce(texts[kind](name), F.lit(0)) for name, kind in df.dtypes if kind in texts), F.lit(0))
    n, held = df.limit(rows + 1).agg(F.count("*"), F.sum(size)).first()
    return F.broadcast(df) if n <= rows and (held or 0) <= BROADCAST_BYTES else df


def even_share(counts: list[int], total: int) -> int:
    """How many rows each group may give, at least one, so that all together give at most ``total``."""
    for k, count in enumerate(sorted(counts)):
        share = total // (len(counts) - k)
        if count > share:
            return max(1, share)
        total -= count
    return max(1, *counts)


def free_name(df: DataFrame, wanted: str) -> str:
    """A column name that ``df`` does not have yet, whatever the case: ``wanted``, with underscores added if need be."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def with_row_ids(docs: DataFrame) -> tuple[DataFrame, str]:
    """Documents whose ``doc_id`` is unique and never null, and the name of the column that holds the given one.

    Decisions about single rows can be matched by it. :func:`with_given_ids` brings the given ids back. Documents
    whose own ids are unique keep them and are not copied; others are stored once with numbers of their rows.
    """
    given = free_name(docs, "given_id")
    rows = docs.select("*", F.col("doc_id").alias(given))
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return rows, given
    stored = new_run_dir(docs.sparkSession, "numbered")
    rows.withColumn("doc_id", F.monotonically_increasing_id()).write.parquet(stored)
    return docs.sparkSession.read.parquet(stored), given


def with_given_ids(rows: DataFrame, given: str) -> DataFrame:
    return rows.withColumn("doc_id", F.col(given)).drop(given)


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose ``doc_id`` is not listed in ``ids``; those without an id stay."""
    return docs.join(small_side(cut(ids.select("doc_id").distinct())), "doc_id", "left_anti").select(*docs.columns)
