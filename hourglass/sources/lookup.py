"""The hand-kept activity lookup: cells as text, cleaned before use."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions import strip_ws

# Header of the lookup file, in order.
LOOKUP_COLUMNS = ("activity_group", "ag_sort", "activity", "activity_sort", "tw_color")


def trimmed_lookup_cells(cells: DataFrame) -> DataFrame:
    """Trim every cell of all white space and skip rows whose cells are all blank or NULL."""
    trimmed = cells.select(*[strip_ws(F.col(c).cast("string")).alias(c) for c in LOOKUP_COLUMNS])
    any_filled = None
    for c in LOOKUP_COLUMNS:
        filled = F.coalesce(F.col(c) != "", F.lit(False))
        any_filled = filled if any_filled is None else (any_filled | filled)
    return trimmed.filter(any_filled)


def typed_lookup(cells: DataFrame) -> DataFrame:
    """Trimmed lookup rows with integer sort keys (non-integers become NULL)."""
    t = trimmed_lookup_cells(cells)
    return t.select(
        "activity_group",
        F.col("ag_sort").try_cast("bigint").alias("ag_sort"),
        "activity",
        F.col("activity_sort").try_cast("bigint").alias("activity_sort"),
        "tw_color",
    )


def report_lookup(cells: DataFrame) -> DataFrame:
    """The lookup as reports join it: one row per non-blank activity.

    A valid lookup is unique on activity already; for one that is not, the
    lowest sort keys win, so a join to it never multiplies entry rows.
    """
    t = typed_lookup(cells).filter(F.col("activity").isNotNull() & (F.col("activity") != ""))
    w = Window.partitionBy("activity").orderBy(
        F.col("ag_sort").asc_nulls_last(), F.col("activity_sort").asc_nulls_last(),
        F.col("activity_group").asc_nulls_last(), F.col("tw_color").asc_nulls_last(),
    )
    return t.withColumn("_r", F.row_number().over(w)).filter("_r = 1").drop("_r")


def read_lookup_csv(spark, path: str, columns: tuple[str, ...] = LOOKUP_COLUMNS) -> DataFrame:
    """Read a hand-kept lookup CSV as text cells, checking the header order exactly.

    Every cell is read as text (no inference); a byte-order mark on the
    header and CRLF line ends are tolerated. Trimming and blank-row skipping
    happen in :func:`trimmed_lookup_cells`. A header other than ``columns`` in
    order raises ``ValueError``.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).option("encoding", "UTF-8").csv(path)
    names = [c.lstrip("﻿").strip() for c in raw.columns]
    if tuple(names) != tuple(columns):
        raise ValueError(f"lookup header is {names}, expected {list(columns)}")
    return raw.toDF(*names).select(*[F.col(c).cast("string") for c in columns])


# Columns of the exported sheet of weekly minimum hours, in order.
TARGET_COLUMNS = ("tw_userid", "first", "last", "email", "as_of", "pto_day", "min_bill", "min_value")


def read_targets_csv(spark, path: str) -> DataFrame:
    """Read a CSV export of the user-targets sheet into typed columns (bad cells become NULL)."""
    cells = read_lookup_csv(spark, path, TARGET_COLUMNS)
    t = cells.select(*[strip_ws(F.col(c)).alias(c) for c in TARGET_COLUMNS])
    return t.select(
        F.col("tw_userid").try_cast("bigint").alias("tw_userid"), "first", "last", "email",
        F.try_to_date(F.col("as_of")).alias("as_of"),
        *[F.col(c).try_cast("double").alias(c) for c in ("pto_day", "min_bill", "min_value")],
    )
