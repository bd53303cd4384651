"""Scalar helpers over Spark columns.

Every helper returns a Column built from ``pyspark.sql.functions`` so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Leading or trailing white space in the Unicode sense (spaces, tabs, newlines, no-break spaces).
_EDGE_WS = r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$"


def strip_ws(c: Column) -> Column:
    """Remove all leading and trailing white space, tabs and newlines included."""
    return F.regexp_replace(c, _EDGE_WS, "")


def blank_to_null(c: Column) -> Column:
    """Strip a text and turn the empty result into NULL."""
    s = strip_ws(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def nonzero(c: Column) -> Column:
    """NULL for 0, so that ``coalesce`` falls through it like an absent value."""
    return F.nullif(c, F.lit(0))


def cents_to_dollars(c: Column) -> Column:
    """Cents as a number or numeric text to dollars; anything else gives NULL."""
    return F.try_divide(c.cast("string").try_cast("double"), F.lit(100.0))


def week_start(d: Column) -> Column:
    """The Sunday on or before a date (``dayofweek`` is 1 on Sunday)."""
    return F.date_sub(d, F.dayofweek(d) - 1)


def weekday_bucket(d: Column) -> Column:
    """Monday..Friday as 1..5; Sunday folds into Monday and Saturday into Friday."""
    dow = F.dayofweek(d)
    return F.when(dow == 1, 1).when(dow == 7, 5).otherwise(dow - 1).cast("int")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def quarter_start(d: Column) -> Column:
    return F.trunc(d, "quarter")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def local_wall_time(ts: Column, zone: str) -> Column:
    """A UTC instant as wall-clock time in ``zone`` (TIMESTAMP_NTZ)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts.cast("timestamp_ntz"))


def local_date(as_of: dt.datetime, zone: str) -> dt.date:
    """The calendar date of an instant in ``zone``; naive instants are taken as UTC."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(ZoneInfo(zone)).date()


def one_per_key(df: DataFrame, key: str, columns: list[str] | tuple[str, ...] | None = None,
                newest_first: tuple[str, ...] = ("synced_at", "updated_at")) -> DataFrame:
    """Keep one row per key: the most recently loaded copy, with ``columns`` (default all).

    Dimension tables are not guaranteed unique, and a left join to a repeated
    key would multiply fact rows. Ties on the load columns fall to a hash of
    the kept columns, so the choice is deterministic and the scan still reads
    only the columns the caller needs.
    """
    keep = list(columns) if columns is not None else list(df.columns)
    if key not in keep:
        keep = [key] + keep
    order_cols = [c for c in newest_first if c in df.columns]
    d = df.select(*dict.fromkeys(keep + order_cols))
    order = [F.col(c).desc_nulls_last() for c in order_cols]
    order.append(F.xxhash64(*[F.col(c) for c in keep]).asc())
    w = Window.partitionBy(key).orderBy(*order)
    return d.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).select(*keep)



def on_or_after_month(df: DataFrame, start: dt.date) -> DataFrame:
    """Entries with ``log_date >= start``, also pruning month partitions when the table has them.

    A warehouse written by this library stores entries partitioned by
    ``log_month`` ('YYYY-MM'); the extra predicate on that column lets Spark
    skip whole month folders. Tables without the column get the date filter only.
    """
    out = df.filter(F.col("log_date") >= F.lit(start))
    if "log_month" in df.columns and dict(df.dtypes).get("log_month") == "string":
        out = out.filter(F.col("log_month") >= F.lit(f"{start.year:04d}-{start.month:02d}"))
    return out


def before_month(df: DataFrame, end: dt.date) -> DataFrame:
    """Entries with ``log_date < end``, pruning month partitions after ``end``'s month when present."""
    out = df.filter(F.col("log_date") < F.lit(end))
    if "log_month" in df.columns and dict(df.dtypes).get("log_month") == "string":
        out = out.filter(F.col("log_month") <= F.lit(f"{end.year:04d}-{end.month:02d}"))
    return out


def salted_left_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, hot_keys,
                     salt_of: list[str], buckets: int = 32) -> DataFrame:
    """``fact`` left join ``dim`` on one key, with known hot keys and NULL keys spread over ``buckets``.

    A fact row whose key is hot (or NULL) gets a salt from a hash of its own
    ``salt_of`` columns (deterministic, so a retried task salts the same way);
    other rows get salt 0. Dimension rows of hot keys are repeated once per
    salt, every other row once. Joining on (key, salt) sends a hot key's rows
    to ``buckets`` partitions instead of one; NULL keys still match nothing.
    The dimension must hold at most one row per key; the repeated rows are
    only the few hot keys'.
    """
    hot = [F.lit(k) for k in hot_keys]
    fact_hot = F.col(fact_key).isNull() | (F.col(fact_key).isin(*hot) if hot else F.lit(False))
    salted = fact.withColumn(
        "_salt", F.when(fact_hot, F.pmod(F.xxhash64(*[F.col(c) for c in salt_of]), F.lit(buckets))).otherwise(0))
    dim_hot = F.col(dim_key).isin(*hot) if hot else F.lit(False)
    spread = dim.withColumn(
        "_dim_salt",
        F.explode(F.when(dim_hot, F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))))
    joined = salted.join(spread, (salted[fact_key] == spread[dim_key]) & (salted["_salt"] == spread["_dim_salt"]),
                         "left")
    return joined.drop("_salt", "_dim_salt")
