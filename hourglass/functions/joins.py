"""Left joins of time entries and other facts to tables with one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions.columns import salted_left_join

#: Share of a fact's rows from which a key counts as hot, and most keys counted at once to find such keys.
HOT_SHARE, TRACKED_KEYS = 0.005, 10_000


def source_bytes(df: DataFrame) -> int:
    """Bytes of all tables that a frame reads, as Spark knows them from file sizes."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))


def hot_keys(fact: DataFrame, key: str) -> list:
    """The keys, NULL left out, that hold at least ``HOT_SHARE`` of the rows; one pass over the key column."""
    most = int(1 / HOT_SHARE)
    found = fact.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(`{key}`, {most}, {TRACKED_KEYS})").alias("top")).first()
    return [k["item"] for k in found["top"] or [] if k["item"] is not None and k["count"] >= HOT_SHARE * found["n"]]


def dimension_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, salt_of: list[str],
                   keys_of: DataFrame | None = None) -> DataFrame:
    """``fact`` left join ``dim``, whatever the size of ``dim`` and however uneven the keys of ``fact``.

    ``dim`` has at most one row per key. If the tables it reads are within Spark's broadcast threshold, it is sent
    to every executor. Otherwise both are shuffled, and the rows of hot keys and of NULL, which would meet in one
    task, are spread by a hash of ``salt_of``. Hot keys are measured in ``keys_of`` (default ``fact``), which
    should be cheap to read.
    """
    limit = fact.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    if source_bytes(dim) <= limit:
        return fact.join(F.broadcast(dim), fact[fact_key] == dim[dim_key], "left")
    hot = hot_keys(fact if keys_of is None else keys_of, fact_key)
    return salted_left_join(fact, dim, fact_key, dim_key, hot, salt_of)
