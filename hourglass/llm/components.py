"""Connected components of a link table, by joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.frames import cut


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label every linked node with the smallest node it can reach: columns ``node``, ``root``.

    Alternates two steps until the table stops changing. First each node passes the
    smallest of its neighbours to its larger neighbours, then each node joins its
    smaller neighbours to the smallest of them. Both keep the components intact, and the
    table ends as one star per component. Roots themselves are listed too. An empty
    link table gives an empty result; links with a null end or two equal ends are ignored.
    """
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    pairs = cut(pairs.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    state = None
    while state != (state := _fingerprint(pairs)) and state[0]:
        both = pairs.union(pairs.select("root", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), "node").alias("root"))
        passed = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), "root").distinct()
        least = passed.groupBy("node").agg(F.min("root").alias("top"))
        joined = passed.join(least, "node")
        pairs = cut(
            joined.where("root != top").select(F.col("root").alias("node"), F.col("top").alias("root"))
            .union(least.select("node", F.col("top").alias("root")))
            .distinct()
        )
    return pairs.union(pairs.select("root", "root").distinct())


def _fingerprint(pairs: DataFrame) -> tuple[int, int | None]:
    row = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
    return row[0], row[1]
