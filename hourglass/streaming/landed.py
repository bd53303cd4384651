"""Keep the latest version of every time entry as landed pages stream in.

Pages arrive as Parquet rows of the landing table. Each micro-batch parses
its pages, normalises every time-entry item (deleted ones included, as
tombstones) and appends the versions, tagged with their arrival key, to a
change log under the sink folder. The batch is written to a folder named by
its epoch with overwrite, so a replayed epoch after a restart rewrites the
same files: the sink is idempotent and the checkpoint makes progress durable.

The current table is the change log reduced to the last arrival per id
(landed_at, then page, then position) with tombstones removed. A page
delivered twice adds identical versions, which change nothing. Compaction
folds the log into snapshots of last arrivals, so a read takes the latest
snapshot plus only the epochs after it instead of the whole history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from hourglass.operators import normalize
from hourglass.rules import DEFAULT_RULES, Rules
from hourglass.sources import landing

LATEST_COLUMNS = ("timelog_id", "task_id", "project_id", "user_id", "log_date", "minutes", "hours",
                  "is_billable", "billable_rate", "is_oosoob")


def page_versions(pages: DataFrame, as_of: dt.datetime | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every time-entry item of full-extract pages as a version with its arrival key."""
    items = landing.read_landed_items(pages, "timelogs", "full")
    stamp = as_of or dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    f = normalize.timelog_fields(items, stamp, rules)
    return f.select(*LATEST_COLUMNS, "is_deleted", "landed_at", "page", "position", "file_path")


VERSION_COLUMNS = (*LATEST_COLUMNS, "is_deleted", "landed_at", "page", "position", "file_path")


def last_arrivals(versions: DataFrame) -> DataFrame:
    """The last arrival per id (landed_at, page, position, file), tombstones included."""
    order = F.struct("landed_at", "page", "position", "file_path")
    vals = F.struct(*VERSION_COLUMNS)
    return versions.groupBy("timelog_id").agg(F.max_by(vals, order).alias("x")).select("x.*")


def latest_versions(change_log: DataFrame) -> DataFrame:
    """The last arrival per id, tombstones removed."""
    return last_arrivals(change_log).filter(~F.col("is_deleted")).select(*LATEST_COLUMNS)


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None


def current_versions(spark: SparkSession, sink: str) -> DataFrame:
    """All versions still needed: the latest snapshot plus the change-log epochs after it."""
    changes = _read_or_none(spark, f"{sink}/changes")
    snaps = _read_or_none(spark, f"{sink}/snapshots")
    if snaps is None:
        return changes.select(*VERSION_COLUMNS)
    upto = snaps.agg(F.max("upto")).first()[0]
    base = snaps.filter(F.col("upto") == upto).select(*VERSION_COLUMNS)
    if changes is None:
        return base
    return base.unionByName(changes.filter(F.col("epoch") > upto).select(*VERSION_COLUMNS))


def compact(spark: SparkSession, sink: str) -> int | None:
    """Fold the change log up to its latest epoch into a new snapshot of last arrivals.

    Tombstones stay in the snapshot, so an older copy of a deleted entry
    arriving later cannot bring it back. Each snapshot is a new folder named
    by the last epoch it covers; rerunning a compaction that already ran
    writes nothing. Returns that epoch (None when the log is empty).
    """
    changes = _read_or_none(spark, f"{sink}/changes")
    if changes is None:
        return None
    upto = changes.agg(F.max("epoch")).first()[0]
    if upto is None or _read_or_none(spark, f"{sink}/snapshots/upto={upto}") is not None:
        return upto
    last_arrivals(current_versions(spark, sink)).write.mode("overwrite").parquet(f"{sink}/snapshots/upto={upto}")
    return upto


def stream_source(path: str) -> str:
    """A streaming file source must list a folder: a single Parquet file is read through a pattern."""
    if path.endswith(".parquet"):
        return path + "*"
    return path


def start_landed_timelogs(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                          rules: Rules = DEFAULT_RULES, max_files_per_trigger: int = 1):
    """Start the stream from a folder (or file pattern) of landing Parquet into the change log."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(stream_source(source))
              .filter((F.col("entity") == "timelogs") & (F.col("extract") == "full")))

    def write_batch(batch: DataFrame, epoch: int) -> None:
        page_versions(batch, None, rules).write.mode("overwrite").parquet(f"{sink}/epoch={epoch}")

    return (stream.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def run_landed_timelogs(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Process everything available in ``source`` and return the current latest-version table."""
    schema = spark.read.parquet(source).schema
    q = start_landed_timelogs(spark, source, schema, f"{sink}/changes", checkpoint, rules)
    q.awaitTermination()
    return latest_versions(current_versions(spark, sink))


def user_daily_hours(latest: DataFrame) -> DataFrame:
    """Hours per person and log date over the latest versions (an edited entry counts once)."""
    return latest.groupBy("user_id", "log_date").agg(
        F.sum("hours").alias("hours"),
        F.sum(F.when(F.col("is_billable"), F.col("hours")).otherwise(0.0)).alias("billable_hours"),
        F.count(F.lit(1)).alias("entries"),
    )
