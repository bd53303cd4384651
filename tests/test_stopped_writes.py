"""Jobs that stop while they write a table: readers see the new rows, and the next job completes them."""

import datetime as dt
import tempfile
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import LongType, StructField, StructType
from hourglass.plans import jobs, sinks
from hourglass.sources.warehouse import read_table
from tests.builders import TIMELOGS, entry, rows
from tests.test_jobs import AS_OF, extract

OCTOBER = dt.date(2026, 10, 1), dt.date(2026, 11, 1)


def folder():
    return tempfile.mkdtemp(prefix="hourglass-test-wh-")


@contextmanager
def stopped(spark, monkeypatch, table, stop=KeyboardInterrupt):
    """Within this, whatever writes the table first loses its files and then stops."""
    write = DataFrameWriter.parquet

    def lose(self, path, *args, **kwargs):
        if path.endswith(f"/{table}.parquet"):
            write(spark.range(0).write.mode("overwrite"), path)
            raise stop
        write(self, path, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(DataFrameWriter, "parquet", lose)
        yield


def entries(spark, wh):
    return sorted((r.timelog_id, r.minutes) for r in read_table(spark, wh, "timelogs").collect())


def test_a_stopped_replace_leaves_the_new_table(spark, monkeypatch):
    wh = folder()
    spark.range(10).write.parquet(f"{wh}/t.parquet")
    with stopped(spark, monkeypatch, "t"), pytest.raises(KeyboardInterrupt):
        sinks.replace_table(spark, spark.range(8), wh, "t")
    assert read_table(spark, wh, "t").count() == 8
    # The guard compares with the completed table, not with the lost files.
    assert sinks.replace_table(spark, spark.range(3), wh, "t").first().status == "refused"
    assert spark.read.parquet(f"{wh}/t.parquet").count() == 8


@pytest.mark.parametrize("by_month", [False, True])
def test_a_stopped_change_of_schema_keeps_the_history(spark, monkeypatch, by_month):
    wh, data = folder(), [entry(timelog_id=k, log_date=dt.date(2026, m, 3)) for k, m in ((1, 9), (2, 10), (3, 10))]
    stored = rows(spark, TIMELOGS, data)
    if by_month:
        sinks.with_month(stored).write.partitionBy("log_month").parquet(f"{wh}/timelogs.parquet")
    else:
        stored.write.parquet(f"{wh}/timelogs.parquet")
    target = StructType([*stored.schema.fields, StructField("approved_by", LongType())])
    with stopped(spark, monkeypatch, "timelogs"), pytest.raises(KeyboardInterrupt):
        sinks.evolve_schema(spark, wh, "timelogs", target)
    assert entries(spark, wh) == [(1, 60), (2, 60), (3, 60)]
    status, df = sinks.evolve_schema(spark, wh, "timelogs", target)
    assert (status, df.count(), df.columns) == ("unchanged", 3, target.names)


@pytest.mark.parametrize("by_month", [False, True])
def test_a_stopped_reload_keeps_other_months_and_is_completed_by_the_next(spark, monkeypatch, by_month):
    wh, data = folder(), [entry(timelog_id=k, log_date=dt.date(2026, m, 3)) for k, m in ((1, 9), (2, 10), (3, 11))]
    stored = rows(spark, TIMELOGS, data)
    if by_month:
        sinks.with_month(stored).write.partitionBy("log_month").parquet(f"{wh}/timelogs.parquet")
    else:
        stored.write.parquet(f"{wh}/timelogs.parquet")
    incoming = rows(spark, TIMELOGS, [entry(timelog_id=2, log_date=dt.date(2026, 10, 3), minutes=30)])

    def lose_october(spark_, new_rows, path, months):
        new_rows.limit(0).drop("log_month").write.mode("overwrite").parquet(f"{path}/log_month=2026-10")
        raise KeyboardInterrupt

    with monkeypatch.context() as m, pytest.raises(KeyboardInterrupt):
        m.setattr(sinks, "overwrite_months", lose_october)
        sinks.replace_window(spark, incoming, wh, *OCTOBER)
    assert entries(spark, wh) == [(1, 60), (2, 30), (3, 60)]
    november = rows(spark, TIMELOGS, [entry(timelog_id=3, log_date=dt.date(2026, 11, 3), minutes=15)])
    sinks.replace_window(spark, november, wh, dt.date(2026, 11, 1), dt.date(2026, 12, 1))
    assert sorted((r.timelog_id, r.minutes) for r in spark.read.parquet(f"{wh}/timelogs.parquet").collect()) == [(1, 60), (2, 30), (3, 15)]


def test_a_sync_keeps_what_a_failed_stage_still_needs(spark, monkeypatch):
    wh = folder()
    with stopped(spark, monkeypatch, "users", RuntimeError):
        out = {r.stage: r.status for r in jobs.full_sync(spark, extract(spark), wh, AS_OF).collect()}
    assert (out["users"], out["projects"], out["timelogs"]) == ("failed", "ok", "ok")
    assert read_table(spark, wh, "users").count() == 2
    assert {r.status for r in jobs.full_sync(spark, extract(spark), wh, AS_OF).collect()} == {"ok"}
