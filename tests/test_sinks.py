import datetime as dt
import tempfile

from pyspark.sql.types import ArrayType, BooleanType, LongType, StructField, StructType

from hourglass.plans import jobs, sinks
from tests.builders import TIMELOGS, entry, rows


def fresh(spark):
    return tempfile.mkdtemp(prefix="hourglass-test-wh-")


def test_replace_table_guards(spark):
    wh = fresh(spark)
    spark.range(37226).write.parquet(f"{wh}/t.parquet")
    r = sinks.replace_table(spark, spark.range(18612), wh, "t").first()
    assert (r.status, r.reason) == ("refused", "shrink") and spark.read.parquet(f"{wh}/t.parquet").count() == 37226
    assert sinks.replace_table(spark, spark.range(0), wh, "t", allow_shrink=True).first().reason == "empty"
    r = sinks.replace_table(spark, spark.range(18613), wh, "t").first()
    assert (r.status, r.existing_rows, r.new_rows) == ("written", 37226, 18613)
    assert spark.read.parquet(f"{wh}/t.parquet").count() == 18613
    r = sinks.replace_table(spark, spark.range(5), wh, "missing").first()
    assert (r.status, r.existing_rows) == ("written", None)


def test_default_window():
    assert jobs.sync_window(dt.datetime(2026, 1, 5, 12, tzinfo=dt.timezone.utc)) == (dt.date(2025, 12, 1), dt.date(2026, 2, 1))


def _store(spark, wh, data):
    sinks.with_month(rows(spark, TIMELOGS, data)).write.partitionBy("log_month").parquet(f"{wh}/timelogs.parquet")


def test_replace_window_months_only_and_idempotent(spark):
    wh = fresh(spark)
    _store(spark, wh, [entry(timelog_id=1, log_date=dt.date(2026, 9, 30)), entry(timelog_id=2, log_date=dt.date(2026, 10, 3)),
                       entry(timelog_id=2, log_date=dt.date(2026, 10, 3)), entry(timelog_id=3, log_date=dt.date(2026, 11, 3))])
    incoming = rows(spark, TIMELOGS, [entry(timelog_id=2, log_date=dt.date(2026, 10, 3), minutes=30),
                                      entry(timelog_id=5, log_date=dt.date(2026, 12, 1))])
    for _ in range(2):
        r = sinks.replace_window(spark, incoming, wh, dt.date(2026, 10, 1), dt.date(2026, 12, 1)).first()
        assert (r.status, r.rows_inserted, r.rows_outside_window, r.incoming_rows) == ("written", 1, 1, 2)
        got = sorted((x.timelog_id, x.minutes) for x in spark.read.parquet(f"{wh}/timelogs.parquet").collect())
        assert got == [(1, 60), (2, 30)]
    assert sinks.replace_window(spark, incoming.limit(0), wh, dt.date(2026, 10, 1), dt.date(2026, 12, 1)).first().status == "refused"
    assert sinks.replace_window(spark, incoming.limit(0), wh, dt.date(2027, 1, 1), dt.date(2027, 2, 1)).first().status == "noop"
    assert spark.read.parquet(f"{wh}/timelogs.parquet").count() == 2


def test_evolve_schema(spark):
    wh = fresh(spark)
    old = spark.createDataFrame([(1,), (2,)], "timelog_id bigint")
    old.write.parquet(f"{wh}/t.parquet")
    target = StructType([StructField("timelog_id", LongType()), StructField("tag_ids", ArrayType(LongType())),
                         StructField("is_oosoob", BooleanType())])
    status, df = sinks.evolve_schema(spark, wh, "t", target)
    assert status == "evolved" and sorted((r.timelog_id, tuple(r.tag_ids), r.is_oosoob) for r in df.collect()) == [
        (1, (), None), (2, (), None)]
    assert sinks.evolve_schema(spark, wh, "t", target)[0] == "unchanged"
    stricter = StructType(target.fields + [StructField("must", LongType(), nullable=False)])
    status, df = sinks.evolve_schema(spark, wh, "t", stricter)
    assert status.startswith("refused") and df.count() == 0 and len(spark.read.parquet(f"{wh}/t.parquet").columns) == 3
    status, df = sinks.evolve_schema(spark, wh, "new_table", target)
    assert status == "created" and df.count() == 0


def test_month_parsing():
    assert jobs.parse_months(["2026-11", "2026-10", "2026-11"]) == [dt.date(2026, 10, 1), dt.date(2026, 11, 1)]
    for bad in (["2026-13"], ["2026-1"], ["Nov"]):
        try:
            jobs.parse_months(bad)
        except ValueError:
            continue
        raise AssertionError(bad)
