"""Reloads keep history whatever the stored layout, and landed input is read strictly."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from hourglass.operators import audits, normalize
from hourglass.plans import jobs, sinks
from hourglass.sources import landing
from tests.builders import  PAGES, PROJECTS, TASKS, TIMELOGS, entry, page, project, rows, task

OCTOBER = dt.date(2026, 10, 1), dt.date(2026, 11, 1)


def folder():
    return tempfile.mkdtemp(prefix="hourglass-test-wh-")


@pytest.mark.parametrize("evolved", [False, True])
@pytest.mark.parametrize("by_month", [False, True])
def test_a_reload_keeps_every_row_outside_its_window(spark, by_month, evolved):
    wh = folder()
    path = f"{wh}/timelogs.parquet"
    stored = rows(spark, TIMELOGS, [entry(timelog_id=k, log_date=dt.date(2026, m, 3)) for k, m in ((1, 9), (2, 10), (3, 10), (4, 12))])
    if by_month:
        sinks.with_month(stored).write.partitionBy("log_month").parquet(path)
    else:
        stored.write.parquet(path)
    incoming = rows(spark, TIMELOGS, [entry(timelog_id=2, log_date=dt.date(2026, 10, 3), minutes=30)])
    if evolved:
        target = StructType([*stored.schema.fields, StructField("tag_ids", ArrayType(LongType()))])
        status, df = sinks.evolve_schema(spark, wh, "timelogs", target)
        assert status == "evolved" and df.count() == 4 and df.columns == target.names
        assert ("log_month" in spark.read.parquet(path).columns) == by_month
        incoming = incoming.withColumn("tag_ids", F.array(F.lit(5).cast("bigint")))
    for _ in range(2):
        assert sinks.replace_window(spark, incoming, wh, *OCTOBER).first().status == "written"
        got = spark.read.parquet(path)
        assert sorted((r.timelog_id, r.minutes) for r in got.collect()) == [(1, 60), (2, 30), (4, 60)]
        assert "log_month" in got.columns


def landed_entry(i, day):
    return {"id": i, "taskId": 10, "projectId": 1, "userId": 1000, "timeLogged": f"{day}T10:00:00Z", "minutes": 60, "tagIds": []}


def test_a_backfill_counts_moved_entries_as_kept_and_leaves_uncounted_months_unknown(spark):
    wh = folder()
    sinks.with_month(rows(spark, TIMELOGS, [
        entry(timelog_id=1, log_date=dt.date(2026, 10, 10)), entry(timelog_id=2, log_date=dt.date(2026, 10, 11)),
        entry(timelog_id=3, log_date=dt.date(2026, 10, 12)),
    ])).write.partitionBy("log_month").parquet(f"{wh}/timelogs.parquet")
    rows(spark, PROJECTS, [project()]).write.parquet(f"{wh}/projects.parquet")
    rows(spark, TASKS, [task()]).write.parquet(f"{wh}/tasks.parquet")
    moved, same = landed_entry(1, "2026-11-05"), landed_entry(3, "2026-10-12")
    pages = rows(spark, PAGES, [
        page("timelogs", {"timelogs": [moved, same], "meta": {"page": {"count": 2, "hasMore": False}}}),
        page("timelogs", {"timelogs": [], "meta": {"page": {"count": 42, "hasMore": False}}}, extract="oosoob"),
    ])
    got = jobs.backfill(spark, pages, wh, ["2026-10"], dt.datetime(2026, 11, 20, 16, tzinfo=dt.timezone.utc)).first()
    assert (got.status, got.rows_deleted, got.rows_inserted, got.removed_ids) == ("ok", 3, 1, 1)
    tags = spark.read.parquet(f"{wh}/audit_oosoob_reconciliation.parquet/window_start=2026-10").collect()
    assert [r.status for r in tags] == ["unknown"]


def test_a_page_with_text_after_its_object_is_bad(spark):
    good = '{"tasks":[{"id":1}]}'
    bodies = [good, f" {good}\n", f"{good} trailing", f"{good},{good}", "{", ""]
    pages = rows(spark, PAGES, [page("tasks", b, k) for k, b in enumerate(bodies)])
    items = landing.read_landed_items(pages, "tasks")
    assert sorted(r.page for r in items.collect()) == [0, 1]
    assert audits.audit_extract(items, pages).first().bad_pages == 4


def test_one_current_budget_per_project_over_all_batches(spark):
    budget = lambda i, start, status: {"id": i, "projectId": 1, "type": "FINANCIAL", "status": status, "startDate": start, "capacity": 100}
    pages = rows(spark, PAGES, [page("budgets", {"budgets": [budget(1, "2026-01-01", "ACTIVE")]}, batch=1),
                                page("budgets", {"budgets": [budget(2, "2026-05-01", "ACTIVE"), budget(3, "2026-09-01", "CLOSED")]}, batch=2)])
    items = landing.read_landed_items(pages, "budgets")
    assert [r.budget_id for r in normalize.current_budget(items).collect()] == [2]
    assert sorted(r.budget_id for r in normalize.current_budget(items, per_batch=True).collect()) == [1, 2]


def test_the_last_copy_of_a_project_decides_its_scope(spark):
    copies = spark.createDataFrame(
        [(1, "inactive", None, 1, 1, "a", 0), (1, "active", None, 1, 2, "b", 0), (2, "active", None, 1, 1, "a", 1), (2, "late", None, 1, 2, "b", 1)],
        "project_id bigint, status string, archived_at timestamp, batch_id bigint, page bigint, file_path string, position bigint")
    got = {r.project_id: (r.bucket, r.in_scope) for r in normalize.task_scope(copies).collect()}
    assert got == {1: ("never_archived_active", True), 2: ("never_archived_other", False)}
