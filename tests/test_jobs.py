import datetime as dt
import tempfile

from hourglass.plans import jobs
from tests.builders import LOOKUP, LOOKUP_CELLS, PAGES, TARGETS, page, rows

AS_OF = dt.datetime(2026, 11, 20, 23, 0, tzinfo=dt.timezone.utc)

# A small made-up extract: categories, one client, two projects, three tasks, two people, entries.
PROJECT_ITEMS = [
    {"id": 1, "status": "active", "categoryId": 31, "companyId": 41, "archivedAt": None},
    {"id": 2, "status": "inactive", "categoryId": 31, "companyId": 41, "archivedAt": "2025-06-01T00:00:00Z"},
]
TASK_ITEMS = [{"id": 11, "projectId": 1, "estimateMinutes": 60}, {"id": 12, "projectId": 1},
              {"id": 13, "projectId": 2}, {"id": 14}]
PEOPLE = [{"id": 7, "firstName": "Ann", "lastName": "Lee", "userRate": 15000}, {"id": 8, "firstName": "Bo", "deleted": True}]
ENTRIES = [
    {"id": 101, "timeLogged": "2026-10-05T15:00:00Z", "minutes": 60, "isBillable": True, "taskId": 11, "projectId": 1,
     "userId": 7, "billableRate": 100},
    {"id": 102, "timeLogged": "2026-11-02T15:00:00Z", "minutes": 30, "isBillable": False, "projectId": 1, "userId": 8},
    {"id": 103, "timeLogged": "2026-12-01T15:00:00Z", "minutes": 15, "taskId": 11, "projectId": 1, "userId": 7},
]


def extract(spark, projects=PROJECT_ITEMS):
    ps = [page("projectcategories", {"projectcategories": [{"id": 31, "name": "Monthly Close"}]}),
          page("companies", {"companies": [{"id": 41, "name": "Acme"}]}),
          page("budgets", {"budgets": []}),
          page("customfields", {"customfields": [{"id": 5, "name": "Activity", "options": []}]}),
          page("projects", {"projects": projects}),
          page("tasks", {"tasks": TASK_ITEMS, "included": {"customfieldTasks": {}}}),
          page("people", {"people": PEOPLE}),
          page("timelogs", {"timelogs": ENTRIES})]
    return rows(spark, PAGES, ps)


def table(spark, wh, name):
    return spark.read.parquet(f"{wh}/{name}.parquet")


def test_full_sync_loads_and_reruns_to_the_same_tables(spark):
    wh = tempfile.mkdtemp(prefix="hourglass-test-wh-")
    out = {r.stage: (r.status, r.rows_written) for r in jobs.full_sync(spark, extract(spark), wh, AS_OF).collect()}
    assert out == {"projects": ("ok", 2), "tasks": ("ok", 2), "users": ("ok", 2), "timelogs": ("ok", 2),
                   "audit": ("ok", out["audit"][1])}
    assert sorted(r.task_id for r in table(spark, wh, "tasks").collect()) == [11, 12]
    assert sorted(r.timelog_id for r in table(spark, wh, "timelogs").collect()) == [101, 102]
    before = {t: sorted(map(tuple, table(spark, wh, t).drop("log_month").collect()), key=str)
              for t in ("projects", "tasks", "users", "timelogs")}
    jobs.full_sync(spark, extract(spark), wh, AS_OF).collect()
    after = {t: sorted(map(tuple, table(spark, wh, t).drop("log_month").collect()), key=str) for t in before}
    assert before == after


def test_failed_projects_skip_tasks_but_not_the_rest(spark):
    wh = tempfile.mkdtemp(prefix="hourglass-test-wh-")
    jobs.full_sync(spark, extract(spark), wh, AS_OF).collect()
    out = {r.stage: (r.status, r.message) for r in
           jobs.full_sync(spark, extract(spark, projects=[]), wh, AS_OF).collect()}
    assert out["projects"][0] == "failed" and "empty" in out["projects"][1]
    assert out["tasks"] == ("skipped", "projects failed")
    assert out["users"][0] == "ok" and out["timelogs"][0] == "ok"
    assert table(spark, wh, "projects").count() == 2  # the refused table is unchanged


def test_backfill_months_independent_and_validated(spark):
    wh = tempfile.mkdtemp(prefix="hourglass-test-wh-")
    jobs.full_sync(spark, extract(spark), wh, AS_OF).collect()
    got = [(r.month, r.status, r.rows_inserted) for r in
           jobs.backfill(spark, extract(spark), wh, ["2026-12", "2026-10", "2026-12"], AS_OF).collect()]
    assert got == [("2026-10", "ok", 1), ("2026-12", "ok", 1)]
    assert sorted(r.timelog_id for r in table(spark, wh, "timelogs").collect()) == [101, 102, 103]
    try:
        jobs.backfill(spark, extract(spark), wh, ["2026-13"], AS_OF)
    except ValueError:
        pass
    else:
        raise AssertionError("an invalid month must fail before any write")


def test_publish_reports_and_invalid_lookup(spark):
    wh = tempfile.mkdtemp(prefix="hourglass-test-wh-")
    jobs.full_sync(spark, extract(spark), wh, AS_OF).collect()
    targets = rows(spark, TARGETS, [dict(tw_userid=7, pto_day=8.0, min_bill=30.0, min_value=30.0)])
    out = {r.report: r.status for r in jobs.publish_reports(spark, wh, rows(spark, LOOKUP_CELLS, LOOKUP), targets,
                                                            AS_OF).collect()}
    assert len(out) == 17 and set(out.values()) == {"ok"}
    bad = rows(spark, LOOKUP_CELLS, LOOKUP + [LOOKUP[0]])
    out = {r.report: r.status for r in jobs.publish_reports(spark, wh, bad, targets, AS_OF).collect()}
    assert set(out.values()) == {"failed"}


def test_reports_are_written_again_only_if_something_changed(spark):
    wh = tempfile.mkdtemp(prefix="hourglass-test-wh-")
    jobs.full_sync(spark, extract(spark), wh, AS_OF).collect()

    def published(hours: float, as_of=AS_OF) -> dict:
        targets = rows(spark, TARGETS, [dict(tw_userid=7, pto_day=8.0, min_bill=hours, min_value=30.0)])
        out = jobs.publish_reports(spark, wh, rows(spark, LOOKUP_CELLS, LOOKUP), targets, as_of).collect()
        assert {r.status for r in out} == {"ok"}
        return {r.report: set(spark.read.parquet(f"{wh}/reports/{r.report}.parquet").inputFiles()) for r in out}

    first = published(30.0)
    later = published(30.0, AS_OF + dt.timedelta(minutes=1))
    assert [name for name in first if first[name] != later[name]] == ["data_freshness"]
    changed = published(20.0)
    assert all(not first[name] & changed[name] for name in first)


def test_a_large_file_of_pages_is_loaded_from_small_ones(spark):
    # 600 made-up pages in one file, as one landing can leave them.
    folder = tempfile.mkdtemp()
    people = [page("people", {"people": [{"id": n, "firstName": "Ann"}]}, page_no=n) for n in range(1, 601)]
    rows(spark, PAGES, people).coalesce(1).write.mode("overwrite").parquet(folder)
    landed = spark.read.parquet(folder)
    batch = spark.conf.get("spark.sql.parquet.columnarReaderBatchSize")
    ex = jobs.Extract(landed, AS_OF, staged=True)
    per_file = [r["count"] for r in ex.pages.groupBy("_metadata.file_path").count().collect()]
    assert sum(per_file) == 600 and max(per_file) <= 256
    assert ex.pages.exceptAll(landed).isEmpty() and ex.users().count() == 600
    assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == batch
