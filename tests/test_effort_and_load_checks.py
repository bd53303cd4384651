"""Entry audit trail, out-of-scope work, spread of monthly closes, and the checks of a load, on rows built here."""

import datetime as dt

from hourglass.operators import effort
from tests.builders import PROJECTS, T0, TASKS, TIMELOGS, USERS, entry, project, rows, task, user


def test_audit_trail_compares_people_by_id(spark):
    entries = [entry(timelog_id=1, logged_by_user_id=2000, is_oosoob=True), entry(timelog_id=2, edited_by_user_id=1000),
               entry(timelog_id=2, edited_by_user_id=1000), entry(timelog_id=3, user_id=None, project_id=9, task_id=None)]
    people = [user(), user(user_id=2000), user(user_id=1000, full_name="Older", synced_at=T0 - dt.timedelta(days=1))]
    trail = effort.entry_audit_trail(rows(spark, TIMELOGS, entries), rows(spark, PROJECTS, [project(archived_at=T0)]),
                                     rows(spark, TASKS, [task(is_deleted=True)]), rows(spark, USERS, people))
    got = sorted((r.timelog_id, r.worker_name, r.edited_by_name, r.entered_by_other, r.edited_by_other,
                  r.project_is_archived, r.task_is_deleted) for r in trail.collect())
    assert got == [(1, "Ann Lee", None, True, None, True, True), (2, "Ann Lee", "Ann Lee", False, False, True, True),
                   (2, "Ann Lee", "Ann Lee", False, False, True, True), (3, None, None, None, None, None, None)]


def test_out_of_scope_share_leaves_unknown_time_out(spark):
    month = dt.date(2026, 11, 1)
    detail = [("Acme", month, 60, True, 100.0), ("Acme", month, 180, False, 300.0), ("Acme", month, 600, None, None),
              ("Bolt", month, 30, None, 5.0), (None, month, 30, True, 5.0)]
    detail = spark.createDataFrame(detail, "client_name string, log_month date, minutes bigint, is_oosoob boolean, billable_amount double")
    got = {r.client_name: tuple(r)[2:] for r in effort.out_of_scope_work(detail).collect()}
    assert got == {"Acme": (14.0, 1.0, 10.0, 100.0, 0.25), "Bolt": (0.5, 0.0, 0.5, 0.0, None)}


def test_closes_are_spread_by_calendar_month_and_compared_with_all_their_tasks(spark):
    columns = ("category_name string, minutes bigint, task_join_status string, rollup_task_id bigint, rollup_task_name string, log_month date")
    found = lambda minutes, year, month: ("Monthly Close", minutes, "task found", 10, "Close", dt.date(year, month, 1))
    detail = [found(60, 2025, 12), found(120, 2026, 1), found(60, 2026, 2), found(30, 2026, 6), found(0, 2025, 1),
              ("Payroll", 60, "task found", 11, "Other", dt.date(2026, 1, 1))]
    tasks = [task(estimate_minutes=60), task(task_id=11, parent_task_id=10, estimate_minutes=120),
             task(task_id=12, parent_task_id=10, estimate_minutes=600, is_deleted=True)]
    row, = effort.close_effort_spread(spark.createDataFrame(detail, columns), rows(spark, TASKS, tasks)).collect()
    assert tuple(row)[2:] == (dt.date(2025, 12, 1), 1.0, 2.0, 1.0, 0.5, 4.5, True, 3.0, True)
