import datetime as dt

from hourglass.operators import detail, enrich, exceptions
from hourglass.sources.lookup import report_lookup
from tests.builders import (LOOKUP, LOOKUP_CELLS, PROJECTS, TASKS, TIMELOGS, USERS, entry, project, rows,
                            task, user)

AS_OF = dt.datetime(2026, 11, 20, 16, 0, tzinfo=dt.timezone.utc)


def test_assignee_names_sorted_unknown_dropped_repeats_kept(spark):
    users = rows(spark, USERS, [user(user_id=1, full_name="Zed Z"), user(user_id=2, full_name="Amy A"),
                                user(user_id=3, full_name=None)])
    tasks = rows(spark, TASKS, [task(task_id=10, assignee_user_ids=[1, 2, 1, 99]), task(task_id=11, assignee_user_ids=[]),
                                task(task_id=12, assignee_user_ids=[3, 99])])
    got = {r.task_id: r.assignee_names for r in enrich.task_assignee_names(tasks, users).collect()}
    assert got == {10: "Amy A, Zed Z, Zed Z", 11: None, 12: None}


def test_parent_rollup_one_level_and_missing_parent(spark):
    tasks = rows(spark, TASKS, [task(task_id=1, name="top"), task(task_id=2, name="child", parent_task_id=1),
                                task(task_id=3, name="grandchild", parent_task_id=2),
                                task(task_id=4, name="orphan", parent_task_id=77)])
    got = {r.task_id: (r.rollup_task_id, r.rollup_task_name) for r in enrich.task_parent_rollup(tasks).collect()}
    assert got == {1: (1, "top"), 2: (1, "top"), 3: (2, "child"), 4: (4, "orphan")}


def test_activity_group_rules_in_order(spark):
    lookup = report_lookup(rows(spark, LOOKUP_CELLS, LOOKUP))
    projects = rows(spark, PROJECTS, [project(project_id=1, company_id=7700001), project(project_id=2, company_id=5)])
    tasks = rows(spark, TASKS, [task(task_id=9900001, activity="BOOKKEEPING"), task(task_id=20, activity="PAYROLL RUN"),
                                task(task_id=21, activity=None), task(task_id=22, activity="Unmapped")])
    tl = rows(spark, TIMELOGS, [entry(timelog_id=1, task_id=9900001, project_id=2),
                                entry(timelog_id=2, task_id=20, project_id=1),
                                entry(timelog_id=3, task_id=21, project_id=1),
                                entry(timelog_id=4, task_id=None, project_id=2),
                                entry(timelog_id=5, task_id=22, project_id=2),
                                entry(timelog_id=6, task_id=None, project_id=999)])
    got = {r.timelog_id: (r.activity_group, r.ag_sort, r.activity_sort, r.color)
           for r in enrich.entry_activity_group(tl, tasks, projects, lookup).collect()}
    assert got == {1: ("PTO", 970, 970, None), 2: ("Payroll", 30, 10, "green"), 3: ("Internal", 980, 980, None),
                   4: ("Missing", 999, 999, None), 5: (None, None, None, None), 6: ("Missing", 999, 999, None)}


def test_detail_keeps_one_row_per_entry_with_repeated_dimension_rows(spark):
    later = dt.datetime(2026, 11, 21, tzinfo=dt.timezone.utc)
    projects = rows(spark, PROJECTS, [project(project_id=1, client_name="Old"), project(project_id=1, client_name="New",
                                                                                       synced_at=later)])
    users = rows(spark, USERS, [user(user_id=1000), user(user_id=1000, first_name="Ann2", synced_at=later)])
    tasks = rows(spark, TASKS, [task(task_id=10)])
    tl = rows(spark, TIMELOGS, [entry(timelog_id=1), entry(timelog_id=1), entry(timelog_id=2, task_id=55),
                                entry(timelog_id=3, task_id=None, is_billable=None)])
    lookup = report_lookup(rows(spark, LOOKUP_CELLS, LOOKUP))
    d = detail.timelog_detail(tl, projects, tasks, users, lookup).collect()
    assert len(d) == 4
    assert {r.client_name for r in d} == {"New"}
    assert {r.user_name for r in d} == {"Ann2"}
    status = {r.timelog_id: (r.task_join_status, r.billable_status) for r in d}
    assert status[2] == ("task missing", "Billable") and status[3] == ("no task", "Unknown")


def test_long_entries_threshold_and_leave_task(spark):
    projects = rows(spark, PROJECTS, [project()])
    tasks = rows(spark, TASKS, [task()])
    users = rows(spark, USERS, [user()])
    tl = rows(spark, TIMELOGS, [entry(timelog_id=1, minutes=120), entry(timelog_id=2, minutes=121, task_id=None),
                                entry(timelog_id=3, minutes=600, task_id=9900001)])
    got = [r.timelog_id for r in exceptions.long_time_entries(tl, projects, tasks, users).collect()]
    assert got == [2]


def test_missing_estimate_exemption_is_exact(spark):
    projects = rows(spark, PROJECTS, [project(project_id=1, category_name="Non-Monthly"),
                                      project(project_id=2, category_name="Payroll")])
    tasks = rows(spark, TASKS, [task(task_id=1, project_id=1, estimate_minutes=0, tasklist_name="HR Advisory"),
                                task(task_id=2, project_id=1, estimate_minutes=None, tasklist_name="HR Advisory "),
                                task(task_id=3, project_id=1, estimate_minutes=None, tasklist_name=None),
                                task(task_id=4, project_id=2, estimate_minutes=0, tasklist_name="HR Advisory"),
                                task(task_id=5, project_id=2, estimate_minutes=30),
                                task(task_id=6, project_id=2, estimate_minutes=None, is_deleted=True)])
    users = rows(spark, USERS, [user()])
    tl = rows(spark, TIMELOGS, [entry(task_id=4, minutes=0)])
    got = {r.task_id: r.has_time_logged for r in exceptions.missing_estimate(tasks, projects, users, tl).collect()}
    assert got == {2: False, 3: False, 4: False}


def test_time_without_task_window_opens_at_prior_quarter():
    assert exceptions.prior_quarter_start(dt.date(2027, 1, 15)) == dt.date(2026, 10, 1)
    assert exceptions.prior_quarter_start(dt.date(2026, 5, 2)) == dt.date(2026, 1, 1)
