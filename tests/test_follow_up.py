"""Reports on margins, open work, estimates, split clients and stale projects, on cases worked out by hand."""

import datetime as dt

from hourglass.operators import exceptions, follow_up
from tests.builders import (
    PROJECTS, TARGETS, TASKS, TIMELOGS, USERS, T0, entry, project, rows, task, user,
)

COSTED_USERS, COSTED_ENTRIES = USERS + ", user_cost double", TIMELOGS + ", cost_rate double"
NOVEMBER = dt.date(2026, 11, 1)


def test_cost_falls_back_to_the_worker_and_uncosted_hours_are_shown(spark):
    projects = rows(spark, PROJECTS, [
        project(), project(project_id=2, company_id=None, client_name="Bolt"),
        project(project_id=3, company_id=7700001, client_name="The firm"), project(project_id=4, client_name=None),
    ])
    users = rows(spark, COSTED_USERS, [user(user_cost=40.0), user(user_id=1001, user_cost=None)])
    entries = rows(spark, COSTED_ENTRIES, [
        entry(minutes=60, cost_rate=30.0),                       # earns 100, costs 30
        entry(minutes=30, cost_rate=None),                       # earns 50, costs the worker's 20
        entry(minutes=60, cost_rate=0.0, is_billable=False),     # a rate of 0 is a rate
        entry(minutes=90, cost_rate=None, user_id=1001, is_billable=None),
        entry(minutes=None, cost_rate=None, user_id=None),
        entry(minutes=60, cost_rate=10.0, project_id=2, is_billable=False),
        entry(project_id=3), entry(project_id=4), entry(project_id=99), entry(project_id=None),
    ])
    got = {r["client_name"]: r[1:] for r in follow_up.client_profitability(entries, projects, users).collect()}
    assert got == {
        "Acme": (NOVEMBER, 4.0, 150.0, 50.0, 1.5, 100.0, 100.0 / 150.0),
        "Bolt": (NOVEMBER, 1.0, 0.0, 10.0, 0.0, -10.0, None),
    }


def test_open_hours_are_shared_among_known_assignees_and_add_up(spark):
    tasks = rows(spark, TASKS, [
        task(task_id=1, estimate_minutes=240, assignee_user_ids=[1000, 1001, 1001, 5]),  # 2 of 4 hours left
        task(task_id=2, estimate_minutes=60, assignee_user_ids=[5], status=None),        # nobody known
        task(task_id=3, estimate_minutes=60, assignee_user_ids=[1000]),                  # used up
        task(task_id=4, estimate_minutes=0, assignee_user_ids=[1000], project_id=None),  # no estimate
        task(task_id=5, status="completed", assignee_user_ids=[1000]),
        task(task_id=6, is_deleted=True, assignee_user_ids=[1000]),
        task(task_id=7, project_id=2, assignee_user_ids=[1000]),
    ])
    projects = rows(spark, PROJECTS, [project(), project(project_id=2, archived_at=T0)])
    users = rows(spark, USERS, [user(), user(user_id=1001, is_deleted=True)])
    entries = rows(spark, TIMELOGS, [
        entry(task_id=1, minutes=60), entry(task_id=1, minutes=60), entry(task_id=3, minutes=90), entry(task_id=1, minutes=None),
    ])
    targets = rows(spark, TARGETS, [dict(tw_userid=1000, min_value=4.0), dict(tw_userid=1000, min_value=2.0),
                                    dict(tw_userid=1001, min_value=0.0), dict(tw_userid=None, min_value=9.0)])
    got = {r[0]: r[1:] for r in follow_up.open_work_by_person(tasks, projects, entries, users, targets).collect()}
    assert got == {
        1000: (False, 3, 1, 1.0, 4.0, 0.25),
        1001: (True, 1, 0, 1.0, 0.0, None),
        None: (None, 1, 0, 1.0, None, None),
    }


def test_estimates_come_from_the_closest_kind_with_finished_tasks(spark):
    bare = dict(estimate_minutes=None)
    tasks = rows(spark, TASKS, [
        task(task_id=1, sequence_id=7, **bare), task(task_id=2, **bare), task(task_id=3, tasklist_name=None, **bare),
        task(task_id=4, project_id=2, tasklist_name="List", **bare), task(task_id=5, status="completed", **bare),
        task(task_id=11, status="completed", sequence_id=7, project_id=None), task(task_id=12, status="completed"),
        task(task_id=13, status="completed"), task(task_id=14, status="completed", tasklist_name="Other"),
        task(task_id=15, status="completed", is_deleted=True),
    ])
    projects = rows(spark, PROJECTS, [project(), project(project_id=2, category_name="Payroll")])
    minutes = {11: [50, 50], 12: [10], 13: [40], 14: [300], 15: [999], 5: [0]}
    entries = rows(spark, TIMELOGS, [entry(task_id=t, minutes=m) for t, all_m in minutes.items() for m in all_m])
    got = follow_up.propose_task_estimates(tasks, projects, rows(spark, USERS, [user()]), entries).collect()
    assert {r[0]: r[1:] for r in got} == {
        1: ("series", 1, 100.0), 2: ("tasklist", 2, 25.0), 3: ("category", 3, 40.0), 4: ("none", 0, None),
    }


def test_clients_with_several_companies_or_spellings(spark):
    projects = rows(spark, PROJECTS, [
        project(budget_type="FINANCIAL", budget_capacity=500.0), project(project_id=2, company_id=101),
        project(project_id=3, company_id=102, client_name=" ACME\t"), project(project_id=4, company_id=103, client_name="Ac me"),
        project(project_id=5, company_id=None), project(project_id=6, company_id=104, client_name="Alone"),
    ])
    entries = rows(spark, TIMELOGS, [entry(minutes=30), entry(minutes=30), entry(project_id=3, minutes=90)])
    got = follow_up.split_client_names(projects, entries).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == [
        ("acme", 100, "Acme", 1, 1.0, 500.0, True), ("acme", 101, "Acme", 1, 0.0, 0.0, True),
        ("acme", 102, " ACME\t", 1, 1.5, 0.0, False),
    ]


def test_projects_never_worked_on_come_first(spark):
    projects = rows(spark, PROJECTS + ", budget_left double", [
        project(project_id=1, budget_left=-5.0), project(project_id=2, owner_id=1000), project(project_id=3),
        project(project_id=4, archived_at=T0), project(project_id=5),
    ])
    entries = rows(spark, TIMELOGS, [
        entry(), entry(project_id=3, log_date=dt.date(2026, 12, 1)), entry(project_id=2, minutes=0),
        entry(project_id=5, log_date=dt.date(2026, 10, 1)),
    ])
    tasks = rows(spark, TASKS, [task(), task(task_id=11, status="completed"), task(task_id=12, status=None)])
    got = follow_up.stale_projects(projects, entries, tasks, rows(spark, USERS, [user()]), T0).collect()
    assert [(r["project_id"], r["owner_name"], r["days_since_last_log"], r["open_task_count"], r["budget_left"]) for r in got] == [
        (2, "Ann Lee", None, 0, None), (5, None, 50, 0, None), (1, None, 18, 2, -5.0), (3, None, -11, 0, None),
    ]


def test_worklist_counts_what_the_single_reports_list(spark):
    projects = rows(spark, PROJECTS, [project(category_name="Books Maintenance"), project(project_id=2, category_name="Functional")])
    idle = dict(activity=None, sequence_id=1)
    tasks = rows(spark, TASKS, [
        task(task_id=1, **idle), task(task_id=2, **idle), task(task_id=3, **idle), task(task_id=4, tasklist_id=501, **idle),
        task(task_id=5, **idle), task(task_id=6, estimate_minutes=0), task(task_id=7, project_id=99, activity=None),
    ])
    entries = rows(spark, TIMELOGS, [
        entry(task_id=5), entry(project_id=2, minutes=180), entry(project_id=99, task_id=None), entry(project_id=None, minutes=150),
    ])
    users = rows(spark, USERS, [user()])
    got = exceptions.exception_worklist(tasks, projects, users, entries, T0).collect()
    assert {(r["rule"], r["project_id"]): (r["findings"], r["hours"]) for r in got} == {
        ("missing_activity_with_time", 1): (1, None), ("missing_activity_no_time", 1): (3, None),
        ("missing_estimate", 1): (1, None), ("recurring_compliance", 1): (1, None),
        ("billable_time_internal", 2): (1, 3.0), ("long_time_entries", 2): (1, 3.0), ("long_time_entries", None): (1, 2.5),
        ("time_without_task", 99): (1, 1.0),
    }
