import datetime as dt
import tempfile

import pytest

from hourglass.operators import exceptions
from hourglass.operators.task_tree import task_tree_totals
from tests.builders import PROJECTS, T0, TASKS, TIMELOGS, USERS, entry, page, project, rows, task, user

LATER = T0 + dt.timedelta(hours=12)


def fresh():
    return tempfile.mkdtemp(prefix="hourglass-test-wh-")


def test_trees_of_any_depth_and_circles(spark):
    chain = [task(task_id=k, parent_task_id=k - 1 if k > 1 else None, name=f"T{k}", estimate_minutes=30) for k in range(1, 12)]
    other = [task(task_id=20, parent_task_id=999, name="Lost parent", estimate_minutes=None, status="completed"),
             task(task_id=21, parent_task_id=20, status=None, estimate_minutes=None)]
    circle = [task(task_id=30, parent_task_id=31), task(task_id=31, parent_task_id=30), task(task_id=32, parent_task_id=31),
              task(task_id=33, parent_task_id=33)]
    time = [entry(task_id=11, minutes=90), entry(task_id=11, minutes=90), entry(task_id=None, minutes=5), entry(task_id=31)]
    got = {r.top_task_id: tuple(r)[1:] for r in task_tree_totals(
        rows(spark, TASKS, chain + other + circle), rows(spark, TIMELOGS, time)).collect()}
    assert got == {1: ("T1", 11, 11, 11, 5.5, 3.0), 20: ("Lost parent", 2, 2, 1, 0.0, 0.0), None: (None, 4, None, 4, 4.0, 1.0)}
    assert task_tree_totals(rows(spark, TASKS, []), rows(spark, TIMELOGS, time)).count() == 0


def test_worklist_adds_up_to_the_reports_and_keeps_unknown_projects(spark):
    projects = rows(spark, PROJECTS, [project(project_id=1, owner_id=1000)])
    tasks = rows(spark, TASKS, [task(task_id=k, activity=None, estimate_minutes=0) for k in (10, 11, 12, 13)])
    time = rows(spark, TIMELOGS, [entry(timelog_id=1, task_id=10, minutes=180), entry(timelog_id=2, project_id=77, minutes=150),
                                  entry(timelog_id=2, project_id=77, minutes=150), entry(timelog_id=3, project_id=None, task_id=None)])
    got = {(r.rule, r.project_id): (r.findings, r.hours, r.client_name, r.owner_name) for r in exceptions.exception_worklist(
        tasks, projects, rows(spark, USERS, [user()]), time, T0).collect()}
    assert got[("missing_activity_with_time", 1)] == (1, None, "Acme", "Ann Lee")
    assert got[("missing_activity_no_time", 1)] == (3, None, "Acme", "Ann Lee")
    assert got[("missing_estimate", 1)] == (4, None, "Acme", "Ann Lee")
    assert got[("long_time_entries", 1)] == (1, 3.0, "Acme", "Ann Lee")
    assert got[("long_time_entries", 77)] == (2, 5.0, None, None)
    assert got[("time_without_task", None)] == (1, 1.0, None, None)


def _budget(number: int, cents: int | None, kind: str = "FINANCIAL") -> dict:
    return {"id": number, "projectId": number, "type": kind, "status": "ACTIVE", "capacity": cents}
