"""Small tables built in tests, with the stored schemas of the warehouse."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

PROJECTS = ("project_id bigint, name string, status string, category_name string, company_id bigint, "
            "client_name string, owner_id bigint, start_date date, end_date date, budget_capacity double, "
            "budget_used double, budget_type string, archived_at timestamp, synced_at timestamp, updated_at timestamp")
TASKS = ("task_id bigint, project_id bigint, tasklist_id bigint, tasklist_name string, parent_task_id bigint, "
         "sequence_id bigint, name string, status string, estimate_minutes bigint, due_date date, "
         "assignee_user_ids array<bigint>, activity string, is_deleted boolean")
USERS = ("user_id bigint, first_name string, last_name string, full_name string, is_deleted boolean, "
         "user_rate double, synced_at timestamp, updated_at timestamp")
TIMELOGS = ("timelog_id bigint, task_id bigint, project_id bigint, user_id bigint, logged_by_user_id bigint, "
            "edited_by_user_id bigint, log_date date, minutes bigint, hours double, is_billable boolean, "
            "billable_rate double, created_at timestamp, updated_at timestamp, synced_at timestamp, is_oosoob boolean")
LOOKUP_CELLS = "activity_group string, ag_sort string, activity string, activity_sort string, tw_color string"
TARGETS = ("tw_userid bigint, first string, last string, email string, as_of date, pto_day double, "
           "min_bill double, min_value double")
PAGES = "file_path string, batch_id bigint, entity string, extract string, page bigint, landed_at timestamp, body string"

T0 = dt.datetime(2026, 11, 20, 11, 0, tzinfo=dt.timezone.utc)


def rows(spark: SparkSession, schema: str, data: list[dict]) -> DataFrame:
    names = [c.strip().split(" ")[0] for c in schema.split(",")]
    return spark.createDataFrame([tuple(d.get(n) for n in names) for d in data], schema)


def project(**kw) -> dict:
    base = dict(project_id=1, name="P", status="active", category_name="Monthly Close", company_id=100,
                client_name="Acme", owner_id=None, start_date=None, end_date=None, budget_capacity=None,
                budget_used=None, budget_type=None, archived_at=None, synced_at=T0, updated_at=None)
    base.update(kw)
    return base


def task(**kw) -> dict:
    base = dict(task_id=10, project_id=1, tasklist_id=500, tasklist_name="List", parent_task_id=None,
                sequence_id=None, name="T", status="new", estimate_minutes=60, due_date=None,
                assignee_user_ids=[], activity="BOOKKEEPING", is_deleted=False)
    base.update(kw)
    return base


def user(**kw) -> dict:
    base = dict(user_id=1000, first_name="Ann", last_name="Lee", full_name="Ann Lee", is_deleted=False,
                user_rate=150.0, synced_at=T0, updated_at=None)
    base.update(kw)
    return base


def entry(**kw) -> dict:
    base = dict(timelog_id=1, task_id=10, project_id=1, user_id=1000, logged_by_user_id=1000, edited_by_user_id=None,
                log_date=dt.date(2026, 11, 2), minutes=60, hours=1.0, is_billable=True, billable_rate=100.0,
                created_at=T0, updated_at=T0, synced_at=T0, is_oosoob=False)
    base.update(kw)
    if "minutes" in kw and "hours" not in kw and kw["minutes"] is not None:
        base["hours"] = round(kw["minutes"] / 60.0, 4)
    return base


def page(entity: str, body: dict | str, page_no: int = 1, extract: str = "full", batch: int = 1,
         landed: dt.datetime = T0, path: str | None = None) -> dict:
    text = body if isinstance(body, str) else json.dumps(body)
    return dict(file_path=path or f"landing/b{batch}/{entity}-{extract}/page-{page_no:05d}.json", batch_id=batch,
                entity=entity, extract=extract, page=page_no, landed_at=landed, body=text)


# A clean copy of the activity lookup as cells of text (made up for the tests).
LOOKUP = [
    dict(activity_group="Advisory", ag_sort="10", activity="ADVISORY", activity_sort="10", tw_color="purple"),
    dict(activity_group="Accounting", ag_sort="20", activity="BOOKKEEPING", activity_sort="10", tw_color="blue"),
    dict(activity_group="Accounting", ag_sort="20", activity="RECONCILIATION", activity_sort="20", tw_color="blue"),
    dict(activity_group=" Payroll", ag_sort="30 ", activity="PAYROLL RUN", activity_sort="10", tw_color="green\t"),
    dict(activity_group="", ag_sort="", activity="", activity_sort="", tw_color=""),
    dict(activity_group=None, ag_sort=None, activity=None, activity_sort=None, tw_color=None),
]
