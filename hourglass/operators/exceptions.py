"""Policy exception reports: tasks and entries that break the firm's rules.

Each report names the project, its category, client and owner. "Live" means
``is_deleted`` is not true. Task reports inner-join the project, so tasks whose
project is not stored drop out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions import local_date, on_or_after_month
from hourglass.operators.enrich import (
    project_dim, projects_with_owner, task_assignee_names, task_time_logged_flag, user_names,
)
from hourglass.rules import DEFAULT_RULES, Rules

def live() -> F.Column:
    """Rows not flagged deleted (NULL counts as live)."""
    return F.col("is_deleted").isNull() | ~F.col("is_deleted")


def open_task() -> F.Column:
    """Tasks not completed (no status counts as open)."""
    return F.col("status").isNull() | (F.col("status") != "completed")


def no_estimate() -> F.Column:
    return F.col("estimate_minutes").isNull() | (F.col("estimate_minutes") == 0)


def estimate_exempt(rules: Rules) -> F.Column:
    """Tasks in a tasklist of the exempt category that needs no estimates."""
    return ((F.col("p_category_name") == rules.estimate_exempt_category)
            & F.coalesce(F.col("tasklist_name").isin(*rules.estimate_exempt_tasklists), F.lit(False)))


def not_recurring() -> F.Column:
    """Top-level tasks that do not recur."""
    return F.col("parent_task_id").isNull() & F.col("sequence_id").isNull()


def billable_time() -> F.Column:
    return F.col("is_billable") & (F.col("minutes") > 0)


def long_entry(rules: Rules) -> F.Column:
    """Entries over the long-entry threshold in stored hours, except on the leave task."""
    return (F.col("hours") > rules.long_entry_hours) & (
        F.col("task_id").isNull() | ~F.col("task_id").isin(*rules.leave_task_ids))


def _monitored_tasks(tasks: DataFrame, projects: DataFrame, users: DataFrame, categories, extra=None,
                     timelogs: DataFrame | None = None, names: bool = False) -> DataFrame:
    """Live tasks passing ``extra``, joined (inner) to their one-row project in ``categories``.

    Flags are computed on the filtered tasks before the project join, so the
    project and owner lookups are planned once: ``timelogs`` adds
    ``has_time_logged`` and ``names`` adds ``assignee_names``. Both keep the
    tasks' columns, so that each costs one join by task.
    """
    t = tasks.filter(live()) if extra is None else tasks.filter(live() & extra)
    columns = [c for c in t.columns if c != "task_id"]
    if timelogs is not None:
        t = task_time_logged_flag(t, timelogs, columns).withColumn(
            "has_time_logged", F.when(F.col("task_id").isNotNull(), F.col("has_time_logged")))
        columns.append("has_time_logged")
    if names:
        t = task_assignee_names(t, users, columns)
    p = projects_with_owner(projects, users).filter(F.col("p_category_name").isin(*categories))
    return t.join(p, t["project_id"] == p["p_project_id"], "inner")


def missing_activity_with_time(tasks: DataFrame, projects: DataFrame, users: DataFrame,
                               timelogs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Live monitored tasks with no activity that nonetheless have time logged."""
    t = _monitored_tasks(tasks, projects, users, rules.monitored_categories, F.col("activity").isNull(),
                         timelogs, names=True).filter(F.col("has_time_logged"))
    return t.select(
        "task_id", F.col("name").alias("task_name"), F.col("p_project_id").alias("project_id"),
        F.col("p_project_name").alias("project_name"), F.col("p_category_name").alias("category_name"),
        F.col("p_client_name").alias("client_name"), F.col("p_owner_name").alias("owner_name"),
        "assignee_names",
    )


def missing_activity_no_time(tasks: DataFrame, projects: DataFrame, users: DataFrame,
                             timelogs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per project and tasklist, open live monitored tasks with no activity and no time, if enough."""
    t = _monitored_tasks(tasks, projects, users, rules.monitored_categories,
                         F.col("activity").isNull() & open_task(), timelogs).filter(~F.col("has_time_logged"))
    g = t.groupBy("p_project_id", "tasklist_id").agg(
        F.first("p_project_name").alias("project_name"), F.first("p_category_name").alias("category_name"),
        F.first("p_client_name").alias("client_name"), F.first("p_owner_name").alias("owner_name"),
        F.min("tasklist_name").alias("tasklist_name"), F.count(F.lit(1)).alias("task_count"),
    )
    return g.filter(F.col("task_count") >= rules.no_time_cluster_size).select(
        F.col("p_project_id").alias("project_id"), "project_name", "category_name", "client_name",
        "owner_name", "tasklist_id", "tasklist_name", "task_count",
    )


def tasks_lacking_estimate(tasks: DataFrame, projects: DataFrame, users: DataFrame, rules: Rules = DEFAULT_RULES,
                           timelogs: DataFrame | None = None, names: bool = False) -> DataFrame:
    """The tasks of :func:`missing_estimate` with all their columns and those of their project (``p_*``)."""
    return _monitored_tasks(tasks, projects, users, rules.monitored_categories, no_estimate(), timelogs, names).filter(
        ~estimate_exempt(rules))


def missing_estimate(tasks: DataFrame, projects: DataFrame, users: DataFrame,
                     timelogs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Live monitored tasks without an estimate, except exempt tasklists of the exempt category."""
    t = tasks_lacking_estimate(tasks, projects, users, rules, timelogs, names=True)
    return t.select(
        "task_id", F.col("name").alias("task_name"), F.col("p_project_id").alias("project_id"),
        F.col("p_project_name").alias("project_name"), F.col("p_category_name").alias("category_name"),
        F.col("p_client_name").alias("client_name"), "tasklist_name",
        F.col("parent_task_id").isNotNull().alias("has_parent_task"), "has_time_logged", "assignee_names",
    )


def recurring_compliance(tasks: DataFrame, projects: DataFrame, users: DataFrame,
                         timelogs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Live top-level tasks in the recurring-required category that do not recur."""
    t = _monitored_tasks(tasks, projects, users, (rules.recurring_category,),
                         not_recurring(), timelogs, names=True)
    return t.select(
        "task_id", F.col("name").alias("task_name"), "status", F.col("p_project_id").alias("project_id"),
        F.col("p_project_name").alias("project_name"), F.col("p_client_name").alias("client_name"),
        F.col("p_owner_name").alias("owner_name"), "tasklist_name", "has_time_logged", "assignee_names",
    )


def _entries_with_context(entries: DataFrame, projects: DataFrame, tasks: DataFrame, users: DataFrame,
                          project_filter=None) -> DataFrame:
    p = project_dim(projects)
    how = "left"
    if project_filter is not None:
        p, how = p.filter(project_filter), "inner"
    u = user_names(users, "w")
    t = tasks.select(F.col("task_id").alias("t_task_id"), F.col("name").alias("t_task_name"))
    return (entries.join(p, entries["project_id"] == p["p_project_id"], how)
            .join(u, entries["user_id"] == u["w_id"], "left")
            .join(t, entries["task_id"] == t["t_task_id"], "left"))


def billable_time_internal_projects(timelogs: DataFrame, projects: DataFrame, tasks: DataFrame,
                                    users: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Billable entries with positive minutes on projects in internal categories."""
    e = timelogs.filter(billable_time())
    j = _entries_with_context(e, projects, tasks, users, F.col("p_category_name").isin(*rules.internal_categories))
    return j.select(
        "timelog_id", "log_date", "user_id", F.col("w_full_name").alias("user_full_name"),
        F.col("p_project_id").alias("project_id"), F.col("p_project_name").alias("project_name"),
        F.col("p_category_name").alias("category_name"), "task_id", F.col("t_task_name").alias("task_name"),
        "minutes", "hours",
    )


def long_time_entries(timelogs: DataFrame, projects: DataFrame, tasks: DataFrame,
                      users: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Entries over the long-entry threshold in stored hours, except on the leave task."""
    e = timelogs.filter(long_entry(rules))
    j = _entries_with_context(e, projects, tasks, users)
    return j.select(
        "timelog_id", "log_date", "user_id", F.col("w_full_name").alias("user_full_name"),
        F.col("p_project_id").alias("project_id"), F.col("p_project_name").alias("project_name"),
        F.col("p_category_name").alias("category_name"), F.col("p_client_name").alias("client_name"),
        "task_id", F.col("t_task_name").alias("task_name"), "minutes", "hours",
    )


def prior_quarter_start(today: dt.date) -> dt.date:
    q = (today.month - 1) // 3
    y, qq = (today.year, q - 1) if q > 0 else (today.year - 1, 3)
    return dt.date(y, qq * 3 + 1, 1)


def time_without_task(timelogs: DataFrame, projects: DataFrame, users: DataFrame,
                      as_of: dt.datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Entries with no task from the start of the prior quarter on, labelled by quarter.

    No upper bound: future-dated entries are listed too. The same rows and
    values as the detail restricted to entries without a task.
    """
    today = local_date(as_of, rules.report_zone)
    current_q = dt.date(today.year, (today.month - 1) // 3 * 3 + 1, 1)
    start = prior_quarter_start(today)
    e = on_or_after_month(timelogs, start).filter(F.col("task_id").isNull())
    p = project_dim(projects)
    u = user_names(users, "w")
    j = e.join(p, e["project_id"] == p["p_project_id"], "left").join(u, e["user_id"] == u["w_id"], "left")
    return j.select(
        "timelog_id", "log_date", "user_id", F.col("w_first_name").alias("user_name"),
        F.col("p_project_id").alias("project_id"), F.col("p_project_name").alias("project_name"),
        F.col("p_client_name").alias("client_name"), "minutes",
        (F.col("minutes").cast("double") / 60.0).alias("hours_exact"),
        F.concat(F.year("log_date").cast("string"), F.lit("-Q"), F.quarter("log_date").cast("string"))
        .alias("quarter_label"),
        F.when(F.col("log_date") >= F.lit(current_q), "Current QTD").otherwise("Prior quarter").alias("period"),
    )


def _rule_rows(totals: DataFrame, key: str, rules: list[str]) -> DataFrame:
    """One row per rule and project from columns ``n_<rule>`` and ``m_<rule>`` (minutes), where the rule found anything."""
    found = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"n_{r}").alias("findings"), F.col(f"m_{r}").alias("minutes"))
                      for r in rules])
    return totals.select(F.col(key).alias("project_id"), F.inline(found)).where("findings > 0")


def _task_findings(tasks: DataFrame, projects: DataFrame, timelogs: DataFrame, rules: Rules) -> DataFrame:
    """Findings of the four rules about tasks per project, from one scan of the tasks."""
    p = project_dim(projects).select("p_project_id", "p_category_name")
    timed = timelogs.where("minutes > 0").select(F.col("task_id").alias("timed_task_id")).distinct()
    t = tasks.where(live()).join(timed, F.col("task_id") == F.col("timed_task_id"), "left")
    t = t.join(p, F.col("project_id") == F.col("p_project_id"))
    has_time, monitored = F.col("timed_task_id").isNotNull(), F.col("p_category_name").isin(*rules.monitored_categories)
    idle = monitored & F.col("activity").isNull()
    flags = {
        "missing_activity_with_time": idle & has_time,
        "missing_activity_no_time": idle & ~has_time & open_task(),
        "missing_estimate": monitored & no_estimate() & ~estimate_exempt(rules),
        "recurring_compliance": (F.col("p_category_name") == rules.recurring_category) & not_recurring(),
    }
    lists = t.groupBy("p_project_id", "tasklist_id").agg(*[F.count_if(flag).alias(f"n_{r}") for r, flag in flags.items()])
    # Tasks without activity and time are only reported where a tasklist has enough of them.
    clustered = F.col("n_missing_activity_no_time")
    lists = lists.withColumn("n_missing_activity_no_time", F.when(clustered >= rules.no_time_cluster_size, clustered).otherwise(0))
    totals = lists.groupBy("p_project_id").agg(
        *[F.sum(f"n_{r}").alias(f"n_{r}") for r in flags], *[F.lit(None).cast("bigint").alias(f"m_{r}") for r in flags])
    return _rule_rows(totals, "p_project_id", list(flags))


def _entry_findings(timelogs: DataFrame, projects: DataFrame, as_of: dt.datetime, rules: Rules) -> DataFrame:
    """Findings and minutes of the three rules about entries per project, summed before projects are joined."""
    start = prior_quarter_start(local_date(as_of, rules.report_zone))
    flags = {
        "billable_time_internal": billable_time(),
        "long_time_entries": long_entry(rules),
        "time_without_task": F.col("task_id").isNull() & (F.col("log_date") >= F.lit(start)),
    }
    totals = timelogs.groupBy("project_id").agg(
        *[F.count_if(flag).alias(f"n_{r}") for r, flag in flags.items()],
        *[F.sum(F.when(flag, F.col("minutes"))).alias(f"m_{r}") for r, flag in flags.items()])
    found = _rule_rows(totals, "project_id", list(flags))
    internal = project_dim(projects).where(F.col("p_category_name").isin(*rules.internal_categories))
    found = found.join(internal.select("p_project_id"), F.col("project_id") == F.col("p_project_id"), "left")
    return found.where((F.col("rule") != "billable_time_internal") | F.col("p_project_id").isNotNull()).drop("p_project_id")


def exception_worklist(tasks: DataFrame, projects: DataFrame, users: DataFrame, timelogs: DataFrame,
                       as_of: dt.datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The findings of all seven reports counted per rule and project, with the project's client and owner.

    Projects go by the id on the task or entry, stored or not; findings without one form one group.
    ``hours`` is the time of the found entries, NULL for rules about tasks. Every task and entry is tested
    against all its rules at once; a second, two-column pass over the entries finds the tasks with time.
    """
    found = _task_findings(tasks, projects, timelogs, rules).unionByName(_entry_findings(timelogs, projects, as_of, rules))
    p = projects_with_owner(projects, users)
    return found.join(p, found["project_id"] == p["p_project_id"], "left").select(
        "rule", "project_id", F.col("p_project_name").alias("project_name"), F.col("p_client_name").alias("client_name"),
        F.col("p_owner_name").alias("owner_name"), "findings", (F.col("minutes") / 60.0).alias("hours"))


__all__ = [
    "missing_activity_with_time", "missing_activity_no_time", "missing_estimate",
    "recurring_compliance", "billable_time_internal_projects", "long_time_entries",
    "time_without_task", "prior_quarter_start", "exception_worklist", "tasks_lacking_estimate",
]


def time_without_task_from_detail(detail: DataFrame, as_of: dt.datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """:func:`time_without_task` over an already built time-entry detail."""
    today = local_date(as_of, rules.report_zone)
    current_q = dt.date(today.year, (today.month - 1) // 3 * 3 + 1, 1)
    d = detail.filter(F.col("task_id").isNull() & (F.col("log_date") >= F.lit(prior_quarter_start(today))))
    return d.select(
        "timelog_id", "log_date", "user_id", "user_name", "project_id", "project_name", "client_name", "minutes",
        "hours_exact",
        F.concat(F.year("log_date").cast("string"), F.lit("-Q"), F.quarter("log_date").cast("string")).alias("quarter_label"),
        F.when(F.col("log_date") >= F.lit(current_q), "Current QTD").otherwise("Prior quarter").alias("period"),
    )
