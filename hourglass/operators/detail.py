"""One enriched row per time entry, the base of the client and time reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions import dimension_join, local_wall_time, month_start, on_or_after_month, week_start
from hourglass.operators.enrich import (
    activity_group_columns, lookup_dim, project_dim, tasks_for_entries, user_names,
)
from hourglass.rules import DEFAULT_RULES, Rules

# Columns of the detail, in order.
DETAIL_COLUMNS = (
    "timelog_id", "log_date", "week_start", "log_month", "user_id", "user_name", "project_id",
    "project_name", "company_id", "client_name", "category_name", "task_id", "task_name",
    "rollup_task_id", "rollup_task_name", "activity", "activity_group", "minutes", "hours",
    "hours_exact", "is_billable", "billable_status", "billable_rate", "billable_amount",
    "task_join_status", "estimate_minutes", "created_at_local", "updated_at_local",
)


# What :func:`entry_facts` tells of the work done.
WORK_COLUMNS = ("task_id", "activity", "activity_group", "ag_sort")


def hours_exact(minutes: F.Column) -> F.Column:
    return minutes.cast("double") / F.lit(60.0)


def billable_amount(minutes: F.Column, is_billable: F.Column, rate: F.Column) -> F.Column:
    """Revenue of an entry: NULL unless it is billable and rated."""
    return F.when(is_billable & rate.isNotNull(), minutes.cast("double") / F.lit(60.0) * rate)


def timelog_detail(timelogs: DataFrame, projects: DataFrame, tasks: DataFrame, users: DataFrame,
                   lookup: DataFrame, rules: Rules = DEFAULT_RULES, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every entry row (duplicates kept) with project, client, task rollup and activity group.

    All joins are left joins to one-row-per-key dimensions, so the grain is
    exactly that of ``timelogs``. Each dimension is broadcast when small; else the rows of
    keys that many entries share are spread over several partitions. ``extra`` keeps further
    entry columns (for example ``logged_by_user_id``) for callers that need them.
    """
    p = project_dim(projects)
    u = user_names(users, "w")
    t = tasks_for_entries(tasks, lookup)
    tl = timelogs.select(
        "timelog_id", "log_date", "user_id", "project_id", "task_id", "minutes", "hours",
        "is_billable", "billable_rate", "created_at", "updated_at", *extra,
    )
    j = dimension_join(tl, p, "project_id", "p_project_id", ["timelog_id", "log_date"])
    j = dimension_join(j, u, "user_id", "w_id", ["timelog_id", "log_date"], keys_of=tl)
    j = dimension_join(j, t, "task_id", "t_task_id", ["timelog_id", "log_date"], keys_of=tl)
    return j.select(
        "timelog_id", "log_date",
        week_start(F.col("log_date")).alias("week_start"),
        month_start(F.col("log_date")).alias("log_month"),
        "user_id", F.col("w_first_name").alias("user_name"),
        F.col("p_project_id").alias("project_id"), F.col("p_project_name").alias("project_name"),
        F.col("p_company_id").alias("company_id"), F.col("p_client_name").alias("client_name"),
        F.col("p_category_name").alias("category_name"),
        "task_id", F.col("t_task_name").alias("task_name"),
        "rollup_task_id", "rollup_task_name",
        F.col("t_activity").alias("activity"),
        activity_group_columns("task_id", "t_activity", "p_company_id", rules)[0],
        "minutes", "hours",
        hours_exact(F.col("minutes")).alias("hours_exact"),
        "is_billable",
        F.when(F.col("is_billable"), "Billable").when(~F.col("is_billable"), "Non-billable")
        .otherwise("Unknown").alias("billable_status"),
        "billable_rate",
        billable_amount(F.col("minutes"), F.col("is_billable"), F.col("billable_rate")).alias("billable_amount"),
        F.when(F.col("task_id").isNull(), "no task").when(F.col("t_task_id").isNull(), "task missing")
        .otherwise("task found").alias("task_join_status"),
        F.col("t_estimate_minutes").alias("estimate_minutes"),
        local_wall_time(F.col("created_at"), rules.report_zone).alias("created_at_local"),
        local_wall_time(F.col("updated_at"), rules.report_zone).alias("updated_at_local"),
        *extra,
    )


def entry_facts(timelogs: DataFrame, projects: DataFrame, tasks: DataFrame, lookup: DataFrame,
                rules: Rules = DEFAULT_RULES, keys: tuple[str, ...] = ("log_month",), since=None,
                by_task: bool = True, work: tuple[str, ...] = WORK_COLUMNS) -> DataFrame:
    """Entries summed per client, kind of work and ``keys``, with the client's company.

    Columns: client_name, company_id, (with ``by_task`` those of ``work``,) the keys, ``m`` (minutes), ``billable_m`` (those billable), ``rev`` (revenue,
    NULL when no entry is billable and rated) and ``n`` (entries); the values
    summed are those of :func:`timelog_detail`. ``keys`` are entry columns
    (``log_month`` is derived from ``log_date``); ``since`` keeps entries from
    that date on, pruning month partitions when present.

    Without ``by_task`` the entries are summed per project and keys before
    the project join: a low-cardinality key, so the map-side combine shrinks
    the fact to a few rows per project whatever the size of the projects
    table. With ``by_task`` the entries meet the dimensions first and are summed
    after, by no more than ``work`` names: with ``task_id`` that is near one row per entry.
    """
    if since is not None:
        timelogs = on_or_after_month(timelogs, since)
    tl = timelogs.withColumn("log_month", month_start(F.col("log_date"))) if "log_month" in keys else timelogs
    amount = billable_amount(F.col("minutes"), F.col("is_billable"), F.col("billable_rate"))
    billable = F.when(F.col("is_billable"), F.col("minutes")).alias("billable")
    sums = [F.sum("minutes").alias("m"), F.sum("billable").alias("billable_m"), F.sum("amount").alias("rev"),
            F.count(F.lit(1)).alias("n")]
    p = project_dim(projects)
    if not by_task:
        pre = tl.select("project_id", *keys, "minutes", billable, amount.alias("amount")).groupBy("project_id", *keys).agg(*sums)
        j = pre.join(p, pre["project_id"] == p["p_project_id"], "left")
        return j.groupBy(F.col("p_client_name").alias("client_name"), F.col("p_company_id").alias("company_id"),
                         *keys).agg(*(F.sum(c).alias(c) for c in ("m", "billable_m", "rev", "n")))
    lk = lookup_dim(lookup)
    t = tasks.select(F.col("task_id").alias("t_task_id"), F.col("activity").alias("t_activity"))
    t = t.join(lk, t["t_activity"] == lk["lk_activity"], "left")
    e = tl.select("timelog_id", "project_id", "task_id", *keys, "minutes", billable, amount.alias("amount"))
    j = dimension_join(e, p, "project_id", "p_project_id", ["timelog_id", "minutes"], keys_of=timelogs)
    j = dimension_join(j, t, "task_id", "t_task_id", ["timelog_id", "minutes"], keys_of=timelogs)
    group, ag_sort = activity_group_columns("task_id", "t_activity", "p_company_id", rules)[:2]
    j = j.select(F.col("p_client_name").alias("client_name"), F.col("p_company_id").alias("company_id"), "task_id",
                 F.col("t_activity").alias("activity"), group, ag_sort, *keys, "minutes", "billable", "amount")
    return j.groupBy("client_name", "company_id", *work, *keys).agg(*sums)


def facts_from_detail(detail: DataFrame, keys: tuple[str, ...] = ("log_month",)) -> DataFrame:
    """The same summed facts as :func:`entry_facts`, from an already built (or published) detail."""
    return detail.groupBy("client_name", "company_id", "task_id", "activity", "activity_group", *keys).agg(
        F.sum("minutes").alias("m"), F.sum(F.when(F.col("is_billable"), F.col("minutes"))).alias("billable_m"),
        F.sum("billable_amount").alias("rev"), F.count(F.lit(1)).alias("n"))
