"""Joins shared by the reports: names, flags, rollups and activity groups.

Dimensions (projects, users) are not guaranteed unique in storage, so each is
first reduced to one row per key; a left join then keeps one row per fact row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.functions import dimension_join, one_per_key
from hourglass.rules import DEFAULT_RULES, Rules


def project_dim(projects: DataFrame) -> DataFrame:
    """One row per project with the columns the reports show, prefixed ``p_``."""
    p = one_per_key(projects, "project_id", ["name", "company_id", "client_name", "category_name", "owner_id",
                                              "archived_at"])
    return p.select(
        F.col("project_id").alias("p_project_id"),
        F.col("name").alias("p_project_name"),
        F.col("company_id").alias("p_company_id"),
        F.col("client_name").alias("p_client_name"),
        F.col("category_name").alias("p_category_name"),
        F.col("owner_id").alias("p_owner_id"),
        F.col("archived_at").alias("p_archived_at"),
    )


def user_names(users: DataFrame, prefix: str) -> DataFrame:
    """One row per user: id, first name and full name, prefixed for one role."""
    u = one_per_key(users, "user_id", ["first_name", "full_name"])
    return u.select(
        F.col("user_id").alias(f"{prefix}_id"),
        F.col("first_name").alias(f"{prefix}_first_name"),
        F.col("full_name").alias(f"{prefix}_full_name"),
    )


def with_user_role(df: DataFrame, users: DataFrame, id_col: str, prefix: str) -> DataFrame:
    """Left join one role's names (``{prefix}_first_name``, ``{prefix}_full_name``) onto ``df``."""
    dim = user_names(users, prefix)
    return df.join(dim, df[id_col] == dim[f"{prefix}_id"], "left").drop(f"{prefix}_id")


def projects_with_owner(projects: DataFrame, users: DataFrame) -> DataFrame:
    """Projects, one per id, with the owner's full name as ``p_owner_name``."""
    p = project_dim(projects)
    p = with_user_role(p, users, "p_owner_id", "owner")
    return p.withColumnRenamed("owner_full_name", "p_owner_name").drop("owner_first_name")


def task_assignee_names(tasks: DataFrame, users: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each task's assignees as one text of full names, sorted and joined with ', '.

    Unknown ids drop out, a repeated id contributes its name each time, a user
    without a full name contributes nothing, and no name at all gives NULL.
    ``keep`` names further columns of ``tasks`` to return.
    """
    ids = tasks.select("task_id", F.explode("assignee_user_ids").alias("uid"))
    names = user_names(users, "a").filter(F.col("a_full_name").isNotNull())
    matched = ids.join(names, ids["uid"] == names["a_id"], "inner")
    joined = matched.groupBy("task_id").agg(
        F.array_join(F.array_sort(F.collect_list("a_full_name")), ", ").alias("assignee_names")
    )
    return tasks.select("task_id", *keep).join(joined, "task_id", "left")


def task_time_logged_flag(tasks: DataFrame, timelogs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Whether a task has any entry with positive minutes (never NULL).

    ``keep`` names further columns of ``tasks`` to return.
    """
    logged = (
        timelogs.filter((F.col("minutes") > 0) & F.col("task_id").isNotNull())
        .select(F.col("task_id").alias("logged_task_id")).distinct()
    )
    t = tasks.select("task_id", *keep)
    return t.join(logged, t["task_id"] == logged["logged_task_id"], "left").select(
        "task_id", *keep, F.col("logged_task_id").isNotNull().alias("has_time_logged")
    )


def task_parent_rollup(tasks: DataFrame) -> DataFrame:
    """The id and name a task rolls up to: its parent when that row exists, else itself.

    One level only; id and name switch together on the same condition.
    """
    parent = tasks.select(F.col("task_id").alias("parent_id"), F.col("name").alias("parent_name"))
    t = tasks.select("task_id", "name", "parent_task_id")
    j = t.join(parent, t["parent_task_id"] == parent["parent_id"], "left")
    has_parent = F.col("parent_id").isNotNull()
    return j.select(
        "task_id",
        F.when(has_parent, F.col("parent_id")).otherwise(F.col("task_id")).alias("rollup_task_id"),
        F.when(has_parent, F.col("parent_name")).otherwise(F.col("name")).alias("rollup_task_name"),
    )


def activity_group_columns(task_id: str, activity: str, company_id: str, rules: Rules = DEFAULT_RULES) -> list:
    """Group, sorts and colour from the joined lookup (``lk_*`` columns), in rule order.

    Leave task gives PTO; an activity gives its lookup row (NULL when unmapped);
    the internal client gives Internal; anything else is Missing. All four
    expressions branch on the same conditions.
    """
    is_leave = F.coalesce(F.col(task_id).isin(*rules.leave_task_ids), F.lit(False))
    has_activity = F.col(activity).isNotNull()
    is_internal = F.coalesce(F.col(company_id) == rules.internal_company_id, F.lit(False))

    def branch(pto, grouped, internal, missing):
        return (F.when(is_leave, pto).when(has_activity, grouped)
                .when(is_internal, internal).otherwise(missing))

    return [
        branch(F.lit(rules.pto_group), F.col("lk_activity_group"), F.lit(rules.internal_group),
               F.lit(rules.missing_group)).alias("activity_group"),
        branch(F.lit(rules.pto_sort).cast("bigint"), F.col("lk_ag_sort"),
               F.lit(rules.internal_sort).cast("bigint"), F.lit(rules.missing_sort).cast("bigint")).alias("ag_sort"),
        branch(F.lit(rules.pto_sort).cast("bigint"), F.col("lk_activity_sort"),
               F.lit(rules.internal_sort).cast("bigint"), F.lit(rules.missing_sort).cast("bigint")).alias("activity_sort"),
        branch(F.lit(None).cast("string"), F.col("lk_tw_color"), F.lit(None).cast("string"),
               F.lit(None).cast("string")).alias("color"),
    ]


def lookup_dim(lookup: DataFrame) -> DataFrame:
    """The cleaned lookup, prefixed ``lk_`` and broadcast: it is a hand-kept file of a few rows."""
    return F.broadcast(lookup.select(*[F.col(c).alias(f"lk_{c}") for c in lookup.columns]))


def tasks_for_entries(tasks: DataFrame, lookup: DataFrame) -> DataFrame:
    """Task columns an entry needs, with rollup and lookup row, prefixed ``t_``."""
    roll = task_parent_rollup(tasks)
    t = tasks.select(
        F.col("task_id").alias("t_task_id"), F.col("name").alias("t_task_name"),
        F.col("activity").alias("t_activity"), F.col("estimate_minutes").alias("t_estimate_minutes"),
    )
    t = t.join(roll, t["t_task_id"] == roll["task_id"], "left").drop("task_id")
    lk = lookup_dim(lookup)
    return t.join(lk, t["t_activity"] == lk["lk_activity"], "left")


def entry_activity_group(timelogs: DataFrame, tasks: DataFrame, projects: DataFrame,
                         lookup: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each entry's activity group, sort keys and colour; one row per entry row."""
    lk = lookup_dim(lookup)
    t = tasks.select(F.col("task_id").alias("t_task_id"), F.col("activity").alias("t_activity"))
    t = t.join(lk, t["t_activity"] == lk["lk_activity"], "left")
    p = project_dim(projects).select("p_project_id", "p_company_id")
    tl = timelogs.select("timelog_id", "task_id", "project_id")
    j = dimension_join(tl, p, "project_id", "p_project_id", ["timelog_id", "task_id"])
    j = dimension_join(j, t, "task_id", "t_task_id", ["timelog_id", "project_id"], keys_of=tl)
    return j.select(
        "timelog_id", F.col("t_activity").alias("activity"),
        *activity_group_columns("task_id", "t_activity", "p_company_id", rules),
    )


def entry_user_roles(timelogs: DataFrame, users: DataFrame) -> DataFrame:
    """The worker's first name and the enterer's and editor's full names per entry row."""
    tl = timelogs.select("timelog_id", "user_id", "logged_by_user_id", "edited_by_user_id")
    j = tl
    for role, key in (("worker", "user_id"), ("enterer", "logged_by_user_id"), ("editor", "edited_by_user_id")):
        j = dimension_join(j, user_names(users, role), key, f"{role}_id", ["timelog_id"], keys_of=tl)
    return j.select(
        "timelog_id",
        F.col("worker_first_name").alias("user_name"),
        F.col("enterer_full_name").alias("logged_by_name"),
        F.col("editor_full_name").alias("edited_by_name"),
    )
