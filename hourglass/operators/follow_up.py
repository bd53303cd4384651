"""Reports that partners and leads act on: margins, open work, missing estimates, stale projects, split clients.

Time entries are summed per project, task or person before they meet another table, so a task or project
that holds a large share of all entries costs no more than any other. Repeated entries count each time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions import dimension_join, local_date, month_start, one_per_key, ratio, strip_ws
from hourglass.operators.detail import billable_amount
from hourglass.operators.exceptions import live, open_task, tasks_lacking_estimate
from hourglass.rules import DEFAULT_RULES, Rules


def _or_zero(c: str | F.Column) -> F.Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0))


def _minutes_by(timelogs: DataFrame, key: str) -> DataFrame:
    """All logged minutes per ``key``, as columns ``e_<key>`` and ``logged``; entries without the key are left out."""
    e = timelogs.where(F.col(key).isNotNull())
    return e.groupBy(F.col(key).alias(f"e_{key}")).agg(_or_zero(F.sum("minutes")).alias("logged"))


def client_profitability(timelogs: DataFrame, projects: DataFrame, users: DataFrame,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Hours, revenue, cost and margin of each client and month, the firm's own projects left out.

    An entry costs its own rate, or else its worker's present one. Hours with neither add no cost and are
    shown as ``uncosted_hours``. Rates are only used in sums, so no person's rate can be read from a row
    unless that person alone worked for the client.
    """
    minutes, uncosted = _or_zero("minutes"), F.col("cost_rate").isNull()
    sums = timelogs.groupBy(
        "project_id", month_start(F.col("log_date")).alias("log_month"), F.when(uncosted, F.col("user_id")).alias("worker"),
    ).agg(
        F.sum(minutes).alias("m"),
        F.sum(billable_amount(F.col("minutes"), F.col("is_billable"), F.col("billable_rate"))).alias("revenue"),
        F.sum(minutes / 60.0 * F.col("cost_rate")).alias("own_cost"),
        F.sum(F.when(uncosted, minutes).otherwise(0)).alias("open_m"),
    )
    p = one_per_key(projects, "project_id", ["client_name", "company_id"]).where(
        F.col("client_name").isNotNull() & ~F.col("company_id").eqNullSafe(F.lit(rules.internal_company_id)))
    p = p.select(F.col("project_id").alias("p_project_id"), "client_name")
    u = one_per_key(users, "user_id", ["user_cost"]).withColumnRenamed("user_id", "u_user_id")
    of_clients = sums.join(p, sums["project_id"] == p["p_project_id"])
    j = dimension_join(of_clients, u, "worker", "u_user_id", ["project_id", "log_month"], keys_of=sums)
    out = j.groupBy("client_name", "log_month").agg(
        (F.sum("m") / 60.0).alias("hours"),
        _or_zero(F.sum("revenue")).alias("revenue"),
        F.sum(_or_zero("own_cost") + _or_zero(F.col("open_m") / 60.0 * F.col("user_cost"))).alias("cost"),
        (F.sum(F.when(F.col("user_cost").isNull(), F.col("open_m")).otherwise(0)) / 60.0).alias("uncosted_hours"),
    ).withColumn("margin", F.col("revenue") - F.col("cost"))
    return out.withColumn("margin_share", ratio(F.col("margin"), F.col("revenue")))


def open_work_by_person(tasks: DataFrame, projects: DataFrame, timelogs: DataFrame, users: DataFrame,
                        targets: DataFrame) -> DataFrame:
    """Estimated hours still open per person, against the hours that person should work in a week.

    What is left of a task's estimate is shared equally among its known assignees. Tasks without any form one
    row without ``user_id``, so the hours add up to those of all open tasks. Tasks of archived projects
    are left out; those of unknown projects stay.
    """
    archived = one_per_key(projects, "project_id", ["archived_at"]).where("archived_at IS NOT NULL").select("project_id")
    t = tasks.where(live() & open_task()).select("task_id", "project_id", "estimate_minutes", "assignee_user_ids")
    t = t.join(archived, "project_id", "left_anti")
    people = one_per_key(users, "user_id", ["is_deleted"]).select("user_id", F.col("is_deleted").alias("is_former"))
    assigned = t.select("task_id", F.explode(F.array_distinct("assignee_user_ids")).alias("user_id"))
    known = assigned.join(people.select("user_id"), "user_id").groupBy("task_id").agg(F.collect_list("user_id").alias("people"))

    logged = _minutes_by(timelogs, "task_id")
    t = t.join(logged, t["task_id"] == logged["e_task_id"], "left").join(known, "task_id", "left")
    left = F.greatest(F.col("estimate_minutes") - _or_zero("logged"), F.lit(0)) / 60.0
    t = t.select(
        F.explode_outer("people").alias("user_id"),
        F.when(F.col("estimate_minutes") != 0, left / F.coalesce(F.size("people"), F.lit(1))).alias("share"),
    )
    work = t.groupBy("user_id").agg(
        F.count("*").alias("open_tasks"), F.count_if(F.col("share").isNull()).alias("unestimated_tasks"),
        _or_zero(F.sum("share")).alias("remaining_hours"),
    )
    weekly = targets.groupBy(F.col("tw_userid").alias("user_id")).agg(F.max("min_value").alias("weekly_hours"))
    return work.join(people, "user_id", "left").join(weekly, "user_id", "left").select(
        "user_id", "is_former", "open_tasks", "unestimated_tasks", "remaining_hours", "weekly_hours",
        ratio(F.col("remaining_hours"), F.col("weekly_hours")).alias("weeks_of_work"))


#: What finished tasks can have in common with a task, closest first, and the columns that must be equal.
LIKENESS = {
    "series": ("sequence_id",),
    "tasklist": ("p_category_name", "tasklist_name"),
    "category": ("p_category_name",),
}


def _kinds(tasks: DataFrame) -> DataFrame:
    """One row per task and kind it belongs to: ``kind`` is the kind's name and values as one text, ``rank`` its place."""
    kinds = []
    for rank, (name, columns) in enumerate(LIKENESS.items()):
        values = F.to_json(F.array(F.lit(name), *[F.col(c).cast("string") for c in columns]))
        complete = F.concat(*[F.col(c).cast("string") for c in columns]).isNotNull()
        kinds.append(F.when(complete, F.struct(F.lit(rank).alias("rank"), values.alias("kind"))))
    return tasks.withColumn("k", F.explode(F.array_compact(F.array(*kinds)))).select("*", "k.rank", "k.kind").drop("k")


def propose_task_estimates(tasks: DataFrame, projects: DataFrame, users: DataFrame, timelogs: DataFrame,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """An estimate for each open task that lacks a required one: the median time of finished tasks of its kind.

    Finished tasks of the same series count first, then those of the same tasklist name and project category,
    then those of the category. ``models`` says on how many tasks the median rests. The median is exact: Spark
    counts equal values before it shuffles them, so a category with most of all tasks stays small.
    """
    logged = _minutes_by(timelogs, "task_id").where("logged > 0")
    done = tasks.where(live() & (F.col("status") == "completed")).select("task_id", "project_id", "sequence_id", "tasklist_name")
    p = one_per_key(projects, "project_id", ["category_name"]).select(
        F.col("project_id").alias("p_project_id"), F.col("category_name").alias("p_category_name"))
    done = done.join(logged, done["task_id"] == logged["e_task_id"]).join(p, done["project_id"] == p["p_project_id"], "left")
    models = _kinds(done).groupBy(F.col("kind").alias("m_kind")).agg(
        F.count("*").alias("models"), F.median("logged").alias("proposed_minutes"))

    wanted = tasks_lacking_estimate(tasks.where(open_task()), projects, users, rules)
    wanted = wanted.select("task_id", "sequence_id", "p_category_name", "tasklist_name")
    found = dimension_join(_kinds(wanted), models, "kind", "m_kind", ["task_id"])
    best = F.min(F.when(F.col("models").isNotNull(), F.struct("rank", "models", "proposed_minutes")))
    names = F.array(*[F.lit(name) for name in LIKENESS])
    return found.groupBy("task_id").agg(best.alias("b")).select(
        "task_id", F.coalesce(F.get(names, F.col("b.rank")), F.lit("none")).alias("basis"),
        F.coalesce("b.models", F.lit(0)).alias("models"), "b.proposed_minutes")


def split_client_names(projects: DataFrame, timelogs: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clients kept under several companies or spellings, with the time and budget under each.

    Names are alike if they differ only in case or in white space at either end. ``same_text`` marks names that
    several companies share letter by letter, which reports by client name add up; the others they split.
    """
    kept = ["company_id", "client_name", "category_name", "budget_type", "budget_capacity"]
    p = one_per_key(projects, "project_id", kept).where("company_id IS NOT NULL AND client_name IS NOT NULL")
    logged = _minutes_by(timelogs, "project_id")
    budget = ((F.col("category_name") == rules.budget_category) & (F.col("budget_type") == rules.budget_type)
              & (F.col("budget_capacity") > 0))
    clients = p.join(logged, p["project_id"] == logged["e_project_id"], "left").groupBy("company_id", "client_name").agg(
        F.count("*").alias("projects"), (_or_zero(F.sum("logged")) / 60.0).alias("hours"),
        _or_zero(F.sum(F.when(budget, F.col("budget_capacity")))).alias("budget"))
    clients = clients.withColumn("name_key", F.lower(strip_ws(F.col("client_name"))))
    alike, same = (F.count("*").over(Window.partitionBy(*by)) for by in (["name_key"], ["name_key", "client_name"]))
    return clients.withColumns({"alike": alike, "same_text": same > 1}).where("alike > 1").select(
        "name_key", "company_id", "client_name", "projects", "hours", "budget", "same_text")


def stale_projects(projects: DataFrame, timelogs: DataFrame, tasks: DataFrame, users: DataFrame, as_of: dt.datetime,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Unarchived projects by the time since anybody worked on them, those never worked on first."""
    kept = ["name", "client_name", "owner_id", "archived_at", "budget_left"]
    p = one_per_key(projects, "project_id", kept).where("archived_at IS NULL")
    owner = one_per_key(users, "user_id", ["full_name"]).select(F.col("user_id").alias("owner_id"), F.col("full_name").alias("owner_name"))
    last = timelogs.where("minutes > 0").groupBy("project_id").agg(F.max("log_date").alias("last_log_date"))
    todo = tasks.where(live() & open_task()).groupBy("project_id").agg(F.count("*").alias("open_task_count"))
    since = F.datediff(F.lit(local_date(as_of, rules.report_zone)), "last_log_date")
    out = p.join(owner, "owner_id", "left").join(last, "project_id", "left").join(todo, "project_id", "left")
    return out.select(
        "project_id", F.col("name").alias("project_name"), "client_name", "owner_name", "last_log_date",
        since.alias("days_since_last_log"), _or_zero("open_task_count").alias("open_task_count"), "budget_left",
    ).orderBy(F.col("days_since_last_log").desc_nulls_first(), "project_id")
