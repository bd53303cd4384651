"""Where time went and who recorded it: entry audit trail, out-of-scope work, spread of monthly closes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions import dimension_join, one_per_key, ratio
from hourglass.operators.enrich import task_parent_rollup
from hourglass.rules import DEFAULT_RULES, Rules


def entry_audit_trail(timelogs: DataFrame, projects: DataFrame, tasks: DataFrame, users: DataFrame,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every entry row with its scope flag and the people who worked, entered and last edited it.

    People are compared by id: ``entered_by_other`` and ``edited_by_other`` are NULL when either id is.
    Most entries have no editor, so missing ids are spread over partitions before each join.
    """
    out = timelogs.select("timelog_id", "log_date", "project_id", "task_id", "user_id", "logged_by_user_id",
                          "edited_by_user_id", "minutes", "is_oosoob")
    people = one_per_key(users, "user_id", ["full_name"])
    project = one_per_key(projects, "project_id", ["archived_at"])
    lookups = (
        (people, "user_id", "full_name", "worker_name"),
        (people, "logged_by_user_id", "full_name", "logged_by_name"),
        (people, "edited_by_user_id", "full_name", "edited_by_name"),
        (project.withColumn("archived", F.col("archived_at").isNotNull()), "project_id", "archived", "project_is_archived"),
        (tasks, "task_id", "is_deleted", "task_is_deleted"),
    )
    for table, key, value, name in lookups:
        own = {"logged_by_user_id": "user_id", "edited_by_user_id": "user_id"}.get(key, key)
        side = table.select(F.col(own).alias("_id"), F.col(value).alias(name))
        out = dimension_join(out, side, key, "_id", ["timelog_id", "log_date"], keys_of=timelogs)
        out = out.drop("_id")
    return out.select(
        "timelog_id", "log_date", "project_id", "task_id", "user_id", "minutes", "is_oosoob",
        "worker_name", "logged_by_name", "edited_by_name",
        (F.col("logged_by_user_id") != F.col("user_id")).alias("entered_by_other"),
        (F.col("edited_by_user_id") != F.col("user_id")).alias("edited_by_other"),
        "project_is_archived", "task_is_deleted",
    )


def out_of_scope_work(detail: DataFrame) -> DataFrame:
    """Hours and worth of each client's out-of-scope time per month, as a share of the time whose scope is known.

    ``detail`` is the timelog detail with the entries' own ``is_oosoob``; NULL means not known, not "no".
    """
    hours = F.col("minutes") / F.lit(60.0)
    total = lambda when, value: F.coalesce(F.sum(F.when(when, value)), F.lit(0.0))
    flagged = F.col("is_oosoob")
    sums = detail.where("client_name IS NOT NULL").groupBy("client_name", "log_month").agg(
        total(F.lit(True), hours).alias("hours"),
        total(flagged, hours).alias("out_of_scope_hours"),
        total(flagged.isNull(), hours).alias("unknown_hours"),
        total(flagged, F.col("billable_amount")).alias("out_of_scope_amount"),
        F.sum(F.when(flagged.isNotNull(), F.col("minutes"))).alias("known"),
    )
    share = F.when(F.col("known") != 0, F.col("out_of_scope_hours") * 60 / F.col("known"))
    return sums.withColumn("out_of_scope_share", share).drop("known")


def close_effort_spread(detail: DataFrame, tasks: DataFrame, category: str = "Monthly Close") -> DataFrame:
    """Hours of each monthly close by month since its first, against the estimates of all its tasks.

    A close is a top task with everything that rolls up to it. Entries are first summed per close and month.
    """
    entries = detail.where((F.col("category_name") == category) & (F.col("minutes") > 0)
                           & (F.col("task_join_status") == "task found"))
    months = entries.groupBy("rollup_task_id", "log_month").agg(
        F.sum("minutes").alias("m"), F.max("rollup_task_name").alias("name"))
    first = F.min("log_month").over(Window.partitionBy("rollup_task_id"))
    number = lambda day: 12 * F.year(day) + F.month(day)
    months = months.withColumn("first_month", first)
    months = months.withColumn("k", number(F.col("log_month")) - number(F.col("first_month")))
    hours = lambda when: F.sum(F.when(when, F.col("m")).otherwise(0)) / F.lit(60.0)
    spread = months.groupBy("rollup_task_id", "first_month").agg(
        F.max("name").alias("rollup_task_name"),
        *(hours(F.col("k") == k).alias(f"hours_month_{k + 1}") for k in range(3)),
        hours(F.col("k") > 2).alias("hours_later"), hours(F.lit(True)).alias("total_hours"),
        (F.max("k") >= 2).alias("runs_long"),
    )
    rollup = task_parent_rollup(tasks).select("task_id", F.col("rollup_task_id").alias("_top"))
    live = tasks.where(~F.coalesce(F.col("is_deleted"), F.lit(False))).select("task_id", "estimate_minutes")
    estimates = live.join(rollup, "task_id").groupBy("_top").agg(F.sum("estimate_minutes").alias("e"))
    estimates = estimates.select("_top", (F.nullif("e", F.lit(0)) / F.lit(60.0)).alias("estimate_hours"))
    joined = spread.join(estimates, F.col("rollup_task_id") == F.col("_top"), "left")
    return joined.select(
        "rollup_task_id", "rollup_task_name", "first_month", "hours_month_1", "hours_month_2", "hours_month_3",
        "hours_later", "total_hours", "runs_long", "estimate_hours",
        (F.col("total_hours") > F.col("estimate_hours")).alias("over_estimate"),
    )
