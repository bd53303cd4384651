"""Whole trees of tasks: each task's topmost ancestor, and totals per tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.session import new_run_dir, remove_own_folders


def task_tops(tasks: DataFrame, made: list[str]) -> DataFrame:
    """The top of each task's tree: task_id, above (the top), steps up to it, and whether it is ``reached``.

    Every pass doubles how far a task looks up, so a chain of n tasks takes about log2(n) passes, each
    stored before the next. Tasks whose parents run in a circle, or lead into one, are never reached;
    they are what is left when a pass reaches no further task. Folders written are added to ``made``.
    """
    spark = tasks.sparkSession
    known = tasks.select(F.col("task_id").alias("above"))
    parent = F.col("above")
    state = tasks.select("task_id", "parent_task_id").join(known, F.col("parent_task_id") == parent, "left").select(
        "task_id", F.coalesce(parent, "task_id").alias("above"), parent.isNotNull().cast("bigint").alias("steps"),
        parent.isNull().alias("reached"))
    waiting = None
    while True:
        made.append(new_run_dir(spark, "task-tops"))
        state.write.parquet(made[-1])
        state = spark.read.parquet(made[-1])
        before, waiting = waiting, state.where("NOT reached").count()
        if waiting in (0, before):
            return state
        up = state.select(F.col("task_id").alias("above"), F.col("above").alias("next"), F.col("steps").alias("more"),
                          F.col("reached").alias("there"))
        state = state.where("reached").unionByName(state.where("NOT reached").join(up, "above").select(
            "task_id", F.col("next").alias("above"), (F.col("steps") + F.col("more")).alias("steps"),
            F.col("there").alias("reached")))


def task_tree_totals(tasks: DataFrame, timelogs: DataFrame) -> DataFrame:
    """Size, depth, open tasks, estimate and logged hours of every tree of tasks.

    Tasks that never reach a top, because their parents run in a circle, share one row without a top.
    """
    spark, made = tasks.sparkSession, []
    tops = task_tops(tasks, made).select("task_id", "steps", F.when(F.col("reached"), F.col("above")).alias("top_task_id"))
    logged = timelogs.where("task_id IS NOT NULL").groupBy("task_id").agg(F.sum("minutes").alias("minutes"))
    rows = tasks.select("task_id", "name", "status", "estimate_minutes").join(tops, "task_id").join(logged, "task_id", "left")
    totals = rows.groupBy("top_task_id").agg(
        F.max(F.when(F.col("task_id") == F.col("top_task_id"), F.col("name"))).alias("top_task_name"),
        F.count("*").alias("tasks"),
        F.when(F.col("top_task_id").isNotNull(), F.max("steps") + 1).cast("int").alias("levels"),
        F.count_if(~F.coalesce(F.col("status") == "completed", F.lit(False))).alias("open_tasks"),
        (F.coalesce(F.sum("estimate_minutes"), F.lit(0)) / 60.0).cast("double").alias("estimate_hours"),
        (F.coalesce(F.sum("minutes"), F.lit(0)) / 60.0).cast("double").alias("hours"))
    remove_own_folders(spark, made[:-1])  # the last one is read by the result
    return totals
