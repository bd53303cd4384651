"""Plan checks: no Python in the hot path, filters and column pruning reach the scans."""

import contextlib
import io

import pytest

from hourglass.plans import catalog

REPORTS = ["timelog_detail", "client_month", "task_review", "project_detail", "user_weekly_billable_grid",
           "exception_long_time_entries", "exception_time_without_task", "join_coverage", "normalize_timelogs"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_udfs(spark, data_dir, name):
    plan = _plan(getattr(catalog, name)(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_filters_reach_the_scan(spark, data_dir):
    plan = _plan(catalog.exception_long_time_entries(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(hours), GreaterThan(hours,2.0)" in plan


def test_dimension_scan_is_pruned(spark, data_dir):
    plan = _plan(catalog.timelog_detail(spark, f"{data_dir}/sf0.001"))
    blocks = plan.split("\n\n")
    projects_scan = [b for b in blocks if "Scan parquet" in b and "projects.parquet" in b]
    assert projects_scan and all("description" not in b.split("ReadSchema:")[1] for b in projects_scan)


def test_month_partitions_are_pruned(spark, tmp_path):
    import datetime as dt

    from hourglass.operators import audits
    from hourglass.plans import sinks
    from tests.builders import PROJECTS, TIMELOGS, entry, project, rows

    path = str(tmp_path / "timelogs.parquet")
    data = [entry(timelog_id=i, log_date=dt.date(2026, m, 3)) for i, m in enumerate(range(1, 13))]
    sinks.with_month(rows(spark, TIMELOGS, data)).write.partitionBy("log_month").parquet(path)
    stored = spark.read.parquet(path)
    df = audits.removed_entries(stored, stored.limit(0), rows(spark, PROJECTS, [project()]),
                                dt.date(2026, 10, 1), dt.date(2026, 12, 1))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(log_month" in plan and "(log_month#" in plan
    assert df.filter("rank = 0").first().stored_total == 2


def test_salted_join_matches_plain_join(spark):
    from pyspark.sql import functions as F

    from hourglass.functions import salted_left_join

    # Made-up entries: key 1 is hot, some keys are NULL or have no dimension row.
    fact = spark.range(2000).select(F.col("id").alias("fid"),
                                    F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 7 == 0, None)
                                    .otherwise(F.col("id") % 50).alias("k"))
    dim = spark.range(45).select(F.col("id").alias("dk"), (F.col("id") * 10).alias("v"))
    salted = salted_left_join(fact, dim, "k", "dk", [1], ["fid"], buckets=8)
    plain = fact.join(dim, fact["k"] == dim["dk"], "left")
    assert salted.count() == 2000
    assert salted.exceptAll(plain).isEmpty() and plain.exceptAll(salted).isEmpty()
