"""Every report and audit as a job over a warehouse folder.

Each function takes a session and the folder holding the stored tables
(``projects.parquet``, ``timelogs.parquet`` ...) and returns a lazy
DataFrame. The report clock is the session setting ``hourglass.as_of``
(an ISO instant) when present, else the instant the latest extract landed in
the folder's ``raw_pages`` table, so a report describes the warehouse as the
next sync finds it.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourglass.operators import (
    audits, clients, detail, effort, enrich, exceptions, follow_up, history, load_checks, normalize, reports, task_tree,
)
from hourglass.operators.detail import WORK_COLUMNS
from hourglass.plans import upkeep
from hourglass.plans.jobs import Extract, sync_window
from hourglass.plans.sinks import stage
from hourglass.rules import DEFAULT_RULES, Rules
from hourglass.session import new_run_dir, require_utc
from hourglass.sources import landing
from hourglass.sources.lookup import report_lookup
from hourglass.sources.warehouse import Warehouse, landing_clock, open_warehouse, read_table, table_path
from hourglass.streaming import landed

AS_OF_CONF = "hourglass.as_of"
LOG = logging.getLogger(__name__)


def report_clock(spark: SparkSession, folder: str) -> dt.datetime:
    text = spark.conf.get(AS_OF_CONF, None)
    if text:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
        return t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
    t = landing_clock(spark, folder)
    return t.replace(tzinfo=dt.timezone.utc) if t.tzinfo is None else t


class Inputs:
    """The stored tables of one folder, the cleaned lookup and the report clock."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        require_utc(spark)
        self.spark = spark
        self.folder = folder
        self.rules = rules
        self.wh: Warehouse = open_warehouse(spark, folder)
        self._lookup = None
        self._as_of = None

    @property
    def lookup(self) -> DataFrame:
        if self._lookup is None:
            self._lookup = report_lookup(self.wh.activity_groups)
        return self._lookup

    @property
    def as_of(self) -> dt.datetime:
        if self._as_of is None:
            self._as_of = report_clock(self.spark, self.folder)
        return self._as_of

    def detail(self) -> DataFrame:
        w = self.wh
        return detail.timelog_detail(w.timelogs, w.projects, w.tasks, w.users, self.lookup, self.rules)

    def facts(self, keys: tuple[str, ...] = ("log_month",), since=None, by_task: bool = True,
              work: tuple[str, ...] = WORK_COLUMNS) -> DataFrame:
        w = self.wh
        return detail.entry_facts(w.timelogs, w.projects, w.tasks, self.lookup, self.rules, keys, since, by_task, work)

    def client_month(self) -> DataFrame:
        return clients.client_month(self.facts(since=self.rules.history_floor, by_task=False), self.wh.projects,
                                    self.as_of, self.rules)


def timelog_detail(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).detail()


def client_month(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).client_month()


def client_month_past_budgets(spark: SparkSession, folder: str) -> DataFrame:
    """Client months with the budget of their time, from the recorded budgets and those of the landed extract."""
    i = Inputs(spark, folder)
    periods = upkeep.budgets_over_time(spark, folder, read_table(spark, folder, "raw_pages"))
    return clients.client_month_past_budgets(i.client_month(), i.wh.projects, periods, i.as_of, i.rules)


def clients_over_budget_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return clients.clients_over_budget_by_month(Inputs(spark, folder).client_month())


def budget_attainment(spark: SparkSession, folder: str) -> DataFrame:
    """Attainment over all reported months, from the history floor to the current month."""
    i = Inputs(spark, folder)
    return clients.budget_attainment(i.client_month(), i.rules.history_floor, None)


def client_activity_analysis(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    start, _ = clients.analysis_window(i.as_of, i.rules)
    return clients.client_activity_analysis(i.facts(since=start, work=("activity_group",)), i.client_month(),
                                            i.lookup, i.as_of, i.rules)


def group_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return clients.group_revenue_share(client_activity_analysis(spark, folder))


# ---------------------------------------------------------------- where time went

def entry_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    w = Inputs(spark, folder).wh
    return effort.entry_audit_trail(w.timelogs, w.projects, w.tasks, w.users)


def out_of_scope_work(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    w = i.wh
    return effort.out_of_scope_work(detail.timelog_detail(
        w.timelogs, w.projects, w.tasks, w.users, i.lookup, i.rules, extra=("is_oosoob",)))


def close_effort_spread(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return effort.close_effort_spread(i.detail(), i.wh.tasks)


# ---------------------------------------------------------------- what to act on

def client_profitability(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return follow_up.client_profitability(i.wh.timelogs, i.wh.projects, i.wh.users, i.rules)


def open_work_by_person(spark: SparkSession, folder: str) -> DataFrame:
    w = Inputs(spark, folder).wh
    return follow_up.open_work_by_person(w.tasks, w.projects, w.timelogs, w.users, w.user_targets)


def propose_task_estimates(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return follow_up.propose_task_estimates(i.wh.tasks, i.wh.projects, i.wh.users, i.wh.timelogs, i.rules)


def split_client_names(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return follow_up.split_client_names(i.wh.projects, i.wh.timelogs, i.rules)


def stale_projects(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return follow_up.stale_projects(i.wh.projects, i.wh.timelogs, i.wh.tasks, i.wh.users, i.as_of, i.rules)


# ---------------------------------------------------------------- shared joins

def task_assignee_names(spark: SparkSession, folder: str) -> DataFrame:
    w = Inputs(spark, folder).wh
    return enrich.task_assignee_names(w.tasks, w.users)


def task_time_logged_flag(spark: SparkSession, folder: str) -> DataFrame:
    w = Inputs(spark, folder).wh
    return enrich.task_time_logged_flag(w.tasks, w.timelogs)


def task_parent_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.task_parent_rollup(Inputs(spark, folder).wh.tasks)


def entry_activity_group(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    w = i.wh
    return enrich.entry_activity_group(w.timelogs, w.tasks, w.projects, i.lookup, i.rules)


def entry_user_roles(spark: SparkSession, folder: str) -> DataFrame:
    w = Inputs(spark, folder).wh
    return enrich.entry_user_roles(w.timelogs, w.users)


# ---------------------------------------------------------------- exceptions

def exception_missing_activity_with_time(spark: SparkSession, folder: str) -> DataFrame:
    w = Inputs(spark, folder).wh
    return exceptions.missing_activity_with_time(w.tasks, w.projects, w.users, w.timelogs)


def exception_missing_activity_no_time(spark: SparkSession, folder: str) -> DataFrame:
    w = Inputs(spark, folder).wh
    return exceptions.missing_activity_no_time(w.tasks, w.projects, w.users, w.timelogs)


def exception_missing_estimate(spark: SparkSession, folder: str) -> DataFrame:
    w = Inputs(spark, folder).wh
    return exceptions.missing_estimate(w.tasks, w.projects, w.users, w.timelogs)


def exception_recurring_compliance(spark: SparkSession, folder: str) -> DataFrame:
    w = Inputs(spark, folder).wh
    return exceptions.recurring_compliance(w.tasks, w.projects, w.users, w.timelogs)


def exception_billable_time_internal(spark: SparkSession, folder: str) -> DataFrame:
    w = Inputs(spark, folder).wh
    return exceptions.billable_time_internal_projects(w.timelogs, w.projects, w.tasks, w.users)


def exception_long_time_entries(spark: SparkSession, folder: str) -> DataFrame:
    w = Inputs(spark, folder).wh
    return exceptions.long_time_entries(w.timelogs, w.projects, w.tasks, w.users)


def exception_time_without_task(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return exceptions.time_without_task(i.wh.timelogs, i.wh.projects, i.wh.users, i.as_of, i.rules)


def exception_worklist(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    w = i.wh
    return exceptions.exception_worklist(w.tasks, w.projects, w.users, w.timelogs, i.as_of, i.rules)


# ---------------------------------------------------------------- people, tasks, projects

def user_minimums(spark: SparkSession, folder: str) -> DataFrame:
    w = Inputs(spark, folder).wh
    return reports.user_minimums(w.users, w.user_targets)


def user_daily_billable_hours(spark: SparkSession, folder: str) -> DataFrame:
    return reports.user_daily_billable_hours(Inputs(spark, folder).wh.timelogs)


def _grid(i: Inputs) -> DataFrame:
    w = i.wh
    first, _ = reports.grid_weeks(i.as_of, i.rules)
    return reports.weekly_grid_detail(reports.user_minimums(w.users, w.user_targets),
                                      reports.user_daily_billable_hours(w.timelogs, since=first), i.as_of, i.rules)


def user_weekly_billable_grid(spark: SparkSession, folder: str) -> DataFrame:
    return _grid(Inputs(spark, folder)).select(
        "user_id", "week_start", "weekday", "bucket_type", "hours", "revenue", "pct_of_min")


def revenue_vs_target(spark: SparkSession, folder: str) -> DataFrame:
    """Hours and revenue against target over the whole grid, prior quarter to this week."""
    return reports.revenue_vs_target(_grid(Inputs(spark, folder)))


def user_daily_time_split(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return reports.user_daily_time_split(i.facts(reports.TIME_SPLIT_KEYS), i.wh.users, i.wh.user_targets, i.rules)


def client_billable_share(spark: SparkSession, folder: str) -> DataFrame:
    """Client-billable share of every person's hours over all stored history."""
    return reports.client_billable_share(user_daily_time_split(spark, folder))


def task_review(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    return reports.task_review(i.wh.tasks, i.wh.projects, i.wh.timelogs, i.as_of, i.rules)


def task_tree_totals(spark: SparkSession, folder: str) -> DataFrame:
    w = Inputs(spark, folder).wh
    return task_tree.task_tree_totals(w.tasks, w.timelogs)


def project_detail(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    w = i.wh
    return reports.project_detail(w.projects, w.tasks, w.users, w.timelogs, i.as_of, i.rules)


def effort_by_month(spark: SparkSession, folder: str) -> DataFrame:
    w = Inputs(spark, folder).wh
    return reports.effort_by_month(w.timelogs, w.tasks)


def data_freshness(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs(spark, folder)
    w = i.wh
    return reports.data_freshness(w.projects, w.tasks, w.users, w.timelogs, i.as_of, i.rules)


# ---------------------------------------------------------------- landed extract

class Landing:
    """Typed views of the landed pages of a folder, stamped with the report clock."""

    def __init__(self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES):
        self.i = Inputs(spark, folder, rules)
        self.rules = rules
        self.pages = read_table(spark, folder, "raw_pages")
        self._extract: Extract | None = None

    @property
    def extract(self) -> Extract:
        if self._extract is None:
            self._extract = Extract(self.pages, self.i.as_of, self.rules)
        return self._extract

    def items(self, entity: str, extract: str | None = "full") -> DataFrame:
        return landing.read_landed_items(self.pages, entity, extract)

    def options(self) -> DataFrame:
        return self.extract.options()

    def projects(self) -> DataFrame:
        return self.extract.projects()

    def scope(self) -> DataFrame:
        return normalize.task_scope(self.projects(), self.rules)

    def activity(self) -> DataFrame:
        return self.extract.activity()

    def tasks(self) -> DataFrame:
        return self.extract.tasks()

    def timelogs(self) -> DataFrame:
        return normalize.normalize_timelogs(self.items("timelogs"), self.i.as_of, self.rules)

    def timelogs_with_batch(self) -> DataFrame:
        return self.extract.timelogs()

    def users(self) -> DataFrame:
        return self.extract.users()

    def window(self) -> tuple[dt.date, dt.date]:
        return reload_window(self.i.as_of, self.rules)


def reload_window(as_of: dt.datetime, rules: Rules = DEFAULT_RULES) -> tuple[dt.date, dt.date]:
    """First day of the previous month to first day of the next, in the sync zone (half-open)."""
    return sync_window(as_of, rules)


def read_landed_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every item of every landed page, across entities, in arrival order columns."""
    require_utc(spark)
    return landing.read_landed_items(read_table(spark, folder, "raw_pages"), None, None).select(
        "file_path", "batch_id", "page", "position", "item")


def merge_sideloads(spark: SparkSession, folder: str) -> DataFrame:
    """Task custom-field values and project company sideloads of the full extract, merged by key."""
    require_utc(spark)
    pages = read_table(spark, folder, "raw_pages").filter(F.col("extract") == "full")
    tasks = landing.merge_sideloads(pages.filter(F.col("entity") == "tasks"), "customfieldTasks")
    comps = landing.merge_sideloads(pages.filter(F.col("entity") == "projects"), "companies")
    return tasks.unionByName(comps).select("kind", "id", "value")


def current_budget(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.current_budget(Landing(spark, folder).items("budgets")).drop("batch_id")


def normalize_projects(spark: SparkSession, folder: str) -> DataFrame:
    return Landing(spark, folder).projects().select(
        "project_id", "status", "category_id", "category_name", "company_id", "client_name", "owner_id",
        "start_date", "end_date", "budget_type", "budget_capacity", "budget_used", "budget_left",
        "archived_at", "synced_at")


def normalize_tasks(spark: SparkSession, folder: str) -> DataFrame:
    lt = Landing(spark, folder)
    return normalize.normalize_tasks(lt.items("tasks"), lt.i.as_of).select(
        "task_id", "project_id", "tasklist_id", "tasklist_name", "parent_task_id", "sequence_id", "status",
        "estimate_minutes", "assignee_user_ids", "is_deleted", "created_by", "updated_at", "synced_at")


def normalize_timelogs(spark: SparkSession, folder: str) -> DataFrame:
    return Landing(spark, folder).timelogs().select(
        "timelog_id", "task_id", "project_id", "user_id", "log_date", "minutes", "hours", "is_billable",
        "billable_rate", "tag_ids", "is_oosoob", "edited_by_user_id", "synced_at")


def normalize_users(spark: SparkSession, folder: str) -> DataFrame:
    return Landing(spark, folder).users().select(
        "user_id", "first_name", "last_name", "full_name", "user_type", "company_id", "is_deleted",
        "user_cost", "user_rate", "synced_at")


def activity_field_options(spark: SparkSession, folder: str) -> DataFrame:
    return Landing(spark, folder).options()


def attach_task_activity(spark: SparkSession, folder: str) -> DataFrame:
    return Landing(spark, folder).activity()


def task_scope(spark: SparkSession, folder: str) -> DataFrame:
    return Landing(spark, folder).scope()


def task_scope_counts(spark: SparkSession, folder: str) -> DataFrame:
    lt = Landing(spark, folder)
    return normalize.task_scope_counts(lt.projects(), lt.rules)


def scope_and_dedupe_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """The tasks that a load of the landed pages keeps; how many it drops, and why, goes to the log."""
    clock = report_clock(spark, folder)
    require_utc(spark)
    extract = Extract(read_table(spark, folder, "raw_pages"), clock, staged=True)
    scope = normalize.task_scope(extract.projects())
    normalize.require_scope(scope)
    # The result reads this copy of the parsed items, so it stays.
    _, items = stage(spark, extract.tasks(), "task-items")
    kept, dropped = normalize.scope_and_dedupe_tasks(items, scope)
    LOG.warning("task items of the landed pages: %s", ", ".join(f"{n} {what}" for what, n in dropped.first().asDict().items()))
    return kept.select("task_id", "project_id", "activity", "is_deleted", "updated_at")


def _batches(spark: SparkSession, folder: str) -> list[Extract]:
    """The landed extracts of a folder, each by itself; there are few, one per landing not yet loaded."""
    pages, clock = read_table(spark, folder, "raw_pages"), report_clock(spark, folder)
    ids = [r[0] for r in pages.select("batch_id").distinct().orderBy("batch_id").collect()]
    return [Extract(pages.filter(F.col("batch_id") == b), clock) for b in ids]


def task_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Account for every task item of each landed extract: written, or why not."""
    require_utc(spark)
    found = []
    for extract in _batches(spark, folder):
        scope = normalize.task_scope(extract.projects())
        normalize.require_scope(scope)
        found.append(load_checks.task_load_summary(extract.tasks(), scope))
    return reduce(DataFrame.unionByName, found)


def required_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the columns that must carry a value do, in what a load of the landed pages would write."""
    lt = Landing(spark, folder)
    kept, _ = normalize.scope_and_dedupe_tasks(lt.tasks(), lt.scope())
    return load_checks.required_columns_check(
        {"projects": lt.projects(), "tasks": kept, "users": lt.users(), "timelogs": lt.timelogs()})


def explain_scope(spark: SparkSession, folder: str) -> DataFrame:
    lt = Landing(spark, folder)
    deleted = (F.coalesce(normalize.g("$.status") == "deleted", F.lit(False))
               | normalize.first_text("$.deletedAt").isNotNull())
    projects = lt.items("projects").filter(~deleted).select(
        normalize.g("$.id", "bigint").alias("project_id"), normalize.g("$.status").alias("status"),
        normalize.g("$.archivedAt").alias("archived_text"))
    tasks = normalize.normalize_tasks(lt.items("tasks"), lt.i.as_of).select("task_id", "project_id")
    return audits.explain_scope(projects, tasks, lt.scope(), lt.rules)


def audit_extract_repeats(spark: SparkSession, folder: str) -> DataFrame:
    require_utc(spark)
    pages = read_table(spark, folder, "raw_pages")
    return audits.audit_extract(landing.read_landed_items(pages, None, None), pages)


def resolution_stats(spark: SparkSession, folder: str) -> DataFrame:
    lt = Landing(spark, folder)
    return audits.resolution_stats(lt.items("projects"), lt.projects())


# ---------------------------------------------------------------- audits of the warehouse

def fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Fill rate of every stored time-entry column against a minimum of 1.0."""
    return audits.fill_rates(Inputs(spark, folder).wh.timelogs)


def removed_entries(spark: SparkSession, folder: str) -> DataFrame:
    lt = Landing(spark, folder)
    start, end = lt.window()
    return audits.removed_entries(lt.i.wh.timelogs, lt.timelogs(), lt.i.wh.projects, start, end, lt.rules)


def oosoob_tag_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    lt = Landing(spark, folder)
    start, end = lt.window()
    return audits.oosoob_tag_reconciliation(lt.timelogs_with_batch(), lt.pages, start, end)


def unresolved_users(spark: SparkSession, folder: str) -> DataFrame:
    w = Inputs(spark, folder).wh
    return audits.unresolved_users(w.timelogs, w.users)


def join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    w = Inputs(spark, folder).wh
    return audits.join_coverage(w.timelogs, w.projects, w.tasks)


def budget_setup_check(spark: SparkSession, folder: str) -> DataFrame:
    return audits.budget_setup(Inputs(spark, folder).wh.projects)


def validate_activity_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return audits.validate_lookup(Inputs(spark, folder).wh.activity_groups)


def unmapped_activities(spark: SparkSession, folder: str) -> DataFrame:
    lt = Landing(spark, folder)
    return audits.unmapped_activities(lt.options(), lt.i.wh.tasks, lt.i.wh.activity_groups)


def colour_drift(spark: SparkSession, folder: str) -> DataFrame:
    lt = Landing(spark, folder)
    return audits.colour_drift(lt.i.lookup, lt.options(), lt.rules)


# ---------------------------------------------------------------- history checks

def stored_duplicate_entries(spark: SparkSession, folder: str) -> DataFrame:
    return history.stored_duplicate_entries(Inputs(spark, folder).wh.timelogs)


def late_entries_needing_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return history.late_entries_needing_backfill(Inputs(spark, folder).wh.timelogs)


def approx_contributors_per_project(spark: SparkSession, folder: str) -> DataFrame:
    return history.approx_contributors_per_project(Inputs(spark, folder).wh.timelogs)


# ---------------------------------------------------------------- streams

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    run = new_run_dir(spark, name)
    return run, f"{run}/checkpoint"


def stream_landed_timelogs(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the folder's landed pages into a fresh change log and return the latest versions."""
    sink, ckpt = _stream_dirs(spark, "stream-timelogs")
    return landed.run_landed_timelogs(spark, table_path(folder, "raw_pages"), sink, ckpt)


def stream_user_daily_hours(spark: SparkSession, folder: str) -> DataFrame:
    return landed.user_daily_hours(stream_landed_timelogs(spark, folder))


# ---------------------------------------------------------------- extract review

def dry_run_extract_review(spark: SparkSession, folder: str) -> DataFrame:
    """One console report over a landed extract, writing nothing.

    Rows of (section, item, measure, value): the scope profile, the page
    repeat audit and the project name resolution, each reduced to text
    cells so the three fit one table. Print it with ``show(truncate=False)``.
    """
    def cells(df: DataFrame, section: str, keys: list[str]) -> DataFrame:
        measures = [c for c in df.columns if c not in keys]
        item = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])
        stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("string").alias("value"))
                                      for m in measures]))
        return df.select(F.lit(section).alias("section"), item.alias("item"), stacked.alias("s")).select(
            "section", "item", "s.measure", "s.value")

    scope = cells(explain_scope(spark, folder), "scope", ["section", "value"])
    repeats = cells(audit_extract_repeats(spark, folder), "page_repeats", ["batch_id", "entity"])
    names = cells(resolution_stats(spark, folder), "name_resolution", ["batch_id"])
    return scope.unionByName(repeats).unionByName(names)
