"""Composed jobs: a full sync of one landed extract, a month backfill, and report publication.

Each stage is one lazy plan run by its write; only counts, statuses and
short audit lists reach the driver. A failed stage is recorded and the run
goes on with the stages that do not depend on it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import traceback
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hourglass.functions import local_date
from hourglass.operators import audits, clients, detail, exceptions, normalize, reports
from hourglass.operators.load_checks import required_columns_findings, required_counts, task_load_summary
from hourglass.plans.sinks import (
    Refused, load_lookup, months_between, replace_table, replace_window, stage, stage_pages, stored_table,
)
from hourglass.rules import DEFAULT_RULES, Rules
from hourglass.session import remove_own_folders, require_utc
from hourglass.sources import landing
from hourglass.sources.lookup import report_lookup
from hourglass.sources.warehouse import exists, read_table, table_path, unfinished_write

STAGE_SCHEMA = "stage string, status string, rows_written bigint, message string"


def _add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 + n, 12)
    return dt.date(y, m + 1, 1)


def sync_window(as_of: dt.datetime, rules: Rules = DEFAULT_RULES) -> tuple[dt.date, dt.date]:
    """Default reload window: first of the previous month to first of the next, in the sync zone."""
    from zoneinfo import ZoneInfo

    t = as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
    first = t.astimezone(ZoneInfo(rules.sync_zone)).date().replace(day=1)
    return _add_months(first, -1), _add_months(first, 1)


class Extract:
    """Normalised views of one landed batch.

    With ``staged`` set, the pages are first copied into small files. Each
    entity's pages are then parsed once into a staged Parquet copy of their
    items (and the task pages' sideload entries) as VARIANT values, which every
    later use reads: a sync parses each page body and item once, and a lost
    executor recomputes from the staged copy instead of the landing pages.
    """

    def __init__(self, pages: DataFrame, as_of: dt.datetime, rules: Rules = DEFAULT_RULES, staged: bool = False,
                 made: list[str] | None = None):
        self.landed = pages
        self.as_of = as_of
        self.rules = rules
        self.staged = staged
        self.made = made
        self._items: dict[tuple, DataFrame] = {}

    @cached_property
    def pages(self) -> DataFrame:
        return stage_pages(self.landed.sparkSession, self.landed, self.made) if self.staged else self.landed

    def items(self, entity: str, extract: str | None = "full") -> DataFrame:
        key = (entity, extract)
        if key not in self._items:
            items = landing.read_landed_items(self.pages, entity, extract)
            if self.staged:
                spark = self.pages.sparkSession
                # Only the options of custom fields are read from an item's text.
                kept = items if entity == "customfields" else items.drop("item")
                items = stage(spark, kept, f"items-{entity}", made=self.made)[1]
            self._items[key] = items
        return self._items[key]

    def projects(self) -> DataFrame:
        return normalize.normalize_projects(self.items("projects"), self.items("projectcategories"),
                                            self.items("companies"), self.items("budgets"), self.as_of, self.rules)

    def options(self) -> DataFrame:
        return normalize.field_options(self.items("customfields"), self.rules.activity_field_name)

    def sideload_entries(self, kind: str) -> DataFrame:
        key = ("sideload", kind)
        if key in self._items:
            return self._items[key]
        entries = self._sideload_entries(kind)
        if self.staged:
            spark = self.pages.sparkSession
            entries = stage(spark, entries, f"sideload-{kind}", made=self.made)[1]
        self._items[key] = entries
        return entries

    def _sideload_entries(self, kind: str) -> DataFrame:
        pages = self.pages.filter((F.col("entity") == "tasks") & (F.col("extract") == "full"))
        inc = pages.select("batch_id", "page", "file_path",
                           F.from_json(landing.envelope(F.col("body"))["included"], "map<string,string>")[kind].alias("b"))
        inc = inc.filter(F.col("b").isNotNull())
        obj = inc.filter(~landing.is_json_array(F.col("b"))).select(
            "batch_id", "page", "file_path", F.map_values(F.from_json("b", "map<string,string>")).alias("vals"))
        arr = inc.filter(landing.is_json_array(F.col("b"))).select(
            "batch_id", "page", "file_path", landing.json_array_texts(F.col("b")).alias("vals"))
        return obj.unionByName(arr).select("batch_id", "page", "file_path", F.posexplode("vals").alias("position", "x")).select(
            "batch_id", "page", "file_path", "position", F.try_parse_json("x").alias("v"))

    def activity(self) -> DataFrame:
        pages = self.pages.filter((F.col("entity") == "tasks") & (F.col("extract") == "full"))
        blocks = landing.sideload_presence(pages.select("file_path", "batch_id", "page", "body"), "customfieldTasks")
        blocks = blocks.select("file_path", "has_block")
        return normalize.attach_task_activity(self.items("tasks"), self.sideload_entries("customfieldTasks"), blocks,
                                              self.items("customfields"), self.options(), self.rules.activity_field_name)

    def tasks(self) -> DataFrame:
        t = normalize.normalize_tasks(self.items("tasks"), self.as_of, self.rules).drop("activity")
        act = self.activity().withColumnRenamed("task_id", "a_task_id")
        return t.join(act, t["task_id"] == act["a_task_id"], "left").drop("a_task_id")

    def users(self) -> DataFrame:
        return normalize.normalize_users(self.items("people"), self.as_of)

    def timelogs(self) -> DataFrame:
        """Entries of the full extract with their batch, deleted ones dropped."""
        f = normalize.timelog_fields(self.items("timelogs"), self.as_of, self.rules)
        return f.filter(~F.col("is_deleted"))


def pre_replace_audits(spark: SparkSession, warehouse: str, stored: DataFrame, incoming: DataFrame,
                       pages: DataFrame, start: dt.date, end: dt.date, rules: Rules = DEFAULT_RULES,
                       projects: DataFrame | None = None) -> dict:
    """Run the removed-entry and tag reconciliation audits of a window before it is replaced.

    ``incoming`` is the whole extract, so that an entry moved to another date does not count as
    removed. The source counts tagged entries over its own reload window only; for any other
    window its count is left out and the reconciliation says 'unknown'.
    ``projects`` gives archive status (default: the stored projects). Their
    small results are written under the warehouse, in a folder per window
    start month, and the removed-entry summary is returned.
    """
    label = f"{start.year:04d}-{start.month:02d}"
    if projects is None:
        projects = read_table(spark, warehouse, "projects")
    removed = audits.removed_entries(stored, incoming, projects, start, end, rules)
    removed.write.mode("overwrite").parquet(f"{table_path(warehouse, 'audit_removed_entries')}/window_start={label}")
    audits.oosoob_tag_reconciliation(incoming, pages, start, end).write.mode("overwrite").parquet(
        f"{table_path(warehouse, 'audit_oosoob_reconciliation')}/window_start={label}")
    got = spark.read.parquet(f"{table_path(warehouse, 'audit_removed_entries')}/window_start={label}")
    return got.filter("rank = 0").first().asDict()


def _message(e: Exception) -> str:
    return f"{type(e).__name__}: {e}"


def _run(stage_name: str, fn) -> tuple:
    """Run one stage; a failure is recorded as the stage's status and the run goes on."""
    try:
        rows = fn()
        return (stage_name, "ok", int(rows), None)
    except Exception as e:
        return (stage_name, "failed", None, _message(e))


def _written(status: DataFrame) -> int:
    r = status.first()
    if r["status"] not in ("written", "noop"):
        raise Refused(f"write refused: {r['reason'] if 'reason' in r.asDict() else r['status']}")
    return r["new_rows"] if "new_rows" in r.asDict() else r["rows_inserted"]


SYNC_STAGES = ("projects", "tasks", "users", "timelogs", "audit")


def full_sync(spark: SparkSession, pages: DataFrame, warehouse: str, as_of: dt.datetime,
              allow_shrink: bool = False, rules: Rules = DEFAULT_RULES,
              stages: tuple[str, ...] = SYNC_STAGES) -> DataFrame:
    """Load one landed extract: replace projects, tasks and users, replace the time-entry window, audit.

    Tasks are skipped when projects failed, since their scope comes from the
    new projects. The run succeeds only when all four load stages are ok.
    Every stage replaces whole tables or whole months from the same extract
    and clock, so rerunning after a stop part-way converges to the tables of
    one complete run. ``stages`` limits a run to some stages.

    The extract's projects are normalised and staged once, first; then the
    three independent loads (projects then tasks, users, the time-entry
    window) are submitted as concurrent Spark jobs from driver threads, and
    the audit runs once all have finished. How far the written rows fill their
    required columns is counted while they are staged, so that the audit describes
    exactly these rows without reading them again. Returns one row per stage:
    stage, status, rows_written, message.
    """
    require_utc(spark)
    made: list[str] = []
    ex = Extract(pages, as_of, rules, staged=True, made=made)
    start, end = sync_window(as_of, rules)
    result: dict[str, tuple] = {}
    filled: dict[str, dict[str, int]] = {}

    def staged_rows(name: str, rows: DataFrame, written=None) -> tuple[str, DataFrame]:
        """Stage the rows of a table and count how many of those to be written fill the required columns."""
        seen = Observation()
        folder, copy = stage(spark, rows.observe(seen, *required_counts(name, rows, written)), name, made=made)
        filled[name] = seen.get
        return folder, copy

    projects = None
    if "projects" in stages or "tasks" in stages:
        try:
            project_folder, projects = staged_rows("projects", ex.projects().select(*normalize.PROJECT_COLUMNS))
        except Exception as e:
            result["projects"] = ("projects", "failed", None, _message(e))

    def load_projects_and_tasks():
        if "projects" in stages and "projects" not in result:
            result["projects"] = _run("projects", lambda: _written(
                replace_table(spark, projects, warehouse, "projects", allow_shrink, rules, staged=project_folder)))
        if "tasks" not in stages:
            return
        if "projects" in stages and result["projects"][1] != "ok":
            result["tasks"] = ("tasks", "skipped", None, "projects failed")
            return

        def load_tasks():
            scope = normalize.task_scope(projects, rules)
            normalize.require_scope(scope)
            tasks = stage(spark, ex.tasks(), "task-items", made=made)[1]
            task_load_summary(tasks, scope).write.mode("overwrite").parquet(table_path(warehouse, "audit_task_load"))
            kept, _ = normalize.scope_and_dedupe_tasks(tasks, scope)
            folder, rows = staged_rows("tasks", kept.select(*normalize.TASK_COLUMNS))
            return _written(replace_table(spark, rows, warehouse, "tasks", allow_shrink, rules, staged=folder))

        result["tasks"] = _run("tasks", load_tasks) if projects is not None else (
            "tasks", "skipped", None, "projects failed")

    def load_users():
        def go():
            folder, rows = staged_rows("users", ex.users().select(*normalize.USER_COLUMNS))
            return _written(replace_table(spark, rows, warehouse, "users", allow_shrink, rules, staged=folder))

        result["users"] = _run("users", go)

    def load_timelogs():
        def go():
            inside = F.coalesce((F.col("log_date") >= F.lit(start)) & (F.col("log_date") < F.lit(end)), F.lit(False))
            folder, incoming = staged_rows("timelogs", ex.timelogs().select(*normalize.TIMELOG_COLUMNS, "batch_id"), inside)
            stored = stored_table(spark, warehouse, "timelogs")
            if stored is not None:
                try:
                    pre_replace_audits(spark, warehouse, stored, incoming, ex.pages, start, end, rules, projects)
                except Exception as e:  # an audit only reports; the load goes on without it
                    notes.append(f"audits before the reload not known: {_message(e)}")
            return _written(replace_window(spark, incoming.select(*normalize.TIMELOG_COLUMNS), warehouse, start, end,
                                           staged=folder))

        notes: list[str] = []
        row = _run("timelogs", go)
        result["timelogs"] = (*row[:3], "; ".join([*notes, *([row[3]] if row[3] else [])]) or None)

    work = [load_projects_and_tasks]
    if "users" in stages:
        work.append(load_users)
    if "timelogs" in stages:
        work.append(load_timelogs)
    with ThreadPoolExecutor(max_workers=len(work)) as pool:
        for f in [pool.submit(w) for w in work]:
            f.result()

    def audit():
        tl, u, p, t = (read_table(spark, warehouse, name) for name in ("timelogs", "users", "projects", "tasks"))
        audits.unresolved_users(tl, u).write.mode("overwrite").parquet(table_path(warehouse, "audit_unresolved_users"))
        audits.join_coverage(tl, p, t).write.mode("overwrite").parquet(table_path(warehouse, "audit_join_coverage"))
        return (spark.read.parquet(table_path(warehouse, "audit_unresolved_users")).count()
                + spark.read.parquet(table_path(warehouse, "audit_join_coverage")).count())

    if "audit" in stages:
        result["audit"] = _run("audit", audit)
        try:
            written = {name: filled[name] for name in SYNC_STAGES if name in filled and result[name][1] == "ok"}
            required_columns_findings(spark, written).write.mode("overwrite").parquet(
                table_path(warehouse, "audit_required_columns"))
        except Exception as e:  # findings warn and never stop a load
            result["audit"] = (*result["audit"][:3], f"required columns not checked: {_message(e)}")
    # A staged copy that a stopped write still needs stays.
    remove_own_folders(spark, [m for m in made if m not in _needed(spark, warehouse)])
    out = [result.get(s_, (s_, "skipped", None, "not run")) for s_ in SYNC_STAGES]
    return spark.createDataFrame(out, STAGE_SCHEMA)


def _needed(spark: SparkSession, warehouse: str) -> set[str]:
    """Staged copies that unfinished writes of the loaded tables are to be completed from."""
    notes = [unfinished_write(spark, warehouse, name) for name in ("projects", "tasks", "users", "timelogs")]
    return {note["folder"] for note in notes if note is not None}


MONTH_RE = re.compile(r"^(\d{4})-(0[1-9]|1[0-2])$")


def parse_months(months: list[str]) -> list[dt.date]:
    """Validate YYYY-MM strings, drop repeats and sort; any invalid one fails before a write."""
    bad = [m for m in months if not MONTH_RE.match(str(m).strip())]
    if bad:
        raise ValueError(f"invalid months: {bad}")
    return sorted({dt.date(int(m[:4]), int(m[5:7]), 1) for m in (s.strip() for s in months)})


BACKFILL_SCHEMA = "month string, status string, rows_deleted bigint, rows_inserted bigint, removed_ids bigint"


def backfill(spark: SparkSession, pages: DataFrame, warehouse: str, months: list[str], as_of: dt.datetime,
             rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Reload each listed month of time entries from landed pages, independently and idempotently.

    Before each replace the removed-entry and tag reconciliation audits run
    over that month; other months and tables are not touched. ``removed_ids`` is
    NULL where they failed. Coverage is audited once at the end.
    """
    wanted = parse_months(months)
    require_utc(spark)
    made: list[str] = []
    ex = Extract(pages, as_of, rules, staged=True, made=made)
    folder, incoming = stage(spark, ex.timelogs().select(*normalize.TIMELOG_COLUMNS, "batch_id"), "timelogs", made=made)
    uncounted = ex.pages.filter(F.col("extract") != "oosoob")
    out = []
    for m in wanted:
        end = _add_months(m, 1)
        in_month = (F.col("log_date") >= F.lit(m)) & (F.col("log_date") < F.lit(end))
        stored = stored_table(spark, warehouse, "timelogs")
        removed = None
        if stored is None:
            removed = 0
        else:
            try:
                removed = pre_replace_audits(spark, warehouse, stored, incoming, uncounted, m, end, rules)["removed"]
            except Exception:  # an audit only reports; the month is loaded without it
                traceback.print_exc()
        month = incoming.filter(in_month).select(*normalize.TIMELOG_COLUMNS)
        st = replace_window(spark, month, warehouse, m, end, staged=folder).first()
        status = "ok" if st["status"] in ("written", "noop") else "refused"
        out.append((f"{m.year:04d}-{m.month:02d}", status, st["rows_deleted"], st["rows_inserted"] if status == "ok" else 0,
                    removed))
    tl, p, t = (read_table(spark, warehouse, name) for name in ("timelogs", "projects", "tasks"))
    audits.join_coverage(tl, p, t).write.mode("overwrite").parquet(
        table_path(warehouse, "audit_join_coverage"))
    remove_own_folders(spark, made)
    return spark.createDataFrame(out, BACKFILL_SCHEMA)


REPORT_NAMES = (
    "exception_missing_activity_with_time", "exception_missing_activity_no_time", "exception_missing_estimate",
    "exception_billable_time_internal", "exception_long_time_entries", "exception_recurring_compliance",
    "user_minimums", "user_daily_billable_hours", "user_weekly_billable_grid", "timelog_detail",
    "exception_time_without_task", "task_review", "project_detail", "client_month",
    "client_activity_analysis", "user_daily_time_split", "data_freshness",
)

# Reports that read other reports, published first.
REPORT_INPUTS = {
    "user_weekly_billable_grid": ("user_minimums", "user_daily_billable_hours"),
    "exception_time_without_task": ("timelog_detail",),
    "client_month": ("timelog_detail",),
    "client_activity_analysis": ("timelog_detail", "client_month"),
    "user_daily_time_split": ("timelog_detail",),
}

PUBLISH_SCHEMA = "report string, status string, row_count bigint"

#: Metadata of a published report's first column: a digest of everything that the report was built from.
BUILT_FROM = "built_from"


def report_inputs(spark: SparkSession, warehouse: str, lookup: DataFrame, targets: DataFrame, today: dt.date,
                  rules: Rules = DEFAULT_RULES) -> str | None:
    """A digest of what the reports are built from, or None while a table waits for the end of a stopped write.

    Stored tables count by the names, sizes and times of their files, for which Spark reads no column; the lookup
    and the targets, which are small, by their rows.
    """
    tables = ("timelogs", "projects", "tasks", "users")
    if any(unfinished_write(spark, warehouse, name) for name in tables):
        return None
    files = ["_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"]
    parts = {name: read_table(spark, warehouse, name).select(F.xxhash64(*files).alias("h")) for name in tables}
    parts |= {name: df.select(F.xxhash64(*df.columns).alias("h")) for name, df in (("lookup", lookup), ("targets", targets))}
    rows = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("part"), "h") for name, df in parts.items()])
    sums = rows.groupBy("part").agg(F.count("*"), F.sum(F.col("h").cast("decimal(38,0)"))).collect()
    return hashlib.sha256(repr((sorted(map(tuple, sums)), today, rules)).encode()).hexdigest()


def built_from(spark: SparkSession, path: str) -> str | None:
    """The digest that a completely written report carries."""
    if not exists(spark, f"{path}/_SUCCESS"):
        return None
    return spark.read.parquet(path).schema[0].metadata.get(BUILT_FROM)


def publish_reports(spark: SparkSession, warehouse: str, lookup_cells: DataFrame, targets: DataFrame,
                    as_of: dt.datetime, rules: Rules = DEFAULT_RULES, workers: int = 4, rebuild: bool = False) -> DataFrame:
    """Validate and load the lookup, then publish the seventeen reports in dependency order.

    Each report is written under ``{warehouse}/reports/{name}.parquet`` and
    exposed as a temporary view of that name; reports that depend on others
    read the published Parquet, so their plans start from materialised,
    column-pruned input. Reports whose inputs are published run as
    concurrent Spark jobs (``workers`` at a time), in waves. One failure does
    not stop independent reports; a report whose input failed is skipped. An
    invalid lookup publishes nothing.

    A report is left as it is if the day, the rules and all tables are those it was built from, so a second run
    writes nothing and a run after a failure builds what is missing. ``rebuild`` builds all reports, as is
    needed once after an update of this library.
    """
    require_utc(spark)
    violations, loaded = load_lookup(spark, lookup_cells, warehouse, "activity_lookup", rules)
    if loaded is None:
        return spark.createDataFrame([(n, "failed", None) for n in REPORT_NAMES], PUBLISH_SCHEMA)
    lookup = report_lookup(loaded)

    def pub(name):
        return spark.read.parquet(f"{warehouse}/reports/{name}.parquet")

    tl, pj, tk, us = (read_table(spark, warehouse, name) for name in ("timelogs", "projects", "tasks", "users"))
    builders = {
        "exception_missing_activity_with_time": lambda: exceptions.missing_activity_with_time(tk, pj, us, tl, rules),
        "exception_missing_activity_no_time": lambda: exceptions.missing_activity_no_time(tk, pj, us, tl, rules),
        "exception_missing_estimate": lambda: exceptions.missing_estimate(tk, pj, us, tl, rules),
        "exception_billable_time_internal": lambda: exceptions.billable_time_internal_projects(tl, pj, tk, us, rules),
        "exception_long_time_entries": lambda: exceptions.long_time_entries(tl, pj, tk, us, rules),
        "exception_recurring_compliance": lambda: exceptions.recurring_compliance(tk, pj, us, tl, rules),
        "user_minimums": lambda: reports.user_minimums(us, targets),
        "user_daily_billable_hours": lambda: reports.user_daily_billable_hours(tl),
        "user_weekly_billable_grid": lambda: reports.user_weekly_billable_grid(
            pub("user_minimums"), pub("user_daily_billable_hours"), as_of, rules),
        "timelog_detail": lambda: detail.timelog_detail(tl, pj, tk, us, lookup, rules),
        "exception_time_without_task": lambda: exceptions.time_without_task_from_detail(pub("timelog_detail"), as_of, rules),
        "task_review": lambda: reports.task_review(tk, pj, tl, as_of, rules),
        "project_detail": lambda: reports.project_detail(pj, tk, us, tl, as_of, rules),
        "client_month": lambda: clients.client_month(detail.facts_from_detail(pub("timelog_detail")), pj, as_of, rules),
        "client_activity_analysis": lambda: clients.client_activity_analysis(
            detail.facts_from_detail(pub("timelog_detail")), pub("client_month"), lookup, as_of, rules),
        "user_daily_time_split": lambda: reports.user_daily_time_split(
            detail.facts_from_detail(pub("timelog_detail"), reports.TIME_SPLIT_KEYS), us, targets, rules),
        "data_freshness": lambda: reports.data_freshness(pj, tk, us, tl, as_of, rules),
    }
    inputs = report_inputs(spark, warehouse, lookup, targets, local_date(as_of, rules.report_zone), rules)
    status: dict[str, str] = {}
    counts: dict[str, int | None] = {}

    def publish(name: str) -> None:
        try:
            path = f"{warehouse}/reports/{name}.parquet"
            # The age of the data changes with every instant, the other reports with the day.
            stamp = f"{inputs} {as_of.isoformat()}" if name == "data_freshness" else str(inputs)
            if rebuild or inputs is None or built_from(spark, path) != stamp:
                report = builders[name]()
                report.withMetadata(report.columns[0], {BUILT_FROM: stamp}).write.mode("overwrite").parquet(path)
            df = spark.read.parquet(path)
            counts[name] = df.count()
            df.createOrReplaceTempView(name)
            status[name] = "ok"
        except Exception:
            status[name] = "failed"
            counts[name] = None
            traceback.print_exc()

    pending = list(REPORT_NAMES)
    with ThreadPoolExecutor(max_workers=workers) as pool:
        while pending:
            ready = [n for n in pending if all(d in status for d in REPORT_INPUTS.get(n, ()))]
            for n in ready:
                if any(status[d] != "ok" for d in REPORT_INPUTS.get(n, ())):
                    status[n], counts[n] = "skipped", None
            wave = [n for n in ready if n not in status]
            list(pool.map(publish, wave))
            pending = [n for n in pending if n not in status]
    out = [(n, status[n], counts[n]) for n in REPORT_NAMES]
    return spark.createDataFrame(out, PUBLISH_SCHEMA)


__all__ = ["full_sync", "backfill", "publish_reports", "parse_months", "sync_window", "months_between", "Extract"]
