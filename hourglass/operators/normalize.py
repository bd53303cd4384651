"""Landed items to typed warehouse rows.

Items arrive from :func:`hourglass.sources.landing.read_landed_items` with a
VARIANT column ``v``. A field may be spelled several ways and hold a number,
a numeric text or an object reference, so every access is a ``try_variant_get``
with an explicit type. "``a`` or ``b``" below means the first of the
spellings that is present and not 0 or empty text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.functions import blank_to_null, strip_ws
from hourglass.rules import DEFAULT_RULES, Rules
from hourglass.sources.landing import ARRIVAL


def g(path: str, type_: str = "string", v: str = "v") -> Column:
    """One field of the item variant, cast to ``type_`` (NULL when absent or not castable)."""
    return F.try_variant_get(F.col(v), path, type_)


def first_id(*paths: str) -> Column:
    """The first id among the spellings that is present and not 0."""
    return F.coalesce(*[F.nullif(g(p, "bigint"), F.lit(0)) for p in paths])


def first_text(*paths: str) -> Column:
    """The first text among the spellings that is present and not empty."""
    return F.coalesce(*[F.nullif(g(p, "string"), F.lit("")) for p in paths])


def text_date(text: Column) -> Column:
    """An ISO date or timestamp text, or a compact yyyymmdd text, as a DATE."""
    return (F.when(text.rlike(r"^\d{8}$"), F.try_to_date(text, "yyyyMMdd"))
            .otherwise(F.try_to_date(F.substring(text, 1, 10))))


def text_ts(text: Column) -> Column:
    return F.try_to_timestamp(text)


def cents(path: str) -> Column:
    """A money field in cents (number or numeric text) as dollars; non-numeric gives NULL."""
    return F.try_divide(g(path, "double"), F.lit(100.0))


def id_array(path: str) -> Column:
    return F.coalesce(g(path, "array<bigint>"), F.array().cast("array<bigint>"))


def _stamp(as_of: dt.datetime) -> Column:
    return F.lit(as_of).cast("timestamp")


# ---------------------------------------------------------------- lookups from the extract

def names_by_id(items: DataFrame, prefix: str) -> DataFrame:
    """id → name from category or company items; a repeated id keeps its last arrival."""
    rows = items.select(g("$.id", "bigint").alias("id"), g("$.name").alias("name"), *ARRIVAL).filter("id IS NOT NULL")
    agg = rows.groupBy("batch_id", "id").agg(F.max_by("name", F.struct(*ARRIVAL)).alias("name"))
    return agg.select(F.col("batch_id").alias(f"{prefix}_batch_id"), F.col("id").alias(f"{prefix}_id"),
                      F.col("name").alias(f"{prefix}_name"))


def current_budget(budget_items: DataFrame, per_batch: bool = False) -> DataFrame:
    """One current budget per project: ACTIVE first, then the latest start text, then first arrival.

    With ``per_batch`` each landed batch has its own choice, for loads that join within a batch.

    Items with no project reference drop out. Amounts are cents converted to
    dollars; a TIME budget keeps its type but has NULL amounts.
    """
    b = budget_items.select(
        first_id("$.projectId", "$.project.id").alias("project_id"),
        g("$.id", "bigint").alias("budget_id"), g("$.type").alias("budget_type"), g("$.status").alias("status"),
        g("$.startDate").alias("start_date_text"),
        cents("$.capacity").alias("cap"), cents("$.capacityUsed").alias("used"), *ARRIVAL,
    ).filter(F.col("project_id").isNotNull())
    w = Window.partitionBy(*["batch_id"] * per_batch, "project_id").orderBy(
        F.coalesce(F.col("status") == "ACTIVE", F.lit(False)).desc(),
        F.coalesce(F.col("start_date_text"), F.lit("")).desc(),
        *[F.col(c).asc() for c in ARRIVAL],
    )
    top = b.withColumn("_r", F.row_number().over(w)).filter("_r = 1")
    money = F.coalesce(F.col("budget_type") != "TIME", F.lit(True))
    return top.select(
        "batch_id", "project_id", "budget_id", "budget_type",
        F.when(money, F.col("cap")).alias("capacity"), F.when(money, F.col("used")).alias("capacity_used"),
        "start_date_text",
    )


# ---------------------------------------------------------------- entities

PROJECT_COLUMNS = (
    "project_id", "name", "description", "status", "sub_status", "category_id", "category_name",
    "company_id", "client_name", "owner_id", "is_billable", "start_date", "end_date", "health",
    "budget_capacity", "budget_used", "budget_left", "tag_ids", "web_link", "created_at", "created_by",
    "updated_at", "updated_by", "completed_at", "completed_by", "archived_at", "synced_at", "budget_type",
)


def normalize_projects(project_items: DataFrame, category_items: DataFrame, company_items: DataFrame,
                       budget_items: DataFrame, as_of: dt.datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Typed project rows with category and client names and the current budget in dollars.

    Deleted items (status ``deleted`` or a set ``deletedAt``) drop out; repeated
    items stay repeated. ``archived_at`` is kept as given, sentinel included.
    """
    deleted = F.coalesce(g("$.status") == "deleted", F.lit(False)) | first_text("$.deletedAt").isNotNull()
    p = project_items.filter(~deleted).select(
        g("$.id", "bigint").alias("project_id"), g("$.name").alias("name"), g("$.description").alias("description"),
        g("$.status").alias("status"), g("$.subStatus").alias("sub_status"),
        first_id("$.categoryId", "$.category.id").alias("category_id"),
        first_id("$.companyId", "$.company.id").alias("company_id"),
        first_id("$.projectOwnerId", "$.ownerId").alias("owner_id"),
        g("$.isBillable", "boolean").alias("is_billable"),
        text_date(first_text("$.startAt", "$.startDate")).alias("start_date"),
        text_date(first_text("$.endAt", "$.endDate")).alias("end_date"),
        g("$.health").alias("health"), id_array("$.tagIds").alias("tag_ids"),
        text_ts(g("$.createdAt")).alias("created_at"), g("$.createdBy", "bigint").alias("created_by"),
        text_ts(g("$.updatedAt")).alias("updated_at"), g("$.updatedBy", "bigint").alias("updated_by"),
        text_ts(g("$.completedAt")).alias("completed_at"), g("$.completedBy", "bigint").alias("completed_by"),
        text_ts(g("$.archivedAt")).alias("archived_at"), *ARRIVAL,
    )
    cats = names_by_id(category_items, "c")
    cos = names_by_id(company_items, "k")
    bud = current_budget(budget_items, per_batch=True)
    bud = bud.select(*[F.col(c).alias(f"b_{c}") for c in bud.columns])
    j = (p.join(cats, (p["category_id"] == cats["c_id"]) & (p["batch_id"] == cats["c_batch_id"]), "left")
         .join(cos, (p["company_id"] == cos["k_id"]) & (p["batch_id"] == cos["k_batch_id"]), "left")
         .join(bud, (p["project_id"] == bud["b_project_id"]) & (p["batch_id"] == bud["b_batch_id"]), "left"))
    base = rules.app_base_url.rstrip("/")
    return j.select(
        "project_id", "name", "description", "status", "sub_status", "category_id",
        F.col("c_name").alias("category_name"), "company_id", F.col("k_name").alias("client_name"), "owner_id",
        "is_billable", "start_date", "end_date", "health",
        F.col("b_capacity").alias("budget_capacity"), F.col("b_capacity_used").alias("budget_used"),
        (F.col("b_capacity") - F.col("b_capacity_used")).alias("budget_left"),
        "tag_ids",
        F.concat(F.lit(f"{base}/app/projects/"), F.col("project_id").cast("string"), F.lit("/tasks/list")).alias("web_link"),
        "created_at", "created_by", "updated_at", "updated_by", "completed_at", "completed_by", "archived_at",
        _stamp(as_of).alias("synced_at"), F.col("b_budget_type").alias("budget_type"), *ARRIVAL,
    )


TASK_COLUMNS = (
    "task_id", "project_id", "tasklist_id", "tasklist_name", "parent_task_id", "sequence_id", "name",
    "description", "status", "priority", "progress_pct", "estimate_minutes", "start_date", "due_date",
    "assignee_user_ids", "tag_ids", "is_private", "is_archived", "activity", "web_link", "created_at",
    "created_by", "updated_at", "updated_by", "synced_at", "is_deleted",
)


def normalize_tasks(task_items: DataFrame, as_of: dt.datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Typed task rows; deleted tasks are kept and flagged, arrays default to empty.

    Arrival columns (batch_id, page, file_path, position) are carried for the
    last-arrival deduplication that follows.
    """
    base = rules.app_base_url.rstrip("/")
    tid = g("$.id", "bigint")
    return task_items.select(
        tid.alias("task_id"),
        first_id("$.tasklist.meta.projectId", "$.projectId", "$.project.id").alias("project_id"),
        first_id("$.tasklistId", "$.tasklist.id").alias("tasklist_id"),
        g("$.tasklist.meta.name").alias("tasklist_name"),
        F.nullif(g("$.parentTaskId", "bigint"), F.lit(0)).alias("parent_task_id"),
        first_id("$.sequenceId", "$.sequence.id").alias("sequence_id"),
        g("$.name").alias("name"), g("$.description").alias("description"), g("$.status").alias("status"),
        g("$.priority").alias("priority"), g("$.progress", "bigint").alias("progress_pct"),
        g("$.estimateMinutes", "bigint").alias("estimate_minutes"),
        text_date(first_text("$.startDate")).alias("start_date"), text_date(first_text("$.dueDate")).alias("due_date"),
        id_array("$.assigneeUserIds").alias("assignee_user_ids"), id_array("$.tagIds").alias("tag_ids"),
        F.coalesce(g("$.isPrivate", "boolean"), F.lit(False)).alias("is_private"),
        g("$.isArchived", "boolean").alias("is_archived"),
        F.lit(None).cast("string").alias("activity"),
        F.concat(F.lit(f"{base}/app/tasks/"), tid.cast("string")).alias("web_link"),
        text_ts(g("$.createdAt")).alias("created_at"),
        first_id("$.createdByUserId", "$.createdBy").alias("created_by"),
        text_ts(first_text("$.updatedAt", "$.dateUpdated")).alias("updated_at"),
        g("$.updatedBy", "bigint").alias("updated_by"),
        _stamp(as_of).alias("synced_at"),
        first_text("$.deletedAt").isNotNull().alias("is_deleted"),
        *ARRIVAL,
    )


TIMELOG_COLUMNS = (
    "timelog_id", "task_id", "project_id", "user_id", "logged_by_user_id", "log_date", "logged_at", "minutes",
    "hours", "is_billable", "billable_rate", "cost_rate", "description", "is_locked", "created_at", "updated_at",
    "synced_at", "tag_ids", "is_oosoob", "edited_by_user_id",
)


def timelog_fields(items: DataFrame, as_of: dt.datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Typed entry columns of every item, deleted ones included, with an ``is_deleted`` flag."""
    deleted = F.coalesce(g("$.deleted", "boolean"), F.lit(False)) | first_text("$.deletedAt").isNotNull()
    logged = g("$.timeLogged")
    minutes = g("$.minutes", "bigint")
    tags = F.coalesce(
        g("$.tagIds", "array<bigint>"),
        F.transform(g("$.tags", "array<struct<id:bigint>>"), lambda t: t["id"]),
        F.array().cast("array<bigint>"),
    )
    tags = F.array_sort(F.array_distinct(F.array_compact(tags)))
    editor = F.coalesce(g("$.editedByUserId", "bigint"), g("$.updatedBy", "bigint"), g("$.updatedBy.id", "bigint"))
    return items.select(
        g("$.id", "bigint").alias("timelog_id"),
        first_id("$.taskId", "$.task.id").alias("task_id"),
        first_id("$.projectId", "$.project.id").alias("project_id"),
        first_id("$.userId", "$.user.id").alias("user_id"),
        first_id("$.loggedByUserId", "$.loggedBy", "$.loggedBy.id").alias("logged_by_user_id"),
        F.try_to_date(F.substring(logged, 1, 10)).alias("log_date"),
        text_ts(logged).alias("logged_at"),
        minutes.alias("minutes"),
        F.round(minutes.cast("double") / 60.0, 4).alias("hours"),
        F.coalesce(g("$.isBillable", "boolean"), g("$.billable", "boolean")).alias("is_billable"),
        g("$.billableRate", "double").alias("billable_rate"),
        g("$.costRate", "double").alias("cost_rate"),
        g("$.description").alias("description"),
        g("$.isLocked", "boolean").alias("is_locked"),
        text_ts(first_text("$.createdAt", "$.dateCreated")).alias("created_at"),
        text_ts(first_text("$.updatedAt", "$.dateEdited")).alias("updated_at"),
        _stamp(as_of).alias("synced_at"),
        tags.alias("tag_ids"),
        F.array_contains(tags, F.lit(rules.oosoob_tag_id).cast("bigint")).alias("is_oosoob"),
        F.nullif(editor, F.lit(0)).alias("edited_by_user_id"),
        deleted.alias("is_deleted"),
        *[c for c in ("landed_at", *ARRIVAL) if c in items.columns],
    )


def normalize_timelogs(items: DataFrame, as_of: dt.datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Typed entry rows: deleted items drop out, hours are rounded to 4 places, tags sorted and distinct."""
    return timelog_fields(items, as_of, rules).filter(~F.col("is_deleted")).select(*TIMELOG_COLUMNS)


USER_COLUMNS = (
    "user_id", "first_name", "last_name", "full_name", "email", "title", "user_type", "is_admin", "company_id",
    "is_deleted", "last_login", "timezone", "user_cost", "user_rate", "created_at", "updated_at", "synced_at",
)


def normalize_users(people_items: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Typed user rows, former staff included; money from cents to dollars."""
    first, last = g("$.firstName"), g("$.lastName")
    full = blank_to_null(F.concat_ws(" ", F.nullif(strip_ws(first), F.lit("")), F.nullif(strip_ws(last), F.lit(""))))
    return people_items.select(
        g("$.id", "bigint").alias("user_id"), first.alias("first_name"), last.alias("last_name"),
        full.alias("full_name"), g("$.email").alias("email"), g("$.title").alias("title"),
        g("$.type").alias("user_type"),
        F.coalesce(g("$.isAdmin", "boolean"), g("$.administrator", "boolean")).alias("is_admin"),
        first_id("$.companyId", "$.company.id").alias("company_id"),
        g("$.deleted", "boolean").alias("is_deleted"),
        text_ts(g("$.lastLogin")).alias("last_login"), g("$.timezone").alias("timezone"),
        cents("$.userCost").alias("user_cost"), cents("$.userRate").alias("user_rate"),
        text_ts(g("$.createdAt")).alias("created_at"), text_ts(g("$.updatedAt")).alias("updated_at"),
        _stamp(as_of).alias("synced_at"), *ARRIVAL,
    )


# ---------------------------------------------------------------- custom fields and activity

def field_options(field_items: DataFrame, name: str) -> DataFrame:
    """Options of the first custom field whose trimmed name matches ``name`` ignoring case.

    Options are a list, or an object whose ``choices`` member is the list.
    Key is ``id`` else ``value`` (as text); label is ``label`` or ``name`` or
    ``value``; colour as given. No matching field gives no rows.
    """
    target = name.strip().lower()
    matches = field_items.filter(F.lower(strip_ws(g("$.name"))) == target)
    first = matches.agg(F.min_by("item", F.struct(*ARRIVAL)).alias("item")).filter(F.col("item").isNotNull())
    opts = F.from_json(F.col("item"), "struct<options:string>")["options"]
    listed = F.when(F.substring(F.ltrim(opts), 1, 1) == "[", opts).otherwise(
        F.from_json(opts, "struct<choices:string>")["choices"])
    rows = first.select(F.explode(F.from_json(listed, "array<string>")).alias("o")).select(
        F.try_parse_json("o").alias("v"))
    key = F.coalesce(g("$.id"), g("$.value"))
    label = F.coalesce(first_text("$.label"), first_text("$.name"), g("$.value"))
    return rows.select(key.alias("option_key"), label.alias("label"), g("$.color").alias("color")).filter(
        F.col("option_key").isNotNull())


def activity_field_id(field_items: DataFrame, name: str) -> DataFrame:
    """The id of the first custom field matching ``name`` (zero or one row)."""
    target = name.strip().lower()
    matches = field_items.filter(F.lower(strip_ws(g("$.name"))) == target)
    return matches.agg(F.min_by(g("$.id", "bigint"), F.struct(*ARRIVAL)).alias("field_id")).filter(
        F.col("field_id").isNotNull())


def _activity_values(entries: DataFrame, field: DataFrame, options: DataFrame) -> DataFrame:
    """Field-value entries (``v`` variant) of the activity field, resolved to labels."""
    e = entries.select(
        "*", F.coalesce(g("$.customfield.id", "bigint"), g("$.customfieldId", "bigint")).alias("cf_id"),
        F.coalesce(g("$.taskId", "bigint"), g("$.task.id", "bigint")).alias("value_task_id"),
    )
    e = e.join(F.broadcast(field), e["cf_id"] == field["field_id"], "inner").filter(F.col("value_task_id").isNotNull())
    val_obj = F.coalesce(first_text("$.value.label"), first_text("$.value.name"), g("$.value.value"))
    scalar = g("$.value")
    is_obj = F.coalesce(F.schema_of_variant(g("$.value", "variant")).startswith("OBJECT"), F.lit(False))
    opts = options.select(F.col("option_key").alias("o_key"), F.col("label").alias("o_label"))
    e = e.join(opts, scalar == opts["o_key"], "left")
    return e.select("*", F.when(is_obj, val_obj).otherwise(F.coalesce(F.col("o_label"), scalar)).alias("label"))


def attach_task_activity(task_items: DataFrame, sideload_entries: DataFrame, block_pages: DataFrame,
                         field_items: DataFrame, options: DataFrame, name: str,
                         per_task_entries: DataFrame | None = None) -> DataFrame:
    """Each task's activity label from custom-field values, preferring sideloads.

    A task seen on any page that carried the sideload block (even empty) takes
    its sideloaded value, the last arrival winning; other tasks take per-task
    values, the first winning. An unknown field leaves every activity NULL.
    ``sideload_entries`` has the arrival columns and ``v``; ``block_pages``
    has file_path, has_block.
    """
    field = activity_field_id(field_items, name)
    tasks = task_items.select(g("$.id", "bigint").alias("task_id"), "file_path")
    seen = tasks.join(block_pages, "file_path", "left").groupBy("task_id").agg(
        F.max(F.coalesce(F.col("has_block"), F.lit(False))).alias("sideloaded"))
    side = _activity_values(sideload_entries, field, options).groupBy(F.col("value_task_id").alias("s_task_id")).agg(
        F.max_by("label", F.struct(*ARRIVAL)).alias("side_label"))
    out = seen.join(side, seen["task_id"] == side["s_task_id"], "left")
    if per_task_entries is not None:
        per = _activity_values(per_task_entries, field, options).groupBy(F.col("value_task_id").alias("p_task_id")).agg(
            F.min_by("label", F.struct(*[c for c in ARRIVAL if c in per_task_entries.columns])).alias("per_label"))
        out = out.join(per, out["task_id"] == per["p_task_id"], "left")
        fallback = F.col("per_label")
    else:
        fallback = F.lit(None).cast("string")
    return out.select("task_id", F.when(F.col("sideloaded"), F.col("side_label")).otherwise(fallback).alias("activity"))


# ---------------------------------------------------------------- scope and deduplication

def archive_date(archived_at: Column) -> Column:
    """Archive date for scoping: NULL when absent, unparseable or before 1900 (the zero-time sentinel)."""
    d = F.to_date(archived_at)
    return F.when(d >= F.lit(dt.date(1900, 1, 1)), d)


def task_scope(projects: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Which projects' tasks load: archived on or after the cutoff, or never archived and active.

    Of several copies of a project the last arrival decides, or the latest update where arrival is not known.
    """
    d = archive_date(F.col("archived_at"))
    status = F.lower(strip_ws(F.col("status")))
    active = F.coalesce(status.isin(*rules.active_statuses), F.lit(False))
    cutoff = F.lit(rules.archive_cutoff)
    bucket = (F.when(d.isNotNull() & (d >= cutoff), "archived_after_cutoff")
              .when(d.isNotNull(), "archived_before_cutoff")
              .when(active, "never_archived_active").otherwise("never_archived_other"))
    order = [F.col(c) for c in (*ARRIVAL, "updated_at") if c in projects.columns]
    p = projects.select("project_id", bucket.alias("bucket"), F.struct(*order, bucket).alias("order"))
    p = p.groupBy("project_id").agg(F.max_by("bucket", "order").alias("bucket"))
    return p.withColumn("in_scope", F.col("bucket").isin("archived_after_cutoff", "never_archived_active"))


def task_scope_counts(projects: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Projects per scope bucket and normalised status, for the run summary."""
    scope = task_scope(projects, rules)
    st = projects.select("project_id", F.lower(strip_ws(F.col("status"))).alias("status"))
    j = st.join(scope, "project_id", "inner")
    return j.groupBy("bucket", "status").agg(F.countDistinct("project_id").alias("projects"),
                                             F.max("in_scope").alias("in_scope"))


def scope_and_dedupe_tasks(tasks: DataFrame, scope: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep tasks with a project in scope, one row per task, the last arrival winning.

    Returns the kept tasks and a one-row frame of counts: dropped for no
    project, dropped out of scope, duplicates removed and deleted tasks kept.
    One window over all rows ranks the kept copies of each task, and one
    aggregate over the same rows gives every count.
    """
    in_scope = scope.filter("in_scope").select(F.col("project_id").alias("s_project_id")).distinct()
    t = tasks.join(in_scope, tasks["project_id"] == F.col("s_project_id"), "left")
    has_project = F.col("project_id").isNotNull()
    kept = has_project & F.col("s_project_id").isNotNull()
    t = t.withColumn("_kept", kept)
    w = Window.partitionBy("task_id").orderBy(F.col("_kept").desc(), *[F.col(c).desc() for c in ARRIVAL])
    ranked = t.withColumn("_r", F.row_number().over(w))
    out = ranked.filter(F.col("_kept") & (F.col("_r") == 1)).drop("_r", "_kept", "s_project_id")
    counts = ranked.agg(
        F.count_if(~has_project).alias("dropped_no_project"),
        F.count_if(has_project & ~F.col("_kept")).alias("dropped_out_of_scope"),
        F.count_if(F.col("_kept") & (F.col("_r") > 1)).alias("duplicates_removed"),
        F.count_if(F.col("_kept") & (F.col("_r") == 1) & F.coalesce(F.col("is_deleted"), F.lit(False))).alias("deleted_kept"),
    )
    return out, counts


def require_scope(scope: DataFrame) -> int:
    """Count in-scope projects and fail when there are none: an empty scope would load no tasks."""
    n = scope.filter("in_scope").count()
    if n == 0:
        raise ValueError("task scope is empty: no project is in scope, so no tasks would load")
    return n
