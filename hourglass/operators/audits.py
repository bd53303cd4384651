"""Data-quality audits of the warehouse and of landed extracts.

Audits report; only the lookup validation blocks a load. Each audit is one
or two aggregates whose small result is all that leaves the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from hourglass.functions import before_month, dimension_join, on_or_after_month, one_per_key, strip_ws
from hourglass.rules import DEFAULT_RULES, Rules
from hourglass.sources.landing import envelope, page_meta_count
from hourglass.sources.lookup import LOOKUP_COLUMNS, trimmed_lookup_cells


def _populated(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, StringType):
        return c.isNotNull() & (strip_ws(c) != "")
    if isinstance(dtype, ArrayType):
        return c.isNotNull() & (F.size(c) > 0)
    return c.isNotNull()


def fill_rates(df: DataFrame, columns: list[str] | None = None, minimum: float | dict = 1.0) -> DataFrame:
    """Populated fraction per column, and whether it is under the minimum.

    NULL, text that is empty after trimming all white space and empty arrays
    are missing; 0 and false are populated. The rate is rounded to 4 places,
    but the minimum is tested on exact counts. One aggregate computes every
    column; a table with no rows gives no rows.
    """
    cols = list(columns or df.columns)
    agg = df.agg(F.count(F.lit(1)).alias("_total"), *[F.count_if(_populated(df, c)).alias(f"_p{i}") for i, c in enumerate(cols)])
    stacked = agg.select("_total", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_p{i}").alias("populated")) for i, c in enumerate(cols)
    ])).alias("s"))
    mins = minimum if isinstance(minimum, dict) else {c: minimum for c in cols}
    min_col = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(float(mins.get(c, 1.0))))])
    out = stacked.select(F.col("s.column_name").alias("column_name"), F.col("s.populated").alias("populated"),
                         F.col("_total").alias("total")).filter(F.col("total") > 0)
    return out.select(
        "column_name", "populated", "total",
        F.round(F.col("populated") / F.col("total"), 4).alias("fill_rate"),
        (F.col("populated").cast("double") < min_col[F.col("column_name")] * F.col("total")).alias("below_minimum"),
    )


def removed_entries(stored: DataFrame, incoming: DataFrame, projects: DataFrame, start: dt.date, end: dt.date,
                    rules: Rules = DEFAULT_RULES, top: int = 10) -> DataFrame:
    """Stored entries of a window that the new extract lacks, before the window is replaced.

    A summary row (rank 0) gives the removed and archived counts and the
    warning; then up to ``top`` projects by removed count, ties by the
    project id compared as text.
    """
    s = before_month(on_or_after_month(stored, start), end).select("timelog_id", "project_id")
    inc = incoming.select(F.col("timelog_id").alias("i_id")).distinct()
    ids = s.select("timelog_id").distinct()
    removed_rows = s.join(inc, s["timelog_id"] == inc["i_id"], "left_anti")
    p = one_per_key(projects, "project_id", ["archived_at"]).select(F.col("project_id").alias("p_id"), "archived_at")
    r = removed_rows.join(p, removed_rows["project_id"] == p["p_id"], "left")
    per_id = r.groupBy("timelog_id").agg(F.max(F.col("archived_at").isNotNull()).alias("archived"),
                                         F.min("project_id").alias("project_id"))
    summary_counts = per_id.agg(F.count(F.lit(1)).alias("removed"), F.count_if("archived").alias("removed_archived"))
    stored_total = ids.agg(F.count(F.lit(1)).alias("stored_total"))
    summary = summary_counts.unionByName(stored_total, allowMissingColumns=True).agg(
        F.max("removed").alias("removed"), F.max("removed_archived").alias("removed_archived"),
        F.max("stored_total").alias("stored_total"))
    warn = (F.col("removed_archived") > 0) | (F.col("removed") > F.lit(rules.removal_warn_ratio) * F.col("stored_total"))
    summary = summary.select(F.lit(0).alias("rank"), F.lit(None).cast("bigint").alias("project_id"),
                             "removed", "removed_archived", "stored_total", F.coalesce(warn, F.lit(False)).alias("warn"))
    by_project = per_id.groupBy("project_id").agg(F.count(F.lit(1)).alias("removed"))
    ranked = by_project.orderBy(F.col("removed").desc(), F.col("project_id").cast("string").asc_nulls_last()).limit(top)
    w = Window.orderBy(F.col("removed").desc(), F.col("project_id").cast("string").asc_nulls_last())
    ranked = ranked.select(F.row_number().over(w).alias("rank"), "project_id", "removed",
                           F.lit(None).cast("bigint").alias("removed_archived"),
                           F.lit(None).cast("bigint").alias("stored_total"), F.lit(None).cast("boolean").alias("warn"))
    return summary.unionByName(ranked)


def oosoob_tag_reconciliation(incoming: DataFrame, raw_pages: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Flagged entries loaded in a window against the source's own count of them, per batch.

    The source count is ``meta.page.count`` of the batch's out-of-scope page;
    a batch without one is 'unknown', never a mismatch.
    """
    in_win = (F.col("log_date") >= F.lit(start)) & (F.col("log_date") < F.lit(end))
    loaded = incoming.filter(in_win & F.col("is_oosoob")).groupBy("batch_id").agg(
        F.countDistinct("timelog_id").alias("loaded_flagged"))
    counts = page_meta_count(raw_pages.filter((F.col("entity") == "timelogs") & (F.col("extract") == "oosoob")))
    src = counts.groupBy("batch_id").agg(F.max("count").alias("source_count"))
    batches = raw_pages.filter(F.col("entity") == "timelogs").select("batch_id").distinct()
    j = batches.join(loaded, "batch_id", "left").join(src, "batch_id", "left")
    lf = F.coalesce(F.col("loaded_flagged"), F.lit(0)).cast("bigint")
    status = F.when(F.col("source_count").isNull(), "unknown").when(lf == F.col("source_count"), "match").otherwise("mismatch")
    return j.select("batch_id", lf.alias("loaded_flagged"), "source_count", status.alias("status"))


def unresolved_users(timelogs: DataFrame, users: DataFrame) -> DataFrame:
    """User ids on entries with no user row (NULL is one group), most hours first."""
    u = users.select(F.col("user_id").alias("u_id")).distinct()
    miss = timelogs.join(u, timelogs["user_id"] == u["u_id"], "left_anti")
    g = miss.groupBy("user_id").agg(F.count(F.lit(1)).alias("entries"), F.round(F.sum("hours"), 1).alias("hours"),
                                    F.max("log_date").alias("last_log_date"))
    return g.orderBy(F.col("hours").desc_nulls_last(), F.col("user_id").asc_nulls_last())


def join_coverage(timelogs: DataFrame, projects: DataFrame, tasks: DataFrame, top: int = 10) -> DataFrame:
    """Entries and hours whose project is missing, whose task is missing or that have no task.

    Then the ``top`` projects by missing-task entries (ties by project id,
    NULL last). The key sides are reduced to distinct ids before the joins.
    """
    p = projects.select(F.col("project_id").alias("p_id")).distinct()
    t = tasks.select(F.col("task_id").alias("t_id")).distinct()
    tl = timelogs.select("timelog_id", "project_id", "task_id", "hours")
    j = dimension_join(tl, p, "project_id", "p_id", ["timelog_id", "hours"])
    j = dimension_join(j, t, "task_id", "t_id", ["timelog_id", "hours"], keys_of=tl)
    j = j.select("project_id", "hours",
                 F.col("p_id").isNull().alias("missing_project"),
                 (F.col("task_id").isNotNull() & F.col("t_id").isNull()).alias("missing_task"),
                 F.col("task_id").isNull().alias("no_task"))
    classes = ("missing_project", "missing_task", "no_task")
    one = j.agg(*[F.count_if(c).alias(f"{c}_n") for c in classes],
                *[F.sum(F.when(F.col(c), F.col("hours"))).alias(f"{c}_h") for c in classes])
    rows = one.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("class"), F.col(f"{c}_n").alias("entries"), F.col(f"{c}_h").alias("hours"))
        for c in classes])).alias("s"))
    summary = rows.select(F.col("s.class").alias("class"), F.lit(0).alias("rank"),
                          F.lit(None).cast("bigint").alias("project_id"), F.col("s.entries").alias("entries"),
                          F.coalesce(F.col("s.hours"), F.lit(0.0)).alias("hours"))
    per = j.filter("missing_task").groupBy("project_id").agg(F.count(F.lit(1)).alias("entries"),
                                                             F.sum("hours").alias("hours"))
    order = [F.col("entries").desc(), F.col("project_id").asc_nulls_last()]
    best = per.orderBy(*order).limit(top)
    best = best.select(F.lit("top_missing_task").alias("class"), F.row_number().over(Window.orderBy(*order)).alias("rank"),
                       "project_id", "entries", "hours")
    return summary.unionByName(best)


def budget_setup(projects: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Budget setup findings: budget-category projects with and without a dollar target, budgets
    outside the category (unarchived projects), and clients with several budget projects (all projects)."""
    p = one_per_key(projects, "project_id", ["client_name", "category_name", "budget_type", "budget_capacity",
                                              "archived_at"])
    in_cat = F.coalesce(F.col("category_name") == rules.budget_category, F.lit(False))
    money = F.coalesce((F.col("budget_type") == rules.budget_type) & (F.col("budget_capacity") > 0), F.lit(False))
    live = p.filter(F.col("archived_at").isNull())
    finding = (F.when(in_cat & money, "with_target").when(in_cat, "without_target")
               .when(money, "outside_category"))
    per_project = live.select(finding.alias("finding"), "project_id", "client_name").filter(F.col("finding").isNotNull())
    per_project = per_project.withColumn("project_ids", F.lit(None).cast("array<bigint>"))
    multi = (p.filter(in_cat & money & F.col("client_name").isNotNull())
             .groupBy("client_name").agg(F.sort_array(F.collect_list("project_id")).alias("project_ids"))
             .filter(F.size("project_ids") >= 2))
    multi = multi.select(F.lit("multiple_per_client").alias("finding"), F.lit(None).cast("bigint").alias("project_id"),
                         "client_name", "project_ids")
    return per_project.unionByName(multi)


def validate_lookup(cells: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every violation in the activity lookup, not only the first. Clean input gives no rows."""
    spark = cells.sparkSession
    schema = "rule string, activity string, detail string"
    if tuple(cells.columns) != LOOKUP_COLUMNS:
        return spark.createDataFrame([("bad_header", None, f"header is {list(cells.columns)}")], schema)
    t = trimmed_lookup_cells(cells)

    def blank(c):
        return F.col(c).isNull() | (F.col(c) == "")

    out = []
    out.append(t.agg(F.count(F.lit(1)).alias("n")).filter("n = 0").select(
        F.lit("no_rows").alias("rule"), F.lit(None).cast("string").alias("activity"), F.lit("the lookup has no rows").alias("detail")))
    for c in LOOKUP_COLUMNS:
        out.append(t.filter(blank(c)).select(F.lit("blank").alias("rule"), "activity", F.lit(f"{c} is blank").alias("detail")))
    for c in ("ag_sort", "activity_sort"):
        out.append(t.filter(~blank(c) & F.col(c).try_cast("bigint").isNull()).select(
            F.lit("not_integer").alias("rule"), "activity", F.concat(F.lit(f"{c} is "), F.col(c)).alias("detail")))
    out.append(t.filter(~blank("tw_color") & ~F.col("tw_color").isin(*rules.lookup_colours)).select(
        F.lit("bad_color").alias("rule"), "activity", F.concat(F.lit("tw_color is "), F.col("tw_color")).alias("detail")))
    dup = t.filter(~blank("activity")).groupBy("activity").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    out.append(dup.select(F.lit("duplicate_activity").alias("rule"), "activity",
                          F.concat(F.col("n").cast("string"), F.lit(" rows")).alias("detail")))
    ds = (t.filter(~blank("activity_sort")).groupBy("activity_group", "activity_sort")
          .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("activity")).alias("acts")).filter("n > 1"))
    out.append(ds.select(F.lit("duplicate_activity_sort").alias("rule"), F.lit(None).cast("string").alias("activity"),
                         F.concat(F.lit("group "), F.coalesce(F.col("activity_group"), F.lit("NULL")), F.lit(" sort "),
                                  F.col("activity_sort"), F.lit(": "), F.array_join("acts", ", ")).alias("detail")))
    gs = t.filter(~blank("activity_group") & ~blank("ag_sort"))
    many_sorts = gs.groupBy("activity_group").agg(F.sort_array(F.collect_set("ag_sort")).alias("v")).filter(F.size("v") > 1)
    out.append(many_sorts.select(F.lit("group_sort_mismatch").alias("rule"), F.lit(None).cast("string").alias("activity"),
                                 F.concat(F.lit("group "), F.col("activity_group"), F.lit(" has sorts "),
                                          F.array_join("v", ", ")).alias("detail")))
    many_groups = gs.groupBy("ag_sort").agg(F.sort_array(F.collect_set("activity_group")).alias("v")).filter(F.size("v") > 1)
    out.append(many_groups.select(F.lit("group_sort_mismatch").alias("rule"), F.lit(None).cast("string").alias("activity"),
                                  F.concat(F.lit("sort "), F.col("ag_sort"), F.lit(" has groups "),
                                           F.array_join("v", ", ")).alias("detail")))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res


def unmapped_activities(options: DataFrame, tasks: DataFrame, lookup_cells: DataFrame) -> DataFrame:
    """Activities offered by the source or used on tasks that the lookup lacks (exact text)."""
    offered = options.select(F.col("label").alias("activity"))
    used = tasks.select("activity")
    known = trimmed_lookup_cells(lookup_cells).select("activity")
    return offered.unionByName(used).filter(F.col("activity").isNotNull()).subtract(known)


def colour_drift(lookup: DataFrame, options: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Lookup activities whose colour differs from the colour the source shows for that option."""
    palette = F.create_map(*[x for hex_, name in rules.source_palette for x in (F.lit(hex_.lower()), F.lit(name))])
    o = options.filter(F.col("color").isNotNull() & (F.col("color") != "")).select(
        F.col("label").alias("o_label"),
        F.coalesce(palette[F.lower(F.col("color"))], F.col("color")).alias("source_color"))
    o = o.groupBy("o_label").agg(F.min("source_color").alias("source_color"))
    j = lookup.join(o, lookup["activity"] == o["o_label"], "inner")
    return j.filter(~F.col("source_color").eqNullSafe(F.col("tw_color"))).select(
        "activity", F.col("tw_color").alias("lookup_color"), "source_color")


def archive_bucket(text: Column, cutoff: dt.date) -> Column:
    """empty (NULL or blank), sentinel (before 1900 or unparseable), before_cutoff or after_cutoff."""
    d = F.try_to_date(F.substring(strip_ws(text), 1, 10))
    return (F.when(text.isNull() | (strip_ws(text) == ""), "empty")
            .when(d.isNull() | (d < F.lit(dt.date(1900, 1, 1))), "sentinel")
            .when(d < F.lit(cutoff), "before_cutoff").otherwise("after_cutoff"))


def explain_scope(projects: DataFrame, tasks: DataFrame, scope: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Archive-date profile, status × archive cross-tab and four candidate task scopes.

    ``projects`` has project_id, status and the archive date as landed text
    (``archived_text``); ``tasks`` has task_id and project_id. Each project
    contributes one row per section it falls in; tasks join on project.
    """
    bucket = archive_bucket(F.col("archived_text"), rules.archive_cutoff)
    p = projects.select("project_id", "status", bucket.alias("bucket"))
    p = p.join(scope.select(F.col("project_id").alias("s_id"), "in_scope"), p["project_id"] == F.col("s_id"), "left")
    active = F.coalesce(F.lower(strip_ws(F.col("status"))).isin(*rules.active_statuses), F.lit(False))
    not_archived = F.col("bucket").isin("empty", "sentinel")
    def entry(section, value):
        return F.struct(F.lit(section).alias("section"), value.alias("value"))

    entries = F.array(
        entry("archive", F.col("bucket")),
        entry("status_x_archive", F.concat(F.coalesce(F.col("status"), F.lit("NULL")), F.lit("|"), F.col("bucket"))),
        entry("scope", F.lit("all")),
        entry("scope", F.when(not_archived, F.lit("not_archived"))),
        entry("scope", F.when(active, F.lit("active_only"))),
        entry("scope", F.when(F.coalesce(F.col("in_scope"), F.lit(False)), F.lit("chosen"))),
    )
    rows = p.select("project_id", F.explode(entries).alias("e")).select(
        "project_id", F.col("e.section").alias("section"), F.col("e.value").alias("value")).filter("value IS NOT NULL")
    t = tasks.select(F.col("project_id").alias("t_project_id"), "task_id")
    j = rows.join(t, rows["project_id"] == t["t_project_id"], "left")
    return j.groupBy("section", "value").agg(F.countDistinct("project_id").alias("projects"),
                                             F.countDistinct("task_id").alias("tasks"))


def audit_extract(items: DataFrame, raw_pages: DataFrame) -> DataFrame:
    """Per batch and entity: item and id counts, ids repeated across pages, what the
    archived/deleted flag added over the narrow extract, and bodies that are not JSON."""
    ids = items.select("batch_id", "entity", "extract", "file_path",
                       F.try_variant_get(F.col("v"), "$.id", "bigint").alias("id"))
    full = ids.filter(F.col("extract") == "full")
    per_id = full.groupBy("batch_id", "entity", "id").agg(F.count(F.lit(1)).alias("n"),
                                                          F.countDistinct("file_path").alias("pages"))
    counts = per_id.groupBy("batch_id", "entity").agg(
        F.sum("n").alias("items"), F.count_if(F.col("id").isNotNull()).alias("distinct_ids"),
        F.count_if(F.col("pages") >= 2).alias("repeated_ids"))
    narrow = ids.filter(F.col("extract") == "narrow").select("batch_id", "entity", "id").distinct()
    has_narrow = raw_pages.filter(F.col("extract") == "narrow").select("batch_id", "entity").distinct().withColumn("has_narrow", F.lit(True))
    only = (per_id.select("batch_id", "entity", "id").filter("id IS NOT NULL")
            .join(narrow, ["batch_id", "entity", "id"], "left_anti")
            .groupBy("batch_id", "entity").agg(F.count(F.lit(1)).alias("only_n")))
    bad = (raw_pages.filter(F.col("extract") == "full")
           .groupBy("batch_id", "entity").agg(F.count_if(envelope(F.col("body")).isNull()).alias("bad_pages")))
    j = bad.join(counts, ["batch_id", "entity"], "left").join(has_narrow, ["batch_id", "entity"], "left").join(
        only, ["batch_id", "entity"], "left")
    only_in_full = F.when(F.col("has_narrow"), F.coalesce(F.col("only_n"), F.lit(0)).cast("bigint"))
    return j.select("batch_id", "entity", F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"),
                    F.coalesce(F.col("distinct_ids"), F.lit(0)).cast("bigint").alias("distinct_ids"),
                    F.coalesce(F.col("repeated_ids"), F.lit(0)).cast("bigint").alias("repeated_ids"),
                    only_in_full.alias("only_in_full"), (only_in_full == 0).alias("flag_warning"),
                    F.col("bad_pages").cast("bigint").alias("bad_pages"))


def resolution_stats(project_items: DataFrame, normalized: DataFrame) -> DataFrame:
    """Per batch: projects pulled and written, and how many carry and resolve client and category references."""
    pulled = project_items.groupBy("batch_id").agg(F.count(F.lit(1)).alias("pulled"))
    written = normalized.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("written"),
        F.count_if(F.col("company_id").isNotNull()).alias("with_client_ref"),
        F.count_if(F.col("client_name").isNotNull()).alias("client_resolved"),
        F.count_if(F.col("category_id").isNotNull()).alias("with_category_ref"),
        F.count_if(F.col("category_name").isNotNull()).alias("category_resolved"))
    j = pulled.join(written, "batch_id", "left")
    return j.select("batch_id", "pulled", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in (
        "written", "with_client_ref", "client_resolved", "with_category_ref", "category_resolved")])
