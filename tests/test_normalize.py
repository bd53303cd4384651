import datetime as dt

from hourglass.operators import normalize
from hourglass.sources import landing
from tests.builders import PAGES, T0, page, rows

AS_OF = T0


def items(spark, entity, pages_, extract="full"):
    return landing.read_landed_items(rows(spark, PAGES, pages_), entity, extract)


def test_read_items_case_insensitive_member_and_bad_pages(spark):
    ps = [page("companies", {"Companies": [{"id": 1, "name": "a"}, {"id": 2}]}),
          page("companies", "not json {", page_no=2),
          page("projectcategories", {"projectCategories": [{"id": 5}]})]
    got = items(spark, None, ps, None).select("entity", "position", "item").collect()
    assert sorted((r.entity, r.position) for r in got) == [("companies", 0), ("companies", 1), ("projectcategories", 0)]


def test_merge_sideloads_object_and_list_latest_page_wins(spark):
    ps = [page("tasks", {"tasks": [], "included": {"customfieldTasks": {"7": {"id": 7, "value": "old"}}}}, page_no=1),
          page("tasks", {"tasks": [], "included": {"customfieldTasks": [{"id": 7, "value": "new"}, {"id": 8, "value": "x"}]}},
               page_no=2),
          page("tasks", {"tasks": [], "included": {"customfieldTasks": {}}}, page_no=3),
          page("tasks", {"tasks": []}, page_no=4)]
    got = {r.id: r.value for r in landing.merge_sideloads(rows(spark, PAGES, ps), "customfieldTasks").collect()}
    assert set(got) == {7, 8} and '"new"' in got[7]


def test_current_budget_active_then_start_then_arrival(spark):
    b = [{"id": 1, "projectId": 10, "status": "ACTIVE", "startDate": "2025-01-01", "type": "FINANCIAL", "capacity": 150000},
         {"id": 2, "project": {"id": 10}, "status": "CLOSED", "startDate": "2026-06-01", "type": "FINANCIAL", "capacity": 1},
         {"id": 3, "projectId": 20, "status": "ACTIVE", "startDate": "2026-01-01", "type": "FINANCIAL", "capacity": "15000"},
         {"id": 4, "projectId": 20, "status": "ACTIVE", "startDate": "2026-02-01", "type": "FINANCIAL", "capacity": "abc"},
         {"id": 5, "projectId": 30, "status": "ACTIVE", "type": "TIME", "capacity": 600, "capacityUsed": 60},
         {"id": 6, "status": "ACTIVE", "capacity": 1},
         {"id": 7, "projectId": 0, "project": {"id": 40}, "status": "ACTIVE", "capacity": 0}]
    got = {r.project_id: (r.budget_id, r.capacity, r.budget_type)
           for r in normalize.current_budget(items(spark, "budgets", [page("budgets", {"budgets": b})])).collect()}
    assert got == {10: (1, 1500.0, "FINANCIAL"), 20: (4, None, "FINANCIAL"), 30: (5, None, "TIME"), 40: (7, 0.0, None)}


def test_normalize_projects_names_budget_and_deleted(spark):
    ps = [page("projects", {"projects": [
        {"id": 1, "status": "active", "categoryId": 0, "category": {"id": 3}, "companyId": 9, "startDate": "20250101",
         "endAt": "2026-03-31T00:00:00Z", "archivedAt": "0001-01-01T00:00:00Z"},
        {"id": 2, "status": "deleted"}, {"id": 3, "status": "active", "deletedAt": "2026-01-01"},
        {"id": 4, "status": "active", "deletedAt": ""}]}),
        page("projectcategories", {"projectcategories": [{"id": 3, "name": "Monthly Close"}]}),
        page("companies", {"companies": [{"id": 9, "name": "Acme"}]}),
        page("budgets", {"budgets": [{"id": 1, "projectId": 1, "status": "ACTIVE", "type": "FINANCIAL",
                                       "capacity": 100000, "capacityUsed": 150000}]})]
    df = rows(spark, PAGES, ps)
    out = normalize.normalize_projects(*(landing.read_landed_items(df, e) for e in
                                         ("projects", "projectcategories", "companies", "budgets")), AS_OF)
    # The year-1 archive sentinel is kept as given; Python datetimes cannot hold it, so it is checked in Spark.
    assert out.filter("project_id = 1 AND year(archived_at) = 1").count() == 1
    got = {r.project_id: r for r in out.drop("archived_at").collect()}
    assert set(got) == {1, 4}
    p = got[1]
    assert (p.category_id, p.category_name, p.client_name) == (3, "Monthly Close", "Acme")
    assert (p.start_date, p.end_date) == (dt.date(2025, 1, 1), dt.date(2026, 3, 31))
    assert (p.budget_capacity, p.budget_used, p.budget_left) == (1000.0, 1500.0, -500.0)
    assert p.web_link.endswith("/app/projects/1/tasks/list")
    scope = {r.project_id: (r.bucket, r.in_scope) for r in normalize.task_scope(out).collect()}
    assert scope[1] == ("never_archived_active", True)


def test_normalize_tasks_fallbacks_and_deleted_kept(spark):
    t = [{"id": 1, "tasklist": {"id": 5, "meta": {"projectId": 0, "name": "L"}}, "projectId": 7, "parentTaskId": 0,
          "sequence": {"id": 9}},
         {"id": 2, "project": {"id": 8}, "deletedAt": "2026-01-01T00:00:00Z", "assigneeUserIds": [3, 3]}]
    got = {r.task_id: r for r in normalize.normalize_tasks(items(spark, "tasks", [page("tasks", {"tasks": t})]), AS_OF).collect()}
    assert (got[1].project_id, got[1].tasklist_id, got[1].parent_task_id, got[1].sequence_id) == (7, 5, None, 9)
    assert got[1].assignee_user_ids == [] and got[1].tag_ids == [] and got[1].is_deleted is False
    assert got[2].is_deleted is True and got[2].assignee_user_ids == [3, 3] and got[2].project_id == 8


def test_normalize_timelogs_hours_billable_tags_editor(spark):
    t = [{"id": 1, "timeLogged": "2026-11-09T23:30:00-05:00", "minutes": 90, "isBillable": None, "billable": True,
          "tagIds": ["5500001", 3, 3], "updatedBy": {"id": 44}},
         {"id": 2, "timeLogged": "2026-11-10T01:00:00Z", "minutes": 60, "isBillable": False, "billable": True,
          "tags": [{"id": 2}, {"id": 1}], "editedByUserId": 0, "updatedBy": 5},
         {"id": 3, "timeLogged": "2026-11-10T01:00:00Z", "minutes": 5, "deleted": True},
         {"id": 4, "timeLogged": "2026-11-10T01:00:00Z", "minutes": 5, "billableRate": "175"}]
    got = {r.timelog_id: r for r in normalize.normalize_timelogs(items(spark, "timelogs", [page("timelogs", {"timelogs": t})]), AS_OF).collect()}
    assert set(got) == {1, 2, 4}
    assert (got[1].log_date, got[1].hours, got[1].is_billable) == (dt.date(2026, 11, 9), 1.5, True)
    assert (got[1].tag_ids, got[1].is_oosoob, got[1].edited_by_user_id) == ([3, 5500001], True, 44)
    assert (got[2].is_billable, got[2].tag_ids, got[2].edited_by_user_id) == (False, [1, 2], None)
    assert got[4].tag_ids == [] and got[4].is_oosoob is False and got[4].billable_rate == 175.0


def test_normalize_users_names_and_cents(spark):
    p = [{"id": 1, "firstName": " Ann\t", "lastName": None, "userRate": "25000", "userCost": "x", "deleted": True},
         {"id": 2, "firstName": "", "lastName": "  "}, {"id": 3, "firstName": "Bo", "lastName": "Li", "company": {"id": 7}}]
    got = {r.user_id: r for r in normalize.normalize_users(items(spark, "people", [page("people", {"people": p})]), AS_OF).collect()}
    assert (got[1].full_name, got[1].user_rate, got[1].user_cost, got[1].is_deleted) == ("Ann", 250.0, None, True)
    assert got[2].full_name is None and (got[3].full_name, got[3].company_id) == ("Bo Li", 7)


def test_field_options_first_match_and_shapes(spark):
    f = [{"id": 1, "name": "Tier", "options": [{"id": 1, "value": "A"}]},
         {"id": 2, "name": " activity ", "options": {"choices": [{"id": 100, "value": "X", "label": "ADVISORY", "color": "#BBA1FF"},
                                                                 {"value": "BOOK"}]}},
         {"id": 3, "name": "Activity", "options": [{"id": 9, "value": "later"}]}]
    got = sorted((r.option_key, r.label, r.color) for r in
                 normalize.field_options(items(spark, "customfields", [page("customfields", {"customfields": f})]), "Activity").collect())
    assert got == [("100", "ADVISORY", "#BBA1FF"), ("BOOK", "BOOK", None)]


def test_attach_activity_prefers_sideload_even_empty(spark):
    fields = [page("customfields", {"customfields": [{"id": 2, "name": "Activity",
                                                      "options": [{"id": 100, "label": "ADVISORY"}]}]})]
    tp = [page("tasks", {"tasks": [{"id": 1}, {"id": 2}], "included": {"customfieldTasks": {
              "50": {"customfieldId": 2, "taskId": 1, "value": 100},
              "51": {"customfield": {"id": 2}, "taskId": 2, "value": {"label": "PAYROLL RUN"}},
              "52": {"customfieldId": 3, "taskId": 2, "value": "other field"}}}}, page_no=1),
          page("tasks", {"tasks": [{"id": 3}], "included": {"customfieldTasks": {}}}, page_no=2),
          page("tasks", {"tasks": [{"id": 1}], "included": {"customfieldTasks": [
              {"customfieldId": 2, "taskId": 1, "value": "free text"}]}}, page_no=3)]
    df = rows(spark, PAGES, fields + tp)
    from hourglass.plans.jobs import Extract

    got = {r.task_id: r.activity for r in Extract(df, AS_OF).activity().collect()}
    assert got == {1: "free text", 2: "PAYROLL RUN", 3: None}


def test_scope_truth_table_and_dedupe_counts(spark):
    def proj(i, status, archived):
        return {"id": i, "status": status, "archivedAt": archived}

    ps = [page("projects", {"projects": [
        proj(1, "active", None), proj(2, "inactive", "2026-03-01T00:00:00Z"), proj(3, "active", "2026-01-01T00:00:00Z"),
        proj(4, " ACTIVE ", "0001-01-01T00:00:00Z"), proj(5, "inactive", None), proj(6, "active", "2025-12-31T00:00:00Z"),
        proj(7, None, None), proj(8, "active", "garbage")]})]
    df = rows(spark, PAGES, ps)
    projects = normalize.normalize_projects(*(landing.read_landed_items(df, e) for e in
                                              ("projects", "projectcategories", "companies", "budgets")), AS_OF)
    scope = {r.project_id: r.in_scope for r in normalize.task_scope(projects).collect()}
    assert scope == {1: True, 2: True, 3: True, 4: True, 5: False, 6: False, 7: False, 8: True}
    tp = [page("tasks", {"tasks": [{"id": 1, "projectId": 1}, {"id": 2}, {"id": 3, "projectId": 5},
                                   {"id": 1, "projectId": 1, "deletedAt": "x"}]})]
    tasks = normalize.normalize_tasks(landing.read_landed_items(rows(spark, PAGES, tp), "tasks"), AS_OF)
    kept, counts = normalize.scope_and_dedupe_tasks(tasks, normalize.task_scope(projects))
    assert [(r.task_id, r.is_deleted) for r in kept.collect()] == [(1, True)]
    c = counts.first()
    assert (c.dropped_no_project, c.dropped_out_of_scope, c.duplicates_removed, c.deleted_kept) == (1, 1, 1, 1)
