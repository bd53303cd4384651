import datetime as dt

from hourglass.operators import audits
from tests.builders import LOOKUP, LOOKUP_CELLS, PROJECTS, TASKS, TIMELOGS, entry, project, rows, task


def test_fill_rates_counts_and_exact_minimum(spark):
    df = spark.createDataFrame([(1, "a", [1], 0, False), (None, " \t", [], 0, None), (2, None, None, None, True),
                                (4, "b", [2], 5, False)], "n bigint, s string, a array<bigint>, z bigint, f boolean")
    got = {r.column_name: (r.populated, r.total, r.fill_rate, r.below_minimum)
           for r in audits.fill_rates(df).collect()}
    assert got["n"] == (3, 4, 0.75, True) and got["s"] == (2, 4, 0.5, True) and got["a"] == (2, 4, 0.5, True)
    assert got["z"] == (3, 4, 0.75, True) and got["f"] == (3, 4, 0.75, True)
    empty = spark.createDataFrame([], "n bigint")
    assert audits.fill_rates(empty).count() == 0
    big = spark.range(20000).selectExpr("IF(id = 7, NULL, id) AS x")
    r = audits.fill_rates(big).first()
    assert r.fill_rate == 1.0 and r.below_minimum is True


def test_removed_entries_summary_and_ranking(spark):
    archived = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    projects = rows(spark, PROJECTS, [project(project_id=1), project(project_id=2, archived_at=archived)])
    d = dt.date(2026, 11, 5)
    stored = rows(spark, TIMELOGS, [entry(timelog_id=1, log_date=d), entry(timelog_id=2, log_date=d),
                                    entry(timelog_id=3, project_id=2, log_date=d),
                                    entry(timelog_id=9, log_date=dt.date(2026, 1, 5))])
    incoming = rows(spark, TIMELOGS, [entry(timelog_id=1, log_date=d), entry(timelog_id=4, log_date=d)])
    out = {r["rank"]: r for r in audits.removed_entries(stored, incoming, projects, dt.date(2026, 10, 1),
                                                        dt.date(2026, 12, 1)).collect()}
    s = out[0]
    assert (s.removed, s.removed_archived, s.stored_total, s.warn) == (2, 1, 3, True)
    assert {(out[1].project_id, out[1].removed), (out[2].project_id, out[2].removed)} == {(1, 1), (2, 1)}
    assert out[1].project_id == 1  # tie broken by the id as text


def test_removed_entries_warning_ratio(spark):
    projects = rows(spark, PROJECTS, [project(project_id=1)])
    d = dt.date(2026, 11, 5)
    stored = rows(spark, TIMELOGS, [entry(timelog_id=i, log_date=d) for i in range(100)])
    for n, warn in ((1, False), (10, True)):
        incoming = rows(spark, TIMELOGS, [entry(timelog_id=i, log_date=d) for i in range(n, 100)])
        s = audits.removed_entries(stored, incoming, projects, dt.date(2026, 11, 1), dt.date(2026, 12, 1)).filter(
            "rank = 0").first()
        assert (s.removed, s.warn) == (n, warn)


def test_unresolved_users_and_coverage(spark):
    users = spark.createDataFrame([(1000,)], "user_id bigint")
    tl = rows(spark, TIMELOGS, [entry(timelog_id=1), entry(timelog_id=2, user_id=5, minutes=30),
                                entry(timelog_id=3, user_id=None, minutes=90), entry(timelog_id=4, user_id=5, minutes=30)])
    got = [(r.user_id, r.entries, r.hours) for r in audits.unresolved_users(tl, users).collect()]
    assert got == [(None, 1, 1.5), (5, 2, 1.0)]
    projects = rows(spark, PROJECTS, [project(project_id=1)])
    tasks = rows(spark, TASKS, [task(task_id=10)])
    tl = rows(spark, TIMELOGS, [entry(timelog_id=1), entry(timelog_id=2, project_id=None, task_id=None),
                                entry(timelog_id=3, project_id=7, task_id=55), entry(timelog_id=4, project_id=8, task_id=56),
                                entry(timelog_id=5, project_id=8, task_id=57)])
    cov = {(r["class"], r["rank"]): (r.project_id, r.entries) for r in audits.join_coverage(tl, projects, tasks).collect()}
    assert cov[("missing_project", 0)] == (None, 4) and cov[("missing_task", 0)] == (None, 3)
    assert cov[("no_task", 0)] == (None, 1)
    assert cov[("top_missing_task", 1)] == (8, 2) and cov[("top_missing_task", 2)] == (7, 1)


def test_budget_setup_findings(spark):
    archived = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    projects = rows(spark, PROJECTS, [
        project(project_id=1, budget_type="FINANCIAL", budget_capacity=100.0),
        project(project_id=2, budget_type="TIME", budget_capacity=100.0),
        project(project_id=3, category_name="Payroll", budget_type="FINANCIAL", budget_capacity=5.0),
        project(project_id=4, budget_type="FINANCIAL", budget_capacity=50.0, archived_at=archived),
        project(project_id=5, category_name="Payroll", budget_type="FINANCIAL", budget_capacity=5.0, archived_at=archived)])
    got = sorted((r.finding, r.project_id, tuple(r.project_ids or ())) for r in audits.budget_setup(projects).collect())
    assert got == [("multiple_per_client", None, (1, 4)), ("outside_category", 3, ()), ("with_target", 1, ()),
                   ("without_target", 2, ())]


def test_validate_lookup_finds_every_violation(spark):
    assert audits.validate_lookup(rows(spark, LOOKUP_CELLS, LOOKUP)).count() == 0
    bad = LOOKUP + [
        dict(activity_group="Accounting", ag_sort="20", activity="BOOKKEEPING", activity_sort="x", tw_color="Blue"),
        dict(activity_group="Tax", ag_sort="20", activity="SALES TAX", activity_sort="10", tw_color=""),
        dict(activity_group="Advisory", ag_sort="11", activity="CFO", activity_sort="10", tw_color="purple")]
    rules = sorted({r.rule for r in audits.validate_lookup(rows(spark, LOOKUP_CELLS, bad)).collect()})
    assert rules == ["bad_color", "blank", "duplicate_activity", "duplicate_activity_sort", "group_sort_mismatch",
                     "not_integer"]
    none = spark.createDataFrame([], LOOKUP_CELLS)
    assert [r.rule for r in audits.validate_lookup(none).collect()] == ["no_rows"]
    header = rows(spark, LOOKUP_CELLS, LOOKUP).withColumnRenamed("tw_color", "colour")
    assert [r.rule for r in audits.validate_lookup(header).collect()] == ["bad_header"]


def test_unmapped_and_colour_drift(spark):
    from hourglass.sources.lookup import report_lookup

    options = spark.createDataFrame([("1", "ADVISORY", "#BBA1FF"), ("2", "BOOKKEEPING", "#4ECD97"),
                                     ("3", "Bookkeeping", None), ("4", "PAYROLL RUN", "#123456")],
                                    "option_key string, label string, color string")
    tasks = rows(spark, TASKS, [task(activity="NEW ONE"), task(task_id=11, activity=None)])
    cells = rows(spark, LOOKUP_CELLS, LOOKUP)
    assert sorted(r.activity for r in audits.unmapped_activities(options, tasks, cells).collect()) == ["Bookkeeping",
                                                                                                       "NEW ONE"]
    drift = {r.activity: (r.lookup_color, r.source_color) for r in audits.colour_drift(report_lookup(cells), options).collect()}
    assert drift == {"BOOKKEEPING": ("blue", "green"), "PAYROLL RUN": ("green", "#123456")}


def test_lookup_csv_bom_crlf_and_blank_rows(spark, tmp_path):
    from hourglass.sources.lookup import read_lookup_csv, trimmed_lookup_cells

    path = tmp_path / "activity_groups.csv"
    # A made-up lookup file with a byte-order mark, CRLF line ends, padding and a blank row.
    path.write_bytes("\ufeffactivity_group,ag_sort,activity,activity_sort,tw_color\r\n"
                     "Advisory, 10 ,ADVISORY,10,purple\r\n,,,,\r\nTax,40,SALES TAX,10,yellow\t\r\n".encode("utf-8"))
    cells = read_lookup_csv(spark, str(path))
    got = sorted(tuple(r) for r in trimmed_lookup_cells(cells).collect())
    assert got == [("Advisory", "10", "ADVISORY", "10", "purple"), ("Tax", "40", "SALES TAX", "10", "yellow")]
    assert audits.validate_lookup(cells).count() == 0
    bad = tmp_path / "bad.csv"
    bad.write_text("activity,activity_group,ag_sort,activity_sort,tw_color\n")
    try:
        read_lookup_csv(spark, str(bad))
    except ValueError:
        pass
    else:
        raise AssertionError("a wrong header must be refused")


def test_load_lookups_all_or_nothing(spark, tmp_path):
    from hourglass.plans.sinks import load_lookups

    good = rows(spark, LOOKUP_CELLS, LOOKUP)
    bad = rows(spark, LOOKUP_CELLS, LOOKUP + [LOOKUP[0]])
    wh = str(tmp_path / "wh")
    v = load_lookups(spark, {"a": good, "b": bad}, wh)
    assert {r.lookup for r in v.collect()} == {"b"}
    assert not (tmp_path / "wh" / "a.parquet").exists()
    assert load_lookups(spark, {"a": good}, wh).count() == 0
    assert spark.read.parquet(f"{wh}/a.parquet").count() == 4
