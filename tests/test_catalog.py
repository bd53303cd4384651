"""Queries over a real folder of tables: shapes and cross-query identities."""

import pytest
from hourglass.plans import catalog


def test_extract_review_has_all_three_sections(spark, data_dir):
    rows = catalog.dry_run_extract_review(spark, f"{data_dir}/sf0.001").collect()
    assert {r.section for r in rows} == {"scope", "page_repeats", "name_resolution"}
    assert all(r.value is not None for r in rows if r.measure in ("projects", "items", "pulled"))


def test_time_split_classes_add_up_on_real_tables(spark, data_dir):
    split = catalog.user_daily_time_split(spark, f"{data_dir}/sf0.01")
    bad = split.filter("abs(total_hours - pto_hours - no_client_hours - internal_hours - client_billable_hours"
                       " - client_nonbillable_hours) > 1e-9")
    assert split.count() > 0 and bad.count() == 0


def test_group_shares_add_up_to_one(spark, data_dir):
    shares = catalog.group_revenue_share(spark, f"{data_dir}/sf0.01")
    totals = shares.groupBy("client_name").sum("share").collect()
    assert totals and all(abs(r["sum(share)"] - 1.0) < 1e-9 for r in totals)
