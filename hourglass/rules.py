"""Business parameters of the firm, gathered in one immutable place.

Every report takes a ``Rules``; nothing below reads a clock. "Today" is always
derived from an explicit ``as_of`` instant in the reporting time zone.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


@dataclass(frozen=True)
class Rules:
    # Project categories whose tasks must carry an activity and an estimate.
    monitored_categories: tuple[str, ...] = (
        "Books Maintenance", "Monthly Close", "Non-Monthly", "Payroll",
    )
    # Project categories that are the firm's own work (billable time there is an exception).
    internal_categories: tuple[str, ...] = ("Internal Projects", "Functional", "Individual")
    # Tasklists exempt from the estimate rule, and the one category the exemption applies in.
    estimate_exempt_category: str = "Non-Monthly"
    estimate_exempt_tasklists: tuple[str, ...] = (
        "Client Management", "Client Management v2", "HR Advisory",
    )
    # Category whose top-level tasks must be recurring.
    recurring_category: str = "Books Maintenance"
    # Entries above this many stored hours are long, except on these tasks (the leave task).
    long_entry_hours: float = 2.0
    leave_task_ids: tuple[int, ...] = (9900001,)
    # The firm itself as a client company.
    internal_company_id: int = 7700001
    # Tag that marks an entry "out of scope, out of budget".
    oosoob_tag_id: int = 5500001
    # Smallest cluster of tasks lacking activity and time that is worth reporting.
    no_time_cluster_size: int = 3
    # Reporting zone for "today" and displayed wall times; zone of the reload window.
    report_zone: str = "America/New_York"
    sync_zone: str = "UTC"
    # Data older than this many whole hours is stale.
    stale_hours: int = 18
    # First month of reported history, and the archive cutoff of the task scope.
    history_floor: dt.date = dt.date(2026, 1, 1)
    archive_cutoff: dt.date = dt.date(2026, 1, 1)
    # What makes a project a client's monthly budget.
    budget_category: str = "Monthly Close"
    budget_type: str = "FINANCIAL"
    # Client activity analysis: revenue threshold over a window of complete months.
    client_revenue_threshold: float = 6000.0
    client_window_months: int = 3
    # Sort keys and labels of the synthetic activity groups.
    pto_group: str = "PTO"
    pto_sort: int = 970
    internal_group: str = "Internal"
    internal_sort: int = 980
    missing_group: str = "Missing"
    missing_sort: int = 999
    # Project statuses that put a never-archived project's tasks in scope.
    active_statuses: tuple[str, ...] = ("active",)
    # Write guards: refuse a replace below this fraction of the stored rows;
    # warn when a window reload removes more than this fraction of its entries.
    shrink_ratio: float = 0.5
    removal_warn_ratio: float = 0.02
    # Minimum populated fraction of a required column.
    min_fill_rate: float = 1.0
    # Colours the activity lookup may use, and the source's hex codes for them.
    lookup_colours: tuple[str, ...] = ("blue", "green", "purple", "yellow")
    source_palette: tuple[tuple[str, str], ...] = field(default=(
        ("#4461d7", "blue"), ("#4ecd97", "green"), ("#bba1ff", "purple"), ("#ffc63c", "yellow"),
    ))
    # Name of the task custom field that holds the activity.
    activity_field_name: str = "Activity"
    # Base address of the source application, for links.
    app_base_url: str = "https://ledger-desk.example.com"

    def with_(self, **changes) -> "Rules":
        return replace(self, **changes)


DEFAULT_RULES = Rules()
