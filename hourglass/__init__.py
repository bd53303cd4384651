"""hourglass: time-tracking analytics on Spark.

Normalises landed JSON extracts of projects, tasks, people and time entries,
reloads the warehouse behind write guards, audits the load, and builds the
reports a professional-services firm reads: policy exceptions, billable hours
against target, task and project health, client revenue against budget and
data freshness. Every report is a function from DataFrames to a lazy
DataFrame built from Spark's own expressions.
"""

from hourglass.rules import Rules, DEFAULT_RULES

__all__ = ["Rules", "DEFAULT_RULES"]
