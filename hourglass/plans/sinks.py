"""Guarded writes to the warehouse: full replace, window replace, schema evolution, lookup load.

Every write stages its input under a fresh per-run folder first, counts the
staged Parquet (a footer-level count), applies its guard, and only then
replaces the target. A refused write leaves the target untouched.

Plain Parquet gives no multi-file transaction, so :func:`put_in_place` notes
beside the table where the staged rows lie before it replaces anything. If the
job stops there, readers take the noted rows, and every writer of the table
finishes the noted write before its own. No stop loses a row.

Time entries are stored partitioned by ``log_month`` ('YYYY-MM'); a window
replace rewrites only the months of its window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType
from pyspark.errors import AnalysisException

from hourglass.functions import before_month, on_or_after_month
from hourglass.rules import DEFAULT_RULES, Rules
from hourglass.session import new_run_dir, remove_own_folders
from hourglass.sources.lookup import LOOKUP_COLUMNS, typed_lookup
from hourglass.sources.warehouse import MONTH_COLUMN, noted_rows, read_table, set_note, table_path, unfinished_write

NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for rows without a month


class Refused(RuntimeError):
    """A guard kept a write from happening."""


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None


def _place(spark: SparkSession, warehouse: str, table: str) -> bool:
    """Carry out a table's noted write, if there is one, and clear the note."""
    note = unfinished_write(spark, warehouse, table)
    if note is None:
        return False
    rows, target = noted_rows(spark, note), table_path(warehouse, table)
    if note["months"] is None:
        by = [MONTH_COLUMN] if note["by_month"] else []
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*by).parquet(target)
    else:
        overwrite_months(spark, rows, target, note["months"])
    set_note(spark, warehouse, table, None)
    return True


def put_in_place(spark: SparkSession, warehouse: str, table: str, folder: str, columns: list[str],
                 by_month: bool = False, months: list[str | None] | None = None) -> None:
    """Replace a table, or some of its months, by the staged rows in ``folder``, so that a stop loses nothing.

    ``folder`` must stay until this returns; after a stop it is needed until the next write of the table.
    """
    set_note(spark, warehouse, table, (folder, columns, by_month, months))
    _place(spark, warehouse, table)


def stored_table(spark: SparkSession, warehouse: str, table: str) -> DataFrame | None:
    """A table as its writers must see it: with any stopped write finished. None if it does not exist."""
    _place(spark, warehouse, table)
    return read_if_exists(spark, table_path(warehouse, table))


def stage(spark: SparkSession, df: DataFrame, name: str, partition_by: tuple[str, ...] = (),
          made: list[str] | None = None) -> tuple[str, DataFrame]:
    """Write ``df`` once under a new run folder and return the folder and a reader over it.

    The folder is appended to ``made`` so that the caller can remove it once
    the run no longer reads it.
    """
    path = new_run_dir(spark, f"stage-{name}")
    if made is not None:
        made.append(path)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path, spark.read.parquet(path)


PAGES_PER_FILE = 256


def stage_pages(spark: SparkSession, pages: DataFrame, made: list[str] | None = None) -> DataFrame:
    """Copy landed pages into files of at most ``PAGES_PER_FILE`` pages, and return a reader over them.

    A page body can take hundreds of kilobytes, and Parquet is read thousands of rows at a time: each task over one
    large file of pages holds gigabytes of bodies, and only one task can parse them. This copy is read in short batches.
    """
    path = new_run_dir(spark, "stage-pages")
    if made is not None:
        made.append(path)
    batch = "spark.sql.parquet.columnarReaderBatchSize"
    usual = spark.conf.get(batch)
    spark.conf.set(batch, str(PAGES_PER_FILE))
    try:
        pages.write.mode("errorifexists").option("maxRecordsPerFile", PAGES_PER_FILE).parquet(path)
    finally:
        spark.conf.set(batch, usual)
    return spark.read.parquet(path)


def _status_row(spark: SparkSession, schema: str, row: tuple) -> DataFrame:
    return spark.createDataFrame([row], schema)


REPLACE_SCHEMA = "status string, existing_rows bigint, new_rows bigint, reason string"


def replace_table(spark: SparkSession, df: DataFrame, warehouse: str, table: str, allow_shrink: bool = False,
                  rules: Rules = DEFAULT_RULES, staged: str | None = None, made: list[str] | None = None) -> DataFrame:
    """Fully replace a dimension table behind the empty and shrink guards.

    Refuses 0 new rows always; refuses fewer than half the stored rows unless
    ``allow_shrink`` (exactly half passes). A missing or empty target skips
    the ratio test. ``staged`` names the folder of this run that ``df`` reads, if it
    is staged already. Returns one status row.
    """
    own = staged is None
    if own:
        staged, df = stage(spark, df, table)
    new_rows = df.count()
    existing = stored_table(spark, warehouse, table)
    existing_rows = existing.count() if existing is not None else None
    reason = "empty" if new_rows == 0 else (
        "shrink" if existing_rows and not allow_shrink and new_rows < rules.shrink_ratio * existing_rows else None)
    if reason is None:
        put_in_place(spark, warehouse, table, staged, df.columns)
    if own and made is not None:
        made.append(staged)
    status = "refused" if reason else "written"
    return _status_row(spark, REPLACE_SCHEMA, (status, existing_rows, new_rows, reason))


WINDOW_SCHEMA = ("status string, rows_deleted bigint, rows_inserted bigint, rows_outside_window bigint, "
                 "incoming_rows bigint, incoming_distinct_ids bigint")


def month_label(d: dt.date) -> str:
    return f"{d.year:04d}-{d.month:02d}"


def months_between(start: dt.date, end: dt.date) -> list[dt.date]:
    """First days of the months overlapping [start, end)."""
    out, d = [], start.replace(day=1)
    while d < end:
        out.append(d)
        d = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return out


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH_COLUMN, F.date_format(F.col("log_date"), "yyyy-MM"))


def partition_by_month(spark: SparkSession, stored: DataFrame, warehouse: str, table: str,
                       made: list[str] | None = None) -> None:
    """Store a flat table partitioned by month, with all its rows.

    Month folders inside a flat table would hide its other files from every reader, so this
    comes before the first reload of a window.
    """
    folder, _ = stage(spark, stored, table)
    put_in_place(spark, warehouse, table, folder, stored.columns, by_month=True)
    if made is not None:
        made.append(folder)


def overwrite_months(spark: SparkSession, rows: DataFrame, target: str, months: list[str | None]) -> None:
    """Replace the listed months of a table by ``rows``, which lie in them; a month without rows is left empty."""
    filled = {r[0] for r in rows.select(MONTH_COLUMN).distinct().collect()}
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH_COLUMN).parquet(target)
    nothing = spark.createDataFrame([], rows.drop(MONTH_COLUMN).schema)
    for label in set(months) - filled:
        nothing.write.mode("overwrite").parquet(f"{target}/{MONTH_COLUMN}={label or NO_MONTH}")


def replace_window(spark: SparkSession, incoming: DataFrame, warehouse: str, start: dt.date, end: dt.date,
                   table: str = "timelogs", staged: str | None = None, made: list[str] | None = None) -> DataFrame:
    """Replace stored entries with ``start <= log_date < end`` by the incoming entries of that window.

    Incoming rows outside the window are counted, not written. Empty incoming
    over a populated window is refused; over an empty window it is a no-op.
    Only the window's month partitions are rewritten; a window month with no
    incoming rows is rewritten empty. A table stored without months is
    partitioned first, which keeps all its rows. Whole months only: ``start`` and
    ``end`` must be first days of months. ``staged`` names the folder of this run that
    ``incoming`` reads, if it is staged already.
    """
    if start.day != 1 or end.day != 1 or end <= start:
        raise ValueError("a reload window runs from the first of one month to the first of a later month")
    incoming, own = incoming.drop(MONTH_COLUMN), staged is None
    if own:
        staged, incoming = stage(spark, incoming, table)
    in_win = (F.col("log_date") >= F.lit(start)) & (F.col("log_date") < F.lit(end))
    counts = incoming.agg(
        F.count(F.lit(1)).alias("incoming_rows"),
        F.count_if(in_win).alias("rows_inserted"),
        F.count_if(~in_win | F.col("log_date").isNull()).alias("rows_outside_window"),
        F.countDistinct(F.when(in_win, F.col("timelog_id"))).alias("incoming_distinct_ids"),
    ).first()
    stored = stored_table(spark, warehouse, table)
    rows_deleted = before_month(on_or_after_month(stored, start), end).count() if stored is not None else 0
    if counts["rows_inserted"] == 0:
        status = "refused" if rows_deleted > 0 else "noop"
    else:
        status = "written"
        if stored is not None and MONTH_COLUMN not in stored.columns:
            partition_by_month(spark, stored, warehouse, table, made)
        months = [month_label(m) for m in months_between(start, end)]
        put_in_place(spark, warehouse, table, staged, incoming.columns, by_month=True, months=months)
    if own and made is not None:
        made.append(staged)
    return _status_row(spark, WINDOW_SCHEMA, (
        status, rows_deleted, counts["rows_inserted"], counts["rows_outside_window"], counts["incoming_rows"],
        counts["incoming_distinct_ids"]))


def evolve_schema(spark: SparkSession, warehouse: str, table: str, target_schema: StructType,
                  required: tuple[str, ...] = ()) -> tuple[str, DataFrame]:
    """Bring a stored table up to ``target_schema`` by appending missing columns.

    Missing columns read NULL, or an empty array for array columns. A table
    partitioned by month stays so. A new
    column listed in ``required``, a changed type or a dropped column is
    refused and leaves the table unchanged. A missing table is created empty.
    Returns the status ('created', 'evolved', 'unchanged' or 'refused: ...')
    and the table as it now stands (no rows when refused).
    """
    path = table_path(warehouse, table)
    stored = stored_table(spark, warehouse, table)
    if stored is None:
        spark.createDataFrame([], target_schema).write.mode("errorifexists").parquet(path)
        return "created", spark.read.parquet(path)
    months = MONTH_COLUMN in stored.columns and MONTH_COLUMN not in target_schema.names
    have = {f.name: f.dataType for f in stored.schema.fields if not (months and f.name == MONTH_COLUMN)}
    want = {f.name: f.dataType for f in target_schema.fields}
    dropped = [n for n in have if n not in want]
    changed = [n for n in have if n in want and have[n] != want[n]]
    added = [f for f in target_schema.fields if f.name not in have]
    new_required = [f.name for f in added if f.name in required or not f.nullable]
    problem = ("drops " + ", ".join(dropped)) if dropped else (
        ("changes " + ", ".join(changed)) if changed else (
            ("adds required " + ", ".join(new_required)) if new_required else None))
    if problem:
        return f"refused: {problem}", spark.createDataFrame([], target_schema)
    if not added:
        return "unchanged", stored.select(*[f.name for f in target_schema.fields])
    cols = []
    for f in target_schema.fields:
        if f.name in have:
            cols.append(F.col(f.name))
        elif isinstance(f.dataType, ArrayType):
            cols.append(F.array().cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    by = (MONTH_COLUMN,) if months else ()
    folder, _ = stage(spark, stored.select(*cols, *by), table, by)
    put_in_place(spark, warehouse, table, folder, list(target_schema.names), by_month=months)
    remove_own_folders(spark, [folder])
    return "evolved", spark.read.parquet(path).select(*target_schema.names)


def load_lookup(spark: SparkSession, cells: DataFrame, warehouse: str, table: str = "activity_lookup",
                rules: Rules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame | None]:
    """Validate the whole activity lookup and replace the stored lookup only if it is clean.

    Returns the violations (empty when clean) and the loaded lookup (None when refused).
    """
    from hourglass.operators.audits import validate_lookup

    made: list[str] = []
    _, staged_cells = stage(spark, cells, f"{table}-cells", made=made)
    found = spark.createDataFrame(validate_lookup(staged_cells, rules).collect(), "rule string, activity string, detail string")
    clean = found.isEmpty()
    if clean:
        _replace_lookup(spark, staged_cells, warehouse, table, made)
    remove_own_folders(spark, made)
    return found, read_table(spark, warehouse, table) if clean else None


def _replace_lookup(spark: SparkSession, cells: DataFrame, warehouse: str, table: str, made: list[str]) -> None:
    _place(spark, warehouse, table)
    folder, typed = stage(spark, typed_lookup(cells).select(*LOOKUP_COLUMNS), table)
    put_in_place(spark, warehouse, table, folder, typed.columns)
    made.append(folder)


def load_lookups(spark: SparkSession, lookups: dict[str, DataFrame], warehouse: str,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Validate every lookup before replacing any; write all of them only when all are clean.

    Returns one row per violation across the lookups (lookup, rule, activity,
    detail); no rows means every lookup was written.
    """
    from hourglass.operators.audits import validate_lookup

    made: list[str] = []
    staged = {name: stage(spark, cells, f"{name}-cells", made=made)[1] for name, cells in lookups.items()}
    found = None
    for name, cells in staged.items():
        v = validate_lookup(cells, rules).select(F.lit(name).alias("lookup"), "*")
        found = v if found is None else found.unionByName(v)
    violations = found.collect()
    if not violations:
        for name, cells in staged.items():
            _replace_lookup(spark, cells, warehouse, name, made)
    remove_own_folders(spark, made)
    return spark.createDataFrame(violations, "lookup string, rule string, activity string, detail string")
