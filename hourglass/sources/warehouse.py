"""The warehouse: one Parquet table per entity below one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_TABLES = ("projects", "tasks", "users", "timelogs", "user_targets", "activity_groups")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


#: Partition column of time entries, 'YYYY-MM'.
MONTH_COLUMN = "log_month"
_NOTE = "folder string, columns array<string>, by_month boolean, months array<string>"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the store that the path names."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def note_path(folder: str, name: str) -> str:
    return table_path(folder, f"unfinished_{name}")


def unfinished_write(spark: SparkSession, folder: str, name: str) -> Row | None:
    """What a stopped job was about to write to a table, or None.

    Before a job touches a table, its new rows lie complete in a folder of their own and a note says where. The
    note names the rows' columns, whether the table is partitioned by month, and the months to replace (None: all).
    """
    if not exists(spark, note_path(folder, name)):
        return None
    return spark.read.schema(_NOTE).parquet(note_path(folder, name)).where("folder IS NOT NULL").first()


def set_note(spark: SparkSession, folder: str, name: str, note: tuple | None) -> None:
    """Note an unfinished write, or that there is none any more."""
    row = note or (None, None, None, None)
    spark.createDataFrame([row], _NOTE).coalesce(1).write.mode("overwrite").parquet(note_path(folder, name))


def in_months(months: list[str | None]) -> Column:
    """Whether a row lies in one of the months; None stands for rows without one."""
    dated = F.col(MONTH_COLUMN).isin([m for m in months if m is not None])
    return F.coalesce(dated, F.lit(None in months))


def noted_rows(spark: SparkSession, note: Row) -> DataFrame:
    """The rows that a note is about."""
    rows = spark.read.parquet(note["folder"])
    if note["by_month"] and MONTH_COLUMN not in rows.columns:
        rows = rows.withColumn(MONTH_COLUMN, F.date_format("log_date", "yyyy-MM"))
    rows = rows.select(*note["columns"], *([MONTH_COLUMN] if note["by_month"] else []))
    return rows if note["months"] is None else rows.where(in_months(note["months"]))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table; its schema comes from the Parquet footer.

    If a job stopped while it wrote the table, the rows it was writing take the place of those it replaces,
    so that readers see the new table at once; the next job that writes the table puts it in order.
    """
    note = unfinished_write(spark, folder, name)
    if note is None:
        return spark.read.parquet(table_path(folder, name))
    rows = noted_rows(spark, note)
    if note["months"] is None:
        return rows
    stored = spark.read.schema(rows.schema).parquet(table_path(folder, name))
    return stored.where(~in_months(note["months"])).unionByName(rows)


class Warehouse:
    """Handles on the stored tables of one folder, each opened on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._open: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._open:
            self._open[name] = read_table(self._spark, self._folder, name)
        return self._open[name]

    projects = property(lambda self: self.table("projects"))
    tasks = property(lambda self: self.table("tasks"))
    users = property(lambda self: self.table("users"))
    timelogs = property(lambda self: self.table("timelogs"))
    user_targets = property(lambda self: self.table("user_targets"))
    activity_groups = property(lambda self: self.table("activity_groups"))


def open_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(spark, folder)


def landing_clock(spark: SparkSession, folder: str):
    """The instant the latest extract landed, the default clock of reports over a folder.

    One aggregate over a single column of the landing table; only the scalar
    reaches the driver.
    """
    row = read_table(spark, folder, "raw_pages").agg(F.max("landed_at").alias("t")).first()
    return row["t"]
