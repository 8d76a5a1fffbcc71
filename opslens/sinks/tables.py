"""Typed log tables on storage: idempotent appends and merges, partitioned by
event date, and per-table retention.

``append_table`` writes only rows whose key is not yet in the table. It
reads only the date partitions of the existing table that the new rows touch. A rerun of
the same input therefore appends nothing, and a task retried by Spark
cannot duplicate rows: the job commit publishes each write once.

``merge_table`` also changes stored rows. It writes the new content of the
touched date partitions apart before it replaces them, so a run that dies in
between can be repeated without losing what the partitions held.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.functions.timefmt import as_timestamp, to_datetime, utc_date
from opslens.schemas import RETENTION_DAYS
from opslens.session import checkpoint_root, cut_lineage

EVENT_DATE = "event_date"


def with_event_date(df: DataFrame, time_col: str = "TimeGenerated", *, undated_at=None) -> DataFrame:
    """Add the UTC date of the event time as the partition column.

    Records without a time of their own carry the time of collection,
    ``undated_at``. Their date stays NULL, so that the next collection finds
    them where this one put them.
    """
    date = utc_date(F.col(time_col))
    if undated_at is not None:
        date = F.when(F.col(time_col) == as_timestamp(undated_at), F.lit(None)).otherwise(date)
    return df.withColumn(EVENT_DATE, date)


def _file(spark: SparkSession, path: str):
    """The store of a path, in whatever system it lies, and the path in it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    store, hpath = _file(spark, path)
    return store.exists(hpath)


def merge_table(new: DataFrame, path: str, *, pick: Callable[[DataFrame], DataFrame], time_col: str, change_path: str) -> bool:
    """Merge rows into a Parquet table partitioned by event date; ``pick`` leaves one row per key.

    Only the date partitions of ``new`` are read and replaced, so the key must
    determine ``time_col``. Their new content is first written to
    ``change_path``, which must be new for every set of rows: where it is complete
    already, an earlier attempt died while it replaced the partitions, and
    they are replaced again from there. Gives whether this call wrote that folder.
    """
    spark = new.sparkSession
    dated = with_event_date(new, time_col)
    repeated = path_exists(spark, f"{change_path}/_SUCCESS")
    if not repeated:
        dated = cut_lineage(dated)
        if path_exists(spark, path):
            dates = [r[0] for r in dated.select(EVENT_DATE).distinct().collect()]  # a row per day
            same_date = F.col(EVENT_DATE).isin([d for d in dates if d is not None])
            same_date = same_date | F.col(EVENT_DATE).isNull() if None in dates else same_date
            dated = dated.unionByName(read_typed(spark, path, dated.schema).filter(same_date))
        pick(dated).write.mode("overwrite").parquet(change_path)
    changed = read_typed(spark, change_path, dated.schema)
    changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(EVENT_DATE).parquet(path)
    return not repeated


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote in this run."""
    store, hpath = _file(spark, path)
    store.delete(hpath, True)


def append_table(df: DataFrame, path: str, *, key: Sequence[str], time_col: str = "TimeGenerated",
                 undated_at=None) -> None:
    """Append rows not yet present (by ``key``, NULL-safe) to a Parquet table partitioned by event date.

    ``time_col`` must be determined by the key (for example a key column),
    so that a repeated key always maps to the same date partition and the
    anti-join can find it there; records that have no time of their own are
    told by ``undated_at`` (see ``with_event_date``). Only the partitions of
    the new rows' dates, and the undated one, are read; of the undated one only
    rows that carry a time of those dates, unless a new row is undated too.
    """
    spark = df.sparkSession
    new = with_event_date(df, time_col, undated_at=undated_at)
    if path_exists(spark, path):
        new = cut_lineage(new)
        days = new.select(utc_date(F.col(time_col)), F.col(EVENT_DATE).isNull()).distinct().collect()  # two rows per day at most
        dates = sorted({day for day, _ in days if day is not None})
        existing = read_typed(spark, path, new.schema).filter(touched(dates))
        if dates and not any(undated for _, undated in days):
            existing = existing.filter(on_dates(time_col, dates[0], dates[-1]))
        existing = existing.select(*key)
        new = new.join(existing, on=[new[k].eqNullSafe(existing[k]) for k in key], how="left_anti")
    new.write.mode("append").partitionBy(EVENT_DATE).parquet(path)


def touched(dates: Sequence) -> F.Column:
    """The partitions that rows of these dates may already stand in."""
    undated = F.col(EVENT_DATE).isNull()
    return F.col(EVENT_DATE).isin(list(dates)) | undated if dates else undated


def on_dates(time_col: str, first: dt.date, last: dt.date) -> F.Column:
    """Times from the start of one UTC date to the end of another, in a form that lets Parquet skip blocks of rows."""
    start, end = (dt.datetime.combine(d, dt.time(), dt.timezone.utc) for d in (first, last + dt.timedelta(days=1)))
    return (F.col(time_col) >= as_timestamp(start)) & (F.col(time_col) < as_timestamp(end))


def read_typed(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a written table with its known schema (an empty table has no files to infer one from)."""
    return spark.read.schema(schema).parquet(path)


def retention_report(tables: dict[str, DataFrame], *, as_of, retention_days: dict[str, int] | None = None) -> DataFrame:
    """Per table and UTC event date: row count and whether the date is kept.

    A date is kept when it is no older than the table's retention before
    ``as_of``. Rows with no event time are never expired (date NULL, kept).
    """
    days = dict(RETENTION_DAYS)
    days.update(retention_days or {})
    as_date = utc_date(as_timestamp(as_of))
    parts = []
    for name, df in tables.items():
        keep_days = days.get(name, 30)
        per_day = df.groupBy(utc_date("TimeGenerated").alias("EventDate")).agg(F.count(F.lit(1)).alias("Rows"))
        kept = F.col("EventDate").isNull() | (F.col("EventDate") >= F.date_sub(as_date, keep_days))
        parts.append(per_day.select(F.lit(name).alias("Table"), "EventDate", "Rows", kept.alias("Kept")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def retained(df: DataFrame, table: str, *, as_of, retention_days: dict[str, int] | None = None) -> DataFrame:
    """Rows of a typed table inside its retention (a partition filter on event date)."""
    days = dict(RETENTION_DAYS)
    days.update(retention_days or {})
    edge = F.date_sub(utc_date(as_timestamp(as_of)), days.get(table, 30))
    col = F.col(EVENT_DATE) if EVENT_DATE in df.columns else utc_date("TimeGenerated")
    return df.filter(col.isNull() | (col >= edge))


@dataclass(frozen=True)
class StoredTable:
    """A table that this run wrote, partitioned by event date. Only such a table is ever cut back."""

    name: str
    path: str
    rows: DataFrame

    def expire(self, before: dt.date) -> list[dt.date]:
        """Delete the partitions of dates before ``before`` and name them; undated rows stay."""
        store, folder = _file(self.rows.sparkSession, self.path)
        expired = []
        for status in store.listStatus(folder):  # a folder per day
            name, _, value = status.getPath().getName().partition("=")
            if name == EVENT_DATE and value[:1].isdigit() and dt.date.fromisoformat(value) < before:
                store.delete(status.getPath(), True)
                expired.append(dt.date.fromisoformat(value))
        return sorted(expired)

    def current(self) -> DataFrame:
        """The rows that are left."""
        return read_typed(self.rows.sparkSession, self.path, self.rows.schema)


def store_tables(tables: dict[str, DataFrame]) -> list[StoredTable]:
    """Write tables to a new folder of the shared storage, partitioned by event date."""
    stored = []
    for name, df in tables.items():
        spark = df.sparkSession
        path = f"{checkpoint_root(spark)}/tables-{uuid.uuid4().hex}/{name}"
        dated = with_event_date(df)
        dated.write.partitionBy(EVENT_DATE).parquet(path)
        stored.append(StoredTable(name, path, read_typed(spark, path, dated.schema)))
    return stored


def apply_retention(tables: list[StoredTable], *, as_of, retention_days: dict[str, int] | None = None) -> DataFrame:
    """Delete every expired date partition and return what ``retention_report`` says of the tables before."""
    report = cut_lineage(retention_report({t.name: t.current() for t in tables}, as_of=as_of, retention_days=retention_days))
    days = RETENTION_DAYS | (retention_days or {})
    for table in tables:
        table.expire(to_datetime(as_of).date() - dt.timedelta(days=days.get(table.name, 30)))
    return report
