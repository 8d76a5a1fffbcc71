"""Tables on storage: merges that may be repeated, and deletion of expired dates."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from builders import ts
from opslens.sinks import tables
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "id int, TimeGenerated timestamp, seen int"


def smallest(df):
    return df.groupBy("id", "TimeGenerated", "event_date").agg(F.min("seen").alias("seen")).select(df.columns)


def stored(spark, path):
    return sorted((r["id"], r["seen"]) for r in spark.read.parquet(path).collect())


def test_a_merge_that_died_half_way_is_repeated_without_loss(spark, scratch_dir, monkeypatch):
    path, days = f"{scratch_dir}/t", [ts("2026-10-01T05:00:00Z"), ts("2026-10-02T05:00:00Z"), None]

    def merge(rows, name):
        tables.merge_table(spark.createDataFrame(rows, SCHEMA), path, pick=smallest, time_col="TimeGenerated",
                           change_path=f"{scratch_dir}/{name}")

    merge([(0, days[0], 5), (1, days[1], 5), (2, days[2], 5)], "first")
    untouched = {f: os.stat(f"{path}/event_date=2026-10-02/{f}").st_mtime_ns for f in os.listdir(f"{path}/event_date=2026-10-02")}

    second = [(0, days[0], 3), (0, days[0], 9), (3, days[0], 1), (2, days[2], 7)]
    read_typed = tables.read_typed

    def dies(spark_, place, schema):
        if place.endswith("second"):  # its change is written; the table is about to lose a partition
            for f in os.listdir(f"{path}/event_date=2026-10-01"):
                os.rename(f"{path}/event_date=2026-10-01/{f}", f"{scratch_dir}/{f}")
            raise InterruptedError
        return read_typed(spark_, place, schema)

    monkeypatch.setattr(tables, "read_typed", dies)
    with pytest.raises(InterruptedError):
        merge(second, "second")
    monkeypatch.setattr(tables, "read_typed", read_typed)
    for _ in range(2):
        merge(second, "second")
        assert stored(spark, path) == [(0, 3), (1, 5), (2, 5), (3, 1)]
    assert untouched == {f: os.stat(f"{path}/event_date=2026-10-02/{f}").st_mtime_ns for f in os.listdir(f"{path}/event_date=2026-10-02")}


def test_expired_dates_are_deleted_once_and_undated_rows_stay(spark):
    days = [ts("2026-09-29T23:00:00Z"), ts("2026-10-01T00:00:00Z"), ts("2026-10-30T00:00:00Z"), None]
    rows: DataFrame = spark.createDataFrame([(i, d, 0) for i, d in enumerate(days)], SCHEMA)
    [table] = tables.store_tables({"pipeline_runs": rows})
    report = tables.apply_retention([table], as_of="2026-10-31T00:00:00Z").collect()
    assert {(r["EventDate"], r["Kept"]) for r in report} == {
        (dt.date(2026, 9, 29), False), (dt.date(2026, 10, 1), True), (dt.date(2026, 10, 30), True), (None, True)}
    folders = sorted(f for f in os.listdir(table.path) if "=" in f)
    assert folders == ["event_date=2026-10-01", "event_date=2026-10-30", "event_date=__HIVE_DEFAULT_PARTITION__"]
    assert sorted(r["id"] for r in table.current().collect()) == [1, 2, 3]
    assert table.expire(dt.date(2026, 10, 1)) == []
    assert sorted(f for f in os.listdir(table.path) if "=" in f) == folders
