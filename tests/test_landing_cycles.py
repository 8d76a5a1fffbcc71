"""Collection cycles on either side of midnight, whole logs, single delivery and empty listings."""

from __future__ import annotations

import datetime as dt
import os

from builders import LOG_SCHEMA, listing, page, pages_df
from opslens.operators import coverage, sessions
from opslens.plans.landing import TABLES, land_tables
from opslens.sinks.tables import append_table


def test_overlapping_cycles_leave_one_row_per_key(spark, root_small, scratch_dir):
    out = os.path.join(scratch_dir, "tables")
    names = ["user_activity", "pipeline_runs"]
    for as_of in ("2026-10-30T23:50:00Z", "2026-10-31T00:05:00Z"):
        land_tables(spark, root_small, out, as_of=as_of, tables=names)
    for name in names:
        table = spark.read.parquet(f"{out}/{name}")
        assert table.count() == table.select(*TABLES[name][1]).distinct().count() > 0


def test_append_reads_only_the_dates_it_touches(spark, scratch_dir, monkeypatch):
    from opslens.sinks import tables

    seen = []
    monkeypatch.setattr(tables, "touched", lambda dates, real=tables.touched: seen.append(dates) or real(dates))
    days = [dt.datetime(2026, 10, d, 12) for d in (1, 2, 3)]
    path = os.path.join(scratch_dir, "days")
    append_table(spark.createDataFrame([(i, d) for i, d in enumerate(days)], "id int, TimeGenerated timestamp"), path, key=["id"])
    append_table(spark.createDataFrame([(1, days[1]), (9, days[1])], "id int, TimeGenerated timestamp"), path, key=["id"])
    assert seen == [[dt.date(2026, 10, 2)]] and spark.read.parquet(path).count() == 4
    plan = spark.read.parquet(path).filter(tables.touched(seen[0]))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(" in plan


def test_a_growing_log_lands_every_line_once(spark, scratch_dir):
    def download(log_id, hour, n_lines):
        # One line in three is made up to look like part of a stack trace, without a time of its own.
        lines = ["starting", *(f"  at step {i}" if i % 3 else f"26/10/30 {i // 600:02}:00:00 INFO Task: {i}" for i in range(1, n_lines))]
        return log_id, "w", "s", "a", "driver", dt.datetime(2026, 10, 30, hour), 200, "\n".join(lines)

    key, path = TABLES["spark_logs"][1], os.path.join(scratch_dir, "logs")
    for downloads in ([download(1, 10, 900)], [download(2, 11, 2500), download(1, 10, 900)], [download(2, 11, 2500)] * 2):
        append_table(sessions.whole_logs(spark.createDataFrame(downloads, LOG_SCHEMA)), path, key=key)
    landed = spark.read.parquet(path)
    assert sorted(r.SequenceNumber for r in landed.collect()) == list(range(1, 2501))
    assert [r.SequenceNumber for r in landed.filter("TimeGenerated IS NULL").orderBy("SequenceNumber").collect()] == [1, 2, 3]


def test_rows_are_found_whether_dated_or_not(spark, scratch_dir):
    times = [dt.datetime(2026, 10, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3)]
    path = os.path.join(scratch_dir, "undated")
    # Each call takes another of the times for the time of collection.
    for collected in times:
        append_table(spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id int, TimeGenerated timestamp"), path, key=["id"],
                     undated_at=collected)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [0, 1, 2]


def test_errors_before_the_last_thousand_lines_count(spark):
    lines = ["26/10/30 10:00:00 ERROR Executor: lost"] + ["26/10/30 10:00:01 INFO Executor: fine"] * 1500
    logs = spark.createDataFrame(
        [(1, "w", "s", "a", "driver", dt.datetime(2026, 10, 30, 11), 200, "\n".join(lines))],
        LOG_SCHEMA)
    assert [r.Lines for r in sessions.session_log_errors(logs, as_of="2026-10-31T00:00:00Z").collect()] == [1]


def test_empty_listing_means_monitoring_is_off(spark):
    pages = pages_df(spark, [page("workspaces", listing([{"id": "w1"}, {"id": "w2"}])), page("items", listing([]), ws="w1")])
    got = {r.WorkspaceId: (r.Status, r.Method) for r in coverage.detect_native_monitoring(pages, as_of="2026-10-31T00:00:00Z").collect()}
    assert got == {"w1": ("off", "items_scan"), "w2": ("unknown", None)}
