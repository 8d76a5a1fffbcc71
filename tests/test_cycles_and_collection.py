"""Collected pages per request, conformed records, stored cycles and alerts raised once, on hand-made rows."""

from __future__ import annotations

import json
import os

from builders import listing, page, pages_df, ts
from opslens.operators import coverage, gateway, quality, runs
from opslens.plans import cycle, jobs, reports
from opslens.sources import api
from opslens.streaming import alerts

AS_OF = "2026-10-31T00:00:00Z"


def _plan_below_first_shuffle(df) -> str:
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return plan[plan.rindex("Aggregate ["):]


def _fleet(spark):
    workspaces = listing([{"id": "w1", "displayName": "One", "capacityId": "c1"}, {"id": "w2", "displayName": "Two"}])
    run = {"id": "r1", "itemId": "p1", "jobType": "Pipeline", "status": "Completed",
           "startTimeUtc": "2026-10-30T10:00:00Z", "endTimeUtc": "2026-10-30T10:05:00Z"}
    return pages_df(spark, [
        page("workspaces", workspaces, page_id=1),
        page("items", listing([{"id": "p1", "type": "DataPipeline", "displayName": "Load"}]), ws="w1", page_id=2),
        page("items", listing([]), ws="w2", status=403, page_id=3),
        page("job_instances", listing([run]), ws="w1", item="p1", page_id=4),
        page("job_instances", listing([]), ws="w1", item="p1", page_no=1, page_id=5),
        page("job_instances", listing([run]), ws="w1", item="unlisted", page_id=6),
        page("activity_events", {"activityEventEntities": [{"Id": "a", "CreationTime": "2026-10-30T09:00:00"}]}, ws="w1", page_id=7),
        page("activity_events", {"activityEventEntities": [{"Id": "b", "CreationTime": "2026-10-20T09:00:00"}]}, ws="w1", page_id=8),
        page("activity_runs", listing([{"activityName": "Copy"}]), ws="w1", item="p1", parent="r1", page_id=9),
    ])


def test_each_response_page_of_a_planned_request_is_one_row(spark):
    got = api.scan_api(_fleet(spark), as_of=AS_OF)
    assert got.columns == _fleet(spark).columns
    # Page 6 belongs to an item that is not listed, and page 8 to a day that was not asked for.
    assert sorted(r.page_id for r in got.collect()) == [2, 3, 4, 5, 7]


def test_finished_runs_ask_for_their_activities(spark):
    got = [(r.workspace_id, r.item_id, r.parent_id, r.Pages, r.Records, r.Outcome) for r in api.fetch_children(_fleet(spark)).collect()]
    assert got == [("w1", "p1", "r1", 1, 1, "ok")]


def test_conformed_records_hold_every_declared_column(spark):
    rows = spark.createDataFrame([(ts("2026-10-30T10:00:00Z"), "w1", "12", "x")],
                                 "TimeGenerated timestamp, WorkspaceId string, DurationMs string, Unknown string")
    got = quality.conformed_records({"PipelineRun": rows}).collect()
    record = json.loads(got[0].Record)
    assert len(got) == 1 and got[0].Table == "PipelineRun" and got[0].ExtraColumns == ["Unknown"]
    assert record["DurationMs"] == 12 and record["RunId"] is None and "Unknown" not in record


def test_a_cycle_writes_its_bundle_and_sums_it_up(spark, scratch_dir):
    tables = cycle.store_bundle(cycle.run_cycle(_fleet(spark), as_of=AS_OF, bundle="full"), os.path.join(scratch_dir, "cycle"))
    rows = {r.TableName: r.Rows for r in cycle.bundle_table_counts(tables, "full").collect()}
    assert rows["pipeline_runs"] == 1 and rows["dataflow_runs"] == 0
    assert spark.read.parquet(os.path.join(scratch_dir, "cycle", "pipeline_runs")).count() == 1
    overall = [r for r in cycle.cycle_summary(tables).collect() if r.Level == "overall"]
    assert [(r.Collected, r.Ingested, r.Errors, r.Status) for r in overall] == [(sum(rows.values()),) * 2 + (0, "completed")]


def test_recommendations_follow_the_monitoring_status(spark):
    status = spark.createDataFrame([("w1", "on"), ("w2", "unknown")], "WorkspaceId string, Status string")
    got = {(r.WorkspaceId, r.DataSource): r.Collect for r in coverage.coverage_recommendations(status).collect()}
    assert len(got) == 9 + 6 and got["w1", "gateway_health"] and not got["w1", "user_activity"] and not got["w2", "user_activity"]


def test_sample_rows_come_from_readable_pages_of_the_endpoint(spark):
    assert {r.page_id for r in reports.sample_rows(_fleet(spark), endpoint="items").collect()} == {2}
    assert reports.sample_rows(_fleet(spark), endpoint="job_instances", n=2).count() == 2


def test_windows_and_levels_are_filtered_before_the_first_shuffle(spark, root_small):
    lines, events = jobs.lines(spark, root_small), jobs.events(spark, root_small)
    assert "2026-10-30" in _plan_below_first_shuffle(gateway.gateway_query_performance(lines, as_of=AS_OF))
    assert "2026-10-30" in _plan_below_first_shuffle(gateway.gateway_severity_counts(events, as_of=AS_OF))
    assert "level" in _plan_below_first_shuffle(gateway.alert_service_errors(events)).split("Filter", 1)[1]


def test_a_silent_period_is_raised_once_over_several_batches(spark):
    times = [ts(f"2026-10-30T{h:02}:00:00Z") for h in (1, 5, 6, 12)]
    rows = spark.createDataFrame([("g", t) for t in times], "GatewayObjectId string, TimeGenerated timestamp")
    raised = []
    for i in range(len(times)):
        stored = rows.filter(rows.TimeGenerated <= times[i])
        run = alerts.silent_gateway_per_batch(lambda stored=stored: stored, lambda df, _: raised.extend(r.GapMinutes for r in df.collect()))
        run(rows.filter(rows.TimeGenerated == times[i]), i)
    assert raised == [240, 360]


def test_access_point_alert_moves_with_the_stream(spark):
    schema = ("TimeGenerated timestamp, WorkspaceId string, WorkspaceName string, OneLakeAccessEnabled boolean, "
              "OneLakeAccessPointEnabled boolean, PublicInternetAccess string")
    off = spark.createDataFrame([(ts("2026-11-10T00:00:00Z"), "w1", "One", True, False, "")], schema)
    on = spark.createDataFrame([(ts("2026-11-12T00:00:00Z"), "w1", "One", True, True, "")], schema)
    raised = []
    run = alerts.access_point_alerts_per_batch(lambda: off, lambda df, _: raised.extend(r.WorkspaceId for r in df.collect()))
    run(on, 0)
    run(on.limit(0), 1)
    assert raised == ["w1"]


def test_runs_can_be_limited_to_chosen_items(spark):
    pages = _fleet(spark)
    assert runs.ingest_datapipe_runs(pages, as_of=AS_OF, pipelines=["p1"]).count() == 1
    assert runs.ingest_datapipe_runs(pages, as_of=AS_OF, pipelines=["other"]).count() == 0
