"""Pinned edge cases of the table jobs, on hand-built pages."""

from __future__ import annotations

import datetime as dt

from builders import EVENT_SCHEMA, LINE_SCHEMA, LOG_SCHEMA, listing, page, pages_df, ts
from opslens.operators import capacity, gateway, inventory, runs, security, sessions, workspace

AS_OF = "2026-10-31T00:00:00Z"
WS = "11111111-2222-3333-4444-555555555555"


def _items(*recs, at="2026-10-30T00:00:00Z"):
    return page("items", listing(list(recs)), ws=WS, at=at)


def test_run_without_end_has_no_duration_and_uses_start(spark):
    rows = [
        _items({"id": "p1", "displayName": "pipe", "type": "DataPipeline"}),
        page("job_instances", listing([{"id": "r1", "status": "InProgress", "startTimeUtc": "2026-10-30T10:00:00Z"}]),
             ws=WS, item="p1"),
    ]
    out = runs.ingest_datapipe_runs(pages_df(spark, rows), as_of=AS_OF).collect()
    assert len(out) == 1
    assert out[0]["DurationMs"] is None
    assert out[0]["TimeGenerated"] == ts("2026-10-30T10:00:00Z").replace(tzinfo=None)


def test_duration_truncates_and_keeps_sub_second_parts(spark):
    rows = [
        _items({"id": "p1", "displayName": "pipe", "type": "DataPipeline"}),
        page("job_instances", listing([
            {"id": "r1", "status": "Completed", "startTimeUtc": "2026-10-30T10:00:00Z",
             "endTimeUtc": "2026-10-30T10:00:01.0019999Z"},
            {"id": "r2", "status": "Completed", "startTimeUtc": "2026-10-30T10:00:05Z",
             "endTimeUtc": "2026-10-30T10:00:03.5Z"},
        ]), ws=WS, item="p1"),
    ]
    out = {r["RunId"]: r["DurationMs"] for r in runs.ingest_datapipe_runs(pages_df(spark, rows), as_of=AS_OF).collect()}
    assert out == {"r1": 1001, "r2": -1500}


def test_junk_start_is_dropped_by_run_lookback_but_kept_by_session_lookback(spark):
    rows = [
        _items({"id": "p1", "displayName": "pipe", "type": "DataPipeline"}),
        page("job_instances", listing([{"id": "r1", "status": "Failed", "startTimeUtc": "not-a-date"}]), ws=WS, item="p1"),
        page("livy_sessions", listing([{"id": "s1", "state": "idle", "submittedDateTime": "20261005T100000"}]), ws=WS),
    ]
    df = pages_df(spark, rows)
    assert runs.ingest_datapipe_runs(df, as_of=AS_OF).count() == 0
    assert sessions.ingest_livy_sessions(df, as_of=AS_OF).count() == 1


def test_refresh_job_type_absent_is_kept_and_explicit_null_dropped(spark):
    rows = [
        _items({"id": "m1", "displayName": "model", "type": "SemanticModel"}),
        page("job_instances", listing([
            {"id": "a", "status": "Completed", "startTimeUtc": "2026-10-30T10:00:00Z", "endTimeUtc": "2026-10-30T10:05:00Z"},
            {"id": "b", "jobType": None, "status": "Completed", "startTimeUtc": "2026-10-30T10:00:00Z"},
            {"id": "c", "jobType": "DefaultDatasetRefresh", "status": "Failed", "startTimeUtc": "2026-10-30T11:00:00Z",
             "failureReason": {"errorCode": "E1", "message": "made-up failure"}},
        ]), ws=WS, item="m1"),
    ]
    df = pages_df(spark, rows)
    ids = sorted(r["RefreshId"] for r in runs.ingest_dataset_refreshes(df, as_of=AS_OF).collect())
    assert ids == ["a", "c"]
    err = {r["RefreshId"]: (r["ErrorCode"], r["ErrorMessage"]) for r in runs.ingest_dataset_refresh_errors(df, as_of=AS_OF).collect()}
    assert err["c"] == ("E1", "made-up failure")
    assert err["a"] == (None, None)


def test_activity_duration_and_counter_fallbacks(spark):
    acts = [
        {"activityName": "a", "status": "Succeeded", "startTimeUtc": "2026-10-30T10:00:00Z",
         "endTimeUtc": "2026-10-30T10:03:00Z", "durationInMs": 0, "output": {"dataRead": 0, "rowsRead": 7}},
        {"ActivityName": "b", "Status": "Succeeded", "ActivityRunStart": "2026-10-30T10:00:00Z",
         "DurationInMs": 42, "output": {"dataRead": 0}},
        {"activityName": "c", "activityRunStart": "2026-10-30T10:00:00Z", "output": {"bytesRead": 0},
         "error": {"code": "X1", "message": "made-up error"}},
    ]
    rows = [page("activity_runs", listing(acts), ws=WS, item="p1", parent="run1")]
    out = {r["ActivityName"]: r for r in runs.ingest_activity_runs(pages_df(spark, rows)).collect()}
    assert out["a"]["DurationMs"] == 180000 and out["a"]["DataRead"] == 7
    assert out["b"]["DurationMs"] == 42 and out["b"]["DataRead"] is None
    assert out["c"]["DataRead"] == 0 and out["c"]["ErrorCode"] == "X1"
    assert out["a"]["RunId"] == "run1" and out["a"]["PipelineName"] == "p1"


def test_resource_document_with_empty_driver_gives_executor_rows_only(spark):
    doc = {"timestamp": "2026-10-30T10:00:00Z", "driver": {},
           "executors": [{"executorId": "1", "cpuUsagePercent": 10.0}, {"executorId": "2", "cpuUsagePercent": 20.0}]}
    rows = [page("resource_usage", doc, ws=WS, item="s1", parent="app1")]
    out = sessions.ingest_resource_usage(pages_df(spark, rows), as_of=AS_OF).collect()
    assert sorted((r["ResourceType"], r["ExecutorId"]) for r in out) == [("executor", "1"), ("executor", "2")]


def test_log_tail_numbers_before_dropping_blank_lines(spark):
    logs = spark.createDataFrame(
        [(1, WS, "s1", "app1", "driver", ts("2026-10-30T10:00:00Z"), 200, "a\nb\n\nc\n"),
         (2, WS, "s2", "app2", "driver", ts("2026-10-30T10:00:00Z"), 200, "x\r\n \t\n26/10/30 09:00:00 WARN Net: outbound call\r\n")],
        LOG_SCHEMA,
    )
    out = sessions.ingest_spark_log_tail(logs, n=4).filter("SessionId = 's1'").orderBy("LineNumber").collect()
    assert [(r["LineNumber"], r["LogMessage"]) for r in out] == [(1, "b"), (3, "c")]
    s = {r["SequenceNumber"]: r for r in sessions.structured_logs(logs).filter("SessionId = 's2'").collect()}
    assert s[1]["LogMessage"] == "x" and s[1]["LogLevel"] is None
    assert s[3]["LogLevel"] == "WARN" and s[3]["LogTimestamp"] == dt.datetime(2026, 10, 30, 9, 0)


def test_git_conflicts_ignore_null_none_and_blank(spark):
    body = {"workspaceHead": "h", "remoteCommitHash": "r",
            "changes": [{"conflictType": None}, {"conflictType": "None"}, {"conflictType": ""}, {"conflictType": "Conflict"}]}
    rows = [page("git_status", body, ws=WS)]
    r = inventory.git_status(pages_df(spark, rows), as_of=AS_OF).collect()[0]
    assert (r["ChangeCount"], r["ConflictCount"]) == (4, 1)


def test_admin_denied_uses_next_plain_view_and_other_failures_give_nothing(spark):
    ws2 = "99999999-2222-3333-4444-555555555555"
    rows = [
        page("workspace_admin", {"errorCode": "InsufficientPrivileges"}, ws=WS, status=403, at="2026-10-30T10:00:00Z"),
        page("workspace", {"displayName": "plain", "type": "Workspace"}, ws=WS, at="2026-10-30T10:00:20Z"),
        page("workspace_admin", None, ws=ws2, status=500, at="2026-10-30T10:00:00Z"),
    ]
    out = workspace.workspace_config(pages_df(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert r["WorkspaceName"] == "plain" and r["Note"] == workspace.LIMITED_NOTE
    assert r["OneLakeAccessEnabled"] is False and r["PublicInternetAccess"] == ""


def test_admin_view_defaults_apply_to_missing_keys_only(spark):
    body = {"displayName": "w", "settings": {"publicInternetAccess": None}, "oneLakeAccessEnabled": None}
    rows = [page("workspace_admin", body, ws=WS)]
    r = workspace.workspace_config(pages_df(spark, rows)).collect()[0]
    assert r["PublicInternetAccess"] is None and r["OneLakeAccessEnabled"] is None
    assert r["GitEnabled"] is False and r["Description"] == ""


def test_refresh_summary_counts_statuses_without_case(spark):
    rows = [
        _items({"id": "m1", "displayName": "model", "type": "SemanticModel"},
               {"id": "m2", "displayName": "idle model", "type": "SemanticModel"}),
        page("job_instances", listing([
            {"id": "a", "status": "COMPLETED", "startTimeUtc": "2026-10-30T10:00:00Z"},
            {"id": "b", "status": "failed", "startTimeUtc": "2026-10-30T11:00:00Z"},
            {"id": "c", "status": "Cancelled", "startTimeUtc": "2026-10-30T12:00:00Z"},
        ]), ws=WS, item="m1"),
    ]
    out = {r["DatasetId"]: r for r in inventory.refresh_summary(pages_df(spark, rows), as_of=AS_OF).collect()}
    assert (out["m1"]["TotalRefreshes"], out["m1"]["CompletedRefreshes"], out["m1"]["FailedRefreshes"]) == (3, 1, 1)
    assert (out["m2"]["TotalRefreshes"], out["m2"]["CompletedRefreshes"]) == (0, 0)


def test_latest_high_memory_filters_before_picking(spark):
    rows = [
        page("capacity_workloads", listing([{"name": "AI", "state": "Enabled", "maxMemoryPercentageSetByUser": 80}]),
             parent="cap1", at="2026-10-30T08:00:00Z"),
        page("capacity_workloads", listing([{"name": "AI", "state": "Enabled", "maxMemoryPercentageSetByUser": 20}]),
             parent="cap1", at="2026-10-30T10:00:00Z"),
    ]
    out = capacity.latest_high_memory(pages_df(spark, rows), as_of=AS_OF).collect()
    assert [r["MaxMemoryPercentage"] for r in out] == [80.0]


def test_egress_correlation_keeps_only_gaps_strictly_inside_four_hours(spark):
    created = ts("2026-10-30T12:00:00Z")
    creations = spark.createDataFrame([(WS, "admin@example.test", "nb", created)],
                                      "WorkspaceId string, UserId string, ItemName string, NotebookCreated timestamp")
    calls = spark.createDataFrame(
        [(WS, created, "same instant"), (WS, created + dt.timedelta(hours=3, minutes=59), "inside"),
         (WS, created + dt.timedelta(hours=4), "at the edge")],
        "WorkspaceId string, NetworkCall timestamp, LogMessage string",
    )
    oap = spark.createDataFrame([(WS, "ws")], "WorkspaceId string, WorkspaceName string")
    out = security.correlate_egress(creations, calls, oap).collect()
    assert [r["LogMessage"] for r in out] == ["inside"]


def _exec_line(i, success, minute):
    return f"q{i},gw1,src,DirectQuery,100,10,{success},,2026-10-30T10:{minute:02d}:00Z"


def test_failure_rate_alert_needs_more_than_ten_percent(spark):
    path_a = "D:/gw/Report/QueryExecutionReport_20261030_00.csv"
    rows = [("gw1", path_a, i + 1, _exec_line(i, "False" if i < 1 else "True", 1), ts("2026-10-30T11:00:00Z"))
            for i in range(10)]
    path_b = "D:/gw/Report/QueryExecutionReport_20261030_01.csv"
    rows += [("gw2", path_b, i + 1, _exec_line(i, "false" if i < 2 else "true", 31), ts("2026-10-30T11:00:00Z"))
             for i in range(10)]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    out = gateway.alert_failure_rate(lines).collect()
    starts = sorted(r["WindowStart"] for r in out)
    assert starts == [dt.datetime(2026, 10, 30, 10, 20), dt.datetime(2026, 10, 30, 10, 25), dt.datetime(2026, 10, 30, 10, 30)]
    assert all(r["FailedQueries"] == 2 and r["TotalQueries"] == 10 for r in out)


def test_gateway_events_keep_relevant_channels_once(spark):
    t = ts("2026-10-30T10:00:00Z")
    rows = [
        (1, "gw1", "DataGateway/Operational", "DataGatewayService", 2, 10, t, t, "made-up error"),
        (1, "gw1", "DataGateway/Operational", "DataGatewayService", 2, 10, t, t, "made-up error"),
        (2, "gw1", "DataGateway/Operational", "DataGatewayService", 4, 11, t, t, "info"),
        (3, "gw1", "Application", "DataGatewayService", None, 12, t, t, "app event"),
        (4, "gw1", "System", "DataGatewayService", 1, 13, t, t, "system"),
    ]
    out = {r["RecordId"]: r["Severity"] for r in gateway.gateway_events(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()}
    assert out == {1: "Error", 3: "Unknown"}
