"""Laws of smaller jobs on hand-built pages (all ids and names are made up)."""

from __future__ import annotations

import datetime as dt

from builders import listing, page, pages_df, ts
from opslens.operators import audit, capacity, quality, security
from opslens.sources import scopes
from opslens.streaming import alerts

AS_OF = "2026-10-31T00:00:00Z"


def test_approximate_enabled_workloads_within_bound(spark):
    recs = [{"name": f"w{i}", "state": "Enabled"} for i in range(300)]
    rows = [page("capacity_workloads", listing(recs[k:k + 50]), parent="cap1", at=f"2026-10-30T{k // 50:02d}:00:00Z")
            for k in range(0, 300, 50)]
    rows.append(page("capacity_workloads", listing([{"name": "x", "state": "Enabled"}]), parent="cap2"))
    df = pages_df(spark, rows)
    exact = {r["CapacityId"]: r["EnabledWorkloads"] for r in capacity.enabled_workloads(df, as_of=AS_OF).collect()}
    approx = {r["CapacityId"]: r["EnabledWorkloadsApprox"] for r in capacity.enabled_workloads_approx(df, as_of=AS_OF).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= max(1, 0.05 * v)


def test_tag_key_collisions_get_suffixes_in_code_point_order(spark):
    apps = [{"id": "s1", "tags": {"a-b": "1", "a b": "2", "a_b": "3", "": "4", "9x": "5"}}]
    rows = [page("spark_applications", listing(apps), ws="w1")]
    got = {r["Key"]: r["Column"] for r in quality.sanitize_columns(pages_df(spark, rows)).collect()}
    assert got == {"a b": "a_b", "a-b": "a_b_2", "a_b": "a_b_3", "": "Unknown", "9x": "Col_9x"}


def test_audit_windows_cut_at_midnight_and_clip_to_28_days(spark):
    rows = [page("workspaces", listing([{"id": "w1"}, {"id": "w2"}]))]
    df = pages_df(spark, rows)
    got = sorted((r["WindowStart"], r["WindowEnd"]) for r in
                 scopes.audit_request_windows(df, as_of="2026-10-31T06:00:00Z", lookback_hours=30).filter("WorkspaceId = 'w1'").collect())
    assert got == [(dt.datetime(2026, 10, 30, 0, 0), dt.datetime(2026, 10, 31, 0, 0)),
                   (dt.datetime(2026, 10, 31, 0, 0), dt.datetime(2026, 10, 31, 6, 0))]
    long = scopes.audit_request_windows(df, as_of=AS_OF, lookback_hours=720).filter("WorkspaceId = 'w1'").collect()
    assert len(long) == 28 and min(r["WindowStart"] for r in long) == dt.datetime(2026, 10, 3)


def test_access_fallback_only_for_reachable_workspaces(spark):
    rows = [
        page("workspaces", listing([{"id": "w1"}, {"id": "w2"}, {"id": "w3"}])),
        page("workspace_admin", {"displayName": "one"}, ws="w1", at="2026-10-30T00:00:00Z"),
        page("workspace", {"type": "Workspace"}, ws="w2", at="2026-10-30T00:00:00Z"),
        page("workspace_admin", {"errorCode": "x"}, ws="w3", status=403),
    ]
    df = pages_df(spark, rows)
    got = {r["WorkspaceId"]: r["WorkspaceName"] for r in audit.workspace_access_fallback(df, as_of=AS_OF).collect()}
    assert got == {"w1": "one", "w2": "Unknown"}
    named = audit.workspace_access_fallback(df, as_of=AS_OF, workspaces=["w2", "w2", "w9"]).collect()
    assert [r["WorkspaceId"] for r in named] == ["w2"] and named[0]["Synthetic"] is True


def test_egress_per_batch_equals_batch_correlation(spark):
    t0 = ts("2026-10-30T12:00:00Z")
    creations = spark.createDataFrame(
        [("w1", "admin@example.test", "nb1", t0), ("w1", "admin@example.test", "nb2", t0 + dt.timedelta(hours=2))],
        "WorkspaceId string, UserId string, ItemName string, NotebookCreated timestamp")
    calls = spark.createDataFrame(
        [("w1", t0 + dt.timedelta(hours=1), "outbound 1"), ("w1", t0 + dt.timedelta(hours=5), "outbound 2")],
        "WorkspaceId string, NetworkCall timestamp, LogMessage string")
    oap = spark.createDataFrame([("w1", "ws one")], "WorkspaceId string, WorkspaceName string")
    want = sorted(tuple(r) for r in security.correlate_egress(creations, calls, oap).collect())
    got = []

    def sink(df, batch_id):
        got.extend(tuple(r) for r in df.collect())

    # Creations were stored first; the calls then arrive in two micro-batches.
    run = alerts.egress_per_batch(lambda: creations, lambda: calls, lambda: oap, sink)
    run(calls.filter("LogMessage = 'outbound 1'"), 0)
    run(calls.filter("LogMessage = 'outbound 2'"), 1)
    assert sorted(got) == want and len(want) == 2


def test_access_fallback_takes_first_ten_in_response_order(spark):
    from opslens.operators import audit as audit_ops

    first_page = [{"id": f"w{i:02d}"} for i in range(8)]
    second_page = [{"id": f"w{i:02d}"} for i in range(8, 12)]
    rows = [page("workspaces", dict(listing(first_page), continuationToken="t"), page_no=0, request="call1"),
            page("workspaces", listing(second_page), page_no=1, request="call1")]
    rows += [page("workspace", {"displayName": f"n{i}"}, ws=f"w{i:02d}") for i in range(12)]
    got = sorted(r["WorkspaceId"] for r in audit_ops.workspace_access_fallback(pages_df(spark, rows), as_of=AS_OF).collect())
    assert got == [f"w{i:02d}" for i in range(10)]


def test_applications_keep_unknown_times_and_first_n_in_order(spark):
    from opslens.operators import sessions

    apps = [{"id": "s1", "submissionTime": "2026-10-30T12:00:00Z"}, {"id": "s2", "submissionTime": "not-a-date"},
            {"id": "s3", "submissionTime": "2026-10-01T00:00:00Z"}, {"id": "s4"}, {"id": "s5"}]
    rows = [page("spark_applications", listing(apps), ws="w1", at="2026-10-30T18:00:00Z")]
    got = [r["SessionId"] for r in sessions.ingest_spark_applications(pages_df(spark, rows), as_of=AS_OF, n=3)
           .orderBy("SessionId").collect()]
    assert got == ["s1", "s2", "s4"]


def test_required_keys_null_counts_as_present_and_bad_pages_quarantine(spark):
    rec_ok = {"id": "r1", "itemId": "i", "status": "s", "startTimeUtc": None, "endTimeUtc": None, "jobType": None}
    rec_missing = {"id": "r2", "status": "s"}
    rows = [page("job_instances", listing([rec_ok, rec_missing]), ws="w1", item="i", page_id=501),
            page("job_instances", "not json at all", ws="w1", item="i", page_id=502)]  # made-up unreadable body
    got = {(r["page_id"], r["Position"]): (r["Valid"], r["Missing"]) for r in
           quality.check_required_fields(pages_df(spark, rows)).collect()}
    assert got[(501, 0)] == (True, [])
    assert got[(501, 1)] == (False, ["endTimeUtc", "itemId", "jobType", "startTimeUtc"])
    assert got[(502, None)][0] is False and len(got[(502, None)][1]) == 6


def test_lineage_edge_reported_by_both_ends_counts_once(spark):
    from opslens.operators import inventory

    rows = [
        page("items", listing([{"id": "a", "type": "Lakehouse"}, {"id": "b", "type": "Notebook"}]), ws="w1"),
        page("lineage", {"downstreamItems": [{"id": "b"}]}, ws="w1", item="a"),
        page("lineage", {"upstreamItems": [{"id": "a"}], "downstreamItems": [{"id": "c"}]}, ws="w1", item="b"),
    ]
    got = sorted((r["SourceId"], r["TargetId"], r["SourceType"], r["TargetType"])
                 for r in inventory.lineage_edges(pages_df(spark, rows)).collect())
    assert got == [("a", "b", "Lakehouse", "Notebook"), ("b", "c", "Notebook", None)]


def test_mirroring_status_unknown_when_the_call_failed(spark):
    from opslens.operators import inventory

    rows = [
        page("items", listing([{"id": "m1", "type": "MirroredDatabase"}, {"id": "m2", "type": "MirroredDatabase"},
                               {"id": "m3", "type": "MirroredDatabase"}]), ws="w1", at="2026-10-29T00:00:00Z"),
        page("mirroring_status", {"status": "Running", "lastSyncTime": "2026-10-29T10:00:00Z"}, ws="w1", item="m1"),
        page("mirroring_status", {"errorCode": "x"}, ws="w1", item="m2", status=500),
    ]
    got = {r["MirrorId"]: (r["Status"], r["LastSyncTime"]) for r in
           inventory.mirroring_status(pages_df(spark, rows), as_of=AS_OF).collect()}
    assert got["m1"] == ("Running", dt.datetime(2026, 10, 29, 10, 0))
    assert got["m2"] == ("Unknown", None) and got["m3"] == ("Unknown", None)
