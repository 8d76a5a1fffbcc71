"""Times and lookbacks that come from calls and not from the records on their pages."""

from __future__ import annotations

import re

from builders import LOG_SCHEMA, listing, page, pages_df, ts
from opslens.operators import runs, sessions

AS_OF = "2026-10-31T00:00:00Z"


def test_an_empty_last_page_counts_towards_the_time_of_its_call(spark):
    rows = [page("datasets", listing([{"id": "m", "name": "Model"}]), ws="w", request="r", at="2026-10-30T12:00:00Z"),
            page("datasets", listing([]), ws="w", request="r", page_no=1, at="2026-10-30T13:00:00Z")]
    [got] = runs.ingest_dataset_metadata(pages_df(spark, rows)).collect()
    assert got["TimeGenerated"].replace(tzinfo=None) == ts("2026-10-30T13:00:00Z").replace(tzinfo=None)

    apps = [{"id": n, "appId": f"app-{n}", "submissionTime": f"2026-10-30T{h}:30:00Z"} for n, h in (("old", "06"), ("new", "08"))]
    rows = [page("spark_applications", listing(apps), ws="w", request="r", at="2026-10-30T12:00:00Z"),
            page("spark_applications", listing([]), ws="w", request="r", page_no=1, at="2026-10-30T14:00:00Z")]
    got = sessions.recent_app_drilldown(pages_df(spark, rows), spark.createDataFrame([], LOG_SCHEMA), as_of=AS_OF).collect()
    assert [r["SessionId"] for r in got] == ["new"]


def test_a_lookback_reads_only_pages_fetched_within_it(spark, root_small):
    pages = spark.read.parquet(f"{root_small}/api_pages.parquet")
    plan = runs.ingest_datapipe_runs(pages, as_of=AS_OF, lookback_hours=24)._jdf.queryExecution().optimizedPlan().toString()
    reads = [line for line in plan.splitlines() if "= job_instances" in line]
    assert reads and all(re.search(r"fetched_at#\d+ >= 2026-10-30 00:00:00", line) for line in reads)


def test_a_workspace_that_left_the_latest_listing_has_no_name(spark):
    rows = [page("workspaces", listing([{"id": "gone", "displayName": "Gone"}, {"id": "here", "displayName": "Old"}]), at="2026-10-29T12:00:00Z"),
            page("workspaces", listing([{"id": "here", "displayName": "Here"}]))]
    rows += [page("livy_sessions", listing([{"id": f"s-{w}", "state": "dead", "createdAt": "2026-10-30T11:00:00Z"}]), ws=w) for w in ("gone", "here")]
    got = sessions.ingest_livy_sessions(pages_df(spark, rows), as_of=AS_OF).collect()
    assert {r["WorkspaceId"]: r["WorkspaceName"] for r in got} == {"gone": None, "here": "Here"}
