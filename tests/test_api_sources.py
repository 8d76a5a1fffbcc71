"""Fetching pages through an in-process fake transport: paging, skips, retries."""

from __future__ import annotations

import json

from opslens.sources.api import fetch_pages


def test_fetch_follows_tokens_skips_denied_parents_and_retries(spark):
    requests = spark.createDataFrame(
        [("job_instances", "w1", "i1", None), ("job_instances", "w1", "i2", None),
         ("job_instances", "w1", "i3", None), ("job_instances", "w1", "i4", None)],
        "endpoint string, workspace_id string, item_id string, parent_id string",
    ).selectExpr("*", "CAST(NULL AS TIMESTAMP) AS window_start", "CAST(NULL AS TIMESTAMP) AS window_end")

    def transport(req, token):
        # Made-up responses: i1 pages twice, i2 is forbidden, i3 is throttled once, i4 always fails.
        item = req["item_id"]
        if item == "i1":
            if token is None:
                return 200, json.dumps({"value": [{"id": "r1"}], "continuationToken": "t1"})
            return 200, json.dumps({"value": [{"id": "r2"}]})
        if item == "i2":
            return 403, json.dumps({"errorCode": "Forbidden"})
        if item == "i3":
            if not getattr(transport, "seen", False):
                transport.seen = True
                return 429, None
            return 200, json.dumps({"value": []})
        return 500, None

    got = fetch_pages(requests, transport, max_attempts=3, backoff_seconds=0).collect()
    by_item = {}
    for r in got:
        by_item.setdefault(r["item_id"], []).append((r["page_no"], r["http_status"]))
    assert sorted(by_item["i1"]) == [(0, 200), (1, 200)]
    assert by_item["i2"] == [(0, 403)]
    assert by_item["i3"] == [(0, 200)]
    assert by_item["i4"] == [(0, 500)]
