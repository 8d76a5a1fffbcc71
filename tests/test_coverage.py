"""Collection strategies over monitoring states."""

from __future__ import annotations

from builders import listing, page, pages_df
from opslens.operators import coverage

EXPECTED = {
    ("full", "on"): 9, ("full", "off"): 9, ("full", "unknown"): 9,
    ("auto", "on"): 7, ("auto", "off"): 9, ("auto", "unknown"): 7,
    ("complement", "on"): 3, ("complement", "off"): 5, ("complement", "unknown"): 3,
    ("minimal", "on"): 3, ("minimal", "off"): 3, ("minimal", "unknown"): 3,
}


def test_strategy_matrix(spark):
    status = spark.createDataFrame([("w-on", "on"), ("w-off", "off"), ("w-unknown", "unknown")],
                                   "WorkspaceId string, Status string")
    got = {(r["Strategy"], r["Status"]): r["Collected"] for r in coverage.strategy_comparison(status).collect()}
    assert got == EXPECTED


def test_invalid_strategy_counts_as_auto(spark):
    status = spark.createDataFrame([("w-on", "on")], "WorkspaceId string, Status string")
    got = coverage.collection_decisions(status, strategy="bogus").collect()
    assert {r["Strategy"] for r in got} == {"auto"}
    assert sum(r["Collect"] for r in got) == 7


def test_a_failed_latest_listing_leaves_the_status_unknown(spark):
    monitor = listing([{"id": "e", "type": "Eventhouse", "displayName": "My Monitoring"}])
    rows = [page("workspaces", listing([{"id": w} for w in ("failed", "listed", "empty", "never")]))]
    rows += [page("items", monitor, ws=w, at="2026-10-29T12:00:00Z") for w in ("failed", "listed", "empty")]
    rows += [page("items", {"errorCode": "x"}, ws="failed", status=403), page("items", monitor, ws="listed"),
             page("items", listing([]), ws="empty"), page("items", None, ws="listed", status=500, at="2026-11-01T00:00:00Z")]
    got = coverage.detect_native_monitoring(pages_df(spark, rows), as_of="2026-10-31T00:00:00Z").collect()
    assert {r["WorkspaceId"]: (r["Status"], r["Method"], r["EventhouseId"]) for r in got} == {
        "failed": ("unknown", None, None), "listed": ("on", "items_scan", "e"), "empty": ("off", "items_scan", None),
        "never": ("unknown", None, None)}
