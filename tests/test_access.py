"""Role changes, unused roles and query shapes on small hand-built tables."""

from __future__ import annotations

import base64

from builders import LINE_SCHEMA, listing, page, ts
from opslens.operators import gateway

AS_OF = "2026-10-31T00:00:00Z"


def role(person, name, upn=None):
    return {"principal": {"id": person, **({"userDetails": {"userPrincipalName": upn}} if upn else {})}, "role": name}


def poll(day, roles, **more):
    return page("role_assignments", listing(roles), ws="W", at=f"2026-10-{day}T06:00:00Z", **more)


def event(name, at, user, operation="UpdateWorkspaceAccess"):
    return {"Id": name, "CreationTime": at, "Operation": operation, "UserId": user, "WorkspaceId": "w"}


def test_queries_that_differ_in_quoted_text_and_digits_share_a_shape(spark):
    def start(n, tracking, text):
        line = f"{tracking},g,src,DirectQuery,{base64.b64encode(text.encode()).decode()},2026-10-20T06:00:0{n}Z"
        return "gw", "D:/gw/Report/QueryStartReport_20261020_00.csv", n + 1, line, ts("2026-10-20T07:00:00Z")

    def execution(n, tracking, ok, took):
        return ("gw", "D:/gw/Report/QueryExecutionReport_20261020_00.csv", n + 1, f"{tracking},g,src,DirectQuery,{took},1,{ok},,2026-10-20T06:30:00Z",
                ts("2026-10-20T07:00:00Z"))

    lines = [start(1, "q1", "SELECT  x FROM t1\nWHERE a = 'it, 5'"), start(2, "q2", "SELECT x FROM t22 WHERE a = ''"), start(3, "", "select x"),
             execution(1, "q1", "true", 10), execution(2, "q1", "false", 30), execution(3, "", "true", 99), execution(4, "other", "true", 99)]
    got = {r["Shape"]: tuple(r)[2:7] for r in gateway.gateway_costly_queries(spark.createDataFrame(lines, LINE_SCHEMA)).collect()}
    assert got == {"SELECT x FROM t? WHERE a = ?": (3, 1, 1, 40, 30), "select x": (1, 1, 0, None, None)}
