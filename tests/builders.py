"""Small hand-built landed tables for unit tests. Every id, name and message
in them is made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import json

PAGE_SCHEMA = (
    "page_id long, request_id string, endpoint string, workspace_id string, item_id string, parent_id string, "
    "page_no int, fetched_at timestamp, http_status int, body string"
)
LINE_SCHEMA = "computer string, file_path string, line_no int, line string, collected_at timestamp"
LOG_SCHEMA = (
    "log_id long, workspace_id string, session_id string, application_id string, log_type string, "
    "fetched_at timestamp, http_status int, content string"
)
EVENT_SCHEMA = (
    "record_id long, computer string, channel string, provider string, level int, event_code int, "
    "time_created timestamp, collected_at timestamp, message string"
)

_ids = itertools.count(1)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc)


def page(endpoint, body, *, ws=None, item=None, parent=None, page_no=0, at="2026-10-30T12:00:00Z", status=200,
         request=None, page_id=None):
    pid = page_id if page_id is not None else next(_ids)
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (pid, request or f"rq{pid}", endpoint, ws, item, parent, page_no, ts(at), status, text)


def pages_df(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def listing(records):
    return {"value": records}
