"""Reading report and event files from a folder gives the landed-line shape."""

from __future__ import annotations

import json
import os

from opslens.operators import gateway
from opslens.sources.gateway_files import read_exported_events, read_report_files


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_report_files_round_trip_to_lines(spark, scratch_dir):
    # Made-up gateway report files: one execution report with a header, a CRLF line and a final newline,
    # one counter report without a final newline, and an info log that must be ignored.
    base = os.path.join(scratch_dir, "gw")
    exec_text = ("QueryTrackingId,GatewayObjectId,DataSource,QueryType,QueryExecutionDuration,DataProcessingDuration,"
                 "Success,ErrorMessage,QueryExecutionEndTimeUTC\n"
                 "q1,g1,src,DirectQuery,100,10,True,,2026-10-30T10:00:00Z\r\n"
                 "q2,g1,src,DirectQuery,200,20,false,made-up error,2026-10-30T10:05:00Z\n")
    _write(os.path.join(base, "gw01", "Report", "QueryExecutionReport_20261030_00.csv"), exec_text)
    _write(os.path.join(base, "gw01", "Report", "SystemCounterAggregationReport_20261030_00.csv"),
           "GatewayObjectId,CounterName,Max,Min,Average,AggregationStartTimeUTC,AggregationEndTimeUTC\n"
           "g1,SystemCPUPercent,90,70,85,2026-10-30T10:00:00Z,2026-10-30T10:05:00Z")
    _write(os.path.join(base, "gw01", "Report", "GatewayInfo_20261030_00.log"), "not a report\n")
    lines = read_report_files(spark, base)
    got = sorted((r["computer"], os.path.basename(r["file_path"]), r["line_no"], r["line"]) for r in lines.collect())
    assert [g[2] for g in got if g[1].startswith("QueryExecution")] == [1, 2, 3]
    assert [g[2] for g in got if g[1].startswith("SystemCounter")] == [1, 2]
    assert all(g[0] == "gw01" for g in got)
    ex = {r["QueryTrackingId"]: r for r in gateway.gateway_query_executions(lines).collect()}
    assert set(ex) == {"q1", "q2"} and ex["q1"]["Success"] is True and ex["q2"]["ErrorMessage"] == "made-up error"
    assert gateway.gateway_counters(lines).first()["Average"] == 85.0


def test_exported_events_read_with_event_columns(spark, scratch_dir):
    # A made-up exported event.
    rec = {"record_id": 7, "computer": "gw01", "channel": "Application", "provider": "DataGatewayService", "level": 2,
           "event_code": 1, "time_created": "2026-10-30T10:00:00Z", "collected_at": "2026-10-30T10:01:00Z",
           "message": "made-up failure"}
    _write(os.path.join(scratch_dir, "events", "part-0.json"), json.dumps(rec) + "\n")
    ev = gateway.gateway_events(read_exported_events(spark, os.path.join(scratch_dir, "events"))).collect()
    assert [(r["RecordId"], r["Severity"]) for r in ev] == [(7, "Error")]


def test_report_file_stream_equals_batch(spark, scratch_dir):
    from opslens.sources.gateway_files import stream_report_files
    from opslens.streaming import alerts

    base = os.path.join(scratch_dir, "gw")
    header = ("QueryTrackingId,GatewayObjectId,DataSource,QueryType,QueryExecutionDuration,DataProcessingDuration,"
              "Success,ErrorMessage,QueryExecutionEndTimeUTC\n")
    # Made-up report files arriving one after another.
    for day in range(3):
        rows = "".join(f"q{day}{i},g1,src,DirectQuery,{100 + i},1,true,,2026-10-2{day}T10:0{i}:00Z\n" for i in range(4))
        _write(os.path.join(base, "gw01", "Report", f"QueryExecutionReport_2026102{day}_00.csv"), header + rows)
    stream = stream_report_files(spark, base, max_files_per_trigger=1)
    out = os.path.join(scratch_dir, "rows")
    alerts.write_append(alerts.execution_stream(stream), path=out,
                        checkpoint_path=os.path.join(scratch_dir, "cp")).awaitTermination()
    got = sorted(r["QueryTrackingId"] for r in spark.read.parquet(out).collect())
    want = sorted(r["QueryTrackingId"] for r in gateway.gateway_query_executions(read_report_files(spark, base)).collect())
    assert got == want and len(want) == 12
