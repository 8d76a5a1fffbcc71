"""Delivery: batches sent once although tasks are repeated, and one row per collected table."""

from __future__ import annotations

import json
import os
import uuid

import pandas as pd
import pytest
from opslens.plans import cycle


def test_every_table_has_a_row_and_reading_it_again_sends_nothing(spark, scratch_dir):
    def sender(table, body):
        with open(os.path.join(scratch_dir, uuid.uuid4().hex), "w") as f:
            json.dump([table, json.loads(body)], f)
        return 400 if table == "refused" else 200

    def rows(n):
        return spark.range(n).selectExpr("id", "repeat('x', IF(id = 7, 1000001, 10)) AS note")

    result = cycle.collect_and_deliver({"good": rows(2500), "refused": rows(3), "empty": rows(0)}, sender=sender, backoff_seconds=0)
    for _ in range(2):
        got = {r["TableName"]: tuple(r)[1:] for r in result.collect()}
        assert got["refused"] == (3, 1, 0, 3, 0.0, "partial") and got["empty"] == (0, 0, 0, 0, 0.0, "skipped")
        assert got["good"][0] == got["good"][2] == 2500 and got["good"][3:] == (0, 100.0, "completed")
        calls = [json.load(open(os.path.join(scratch_dir, f))) for f in os.listdir(scratch_dir)]
        good = [records for table, records in calls if table == "good"]
        assert sorted(r["id"] for records in good for r in records) == list(range(2500)) and len(good) == got["good"][1]
        assert all(len(records) <= 1000 for records in good) and [r["id"] for records in good if len(records) == 1 for r in records] == [7]
        assert len(calls) - len(good) == 3  # the refused batch was tried three times
