"""Landing typed tables twice appends nothing the second time."""

from __future__ import annotations

import os

from opslens.plans.landing import land_tables

AS_OF = "2026-10-31T00:00:00Z"


def test_rerun_does_not_duplicate_rows(spark, root_small, scratch_dir):
    out = os.path.join(scratch_dir, "tables")
    first = {r["TableName"]: r["Rows"] for r in land_tables(spark, root_small, out, as_of=AS_OF).collect()}
    second = {r["TableName"]: r["Rows"] for r in land_tables(spark, root_small, out, as_of=AS_OF).collect()}
    assert first == second
    assert first["gateway_query_executions"] > 0 and first["quarantine"] > 0
    assert os.path.isdir(os.path.join(out, "pipeline_runs"))
    assert any(n.startswith("event_date=") for n in os.listdir(os.path.join(out, "user_activity")))


def test_checked_records_split_into_valid_and_quarantine(spark, root_small, scratch_dir):
    from opslens.operators import quality
    from opslens.plans.landing import land_checked_records
    from opslens.sources.pages import read_table

    out = os.path.join(scratch_dir, "checked")
    first = {r["Part"]: r["Rows"] for r in land_checked_records(spark, root_small, out).collect()}
    again = {r["Part"]: r["Rows"] for r in land_checked_records(spark, root_small, out).collect()}
    checks = quality.check_required_fields(read_table(spark, root_small, "api_pages"))
    assert first == again
    assert first["valid"] == checks.filter("Valid").count()
    assert first["quarantine"] == checks.filter("NOT Valid").count()
