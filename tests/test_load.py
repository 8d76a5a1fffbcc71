"""Running totals, load of capacities and slow runs on small hand-built pages."""

from __future__ import annotations

import datetime as dt
import random

from builders import listing, page, pages_df, ts
from opslens.functions.running import running_totals
from opslens.operators import load, runs
from pyspark.sql import functions as F

DAY = "2026-10-20T"


def run(name, start, end=None, status="Completed"):
    return {"id": name, "status": status, "startTimeUtc": f"{start}Z", **({"endTimeUtc": f"{end}Z"} if end else {})}


def fleet(spark, records, extra=()):
    return pages_df(spark, [page("workspaces", listing([{"id": "w", "capacityId": "c"}, {"id": "x"}])),
                            page("job_instances", listing(records), ws="w", item="i"),
                            page("job_instances", listing([run("elsewhere", f"{DAY}08:00:00", f"{DAY}09:00:00")]), ws="x", item="i"), *extra])


def test_running_totals_equal_a_plain_sum(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None]), i, rng.randrange(5), "x") for i in rng.sample(range(1000), 300)]
    got = running_totals(spark.createDataFrame(rows, "k string, t long, n long, note string"), ["k"], ["t"], ["n"],
                         block=F.floor(F.col("t") / 50)).collect()
    assert {(r["k"], r["t"]): r["n"] for r in got} == {
        (k, t): sum(n for key, at, n, _ in rows if key == k and at <= t) for k, t, _, _ in rows}


def test_a_long_run_counts_in_every_hour_and_an_end_frees_its_place(spark):
    records = [run("long", f"{DAY}08:30:00", f"{DAY}13:00:00"), run("a", f"{DAY}08:40:00", f"{DAY}08:50:00"),
               run("b", f"{DAY}08:50:00", f"{DAY}08:55:00"), run("open", f"{DAY}20:00:00", status="InProgress"),
               run("empty", f"{DAY}05:00:00", f"{DAY}05:00:00"), run("lost", f"{DAY}06:00:00", status="Failed")]
    pages = fleet(spark, records[:3] + records[4:], [page("job_instances", listing([records[3]]), ws="w", item="i", at=f"{DAY}21:30:00Z")])
    got = {r["Hour"].hour: (r["Started"], r["PeakRuns"], r["RunMinutes"]) for r in load.capacity_concurrency(pages).collect()}
    assert got == {8: (3, 2, 45.0), 9: (0, 1, 60.0), 10: (0, 1, 60.0), 11: (0, 1, 60.0), 12: (0, 1, 60.0),
                   20: (1, 1, 60.0), 21: (0, 1, 30.0)}


def test_runs_at_the_edges_of_a_workload_change(spark):
    changed = ts(f"{DAY}12:00:00Z")
    edges = {"too early": -24 * 3600 - 1, "first before": -24 * 3600, "last before": -1, "at the change": 0, "last after": 24 * 3600 - 1,
             "too late": 24 * 3600}
    records = [run(n, (changed + dt.timedelta(seconds=s)).strftime("%Y-%m-%dT%H:%M:%S"), status="Failed" if "last" in n else "Completed")
               for n, s in edges.items()]

    def poll(at, state):
        return page("capacity_workloads", listing([{"name": "Dataflows", "state": state}, {"name": "Steady", "state": None}]), parent="c", at=at)

    pages = fleet(spark, records, [poll(f"{DAY}10:00:00Z", "Enabled"), poll(f"{DAY}12:00:00Z", "Disabled"), poll(f"{DAY}14:00:00Z", "Disabled")])
    [got] = load.workload_change_impact(pages).collect()
    assert tuple(got)[:2] + tuple(got)[3:] == ("c", "Dataflows", "Enabled", "Disabled", 2, 1, 2, 1)


def test_medians_of_even_and_odd_numbers_of_runs(spark):
    def took(name, seconds):
        return run(name, f"{DAY}08:00:00", f"{DAY}08:{seconds // 60:02}:{seconds % 60:02}")

    odd = page("job_instances", listing([took(f"o{i}", s) for i, s in enumerate([10, 10, 30])]), ws="w", item="odd")
    even = page("job_instances", listing([took(f"e{i}", s) for i, s in enumerate([10, 20, 400, 61])]), ws="w", item="even")
    got = {r["RunId"]: (r["DurationMs"], r["UsualMs"], r["Runs"]) for r in runs.slow_runs(pages_df(spark, [odd, even]), factor=2.9).collect()}
    assert got == {"o2": (30_000, 10_000.0, 3), "e2": (400_000, 40_500.0, 4)}
