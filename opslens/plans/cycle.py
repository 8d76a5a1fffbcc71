"""Monitoring cycles: build a named bundle of output tables for the chosen
workspaces, keep only the sources their collection decisions select, deliver
them, and summarise the cycle from the delivery receipts.

A source gate is a ``left_semi`` join of a table with the (small) set of
workspaces whose decision collects that source, so a skipped source costs
nothing beyond planning.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslens.functions.timefmt import utc_date
from opslens.operators import audit, capacity, coverage, inventory, runs, workspace
from opslens.sinks.delivery import Sender, deliver_many, serialise
from opslens.session import checkpoint_root, cut_lineage
from opslens.sources.scopes import resolve_scopes


@dataclass(frozen=True)
class Part:
    """One table of a bundle: its name, the data source that gates it (None: always) and its phase."""

    name: str
    source: str | None
    phase: str


# Bundle name: its tables as (table, gating data source, phase).
BUNDLES = {
    "full": [
        Part("pipeline_runs", "pipeline_execution", "core"),
        Part("dataflow_runs", "dataflow_execution", "core"),
        Part("dataset_refreshes", "dataset_refresh", "core"),
        Part("dataset_metadata", "dataset_refresh", "core"),
        Part("user_activity", "user_activity", "core"),
        Part("capacity_workloads", "capacity_utilization", "core"),
    ],
    "operational": [
        Part("spark_job_runs", "spark_jobs", "operational"),
        Part("notebook_runs", "notebooks", "operational"),
        Part("lakehouse_inventory", "onelake_storage", "operational"),
        Part("git_status", "git_integration", "operational"),
    ],
    "compliance": [
        Part("permissions", None, "compliance"),
        Part("lineage_degrees", None, "compliance"),
        Part("semantic_models", None, "compliance"),
        Part("refresh_summary", None, "compliance"),
    ],
    "advanced": [
        Part("realtime_inventory", None, "advanced"),
        Part("ml_inventory", None, "advanced"),
        Part("mirroring_status", None, "advanced"),
    ],
}
BUNDLES["comprehensive"] = BUNDLES["operational"] + BUNDLES["compliance"] + BUNDLES["advanced"]


def _build(name: str, pages: DataFrame, as_of, lookback_hours: float) -> DataFrame:
    if name == "pipeline_runs":
        return runs.ingest_datapipe_runs(pages, as_of=as_of, lookback_hours=lookback_hours)
    if name == "dataflow_runs":
        return runs.ingest_dataflow_runs(pages, as_of=as_of, lookback_hours=lookback_hours)
    if name == "dataset_refreshes":
        return runs.ingest_dataset_refreshes(pages, as_of=as_of, lookback_minutes=lookback_hours * 60)
    if name == "dataset_metadata":
        return runs.ingest_dataset_metadata(pages)
    if name == "user_activity":
        return audit.ingest_user_activity(pages, as_of=as_of, lookback_hours=lookback_hours)
    if name == "capacity_workloads":
        return capacity.ingest_capacity_workloads(pages)
    if name == "spark_job_runs":
        return runs.ingest_spark_job_runs(pages, as_of=as_of, lookback_hours=lookback_hours)
    if name == "notebook_runs":
        return runs.ingest_notebook_runs(pages, as_of=as_of, lookback_hours=lookback_hours)
    if name == "lakehouse_inventory":
        return inventory.lakehouse_inventory(pages, as_of=as_of)
    if name == "git_status":
        return inventory.git_status(pages, as_of=as_of)
    if name == "permissions":
        return workspace.permissions(pages)
    if name == "lineage_degrees":
        return inventory.lineage_degrees(pages, as_of=as_of)
    if name == "semantic_models":
        return inventory.semantic_models(pages, as_of=as_of)
    if name == "refresh_summary":
        return inventory.refresh_summary(pages, as_of=as_of, lookback_hours=lookback_hours)
    if name == "realtime_inventory":
        return inventory.realtime_inventory(pages, as_of=as_of)
    if name == "ml_inventory":
        return inventory.ml_inventory(pages, as_of=as_of)
    if name == "mirroring_status":
        return inventory.mirroring_status(pages, as_of=as_of)
    raise KeyError(name)


def run_cycle(
    pages: DataFrame,
    *,
    as_of,
    bundle: str = "full",
    strategy: str = "auto",
    workspaces: Sequence[str] = (),
    include_capacity: bool = True,
    lookback_hours: float = 24,
) -> dict[str, tuple[Part, DataFrame]]:
    """The bundle's tables for the chosen workspaces, each gated by its source's decision.

    Capacity snapshots are kept for the capacities of the chosen workspaces
    whose decision collects capacity data.
    """
    scope = cut_lineage(resolve_scopes(pages, workspaces=workspaces).select("WorkspaceId", "CapacityId"))
    status = coverage.detect_native_monitoring(pages, as_of=as_of).join(scope.select("WorkspaceId"), "WorkspaceId", "left_semi")
    # One row per workspace and collected source: small, and read by every table's gate.
    decisions = cut_lineage(
        coverage.collection_decisions(status, strategy=strategy).filter("Collect").select("WorkspaceId", "DataSource")
    )
    out = {}
    for part in BUNDLES[bundle]:
        if part.name == "capacity_workloads" and not include_capacity:
            continue
        df = _build(part.name, pages, as_of, lookback_hours)
        if part.name == "capacity_workloads":
            allowed = decisions.filter(F.col("DataSource") == part.source).join(scope, "WorkspaceId")
            df = df.join(allowed.select("CapacityId").distinct(), "CapacityId", "left_semi")
        else:
            df = df.join(scope.select("WorkspaceId"), "WorkspaceId", "left_semi")
            if part.source is not None:
                allowed = decisions.filter(F.col("DataSource") == part.source).select("WorkspaceId")
                df = df.join(allowed, "WorkspaceId", "left_semi")
        out[part.name] = (part, df)
    return out


def bundle_table_counts(tables: dict[str, tuple[Part, DataFrame]], bundle: str) -> DataFrame:
    """One row per table of a built bundle: its phase, gating source and row count."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("Rows")).select(
            F.lit(bundle).alias("Bundle"), F.lit(part.phase).alias("Phase"), F.lit(name).alias("TableName"),
            F.lit(part.source).cast("string").alias("DataSource"), "Rows",
        )
        for name, (part, df) in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def store_bundle(tables: dict[str, tuple[Part, DataFrame]], folder: str) -> dict[str, tuple[Part, DataFrame]]:
    """Write each table of a bundle to its own subfolder of ``folder`` and return the stored tables."""
    stored = {}
    for name, (part, df) in tables.items():
        df.write.parquet(f"{folder}/{name}")
        stored[name] = part, df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")
    return stored


def new_bundle_folder(spark: SparkSession) -> str:
    """A folder in shared storage that no other cycle uses."""
    return f"{checkpoint_root(spark)}/cycle-{uuid.uuid4().hex}"


def cycle_receipts(tables: dict[str, tuple[Part, DataFrame]], *, sender: Sender | None = None) -> DataFrame:
    """Deliver every table of a bundle in one pass; one receipt per batch, tagged with phase and source.

    Batches are packed per table, workspace (or capacity) and event day.
    """
    rows = []
    tags = []
    for name, (part, df) in tables.items():
        scope = "WorkspaceId" if "WorkspaceId" in df.columns else "CapacityId"
        order = [c for c in df.columns if c != scope][:3]
        rows.append(serialise(df, table=name, shard_cols=[scope, utc_date("TimeGenerated")], order_cols=order))
        tags.append((name, part.phase, part.source or name))
    receipts = deliver_many(rows, sender=sender, backoff_seconds=0)
    tag_df = receipts.sparkSession.createDataFrame(tags, "Table string, Phase string, DataSource string")
    return receipts.join(F.broadcast(tag_df), "Table")


def cycle_summary(tables: dict[str, tuple[Part, DataFrame]], *, sender: Sender | None = None) -> DataFrame:
    """Collected, ingested and error counts per source, per phase and overall; partial if any failed.

    Collected counts the rows built; ingested and errors come from the
    delivery receipts (failed rows and failed batches).
    """
    collected = bundle_table_counts(tables, "cycle").select(
        "Phase", F.coalesce("DataSource", "TableName").alias("DataSource"), F.col("Rows").alias("_collected"),
        F.lit(0).cast("long").alias("_ingested"), F.lit(0).cast("long").alias("_failed"),
        F.lit(0).cast("long").alias("_errors"),
    )
    rec = cycle_receipts(tables, sender=sender)
    delivered = rec.select(
        "Phase", "DataSource", F.lit(0).cast("long").alias("_collected"),
        F.when(F.col("Status") == "ingested", F.col("Rows")).otherwise(0).cast("long").alias("_ingested"),
        F.when(F.col("Status") != "ingested", F.col("Rows")).otherwise(0).cast("long").alias("_failed"),
        F.when(F.col("Status") != "ingested", 1).otherwise(0).cast("long").alias("_errors"),
    )
    g = collected.unionByName(delivered).rollup("Phase", "DataSource").agg(
        F.sum("_collected").alias("Collected"), F.sum("_ingested").alias("Ingested"),
        F.sum("_failed").alias("FailedRows"), F.sum("_errors").alias("Errors"),
    )
    level = F.when(F.col("Phase").isNull(), F.lit("overall")).when(F.col("DataSource").isNull(), F.lit("phase")).otherwise(
        F.lit("source")
    )
    status = F.when(F.col("Errors") > 0, F.lit("partial")).otherwise(F.lit("completed"))
    return g.select(level.alias("Level"), "Phase", "DataSource", "Collected", "Ingested", "FailedRows", "Errors",
                    status.alias("Status"))


def collect_and_deliver(tables: dict[str, DataFrame], *, sender: Sender | None = None, backoff_seconds: float = 1.0) -> DataFrame:
    """Write every table, upload all their rows in batches, and return one row per table with what became of it.

    A rejected batch is tried again before it counts as failed, and the others go on.
    The result comes from stored receipts: reading it again uploads nothing.
    """
    folder = new_bundle_folder(next(iter(tables.values())).sparkSession)
    stored = {name: df for name, (_, df) in store_bundle({name: (None, df) for name, df in tables.items()}, folder).items()}
    receipts = deliver_many([serialise(df, table=name, shard_cols=[]) for name, df in stored.items()], sender=sender,
                            backoff_seconds=backoff_seconds, retry_rejected=True)
    ingested = F.col("Status") == "ingested"
    sent = receipts.groupBy(F.col("Table").alias("TableName")).agg(
        F.count(F.lit(1)).alias("Batches"), F.sum(F.when(ingested, F.col("Rows")).otherwise(0)).alias("Ingested"),
        F.sum(F.when(ingested, 0).otherwise(F.col("Rows"))).alias("Failed"))
    counts = [df.agg(F.count(F.lit(1)).alias("Collected")).select(F.lit(name).alias("TableName"), "Collected")
              for name, df in stored.items()]
    share = F.when(F.col("Collected") > 0, F.round(100 * F.col("Ingested") / F.col("Collected"), 2)).otherwise(0.0)
    status = F.when(F.col("Collected") == 0, "skipped").when(F.col("Failed") > 0, "partial").otherwise("completed")
    return reduce(DataFrame.unionAll, counts).join(sent, "TableName", "left").fillna(0, ["Batches", "Ingested", "Failed"]).select(
        "TableName", "Collected", "Batches", "Ingested", "Failed", share.alias("SuccessPct"), status.alias("Status"))
