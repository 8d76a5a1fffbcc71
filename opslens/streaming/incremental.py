"""Incremental ingestion of job-instance pages as they land.

The landed page table is read as a stream. Each micro-batch reduces its
job-instance records to run versions (run id, status, end time) with the
earliest sighting, and merges them into the run table: where a file arrives
late, an earlier sighting replaces the stored one. The run table itself is the
state: it survives restarts and grows with the data instead of with a state
store. Only the dates that a micro-batch touches are rewritten, and one that is
replayed after a failure leaves the same rows. The checkpoint records which
input files were consumed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opslens.functions.reference_sql import iso_sql, utc
from opslens.operators.runs import job_instance_records
from opslens.session import checkpoint_root
from opslens.sinks.tables import merge_table, remove_own_folder

RUN_VERSION_KEY = ["RunId", "Status", "EndTime"]
RUN_TABLE_SCHEMA = (
    "RunId string, Status string, EndTime timestamp, StartTime timestamp, WorkspaceId string, ItemId string, "
    "FirstSeen timestamp"
)
SIGHTING = ["FirstSeen", "_page", "_position"]  # tells which of two sightings came first
_STORED_SCHEMA = RUN_TABLE_SCHEMA + ", _page long, _position int"


def first_sightings(versions: DataFrame) -> DataFrame:
    """One row per run version: its earliest sighting."""
    rest = [c for c in versions.columns if c not in RUN_VERSION_KEY]
    first = versions.groupBy(*RUN_VERSION_KEY).agg(F.min_by(F.struct(*rest), F.struct(*SIGHTING)).alias("_first"))
    return first.select(*RUN_VERSION_KEY, "_first.*").select(*versions.columns)


def _sightings(pages: DataFrame) -> DataFrame:
    r = job_instance_records(pages).filter(F.col("RunId").isNotNull())
    return first_sightings(r.select(
        "RunId", "Status", "EndTime", "StartTime", F.col("workspace_id").alias("WorkspaceId"), F.col("item_id").alias("ItemId"),
        F.col("fetched_at").alias("FirstSeen"), F.col("page_id").alias("_page"), F.col("Position").alias("_position")))


def run_versions(pages: DataFrame) -> DataFrame:
    """One row per (RunId, Status, EndTime) with its first sighting and that page's scope."""
    return _sightings(pages).drop("_page", "_position")


def page_stream(spark: SparkSession, folder: str, *, schema, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed API page files in ``folder`` as a stream; new files are picked up as they appear."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start_incremental_ingest(pages_stream: DataFrame, *, table_path: str, checkpoint_path: str,
                             available_now: bool = True) -> StreamingQuery:
    """Start the stream that merges new run versions into ``table_path``."""
    own_changes: list[str] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        change = f"{checkpoint_path}/changes/{batch_id}"
        own = merge_table(_sightings(batch), table_path, pick=first_sightings, time_col="EndTime", change_path=change)
        while own_changes:  # earlier micro-batches are committed, so nothing repeats them
            remove_own_folder(batch.sparkSession, own_changes.pop())
        if own:
            own_changes.append(change)

    writer = pages_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def incremental_ingest(spark: SparkSession, pages_path: str, *, table_path: str | None = None,
                       checkpoint_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest stream over a landed page table until caught up; return the run table.

    ``pages_path`` is a Parquet file or folder of page files. Without paths,
    a run folder is made under the session's checkpoint folder.
    """
    if table_path is None or checkpoint_path is None:
        run = f"{checkpoint_root(spark)}/incremental_ingest/{uuid.uuid4().hex}"
        table_path = table_path or f"{run}/runs"
        checkpoint_path = checkpoint_path or f"{run}/checkpoint"
    folder, glob = _split(spark, pages_path)
    schema = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
    stream = page_stream(spark, folder, schema=schema, file_glob=glob, max_files_per_trigger=max_files_per_trigger)
    q = start_incremental_ingest(stream, table_path=table_path, checkpoint_path=checkpoint_path)
    q.awaitTermination()
    return read_run_table(spark, table_path)


def read_run_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The run table written by the stream (empty when no version has arrived yet)."""
    try:
        return spark.read.schema(_STORED_SCHEMA + ", event_date date").parquet(table_path).drop("_page", "_position", "event_date")
    except AnalysisException:
        return spark.createDataFrame([], RUN_TABLE_SCHEMA)


def _split(spark: SparkSession, path: str) -> tuple[str, str]:
    """The folder and name pattern of page files; ``path`` may lie in any store that Spark reads."""
    p = path.rstrip("/")
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p)
    if file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(file).isFile():
        return os.path.dirname(p), os.path.basename(p)
    return p, "*.parquet"


# ----------------------------------------------------------- reference SQL
# DuckDB statement of the batch result the stream must reach.

def _versions_sql() -> str:
    end = iso_sql("json_extract_string(e.rec, '$.endTimeUtc')")
    start = iso_sql("json_extract_string(e.rec, '$.startTimeUtc')")
    return f"""
WITH r AS (
    SELECT json_extract_string(e.rec, '$.id') AS RunId, json_extract_string(e.rec, '$.status') AS Status,
           {end} AS EndTime, {start} AS StartTime, p.workspace_id AS WorkspaceId, p.item_id AS ItemId,
           {utc('p.fetched_at')} AS FirstSeen, p.page_id, e.pos
    FROM api_pages p, unnest(CAST(json_extract(p.body, '$.value') AS JSON[])) WITH ORDINALITY AS e(rec, pos)
    WHERE p.endpoint = 'job_instances' AND p.http_status = 200 AND json_valid(p.body)
      AND json_type(p.body, '$.value') = 'ARRAY' AND json_extract_string(e.rec, '$.id') IS NOT NULL
)
SELECT RunId, Status, EndTime, StartTime, WorkspaceId, ItemId, FirstSeen FROM r
QUALIFY row_number() OVER (PARTITION BY RunId, Status, EndTime ORDER BY FirstSeen, page_id, pos) = 1
"""


INCREMENTAL_INGEST_SQL = _versions_sql()
