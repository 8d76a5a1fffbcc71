"""Reading gateway telemetry straight from the files the gateway machines write.

Report files are ``.../<computer>/Report/<Family>_<yyyyMMdd>_<nn>.csv``. A
file is read whole (``wholetext``) because line numbers need the file's own
order; the gateway rolls files over daily and by size, so one file is a
bounded unit of work, and files are spread over tasks. The result has the
landed-line shape ``(computer, file_path, line_no, line, collected_at)``,
with the file's modification time as its collection time, so every gateway
job runs unchanged on it. Only the report families are picked up.

Exported Windows events are JSON lines with the event-table columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_FAMILIES = ("QueryExecutionReport", "QueryStartReport", "SystemCounterAggregationReport")

EVENT_SCHEMA = (
    "record_id long, computer string, channel string, provider string, level int, event_code int, "
    "time_created timestamp, collected_at timestamp, message string"
)


def _report_lines(files: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    name = F.substring_index(path, "/", -1)
    family_ok = None
    for fam in REPORT_FAMILIES:
        cond = name.startswith(fam)
        family_ok = cond if family_ok is None else family_ok | cond
    picked = files.filter(family_ok & name.endswith(".csv"))
    text = F.regexp_replace(F.col("value"), "\r\n", "\n")
    # A final newline ends the last line; it does not open an empty one.
    body = F.regexp_replace(text, "\n\\z", "")
    exploded = picked.select(
        F.regexp_extract(path, r"/([^/]+)/Report/[^/]+$", 1).alias("computer"),
        path.alias("file_path"),
        F.col("_metadata.file_modification_time").alias("collected_at"),
        F.posexplode(F.split(body, "\n", -1)).alias("_pos", "line"),
    )
    return exploded.select(
        "computer", "file_path", (F.col("_pos") + 1).cast("int").alias("line_no"), "line", "collected_at"
    )


def read_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every report file under ``folder`` (searched recursively)."""
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(folder, wholetext=True)
    return _report_lines(files)


def stream_report_files(spark: SparkSession, folder: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of report files as a stream: each new file is picked up once, whole."""
    reader = spark.readStream.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _report_lines(reader.text(folder, wholetext=True))


def read_exported_events(spark: SparkSession, folder: str) -> DataFrame:
    """Exported gateway machine events (JSON lines) with the event-table columns."""
    return spark.read.schema(EVENT_SCHEMA).option("recursiveFileLookup", "true").json(folder)
