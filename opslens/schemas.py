"""Declared destination tables of the log store: column names and Spark types.

These are the column contracts of the typed tables the jobs write.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Declared table name: its schema.
DECLARED = {
    "PipelineRun": (
        "TimeGenerated timestamp, WorkspaceId string, PipelineId string, PipelineName string, ItemId string, RunId "
        "string, JobType string, InvokeType string, Status string, StartTime timestamp, EndTime timestamp, "
        "DurationMs long, RootActivityId string, FailureReason string"
    ),
    "PipelineActivityRun": (
        "TimeGenerated timestamp, WorkspaceId string, PipelineId string, PipelineName string, ActivityName string, "
        "ActivityType string, RunId string, Status string, StartTimeUtc timestamp, EndTimeUtc timestamp, "
        "DurationMs long, DataRead long, DataWritten long, RecordsProcessed long, ExecutionStatistics string, "
        "ErrorCode string, ErrorMessage string"
    ),
    "DataflowRun": (
        "TimeGenerated timestamp, WorkspaceId string, DataflowId string, DataflowName string, RunId string, ItemId "
        "string, Status string, StartTime timestamp, EndTime timestamp, DurationMs long, InvokeType string, "
        "JobType string, RootActivityId string, FailureReason string"
    ),
    "UserActivity": (
        "TimeGenerated timestamp, WorkspaceId string, ActivityId string, UserId string, UserKey string, Activity "
        "string, Operation string, IsSuccess boolean, RequestId string, Workload string, ClientIP string, "
        "OrganizationId string, CreationTime timestamp, ItemName string, WorkspaceName string, ItemType string, "
        "ObjectId string, ArtifactId string, ArtifactName string, CapacityId string, CapacityName string"
    ),
    "DatasetRefresh": (
        "TimeGenerated timestamp, WorkspaceId string, DatasetId string, DatasetName string, RefreshId string, "
        "Status string, StartTime timestamp, EndTime timestamp, DurationMs long, InvokeType string, JobType "
        "string, RootActivityId string, FailureReason string"
    ),
    "DatasetMetadata": (
        "TimeGenerated timestamp, WorkspaceId string, DatasetId string, DatasetName string, Description string, "
        "Type string, CreatedDate timestamp, ModifiedDate timestamp, CreatedBy string, ModifiedBy string"
    ),
    "Permissions": (
        "TimeGenerated timestamp, WorkspaceId string, CapacityId string, ItemId string, ItemName string, ItemType "
        "string, PrincipalId string, PrincipalType string, PrincipalDisplayName string, Role string, AccessRight "
        "string, AssignmentType string"
    ),
    "SparkLivySession": (
        "TimeGenerated timestamp, WorkspaceId string, SessionId string, ApplicationId string, ItemType string, "
        "ItemId string, ItemName string, Owner string, ProxyUser string, Kind string, State string, DriverLogUrl "
        "string, SparkUiUrl string, SessionLogs string, CreatedTime timestamp, LastUpdatedTime timestamp, "
        "WorkspaceName string"
    ),
    "SparkLogs": (
        "TimeGenerated timestamp, WorkspaceId string, SessionId string, ApplicationId string, LogType string, "
        "ExecutorId string, LogLevel string, LogMessage string, LogTimestamp timestamp, SequenceNumber int, "
        "ItemType string, ItemId string, ItemName string"
    ),
    "SparkResourceUsage": (
        "TimeGenerated timestamp, WorkspaceId string, SessionId string, ApplicationId string, ItemType string, "
        "ItemId string, ItemName string, ResourceType string, ExecutorId string, CpuUsagePercent double, "
        "MemoryUsedMB long, MemoryTotalMB long, MemoryUsagePercent double, DiskUsedMB long, DiskTotalMB long, "
        "NetworkReadMB long, NetworkWriteMB long, GcTimeMs long, TasksActive int, TasksCompleted int, TasksFailed "
        "int, ShuffleReadMB long, ShuffleWriteMB long, Timestamp timestamp"
    ),
    "SparkHistoryMetrics": (
        "TimeGenerated timestamp, WorkspaceId string, ApplicationId string, SessionId string, MetricType string, "
        "JobId int, StageId int, ExecutorId string, Status string, StartTime timestamp, EndTime timestamp, "
        "DurationMs long, TaskCount int, SuccessfulTasks int, FailedTasks int, ShuffleReadBytes long, "
        "ShuffleWriteBytes long, MemoryUsed long, DiskUsed long"
    ),
    "GitIntegration": (
        "TimeGenerated timestamp, WorkspaceId string, GitProviderType string, OrganizationName string, ProjectName "
        "string, GitRepositoryName string, BranchName string, DirectoryName string, LastCommitSha string, "
        "LastSyncTime timestamp, ItemId string, ItemName string, ItemType string, ChangeType string, ConflictType "
        "string, StatusType string"
    ),
    "Mirroring": (
        "TimeGenerated timestamp, WorkspaceId string, MirrorId string, MirrorName string, Status string, "
        "LastSyncTime timestamp, SyncDurationSeconds double, SourceConnectionStatus string, Description string, "
        "CreatedDate timestamp, LastUpdated timestamp, MetricType string"
    ),
    "MLAI": (
        "TimeGenerated timestamp, WorkspaceId string, ModelId string, ModelName string, ExperimentId string, "
        "ExperimentName string, Description string, CreatedDate timestamp, LastUpdated timestamp, MetricType "
        "string"
    ),
    "RealTimeIntelligence": (
        "TimeGenerated timestamp, WorkspaceId string, EventstreamId string, EventstreamName string, KQLDatabaseId "
        "string, KQLDatabaseName string, Description string, CreatedDate timestamp, LastUpdated timestamp, "
        "MetricType string"
    ),
}


def declared_columns(table: str) -> list[tuple[str, str]]:
    """Names and types of a declared table's columns, in order."""
    return [(f.name, f.dataType.simpleString()) for f in StructType.fromDDL(DECLARED[table])]


# Days each typed table is kept in the log store.
RETENTION_DAYS = {
    "pipeline_runs": 30,
    "dataflow_runs": 30,
    "activity_runs": 30,
    "dataset_refreshes": 30,
    "user_activity": 30,
    "workspace_config": 30,
    "permissions": 90,
    "lineage": 90,
    "semantic_models": 60,
    "realtime_inventory": 60,
    "mirroring_status": 60,
    "ml_inventory": 60,
}
