"""opslens: Spark-native analytics over the operational telemetry of a data platform.

Raw API pages, Spark logs and gateway report files become typed log tables;
health, capacity, security and gateway reports and alerts run over them, in
batch or as Structured Streaming queries. Every job is a DataFrame function.
"""

__version__ = "0.1.0"
