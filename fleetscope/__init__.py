"""fleetscope: device-telemetry analytics on Spark.

Readings, heartbeats and gateway batches from a sensor fleet are cleaned,
validated, deduplicated, downsampled, aligned and turned into alerts with
DataFrame plans (batch) and Structured Streaming jobs (streams).

Layout:
  functions/  column expressions (usable values, UTC day/hour, payload fields)
  sources/    declared schemas, checked readers and partitioned writers
  operators/  DataFrame -> DataFrame building blocks (scan, dedupe, windows)
  plans/      named jobs that read tables from a folder and return a result
  streaming/  micro-batch jobs with checkpointed state
"""

__version__ = "0.1.0"
