"""Declared schemas, checked readers and day-partitioned writers."""

from fleetscope.sources.schemas import (
    DEVICES, GATEWAY_BATCHES, HEARTBEATS, METRIC_LIMITS, READINGS, SITES, TABLES,
)
from fleetscope.sources.tables import (
    SchemaMismatchError, read_landed, read_table, table_path,
)
