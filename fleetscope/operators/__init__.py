"""DataFrame -> DataFrame building blocks for telemetry series."""
