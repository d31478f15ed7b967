"""Output sinks: plain partitioned Parquet tables with restart-safe writes."""
