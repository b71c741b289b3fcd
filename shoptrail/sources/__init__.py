"""Data sources and sinks: files, the catalog, the report database and data generators."""
