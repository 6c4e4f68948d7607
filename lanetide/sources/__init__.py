"""Data I/O: schema definitions, CSV ingestion, job outputs and stored tables."""
