"""Scans and sinks: declared-schema table reads, CSV and JSON landing, snapshots."""
