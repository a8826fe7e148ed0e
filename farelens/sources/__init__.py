"""Readers and writers: declared-schema table scans, JDBC snapshots, JSON event
documents and CSV report sinks."""
