"""Readers and writers for source tables, JSON snapshots, dashboard directories and tables partitioned by day."""
