"""Readers and writers for landing folders, partitioned tables, sidecar files and the catalog."""
