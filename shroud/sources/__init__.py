"""Readers and writers: declared-schema table scans, text lines, JSON Lines
and a partitioned reader for paged HTTP APIs."""
