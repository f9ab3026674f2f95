"""Readers and writers: project tables, landed exports, CSV, JSON histories, snapshots."""
