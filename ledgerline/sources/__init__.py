"""Readers and writers: stored tables, entry files, tab-separated dumps, snapshots."""
