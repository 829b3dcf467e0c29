"""Readers and writers for log files, run directories, tables, persisted state and streams."""
