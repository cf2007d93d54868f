"""Readers and writers: tables, export files, snapshots and reports."""
