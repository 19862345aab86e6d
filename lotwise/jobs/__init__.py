"""Batch jobs that write data: loads, merges, deletes, refreshes and reports."""
