"""Idempotent batch jobs that write to a warehouse. Each can be rerun or restarted without duplicating rows."""
