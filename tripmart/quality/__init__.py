"""Read-only data profiling, quality checks and reconciliation."""
