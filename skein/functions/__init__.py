"""Column expressions used by the scans, jobs and graph operators."""
