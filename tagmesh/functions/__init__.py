"""Column expressions shared by all jobs (tags, pairs, time, JSON)."""
