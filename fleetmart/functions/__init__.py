"""Column expressions shared by all jobs and independent of the session time zone."""
