"""Column expressions and code tables shared by the jobs."""
