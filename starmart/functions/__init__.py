"""Column expressions and rule sets shared by the jobs."""
