"""End-to-end jobs, per-folder query runners and the SQL stating their results."""
