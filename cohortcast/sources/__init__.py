"""Input sources and output storage for the jobs."""
