"""Naive single-process reference implementations that work on whole tables and series, used to verify the jobs."""
