"""Slow, single-process reference implementations of the jobs, using only the standard library."""
