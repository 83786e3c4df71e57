"""Analyses of the stored trades."""
