"""Spark jobs that turn Form 4 insider-trade filings into analysis-ready tables."""
