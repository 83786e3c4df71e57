"""End-to-end jobs that read and update a store: discovery, ingestion, loading and maintenance."""
