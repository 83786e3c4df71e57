"""Readers and parsers for landed downloads and loader payloads."""
