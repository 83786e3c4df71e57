"""Preparing text corpora for language-model training: filter, deduplicate, scrub and tokenize."""
