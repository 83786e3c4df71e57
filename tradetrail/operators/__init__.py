"""General-purpose DataFrame operators that handle skewed keys and return exact results."""
