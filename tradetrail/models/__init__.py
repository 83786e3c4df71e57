"""Models trained on the stored trades."""
