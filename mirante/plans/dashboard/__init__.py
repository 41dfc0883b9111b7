"""Cross-domain dashboard jobs."""
