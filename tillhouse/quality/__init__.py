"""Data quality reports: duplicates, differences between extracts, orphan keys and skew."""
