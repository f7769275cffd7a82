"""Models trained on warehouse data for planning and load monitoring."""
