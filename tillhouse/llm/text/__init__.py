"""Vectorised helpers for processing the texts in a partition."""
