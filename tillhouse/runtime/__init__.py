"""Spark runtime utilities used by all jobs: shared storage, scratch space and concurrency."""
