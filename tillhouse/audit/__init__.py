"""Audit logging: what each job did, when, and for which user."""
