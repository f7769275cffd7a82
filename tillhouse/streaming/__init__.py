"""Streaming jobs that keep tables up to date as files arrive.

No job sets a watermark, because late rows must be counted no matter how late they are. State is
therefore kept in tables rather than in the streaming state store. Every job can be stopped and
restarted at any point, and its result does not depend on micro-batch boundaries.
"""
