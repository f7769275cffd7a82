"""Exceptions raised when a table write is rejected. In both cases the table is left unchanged."""

from __future__ import annotations

from collections.abc import Mapping


class LoadRefused(Exception):
    """A batch violated table constraints. ``problems`` maps each rule to its violation count."""

    def __init__(self, problems: Mapping[str, int]):
        self.problems = dict(problems)
        super().__init__(
            "; ".join(f"{rule}: {count}" for rule, count in self.problems.items())
        )


class ConcurrentChange(Exception):
    """Another writer modified the table after this job read it. Retry the job."""
