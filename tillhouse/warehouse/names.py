"""Validation and parsing of the names used in storage paths."""

from __future__ import annotations

import re
from collections.abc import Sequence

# Partition columns that locate a stored row. Their values are read from the folder path.
PART_ID = "part_id"
SEGMENT = "segment"

_SQL_NAME_PATTERN = "[a-z][a-z0-9_]*"

# Matches a {name} placeholder, which references a table or view regardless of its catalog name.
PLACEHOLDER_PATTERN = re.compile(rf"\{{({_SQL_NAME_PATTERN})\}}")


def validate_sql_name(name: str) -> None:
    """Raise ``ValueError`` unless the name is usable unchanged in both a path and the catalog."""
    if not re.fullmatch(_SQL_NAME_PATTERN, name):
        raise ValueError(
            f"{name!r} is not a name of lower-case ASCII letters, digits and '_'"
        )


def validate_partition_names(names: Sequence[str]) -> None:
    """Raise ``ValueError`` if a partition name is duplicated or is unsafe in a path unescaped."""
    for name in names:
        if not re.fullmatch("[A-Za-z0-9-][A-Za-z0-9_-]*", name):
            raise ValueError(
                f"{name!r} is not a name of ASCII letters, digits, '_' and '-'"
            )
    if len(set(names)) < len(names):
        raise ValueError(f"a name is given twice in {', '.join(names)}")


def parse_partition_name(folder: str) -> str | None:
    """Extract the partition name from a data folder path, or return ``None`` if it has none."""
    match = re.search(f"/{PART_ID}=([^/]+)", folder)
    return match and match.group(1)
