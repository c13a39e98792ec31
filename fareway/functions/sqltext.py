"""Small helpers to render trusted values into SQL expression text."""

from __future__ import annotations

import numbers
import re

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def ident(name: str) -> str:
    """Quote a column name for SQL text; only plain identifiers are accepted."""
    if not _IDENT.match(name):
        raise ValueError(f"not a plain column name: {name!r}")
    return f"`{name}`"


def number(value) -> str:
    """Render a numeric threshold for SQL text, refusing anything else."""
    if isinstance(value, bool) or not isinstance(value, numbers.Real):
        raise TypeError(f"threshold must be a number, got {value!r}")
    return repr(value)
