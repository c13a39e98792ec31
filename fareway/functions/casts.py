"""Typed projections of raw values, as SQL expression text.

Money and distance become ``decimal(10,2)``: Spark rounds half away from zero on
the value's shortest decimal form, and with ANSI mode on a value that does not
fit fails the query instead of turning NULL.
"""

from __future__ import annotations

from fareway.functions.sqltext import ident

MONEY = "DECIMAL(10,2)"


def finite(column: str) -> str:
    """The value itself; infinity and NaN, which a decimal cast would turn into NULL, fail the query."""
    c = ident(column)
    return f"CASE WHEN isnan({c} - {c}) THEN raise_error('{column} holds a value that is not finite') ELSE {c} END"


def code(column: str) -> str:
    return f"CAST({ident(column)} AS SMALLINT)"


def money(column: str) -> str:
    return f"CAST({finite(column)} AS {MONEY})"


def money_clamped_at_zero(column: str) -> str:
    """Negative values become 0.00; NULL stays NULL."""
    c = ident(column)
    return f"CAST(CASE WHEN {c} < 0 THEN 0 ELSE {finite(column)} END AS {MONEY})"


def money_or_zero(column: str) -> str:
    return f"COALESCE(CAST({finite(column)} AS {MONEY}), CAST(0 AS {MONEY}))"


def int_or_zero(column: str) -> str:
    return f"COALESCE(CAST({ident(column)} AS INT), 0)"


def one_char(column: str) -> str:
    """First character, case kept; an empty string becomes one blank."""
    return f"rpad({ident(column)}, 1, ' ')"


def wall_clock(column: str) -> str:
    return f"CAST({ident(column)} AS TIMESTAMP_NTZ)"
