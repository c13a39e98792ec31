"""Time arithmetic on zone-less (``timestamp_ntz``) wall-clock values.

``date_trunc`` and ``timestampdiff`` go through the session time zone, so a
daylight-saving night changes their answer.  These helpers stay in
``timestamp_ntz`` and interval arithmetic, which never consult a zone.
"""

from __future__ import annotations

from fareway.functions.sqltext import ident, number

DAILY_WINDOW_OFFSET_HOURS = 6


# Any wall-clock value of interest lies after this origin, so truncating the
# elapsed minutes equals flooring them.
MINUTE_ORIGIN = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def minutes_since_origin(column: str) -> str:
    """Whole minutes from the origin to the value: seconds and fractions dropped."""
    return f"CAST(CAST({ident(column)} - {MINUTE_ORIGIN} AS INTERVAL MINUTE) AS BIGINT)"


def minute_boundaries(start: str, end: str) -> str:
    """Minute boundaries crossed from ``start`` to ``end``: 10:00:59 to 10:01:00 is 1.

    Negative when ``end`` is earlier, NULL when either is NULL.
    """
    return f"CAST({minutes_since_origin(end)} - {minutes_since_origin(start)} AS INT)"


def daily_window_start(column: str, offset_hours: int = DAILY_WINDOW_OFFSET_HOURS) -> str:
    """Start of the 24-hour window holding the value; windows begin at ``offset_hours``."""
    c = ident(column)
    h = number(int(offset_hours))
    return (
        f"(CAST(CAST({c} - make_dt_interval(0, {h}, 0, 0) AS DATE) AS TIMESTAMP_NTZ)"
        f" + make_dt_interval(0, {h}, 0, 0))"
    )
