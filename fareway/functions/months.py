"""Month keys as zero-padded text.

A requested month is valid when, after trimming blanks, the year is four digits
and the month one or two digits from 1 to 12.  Keys are compared as text, so
"3" and " 03" must both become "03" before any comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_year(year: Column) -> Column:
    t = F.trim(year)
    return F.when(t.rlike(r"^[0-9]{4}\z"), t)


def clean_month(month: Column) -> Column:
    t = F.trim(month)
    ok = t.rlike(r"^[0-9]{1,2}\z") & t.try_cast("int").between(1, 12)
    return F.when(ok, F.lpad(t, 2, "0"))


def pad_one_digit(value: Column) -> Column:
    """Zero-pad a one-character key; leave anything else as it is."""
    return F.when(F.length(value) == 1, F.lpad(value, 2, "0")).otherwise(value)
