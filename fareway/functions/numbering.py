"""Dense sequential numbering (1, 2, 3, ...) in a sort order, without a single-task window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into one
task.  Here rows are range-partitioned and sorted by the keys, the sorted frame
is checkpointed so its partitioning is fixed, each row gets its position inside
its partition, and a small table of per-partition counts (one row per
partition) turns positions into global numbers through a broadcast join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.session import ensure_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def number_rows(df: DataFrame, order_by: list[str | Column], name: str, start: int = 1) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order_by).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    tagged = ordered.select(
        "*",
        F.shiftrightunsigned(mid, _POSITION_BITS).alias("__part"),
        (mid.bitwiseAND((1 << _POSITION_BITS) - 1)).alias("__pos"),
    )
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    numbered = tagged.join(F.broadcast(offsets), "__part")
    return numbered.select(
        (F.col("__offset") + F.col("__pos") + F.lit(start)).alias(name),
        *[c for c in df.columns],
    )
