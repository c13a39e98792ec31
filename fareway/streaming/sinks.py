"""Idempotent sinks for streaming aggregates.

An update-mode aggregate hands every micro-batch only the keys whose values
changed.  Each batch is written to its own ``epoch=<batch id>`` folder; a
batch replayed after a failure rewrites the same folder.  Readers take, for
each key, the row from the newest epoch that holds it, so a restart never
double counts and a batch writes work proportional to what changed, not to
the whole result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.sources.merged import files_since_merge, merge_files, read_merged

MERGE_AFTER_FILES = 200


def epoch_writer(target: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        out.write.mode("overwrite").parquet(f"{target.rstrip('/')}/epoch={batch_id}")
    return write


def read_latest_per_key(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """For each key, the row written by the newest epoch that holds it."""
    return latest_rows(read_merged(spark, target), keys).drop("epoch")


def latest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row of the highest epoch, with that epoch."""
    values = [c for c in rows.columns if c not in keys and c != "epoch"]
    # Epochs compare as numbers: epoch 10 is newer than epoch 9.
    epoch = F.col("epoch").cast("bigint")
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), epoch).alias("__v"), F.max(epoch).alias("epoch"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values], "epoch")


def keep_latest(changes: DataFrame, keys: list[str], target: str, checkpoint: str, merge_after: int = MERGE_AFTER_FILES) -> None:
    """Write the changed rows of an update-mode aggregate for all waiting input, then stop.

    Once reads would open more than ``merge_after`` files, the current rows are merged, so that the cost of a read
    follows the number of keys and not the age of the stream.
    """
    (changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
     .foreachBatch(epoch_writer(target)).trigger(availableNow=True).start().awaitTermination())
    spark = changes.sparkSession
    if files_since_merge(spark, target) > merge_after:
        merge_files(spark, target, lambda rows: latest_rows(rows, keys))
