"""Shared steps of the trained text classifiers: which rows they learn from, and how texts reach numpy."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def is_held_out(key: Column) -> Column:
    """True for the fifth of the rows that no model may learn from (CRC-32 of the key's text)."""
    return F.crc32(key.cast("string")) % FOLDS == 0


def labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int,
    key: str = "doc_id",
    text: str = "text",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """At most ``max_rows`` labelled texts outside the held-out fold, as columns ``text`` and ``label``
    (with the ``keep`` columns of ``documents`` behind them).

    The rows are those with the smallest key hashes, so reruns pick the same ones. Only their keys
    are broadcast: ``max_rows`` bounds both the broadcast and what a fit later brings to the driver.
    """
    picked = (
        labels.select(F.col(key).alias("__key"), F.col(label).cast("double").alias("label"))
        .where(F.col("label").isNotNull() & F.col("__key").isNotNull() & ~is_held_out(F.col("__key")))
        .orderBy(F.xxhash64("__key"), "__key")
        .limit(max_rows)
    )
    texts = documents.select(F.col(key).alias("__key"), F.col(text).alias("text"), *keep)
    return texts.join(F.broadcast(picked), "__key").select("__key", "text", "label", *keep)


def text_bytes(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text, one at a time; a null text counts as empty."""
    for value in column:
        yield value.as_py() or b""
