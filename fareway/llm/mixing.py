"""Mix sources to target shares along a curriculum of time-varying weights.

Each source has a weight at every point of training progress (0 to 1). Its share of the mix is the
integral of that weight; its cumulative demand says how many of its words the run has used by then.
Inverting that curve turns a document's offset among its source's words into the training position
where it is due. Sorting by position gives the training order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.llm.training import text_bytes
from fareway.session import ensure_checkpoint_dir
from fareway.sources.tables import read_table

#: (progress, weight) points from progress 0 to 1, joined by straight lines.
Schedule = Sequence[tuple[float, float]]

MAX_REPEATS = 3
RUN_ROWS = 5_000


@dataclass(frozen=True)
class SourceShare:
    """One source of the mix: its words, how many the run takes, and when."""

    source: str | None
    size: int
    target: float
    schedule: Schedule


def default_schedules(sources: list[str | None]) -> list[Schedule]:
    """Mean weights 5, 2 and 1 in turn: the heavy sources fade, the light ones grow, the middle ones stay."""
    cycle = [((0.0, 7.5), (1.0, 2.5)), ((0.0, 2.0), (1.0, 2.0)), ((0.0, 0.5), (1.0, 1.5))]
    return [cycle[i % 3] for i in range(len(sources))]


def area(schedule: Schedule) -> float:
    """The integral of a weight schedule over the whole run."""
    at, weight = np.array(schedule, dtype=float).T
    return float(((weight[1:] + weight[:-1]) / 2 * np.diff(at)).sum())


def share_out(sizes: list[int], weights: list[float], total: float, max_repeats: float = MAX_REPEATS) -> list[float]:
    """Split ``total`` by weight; no source gets more than ``max_repeats`` times its size.

    What a full source cannot take goes to the others by weight, until none is above its limit.
    """
    targets = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size > 0 and weights[i] > 0]
    left = float(total)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > max_repeats * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = float(max_repeats * sizes[i])
            left -= targets[i]
        open_ = [i for i in open_ if i not in full]
    return targets


def due_at(schedule: Schedule, fraction: np.ndarray) -> np.ndarray:
    """Training progress at which a source has given each fraction of its target (the inverted demand)."""
    at, weight = np.array(schedule, dtype=float).T
    used = np.concatenate([[0.0], np.cumsum((weight[1:] + weight[:-1]) / 2 * np.diff(at))])
    goal = np.clip(fraction, 0, 1) * used[-1]
    k = np.clip(np.searchsorted(used, goal, side="right") - 1, 0, len(at) - 2)
    rest, start, slope = goal - used[k], weight[k], (weight[k + 1] - weight[k]) / (at[k + 1] - at[k])
    root = np.sqrt(np.maximum(start**2 + 2 * slope * rest, 0))
    step = np.divide(2 * rest, start + root, out=np.zeros_like(rest), where=start + root > 0)
    return np.clip(at[k] + step, 0, 1)


def plan_mix(
    sized: DataFrame,
    schedules: Callable[[list[str | None]], list[Schedule]] = default_schedules,
    total: float | None = None,
) -> list[SourceShare]:
    """Each source's target, from ``source`` and ``size`` columns; by default the mix is as large as its input.

    The driver gets one row for each source: the mixture is a table of weights that someone sets.
    """
    sizes = {r["source"]: r["size"] or 0 for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    curves = schedules(sources)
    words = [sizes[s] for s in sources]
    targets = share_out(words, [area(c) for c in curves], sum(words) if total is None else total)
    return [SourceShare(*row) for row in zip(sources, words, targets, curves)]


def _count_words(column: pa.Array) -> pa.Array:
    return pa.array([len(text.split()) for text in text_bytes(column)], type=pa.int64())


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for a null text."""
    return F.arrow_udf(_count_words, "long")(text.cast("binary"))


def assign_positions(sized: DataFrame, shares: list[SourceShare], key: str = "doc_id") -> DataFrame:
    """Add ``source_size``, ``target`` and ``positions``: the training position of each copy taken.

    ``sized`` has a key, ``source`` and ``size``. A source's words are laid end to end, in an order fixed
    by the keys' hashes, as often as its target needs; a copy is taken if its middle lies before the
    target, so a source misses its target by less than one document. Offsets are running sums within
    runs of about 5,000 rows plus the sums of all runs before, so no task holds a whole source.
    """
    spark = sized.sparkSession
    runs = max(1, -(-sized.count() // RUN_ROWS))
    table = spark.createDataFrame(
        [(i, s.source, s.size, s.target) for i, s in enumerate(shares)],
        "__source int, __name string, source_size long, target double",
    )
    order = F.xxhash64(key)
    placed = (
        sized.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("__name")))
        .drop("__name")
        .withColumn("__order", order)
        .withColumn("__run", F.pmod(F.xxhash64("__order"), F.lit(runs)))
    )
    earlier = Window.partitionBy("__source").orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("__source", "__run")
        .agg(F.sum("size").alias("__words"))
        .select("__source", "__run", F.coalesce(F.sum("__words").over(earlier), F.lit(0)).alias("__before"))
    )
    within = Window.partitionBy("__source", "__run").orderBy("__order", key)
    within = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("__before") + F.col("__through") - F.col("size") / 2
    copies = F.ceil((F.col("target") - middle) / F.col("source_size"))
    curves = [s.schedule for s in shares]

    def positions(source: pa.Array, first: pa.Array, step: pa.Array, n: pa.Array) -> pa.Array:
        n, source = n.to_numpy(zero_copy_only=False), source.to_numpy(zero_copy_only=False)
        ends = np.cumsum(n)
        copy = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - n, n)
        fraction = np.repeat(first.to_numpy(zero_copy_only=False), n)
        fraction = fraction + copy * np.repeat(step.to_numpy(zero_copy_only=False), n)
        of, due = np.repeat(source, n), np.zeros(len(copy))
        for i in np.unique(of):
            due[of == i] = due_at(curves[i], fraction[of == i])
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(due))

    due = F.arrow_udf(positions, "array<double>")
    return (
        placed.withColumn("__through", F.sum("size").over(within))
        .join(offsets, ["__source", "__run"])
        .withColumn("__copies", F.when(F.col("target") > 0, F.greatest(copies, F.lit(0))).otherwise(0))
        .withColumn("__first", F.when(F.col("target") > 0, middle / F.col("target")).otherwise(0.0))
        .withColumn("__step", F.when(F.col("target") > 0, F.col("source_size") / F.col("target")).otherwise(0.0))
        .withColumn("positions", due("__source", "__first", "__step", "__copies"))
        .drop("__source", "__run", "__order", "__before", "__through", "__copies", "__first", "__step")
    )


def training_order(documents: DataFrame, schedules=default_schedules, key: str = "doc_id") -> DataFrame:
    """Documents as the run meets them: one row a copy taken, range-sorted by training position.

    Documents that the mix leaves out are absent, repeated ones stand at each of their positions. The
    columns are those of ``documents``; a null source is a source of its own.
    """
    columns = documents.columns
    packed = documents.select(
        F.struct(*columns).alias("__row"),
        F.col(key).alias("__key"),
        F.col("source"),
        word_count(F.col("text")).alias("size"),
    )
    shares = plan_mix(packed, schedules)
    placed = assign_positions(packed, shares, key="__key")
    copies = placed.select("__row", "__key", F.explode("positions").alias("__position"))
    return copies.orderBy("__position", "__key").select("__row.*")


def words_before(placed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Put all copies in training order and add ``starts``: the words that the run has read before each copy.

    ``placed`` has a unique key, ``size`` and ``positions``. Copies are ordered within stretches of the run that hold
    about 5,000 of them, and each stretch starts where the words of those before it end.
    """
    copies = placed.select(key, "size", F.explode("positions").alias("__position"))
    stretches = max(1, -(-(placed.agg(F.sum(F.size("positions"))).first()[0] or 0) // RUN_ROWS))
    copies = copies.withColumn("__stretch", F.floor(F.col("__position") * stretches))
    earlier = Window.orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)  # one row a stretch
    offsets = (
        copies.groupBy("__stretch")
        .agg(F.sum("size").alias("__words"))
        .select("__stretch", F.coalesce(F.sum("__words").over(earlier), F.lit(0)).alias("__before"))
    )
    within = Window.partitionBy("__stretch").orderBy("__position", key)
    through = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    started = copies.withColumn("__through", through).join(offsets, "__stretch")
    start = F.col("__before") + F.col("__through") - F.col("size")
    starts = started.groupBy(key).agg(F.sort_array(F.collect_list(start)).alias("starts"))
    empty = F.array().cast("array<bigint>")
    return placed.join(starts, key, "left").withColumn("starts", F.coalesce("starts", empty))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """What a mix as large as the corpus takes of each document and when, by sources weighted 5, 2 and 1 in turn."""
    sized = read_table(spark, source_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")
    )
    ensure_checkpoint_dir(spark)
    sized = sized.checkpoint()  # three numbers a document, so that texts are read and counted once
    placed = assign_positions(sized, plan_mix(sized))
    numbered = placed.withColumn("__row", F.struct("doc_id", F.monotonically_increasing_id())).checkpoint()
    taken = (F.size("starts") * F.col("size")).alias("taken")
    return words_before(numbered, "__row").select(
        "doc_id", "size", "source_size", "target", taken, "source", "positions", "starts"
    )
