"""Exact top-k search by inner product, with KD-trees over shards of the vectors.

Tasks cut the vectors into shards and build a tree for each: median splits along the widest dimension,
with a tight bounding box at every node. Queries come in blocks; each block meets each shard once. A
search visits leaves in order of their boxes' highest possible score and stops when that falls below the
k-th score so far, which it also carries from shard to shard.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.sources.tables import read_table

SHARD_ROWS = 4_096
BLOCK_QUERIES = 256
LEAF_ROWS = 256
SCALE = 1024
NEIGHBOURS = 10
#: Columns of the grid in which shards and query blocks meet: at least so many, and at most so many per core.
GRID = 16
GRID_PER_CORE = 8


def scaled(vectors: np.ndarray, scale: int = SCALE) -> np.ndarray:
    """Components as whole numbers: floor(scale * x)."""
    return np.floor(vectors.astype(np.float64) * scale)


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> dict:
    """Rows in leaf order, and for every node its row range, children and bounding box."""
    order, ranges, children, lows, highs = np.arange(len(ids)), [(0, len(ids))], [None], [], []
    node = 0
    while node < len(ranges):
        start, stop = ranges[node]
        rows = vectors[order[start:stop]]
        lows.append(rows.min(axis=0))
        highs.append(rows.max(axis=0))
        if stop - start > leaf_rows:
            widest = int((highs[node] - lows[node]).argmax())
            middle = (stop - start) // 2
            order[start:stop] = order[start:stop][np.argpartition(rows[:, widest], middle)]
            children[node] = (len(ranges), len(ranges) + 1)
            ranges += [(start, start + middle), (start + middle, stop)]
            children += [None, None]
        node += 1
    return {
        "ids": ids[order], "vectors": vectors[order], "ranges": ranges, "children": children,
        "low": np.array(lows), "high": np.array(highs),
    }


def search_tree(tree: dict, ids: np.ndarray, queries: np.ndarray, k: int, known: np.ndarray) -> list[tuple]:
    """(query, candidate, score) of the best ``k`` per query, without the query's own row.

    ``known`` holds a k-th score that each query has already reached elsewhere; rows below it are left
    out, and it is raised in place. Sums stay exact: beyond 2**53 they are made of Python integers.
    """
    largest = np.abs(queries).max(initial=0) * max(np.abs(tree["low"]).max(), np.abs(tree["high"]).max())
    exact = largest * queries.shape[1] < 2**53
    kind = (lambda a: a) if exact else (lambda a: np.vectorize(int, otypes=[object])(a))
    vectors, low, high, queries = (kind(a) for a in (tree["vectors"], tree["low"], tree["high"], queries))
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    found = []
    for q, own in enumerate(ids):
        best: list[tuple] = []  # (score, -id): the worst one first
        waiting = [(-bounds[q, 0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if -bound < known[q]:
                break
            if tree["children"][node]:
                for child in tree["children"][node]:
                    heapq.heappush(waiting, (-bounds[q, child], child))
                continue
            start, stop = tree["ranges"][node]
            scores, rows = vectors[start:stop] @ queries[q], tree["ids"][start:stop]
            near = np.flatnonzero((scores >= known[q]) & (rows != own))
            best = heapq.nlargest(k, best + [(scores[i], -rows[i]) for i in near])
            if len(best) == k:
                known[q] = max(known[q], best[-1][0])
        found += [(own, -row, int(score)) for score, row in best]
    return found


def _packed(vectors: DataFrame, rows: int, trees: bool) -> DataFrame:
    """Rows of (width, number, data): at most ``rows`` finite vectors of one width, pickled with their ids."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def flush(width: int) -> pa.RecordBatch:
            ids, values = zip(*waiting.pop(width))
            ids, values = np.array(ids, dtype=np.int64), scaled(np.stack(values))
            data = pickle.dumps(build_tree(ids, values) if trees else (ids, values))
            return pa.RecordBatch.from_pydict({"width": pa.array([width], pa.int32()), "data": pa.array([data], pa.binary())})

        for batch in batches:
            for key, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                if key is None or not vector.is_valid or vector.values.null_count:
                    continue
                values = vector.values.to_numpy(zero_copy_only=False)
                if not np.isfinite(values).all():
                    continue
                waiting.setdefault(len(values), []).append((key, values))
                if len(waiting[len(values)]) == rows:
                    yield flush(len(values))
        for width in list(waiting):
            yield flush(width)

    return vectors.mapInArrow(pack, "width int, data binary")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query, ties to smaller ids.

    Both tables have an integer id and an array of numbers, in this order. Null, non-finite and empty
    vectors take no part, and only vectors of one length are compared. Shards and query blocks meet in a
    grid, so a task gets one block and a share of the shards; it grows with the shards until all cores have work.
    """
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    grid = max(GRID, min(-(-vectors.count() // SHARD_ROWS), GRID_PER_CORE * cores))
    width = F.col("width") > 0
    shards = _packed(vectors, SHARD_ROWS, trees=True).where(width).withColumn("cell", F.pmod(F.xxhash64("data"), F.lit(grid)))
    # At least one full block goes to each task; few partitions would otherwise make many small blocks.
    ordered = queries.repartitionByRange(max(1, -(-queries.count() // BLOCK_QUERIES)), queries.columns[0])
    blocks = _packed(ordered, BLOCK_QUERIES, trees=False).where(width).select(
        "width", F.col("data").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(grid - 1)).cast("array<long>")).alias("cell")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, ids, wanted, known = None, None, None, None
        for batch in batches:
            for block, data in zip(batch.column(0), batch.column(1)):
                if block != last:
                    last, (ids, wanted) = block, pickle.loads(block.as_py())
                    known = np.full(len(ids), -np.inf)
                found = search_tree(pickle.loads(data.as_py()), ids, wanted, k, known)
                columns = list(zip(*found)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    pairs = shards.join(blocks, ["width", "cell"]).select("block", "data")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
