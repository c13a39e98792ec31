"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked by Hamming distance.

Two fingerprints within ``max_bits`` are found by pigeonring filtering. Cut into ``max_bits + 1``
segments around a ring, some segment starts a chain whose running sum of differing bits never exceeds
its proportional budget: none in the first segment, at most one in the first two, and so on. Equal first
segments with an equal half of the second give small buckets; the rest of the chain prunes inside them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.components import connected_components
from fareway.llm.training import text_bytes
from fareway.session import ensure_checkpoint_dir
from fareway.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Distinct fingerprints of one bucket that a task compares at once; larger buckets are cut into pairs of parts.
PART_ROWS = 4_096


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """Bit i is set if it is set in over half of the shingles' XXH64 hashes; 0 for a text without words."""
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = np.concatenate([[0], ends[:-1]])
    stops = (ends[words - 1 :] - 1).tolist() or [len(joined)]
    hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), stops)]
    bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def text_fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints of a text column as signed 64-bit integers; a null text counts as empty."""

    def fingerprints(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x, words) for x in text_bytes(column)], type=pa.int64())

    return F.arrow_udf(fingerprints, "long")(text.cast("binary"))


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment of the ring."""
    edges = [round(64 * i / (max_bits + 1)) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _bits(value: Column, first: int, width: int) -> Column:
    return F.shiftrightunsigned(value, first).bitwiseAND((1 << width) - 1)


def bucket_keys(value: Column, max_bits: int) -> Column:
    """Keys of which two fingerprints with a viable chain share one: a segment and half of the next."""
    ring = _segments(max_bits)
    keys = []
    for i, (first, width) in enumerate(ring):
        following, size = ring[(i + 1) % len(ring)]
        half = size // 2
        for side, (at, bits) in enumerate(((following, half), (following + half, size - half))):
            key = F.shiftleft(_bits(value, first, width), bits).bitwiseOR(_bits(value, at, bits))
            keys.append(key.bitwiseOR(F.lit((2 * i + side) << 56)))
    return F.array(*keys)


def link_within(values: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the first one of the bucket that links of at most ``max_bits`` lead to.

    Spreads from one fingerprint to all in reach and drops those from the search, so dense groups cost
    few comparisons. Each comparison follows the chain's budgets before it counts all 64 bits.
    """
    unseen, root = np.arange(len(values)), np.arange(len(values))
    ring = _segments(max_bits)
    budgets = [(i * max_bits) // len(ring) for i in range(1, len(ring) + 1)]
    masks = [np.uint64(((1 << width) - 1) << first) for first, width in ring]
    while len(unseen):
        first, unseen = unseen[0], unseen[1:]
        reached = [first]
        while reached and len(unseen):
            differing = values[unseen] ^ values[reached.pop()]
            near = np.zeros(len(unseen), dtype=bool)
            for start in range(len(ring)):
                chain = np.flatnonzero(~near)
                spent = np.zeros(len(chain), dtype=np.uint8)
                for step, budget in enumerate(budgets):
                    spent = spent + np.bitwise_count(differing[chain] & masks[(start + step) % len(ring)])
                    chain, spent = chain[spent <= budget], spent[spent <= budget]
                near[chain] = True  # the last budget is max_bits over the whole ring
            found = unseen[near]
            root[found] = first
            reached += found.tolist()
            unseen = unseen[~near]
    return root


def similar_links(fingerprints: DataFrame, max_bits: int = MAX_BITS, part_rows: int = PART_ROWS) -> DataFrame:
    """Edges (``a``, ``b``) that join all distinct values of ``fingerprint`` within ``max_bits`` of each other.

    Not all pairs: within a bucket each value is joined to one it can reach. A bucket of more than
    ``part_rows`` values is cut into parts and each pair of parts compared by itself.
    """

    def link(column: pa.Array) -> pa.Array:
        linked = []
        for bucket in column:
            values = bucket.values.to_numpy(zero_copy_only=False)
            linked.append(values[link_within(values.view(np.uint64), max_bits)])
        return pa.array(linked, type=pa.list_(pa.int64()))

    value = F.col("fingerprint")
    keyed = fingerprints.select("fingerprint").distinct().select(value, F.explode(bucket_keys(value, max_bits)).alias("key"))
    large = keyed.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > part_rows)
    parts = F.coalesce(F.ceil(F.col("n") / part_rows), F.lit(1))
    part, other = F.col("part"), F.col("other")
    buckets = (
        keyed.join(large, "key", "left")
        .select("key", value, parts.alias("parts"))
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .groupBy("key", F.least(part, other).alias("low"), F.greatest(part, other).alias("high"))
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
        .where(F.size("members") > 1)
    )
    linked = buckets.select("members", F.arrow_udf(link, "array<long>")("members").alias("roots"))
    edges = linked.select(F.explode(F.arrays_zip("members", "roots")).alias("e"))
    return edges.select(F.col("e.members").alias("a"), F.col("e.roots").alias("b")).where("a <> b").distinct()


def _identity(key: str) -> Column:
    """What tells rows apart, smallest key first and rows without a key last: only copies of a row share it."""
    return F.struct(F.col(key).isNull().alias("unkeyed"), F.col(key).alias("key"), F.xxhash64("text").alias("digest"))


def _grouped_rows(documents: DataFrame, words: int, max_bits: int, key: str) -> DataFrame:
    """``row`` (its identity), ``fingerprint`` and ``survivor`` (the group's smallest identity) of every document."""
    ensure_checkpoint_dir(documents.sparkSession)
    fingerprints = text_fingerprint(F.col("text"), words).alias("fingerprint")
    marked = documents.select(_identity(key).alias("row"), fingerprints).checkpoint()
    firsts = marked.groupBy("fingerprint").agg(F.min("row").alias("first"))
    linked = connected_components(similar_links(firsts, max_bits)).withColumnRenamed("node", "fingerprint")
    smallest = linked.join(firsts, "fingerprint").groupBy("component").agg(F.min("first").alias("smallest"))
    groups = (
        firsts.join(linked.join(smallest, "component"), "fingerprint", "left")
        .select("fingerprint", F.coalesce("smallest", "first").alias("survivor"))
        .checkpoint()  # Spark can only split the join below, where copies meet, if no aggregate shares its stage
    )
    return marked.join(groups, "fingerprint").select("row", "fingerprint", "survivor")


def near_duplicate_groups(
    documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, key: str = "doc_id"
) -> DataFrame:
    """Key, fingerprint and ``component_id`` (the smallest key linked to it) of every document.

    Texts without words share fingerprint zero and so one group. Equal texts are compared once.
    """
    rows = _grouped_rows(documents, words, max_bits, key)
    return rows.select(F.col("row.key").alias(key), "fingerprint", F.col("survivor.key").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, key: str = "doc_id"
) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest key, with all its columns.

    Rows that share a key count as documents of their own, and so do rows without one, which come last.
    """
    groups = _grouped_rows(documents, words, max_bits, key)
    copies = groups.where("row <> survivor").select(F.col("row").alias("__row"))
    kept = documents.withColumn("__row", _identity(key)).join(copies, "__row", "left_anti")
    return kept.dropDuplicates(["__row"]).select(documents.columns)


def fingerprint_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")
