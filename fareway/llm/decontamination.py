"""Benchmark decontamination: find benchmark word windows in training texts with built-in functions only.

The benchmark's windows and words travel with the plan as two hash sets. A text is split into words
once; each word is looked up in the small word set, and only where all words of a window are known is
the window itself built and looked up whole. The lookup compares full windows, so every hit is exact.
A benchmark of any size is checked in slices of its windows, and a document's hits are united.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.session import new_work_dir
from fareway.sources.tables import read_table

WINDOW = 10
#: Distinct windows of a slice, on average: every task keeps the set, at about 100 bytes a window.
SLICE_WINDOWS = 500_000

_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_RAW_SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_RAW_WORD_START = rf"(?<={_RAW_SEPARATOR})(?!{_RAW_SEPARATOR})(?!$)"
_HITS = "array<struct<start:int,length:int,window:string>>"


def normalised_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased; none for a null text."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = F.filter(F.split(lower, f"{_SEPARATOR}+"), lambda w: w != "")
    return F.coalesce(words, F.array().cast("array<string>"))


@dataclass(frozen=True)
class BenchmarkWindows:
    """Distinct windows of a slice of a benchmark, by their number of words, and all their words."""

    by_length: dict[int, list[str]]
    words: list[str]


def benchmark_items(benchmark: DataFrame, length: int = WINDOW) -> DataFrame:
    """``window`` and ``item_id``: each item's windows of ``length`` consecutive words.

    A shorter item is one window, an empty or null one none.
    """
    words, size = F.col("words"), F.least(F.size("words"), F.lit(length))
    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - size + 1), lambda i: F.array_join(F.slice(words, i, size), " ")
    )
    return (
        benchmark.select("item_id", normalised_words(F.col("text")).alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", F.explode(windows).alias("window"))
        .distinct()
    )


def benchmark_slices(items: DataFrame, slice_windows: int = SLICE_WINDOWS) -> Iterator[BenchmarkWindows]:
    """The distinct windows in slices by their hash, one at a time; an empty benchmark is one empty slice."""
    windows = items.select("window").distinct()
    count = max(1, -(-windows.count() // slice_windows))
    for number in range(count):
        found = sorted(row[0] for row in windows.where(F.pmod(F.xxhash64("window"), F.lit(count)) == number).collect())
        by_length: dict[int, list[str]] = {}
        for window in found:
            by_length.setdefault(window.count(" ") + 1, []).append(window)
        yield BenchmarkWindows(by_length, sorted({word for window in found for word in window.split(" ")}))


def _hits(words: Column, known: Column, benchmark: BenchmarkWindows) -> Column:
    """Each benchmark window in ``words`` as (start, length, window), sorted; ``known`` marks benchmark words."""
    none = F.array().cast(_HITS)

    def of_length(length: int, windows: list[str]) -> Column:
        starts = F.filter(
            F.sequence(F.lit(0), F.size(words) - length),
            lambda i: reduce(lambda a, b: a & b, (F.get(known, i + k) for k in range(length))),
        )
        candidates = F.transform(
            starts,
            lambda i: F.struct(
                i.cast("int").alias("start"),
                F.lit(length).alias("length"),
                F.array_join(F.slice(words, i + 1, length), " ").alias("window"),
            ),
        )
        return F.when(F.size(words) >= length, F.filter(candidates, lambda hit: hit["window"].isin(windows)))

    found = [F.coalesce(of_length(n, windows), none) for n, windows in benchmark.by_length.items()]
    return F.array_sort(F.concat(*found)) if found else none


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body and the optimizer repeat it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def benchmark_hits(text: Column, benchmark: BenchmarkWindows) -> Column:
    """Struct of a text's ``n_words`` and its sorted ``hits`` (start, length, window)."""

    def of_words(words: Column) -> Column:
        known = F.transform(words, lambda word: word.isin(benchmark.words))
        hits = _let(known, lambda marks: _hits(words, marks, benchmark))
        return F.struct(F.size(words).cast("long").alias("n_words"), hits.alias("hits"))

    return _let(normalised_words(text), of_words)


def count_hit_words(hits: Column) -> Column:
    """Words inside at least one of the hits, which come sorted by start."""
    begin = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def add(seen: Column, hit: Column) -> Column:
        end = hit["start"] + hit["length"]
        new = F.greatest(end - F.greatest(seen["end"], hit["start"]), F.lit(0))
        return F.struct(F.greatest(seen["end"], end).alias("end"), (seen["n"] + new).alias("n"))

    return F.aggregate(hits, begin, add, lambda seen: seen["n"]).cast("long")


def with_hits(documents: DataFrame, items: DataFrame, slice_windows: int = SLICE_WINDOWS) -> DataFrame:
    """The documents with ``__found``: their ``n_words`` and sorted ``hits`` of all windows in ``items``.

    For more than one slice the documents are numbered and written once, and each slice's hits are written by
    themselves, so a task holds the windows of one slice at a time.
    """
    slices = list(islice(remaining := benchmark_slices(items, slice_windows), 2))
    if len(slices) == 1:
        return documents.select("*", benchmark_hits(F.col("text"), slices[0]).alias("__found"))
    spark, folder = documents.sparkSession, new_work_dir(documents.sparkSession, "decontamination")
    documents.select("*", F.monotonically_increasing_id().alias("__row")).write.parquet(f"{folder}/documents")
    numbered = spark.read.parquet(f"{folder}/documents")
    for number, windows in enumerate(chain(slices, remaining)):
        found = numbered.select("__row", benchmark_hits(F.col("text"), windows)["hits"].alias("hits"))
        found.where(F.size("hits") > 0).write.parquet(f"{folder}/hits/slice={number}")
    hits = spark.read.schema(f"__row long, hits {_HITS}").parquet(f"{folder}/hits").groupBy("__row").agg(
        F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"))
    found = F.struct(
        F.size(normalised_words(F.col("text"))).cast("long").alias("n_words"),
        F.coalesce("hits", F.array().cast(_HITS)).alias("hits"),
    )
    return numbered.join(hits, "__row", "left").select(*documents.columns, found.alias("__found"))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, length: int = WINDOW, slice_windows: int = SLICE_WINDOWS
) -> DataFrame:
    """The documents that hold no benchmark window, with all their columns; null and empty texts stay."""
    found = with_hits(documents, benchmark_items(benchmark, length), slice_windows)
    return found.where(F.size("__found.hits") == 0).select(documents.columns)


def cut_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, length: int = WINDOW, slice_windows: int = SLICE_WINDOWS
) -> DataFrame:
    """All documents, with the words of every hit (and what separates them from the next word) cut out.

    Null and empty texts stay as they are.
    """
    pieces = F.split("text", _RAW_WORD_START)
    lead = F.when(F.substring("text", 1, 1).rlike(_RAW_SEPARATOR), 1).otherwise(0)  # what stands before the first word

    def without(hits: Column) -> Column:
        def is_hit(i: Column) -> Column:
            return F.exists(hits, lambda hit: (i >= hit["start"]) & (i < hit["start"] + hit["length"]))

        kept = F.array_join(F.filter(pieces, lambda _, i: ~is_hit(i - lead)), "")
        return F.when(F.size(hits) > 0, kept).otherwise(F.col("text"))

    found = with_hits(documents, benchmark_items(benchmark, length), slice_windows)
    return found.withColumn("text", _let(F.col("__found.hits"), without)).select(documents.columns)


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, length: int = WINDOW, slice_windows: int = SLICE_WINDOWS
) -> DataFrame:
    """Per document row: n_words, n_hit, the sorted ids of the items found, and whether any was.

    Items without an id count as hits but are not listed. Rows are told apart by their place in the
    input, so repeated documents stay separate. A null text has no words.
    """
    items = benchmark_items(benchmark, length)
    found = with_hits(documents.select("doc_id", "text"), items, slice_windows)
    marked = found.select("doc_id", F.monotonically_increasing_id().alias("row"), F.col("__found").alias("found")).select(
        "doc_id",
        "row",
        "found.n_words",
        count_hit_words(F.col("found.hits")).alias("n_hit"),
        F.explode_outer(F.array_distinct(F.transform("found.hits", lambda hit: hit["window"]))).alias("window"),
    )
    item_ids = F.array_sort(F.collect_set(F.col("item_id").cast("string")))
    return (
        marked.join(items, "window", "left")
        .groupBy("row", "doc_id", "n_words", "n_hit")
        .agg(item_ids.alias("item_ids"))
        .select("doc_id", "n_words", "n_hit", "item_ids", (F.col("n_hit") > 0).alias("contaminated"))
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark: words, hit words, and a digest of the items found."""
    report = contamination_report(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
