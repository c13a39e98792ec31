"""Repeated passages across a corpus, found by recompression.

Every text is rewritten round by round: first runs of one word, then pairs of neighbouring symbols get a
new name, chosen by the symbols alone. Names are hashes of what they stand for, so all tasks give equal
text equal names without asking each other, and equal passages share their inner symbols. A window that
shows a symbol found once in the corpus can't repeat; only the other windows are compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.training import text_bytes
from fareway.llm.words import NOT_SPACE, hash_texts, mix, powers
from fareway.sources.tables import read_table

WINDOW = 20
ROUNDS = 5
PASSAGE = 16
#: Bound of a symbol's place in its text, which travels as a 32-bit number.
PLACES = 2**31
_FAR = 1 << 40
_LEVELS = np.random.default_rng(7).integers(0, 2**63, 64, dtype=np.uint64)
_HALF = np.uint64(1 << 63)
_FIRST, _SECOND = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)


def high_symbols(
    words: np.ndarray, borders: np.ndarray, window: int = WINDOW, rounds: int = ROUNDS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of the high-level symbols of texts end to end, and the words [low, high) that decided on each.

    Wherever those words stand, the same symbol arises. Symbols that depend on a text's border or on
    more than ``window`` words are left out, as no window shows them.
    """
    n = len(words)
    if not n:
        return words, np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
    starts = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (text[1:] != text[:-1])]))
    ends = np.append(starts[1:], n)
    names, text = mix(words[starts] + (ends - starts).astype(np.uint64) * _FIRST), text[starts]
    low, high = starts - 1, ends + 1  # a run ends where its neighbours differ
    first = np.concatenate([[True], text[1:] != text[:-1]])
    low[first], high[np.append(first[1:], True)] = -_FAR, _FAR
    for level in range(rounds):
        joins_right = mix(names ^ _LEVELS[level]) < _HALF
        # the neighbour that a symbol could have joined has a say in it, wherever it stands
        other = np.arange(len(names)) + np.where(joins_right, 1, -1)
        inside = (other >= 0) & (other < len(names))
        other[~inside] = 0
        inside &= text[other] == text
        low = np.where(inside, np.minimum(low, low[other]), -_FAR)
        high = np.where(inside, np.maximum(high, high[other]), _FAR)
        left = np.flatnonzero(joins_right & inside & ~joins_right[other])
        names[left] = mix(names[left] * _FIRST + names[left + 1])
        keep = np.ones(len(names), dtype=bool)
        keep[left + 1] = False
        names, low, high, text = names[keep], low[keep], high[keep], text[keep]
    shown = high - low <= window
    return names[shown], low[shown], high[shown]


def span_names(words: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent names, of 64 and of 32 bits, of the word sequences [start, stop)."""
    up, down = powers(len(words) + 1)
    named = []
    for values in (words, mix(words ^ _SECOND)):
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * up[:-1])])
        named.append(mix((sums[stops] - sums[starts]) * down[starts]))
    return named[0], named[1] >> np.uint64(32)


def possible_repeats(borders: np.ndarray, low: np.ndarray, high: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Starts of the windows that show none of the symbols decided by the words [low, high)."""
    size = borders[-1]
    change = np.bincount(np.maximum(high - window, 0), minlength=size + 1)
    change = change - np.bincount(low + 1, minlength=size + 1)
    free = change.cumsum()[:size] == 0
    for back in range(1, window):  # a window ends with its text
        free[np.maximum(borders[1:] - back, borders[:-1])[np.diff(borders) > 0]] = False
    return np.flatnonzero(free)


def passages(words: np.ndarray, starts: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Which of the window ``starts`` begin a passage: after a gap, and at windows that their own name picks.

    Equal stretches of text are cut at equal places, about every ``PASSAGE`` windows.
    """
    picked = span_names(words, starts, starts + window)[0] < np.uint64(2**64 // PASSAGE)
    return picked | (np.diff(starts, prepend=-2) > 1)


def covered(starts: np.ndarray, size: int, window: int = WINDOW) -> np.ndarray:
    """Which of ``size`` words lie in a window that begins at one of ``starts``."""
    change = np.zeros(size + 1, dtype=np.int64)
    change[starts] += 1
    change[starts + window] -= 1
    return change.cumsum()[:size] > 0


def _compressed(column: pa.Array) -> pa.Array:
    pack = zstandard.ZstdCompressor(level=6).compress
    return pa.array([pack(text) for text in text_bytes(column)], type=pa.binary())


def _blocks(
    batches: Iterator[pa.RecordBatch], size: int = 1_000_000, compressed: bool = True
) -> Iterator[tuple[list[bytes], pa.RecordBatch]]:
    """Rows whose texts (second column) hold about ``size`` bytes together, or one longer text."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        texts, first, held = [], 0, 0
        for row, text in enumerate(text_bytes(batch.column(1))):
            text = unpack(text) if compressed else text
            if texts and held + len(text) > size:
                yield texts, batch.slice(first, row - first)
                texts, first, held = [], row, 0
            texts.append(text)
            held += len(text)
        if texts:
            yield texts, batch.slice(first)


def _numbers(column: pa.Array, borders: np.ndarray) -> np.ndarray:
    """Word places of a column of lists, one list a text, as places in the texts end to end."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False) + np.repeat(borders[:-1], lengths)


def _candidates(column: pa.Array, borders: np.ndarray) -> np.ndarray:
    """``possible_repeats`` of texts whose unique symbols are given as lists of ``low * (WINDOW + 1) + length``."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    low, length = np.divmod(column.flatten().to_numpy(zero_copy_only=False), WINDOW + 1)
    low = low + np.repeat(borders[:-1], lengths)
    return possible_repeats(borders, low, low + length)


def _in_batches(make: Callable, *names: str) -> Callable:
    """Let ``make`` yield a few columns per text and send them on in batches of at least 200,000 rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows = [], 0
        for columns in make(batches):
            parts.append(columns)
            rows += len(columns[0])
            if rows >= 200_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], names)
                parts, rows = [], 0
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], names)

    return run


def without_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, ``n_words``, ``n_removed`` and ``kept_text`` of each document once repeated passages are gone.

    Words go that lie in a window of ``WINDOW`` words whose sequence also starts earlier, in a document
    with a smaller key or before it in the same one. Kept words are joined by one space. Keys are whole
    numbers; a row without a key is compared with none and keeps all its words, and rows that repeat a
    key count as one document. A null text has no words.

    Windows that may repeat are first compared in passages. Only the first of equal passages is compared
    window by window: whatever a later one holds starts earlier. All counts use partial sums, so text
    that stands in a third of all documents is no hot spot; texts are shuffled once, by key and compressed.
    """
    source = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("binary").alias("text"))

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        for texts, rows in _blocks(batches, compressed=False):
            words, borders = hash_texts(texts, NOT_SPACE)
            names, low, high = high_symbols(words, borders)
            text = np.searchsorted(borders, low, side="right") - 1
            place = (low - borders[text]) * (WINDOW + 1) + high - low
            # places past 100 million words of a text don't fit: such a symbol counts, but rules out no window
            place = np.where(place < PLACES, place, -1).astype(np.int32)
            # 48 bits are enough: two symbols of one name only let more windows be compared
            yield [(names >> np.uint64(16)).view(np.int64), rows.column(0).to_numpy()[text], place]

    def compared(rows: pa.RecordBatch, words: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of the windows to compare, and which of them begin a passage."""
        starts = _candidates(rows.column(2), borders)
        text = np.searchsorted(borders, starts, side="right") - 1
        starts = starts[rows.column(0).is_valid().to_numpy(zero_copy_only=False)[text]]
        return starts, passages(words, starts)

    def named(rows: pa.RecordBatch, words: np.ndarray, borders: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> list[np.ndarray]:
        text = np.searchsorted(borders, starts, side="right") - 1
        names = [name.view(np.int64) for name in span_names(words, starts, stops)]
        return [*names, rows.column(0).fill_null(0).to_numpy()[text], (starts - borders[text]).astype(np.int32)]

    def long_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        for texts, rows in _blocks(batches):
            words, borders = hash_texts(texts, NOT_SPACE)
            starts, begins = compared(rows, words, borders)
            ends = np.append(begins[1:], True)[: len(starts)]
            yield named(rows, words, borders, starts[begins], starts[ends] + WINDOW)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        for texts, rows in _blocks(batches):
            words, borders = hash_texts(texts, NOT_SPACE)
            starts, begins = compared(rows, words, borders)
            new = np.zeros(len(words) + 1, dtype=bool)
            new[_numbers(rows.column(3), borders)] = True
            starts = starts[new[starts[begins]][begins.cumsum() - 1]]
            yield named(rows, words, borders, starts, starts + WINDOW)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, rows in _blocks(batches):
            tokens = [text.split() for text in texts]
            borders = np.cumsum([0] + [len(t) for t in tokens])
            gone = np.zeros(borders[-1] + 1, dtype=bool)
            gone[_candidates(rows.column(2), borders)] = True
            gone[_numbers(rows.column(3), borders)] = False
            gone = covered(np.flatnonzero(gone), borders[-1])
            kept, removed = [], []
            for i, words in enumerate(tokens):
                away = gone[borders[i] : borders[i + 1]] & rows.column(0)[i].is_valid
                if away.any():
                    words = [word for word, out in zip(words, away.tolist()) if not out]
                kept.append(b" ".join(words))
                removed.append(int(away.sum()))
            counts = [pa.array(np.diff(borders)), pa.array(removed, pa.int64())]
            texts = pa.array(kept, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([rows.column(0), *counts, texts], ["doc", "n_words", "n_removed", "kept_text"])

    def earliest(spans: DataFrame, name: str) -> DataFrame:
        """Per document, where the first of equal spans start."""
        first = spans.groupBy("first", "second").agg(F.min(F.struct("doc", "start")).alias("at"))
        return first.groupBy(F.col("at.doc").alias("doc")).agg(F.collect_list("at.start").alias(name))

    known = source.where("doc is not null and text is not null")
    found = known.mapInArrow(_in_batches(symbols, "name", "doc", "place"), "name long, doc long, place int")
    once = found.groupBy("name").agg(F.count("*").alias("n"), F.min("doc").alias("doc"), F.min("place").alias("place"))
    unique = once.where("n = 1 and place >= 0").groupBy("doc").agg(F.collect_list("place").alias("unique"))
    shared_keys = known.groupBy("doc").agg(F.count("*").alias("n")).where("n > 1")  # places there are ambiguous
    packed = source.select("doc", F.arrow_udf(_compressed, "binary")("text").alias("text"))
    marked = packed.join(unique.join(shared_keys, "doc", "left_anti"), "doc", "left")
    span = "first long, second long, doc long, start int"
    passage = marked.mapInArrow(_in_batches(long_spans, "first", "second", "doc", "start"), span)
    renewed = marked.join(earliest(passage, "new"), "doc", "left")
    window = renewed.mapInArrow(_in_batches(windows, "first", "second", "doc", "start"), span)
    kept = marked.join(earliest(window, "earliest"), "doc", "left")
    return kept.mapInArrow(cut, "doc long, n_words long, n_removed long, kept_text string").withColumnRenamed("doc", key)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without repeated passages, as counts and a digest."""
    kept = without_repeats(read_table(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
