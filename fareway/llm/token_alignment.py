"""Alignment of two tokenizers: which token ids of one stand for the same text as which ids of the other.

Both token sequences of a text spell the same bytes, so the offsets where a token ends in both cut them into
groups. Most groups are one token each with the same bytes; a map from each first id to its same-bytes second
id recognises them, and a vector over the vocabulary counts them. Only the links of irregular groups are
counted as pairs, with a shuffle. One token of a link always ends with the whole of the other, so the distinct
pairs are bounded by the vocabularies and their counts can travel to every task.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.llm.packing import ByteLevelEncoding
from fareway.session import new_work_dir
from fareway.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


@dataclass(frozen=True)
class TokenizerFiles:
    """Contents of a byte-level BPE vocabulary (A) and of a sentence-piece model (B), each a few MB at most."""

    byte_level: bytes
    pieces: bytes


def read_tokenizers(byte_level: str | None = None, pieces: str | None = None) -> TokenizerFiles:
    """The files at these paths, by default those in the folder TOKENIZER_DIR names; the driver ships them."""
    contents = []
    for path, name in ((byte_level, BYTE_TOKENIZER), (pieces, PIECE_TOKENIZER)):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            contents.append(file.read())
    return TokenizerFiles(*contents)


def byte_level_ranks(tokenizer: bytes) -> dict[bytes, int]:
    """Each token's bytes and id, without special tokens.

    The vocabulary writes printable bytes as themselves and the others, in order, as the characters from
    U+0100 on.
    """
    content = json.loads(tokenizer)
    special = {token["content"] for token in content["added_tokens"]}
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    value = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    return {bytes(value[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}


class Aligner:
    """Encodes texts with both tokenizers and links their tokens."""

    def __init__(self, files: TokenizerFiles):
        from sentencepiece import SentencePieceProcessor

        ranks = byte_level_ranks(files.byte_level)
        self.first = ByteLevelEncoding(ranks)
        self.second = SentencePieceProcessor(model_proto=files.pieces)
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.first_bytes[i] = token
        pieces = [(i, self.second.id_to_piece(i)) for i in range(self.second.get_piece_size())]
        self.second_bytes = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces
        ]
        self.first_lengths = np.array([len(t) for t in self.first_bytes])
        self.second_lengths = np.array([len(t) for t in self.second_bytes])
        # Of two ids with the same bytes the whole piece comes last, and it is the one that texts use.
        same = {token: i for i, token in enumerate(self.second_bytes)}
        self.same_bytes = np.array([same.get(token, -1) for token in self.first_bytes])
        longest = max(len(self.first_bytes), len(self.second_bytes))
        self.numerals = [b"%d%c" % (i, mark) for i in range(longest) for mark in b",|;"]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text with a space before it; none if the pieces do not spell exactly that (bytes always do)."""
        none = np.zeros(0, np.int64)
        if not text:
            return none, none
        second = self.second.encode(text, num_threads=1)
        if b"".join(map(self.second_bytes.__getitem__, second)) != (" " + text).encode():
            return none, none
        return self.first.encode(" " + text).astype(np.int64), np.array(second, dtype=np.int64)

    def ends(self, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the last token of each group, in both sequences."""
        stops = [np.cumsum(self.first_lengths[first]), np.cumsum(self.second_lengths[second])]
        reached = np.zeros((2, stops[0][-1] + 1 if len(first) else 0), dtype=bool)
        for row, stop in zip(reached, stops):
            row[stop] = True
        return np.flatnonzero(reached[1][stops[0]]), np.flatnonzero(reached[0][stops[1]])

    def written(self, first: np.ndarray, second: np.ndarray, first_ends: np.ndarray, second_ends: np.ndarray) -> bytes:
        """Groups in order, as ``a1,a2|b1;a3|b2,b3``."""
        if not len(first_ends):
            return b""
        # A token is written with what follows it; the first tokens of a group stand before its second ones.
        groups = [np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1)) for ends in (first_ends, second_ends)]
        line = np.empty(len(first) + len(second), dtype=np.int64)
        closing = [np.zeros(len(ids), dtype=np.int64) for ids in (first, second)]
        closing[0][first_ends], closing[1][second_ends] = 1, 2
        line[np.arange(len(first)) + np.append(-1, second_ends)[groups[0]] + 1] = first * 3 + closing[0]
        line[np.arange(len(second)) + first_ends[groups[1]] + 1] = second * 3 + closing[1]
        return b"".join(map(self.numerals.__getitem__, line.tolist()))[:-1]


@lru_cache(maxsize=1)
def load_aligner(files: TokenizerFiles) -> Aligner:
    """One for each Python worker."""
    return Aligner(files)


def token_groups(
    documents: DataFrame, files: TokenizerFiles, key: str = "doc_id", text: str = "text", digests: bool = False
) -> DataFrame:
    """Key, ``n_a``, ``n_b``, ``n_groups`` and ``groups`` of each document, with its links.

    Groups are written in order as ``a1,a2|b1;a3|b2,b3``, or with ``digests`` as the SHA-256 of that (hexadecimal,
    empty without tokens).

    ``regular`` holds the first ids of groups of one token each with the same bytes, ``irregular`` the other
    links as first id * 2**32 + second id. A null or empty text, and one that a tokenizer changes, has no tokens.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(files)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, rows = batch.slice(at, 256), []
                for content in part.column(1):
                    first, second = aligner.encode(content.as_py())
                    ends = aligner.ends(first, second)
                    a, b = first[ends[0]], second[ends[1]]
                    # Tokens with the same bytes that end together also start together.
                    regular = aligner.same_bytes[a] == b
                    pairs = (a[~regular] << 32) + b[~regular]
                    groups = aligner.written(first, second, *ends)
                    groups = hashlib.sha256(groups).hexdigest() if digests and groups else groups.decode()
                    rows.append((len(first), len(second), len(a), groups, a[regular].astype(np.int32), pairs))
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["key", *(f.name for f in kinds)])

    kinds = pa.schema([
        ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("groups", pa.string()),
        ("regular", pa.list_(pa.int32())), ("irregular", pa.list_(pa.int64())),
    ])
    columns = "n_a bigint, n_b bigint, n_groups bigint, groups string, regular array<int>, irregular array<bigint>"
    found = documents.select(key, text).mapInArrow(align, f"key {documents.schema[key].dataType.simpleString()}, {columns}")
    return found.withColumnRenamed("key", key)


def link_counts(groups: DataFrame, files: TokenizerFiles) -> DataFrame:
    """``a``, ``b`` and ``n``, the number of links that join the two ids: the alignment of the vocabularies."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(files)
        seen = np.zeros(len(aligner.same_bytes), dtype=np.int64)
        for batch in batches:
            seen += np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(seen))
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(aligner.same_bytes[used], pa.int32()), pa.array(seen[used])], ["a", "b", "n"]
        )

    same = groups.select("regular").mapInArrow(count, "a int, b int, n bigint")
    pair = F.explode("irregular").alias("pair")
    other = groups.select(pair).groupBy("pair").agg(F.count("*").alias("n"))
    halves = F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND(2**32 - 1).cast("int").alias("b")
    return same.groupBy("a", "b").agg(F.sum("n").alias("n")).union(other.select(*halves, "n"))


def align_documents(documents: DataFrame, files: TokenizerFiles, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Per document how well its links agree with the whole corpus, and the ``link_counts`` behind it.

    Next to the counts of tokens and groups and a digest of the groups (empty without tokens), a document has
    ``n_links``, ``n_best`` (links whose second id is joined to no first id more often) and ``count_sum`` (the
    corpus-wide counts of its links, added up). Texts are encoded once; their links are written to the session's
    work folder.
    """
    spark, folder = documents.sparkSession, new_work_dir(documents.sparkSession, "alignment")
    links = token_groups(documents, files, key, text, digests=True).withColumnRenamed("groups", "groups_sha256")
    links.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    link_counts(links, files).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    # At most one row for each way in which a token of one vocabulary ends another of the other.
    table = counts.toArrow()
    a, b, n = (table[name].to_numpy().astype(np.int64) for name in ("a", "b", "n"))
    most = np.zeros(b.max(initial=0) + 1, dtype=np.int64)
    np.maximum.at(most, b, n)
    pairs = (a << 32) + b
    order = np.argsort(pairs)
    known = spark.sparkContext.broadcast((pairs[order], n[order], (n == most[b])[order]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = known.value
        same = load_aligner(files).same_bytes
        same_at = np.searchsorted(pairs, (np.arange(len(same)) << 32) + same)
        for batch in batches:
            rows = []
            for regular, irregular in zip(batch.column("regular"), batch.column("irregular")):
                at = np.concatenate([same_at[regular.values.to_numpy()], np.searchsorted(pairs, irregular.values.to_numpy())])
                rows.append((len(at), int(best[at].sum()), int(n[at].sum())))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *columns], [*batch.schema.names[:5], "n_links", "n_best", "count_sum"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in links.schema.fields[:5])
    return links.mapInArrow(score, f"{kept}, n_links bigint, n_best bigint, count_sum bigint"), counts


def aligned_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """How every document's byte-level tokens line up with its sentence pieces."""
    found, _ = align_documents(read_table(spark, source_dir, "documents"), read_tokenizers())
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
