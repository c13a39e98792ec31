"""Token output: encode documents and pack them into fixed-length training sequences.

Each task encodes its documents and packs them pool by pool with best-fit-decreasing: the longest
piece goes first, each into the open sequence it fills best. No row is shuffled, a pool bounds a task's
memory, and a lost task gives the same sequences again. Texts longer than a sequence are cut into
pieces; document ids and offsets tell how to join them, so no token is lost.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareway.sources.tables import read_table

SEQUENCE_LENGTH = 2048
POOL_TOKENS = 2_000_000
TOKENIZER_FILE = "byte_bpe_50k.tiktoken"

#: How the vocabulary's byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: Blanks in a row from which a run is encoded apart from the text around it, as the split would overflow its stack.
LONG_RUN = 10_000
_BLANK = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_BLANKS = re.compile(f"[{_BLANK}]{{{LONG_RUN},}}")


class ByteLevelEncoding:
    """A byte-level tokenizer without special tokens that takes texts of any length."""

    def __init__(self, ranks: dict[bytes, int]):
        from tiktoken import Encoding

        self._split = Encoding("split", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._whole = Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.n_vocab = self._split.n_vocab
        self.decode = self._split.decode

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text.

        The split pattern takes a run of blanks as one piece, but leaves its last blank to a word that follows.
        Very long runs are encoded as that piece by themselves, which gives the ids of the whole text.
        """
        parts, at = [], 0
        for run in _LONG_BLANKS.finditer(text):
            stop = run.end() - (run.end() < len(text))
            parts += [self._split.encode_to_numpy(text[at : run.start()]), self._whole.encode_to_numpy(text[run.start() : stop])]
            at = stop
        rest = self._split.encode_to_numpy(text[at:])
        return np.concatenate([*parts, rest]) if parts else rest


@lru_cache(maxsize=2)
def load_encoding(ranks: bytes) -> ByteLevelEncoding:
    """The tokenizer of a file of ``base64-token rank`` lines; its end token is the first free id."""
    return ByteLevelEncoding({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())})


class CapacityTree:
    """Open sequences by free space, in a segment tree that finds the tightest one that still fits."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.sequences: dict[int, list[int]] = {}

    def put(self, free: int, sequence: int) -> None:
        self.sequences.setdefault(free, []).append(sequence)
        self._add(free, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (free, sequence) with the least free space of at least ``need``."""
        node = self.leaves + need
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._add(free, -1)
        return free, self.sequences[free].pop()

    def _add(self, free: int, change: int) -> None:
        node = self.leaves + free
        while node:
            self.open[node] += change
            node >>= 1


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack pieces (by index) into as few sequences of ``capacity`` as best-fit-decreasing finds."""
    tree, packed = CapacityTree(capacity), []
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        free, sequence = tree.take(lengths[piece]) or (capacity, len(packed))
        if sequence == len(packed):
            packed.append([])
        packed[sequence].append(piece)
        if free > lengths[piece]:
            tree.put(free - lengths[piece], sequence)
    return packed


def pack_documents(
    documents: DataFrame,
    ranks: bytes,
    length: int = SEQUENCE_LENGTH,
    pool_tokens: int = POOL_TOKENS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack every document into sequences of ``length`` tokens, one row each.

    - ``token_ids``: the row of the id matrix, little-endian unsigned integers of ``id_bytes`` bytes,
      padded with the end token;
    - ``cumulative_lengths``: 0 and the end of each segment; the rest of the row is padding;
    - ``position_resets``: the columns where position ids start again at 0;
    - ``doc_ids``, ``doc_offsets``: each segment's document and its first token's place there.

    An end token closes each document; a null or empty text is that token alone. Repeated rows are
    packed as often as they stand in the input.
    """
    vocabulary = ranks.count(b"\n") + (not ranks.endswith(b"\n"))
    kind = np.dtype("<u2" if vocabulary < 2**16 else "<u4")
    key_type = documents.schema[key].dataType
    schema = T.StructType([
        T.StructField("token_ids", T.BinaryType()),
        T.StructField("id_bytes", T.IntegerType()),
        T.StructField("cumulative_lengths", T.ArrayType(T.IntegerType())),
        T.StructField("position_resets", T.ArrayType(T.IntegerType())),
        T.StructField("doc_ids", T.ArrayType(key_type)),
        T.StructField("doc_offsets", T.ArrayType(T.LongType())),
    ])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks)
        end = encoding.n_vocab
        pieces: list[tuple[object, int, np.ndarray]] = []
        waiting = 0
        for batch in batches:
            for doc, content in zip(batch.column(0), batch.column(1)):
                ids = np.append(encoding.encode(content.as_py() or ""), end).astype(kind)
                doc = doc.as_py()
                pieces += [(doc, at, ids[at : at + length]) for at in range(0, len(ids), length)]
                waiting += len(ids)
                if waiting >= pool_tokens:
                    yield from rows(pieces, end, batch.schema.field(0).type)
                    pieces, waiting = [], 0
        if pieces:
            yield from rows(pieces, end, batch.schema.field(0).type)

    def rows(pieces: list, end: int, doc_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        packed = best_fit_decreasing([len(ids) for _, _, ids in pieces], length)
        packed.sort()  # a sequence stands where its first and longest piece stood in the input
        for first in range(0, len(packed), 512):
            some = packed[first : first + 512]
            matrix = np.full((len(some), length), end, dtype=kind)
            ends = []
            for row, members in zip(matrix, some):
                at = [0]
                for piece in members:
                    ids = pieces[piece][2]
                    row[at[-1] : at[-1] + len(ids)] = ids
                    at.append(at[-1] + len(ids))
                ends.append(at)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row.tobytes() for row in matrix], pa.binary()),
                    pa.array([kind.itemsize] * len(some), pa.int32()),
                    pa.array(ends, pa.list_(pa.int32())),
                    pa.array([at[:-1] for at in ends], pa.list_(pa.int32())),
                    pa.array([[pieces[p][0] for p in members] for members in some], pa.list_(doc_type)),
                    pa.array([[pieces[p][1] for p in members] for members in some], pa.list_(pa.int64())),
                ],
                names=schema.names,
            )

    packed = documents.select(F.col(key), F.col(text)).mapInArrow(pack, schema)
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def read_tokenizer(path: str | None = None) -> bytes:
    """The rank file at ``path``, by default the byte-level one in the folder TOKENIZER_DIR names.

    The driver reads it (under 1 MB) and ships it with the job, so executors need no copy.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), "rb") as file:
        return file.read()


def packed_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole corpus as packed training sequences."""
    return pack_documents(read_table(spark, source_dir, "documents"), read_tokenizer())
