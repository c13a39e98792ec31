"""Similar texts, vector clusters and token alignment against brute force, on rows made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest

from fareway.llm import clustering, packing, token_alignment

ODD_TEXTS = [None, "", "   \n", "one", "One", "é two", "A b\0 c", "a B\0 c", "x" * 5000, "w " * 3000, "w " * 4000]
LONG_BLANKS = ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000, " " * 30_000, "x" + "\t" * 20_000 + " y"]


def near_copies(rng: random.Random) -> list[str]:
    texts = list(ODD_TEXTS)
    for _ in range(12):
        base = [rng.choice("abcdefghijklmnop") + rng.choice("uvwxyz") for _ in range(rng.choice([5, 30, 60, 200]))]
        for _ in range(rng.randint(1, 14)):
            own = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 30)):
                own[rng.randrange(len(own))] = rng.choice("qrs")
            texts.append(" ".join(own))
    return texts


def similar_groups(texts: list[str | None], words: int, percent: int) -> list[tuple[int, int, int]]:
    sets, name = [], list(range(len(texts)))
    for text in texts:
        own = (text or "").encode().lower().split()
        sets.append({tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and name[i] != name[j]:
                old, new = max(name[i], name[j]), min(name[i], name[j])
                name = [new if n == old else n for n in name]
    return [(i, len(s), n) for i, (s, n) in enumerate(zip(sets, name))]


def clusters_by_brute_force(rows: list[tuple[int, list[int]]], count: int, rounds: int) -> dict:
    rows = sorted(rows, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in rows[:count]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = collections.defaultdict(list)
        for _, vector in rows:
            members[nearest(vector)[1]].append(vector)
        for i, own in members.items():
            centroids[i] = [sum(column) // len(own) for column in zip(*own)]
    return {key: (*nearest(vector)[::-1], centroids[nearest(vector)[1]]) for key, vector in rows}


@pytest.mark.parametrize("size, steps", [(1.0, 40), (1.0, 2), (1e5, 1000)])
def test_clusters_match_brute_force(spark, size, steps):
    rng = np.random.default_rng(steps)
    vectors = rng.integers(-steps, steps, (400, 4)) / steps * size
    vectors[100:150] = vectors[0]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0]), (902, [float("nan")] * 4), (903, []), (904, [float("-inf")] * 4), (905, [0.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "key long, cluster array<double>")
    found = clustering.cluster_vectors(table.repartition(3), clusters=7, width=4).collect()
    expected = clusters_by_brute_force([(i, [int(np.floor(x * 64)) for x in v]) for i, v in enumerate(vectors)], 7, 3)
    assert {r[0]: (r[1], r.distance, r.centroid) for r in found} == expected and len(found) == 400
    sums = collections.Counter()
    for cluster, distance, _ in expected.values():
        sums[cluster] += distance
    assert all((r.cluster_inertia, r.inertia) == (sums[r[1]], sums.total()) for r in found)


def test_clusters_of_few_equal_huge_and_no_vectors(spark):
    rows = [(1, [1e300, -1e300]), (1, [1e300, -1e300]), (None, [0.0, 0.0])]
    table = spark.createDataFrame(rows, "id long, v array<double>")
    found = clustering.cluster_vectors(table, width=2).collect()
    assert len(found) == 3 and all(r.distance == 0 for r in found)
    assert clustering.cluster_vectors(table.limit(0), width=2).count() == 0


def test_bounds_never_exceed_the_distance():
    rng = np.random.default_rng(3)
    vectors, centroids = rng.integers(-99, 99, (500, 8)), rng.integers(-99, 99, (9, 8))
    pivots = clustering.choose_pivots(centroids)
    known = clustering.pivot_distances(vectors, pivots).astype("<f4").astype(float)
    for centroid, own in zip(centroids, clustering.pivot_distances(centroids, pivots)):
        bound = clustering.lower_bounds(known, own, pivots)
        assert (bound <= np.sqrt(clustering.squared_distances(vectors, centroid))).all() and bound.max() > 0


def alignment_by_brute_force(texts: list[str | None]) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/{token_alignment.BYTE_TOKENIZER}")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/{token_alignment.PIECE_TOKENIZER}")
    spelling = {i: t for t, i in token_alignment.byte_level_ranks(token_alignment.read_tokenizers().byte_level).items()}
    counts, documents = collections.Counter(), []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        pieces = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                  for i, p in zip(b, map(second.id_to_piece, b))]
        if b"".join(pieces) != (" " + text).encode() if text else True:
            a, b, pieces = [], [], []
        ends, at = {}, 0
        for place, token in enumerate(a):
            at += len(spelling[token])
            ends[at] = place
        links, groups, at, i, j = [], [], 0, 0, 0
        for place, piece in enumerate(pieces):
            at += len(piece)
            if at in ends:
                links.append((a[ends[at]], b[place]))
                groups.append(",".join(map(str, a[i : ends[at] + 1])) + "|" + ",".join(map(str, b[j : place + 1])))
                i, j = ends[at] + 1, place + 1
        counts.update(links)
        documents.append((len(a), len(b), groups, links))
    best = {b: max(n for (_, x), n in counts.items() if x == b) for _, b in counts}
    return [
        (i, a, b, len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
         hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for i, (a, b, groups, links) in enumerate(documents)
    ]


def test_alignment_matches_brute_force(spark):
    rng = random.Random(2)
    words = "Straße 東京 naïve tokenizers' unbelievable 12345 <|endoftext|> </s> ▁ \n\n .. don't the of and running".split(" ")
    texts = ODD_TEXTS + [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(60)] + LONG_BLANKS[:1]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_a string")
    files = token_alignment.read_tokenizers()
    found, counts = token_alignment.align_documents(docs.repartition(3), files)
    columns = "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    assert [tuple(r) for r in found.select(*columns).orderBy("doc_id").collect()] == alignment_by_brute_force(texts)
    assert counts.groupBy("a", "b").count().where("count > 1").count() == 0
    assert token_alignment.align_documents(docs.limit(0), files)[0].count() == 0


@pytest.mark.parametrize("text", LONG_BLANKS)
def test_long_runs_of_blanks_encode_as_a_whole(text):
    from tokenizers import Tokenizer

    encoding = packing.load_encoding(packing.read_tokenizer())
    ids = encoding.encode(text).tolist()
    assert encoding.decode(ids) == text
    whole = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{token_alignment.BYTE_TOKENIZER}")
    assert ids == whole.encode(text, add_special_tokens=False).ids
