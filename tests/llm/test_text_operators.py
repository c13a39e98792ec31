"""The text-corpus operators on small invented rows, against brute force, round trips and held-out labels.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from fareway.llm import decontamination, mixing, packing, page_text, personal_data, quality, repeats, simhash
from fareway.llm import toxicity, vector_search

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", "   \n", "one", "é", "same text twice here", "same text twice here", "x" * 5000, "w " * 30000]


def documents(spark, texts, sources=("a", None, "b")):
    rows = [(i, t, "en", sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def words(rng, n, vocabulary="alpha beta gamma delta epsilon zeta eta theta iota kappa lambda".split()):
    return [rng.choice(vocabulary) for _ in range(n)]


def test_quality_trees_separate_held_out_rows():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(3000, 4))
    labels = (rows[:, 1] * rows[:, 2] > 0) | (rows[:, 3] > 1.5)
    model = quality.fit_trees(rows[:2000], labels[:2000])
    assert ((model.predict(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.93
    constant = quality.fit_trees(rows[:5], np.ones(5))
    assert len(set(constant.predict(rows))) == 1 and constant.predict(rows)[0] > 0.5


def test_quality_and_toxicity_score_odd_rows(spark):
    rng = random.Random(4)
    bad = [i % 2 for i in range(400)]
    texts = [" ".join(words(rng, 40) + ["horrid", "||"] * x * 4) for x in bad]
    docs = documents(spark, texts + ODD_TEXTS).withColumn("label", F.lit("clash"))
    labels = spark.createDataFrame([(i, 1 - x, x) for i, x in enumerate(bad)] + [(405, None, None)],
                                   "doc_id long, quality int, toxic int")
    trees = quality.train_quality_model(docs, labels)
    network = toxicity.train_toxicity_model(docs, labels)
    scored = docs.select("doc_id", quality.quality_score(trees, F.col("text")).alias("q"),
                         toxicity.toxicity_score(network, F.col("text")).alias("t")).orderBy("doc_id").collect()
    assert len(scored) == len(texts) + len(ODD_TEXTS) and all(0 <= r.q <= 1 and 0 <= r.t <= 1 for r in scored)
    assert np.mean([(r.q < 0.5) == bool(x) for r, x in zip(scored, bad)]) > 0.97
    assert np.mean([(r.t > 0.5) == bool(x) for r, x in zip(scored, bad)]) > 0.97
    assert quality.keep_good_documents(docs, trees).columns == docs.columns


def hamming_groups(prints, max_bits=3):
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if ((a ^ prints[j]) & (2**64 - 1)).bit_count() <= max_bits and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("part_rows", [4096, 7])
def test_links_join_what_brute_force_joins(spark, part_rows):
    rng = random.Random(1)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for _ in range(150):
        value = rng.choice(prints)
        for bit in rng.sample(range(64), rng.randint(0, 5)):
            value ^= 1 << bit
        prints.append(value)
    prints = sorted({p - 2**64 if p >= 2**63 else p for p in prints})
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    from fareway.llm.components import connected_components

    found = {r.node: r.component for r in connected_components(simhash.similar_links(table, 3, part_rows)).collect()}
    expected = hamming_groups(prints)
    assert [found.get(p, p) for p in prints] == [prints[g] for g in expected]


def test_components_leave_no_shuffle_files_behind(spark):
    import os
    import tempfile
    import time
    from pathlib import Path

    from fareway.llm.components import connected_components

    folder = Path(os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", tempfile.gettempdir()))

    def shuffles() -> set[str]:
        return {path.name.split("_")[1] for path in folder.glob("blockmgr-*/*/shuffle_*.data")}

    before = shuffles()
    chain = spark.range(60).selectExpr("id as a", "id + 1 as b")
    found = connected_components(chain)
    for _ in range(20):  # files are deleted in the background
        if len(left := shuffles() - before) > 1:
            time.sleep(0.5)
    assert len(left) <= 1
    assert {(r.node, r.component) for r in found.collect()} == {(i, 0) for i in range(61)}


def test_near_duplicates_keep_one_of_each_group(spark):
    docs = documents(spark, ODD_TEXTS)
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[6] == 5 and groups[3] == 3
    kept = simhash.drop_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_duplicates_of_rows_with_shared_or_missing_keys(spark):
    rng = random.Random(9)
    a, b, c, d = (" ".join(words(rng, 50)) for _ in range(4))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, d), (3, d), (None, c), (None, "alone"), (None, "alone"), (None, None)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(
        str(Row(doc_id=i, text=t)) for i, t in [(1, a), (2, b), (3, c), (3, d), (None, "alone"), (None, None)]
    )


@pytest.mark.parametrize("slice_windows", [decontamination.SLICE_WINDOWS, 9])
def test_contamination_matches_brute_force(spark, slice_windows):
    rng = random.Random(3)
    items = [words(rng, n) for n in (14, 30, 4, 1, 0)]
    texts = [" ".join(words(rng, 40)) for _ in range(40)] + ODD_TEXTS
    for i in range(0, 30, 3):
        texts[i] = f"({texts[i]}) {', '.join(items[i % 5]).upper()}! {texts[i]}"
    docs = documents(spark, texts).withColumn("item_id", F.lit("clash"))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(None, None)], "item_id long, text string")
    windows = {tuple(w[i : i + min(10, len(w))]) for w in items if w for i in range(len(w) - min(10, len(w)) + 1)}
    expected = {}
    for doc, text in enumerate(texts):
        own, hit = re.findall(r"[a-z0-9é]+", (text or "").lower()), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
        expected[doc] = (len(own), len(hit))
    found = decontamination.contamination_report(docs, benchmark, slice_windows=slice_windows).collect()
    assert {r.doc_id: (r.n_words, r.n_hit) for r in found} == expected and len(found) == len(texts)
    clean = decontamination.drop_contaminated(docs, benchmark, slice_windows=slice_windows)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {d for d, (_, n) in expected.items() if not n}


def test_cutting_spans_keeps_the_rest_as_it_was(spark):
    item = "one two three four five six seven eight nine ten"
    docs = documents(spark, [f"  Hello, world! {item.title()}. The End?", "untouched -- text", None])
    cut = decontamination.cut_contaminated_spans(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [r.text for r in cut.orderBy("doc_id").collect()] == ["  Hello, world! The End?", "untouched -- text", None]


def test_targets_stop_at_three_times_the_source():
    assert mixing.share_out([10, 100, 1000], [5, 2, 1], 1110) == pytest.approx([30, 300, 780])
    assert mixing.share_out([0, 5], [5, 1], 5) == [0, 5]
    ramp = ((0.0, 0.0), (1.0, 2.0))
    assert mixing.due_at(ramp, np.array([0, 0.25, 1])) == pytest.approx([0, 0.5, 1])


def test_mix_meets_targets_and_keeps_columns(spark):
    rng = random.Random(5)
    docs = documents(spark, [" ".join(words(rng, rng.randint(0, 60))) for _ in range(900)] + ODD_TEXTS[:4],
                     ("a", "a", "a", "a", "b", None)).withColumn("size", F.lit("clash"))
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    shares = mixing.plan_mix(sized)
    rows = mixing.assign_positions(sized, shares).collect()
    for share in shares:
        taken = sum(len(r.positions) * r.size for r in rows if r.source == share.source)
        assert abs(taken - share.target) <= 60
    assert max(len(r.positions) for r in rows) <= 3
    ordered = mixing.training_order(docs)
    assert ordered.columns == docs.columns and ordered.count() == sum(len(r.positions) for r in rows)
    assert mixing.training_order(docs.limit(0)).count() == 0


def test_mix_puts_all_copies_in_training_order(spark, scratch):
    rng = random.Random(6)
    texts = [" ".join(words(rng, rng.randint(0, 40))) for _ in range(6000)] + ODD_TEXTS[:4]
    documents(spark, texts, ("a", "a", "a", "b", None)).write.parquet(f"{scratch}/documents.parquet")
    rows = mixing.source_mix(spark, scratch).collect()
    copies = sorted((p, r.doc_id, r.size, s) for r in rows for p, s in zip(r.positions, r.starts, strict=True))
    read = 0
    for _, _, size, start in copies:
        assert start == read
        read += size
    assert len(rows) == len(texts) and len(copies) > mixing.RUN_ROWS and read == sum(r.taken for r in rows)


def test_packing_fills_best_and_loses_no_token(spark):
    assert best(packing.best_fit_decreasing([5, 7, 3, 5], 10), [5, 7, 3, 5]) == [[3, 7], [5, 5]]
    ranks = packing.read_tokenizer()
    texts = ODD_TEXTS + ["Grüße, 世界! <|endoftext|> 12345"]
    packed = packing.pack_documents(documents(spark, texts), ranks, length=64).collect()
    pieces = {}
    for row in packed:
        ids = np.frombuffer(row.token_ids, "<u2")
        ends = row.cumulative_lengths
        assert len(ids) == 64 and row.position_resets == ends[:-1]
        for doc, offset, a, b in zip(row.doc_ids, row.doc_offsets, ends, ends[1:]):
            pieces.setdefault(doc, []).append((offset, ids[a:b].tolist()))
    encoding = packing.load_encoding(ranks)
    for doc, text in enumerate(texts):
        ids = [i for _, part in sorted(pieces[doc]) for i in part]
        assert ids[-1] == encoding.n_vocab and encoding.decode(ids[:-1]) == (text or "")


def test_packed_sequences_follow_the_training_order(spark, scratch):
    import corpus_pipeline

    rng, at = random.Random(8), 0
    for number, count in ((0, 5), (1, 90), (2, 20), (99999, 3), (100000, 40)):
        rows = {"doc_id": range(at, at + count), "text": [" ".join(words(rng, rng.randint(1100, 1200))) for _ in range(count)]}
        pq.write_table(pa.table({k: list(v) for k, v in rows.items()}), f"{scratch}/part-{number:05d}-x.parquet")
        at += count
    packed = corpus_pipeline.pack_tokens(spark, spark.read.parquet(scratch), scratch).collect()
    first = [r.doc_ids[0] for r in sorted(packed, key=lambda r: r.sequence_id) if r.doc_offsets[0] == 0]
    assert len(first) > 100 and first == sorted(first)


def best(packed, lengths):
    return sorted(sorted(lengths[i] for i in members) for members in packed)


@pytest.mark.parametrize("far", [1.0, 1e5])
def test_search_is_exact_with_ties_and_odd_vectors(spark, far):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(700, 6)), 1) * far
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, []), (904, [1.0])]
    table = spark.createDataFrame(rows + odd, "id long, v array<double>").repartition(3)
    whole = [[int(x) for x in np.floor(v * 1024)] for v in vectors]
    found = {}
    for r in vector_search.nearest_neighbours(table, table.where("id % 50 = 0"), 5).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 700, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], w)), i) for i, w in enumerate(whole) if i != q)[:5]
        assert found[q] == [(i, -s) for s, i in scores]


@pytest.mark.parametrize("places", [repeats.PLACES, 30 * (repeats.WINDOW + 1)])
def test_repeats_match_brute_force(spark, monkeypatch, places):
    monkeypatch.setattr(repeats, "PLACES", places)
    rng = random.Random(6)
    shared = words(rng, 300)
    texts = list(ODD_TEXTS)
    for i in range(80):
        own, at = words(rng, rng.randint(0, 50), "ab" if i % 3 else "abcdefgh"), rng.randint(0, 240)
        own[rng.randint(0, len(own)) : 0] = shared[at : at + rng.randint(10, 60)]
        texts.append(rng.choice([" ", "\n", " \t"]).join(own))
    texts += [texts[-i].replace("a", rng.choice(["\0", "a\0b", " \0 "])) for i in range(1, 30)]  # made-up zero characters
    first, split = {}, [(t or "").split() for t in texts]
    for d, own in enumerate(split):
        for i in range(len(own) - 19):
            first.setdefault(tuple(own[i : i + 20]), (d, i))
    found = {r.doc_id: (r.n_words, r.kept_text) for r in repeats.without_repeats(documents(spark, texts)).collect()}
    for d, own in enumerate(split):
        gone = {k for i in range(len(own) - 19) if first[tuple(own[i : i + 20])] != (d, i) for k in range(i, i + 20)}
        assert found[d] == (len(own), " ".join(w for k, w in enumerate(own) if k not in gone))


def test_main_text_of_pages(spark):
    html = """<html><head><title>No</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies.</div><article><h1>Caf&eacute; &amp; bar</h1><p>First <b>bold</b>
      text<br>goes on.<p>Second one.</p><aside>See also this.</aside><script>x("</p>")</script></article>
      <section class="comments"><p>I liked this very much, thank you.</p></section><footer>&copy; 2020</footer>"""
    pages = spark.createDataFrame([(1, html), (2, None), (3, ""), (4, "<p>")], "page_id long, html string")
    texts = [r[0] for r in pages.orderBy("page_id").select(page_text.main_text(F.col("html"))).collect()]
    assert texts == ["Café & bar First bold text goes on. Second one.", "", "", ""]
    field, held_out = page_text.default_field(), page_text.labelled_pages(100, seed=99)
    labels = [(a, b) for page, own in held_out for a, b in zip(field.label(page_text.page_blocks(page)), own)]
    assert np.mean([a == b for a, b in labels]) > 0.98


ARTICLE = "<article><h1>A title</h1><p>The first paragraph of the text.</p><p>And the second one.</p></article>"


@pytest.mark.parametrize("html", [
    f'<body class="single has-sidebar">{ARTICLE}',
    f'<body class="post comments-open">{ARTICLE}<section class="comments"><h2>Comments</h2><p>I liked it, thanks.</p></section>',
    f'<body><form id="page"><nav><a href="/">Home</a></nav>{ARTICLE}<footer>Imprint</footer></form>',
    f'<div class="site has-sidebar comments-open"><header>Site</header>{ARTICLE}<aside>Other stories</aside></div>',
    f'<aside class="related"><article><p>Read this other story, too.</p></article></aside>{ARTICLE}',
])
def test_articles_inside_page_wide_wrappers_stay(html):
    blocks = page_text.page_blocks(html)
    labels = page_text.default_field().label(blocks)
    text = " ".join(b.text for b, main in zip(blocks, labels) if main)
    assert text == "A title The first paragraph of the text. And the second one."


def test_deep_pages_take_linear_time():
    start = time.process_time()
    assert len(page_text.page_blocks("<div>" * 16_000 + "<p>x" * 9)) == 9
    assert time.process_time() - start < 3


@pytest.mark.parametrize("html, text", [
    ("<head><title>x</title><body><article><p>All of it.</article>", "All of it."),
    ("<head><meta charset=utf-8><noscript><img src=a></noscript><title>x</title><article><p>All of it.</article>", "All of it."),
    ("<head><title>x<body><article><p>All of it.</article>", "All of it."),
    ("<head><title>x</title>All of it.", "All of it."),
    ("<article><p>One.</p><button><b>Share</b><p>Two.</p><button><div>Send</div></button><p>Three.</article>", "One. Two. Three."),
    ("<article><p>One.</p><select><option>A<option>B<p>Two.</p></article>", "One. Two."),
    ("<article><p>So <math><semantics><mrow><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac></mrow>"
     "<annotation>x=\\frac12</annotation></semantics></math>.</p></article>", "So x = 1 2."),
])
def test_pages_keep_text_after_open_elements_and_in_formulas(html, text):
    assert " ".join(b.text for b in page_text.page_blocks(html)) == text


def test_personal_data_spans_follow_the_patterns():
    rng = random.Random(7)
    parts = ["1", "25", "256", ".", ".", " ", "-", "@", "a", "b.c", "+", "(", "é", "4111111111111111", "x@y.z"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][ ().0-9-]+[0-9]",
                "ip": r"[0-9]+(\.[0-9]+){3}", "card": r"[0-9]([ -]?[0-9])+"}

    def valid(kind, text):
        digits = [int(c) for c in text if c in "0123456789"]
        doubled = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1]))
        return {"email": True, "phone": 9 <= len(digits) <= 15, "card": 12 <= len(digits) <= 19 and doubled % 10 == 0,
                "ip": kind != "ip" or all(int(p) < 256 for p in text.split("."))}[kind]

    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        expected = {(m.start(), m.end(), k) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])}
        assert {s for s in personal_data.find_spans(text) if s[2] in personal_data.BASE_KINDS} == expected
    text = "pay IBAN GB82 WEST 1234 5698 7654 32 or https://me:secret@host.example/x"
    assert personal_data.mask_personal_data(text) == "pay IBAN [account] or https://[login]/x"


def test_personal_data_of_odd_rows(spark):
    rows = documents(spark, ODD_TEXTS).select(personal_data.personal_data(F.col("text")).alias("p")).select("p.*").collect()
    assert len(rows) == len(ODD_TEXTS) and all(r.spans == "" and r.n_email == 0 for r in rows)


@pytest.mark.parametrize("tables", ["sf0.001"])
def test_whole_pipeline(spark, tables):
    import corpus_pipeline

    folder = f"{os.environ['TEST_DATA_DIR']}/{tables}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
    assert corpus_pipeline.run(spark, folder).count() > 0
