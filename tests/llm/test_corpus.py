"""Corpus operators on small tables, against brute-force versions and round trips.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from hirelake.llm import jaccard_join, language, main_text, mixing, naming, packing, passages, projections, token_files, tokens, toxicity
from hirelake.llm.tokens import TextEncoder

LAYOUT = "doc_id long, text string, lang string, source string, n_chars long, row long, name string, length int, score double"


def words(rng, n, stem="w"):
    return " ".join(f"{stem}{rng.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def odd_rows():
    """Null, empty and blank texts, a long one, copies, near copies, a repeated row and clashing columns."""
    rng = random.Random(1)
    base = words(rng, 120)
    long = words(rng, 9_000)
    near = [" ".join([*base.split()[:k], "changed", *base.split()[k + 1 :]]) for k in (3, 60, 119)]
    texts = [None, "", " \n", base, base, base.replace(" ", "  ", 5), *near, long, "two words", "two words", "ünï çödé", "***"]
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", 1, 7, "x", 2, 0.5) for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, words(rng, 60), "en", "s1", 1, 7, "x", 2, 0.5)]


@pytest.fixture(scope="module")
def odd(spark, odd_rows):
    return spark.createDataFrame(odd_rows, LAYOUT).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], LAYOUT)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_ids(name, text, end):
    return [*Tokenizer.from_file(tokenizer(name)).encode(text or "", add_special_tokens=False).ids, end]


@pytest.mark.parametrize(("block", "bits"), [(16_384, 64), (50, 64), (50, 3)])
def test_exact_duplicates_equal_grouping_by_text(odd, odd_rows, block, bits):
    groups = defaultdict(list)
    for r in odd_rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", r[1] or "")].append((-len(r[1] or ""), r[0] is None, r[0]))
    expected = Counter()
    for text, members in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        for m in members:
            expected[m[2], min(members)[2], len(members), digest] += 1
    got = naming.exact_duplicates(odd, block, bits).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected
    assert sum(r.kept for r in got) == len(groups)


def gram_set(text, n=5):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def test_jaccard_links_equal_all_pairs(odd, odd_rows):
    sets = [gram_set(r[1]) for r in odd_rows]
    linked = [[i != j and bool(a & b) and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    expected = Counter((r[0], sum(linked[i])) for i, r in enumerate(odd_rows))
    got = jaccard_join.jaccard_links(odd).collect()
    assert Counter((r.doc_id, r.n_links) for r in got) == expected
    assert [r.doc_id for r in got if r.class_id == 3 and r.kept] == [3]


def test_a_large_group_of_near_copies_keeps_all_links(spark):
    rng = random.Random(2)
    base = words(rng, 100).split()
    texts = [" ".join([*base[:k], f"new{i}", *base[k + 1 :]]) for i, k in enumerate(rng.choices(range(100), k=300))]
    sets = [gram_set(t) for t in texts]
    expected = {i: sum(i != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)}
    got = jaccard_join.jaccard_links(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_links for r in got} == expected


def test_repeated_passages_are_found_wherever_they_stand(spark):
    rng = random.Random(3)
    shared = words(rng, 55, "s")
    rows = [(i, f"{words(rng, rng.randrange(80))} {shared} {words(rng, rng.randrange(80))}") for i in range(20)]
    rows += [(100 + i, words(rng, 150)) for i in range(20)] + [(200, None), (201, ""), (202, shared[:100])]
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got} == set(range(20))
    # the first document keeps all of it, and every other one has a copy to remove
    assert all(r.kept for r in got if r.doc_id == 0)
    assert {r.doc_id for r in got if not r.kept} == set(range(1, 20))
    texts = dict(rows)
    for r in got:  # at a similarity of 0.8, up to three words at either end may be others
        found = texts[r.doc_id].split()[r.start : r.start + r.n_words]
        assert " ".join(found[3:-3]) in shared


@pytest.mark.parametrize("edit", ["replace", "insert", "delete"])
def test_passages_that_differ_in_one_word_are_found(spark, edit):
    rng = random.Random(11)
    rows, pairs = [], 200
    for i in range(pairs):
        base, k = words(rng, 50 + (edit == "delete")).split(), 4 + i % 42
        other = [*base[:k], *(["changed"] if edit != "delete" else []), *base[k + (edit != "insert") :]]
        assert len(gram_set(" ".join(base)) & gram_set(" ".join(other))) >= 41  # 80% of all in 50 words of each
        rows += [(2 * i + j, f"{words(rng, 70)} {' '.join(text)} {words(rng, 70)}") for j, text in enumerate((base, other))]
    rows += [(1_000 + i, words(rng, 190)) for i in range(50)]
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = {r.doc_id for r in got if not r.kept and r.keep_id == r.doc_id - 1}
    assert all(r.doc_id < 2 * pairs for r in got)
    assert len(found) == pairs if edit == "replace" else len(found) >= 0.98 * pairs


def test_passages_that_meet_are_all_compared(spark):
    rng = random.Random(5)
    while True:  # until three versions of a text have the same MinHash values
        base = words(rng, 31).split()
        texts = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in (2, 29, 30)]
        _, hashes, bounds = next(passages.word_chunks(pa.array(texts)))
        if len(set(passages._paragraphs(hashes, bounds, 31)[3].tolist())) == 1:
            break
    grams = [gram_set(t) for t in texts]
    alike = lambda i, j: len(grams[i] & grams[j]) / len(grams[i] | grams[j]) >= 0.8
    assert alike(1, 2) and not alike(0, 1) and not alike(0, 2)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = passages.repeated_passages(docs, min_words=31).collect()
    assert sorted((r.doc_id, r.kept, r.keep_id) for r in got) == [(1, True, 1), (2, False, 1)]


def test_links_of_a_band_grow_with_its_paragraphs_not_their_pairs(spark):
    rows = [(7, i, list(range(29))) for i in range(12)] + [(8, i, list(range(29 * i, 29 * i + 29))) for i in range(12)]
    rows += [(9, 20 + i, list(range(4 * (i // 2) + i % 2, 4 * (i // 2) + i % 2 + 29))) for i in range(6)]
    members = spark.createDataFrame(rows, "near long, id long, grams array<int>")
    links = sorted(tuple(r) for r in passages._links_in_bands(members, 0.8).collect())
    # sets of the last band lie one and four n-grams apart in turn, and up to three apart are alike
    assert links == [(i, 0) for i in range(1, 12)] + [(i, 20) for i in range(21, 26)]


def test_passages_of_a_band_in_several_chunks_are_all_compared(spark, monkeypatch):
    rng = random.Random(8)
    base = words(rng, 60).split()
    rows = [(i, " ".join([*base[:k], f"new{i}", *base[k + 1 :]])) for i, k in enumerate(rng.choices(range(60), k=40))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = sorted(passages.repeated_passages(docs).collect())
    monkeypatch.setattr(passages, "CHUNK", 4)
    assert sorted(passages.repeated_passages(docs).collect()) == expected
    assert {r.doc_id for r in expected} == set(range(40))


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 16))
    vectors = [(c + rng.standard_normal(16) * 0.06).tolist() for c in centres for _ in range(5)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(900, vectors[0], 0), (901, vectors[0], None), (902, None, 0)]
    rows += [(903, [0.0] * 16, 0), (904, [0.0] * 16, 0), (905, [float("nan")] * 16, 0), (906, [None, 1.0], 0), (907, [x * 1e30 for x in vectors[0]], 0)]
    usable = {i: (np.array(v, "f8"), label) for i, v, label in rows if i < 901 or i == 907}
    units = {i: (v / np.linalg.norm(v), label) for i, (v, label) in usable.items()}
    expected = {i: 0 for i, _, _ in rows}
    for i, (a, x) in units.items():
        expected[i] = sum(i != j and x == y and a @ b >= 0.98 for j, (b, y) in units.items())
    got = projections.embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: r.n_links for r in got} == expected
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_embeddings_of_similar_direction_keep_all_links(spark, monkeypatch):
    monkeypatch.setattr(projections, "CELL", 40)
    rng = np.random.default_rng(6)
    vectors = np.concatenate([np.ones(16) + rng.standard_normal((500, 16)) * 0.14, rng.standard_normal((100, 16))])
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = dict(enumerate(((units @ units.T >= 0.98).sum(axis=1) - 1).tolist()))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    got = projections.embedding_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    found = {r.vec_id: r.n_links for r in got}
    assert sum(expected.values()) > 10_000 and all(found[i] <= expected[i] for i in expected)
    assert sum(found.values()) >= 0.999 * sum(expected.values())


def test_packing_covers_every_token_once(odd, odd_rows):
    got = packing.pack_documents(odd, tokenizer("byte_bpe_50k.json"), keep_ids=True).collect()
    ids = defaultdict(list)
    for r in odd_rows:
        ids[r[0]].append(plain_ids("byte_bpe_50k.json", r[1], 0))
    for r in got:
        piece = ids[r.doc_id][0][r.start : r.start + r.length]
        assert np.frombuffer(r.ids, "<u4").tolist() == piece and r.ids_crc32 == zlib.crc32(r.ids)
    assert sum(r.length for r in got) == sum(len(i) for v in ids.values() for i in v)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(pieces)])]
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 1024


@pytest.mark.parametrize("filter_words", [1, 64, 1 << 20])
def test_filter_keeps_every_member(spark, filter_words):
    rows = spark.range(2_000).select(F.xxhash64("id").alias("text_key"), "id")
    members = rows.where("id % 10 = 0").select("text_key")
    kept = {r.id for r in jaccard_join._likely_members(rows, members, filter_words).collect()}
    assert kept >= set(range(0, 2_000, 10))
    if filter_words > 64:
        assert len(kept) < 220


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_words_encode_as_whole_texts_do(name):
    parts = ["a", "Be", "the", "É", "e\u0301", "İ", "ΑΣ", "H\u0331", "中文", "שׁ", "'s", "12", ".", ",", "<|endoftext|>"]
    spaces = [" ", " ", " ", "\n", "\t", "\u00a0", "\u3000", ""]
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(parts + spaces * 2, rng.integers(0, 9))) for _ in range(5_000)]
    plain = Tokenizer.from_file(tokenizer(name))
    expected = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    got = TextEncoder(tokenizer(name)).encode_all(pa.array([*texts, None]))
    assert [np.frombuffer(i, "<u4").tolist() for i in got] == [*expected, []]


def test_token_files_round_trip(odd, odd_rows):
    stored = token_files.write_token_files(odd, tokenizer("word_bpe_49k.json"), 2)
    got = sorted(token_files.read_token_files(*stored).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r[0] for r in odd_rows), key=lambda i: (i is not None, i or 0))
    texts = {r[0]: r[1] for r in odd_rows}
    assert all(np.frombuffer(r.ids, "<u4").tolist() == plain_ids("word_bpe_49k.json", texts[r.doc_id], 2) for r in got)
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])][:-1]


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2**i for i in range(30)] + [0])
    lengths = token_files.code_lengths(counts)
    assert lengths[-1] == 0 and lengths.max() == 16 and sum(2.0 ** -int(n) for n in lengths if n) == 1


def test_more_ids_than_short_codes_can_tell_apart():
    ids = np.random.default_rng(2).permutation(np.repeat(np.arange(70_000), 2))
    lengths = token_files.code_lengths(np.bincount(ids))
    bits, checkpoints = token_files.encode_bits(ids, token_files.canonical_codes(lengths), lengths)
    assert lengths.max() == 17 and (token_files.Decoder(lengths).decode(bits, checkpoints, len(ids)) == ids).all()


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, words(rng, rng.randrange(1, 60)), f"s{min(i % 40, 5)}" if i % 40 else None) for i in range(3_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).collect()
    assert sorted(got) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    sizes, taken, targets = Counter(), Counter(), {}
    source = {r[0]: r[2] for r in rows}
    for r in got:
        assert r["size"] == len(rows[r.doc_id][1].split()) and 0 <= r.copies <= 3
        s = source[r.doc_id]
        sizes[s] += r["size"]
        taken[s] += r["size"] * r.copies
        targets[s] = r.target
    # the same shares by the rule's own steps: capped sources leave, the others share again
    order = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    left, open_ = float(sum(sizes.values())), set(order)
    expected = {}
    while over := [s for s in open_ if left * weight[s] / sum(weight[x] for x in open_) > 3 * sizes[s]]:
        for s in over:
            expected[s] = 3.0 * sizes[s]
        open_ -= set(over)
        left = sum(sizes.values()) - sum(expected.values())
    expected |= {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
    assert targets == pytest.approx(expected)
    assert all(abs(taken[s] - targets[s]) <= 60 for s in targets)


def test_a_very_long_text_does_not_keep_a_source_from_its_target(spark):
    rng = random.Random(8)
    rows = [(i, words(rng, rng.randrange(20, 60)), f"s{i % 3}") for i in range(1_800)]
    rows += [(2_000 + i, words(rng, 2_700), f"s{i}") for i in range(3)]  # a tenth of the source's words
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    outcomes = Counter()
    for seed in range(6):
        taken, target = Counter(), {}
        for r in mixing.mix_sources(docs, seed=seed).collect():
            source = r.doc_id % 3 if r.doc_id < 2_000 else r.doc_id - 2_000
            taken[source] += r["size"] * r.copies
            target[source] = r.target
            if r.doc_id >= 2_000:
                outcomes[source, r.copies] += 1
        assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in target)
    # a third's weights of 1, 2 and 3 make rates of a half, one and one and a half
    assert len([s for s, _ in outcomes if s == 0]) == 2 and len([s for s, _ in outcomes if s == 2]) == 2


@pytest.mark.parametrize("fraction", [0.05, 0.1, 0.6])
def test_every_document_enters_the_mix_as_often_as_due(spark, fraction):
    docs = f"transform(sequence(0L, 63L), i -> named_struct('position', i, 'doc_id', i, 'text_key', i, 'size', 100L + i % 3, 'p', {fraction}D))"
    folded = spark.range(4_000).selectExpr("id AS seed", f"{docs} AS docs").select(mixing._fold("seed").alias("f"))
    taken = folded.select(F.explode(F.concat("f.done", F.array("f.c"))).alias("d")).groupBy("d.position").agg(F.avg("d.p").alias("share"))
    shares = [r.share for r in taken.collect()]
    spread = (fraction * (1 - fraction) / 4_000) ** 0.5
    assert len(shares) == 64 and all(abs(s - fraction) < 5 * spread for s in shares)


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(7)
    parts = {"aa": ["ban", "dor", "kel", "mis"], "bb": ["tuv", "xyl", "zem", "qua"], "cc": ["éfo", "ñig", "jür", "wop"]}
    make = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30))
    model = language.fit_filter([(make(lang), lang) for lang in parts for _ in range(40)])
    rows = [(i, make(lang), lang) for i, lang in enumerate(list(parts) * 20)] + [(-1, None, "aa"), (-2, "", "aa"), (-3, "12 !? ½ ² Ⅷ", "aa")]
    got = language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), model).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id >= 0 else "und") and 0 <= r.score <= 1 for r in got)


def test_a_hundred_languages():
    rng = random.Random(4)
    parts = {f"l{i:03}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=4)) for _ in range(6)] for i in range(100)}
    make = lambda lang: " ".join(rng.choices(parts[lang], k=40))
    model = language.fit_filter([(make(lang), lang) for lang in parts for _ in range(10)])
    assert [model.predict(make(lang))[0] for lang in parts] == list(parts)


def test_copies_of_a_text_are_one_example(spark):
    rows = [("same words", "aa")] * 500 + [(f"other words {i}", "aa") for i in range(40)] + [(None, "aa"), ("x", None)]
    examples = language.sample_examples(spark.createDataFrame(rows, "text string, lang string"), max_examples=41)
    assert len(examples) == len(set(examples)) == 41


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(8)
    rows = [(i, words(rng, 40) + (" Blergh, " if i % 5 == 0 else " ") + words(rng, 10)) for i in range(600)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(401, None), (None, 1)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, labels).collect()
    assert len(got) == len(rows) and all((r.score >= 0.3) == (r.doc_id % 5 == 0 and r.doc_id < 900) for r in got)


def test_nearest_examples_equal_a_full_search():
    rng = random.Random(9)
    vector = lambda: (t := sorted(rng.sample(range(30), rng.randrange(1, 6))), [rng.randrange(1, 4) for _ in t])
    rows = [(i, *vector(), i % 2) for i in range(700)]
    index = toxicity.ExampleIndex(rows, np.linspace(0.5, 3, 30))
    dense = np.zeros((700, 30))
    place = {d: i for i, d in enumerate(index.doc_ids)}
    for i, terms, counts, _ in rows:
        dense[place[i], terms] = index.vector(terms, counts)
    for _ in range(50):
        terms, counts = vector()
        cosine = np.round(dense[:, terms] @ index.vector(terms, counts), 9)
        best, found = index.nearest(terms, counts)
        assert np.allclose(found, np.sort(cosine)[::-1][: len(found)]) and np.allclose(cosine[best], found)


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header>
<div class="cookie-notice"><p>We use cookies to make this site work well for all of you.</p></div>
<article><h1>Title &amp; more</h1><p>First   paragraph<br>goes on.<p>Second one.</article>
<section id="comments"><p>A reader wrote quite a long comment about this article here.</p></section><footer>Ours</footer>"""


def test_main_text_of_pages(spark):
    pages = [(1, PAGE, "t"), (2, None, "t"), (3, "", "t"), (4, "just text", "t")]
    got = main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, html string, text string")).collect()
    assert {r.page_id: r.text for r in got} == {1: "Title & more\n\nFirst paragraph goes on.\n\nSecond one.", 2: "", 3: "", 4: "just text"}


@pytest.mark.parametrize("begin", ["<body>", "<p>", "", "<noscript><link href=x><body>"])
def test_a_page_may_leave_its_head_open(begin):
    page = f"<!doctype html><html><head><meta charset=utf-8><title>T</title><style>p{{}}</style>\n{begin}The whole text of a short page."
    assert main_text.main_text(page) == "The whole text of a short page."


STORY = "<p>" + "A plain sentence of the story goes on. " * 6 + "</p><p>It ends here.</p>"
TALK = "<p>" + "Someone had a lot to say about this. " * 20 + "</p>"


@pytest.mark.parametrize(
    ("page", "kept", "dropped"),
    [
        (f'<div class="content has-sidebar"><h1>Name</h1>{STORY}</div><div class="sidebar"><p>Buy now.</p></div>', ["Name", "ends here"], ["Buy"]),
        (f'<div class="sidebar right"><article><h1>Name</h1>{STORY}</article></div>', ["Name", "ends here"], []),
        (f'<div id="widget-2"><h1>Name</h1>{STORY}</div><div class="related"><a href=x>More</a></div>', ["Name", "ends here"], ["More"]),
        (f'<article><header class="entry-header"><h1>Name</h1></header>{STORY}</article>', ["Name", "ends here"], []),
        (f'<article><div class="entry-header"><h1>Name</h1></div>{STORY}</article>', ["Name", "ends here"], []),
        (f'<main><article>{STORY}<div class="promo text">{STORY.replace("ends", "goes on")}</div></article></main>', ["ends here", "goes on here"], []),
        (f'<div class="post comments-open">{STORY}</div><div class="comments">{TALK}</div>', ["ends here"], ["Someone"]),
        (f'<article>{STORY}</article><section id="comments"><article>{TALK}</article></section>', ["ends here"], ["Someone"]),
        (f'<div class="post comments-open">{STORY}</div>', ["ends here"], []),
        (f'<div id="discussion">{STORY}</div>', ["ends here"], []),
        (f'<form id="page"><nav>Home</nav><h1>Name</h1>{STORY}{STORY}<footer>Ours</footer></form>', ["Name", "ends here"], ["Home", "Ours"]),
        (f'<form><main><h1>Name</h1>{STORY}</main><div class="sidebar">Buy</div></form>', ["Name", "ends here"], ["Buy"]),
        (f'<article>{STORY}</article><form>Tell us where to send our letter, and we will write to you weekly</form>', ["ends here"], ["letter"]),
        (f'<article>{STORY}<section class="social-impact">{STORY.replace("ends", "went")}</section></article>', ["ends here", "went here"], []),
        (f'<article>{STORY}<div class="social-links"><a href=x>Tell friends</a></div></article>', ["ends here"], ["friends"]),
        (f'<article>{STORY}<p>where <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds</p></article>', ["where x=2 holds"], []),
    ],
)
def test_names_of_a_layout_do_not_cost_the_text(page, kept, dropped):
    text = main_text.main_text(f"<html><head></head><body>{page}</body></html>")
    assert all(k in text for k in kept) and not any(d in text for d in dropped)


def test_deeply_nested_pages_take_linear_time():
    started = time.process_time()
    assert main_text.main_text("<div>" * 20_000 + STORY) and main_text.main_text("<div>x" * 20_000)
    assert time.process_time() - started < 10


def test_minimum_cut_equals_the_best_labelling():
    rng = random.Random(10)
    for _ in range(60):
        n = rng.randrange(1, 8)
        a, b = ([rng.randrange(20) for _ in range(n)] for _ in range(2))
        edges = [(*rng.sample(range(n), 2), rng.randrange(15)) for _ in range(n * (n > 1))]
        cost = lambda kept: sum(y if k else x for x, y, k in zip(a, b, kept)) + sum(w for i, j, w in edges if kept[i] != kept[j])
        best = min(cost([m >> i & 1 == 1 for i in range(n)]) for m in range(1 << n))
        assert cost(main_text.minimum_cut(a, b, edges)) == best


def test_empty_tables_give_no_rows(spark, empty):
    model = language.fit_filter([])
    stored = token_files.write_token_files(empty, tokenizer("word_bpe_49k.json"), 2)
    results = [
        naming.exact_duplicates(empty),
        jaccard_join.jaccard_links(empty),
        passages.repeated_passages(empty),
        packing.pack_documents(empty, tokenizer("byte_bpe_50k.json")),
        token_files.read_token_files(*stored),
        mixing.mix_sources(empty),
        language.identify_languages(empty, model),
        toxicity.score_toxicity(empty, spark.createDataFrame([], "doc_id long, toxic int")),
        projections.embedding_links(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")),
        main_text.extract_main_text(spark.createDataFrame([], "page_id long, html string")),
    ]
    assert all(r.isEmpty() for r in results)


def test_stages_keep_columns_and_survive_odd_rows(spark, odd, empty):
    docs, kept = odd, []
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").isEmpty(), name
        last, docs = docs, stage(spark, docs, "")
        if name != "packing":
            assert docs.columns == last.columns
            kept.append(docs.count())
    assert kept == sorted(kept[:3], reverse=True) + kept[3:]
    assert docs.where(F.col("ids").isNull()).isEmpty()


def test_thrifty_encoder_holds_frequent_words_only(monkeypatch):
    monkeypatch.setattr(tokens, "CHUNK_BYTES", 2_000)
    monkeypatch.setattr(tokens, "_MAX_THRIFTY_CACHE", 300)
    texts = [f"these words return with x{i}y and {i}z" for i in range(2_000)]
    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    encoder = TextEncoder(tokenizer("byte_bpe_50k.json"), thrifty=True)
    got = [np.frombuffer(i, "<u4").tolist() for i in encoder.encode_all(pa.array(texts))]
    assert got == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert {"words", "return", "with", "and"} <= set(encoder) and len(encoder) < 100


def test_packing_passes_long_tables_on_in_parts(spark):
    docs = spark.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), F.expr("repeat('some words ', 20000 + id)").alias("text"))
    pieces = packing.token_pieces(docs, tokenizer("byte_bpe_50k.json"), 1024, 0)
    found = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"), F.count_distinct("start").alias("starts"))
    rows = found.collect()
    assert len(rows) == 40 and sum(r.n for r in rows) * 4 > 1 << 22
    assert all(r.n == r["all"] and r.starts == -(-r.n // 1024) for r in rows)
