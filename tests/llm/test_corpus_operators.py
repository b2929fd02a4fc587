"""Corpus operators against brute force, on small tables with nulls, empty texts, repeats and extra columns."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from relevo.llm import (arrays, decontamination, language_id, line_quality, near_duplicates,
                        page_text, personal_data, repeated_passages, source_mix, url_filter)
from relevo.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, members string"  # members: an extra column


def prose(rng, n):
    return " ".join(rng.choice("the of and on river stone cloud winter garden paper".split()) + rng.choice(["", "s", "ly", "ing"])
                    for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    base = [prose(rng, 120) for _ in range(12)]
    texts = [None, "", "  \n\t ", "é", "one two", *base, base[0], base[1] + " tail", "x " * 3000, "a\n\nb\na\n",
             prose(rng, 9000), "mail a.b@c.org and 10.1.2.3\n" + base[3]]
    out = [(i, t, "en", rng.choice(["a", "b", None]), len(t or ""), "z") for i, t in enumerate(texts)]
    return [*out, out[6]]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert line_quality.judge_lines(empty, labels).count() == 0
    assert near_duplicates.duplicate_classes(empty).count() == 0
    assert near_duplicates.without_duplicates(empty).count() == 0
    assert repeated_passages.remove_repeats(empty).count() == 0
    assert personal_data.extract(empty).count() == 0
    assert decontamination.contained_items(empty, items).count() == 0
    assert source_mix.mixed_documents(empty).count() == 0
    assert language_id.predict_languages(empty, language_id.fit_languages(empty, F.lit(True))).count() == 0
    assert page_text.extract_text(pages).count() == 0
    assert url_filter.judge_urls(pages).count() == 0


def test_line_counts_match_a_plain_count(spark, documents, rows):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    texts = {r[0]: r[1] or "" for r in rows}
    found = line_quality.judge_lines(documents, labels).collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[r.doc_id]
        words = WORD.findall(text)
        triples = Counter(zip(words, words[1:], words[2:]))
        again = {j for i, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 50 or len(again) > 0.5 * len(words)) and r.kept == (not r.base_failed)


def test_extra_columns_may_have_any_name(spark):
    extra = ["whole", "cut", "key", "choice", "members", "row", "spans", "_spans", "_row", "n", "shared", "kept"]
    docs = spark.createDataFrame([(1, "mail a@b.org now please", "s", *extra), (None, "c d", None, *extra)],
                                 "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in extra))
    assert personal_data.redact(docs).columns == docs.columns
    assert {r.text for r in personal_data.redact(docs).collect()} == {"mail <email> now please", "c d"}
    assert source_mix.mixed_documents(docs).columns == [*docs.columns, "mix_copies"]
    assert source_mix.mixed_documents(docs).count() > 0
    assert sorted(map(str, near_duplicates.without_duplicates(docs).collect())) == sorted(map(str, docs.collect()))


def test_different_texts_with_one_id_stay(spark):
    rng = random.Random(5)
    one, two = prose(rng, 80), prose(rng, 80)
    docs = spark.createDataFrame([(1, one), (1, two), (1, two), (2, one), (None, two), (1, None)], "doc_id long, text string")
    assert sorted((r.text or "") for r in near_duplicates.without_duplicates(docs).collect()) == sorted(["", one, two])


def test_long_identifiers_are_found():
    text = "token = " + "a" * 300 + "7b"
    assert list(personal_data.tokens(text)) == [(8, len(text))]


def test_viterbi_finds_the_best_of_all_paths():
    rng = np.random.default_rng(1)
    features, emit, move = rng.normal(size=(6, 3)), rng.normal(size=(3, 2)), rng.normal(size=(2, 2))
    best = max(np.ndindex(*[2] * 6), key=lambda p: sum((features @ emit)[k, v] for k, v in enumerate(p))
               + sum(move[a, b] for a, b in zip(p, p[1:])))
    assert line_quality.best_labels(features, np.array([0, 6]), emit, move).tolist() == list(best)


def test_signature_estimates_weighted_similarity():
    rng = np.random.default_rng(2)
    errors = []
    for _ in range(60):
        a = " ".join(map(str, rng.integers(0, 50, 20))) + " "
        texts = [a * int(rng.integers(5, 15)), a * int(rng.integers(5, 15)) + "y " * 20]
        (_, _, data, offsets), = arrays.blocks(pa.array(texts))
        starts, ends, ranges = arrays.word_bounds(data, offsets)
        names = near_duplicates.signatures(*near_duplicates.multisets(arrays.span_hashes(data, starts, ends), ranges), 2)
        bags = [Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in map(str.split, texts)]
        true = sum((bags[0] & bags[1]).values()) / sum((bags[0] | bags[1]).values())
        errors.append((names[0] == names[1]).mean() - true)
    assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.09


def test_duplicate_classes(documents, rows):
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(documents).collect()}
    assert len(found) == len(rows) - 1  # one row repeats an id
    copies = {17: 5, 18: 6, 22: 8}
    assert found == {i: copies.get(i, i) for i in found}
    kept = near_duplicates.without_duplicates(documents)
    assert kept.columns == documents.columns and kept.count() == len(found) - len(copies)


def test_classes_of_many_near_copies_match_all_pairs(spark):
    rng = random.Random(11)
    texts = []
    for base in (prose(rng, 150).split(), prose(rng, 150).split()):
        for _ in range(70):
            copy = list(base)
            for at in rng.sample(range(150), rng.randint(0, 6)):
                copy[at] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    bags = [Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in map(str.split, texts)]
    expected = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                low, high = sorted((expected[i], expected[j]))
                expected = [low if x == high else x for x in expected]
    found = near_duplicates.duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert len(set(expected)) > 2 and {r.doc_id: r.class_id for r in found.collect()} == dict(enumerate(expected))


def test_odd_sketches_bound_the_difference():
    rng = np.random.default_rng(3)
    a = rng.integers(0, 1 << 60, 900).astype(np.uint64)
    for gone in (0, 1, 50, 800):
        b = np.concatenate((a[gone:], rng.integers(0, 1 << 60, gone).astype(np.uint64)))
        odd = near_duplicates.odd_sketches(np.concatenate((a, b)), np.repeat([0, 1], 900), 2)
        bits = int(np.bitwise_count(odd[0] ^ odd[1]).sum())
        assert gone / 2 <= bits <= 2 * gone


def test_components_join_long_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_repeats_match_a_search_over_all_strings(spark):
    rng = random.Random(2)
    passages = ["".join(rng.choice("aé ") for _ in range(60)) for _ in range(4)]
    texts = [(i, rng.choice([None, "", "a" * rng.randint(0, 200), "".join(
        rng.choice([p[:rng.randint(40, 60)], p, rng.choice("xyé") * rng.randint(1, 30)]) for p in rng.choices(passages, k=6))]))
        for i in range(150)]
    first = {}
    for i, t in texts:
        data = (t or "").encode()
        for k in range(len(data) - 49):
            first.setdefault(data[k:k + 50], i)
    found = {r.doc_id: r for r in repeated_passages.remove_repeats(
        spark.createDataFrame(texts, "doc_id long, text string").repartition(5)).collect()}
    for i, t in texts:
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 49):
            if first[data[k:k + 50]] < i:
                gone[k:k + 50] = True
        assert bytes(found[i].kept) == bytes(np.frombuffer(data, np.uint8)[~gone]) and found[i].n_removed == gone.sum()


def test_deep_shallow_order():
    rng = np.random.default_rng(0)
    strings = rng.integers(97, 99, (500, 50)).astype(np.uint8)
    strings[:300, :45] = 98
    rank = repeated_passages.deep_shallow(strings)
    plain = [s.tobytes() for s in strings]
    assert [plain[i] for i in np.argsort(rank, kind="stable")] == sorted(plain) and len(set(rank)) == len(set(plain))


def test_fixed_formats_match_the_plain_patterns():
    rng = random.Random(5)
    parts = ["4111 1111 1111 1111", "1.2.3.4", "+1 (555) 123-4567", "a@b.co", "10.0.0.256"]  # made up for the test
    for _ in range(4000):
        text = "".join(rng.choice("a1.@+-_% ()9085234x") for _ in range(rng.randint(0, 30))) + rng.choice(parts)
        expected = [(*m.span(), 0) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        expected += [(*m.span(), 1) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                     if all(int(x) < 256 for x in m[0].split("."))]
        found = [s for s in personal_data.fixed_formats(text) if s[2] < 2]
        assert found == sorted(expected, key=lambda s: (s[0], s[2]))


def test_patterns_find_new_identifiers(spark):
    # made up for the test: addresses stand behind "host:", and so does a name with another format
    texts = [(i, f"see host: 10.0.0.{i} for more") for i in range(9)] + [(9, "see host: srv-2024-x for more"), (10, "version 123456 is out")]
    found = {r.doc_id: r.spans for r in personal_data.extract(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [(s.start, s.end, s.kind) for s in found[9]] == [(10, 20, "identifier")] and found[10] == []


def test_each_kind_is_counted(spark, tmp_path):
    """The addresses and numbers are made up for the test."""
    texts = [(1, "card 4111111111111111, mail a@b.org and c@d.org"), (2, "10.1.2.3 or +49 30 1234567"), (3, None)]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = personal_data.document_personal_data(spark, str(tmp_path)).drop("spans", "base_sha256").collect()
    assert sorted(map(tuple, got)) == [(1, 2, 0, 1, 0), (2, 0, 1, 0, 1), (3, 0, 0, 0, 0)]


def test_redaction_keeps_rows_and_columns(documents, rows):
    found = personal_data.redact(documents)
    assert found.columns == documents.columns and found.count() == len(rows)
    assert found.where("text like 'mail <email> and <ip>%'").count() == 1


def test_benchmark_items_in_long_documents(spark, documents, rows):
    long = max((r[1] or "" for r in rows), key=len).split()
    items = spark.createDataFrame([(1, " ".join(long[5000:5030]).upper()), (2, "nothing of this kind stands in any text"), (3, None)],
                                  "item_id long, text string")
    found = decontamination.contained_items(documents, items).collect()
    assert [(r.item_id, r.containment) for r in found] == [(1, 1.0)]


def test_documents_without_an_id_are_treated(spark):
    rng = random.Random(8)
    item, other = prose(rng, 40), prose(rng, 60)
    texts = [(None, "write to a.b@c.org"), (None, other), (None, other), (None, ""), (None, None), (None, "x " + item), (1, other)]  # made up for the test
    documents = spark.createDataFrame(texts, "doc_id long, text string")

    def left(found):
        return sorted((tuple(r) for r in found.collect()), key=str)

    assert left(personal_data.redact(documents)) == sorted([(None, "write to <email>"), *texts[1:]], key=str)
    assert left(near_duplicates.without_duplicates(documents)) == sorted([texts[0], *texts[3:]], key=str)
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert left(decontamination.without_benchmark(documents, items)) == sorted([*texts[:5], texts[6]], key=str)


def test_flow_serves_overlapping_sources():
    # b's own documents are few: it is served from the shared ones, and a from its own
    taken = source_mix.route({("a",): 100, ("a", "b"): 100, ("b",): 10}, {"a": 100.0, "b": 110.0})
    assert taken == {("a",): 100, ("a", "b"): 100, ("b",): 10}


def test_mix_reaches_targets(spark):
    rng = random.Random(3)
    texts = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "b", None])) for i in range(600)]
    documents = spark.createDataFrame(texts, "doc_id long, text string, source string")
    copies = {r.doc_id: r.mix_copies for r in source_mix.mixed_documents(documents).collect()}
    sizes, taken = Counter(), Counter()
    for i, t, s in texts:
        sizes[s] += t.count("w")
        taken[s] += t.count("w") * copies.get(i, 0)
    assert max(copies.values()) <= 2
    for source, target in source_mix.quotas(sizes).items():
        assert abs(taken[source] - target) <= 60


def test_language_families(spark):
    words = {"en": "the and with house", "de": "der und mit haus", "fr": "le et avec maison"}  # made up for the test
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(words[g].split(), k=12)), g) for i in range(240) for g in [rng.choice(list(words))]]
    documents = spark.createDataFrame(rows + [(900, None, "en"), (901, "12 — 3", "en"), (902, "", None)], "doc_id long, text string, lang string")
    model = language_id.fit_languages(documents, F.col("doc_id") % 4 != 2)
    found = {r.doc_id: r for r in language_id.predict_languages(documents, model).collect()}
    assert np.mean([found[i].lang_pred == g for i, _, g in rows if i % 4 == 2]) > 0.95
    assert {found[i].lang_pred for i in (900, 901, 902)} == {"und"} and all(0 <= r.score <= 1 for r in found.values())


def test_page_text(spark):
    menu = "<div class=box>Home &amp; more<p>Every page has this</p></div>"
    pages = [(i, f"http://a.org/{i}", f"<html><body>{menu}<p>Text  <b>num</b>ber {i}<br>end<script>x='<p>'</script></body>") for i in range(8)]
    pages += [(8, "http://a.org/x", "<nav>menu</nav><article><h1>T</h1>" + "<div>" * 3000 + "deep</article><footer>f</footer>"), (9, None, None)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Text number {i} end" for i in range(8)} | {8: "T deep", 9: ""}


def test_copies_of_a_page_keep_their_text(spark):
    marked = "<html><body><div class=box>Menu {}</div><div><article><div>The whole story</div></article></div></body></html>"
    plain = "<html><body><div>Only these words</div></body></html>"
    pages = [(i, f"http://a.org/?q={i}", marked.format(i)) for i in range(8)] + [(i, f"http://b.org/?q={i}", plain) for i in range(8, 16)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: "The whole story" if i < 8 else "Only these words" for i in range(16)}


@pytest.mark.parametrize("page,text", [
    ('<div class="content has-sidebar"><p>Kept</p></div><div class=sidebar>side</div>', "Kept"),
    ('<div class="content-sidebar-wrap"><article>Kept text</article><div class=share>no</div></div><p>top', "Kept text"),
    ('<div id="social-science"><h1>Kept</h1></div>', "Kept"),
    ('<p>A text of some length</p><div class=sidebar><article>card</article></div>', "A text of some length"),
    ('<div>Kept</div><section class=comments><article>A long comment of a reader</article></section>', "Kept"),
])
def test_names_of_wrappers_do_not_lose_the_text(spark, page, text):
    pages = spark.createDataFrame([(1, "http://a.org/1", page)], "page_id long, url string, html string")
    assert [r.text for r in page_text.extract_text(pages).collect()] == [text]


def test_menus_of_a_section_or_language_are_templates(spark):
    pages = [(i, f"http://a.org/{'de/' if i < 20 else ''}{i}", f"<html{' lang=fr' if i >= 80 else ''}><body>"
              f"{'<div>Start Waren</div>' if i < 20 else '<div>Accueil</div>' if i >= 80 else ''}<p>Text {i}</p></body></html>") for i in range(100)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Text {i}" for i in range(100)}


def test_aliases_share_decisions(spark):
    pages = [(1, "http://x.net/a", '<link rel="canonical" href="/b">'), (2, "http://x.net/b", None),
             (3, "http://y.net/q?z=1", "<META content='0;URL=http://q.com/de/1' http-equiv=refresh>"),
             (4, "http://z.net", "<link href=http://y.net/q?z=1 rel=canonical>"), (5, None, "x"),
             (6, "http://w.net/", '<link rel=canonical href="http://x.com/de/1">'),
             (7, "http://w.net/", '<link rel=canonical href="http://x.com/fr/1">'), (8, "http://X.com/de/5#e", None)]
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == {3, 4, 8} and len(found) == 8
    assert next((r.host, r.path, r.rule) for r in found if r.page_id == 8) == ("x.com", "/de/5", "com/de/")


def test_text_hashes_do_not_depend_on_place():
    (_, _, data, offsets), = arrays.blocks(pa.array(["ab cd", "cd", None]))
    starts, ends, ranges = arrays.word_bounds(data, offsets)
    hashes = arrays.span_hashes(data, starts, ends)
    assert ranges.tolist() == [0, 2, 3, 3] and hashes[1] == hashes[2] != hashes[0]
    assert hashlib.sha256(data.tobytes()).hexdigest() == hashlib.sha256(b"ab cdcd").hexdigest()
