"""Text operators against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_copies
from crashlens.llm.conversations import render_conversations
from crashlens.llm.decontamination import find_overlaps
from crashlens.llm.elias_fano import EliasFano
from crashlens.llm.fm_index import FMIndex
from crashlens.llm import language_model
from crashlens.llm.gru import GatedModel, Layout
from crashlens.llm.language_model import score_documents
from crashlens.llm.licenses import HEADERS, OWNER_LINE, license_texts, scan_licenses
from crashlens.llm.main_text import extract_main_text, learn_names, learn_weights, main_text
from crashlens.llm.mixing import deal_out, mix_sources, plan_mix
from crashlens.llm.near_copies import near_copy_groups
from crashlens.llm.nearest import nearest_vectors
from crashlens.llm.quality import fit_quality, rate_quality
from crashlens.llm.tokens import Shard, WordEncoder, read_tokens, write_tokens
from crashlens.llm.trie_join import trie_links
from crashlens.operators.graphs import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, score double, overlap string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def texts():
    """Made-up documents: copies, near copies, a very long one, odd characters, empty and null ones."""
    rng = random.Random(4)
    words = [f"w{n}" for n in range(300)]
    out = [None, "", " \n\t", "one", "One ", "don't stop<|endoftext|>now, it's 12.5%!", "é ü naïve ß ΣΑΣ", "a b c d"]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(20, 90))
        out.append(" ".join(base))
        for _ in range(rng.randint(0, 4)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    out.append(" ".join(rng.choices(words, k=30_000)))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, ("b", "a", None)[n % 3], 0.5, "x") for n, text in enumerate(texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def folder(tmp_path):
    return str(tmp_path / "tokens")


def shingles(text, size=5):
    words = WORD.findall(lower(text))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1) if words else 0)}


def test_near_copies_match_brute_force(docs):
    sets = {n: shingles(text) for n, text in enumerate(texts())}
    group = {n: n for n in sets}
    while True:
        before = dict(group)
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    got = {row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in near_copy_groups(docs).collect()}
    assert got == {n: (len(sets[n]), group[n]) for n in sets}


def test_near_copies_of_odd_tables(spark, nothing):
    assert near_copy_groups(nothing).count() == 0
    odd = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (2, "A  B"), (1, None)], "doc_id long, text string")
    assert sorted(map(tuple, near_copy_groups(odd).collect())) == [(1, 0, 1), (2, 1, 2), (3, 1, 2)]


def test_one_row_of_each_group_of_copies_stays(spark):
    rows = [(1, "a b c"), (1, "a b c"), (2, "A b  c"), (2, "another text"), (None, "a b c"), (None, "no id"),
            (None, "no id"), (3, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = keep_one_of_copies(spark, table, "").collect()
    assert sorted(map(tuple, found), key=str) == [(1, "a b c"), (2, "another text"), (3, None), (None, "no id")]


def test_trie_join_matches_brute_force():
    rng = np.random.default_rng(1)
    base = rng.choice(10_000, 60, replace=False)
    sets = [np.unique(np.where(rng.random(60) < rng.random() * 0.2, rng.integers(0, 10_000, 60), base)).astype(np.uint64)
            for _ in range(80)]
    want = {(a, b) for a in range(80) for b in range(a)
            if 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b]))}
    assert {(max(pair), min(pair)) for pair in trie_links(sets)} == want and len(want) > 50


def test_components_of_chains_and_stars(spark):
    links = [(n, n + 1) for n in range(50, 90)] + [(7, n) for n in range(10, 30)] + [(5, 5), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{n: 50 for n in range(50, 91)}, 7: 7, **{n: 7 for n in range(10, 30)}}


def test_fm_index_finds_all_occurrences():
    text = np.random.default_rng(2).integers(0, 4, 600)
    index = FMIndex(text, 4)
    phrases = np.array([text[k : k + 5] for k in range(0, 590, 30)] + [[3, 3, 3, 3, 3]])
    low, high = index.search(phrases, np.full(len(phrases), 5))
    for phrase, a, b in zip(phrases, low, high, strict=True):
        want = [k for k in range(596) if (text[k : k + 5] == phrase).all()]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == want


def test_overlaps(spark, docs, nothing, monkeypatch):
    long_item = " ".join(texts()[8].split()[3:18])
    items = spark.createDataFrame([(7, long_item.upper()), (7, long_item.upper()), (10, "ONE"), (11, None), (12, "")],
                                  "item_id long, text string")
    for size in (4 << 20, 1):  # all items at once, and each in a pass of its own
        monkeypatch.setattr("crashlens.llm.decontamination.PASS_BYTES", size)
        found = find_overlaps(docs, items)
        assert found.columns == [*docs.columns, "overlap_"]
        rows = {row["doc_id"]: row["overlap_"] for row in found.collect()}
        assert (rows[0]["n_words"], rows[0]["spans"], rows[0]["items"]) == (0, [], [])
        assert rows[3]["items"] == ["10"] and tuple(rows[4]["spans"][0]) == (0, 1)
        assert rows[8]["items"] == ["7"] and tuple(rows[8]["spans"][0]) == (3, 18)
    assert find_overlaps(docs, items.limit(0)).where(F.size("overlap_.spans") > 0).count() == 0
    assert find_overlaps(nothing, items).count() == 0


def test_elias_fano_round_trip():
    rng = np.random.default_rng(3)
    for values in ([], [0], [5, 5, 5], np.sort(rng.integers(0, 10**9, 3000)), np.arange(700), [0, 10**12]):
        coded = EliasFano.encode(np.array(values, dtype=np.int64))
        assert coded.decode().tolist() == list(values)
        assert [coded[k] for k in range(0, len(values), 97)] == list(values)[::97]
    assert len(coded.low) + len(coded.high) < 16


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(TOKENIZER)
    manifest = write_tokens(docs, folder(tmp_path), TOKENIZER)
    start = 0
    for row, text in zip(read_tokens(spark, folder(tmp_path)).orderBy("doc_id").collect(), texts(), strict=True):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row["ids"], row["start"], row["n_tokens"]) == (ids, start, len(ids))
        assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    shard = Shard(folder(tmp_path), manifest["shards"][0]["name"], manifest["type"])
    assert shard.document(0).tolist() == [1]


def test_token_files_of_odd_tables(spark, nothing, tmp_path):
    write_tokens(nothing, folder(tmp_path / "a"), TOKENIZER)
    assert read_tokens(spark, folder(tmp_path / "a")).count() == 0
    odd = spark.createDataFrame([(None, "x"), (-5, None), (-5, None), (2**40, "x")], "doc_id long, text string")
    write_tokens(odd, folder(tmp_path / "b"), TOKENIZER)
    rows = read_tokens(spark, folder(tmp_path / "b"), with_ids=False).orderBy("start").collect()
    assert [row["doc_id"] for row in rows] == [None, -5, -5, 2**40]


def test_remembered_words_encode_alike():
    encoder = WordEncoder(TOKENIZER)
    first, again = (encoder(pa.array(texts()[:40]))[0].tolist() for _ in range(2))
    assert first == again


def test_language_model(spark, docs, nothing):
    rows = {row["doc_id"]: row for row in score_documents(docs).collect()}
    tokens = {n: [*WORD.findall(lower(text)), None] for n, text in enumerate(texts())}
    held = {n: zlib.crc32(str(n).encode()) % 10 == 0 for n in tokens}
    counts = Counter(token for n in tokens if not held[n] for token in tokens[n])
    total = sum(counts.values())
    for n, row in rows.items():
        base = sum(np.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens[n])
        assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (held[n], len(tokens[n]), total)
        assert row["n_known"] == sum(counts[t] > 0 for t in tokens[n])
        assert row["base_score"] == pytest.approx(base) and np.isfinite(row["score"]) and row["score"] < 0
    assert len(rows) == len(tokens) and score_documents(nothing).count() == 0


def test_language_model_reads_all_training_words(monkeypatch):
    n = 40
    vocabulary = language_model.Vocabulary([], np.zeros(language_model.GROUPS), n, n, 1)
    batch = pa.RecordBatch.from_pylist([{
        "batch": 0, "held": [k % 10 == 0 for k in range(n)], "counts": np.ones(n, "<i4").tobytes(),
        "hashes": np.ones(1, np.uint64).tobytes(), "kinds": bytes(1), "words": np.zeros(n, "<u4").tobytes()}])
    streams = [np.frombuffer(row["stream"], "<u2") for part in language_model._streams(iter([batch]), vocabulary, 1)
               for row in part.to_pylist()]
    assert (np.concatenate(streams) == 0).sum() == 36

    monkeypatch.setattr(language_model, "STEPS", 1)
    size, read, learn = 9001, set(), GatedModel.log_prob
    monkeypatch.setattr(GatedModel, "log_prob", lambda self, states, targets, gradient: read.update(
        targets.tolist()) or learn(self, states, targets, gradient))
    model = GatedModel.start(Layout(size, 1), np.full(size + 2, 1 / (size + 2)))
    for turn in range(language_model.ROUNDS):
        language_model._learn_round(model, np.arange(1, size + 1), turn)
    assert read >= set(range(1, size + 1))


def test_quality_on_held_out_labels(spark, nothing):
    rng = random.Random(6)
    rows = []
    for n in range(900):  # made-up texts: plain sentences are good, shouted ones bad
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(rng.randint(5, 40))]
        rows.append((n, " ".join(words) if n % 3 else " ".join(word.upper() + "!!" for word in words), int(n % 3 > 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = table.select("doc_id", "quality").union(spark.createDataFrame([(None, 1), (1, None)], "a long, b int"))
    model = fit_quality(table, labels)
    scored = rate_quality(table, model).where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0).collect()
    right = sum((row["quality_score"] >= 0.5) == (row["quality"] == 1) for row in scored)
    assert right >= 0.97 * len(scored) > 100
    odd = spark.createDataFrame([(1, None), (None, ""), (1, "x " * 50_000)], "doc_id long, text string")
    assert all(0 <= row["quality_score"] <= 1 for row in rate_quality(odd, model).collect())
    unlabelled = fit_quality(table, labels.limit(0))
    assert rate_quality(table, unlabelled).select("quality_score").distinct().collect() == [(0.5,)]
    assert rate_quality(nothing, model).count() == 0


def test_mix_meets_its_targets(spark, nothing):
    rows = [(n, "w " * (n % 17), ("a", "b", "c", None)[min(n % 9, 3)]) for n in range(6000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(table, plan_mix(table)).collect()
    sizes, taken, target, shards = Counter(), Counter(), {}, Counter()
    for row in mixed:
        size = row["doc_id"] % 17
        sizes[row["source"]] += size
        taken[row["source"]] += size * len(row["mix"]["shards"])
        target[row["source"]] = row["mix"]["target"]
        shards.update(row["mix"]["shards"])
        assert len(row["mix"]["shards"]) <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, words in target.items():
        assert words <= 2 * sizes[source] and abs(taken[source] - words) <= 17
    assert set(shards) == set(range(16)) and max(shards.values()) < 2 * min(shards.values())
    dealt = deal_out(mix_sources(table, plan_mix(table)))
    assert dealt.columns == table.columns and dealt.count() == sum(shards.values())
    assert mix_sources(nothing, plan_mix(nothing)).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>t</title><script>if (a < b) "<p>x</p>";</script></head><body>
<header>Site</header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
<ul><li><a href=x>One</a><li><a href=y>Two</a></ul>
<div id=main-text><h1>Title &amp; more</h1><p>First   <b>bold</b> text with some words.<p>Second<br>line &lt;here&gt;.
<div class="ad">Buy now</div><p>Third one follows the advert.</p></div>
<section class="comments"><p>Nice post, thank you so much!</p></section><footer>&copy; us</footer></body></html>"""


def test_main_text(spark):
    labelled = "<nav><a>x y</a></nav><article><h1>a b</h1><p>" + "word " * 50 + "</p></article><footer>z</footer>"
    pages = spark.createDataFrame([(1, labelled, "u"), (2, PAGE, "u"), (3, None, "u"), (4, "", None), (5, "<p", "u"),
                                   (None, "<nav>x</nav>", "u")], "page_id long, html string, text string")
    weights = learn_weights(pages)
    assert main_text(PAGE, weights).split("\n\n") == [
        "Title & more", "First bold text with some words.", "Second line <here>.", "Third one follows the advert."]
    found = extract_main_text(pages, weights, "main").collect()
    assert {row["page_id"]: row["main"] for row in found if row["page_id"] in (3, 4, None)} == {3: "", 4: "", None: ""}
    assert extract_main_text(pages.limit(0), learn_weights(pages.limit(0)), "main").count() == 0


@pytest.mark.parametrize("start, end", [
    ('<div class="layout has-sidebar">', "</div>"), ('<div class="site no-sidebar">', "</div>"),
    ('<div class="widget">', "</div>"), ('<form action="/">', "</form>")])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_main_text_of_wrapped_pages(start, end, tag):
    parts = ["Earlier studies", "Some words on what others found before. " * 4, "Last words of the page. " * 4]
    page = (f'<body>{start}<nav><a href="/">Home</a></nav><{tag}><h2 id="related">{parts[0]}</h2>'
            f'<section id="related-work"><p>{parts[1]}</p></section><section id="social-history"><p>{parts[2]}</p></section>'
            f'</{tag}><div class="related-posts"><p>Read this too</p></div><div id="comments"><p>{"Nice post! " * 90}</p></div>'
            f"{end}</body>")
    assert main_text(page, np.array([-1, 1, 1, 1, -0.1])).split("\n\n") == [part.strip() for part in parts]


PLAIN = np.array([-1, 1, 1, 1, -0.1])


@pytest.mark.parametrize("page, want", [
    ("<p>one <svg/>two</p><p>three</p>", "one two\n\nthree"), ("<p>one<svg-icon></svg-icon></p><p>two</p>", "one\n\ntwo"),
    ("<title-bar>one</title-bar><p>two</p>", "one\n\ntwo"), ('<p>one<img alt="5" tall"> two</p>', "one two"),
    ('<p title="a > b">one</p>', "one"), ("<p>one<!--> two</p>", "one two"), ("<p>one <svg><g><path d=1></g>x</svg>two</p>", "one two"),
    ("<div><svg><path><p>one</p></div><p>two</p>", "one\n\ntwo"), ("<p>one<noscript><div>x</div></noscript> two</p>", "one two"),
    ("<div><select><option>x</div><p>one</p>", "one"), ('<p data-id="menu">one</p>', "one"), ("<p>one <b", "one"),
    ('<a class="ad" href=x><div>Buy</div></a><p>one two</p>', "one two")])
def test_main_text_of_broken_pages(page, want):
    assert main_text(page, PLAIN) == want


def test_main_text_leaves_out_unnamed_menus():
    links = "".join(f'<li><a href="/{n}">Topic number {n}</a></li>' for n in range(9))
    page = f"<ul>{links}</ul><div><h1>Title</h1><p>{'word ' * 40}</p><p>last words here</p></div><div>{links}</div>"
    assert main_text(page, PLAIN) == f"Title\n\n{('word ' * 40).strip()}\n\nlast words here"


@pytest.mark.parametrize("part", [
    "<li>word ", '<div class="menu">word ', "<svg>", "<b>word ", "<p>word ", "</p>", "<a <a ", "<select><option>x"])
def test_main_text_takes_time_in_proportion(part):
    start = time.process_time()
    main_text(part * 50_000, PLAIN)
    main_text(f'<div class="{"menu_" * 10_000}!">x</div>', PLAIN)
    assert time.process_time() - start < 10


def test_names_outside_articles_are_learnt(spark):
    rest = '<div class="wide"><article><p class="lead">some words of the text</p></article><div class="xq-legal">All rights</div></div>'
    pages = spark.createDataFrame([(n, rest) for n in range(6)] + [(7, None), (8, '<p class="rare">x</p>')],
                                  "page_id long, html string")
    names = learn_names(pages)
    assert names == {"xq-legal"} and learn_names(pages.limit(0)) == frozenset()
    page = '<div class="wide"><p>more words than that</p><p class="xq-legal">All rights</p></div>'
    assert main_text(page, PLAIN, names) == "more words than that"
    clash = extract_main_text(pages.withColumn("text", F.lit("x")), PLAIN, outside=names)
    assert clash.columns == ["page_id", "html", "text", "text_"]


def test_conversations_keep_the_longest(spark):
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (2, 1, "assistant", "hello"),
             (3, 0, "user", "hi"), (3, 1, "assistant", "hello"), (4, 0, "user", None), (5, 0, "user", ""),
             (None, 0, "user", "x"), (6, 0, None, "hi")]  # made-up chat turns
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {row["conv_id"]: (row["n_turns"], row["text"]) for row in render_conversations(table).collect()}
    assert set(found) == {2, 4, 5, 6}
    assert found[2] == (2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n")
    assert render_conversations(table.limit(0)).count() == 0


def test_licenses_come_from_notices_and_directories(spark):
    files = [("p/LICENSE", "Released under the MIT License."), ("p/a/b/x.c", "int x;"), ("p/a/LICENSE.txt", "text\n"
             "Licensed under the Apache License, Version 2.0.\nmore"), ("p/y.c", None), ("q/z.c", "the license"),
             ("p/z.c", "/* released under the MIT license */\ncode"), (None, "x"), ("p/y.c", None), ("top", "")]
    table = spark.createDataFrame(files, "path string, text string")
    found = {row["path"]: (row["license"], row["origin"]) for row in scan_licenses(table).collect()}
    assert found == {
        "p/LICENSE": ("MIT", "notice"), "p/a/b/x.c": ("Apache-2.0", "directory"), "p/y.c": ("MIT", "directory"),
        "p/a/LICENSE.txt": ("Apache-2.0", "notice"), "q/z.c": (None, "none"), "p/z.c": ("MIT", "notice"),
        "top": (None, "none")}
    assert scan_licenses(table.limit(0)).count() == 0


def test_licenses_come_from_full_texts_and_headers(spark):
    full, headers = dict(license_texts()), dict(HEADERS)
    words = [f"word{n}" for n in range(400)]
    files = [(f"prose/{n}.txt", " ".join(random.Random(n).choices(words, k=60))) for n in range(60)]
    want = {}
    for name, text in full.items():  # without their titles, as many projects have them
        body = text.split("\n\n", 2)[-1]
        files += [(f"{name}/COPYING", f"Copyright (c) 2020 Some Body\n\n{body}"), (f"{name}/src/a.c", "int x;")]
        want |= {f"{name}/COPYING": (name, "notice"), f"{name}/src/a.c": (name, "directory")}
    for name in ("Apache-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0"):
        lines = re.sub(r"(.{50}\S*)\s", r"\1\n# ", headers[name].replace("\n", " "))
        files.append((f"code/{name}.py", f"#!/bin/python\n# Reads the colours of a picture.\n#\n# {lines}\n\nx = 1\n"))
        want[f"code/{name}.py"] = (name, "notice")
    files += [("code/bsd.c", f"/*\n{full['BSD-3-Clause']}*/\nint x;"), ("code/tag.c", "// SPDX-License-Identifier: MIT\nint x;"),
              ("short/LICENSE", "MIT License"), ("code/none.c", "/* Reads a picture. */\nint x;")]
    want |= {"code/bsd.c": ("BSD-3-Clause", "notice"), "code/tag.c": ("MIT", "notice"), "short/LICENSE": ("MIT", "notice"),
             "code/none.c": (None, "none")}
    found = {row["path"]: (row["license"], row["origin"])
             for row in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert {path: found[path] for path in want} == want
    assert all(found[f"prose/{n}.txt"] == (None, "none") for n in range(60))


def test_licenses_come_from_titles_on_any_line(spark):
    before = " ".join(f"word{n}" for n in range(90))
    gpl = dict(license_texts())["GPL-2.0"].split("\n\n", 2)[-1]
    notes = "\n\n".join(f"Note {n} on how the colours of picture {n} are read." for n in range(20))
    files = [("a/LICENSE", f"{before}\n{before}\n  The MIT License (MIT)\n"), ("b/LICENSE", f"{before} MIT License"),
             ("c/LICENSE", f"{before}\nApache License\n    Version 2.0, January 2004"), ("d/x.c", f"{before}\nMIT License"),
             ("e/LICENSE", f"{before}\nGNU Lesser General Public License, version 2.1\nMIT License"),
             ("f/LICENSE", "Лицензия на программу\n" * 20_000), ("g/LICENSE", "- " * 50_000 + "\r" * 50_000),
             ("h/x.c", f"/*\n{notes}\n\n{gpl}\n\n{notes}\n*/\nint x;"), ("i/LICENSE", f"{gpl}\nMIT License\n")]
    table = spark.createDataFrame(files, "path string, text string")
    found = {row["path"][0]: row["license"] for row in scan_licenses(table).collect()}
    assert found == {"a": "MIT", "b": None, "c": "Apache-2.0", "d": None, "e": "LGPL-2.1", "f": None, "g": None,
                     "h": "GPL-2.0", "i": "GPL-2.0"}


@pytest.mark.parametrize("line, owner", [
    ("Copyright (c) 2020 X", True), (" * (c) 2020 X", True), ("# © X", True), ("// Copyright © X", True),
    ("Copyright holders are not liable", False), ("Авторы copyright 2020", False), ("the copyright 2020", False),
    ("-- copyright the authors", True), ("(copyright 2020 X)", True)])
def test_owner_lines(line, owner):
    assert bool(re.search(OWNER_LINE, f"text\n{line}\n")) == owner


def test_nearest_vectors_reach_brute_force(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    x[100:160] = x[100]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [None] * 16), (5003, [float("nan")] * 16), (5004, [1.0])]
    table = spark.createDataFrame([(n, row.tolist()) for n, row in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    rows = nearest_vectors(table, F.col("vec_id") % 20 == 0, k=10).collect()
    hits = 0
    for query in range(0, 1500, 20):
        mine = sorted((row for row in rows if row["query_id"] == query), key=lambda row: row["rank"])
        scores = x @ x[query]
        want = [n for n in np.lexsort((np.arange(1500), -scores.round(12))) if n != query][:10]
        hits += len(set(want) & {row["vec_id"] for row in mine})
        assert [row["score"] for row in mine] == pytest.approx([scores[row["vec_id"]] for row in mine])
        assert len(mine) == 10
    assert hits >= 0.9 * 750
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0
