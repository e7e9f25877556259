"""Corpus operators on small tables, odd rows included, against plain statements of their results."""

from __future__ import annotations

import hashlib
import os
import re
import time
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tempatlas.llm import (
    bpe, decontamination, licenses, main_text, near_duplicates, page_nodes, pseudonyms, quality_model, quality_rules, sharding, token_counts)

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PROSE = " ".join(f"word{i} of the {i * 7 % 31} long story" for i in range(40))
ITEM = "one two three four five six seven eight nine ten eleven twelve"
# Made up for the tests: odd, repeated and near-equal texts.
TEXTS = [None, "", " \n ", "a", PROSE, PROSE, PROSE.replace("word7 ", "other "), PROSE + " end", "na " * 80, "x\n" * 30, "É" * 500,
         f"Before {ITEM.upper()}, after", "one two three four five six seven eight nine ten", "two three four", "$$ ## " * 60,
         "Released under the MIT License. Apache License, Version 2.0; CC BY-NC 4.0 CC BY-NC", "漢字 かな 🙂 <|endoftext|>  b\r\n c", PROSE * 60]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with further columns, one of which has the name of an operator's own."""
    return spark.createDataFrame([(i, text, "en", i) for i, text in enumerate(TEXTS)],
                                 "doc_id long, text string, lang string, n_words int").repartition(3)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER)


def blank_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def bare_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def test_rule_ledger_measures_and_ablations(docs):
    rows = {r.doc_id: r for r in quality_rules.rule_ledger(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = blank_words(text)
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if blank_words(x)]
        assert (rows[i].n_words, rows[i].n_repeat_words, rows[i].n_dup_lines) == (len(words), len(repeated), len(lines) - len(set(lines)))
    ablation = {r.rule: r for r in quality_rules.rule_ablations(quality_rules.rule_ledger(docs)).collect()}
    assert ablation["few_words"].n_failing == sum(len(blank_words(t)) < 50 for t in TEXTS)
    kept = quality_rules.passing_documents(docs)
    assert kept.columns == docs.columns and {4, 5, 6, 7} <= {r.doc_id for r in kept.collect()}


def test_shards_keep_equal_texts_together(docs):
    rows = sharding.shard_documents(docs, 4).collect()
    assert len(rows) == len(TEXTS) and rows[0].shard in range(4)
    shard = {r.doc_id: r.shard for r in rows}
    assert shard[4] == shard[5] and shard[0] == shard[1]
    for s in set(shard.values()):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert sharding.shard_documents(docs.where("false"), 4).count() == 0


def test_benchmark_hits_match_a_plain_search(spark, docs):
    items = [(1, ITEM), (2, "Two three FOUR"), (3, None), (4, ""), (5, ITEM), (None, "na na")]
    windows = {}
    for item, text in items:
        words = bare_words(text)
        for k in range(max(len(words) - 9, 1) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(item)
    found = {r.doc_id: r for r in decontamination.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, text in enumerate(TEXTS):
        words, hit, ids = bare_words(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    ids |= owners
        expected = (len(words), len(hit), sorted(str(x) for x in ids if x is not None))
        assert (found[i].n_words, found[i].n_hit, found[i].items) == expected, text
    clean = decontamination.clean_documents(docs, spark.createDataFrame(items[:1], "item_id long, text string"))
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == set(range(len(TEXTS))) - {11, 12}


def test_license_phrases_and_notices(spark, docs):
    rows = {r.doc_id: r for r in licenses.license_scan(docs).collect()}
    assert len(rows) == len(TEXTS) and rows[0].n_words == 0 and rows[4].n_base == 0 and rows[4].score == 0.0
    assert (rows[15].n_base, rows[15].first_word, rows[15].last_word) == (4, 1, 15)
    assert rows[15].base_labels == ["apache-2", "cc-by-nc", "mit"]
    notice = ("Redistribution and use in source and compiled binary forms, with or without any modification, are permitted "
              "provided that the following conditions are met")
    assert licenses.license_scan(spark.createDataFrame([(1, notice)], "doc_id long, text string")).first().labels == ["bsd"]


def test_licences_of_similar_wording_are_told_apart(spark):
    cases = {
        "licensed under a Creative Commons Attribution 4.0 licence": [],
        "licensed under a Creative Commons Attribution-NonCommercial 4.0": ["cc-by-nc"],
        "licensed under a Creative Commons Attribution Non-Commercial": ["cc-by-nc"],
        "licensed under a Creative Commons Attribution-ShareAlike 4.0": ["cc-by-sa"],
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike": ["cc-by-nc", "cc-by-sa"],
        "licensed under the GNU General Public License, version 2": [],
        "licensed under the GNU General Public License, version 3": ["gpl-3"],
        "is licensed under the GNU General Public License v3.0": ["gpl-3"],
        "licensed under the GNU General Public License as published by the Free Software Foundation, version 3": ["gpl", "gpl-3"],
        "licensed under the GNU Lesser General Public License, version 3": [],
        "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation": [],
        "it under the terms of the GNU General Public License as published by the Free Software Foundation": ["gpl"],
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-1.1": [],
    }
    cases |= {text: [label] for text, label in licenses.NOTICES.items()}
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.license_scan(docs).collect()} == dict(enumerate(cases.values()))


@pytest.mark.parametrize(("shingle", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_all_pairs(docs, shingle, percent):
    sets = []
    for text in TEXTS:
        words = blank_words((text or "").translate(LOWER))
        sets.append({tuple(words[k:k + shingle]) for k in range(max(1, len(words) - shingle + 1))} if words else set())
    label = list(range(len(sets)))
    for _ in sets:
        for a, one in enumerate(sets):
            for b, two in enumerate(sets):
                if one and two and 100 * len(one & two) >= percent * len(one | two):
                    label[a] = label[b] = min(label[a], label[b])
    rows = near_duplicates.similar_documents(docs, shingle, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert near_duplicates.similar_documents(docs.where("false"), shingle, percent).count() == 0


def test_rows_that_share_an_id_share_its_links(spark):
    other = PROSE.replace("story", "tale")
    docs = spark.createDataFrame([(5, PROSE), (5, other), (5, PROSE), (7, PROSE + " end"), (9, other + " end"), (11, "apart"), (None, PROSE)],
                                 "doc_id long, text string")
    rows = near_duplicates.similar_documents(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in rows if r.doc_id) == [(5, 5), (5, 5), (5, 5), (7, 5), (9, 5), (11, 11)]


def test_bpe_equals_the_tokenizer_and_sections_add_up(spark, docs, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = {r.doc_id: r for r in bpe.decode_ids(bpe.encode_texts(docs, tokenizer_path), tokenizer_path).collect()}
    assert {r.doc_id: r for r in bpe.encode_texts(docs, tokenizer_path, decoded=True).collect()} == rows
    sections = token_counts.section_tokens(docs, tokenizer_path).groupBy("doc_id").sum("n_tokens", "n_chars").collect()
    totals = {r.doc_id: tuple(r)[1:] for r in sections}
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert (rows[i].ids, rows[i].text) == (ids, text or "")
        assert totals.get(i, (0, 0)) == (len(ids), len(text or ""))
    digest = {r.doc_id: r for r in corpus_pipeline.encode(spark, docs, "").collect()}
    assert all((digest[i].ids, digest[i].n_tokens) == (rows[i].ids, len(rows[i].ids)) for i in range(len(TEXTS)))
    assert digest[0].ids_sha256 == digest[1].decoded_sha256 == hashlib.sha256(b"").hexdigest()


def test_pseudonyms_keep_the_format(spark):
    key = b"k" * 32
    # Made-up personal data.
    text = "Write to ann.b@mail.example.com or +1 (017) 555-7713, card 4111 1111 1111 1111, born 1980-02-29, from 10.1.2.3."
    new, count = pseudonyms.pseudonymise_text(text, key)
    shape = lambda value: re.sub("[0-9]", "0", re.sub("[a-z]", "a", value))
    assert count == 5 and [len(w) for w in new.split()][:8] == [len(w) for w in text.split()][:8] and shape(new)[:60] == shape(text)[:60]
    number = re.search(r"card ([\d ]+)", new)[1].strip().replace(" ", "")
    assert pseudonyms.luhn_digit(number[:-1]) == int(number[-1]) and "4111 1111" not in new and "ann.b" not in new
    assert pseudonyms.pseudonymise_text("Version 2.0 of 1999-13-45, 4111111111111112", key)[1] == 0
    assert len({tuple(pseudonyms.permute([a, b], [7, 11], key, "t")) for a in range(7) for b in range(11)}) == 77
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (3, text, "z")], "doc_id long, text string, replaced string")
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "k", "n").collect()}
    assert (rows[1].text, rows[2].text, rows[3].n, rows[3].replaced) == (None, "", 5, "z")


@pytest.mark.parametrize(("text", "value"), [
    # Made-up account numbers beside other digits and capitals.
    ("4111 1111 1111 1111 12/27", "4111 1111 1111 1111"), ("4111111111111111 123", "4111111111111111"),
    ("no. 12 4111-1111-1111-1111 1", "4111-1111-1111-1111"), ("1234 4111 1111 1111 1111", "4111 1111 1111 1111"),
    ("BE68 5390 0754 7034 BIC", "BE68 5390 0754 7034"), ("BE68539007547034 NOTE", "BE68539007547034")])
def test_account_numbers_beside_other_text(text, value):
    key = b"k" * 32
    alone, _ = pseudonyms.pseudonymise_text(value, key)
    assert alone != value and pseudonyms.pseudonymise_text(text, key) == (text.replace(value, alone), 1)
    wrong = text.replace(value, value[:-1] + str((int(value[-1]) + 1) % 10))
    assert pseudonyms.pseudonymise_text(wrong, key) == (wrong, 0)


@pytest.mark.parametrize("number", [
    # Made-up telephone numbers.
    "06 12 34 56 78", "06.12.34.56.78", "+33 6 12 34 56 78", "+33 (0)6 12 34 56 78", "0033 6 12 34 56 78", "+34 612 34 56 78",
    "612 34 56 78", "91 234 56 78", "+41 79 123 45 67", "0171 234 56 78", "+49 30 123 456 78", "+34 612345678", "+1 (017) 555-7713",
    "+49 (0)30 1234 5678", "020 7946 0958"])
def test_telephone_numbers_in_groups_of_any_length(number):
    key = b"k" * 32
    new, count = pseudonyms.pseudonymise_text(f"Tel. {number}, or", key)
    changed = [a != b for a, b in zip(f"Tel. {number}, or", new)]
    assert count == 1 and re.sub("[0-9]", "0", new) == re.sub("[0-9]", "0", f"Tel. {number}, or") and sum(changed) >= 5
    assert not number[-4:] in new
    if re.fullmatch(r"0\d([ .]\d\d){4}|[+]33 6.*", number):
        assert pseudonyms.pseudonymise_text(f"{number} 2024", key) == (f"{new[5:-4]} 2024", 1)


def test_other_digits_are_no_telephone_numbers():
    for text in ("0.25 0.50 0.75", "09.30 10.30 11.30", "+5 +10 +15", "0123 4567 8901 2345", "007 12 3"):
        assert pseudonyms.pseudonymise_text(text, b"k" * 32) == (text, 0)


def test_numbers_of_pages_rooms_and_tables_stay():
    key = b"k" * 32
    for text in ("room 101 202 3033", "pages 120-125-1300", "1990 1991 1992 1993 1994 1995 1996", "01 02 03 04 05 06 07 08 09 10 11 12 13",
                 "12 15 18 21 24 27 30 33 36 39 42 45", "2,5 30 212 555 0143 17", " ".join(map(str, range(100, 400)))):
        assert pseudonyms.pseudonymise_text(text, key) == (text, 0), text
    # The same digits after a word that announces them (made up).
    assert pseudonyms.pseudonymise_text("call me: 212 555 0143", key)[1] == 1


@pytest.mark.parametrize("number", ["{} ", "0{} ", "{}-", "{}.", "+{} ", "1{:06d} ", "0{:02d} "])
def test_long_tables_of_numbers_take_little_time(number):
    text = "".join(number.format(i % 1000) for i in range(100_000))
    start = time.process_time()
    pseudonyms.pseudonymise_text(text, b"k" * 32)
    assert time.process_time() - start < 2


@pytest.mark.parametrize("name", [
    "token=", "access_token=", "client_secret: ", "AWS_SECRET_ACCESS_KEY=", '"clientSecret": "', "secretKey = '", "my-api-key: ", "DB_PASSWORD_2="])
def test_secrets_under_compound_names(name):
    value = "q7Zp0LmX2vRt9KsA"  # made up
    new, count = pseudonyms.pseudonymise_text(f"set {name}{value} now", b"k" * 32)
    assert count == 1 and new.startswith(f"set {name}") and new.endswith(" now") and value not in new
    assert pseudonyms.pseudonymise_text("tokenization: segmentation of words", b"k" * 32)[1] == 0


def test_quality_model_learns_from_other_documents(spark):
    texts = [(i, f"{PROSE} {i}" if i % 2 else f"$$ win {i} ## " * 40, i % 2) for i in range(240)]
    docs = spark.createDataFrame([t[:2] for t in texts] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(t[0], t[2]) for t in texts] + [(1, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_model.quality_scores(docs, quality_model.fit_quality(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(label) for i, _, label in texts]) > 0.95
    assert 0 <= scores[900] <= 1 and scores[900] == scores[901]


def test_an_empty_icon_does_not_hide_the_text_after_it():
    page = "<article><p>One <svg class='a > b' width=9 />two</p><SVG/><p>three <svg><title>x</title><path d='M0'/></svg>four</p></article>"
    assert [text for _, text in page_nodes.parse_page(page)[1]] == ["One two", "three four"]


@pytest.mark.parametrize("tag", ["svg-icon", "button-group", "title-bar", "select-menu", "template-card", "style-guide"])
def test_custom_elements_do_not_hide_the_text_after_them(tag):
    page = f"<article><p>One <{tag} name=x>two</{tag}> three</p><{tag}></{tag}><p>four</p></article>"
    assert [text for _, text in page_nodes.parse_page(page)[1]] == ["One two three", "four"]


def test_attributes_of_pages():
    nodes, _ = page_nodes.parse_page("<DIV CLASS='sidebar' data-main='app'>a</DIV><div Id=content data-main=1>b</div>")
    assert [(n.furniture, n.content, n.mark) for n in nodes[1:]] == [(1, 0, None), (0, 1, None)]
    assert len(list(main_text.training_rows(1, "<article data-main='app'><p>Some text.</p></article>"))) > 0


def test_main_text_of_a_page_written_by_hand(spark):
    lines = [f"Paragraph {i}, with {i * 3} words & signs. It goes on, for a while." for i in range(8)]
    rng = np.random.default_rng(6)
    pages = spark.createDataFrame([(i, "u", main_text.lay_out(lines, rng)) for i in range(120)], "page_id long, url string, html string")
    page = """<html><body><nav class="menu"><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li></ul></nav>
    <article data-main="app"><h1>Rain &amp; wind</h1><p>It rained, <b>all</b>\n day. Then it stopped, at last.</p><svg-icon></svg-icon>
    <p>The wind, however, went on for days. Nobody slept.</p></article><footer CLASS="footer"><p>Copyright, all rights reserved.</p></footer></body></html>"""
    found = main_text.main_texts(spark.createDataFrame([(1, "u", page)], pages.schema), main_text.fit_trees(pages)).first()
    assert found.text == "Rain & wind\nIt rained, all day. Then it stopped, at last.\nThe wind, however, went on for days. Nobody slept."


def test_main_text_of_unseen_layouts(spark):
    lines = [f"Paragraph {i}, with {i * 3} words & signs. It goes on, for a while." for i in range(8)]
    rng = np.random.default_rng(5)
    pages = [(i, "u", main_text.lay_out(lines, rng)) for i in range(160)] + [(900, "u", None), (901, None, ""), (902, "u", "<p")]
    trees = main_text.fit_trees(spark.createDataFrame(pages[:140], "page_id long, url string, html string"))
    found = {r.page_id: r.text for r in main_text.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string"), trees).collect()}
    right = 0
    for i, _, html in pages[140:160]:
        nodes, runs = page_nodes.parse_page(html, marked=True)
        inside = main_text.known_parts(nodes)
        right += found[i] == "\n".join(text for at, text in runs if inside[at] == 1)
    assert right >= 18 and found[900] == found[901] == ""
