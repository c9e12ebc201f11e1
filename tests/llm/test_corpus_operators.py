"""Corpus operators on small made-up rows, against plain Python versions of their rules."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxsales.llm import (exact_dedup, language_id, license_scan, mixing, near_dedup, quotations, repeated_passages,
                         sentencepiece_tokens, url_filter, vector_search)
from tests.conftest import data_dir

DOCS = "doc_id long, text string, lang string, size int"
WORDS = "the quick brown fox jumps over a lazy dog while seven wizards mix strange potions in the old tower".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, repeated rows, nulls, empty and long texts."""
    long, shared = prose(1, 4000), prose(2, 40)
    return [(1, "Hello World. again", "en", 1), (2, "hello world. AGAIN", "en", 2), (3, None, None, 3), (4, "", "en", 4),
            (5, long, "en", 5), (6, long + " end", "en", 6), (7, "É", "fr", 7), (7, "é", "fr", 8), (8, "x", None, 9),
            (8, "x", None, 9), (None, "12 34", "en", 1), (9, shared + prose(3, 30), "en", 1),
            (10, prose(4, 30) + shared + prose(5, 20) + shared, "en", 1)]


def normal(text):
    return (text or "").encode().lower()


def test_exact_copies(spark, rows):
    weak = lambda chunk, seed: F.length(chunk) if seed == 0 else exact_dedup.chunk_identifier(chunk, seed)
    for identifier in (exact_dedup.chunk_identifier, weak):
        found = exact_dedup.exact_copies(spark, spark.createDataFrame(rows, DOCS), identifier).collect()
        assert len(found) == len(rows)
        groups = {}
        for doc, text, *_ in rows:
            groups.setdefault(hashlib.sha256(normal(text)).hexdigest(), []).append(doc)
        for r in found:
            ids = groups[r.text_sha256]
            assert (r.group_size, r.keep_id) == (len(ids), max(ids, key=lambda i: (i is not None, i or 0)))
        assert sum(r.kept for r in found) == len(groups)
    assert exact_dedup.without_copies(spark, spark.createDataFrame(rows, DOCS)).count() == len(groups)
    assert exact_dedup.exact_copies(spark, spark.createDataFrame([], DOCS)).count() == 0


def test_near_copies(spark, rows):
    found = near_dedup.near_copies(spark, spark.createDataFrame(rows, DOCS)).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in found if r.doc_id not in (None, 7)}
    assert len(found) == len(rows) and prints[3] == prints[4] == 0
    component = {r.doc_id: r.component_id for r in found}
    assert component[1] == component[2] == 1 and component[5] == component[6] == 5 and component[4] == 3


def test_documents_with_null_or_repeated_ids_stay_unless_near_copies(spark):
    texts = [" ".join(f"{w}{seed}" for w in prose(seed, 300).split()) for seed in range(6)]  # made up, all different
    data = [(None, texts[0]), (None, texts[1]), (None, texts[2]), (1, texts[2]), (2, texts[3]), (2, texts[4]), (2, texts[1] + " end"),
            (3, texts[4]), (4, texts[5]), (4, texts[5]), (5, None), (None, "")]
    kept = near_dedup.without_near_copies(spark, spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(None, texts[0]), (2, texts[1] + " end"), (1, texts[2]), (2, texts[3]), (2, texts[4]), (4, texts[5]), (5, None)], key=str)


def test_linked_fingerprints_match_all_pairs(spark):
    rng = np.random.default_rng(7)
    values = {int(v) for v in rng.integers(-2**63, 2**63 - 1, 40)}
    values |= {v ^ (1 << int(a)) ^ (1 << int(b)) ^ (1 << int(c)) for v in list(values) for a, b, c in [rng.integers(0, 63, 3)]}
    values |= {v ^ 15 for v in list(values)[:10]}
    pairs = {(a, b) for a in values for b in values if a < b and bin((a ^ b) & (2**64 - 1)).count("1") <= 3}
    found = near_dedup.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    assert {(min(r), max(r)) for r in found} == pairs


def test_repeated_passages(spark, rows, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK", 5000)
    data = [r for r in rows if r[0] not in (7, 8)]
    seen, expected = set(), {}
    for doc, text, *_ in sorted(data, key=lambda r: (r[0] is not None, r[0] or 0)):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(raw[i:i + 100])
        expected[doc] = bytes(b for b, g in zip(raw, gone) if not g)
    found = repeated_passages.without_repeated_passages(spark, spark.createDataFrame(data, DOCS)).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected
    assert all(r.n_bytes - r.n_removed == len(r.kept) for r in found)


def test_different_runs_have_different_digests():
    starts = np.arange(0, 8 * 300_000, 8)
    digests = repeated_passages._digests(np.arange(300_000, dtype="<u8").tobytes(), starts, starts + 8)
    assert len(np.unique(digests)) == len(starts)


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", None, "block")],
                                  "host string, path string, verdict string")
    urls = {"http://b.a.org/xy?q": ("a.org/x", "block"), "https://A.ORG/y": ("org/", "allow"), "http://ba.org/x": ("org/", "allow"),
            "http://a.org": (None, "allow"), "a.org/x": (None, "allow"), None: (None, "allow"), "x://a.com/x#://a.org/x": (None, "allow")}
    pages = spark.createDataFrame([(i, u, "block") for i, u in enumerate(urls)], "page_id long, url string, verdict string")
    found = url_filter.judge_urls(spark, pages, rules).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in found] == list(urls.values())
    assert url_filter.judge_urls(spark, pages, rules.limit(0)).count() == len(urls)


def test_languages(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = language_id.document_languages(spark, tables_dir).join(docs, "doc_id").where("held_out")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(1, None), (2, "12 ..."), (3, "the")], "score long, text string")
    judged = language_id.predict_language(odd.withColumnRenamed("score", "id"), {"en": np.ones(language_id.DIMENSIONS, np.float32)})
    assert [r.lang_pred for r in judged.orderBy("id").collect()] == ["und", "und", "en"]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.standard_normal(8)]) for i in range(300)]
    vectors += [(300 + i, vectors[0][1]) for i in range(40)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    found = vector_search.nearest_vectors(spark, spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0)
    hits, total = 0, 0
    whole = np.array([v for _, v in vectors[:340]])
    got = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert set(got) == set(range(0, 340, 20)) and all(len(g) == 20 for g in got.values())
    for q, ids in got.items():
        scores = whole @ whole[q]
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(340), -scores))[:20].tolist()) & set(ids))
        total += 20
    assert hits >= 0.9 * total


def test_nearest_embeddings_are_found(spark):
    folder = data_dir("sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").orderBy("vec_id").collect()
    ids, whole = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], dtype=float)
    got = {}
    for r in vector_search.embedding_neighbours(spark, folder).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q, found in got.items():
        scores = np.where(ids == q, -np.inf, whole @ whole[ids == q][0])
        hits += len(found & set(ids[np.argsort(-scores, kind="stable")[:20]].tolist()))
    assert len(got) == sum(ids % 20 == 0) and hits >= 0.9 * 20 * len(got)


def test_tokens_agree_and_round_trip(spark, rows):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    found = sentencepiece_tokens.tokenize(spark.createDataFrame(rows, DOCS), sentencepiece_tokens.read_model()).collect()
    assert len(found) == len(rows) and all(r.agrees and r.round_trip for r in found)


def test_license_notices(spark):
    texts = ["Some prose.\nLicensed under CC BY-NC 4.0.\nMore.", "licensed under the apache license,\nversion 2.0", None, "",
             "A licence to sing is not needed here.",
             "# Untitled\n# This Source Code Form is subject to the terms\n# of the Mozilla Public License, v. 2.0.",
             "It is free. Licensed under CC BY 4.0. So use it."]
    found = license_scan.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [[(n.line, n.license, n.exact) for n in r.notices] for r in found] == [
        [(2, "CC-BY-NC-4.0", True)], [(1, "Apache-2.0", True)], [], [], [],
        [(2, "MPL-2.0", True)], [(1, "CC-BY-4.0", True)]]


def test_license_notices_within_sentences_and_of_like_names():
    templates = license_scan.templates_of(license_scan.NOTICES)
    gnu = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
           "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    both = "MIT License\n\n" + license_scan.NOTICES["MIT"][-1] + " and more. Other parts are licensed under CC BY 4.0, as said."
    expected = {"This project is released under the MIT License.": [(1, "MIT", True)],
                "All of it,\nwith its data, is licensed under the Apache License, Version 2.0, as ever": [(2, "Apache-2.0", True)],
                gnu.format("library", "Lesser General"): [(1, "LGPL-3.0", True)],
                gnu.format("program", "General"): [(1, "GPL-3.0", True)],
                gnu.format("program", "Affero General"): [(1, "AGPL-3.0", True)],
                both: [(3, "MIT", True), (3, "CC-BY-4.0", True)],
                "You need a license and permission to drive here.": []}
    assert {text: [(n[0], n[1], n[3]) for n in license_scan.scan(text, templates)] for text in expected} == expected


@pytest.fixture(scope="module")
def templates():
    return license_scan.templates_of(license_scan.NOTICES)


@pytest.mark.parametrize("text, license, exact", [
    ("// SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0", True), ("# SPDX-License-Identifier: MIT", "MIT", True),
    ("It is licensed under the BSD 3-Clause License.", "BSD-3-Clause", True), ("Released under GPLv3.", "GPL-3.0", True),
    ("licensed under the GPLv3", "GPL-3.0", False), ("Licensed under the GNU GPL v2", "GPL-2.0", True),
    ("This is free and unencumbered software released into the public domain.", "Unlicense", True),
    ("Licensed under CC BY 3.0", "CC-BY-3.0", True), ("Licensed under CC BY 1.7", None, None), ("Licensed under the Own License", None, None)])
def test_short_forms_of_license_notices(templates, text, license, exact):
    assert [(n[1], n[3]) for n in license_scan.scan(text, templates)] == ([(license, exact)] if license else [])


def test_every_license_notice_is_found_within_prose(templates):
    before, after = prose(1, 50), prose(2, 90)
    for license, texts in license_scan.NOTICES.items():
        for text in texts:
            assert [(n[0], n[1], n[3]) for n in license_scan.scan(f"{before}\n{text} {after}", templates)] == [(2, license, True)], text


def test_changed_words_of_a_license_notice_are_named(templates):
    mit = license_scan.NOTICES["MIT"][2]
    changed = mit.replace("free of charge", "at no charge").replace("merge, ", "")
    (_, first, _, exact, *_), (_, second, _, not_exact, missing, added) = license_scan.scan(f"{mit}\n{changed}", templates)
    assert (first, exact, second, not_exact) == ("MIT", True, "MIT", False)
    assert (missing, added) == ("free of merge", "at no")


def test_compression_picks_the_license_templates(templates, monkeypatch):
    text = license_scan.NOTICES["MIT"][2]
    compared = []
    fit = license_scan.Template.fit
    monkeypatch.setattr(license_scan.Template, "fit", lambda self, words: compared.append(self.license) or fit(self, words))
    assert license_scan.scan(text, templates) and set(compared) == {"MIT"}
    monkeypatch.setattr(license_scan.Template, "saved", lambda self, *block: 0)
    assert license_scan.scan(text, templates) == []


def test_quotation_threads(spark):
    # messages made up for this test
    messages = [(1, 0, "a", "First thing\nSecond thing"), (1, 1, "b", "> first  THING\nYes"), (1, 2, "c", "> Second thing\nNo"),
                (1, 3, "a", ">> First thing\n> Yes\nWhy"), (1, 4, "d", None), (None, 0, "a", "x")]
    found = quotations.link_quotations(spark, spark.createDataFrame(messages, "conv_id long, turn int, role string, text string"))
    assert [tuple(r) for r in found.select("turn", "parent", "thread", "depth", "text").orderBy("turn").collect()] == [
        (0, None, 0, 0, "First thing\nSecond thing"), (1, 0, 0, 1, "Yes"), (2, 0, 0, 1, "No"), (3, 1, 0, 2, "Why"), (4, None, 4, 0, "")]


def test_replies_to_missing_messages_join_the_thread_they_quote_deeper(spark):
    # messages made up for this test; the one that says "Gone" is missing
    messages = [(1, 0, "a", "First thing"), (1, 2, "a", ">> First thing\n> Gone\nWhy"), (1, 3, "b", ">>> First thing\n> Why\nSo")]
    found = quotations.link_quotations(spark, spark.createDataFrame(messages, "conv_id long, turn int, role string, text string"))
    assert [tuple(r) for r in found.select("turn", "parent", "thread", "depth").orderBy("turn").collect()] == [
        (0, None, 0, 0), (2, 0, 0, 1), (3, 2, 0, 2)]


def test_mixing_reaches_targets(spark):
    docs = [(i, prose(i, 20) + (" !!" if i % 3 == 0 else " fine"), "en", 1) for i in range(300)] + [(None, None, None, 1)]
    labels = spark.createDataFrame([(i, "bad" if i % 3 == 0 else "good") for i in range(200)], "doc_id long, domain string")
    found = mixing.mixing_rates(spark, spark.createDataFrame(docs, DOCS), labels, {"good": 0.9, "bad": 0.1})
    total = found.agg(*(F.sum(F.col("rate") * F.col("tokens") * F.col("posterior")[d]).alias(d) for d in ("good", "bad"))).first()
    assert found.count() == len(docs) and found.where("rate < 0").isEmpty()
    assert abs(total.good / (total.good + total.bad) - 0.9) < 0.01


def test_long_clean_documents_stay_in_the_mix(spark):
    # made-up words; documents 0 to 39 are short and insulting, 40 to 239 short and clean, the last 40 long and clean
    rng = np.random.default_rng(11)
    words = lambda n: " ".join("".join(rng.choice(list("abcdefghijklmnop"), 7)) for _ in range(n))
    insults = [f"insult{chr(97 + k)}" for k in range(20)]
    docs = [(i, words(60) + " " + " ".join(insults if i < 40 else ["kind"] * 20), "en", 1) for i in range(240)]
    docs += [(i, words(5000) + " kind", "en", 1) for i in range(240, 280)]
    labels = spark.createDataFrame([(i, "toxic" if i < 40 else "sound") for i in range(240)], "doc_id long, domain string")
    found = mixing.mixing_rates(spark, spark.createDataFrame(docs, DOCS), labels, {"sound": 1.0, "toxic": 0.0}).collect()
    assert all(r.rate < 0.05 if r.doc_id < 40 else r.rate > 0.95 for r in found)


def test_mixed_rows_reach_targets_of_rare_domains(spark):
    # made-up texts; 3 in 100 are bad where 12 are wanted, some ids are null
    docs = [(i if i % 7 else None, prose(i, 20) + (" !! ??" if i % 33 == 0 else " fine thing"), "en", i) for i in range(1, 2000)]
    labels = spark.createDataFrame([(i, "bad" if i % 33 == 0 else "good") for i in range(1, 1000) if i % 7], "doc_id long, domain string")
    found = mixing.mixed(spark, spark.createDataFrame(docs, DOCS), labels, {"good": 0.88, "bad": 0.12}).collect()
    bad = sum(r.size % 33 == 0 for r in found)
    assert abs(bad / len(found) - 0.12) < 0.02 and len({r.size for r in found}) > 1900
    insults = [(None, prose(i, 20) + (" you idiot" if i % 2 else " my friend"), "en", i) for i in range(200)]
    known = spark.createDataFrame([(i, t, "en", i) for i, (_, t, *_) in enumerate(insults)] + [(None, t, "en", i) for _, t, _, i in insults], DOCS)
    labels = spark.createDataFrame([(i, "toxic" if i % 2 else "sound") for i in range(200)], "doc_id long, domain string")
    kept = mixing.mixed(spark, known, labels, {"sound": 1.0, "toxic": 0.0}).collect()
    assert len(kept) > 180 and sum("idiot" in r.text for r in kept) < 10
