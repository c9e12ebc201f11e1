"""Corpus operators against plain versions that compare everything, on made-up rows, and on empty tables."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fxsales.llm import (exact_dedup, language_id, license_scan, near_dedup, quotations, repeated_passages, url_filter,
                         vector_search)

DOCS = "doc_id long, text string"
UPPER = {c: c + 32 for c in range(65, 91)}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    words = np.array(["Été", "a\u00a0b", "İ", "X", "one", "two", "three", "four", "five", "six", "seven\x0b", "eight"])
    texts = [None, "", " \t", "One", "one two", "ONE two three"]
    for _ in range(12):  # families of long texts that differ in a word or a few
        base = rng.choice(words, 400)
        for changes in (0, 1, 2, 5, 40):
            copy = base.copy()
            copy[rng.integers(0, 400, changes)] = "new"
            texts.append(" ".join(copy))
    order = rng.permutation(len(texts)).tolist()
    prints = {doc: plain_fingerprint(texts[at]) for doc, at in enumerate(order)}
    smallest = {doc: doc for doc in prints}
    for _ in prints:  # as many rounds as there are documents reach everything
        smallest = {a: min(smallest[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints}
    found = near_dedup.near_copies(spark, spark.createDataFrame([(doc, texts[at]) for doc, at in enumerate(order)], DOCS)).collect()
    assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in found} == {d: (prints[d], smallest[d]) for d in prints}
    assert 6 < len(set(smallest.values())) < len(texts) - 12


def test_url_verdicts_equal_a_look_at_every_rule(spark):
    rng = np.random.default_rng(6)
    labels, parts = ["a", "b", "org", "com", "A", ""], ["", "/", "/x", "/x/", "/xy", "/x/y/z", "/X"]
    hosts = [".".join(rng.choice(labels, n)) for n in (1, 2, 3) for _ in range(25)]
    rules = {(h.lower(), str(rng.choice(parts))): str(rng.choice(["allow", "block"])) for h in hosts[:45]}
    urls = [f"{scheme}{h}{p}{end}" for h in hosts for p, scheme, end in
            zip(rng.choice(parts, 8), rng.choice(["http://", "", "x:y://"], 8), rng.choice(["", "?q=/x", "#://a.org/"], 8))]
    expected = []
    for url in urls:
        host, path = re.fullmatch(r"(?s).*?://([^/?#]*)([^?#]*).*", url).groups() if "://" in url else ("", "")
        host = host.lower()
        fits = [(len(h) + len(p), len(h), h + p, v) for (h, p), v in rules.items()
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        expected.append((host, path, *(max(fits)[2:] if fits else (None, "allow"))))
    table = spark.createDataFrame([(h, p, v) for (h, p), v in rules.items()], "host string, path string, verdict string")
    found = url_filter.judge_urls(spark, spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), table)
    assert [tuple(r)[1:] for r in found.orderBy("page_id").collect()] == expected
    assert len({e[2] for e in expected}) > 10


@pytest.mark.parametrize("operator", [
    exact_dedup.exact_copies, exact_dedup.without_copies, near_dedup.near_copies, near_dedup.without_near_copies,
    repeated_passages.without_repeated_passages, lambda _, docs: license_scan.license_notices(docs),
    lambda _, docs: language_id.with_known_language(docs.withColumn("lang", F.lit("en"))),
    lambda spark, docs: url_filter.judge_urls(spark, docs.toDF("page_id", "url"), spark.sql(url_filter.RULES)),
    lambda spark, docs: vector_search.nearest_vectors(
        spark, docs.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding")), F.lit(True)),
    lambda spark, docs: quotations.link_quotations(spark, docs.selectExpr("doc_id AS conv_id", "1 AS turn", "'a' AS role", "text"))])
def test_empty_tables(spark, operator):
    assert operator(spark, spark.createDataFrame([], DOCS)).collect() == []
