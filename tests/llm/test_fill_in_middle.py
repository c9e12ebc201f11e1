"""Moved middles against plain string slicing, and back."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from fxsales.llm.fill_in_middle import ExceptionIndex, document_middles, fill_in_middle, original_text
from pyspark.sql import functions as F

# made-up texts: characters of one to four bytes, marks, marks cut short
TEXTS = ["plain words only", "naïve café 🙂🙂 end", "日本語のテキスト", "", None, "with <P> inside", "ends in <", "<S", "P>", "é", "x" * 200_000 + "é",
         *(f"text {i} ü{'🙂' * i}" for i in range(60))]


def expected(doc_id, text, seed=1):
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    text = text or ""
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return text, "plain", n, None, None
    if h[3] % 100 < 20:
        return f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", "spm", n, a, b - a
    return f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "psm", n, a, b - a


def test_texts_equal_plain_slicing_and_round_trip(spark):
    rows = [(i, t, "other", 1) for i, t in enumerate(TEXTS)] + [(None, "no id", "x", 1), (3, "repeated", "x", 1), (3, "repeated", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    found = fill_in_middle(docs).withColumn("original", original_text(F.col("text"), F.col("form"))).collect()
    assert sorted(((r.doc_id, r.original, *r[1:6]) for r in found), key=repr) == sorted(
        ((i, t or "", *expected(i, t)) for i, t, *_ in rows), key=repr)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_real_documents_round_trip(spark, small_tables_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_tables_dir}/documents.parquet").collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = document_middles(spark, small_tables_dir).collect()
    assert len(found) == len(texts)
    for r in found:
        output, form, n, prefix, middle = expected(r.doc_id, texts[r.doc_id])
        assert tuple(r)[1:] == (n, form, prefix, middle, sha(output), sha(texts[r.doc_id] or ""))


@settings(deadline=None)
@given(st.text())
def test_index_converts_between_characters_and_bytes(text):
    index = ExceptionIndex(text.encode())
    for i in range(len(text) + 1):
        at = len(text[:i].encode())
        assert (index.byte_at(i), index.character_at(at)) == (at, i)
    owner = [i for i, c in enumerate(text) for _ in c.encode()]
    assert [index.character_at(b) for b in range(len(owner))] == owner
