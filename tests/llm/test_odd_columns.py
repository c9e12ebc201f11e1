"""Corpus stages keep all columns of their input, whatever these are called, and take empty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fxsales.llm import exact_dedup, language_id, mixing, near_dedup, sentencepiece_tokens

NAMES = ["doc_id", "text", "lang", "score", "lang_pred", "Key", "key_", "found", "times", "document", "tokens", "Token_ids", "a.b"]


@pytest.fixture(scope="module")
def docs(spark):
    # made-up texts; the other columns have names that the stages might use themselves
    texts = ["the cat sat on the mat " * 9, "le chat est sur la table " * 9, "the dog ran in the park " * 9, "12 34"]
    return spark.createDataFrame([(i, t, ["en", "fr", None, None][i], *(f"{n}{i}" for n in NAMES[3:])) for i, t in enumerate(texts)],
                                 ["doc_id", "text", "lang", *NAMES[3:]])


def stages(spark):
    labels = spark.createDataFrame([(0, "good"), (1, "good"), (2, "bad")], "doc_id long, domain string")
    return {"language": language_id.with_known_language, "exact": lambda d: exact_dedup.without_copies(spark, d),
            "near": lambda d: near_dedup.without_near_copies(spark, d), "mix": lambda d: mixing.mixed(spark, d, labels, {"good": 1.0, "bad": 0.0})}


@pytest.mark.parametrize("name", ["language", "exact", "near", "mix"])
def test_stages_keep_clashing_columns(spark, docs, name):
    stage = stages(spark)[name]
    kept = stage(docs)
    assert kept.columns == docs.columns
    before = {r.doc_id: tuple(r) for r in docs.collect()}
    rows = kept.collect()
    assert rows and all(tuple(r)[3:] == before[r.doc_id][3:] and r.text == before[r.doc_id][1] for r in rows)
    if name == "language":
        assert {r.doc_id: r.lang for r in rows} == {0: "en", 1: "fr", 2: "en"}
    assert stage(docs.limit(0)).count() == 0


def test_tokens_replace_columns_of_their_names_and_decode(spark, docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    model = sentencepiece_tokens.read_model()
    found = sentencepiece_tokens.tokenize(docs, model)
    others = [n for n in NAMES if n not in ("text", "Token_ids")]
    assert found.columns == [*others, "token_ids", "n_tokens", "agrees", "round_trip"]
    again = sentencepiece_tokens.detokenize(found, model).select("doc_id", "text")
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in docs.select("doc_id", "text").collect()}
    assert sentencepiece_tokens.tokenize(docs.where(F.lit(False)), model).count() == 0


def test_token_ids_equal_the_reference_library():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    model = sentencepiece_tokens.read_model()
    encoder = sentencepiece_tokens._Encoder(sentencepiece_tokens.rebuild(model).to_str(), model, 1)
    texts = ["", " ", "a ", "  a  b  ", "é\n\n x\t", "🙂🙂 ", "a▁ b ▁", "the cat, the cat", "<s> </s>", "　x y", "x" * 5000]
    found = encoder.encode(texts).to_pylist()
    assert [f["token_ids"] for f in found] == encoder.reference.encode(texts) and all(f["agrees"] for f in found)
    assert [f["n_tokens"] for f in found] == [len(f["token_ids"]) for f in found]
    assert [f["round_trip"] for f in found] == ["▁" not in t for t in texts]


def test_words_are_encoded_in_lines_and_a_difference_marks_its_texts_only():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    model = sentencepiece_tokens.read_model()
    encoder = sentencepiece_tokens._Encoder(sentencepiece_tokens.rebuild(model).to_str(), model, 1)
    library, given = encoder.reference, []

    class Differing:
        """The reference library, made to give other ids for texts with one made-up word."""
        piece_to_id = library.piece_to_id

        def encode(self, texts, **options):
            given.extend(texts)
            return [[0] if "w77x" in t else ids for t, ids in zip(texts, library.encode(texts, **options))]

    encoder.reference = Differing()
    texts = [f"w{i}x and  w{i + 1}x" for i in range(1000)]
    found = encoder.encode(texts).to_pylist()
    assert [f["token_ids"] for f in found] == library.encode(texts) and all(f["round_trip"] for f in found)
    assert [i for i, f in enumerate(found) if not f["agrees"]] == [76, 77]
    assert encoder.differing == {" w77x", "  w77x", "w77x"} & encoder.known.keys()
    assert len(given) < 1200
