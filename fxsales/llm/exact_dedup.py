"""Exact duplicates among documents, found by comparing lists of chunk identifiers.

Texts are cut into chunks at places that their content decides: a sentence end
before a letter of a fixed range. Each distinct chunk gets a 128-bit identifier,
and the distinct chunks are compared in full to make sure that no two share one.
A document is then its *recipe*, the ordered list of its chunks' identifiers.
Equal recipes mean equal texts, so only these short lists are grouped and
joined; a long text is moved once, in pieces, and chunks that repeat within a
task are merged before they are moved.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsales.llm.corpus import Workspace, ascii_lower, columns_but, documents, unused_name

CHUNK = r"(?s).{512,8191}?[.!?\n]\s*(?=[a-m])|.{1,8192}"
"""A chunk ends after a sentence end before one of a to m, or at 8,192 characters."""


def chunk_identifier(chunk: Column, seed: int) -> Column:
    """Two 64-bit hashes of a chunk under different seeds."""
    return F.struct(F.xxhash64(F.lit(2 * seed), chunk).alias("high"), F.xxhash64(F.lit(2 * seed + 1), chunk).alias("low"))


def exact_copies(spark: SparkSession, docs: DataFrame,
                 identifier: Callable[[Column, int], Column] = chunk_identifier) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): which document stays for its text.

    Texts are equal when identical after lower-casing A to Z. Of equal texts the
    row with the largest ``doc_id`` stays; among rows that also repeat that
    ``doc_id``, one stays. A null text counts as empty, and empty texts equal
    each other; a null ``doc_id`` ranks below all others. Other columns are not
    read. Returns ``doc_id, keep_id, group_size, kept, text_sha256, n_chunks``.
    """
    work = Workspace(spark, "exact-dedup")
    texts = docs.select("doc_id", ascii_lower(F.coalesce("text", F.lit(""))).alias("text"))
    chunks = F.regexp_extract_all("text", F.lit(CHUNK), F.lit(0))
    seed = 0
    while not _identifiers_verified(texts.select(F.explode(chunks).alias("chunk")), identifier, seed):
        seed += 1
    recipes = work.store(texts.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.sha2("text", 256).alias("text_sha256"),
        F.transform(chunks, lambda chunk: identifier(chunk, seed)).alias("recipe")), "recipes")
    repeated = work.store(
        recipes.groupBy("recipe").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("size"))
        .where("size > 1"), "repeated")
    return recipes.join(repeated, "recipe", "left").select(
        "doc_id",
        F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row") == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256", F.size("recipe").alias("n_chunks"))


def _identifiers_verified(chunks: DataFrame, identifier: Callable[[Column, int], Column], seed: int) -> bool:
    """Whether no two different chunks of the corpus share an identifier."""
    distinct = chunks.select(identifier(F.col("chunk"), seed).alias("id"), "chunk").distinct()
    return distinct.groupBy("id").count().where("count > 1").isEmpty()


def without_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns, that stay by :func:`exact_copies`."""
    name = unused_name(docs, "key")
    key = F.struct("doc_id", F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256))
    stay = exact_copies(spark, docs).where("kept").select(F.struct("doc_id", "text_sha256").alias(name))
    return docs.select("*", key.alias(name)).join(stay, name, "left_semi").dropDuplicates([name]).select(*columns_but(docs))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies among the documents of a folder of tables."""
    return exact_copies(spark, documents(spark, folder))
