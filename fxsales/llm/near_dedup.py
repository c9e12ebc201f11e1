"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are linked when they differ in few bits. Comparing all of them is
out of the question, so each is cut into two halves: if two fingerprints differ
in at most three bits, one pair of halves differs in at most one. Every
fingerprint is stored in a table per half, and the Hamming ball of radius one
around each half is looked up there; what is found is confirmed by the distance
of the whole fingerprints. Of two halves that differ in one bit only the one
without that bit looks up the other, so each pair is met from one side.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsales.llm.components import connected_components
from fxsales.llm.corpus import Workspace, columns_but, documents, unused_name

SHINGLE_WORDS = 3
MAX_BITS = 3
_SHINGLES = 1 << 16  # shingles whose bits are counted at a time


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 if it has no word.

    A to Z are lower-cased, words are what stands between ASCII white space, and
    a text of fewer words is one shingle. A bit is set if it is set in more than
    half of the shingles' hashes.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), dtype="<u8",
                         count=len(words) - shingle_words + 1)
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _SHINGLES):
        part = hashes[at:at + _SHINGLES]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def _fingerprint(text: Column, shingle_words: int) -> Column:
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return fingerprints(text)


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a, b`` of the distinct ``fingerprint`` values that differ in ``max_bits`` (up to 3) or fewer bits."""
    halves = F.array(F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(0xFFFFFFFF))
    table = fingerprints.select("fingerprint", F.posexplode(halves).alias("half", "value"))
    clear = F.filter(F.transform(F.sequence(F.lit(0), F.lit(31)),
                                 lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i)),
                     lambda bit: F.col("value").bitwiseAND(bit) == 0)
    ball = F.concat(F.array("value"), F.transform(clear, lambda bit: F.col("value").bitwiseOR(bit)))
    probes = table.select(F.col("fingerprint").alias("a"), "half", F.col("value").alias("own"), F.explode(ball).alias("value"))
    found = probes.join(table.withColumnRenamed("fingerprint", "b"), ["half", "value"])
    return found.where((F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
                       & ((F.col("own") != F.col("value")) | (F.col("a") < F.col("b")))).select("a", "b")


def _grouped(work: Workspace, rows: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint``, ``first`` (its smallest ``doc_id``) and ``component`` (the same number for all that are linked)."""
    distinct = work.store(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    links = work.store(linked_fingerprints(distinct.select("fingerprint"), max_bits), "links")
    groups = connected_components(work, links)
    return distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))


def near_copies(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): its fingerprint and its group of near copies.

    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the
    smallest ``doc_id`` that can be reached over links. Documents of one
    fingerprint are linked, those without a word too (their fingerprint is 0; a
    null text has none). Repeated rows stay; a null ``doc_id`` never names a
    group unless it has no other. Other columns are not read.
    """
    work = Workspace(spark, "near-dedup")
    prints = work.store(docs.select("doc_id", _fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "prints")
    labelled = _grouped(work, prints, max_bits)
    names = work.store(labelled.groupBy("component").agg(F.min("first").alias("component_id")), "names")
    named = work.store(labelled.join(names, "component").select("fingerprint", "component_id"), "named")
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_near_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near copies: the one with the smallest ``doc_id``.

    A null ``doc_id`` stays only if its group has no other. Rows are told apart by
    ``doc_id`` and text, so ids that are null or repeat lose no other text.
    """
    work = Workspace(spark, "near-dedup")
    key = F.struct("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    prints = work.store(docs.select(key.alias("_key"), _fingerprint(F.col("text"), SHINGLE_WORDS).alias("fingerprint")), "prints")
    groups = _grouped(work, prints.select("_key.doc_id", "fingerprint"), MAX_BITS).select("fingerprint", "component")
    stay = (prints.join(groups, "fingerprint").groupBy("component")
            .agg(F.min(F.struct(F.col("_key.doc_id").isNull().alias("unnamed"), "_key")).alias("first")).select("first._key"))
    name = unused_name(docs, "key")
    stay = work.store(stay, "stay").toDF(name)
    return docs.select("*", key.alias(name)).join(stay, name, "left_semi").dropDuplicates([name]).select(*columns_but(docs))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among the documents of a folder of tables."""
    return near_copies(spark, documents(spark, folder))
