"""From raw documents to tokens: the corpus stages in order, each stored before the next reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxsales.llm import exact_dedup, language_id, mixing, near_dedup, sentencepiece_tokens
from fxsales.llm.corpus import Workspace, documents
from fxsales.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language."""
    return language_id.with_known_language(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.without_copies(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.without_near_copies(spark, docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that well-written, badly written and toxic text reach their target shares."""
    labels = mixing.quality_domains(read_table(spark, sf_dir, "labels"))
    return mixing.mixed(spark, docs, labels, mixing.TARGETS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the remaining documents into token ids."""
    return sentencepiece_tokens.tokenize(docs, sentencepiece_tokens.read_model())


STAGES = [
    ("language ID", keep_known_languages),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources to target weights", mix_to_targets),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of a folder of tables."""
    work = Workspace(spark, "corpus-pipeline")
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = work.store(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
