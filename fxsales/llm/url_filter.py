"""Filtering URLs by a list of hosts and path prefixes.

A listed entry such as ``example.org/en/`` fits the host, its subdomains and
every path that starts with the entry's path. A URL is therefore looked up under
each *form* an entry could have: every parent domain of its host with every
listed length of its path. Most forms are on no list. A blocked Bloom filter of
the listed entries (every entry sets bits in one 256-bit block) lets possible
hits through, and an exact hash join with the list removes the false ones.

The filter has a fixed number of blocks, so it is broadcast whatever the length
of the list; a longer list only lets more false hits through to the exact join.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsales.llm.corpus import Workspace, ascii_lower
from fxsales.sources.tables import read_table

FILTER_BLOCKS = 1 << 16
"""Blocks of 256 bits, 2 MB in all: about one false hit in 500 forms at a million entries."""

LANES = 4

RULES = """SELECT * FROM VALUES
    ('org', '/', 'allow'),
    ('example.org', '/es/', 'block'),
    ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'),
    ('com', '/de/', 'block') AS rules(host, path, verdict)"""
"""The list that the job below applies."""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A to Z lower-cased; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(form: Column) -> Column:
    return F.pmod(F.xxhash64(form), F.lit(FILTER_BLOCKS))


def _lane_mask(form: Column, lane: int) -> Column:
    """The two bits of a 64-bit lane that stand for an entry."""
    h = F.xxhash64(F.lit(lane), form)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, at).bitwiseAND(63).cast("int"))
            for at in (0, 6)]
    return bits[0].bitwiseOR(bits[1])


def bloom_blocks(forms: DataFrame) -> DataFrame:
    """The filter's non-empty blocks for a column ``form``: ``block, lane0 .. lane3``."""
    return forms.groupBy(_block(F.col("form")).alias("block")).agg(
        *(F.bit_or(_lane_mask(F.col("form"), i)).alias(f"lane{i}") for i in range(LANES)))


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """One row per row of ``pages`` (``page_id``, ``url``): the longest listed entry that fits, and its verdict.

    ``rules`` has ``host``, ``path`` and ``verdict``. Length counts host and path
    together; of equally long entries the one with the longer host wins, and an
    entry listed twice has its alphabetically last verdict. Entries with a null
    are ignored. URLs that no entry fits get ``otherwise``; a null URL or one
    without ``://`` has an empty host and path and fits nothing. Repeated rows
    are judged alike, and other columns are not read.
    """
    work = Workspace(spark, "url-filter")
    listed = work.store(
        rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL")
        .groupBy(ascii_lower(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"))
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("form", F.concat("rule_host", F.lit(" "), "rule_path")), "listed")
    lengths = [r[0] for r in listed.select(F.length("rule_path")).distinct().collect()]
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.array_distinct(F.transform(F.array(*map(F.lit, sorted(lengths))).cast("array<int>"),
                                            lambda n: F.substring("path", F.lit(1), n)))
    distinct = urls.select("host", "path").distinct()
    forms = (distinct.withColumn("domain", F.explode(domains)).withColumn("prefix", F.explode(prefixes))
             .withColumn("form", F.concat("domain", F.lit(" "), "prefix")).withColumn("block", _block(F.col("form"))))
    masks = [_lane_mask(F.col("form"), i) for i in range(LANES)]
    possible = (forms.join(F.broadcast(bloom_blocks(listed)), "block")
                .where(reduce(and_, (F.col(f"lane{i}").bitwiseAND(m) == m for i, m in enumerate(masks)))))
    fits = possible.select("host", "path", "form").join(listed, "form").groupBy("host", "path").agg(
        F.max(F.struct(F.length("form").alias("length"), F.length("rule_host").alias("host_length"),
                       F.concat("rule_host", "rule_path").alias("rule"), "verdict")).alias("best"))
    return urls.join(work.store(fits, "fits"), ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's URL by :data:`RULES`."""
    return judge_urls(spark, read_table(spark, folder, "pages"), spark.sql(RULES))
