"""Mixing documents so that domains get target shares of the tokens.

A document can belong to several domains to a degree. A naive Bayes classifier
learns the domains from a labelled table: which words, known by their 64-bit hashes,
are clearly more or less frequent in a domain's documents. It gives every
document a posterior over the domains. Then each document gets a nonnegative
rate, the number of times it should be used, such that the expected tokens per
domain, summed over rate x tokens x posterior, match the targets. This is a least
squares problem with one unknown per document, solved by projected gradient
descent. A step only needs the domains' totals, so a document's rate follows from
the short list of past gradients and is never stored between steps.
"""

from __future__ import annotations

from functools import reduce
from math import log
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsales.llm.corpus import Workspace, columns_but, documents
from fxsales.sources.tables import read_table

LABELLED_ROWS = 20_000
"""The classifier learns from at most this many labelled documents, picked by a hash of their id."""
WORDS_PER_DOMAIN = 32
"""Only the words that tell most about a domain count; further ones mostly repeat what these say."""
STEPS = 100
TOLERANCE = 2e-4
"""Descent ends when a step moves no domain's tokens by more than this share of all tokens."""

TARGETS = {"sound": 0.92, "poor": 0.08, "toxic": 0.0}
"""Shares of tokens of well-written, badly written and toxic documents in the mix."""


def _words(text: Column) -> Column:
    """Runs of letters, lower-cased, and runs of other visible characters."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+|[^\p{L}\s]+"), F.lit(0))


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _numbers(values: list, kind: str = "double") -> Column:
    """A list of numbers as one constant."""
    return F.filter(F.split(F.lit(",".join(map(repr, values))), ","), lambda v: v != "").cast(f"array<{kind}>")


def fit_domains(work: Workspace, docs: DataFrame, labels: DataFrame,
                domains: list[str]) -> tuple[list[float], dict[int, list[float]]]:
    """Per domain the log score of a text without any word, and what each telling word adds to it, by its hash.

    ``labels`` has ``doc_id`` and ``domain``; rows with a null or another domain
    are ignored. Words are counted and ranked by Spark, so what is collected has a
    fixed size: the most telling words of each domain.
    """
    sample = (labels.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min("domain").alias("domain"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS))
    words = F.array_distinct(_hashes(_words(F.col("text"))))
    seen = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # a null stands for the document itself
            .select("domain", F.explode(F.concat(F.array(F.lit(None).cast("long")), words)).alias("word")))
    names = [f"n{k}" for k in range(len(domains))]
    counts = work.store(seen.groupBy("word").agg(
        *(F.count_if(F.col("domain") == d).alias(n) for d, n in zip(domains, names))), "words")
    sizes = counts.where("word IS NULL").first()
    size = [sizes[n] if sizes else 0 for n in names]
    total = max(1, sum(size))
    priors = [log((n + 0.5) / (total + 1)) for n in size]
    ratios: dict[int, list[float]] = {}
    everywhere = reduce(add, map(F.col, names))
    for k, name in enumerate(names):
        expected = everywhere * size[k] / total
        surprise = F.abs(F.col(name) - expected) / F.sqrt(expected + 1)
        for row in counts.where("word IS NOT NULL").orderBy(surprise.desc(), "word").limit(WORDS_PER_DOMAIN).collect():
            here = (row[name] + 0.5) / (size[k] + 1)
            anywhere = (sum(row[n] for n in names) + 0.5) / (total + 1)
            absent = log((1 - here) / (1 - anywhere))
            priors[k] += absent
            ratios.setdefault(row["word"], [0.0] * len(domains))[k] = log(here / anywhere) - absent
    return priors, ratios


def posteriors(docs: DataFrame, priors: list[float], ratios: dict[int, list[float]]) -> DataFrame:
    """``doc_id``, ``tokens`` (its number of words) and ``posterior``, an array in the order of the domains."""
    telling = _numbers(list(ratios), "bigint")
    words = docs.select("doc_id", _words(F.col("text")).alias("words")).select(
        "doc_id", F.size("words").cast("long").alias("tokens"),
        F.transform(F.array_intersect(_hashes(F.col("words")), telling),
                    lambda word: F.array_position(telling, word).cast("int") - 1).alias("places"))

    def score(k: int) -> Column:
        by_place = _numbers([r[k] for r in ratios.values()])
        return F.aggregate("places", F.lit(priors[k]), lambda total, place: total + F.get(by_place, place))

    names = [f"s{k}" for k in range(len(priors))]
    scores = words.select("doc_id", "tokens", *(score(k).alias(n) for k, n in enumerate(names)))
    top = F.greatest(*names) if len(names) > 1 else F.col(names[0])
    scores = scores.select("doc_id", "tokens", *(F.exp(F.col(n) - top).alias(n) for n in names))
    return scores.select("doc_id", "tokens", F.array(*(F.col(n) / reduce(add, map(F.col, names)) for n in names)).alias("posterior"))


def _rate(gradients: list[list[float]]) -> Column:
    """A document's rate after descending along ``gradients``, from 1 and never below 0."""
    if not gradients:
        return F.lit(1.0)
    steps = F.expr(f"array({', '.join('array(' + ', '.join(f'{x!r}D' for x in g) + ')' for g in gradients)})")
    return F.aggregate(steps, F.lit(1.0), lambda rate, gradient: F.greatest(F.lit(0.0), rate - reduce(add, (
        F.col("posterior")[k] * gradient[k] for k in range(len(gradients[0]))))))


def fit_rates(members: DataFrame, targets: list[float]) -> list[list[float]]:
    """The gradients whose descent gives rates that bring the domains to their ``targets``.

    ``members`` has ``tokens`` and ``posterior``. The tokens to reach are as many
    as leave the domain with the largest target at its present amount. A domain's
    error counts in inverse proportion to its present tokens, which makes a step
    of length one safe and few steps enough. Ends when the errors stop changing.
    """
    domains = range(len(targets))

    def totals(gradients: list[list[float]]) -> list[float]:
        row = members.agg(*(F.sum(_rate(gradients) * F.col("tokens") * F.col("posterior")[k]) for k in domains)).first()
        return [x or 0.0 for x in row]

    present = totals([])
    main = max(domains, key=lambda k: targets[k])
    wanted = [present[main] * t / targets[main] for t in targets]
    gradients: list[list[float]] = []
    now = present
    while sum(present) and len(gradients) < STEPS:
        gradients.append([(now[k] - wanted[k]) / present[k] if present[k] else 0.0 for k in domains])
        before, now = now, totals(gradients)
        if max(abs(a - b) for a, b in zip(before, now)) <= TOLERANCE * sum(wanted):
            break
    return gradients


def mixing_rates(spark: SparkSession, docs: DataFrame, labels: DataFrame, targets: dict[str, float],
                 key: Column | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, tokens, posterior`` (a map by domain) and ``rate``.

    ``labels`` (``doc_id``, ``domain``) need not cover all documents; without any
    label all domains are equally likely. A null text counts as empty: it has no
    tokens, and its posterior is the domains' prior. Repeated rows get the same
    rate; other columns are not read. With ``key`` the rows are named by it
    instead of their ``doc_id``.
    """
    names = list(targets)
    work = Workspace(spark, "mixing")
    named = docs if key is None else docs.select(key.alias("doc_id"), "text")
    members = work.store(posteriors(named, *fit_domains(work, docs, labels, names)), "posteriors")
    alike = work.store(members.groupBy("posterior").agg(F.sum("tokens").alias("tokens")), "alike")
    gradients = fit_rates(alike, [targets[n] for n in names])
    return members.withColumn("rate", _rate(gradients)).select(
        "doc_id", "tokens", F.map_from_arrays(F.array(*map(F.lit, names)), "posterior").alias("posterior"), "rate")


def quality_domains(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: toxic, else sound or poor by its quality."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "sound")
                         .when(F.col("quality") == 0, "poor").alias("domain"))


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rates that bring a folder's documents to :data:`TARGETS`."""
    return mixing_rates(spark, documents(spark, folder), quality_domains(read_table(spark, folder, "labels")), TARGETS)


def mixed(spark: SparkSession, docs: DataFrame, labels: DataFrame, targets: dict[str, float]) -> DataFrame:
    """The rows of ``docs``, each as often as its rate says.

    A rate of 2.3 gives two rows, and a third if 0.3 exceeds a number between 0
    and 1 that depends on the row's ``doc_id`` and text alone. Of rows that repeat
    both, all get the same number.
    """
    key = F.struct("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    draw = F.pmod(F.xxhash64(F.lit("draw"), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    times = (mixing_rates(spark, docs, labels, targets, key)
             .select(F.col("doc_id").alias("key"), F.ceil(F.col("rate") - draw).cast("int").alias("times"))
             .where("times > 0").dropDuplicates(["key"]))
    rows = docs.select(F.struct(*columns_but(docs)).alias("document"), key.alias("key"))
    return rows.join(times, "key").select("document", F.explode(F.array_repeat(F.lit(0), F.col("times")))).select("document.*")
