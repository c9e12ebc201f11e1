"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A letter trigram's vector is the
product of its letters' vectors, rotated by two, one and no places, so that order
counts. A text's profile is the sum of its trigrams' vectors, a language's
prototype the sum over its labelled texts, and a text gets the language whose
prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsales.llm.corpus import columns_but, documents, unused_name

DIMENSIONS = 512
UNDETERMINED = "und"
_SLICE = 1 << 20  # characters profiled at a time
_GAP = 0  # stands for whatever is between two words


class _Bundler:
    """Adds up trigram vectors; keeps the vectors met so far, up to a bound."""

    KEPT = 1 << 15

    def __init__(self) -> None:
        self.is_letter = np.array([chr(c).isalpha() for c in range(0x110000)])
        self.letters: dict[int, np.ndarray] = {}
        self.vectors = np.empty((1 << 12, DIMENSIONS), dtype=np.float32)
        self._forget()

    def trigrams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The distinct trigrams of a text's lower-case letters, packed into integers, and their counts.

        Each run of other characters, and each end of the text, counts as one gap.
        """
        codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
        codes = np.where(self.is_letter[codes], codes, _GAP).astype(np.int64)
        codes = codes[np.concatenate(([True], (codes[1:] != _GAP) | (codes[:-1] != _GAP)))]
        return np.unique((codes[:-2] << 42) | (codes[1:-1] << 21) | codes[2:], return_counts=True)

    def _letter(self, code: int) -> np.ndarray:
        """The vector of a character, the same in every task."""
        if code not in self.letters:
            bits = np.random.Generator(np.random.PCG64(code)).integers(0, 2, DIMENSIONS, dtype=np.int8)
            self.letters[code] = 2 * bits - 1
        return self.letters[code]

    def _trigram(self, packed: int) -> np.ndarray:
        letter = (1 << 21) - 1
        return (np.roll(self._letter(packed >> 42), 2) * np.roll(self._letter(packed >> 21 & letter), 1)
                * self._letter(packed & letter))

    def _forget(self) -> None:
        self.packed = np.empty(0, dtype=np.int64)  # sorted
        self.rows = np.empty(0, dtype=np.int64)  # their places in ``vectors``

    def bundle(self, packed: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The sum of the trigrams' vectors, each as often as it occurs."""
        total = np.zeros(DIMENSIONS, dtype=np.float32)
        for at in range(0, len(packed), self.KEPT // 4):
            places = self._places(packed[at:at + self.KEPT // 4])
            total += counts[at:at + self.KEPT // 4].astype(np.float32) @ self.vectors[places]
        return total

    def _places(self, packed: np.ndarray) -> np.ndarray:
        new = packed[~np.isin(packed, self.packed, assume_unique=True)] if len(self.packed) else packed
        if len(new):
            if len(self.packed) + len(new) > self.KEPT:
                self._forget()
                new = packed
            used = len(self.packed)
            while used + len(new) > len(self.vectors):
                self.vectors = np.concatenate((self.vectors, np.empty_like(self.vectors)))
            for i, p in enumerate(new.tolist()):
                self.vectors[used + i] = self._trigram(p)
            at = np.searchsorted(self.packed, new)
            self.packed = np.insert(self.packed, at, new)
            self.rows = np.insert(self.rows, at, np.arange(used, used + len(new)))
        return self.rows[np.searchsorted(self.packed, packed)]

    def profile(self, text: str) -> np.ndarray | None:
        """The profile of a text, or None if it has no letter."""
        total = None
        for at in range(0, len(text), _SLICE):
            packed, counts = self.trigrams(text[at:at + _SLICE])
            if len(packed):
                total = self.bundle(packed, counts) + (0 if total is None else total)
        return total


def fit_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """The unit prototype of each language in ``labelled`` (``text``, ``lang``).

    Reads every labelled row. Each task adds up its texts' profiles by language,
    so what reaches the driver is one vector per language. Rows with a null
    language, or with no letter in their text, teach nothing.
    """
    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bundler, sums, waiting = _Bundler(), {}, {}

        def settle(lang: str) -> None:
            packed, counts = (np.concatenate(x) for x in zip(*waiting.pop(lang)))
            packed, place = np.unique(packed, return_inverse=True)
            sums[lang] = sums.get(lang, 0) + bundler.bundle(packed, np.bincount(place, counts)).astype(np.float64)

        for frame in frames:
            for text, lang in zip(frame["text"], frame["lang"]):
                for at in range(0, len(text), _SLICE):
                    waiting.setdefault(lang, []).append(bundler.trigrams(text[at:at + _SLICE]))
                if len(waiting.get(lang, ())) >= 1000:
                    settle(lang)
        for lang in list(waiting):
            settle(lang)
        for lang, vector in sums.items():
            if np.any(vector):
                yield pd.DataFrame({"lang": lang, "place": np.arange(DIMENSIONS), "value": vector})

    sums = (labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
            .mapInPandas(add_up, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "value"))),
                                             lambda x: x["value"]).alias("vector")))
    prototypes = {}
    for row in sums.orderBy("lang").collect():
        vector = np.array(row["vector"])
        prototypes[row["lang"]] = (vector / max(np.linalg.norm(vector), 1e-12)).astype(np.float32)
    return prototypes


def predict_language(texts: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``texts`` with the column ``text`` replaced by ``lang_pred`` and ``score``.

    ``score`` is the cosine with the chosen prototype, at least 0; equal cosines
    go to the alphabetically first language. A null text, one without letters,
    or an empty set of prototypes gives ``und`` with score 0. Whole texts count,
    in slices of a bounded size. Columns that are already called ``lang_pred`` or
    ``score`` are replaced.
    """
    names = sorted(prototypes)
    matrix = np.stack([prototypes[n] for n in names]) if names else np.zeros((1, DIMENSIONS), dtype=np.float32)

    @F.pandas_udf("lang_pred string, score double")
    def predict(frames: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bundler = _Bundler()
        for texts in frames:
            found = []
            for text in texts:
                vector = bundler.profile(text) if text and names else None
                if vector is None:
                    found.append((UNDETERMINED, 0.0))
                    continue
                cosines = matrix @ vector / max(float(np.linalg.norm(vector)), 1e-12)
                best = int(np.argmax(cosines))
                found.append((names[best], min(1.0, max(0.0, float(cosines[best])))))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    others, found = columns_but(texts, "text", "lang_pred", "score"), unused_name(texts, "found")
    return texts.select(*others, predict("text").alias(found)).select(*others, f"{found}.*")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by the checksum of its id; never for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Learn from three quarters of the labelled documents and predict the language of all."""
    docs = documents(spark, folder)
    prototypes = fit_prototypes(docs.where(~held_out(F.col("doc_id"))))
    return predict_language(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), prototypes)


def with_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in some language; a missing ``lang`` is filled in.

    The prototypes come from the labelled rows of ``docs`` itself. Rows judged
    ``und`` go; without any labelled row nothing can be judged and all rows stay.
    """
    prototypes = fit_prototypes(docs)
    if not prototypes:
        return docs
    judged = predict_language(docs.select(F.struct(*columns_but(docs)).alias("document"), "text"), prototypes)
    known = judged.where(F.col("lang_pred") != UNDETERMINED).select("document.*", F.col("lang_pred").alias(unused_name(docs, "found")))
    lang = F.coalesce("lang", known.columns[-1])
    return known.withColumn("lang", lang).select(*columns_but(docs))
