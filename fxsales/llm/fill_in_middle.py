"""Fill-in-the-middle texts: a document's middle is moved behind its prefix and suffix.

A model trained on such texts learns to fill gaps. The cuts are drawn in characters,
but a text is cut as UTF-8 bytes. An index of the exceptions converts between the two:
it holds only the characters of several bytes, with the bytes they have in excess.
Whatever lies between them is ASCII, where both counts advance alike, so a conversion
is one binary search and one addition, and an English text hardly needs any memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsales.llm.corpus import documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CHANGED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20


class ExceptionIndex:
    """The characters of several bytes in a UTF-8 text: where they are and how long."""

    def __init__(self, text: bytes):
        raw = np.frombuffer(text, dtype=np.uint8)
        self.starts = np.flatnonzero(raw >= 0xC0)
        first = raw[self.starts]
        self.excess = np.concatenate(([0], np.cumsum(1 + (first >= 0xE0) + (first >= 0xF0))))
        """Bytes in excess of one a character, before each exception and after the last."""
        self.characters = self.starts - self.excess[:-1]

    def byte_at(self, character: int) -> int:
        """The byte at which a character starts."""
        return int(character + self.excess[np.searchsorted(self.characters, character)])

    def character_at(self, byte: int) -> int:
        """The character that a byte belongs to."""
        earlier = int(np.searchsorted(self.starts, byte))
        if not earlier:
            return byte
        return int(max(byte - self.excess[earlier], self.characters[earlier - 1]))


def _numbers(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers of 32 bits that depend on the document's id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, changed_percent: int = CHANGED_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its text for training.

    Returns ``doc_id, text, form, n, prefix_chars, middle_chars``; ``n`` counts the
    original's characters. The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix
    first) or ``plain``, which leaves the text as it is: a share of all texts, empty
    ones, and those that hold one of the marks. A null text counts as empty, a null
    ``doc_id`` draws the cuts of an empty id, and repeated rows are cut alike. Other
    columns are not read. :func:`original_text` undoes the change.
    """
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    p, s, m = marks

    def rearranged(text: bytes, cuts: tuple[int, int], change: int, order: int) -> tuple:
        index = ExceptionIndex(text)
        n = index.character_at(len(text))
        if not text or change % 100 >= changed_percent or any(mark in text for mark in marks):
            return text, "plain", n, None, None
        start, end = sorted(cut % (n + 1) for cut in cuts)
        first, last = index.byte_at(start), index.byte_at(end)
        prefix, middle, suffix = text[:first], text[first:last], text[last:]
        if order % 100 < suffix_first_percent:
            return b"".join((s, suffix, p, prefix, m, middle)), "spm", n, start, end - start
        return b"".join((p, prefix, s, suffix, m, middle)), "psm", n, start, end - start

    @F.arrow_udf("text string, form string, n long, prefix_chars long, middle_chars long")
    def rearrange(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, *numbers in batches:
            rows = [rearranged(text.as_buffer().to_pybytes(), (a, b), change, order)
                    for text, a, b, change, order in zip(texts, *(x.to_pylist() for x in numbers))]
            text, form, *counts = zip(*rows) if rows else ([],) * 5
            yield pa.StructArray.from_arrays(
                [pa.array(text, pa.binary()).view(pa.string()), pa.array(form, pa.string()), *(pa.array(c, pa.int64()) for c in counts)],
                names=["text", "form", "n", "prefix_chars", "middle_chars"])

    changed = rearrange(F.coalesce("text", F.lit("")), *_numbers(F.col("doc_id"), seed))
    return docs.select("doc_id", changed.alias("changed")).select("doc_id", "changed.*")


def original_text(text: Column, form: Column) -> Column:
    """The document's text, put together again from its changed text and form."""
    def part(mark: str, *following: str) -> Column:
        found = F.substring_index(text, mark, -1)
        for other in following:
            found = F.substring_index(found, other, 1)
        return found

    return F.when(form == "plain", text).otherwise(
        F.concat(part(PREFIX, SUFFIX, MIDDLE), part(MIDDLE), part(SUFFIX, PREFIX, MIDDLE)))


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Checksums of the documents' texts with moved middles, and of the originals rebuilt from them."""
    changed = fill_in_middle(documents(spark, folder))
    return changed.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                          F.sha2(original_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
