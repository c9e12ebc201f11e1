"""Finding licence notices in documents by conditional compression.

A notice compresses to almost nothing when the compressor already knows its text.
Around each cue word lies a candidate block, long enough for the whole template it
is judged by. It is compressed alone and with the template as a raw dictionary;
what this saves, against what the template itself would save, picks the candidate
templates and ranks them. Only these are compared word by word, which finds where
the notice starts and ends, and tells apart notices that differ in a version or a
condition only.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxsales.llm.corpus import documents
from fxsales.llm.license_notices import NOTICES

CUE_TEXTS = ["license", "licence", "permission", "redistribut", "released under", "unencumbered"]
CUES = re.compile("|".join(CUE_TEXTS), re.IGNORECASE)
WORD = re.compile(r"\w+(?:[.\-/]\w+)*")
LEVEL = 9
LEAST_SAVING = 0.5
"""Templates that save less of a block than this share of their own size are not compared by words."""
LIKE_SAVING = 0.8
"""Of templates that save at least this share of what the best one saves, the wording decides."""

FOUND = "array<struct<line int, license string, reduction double, exact boolean, missing string, added string>>"


class Notice(NamedTuple):
    """Where a template fits a list of words, and how the wording differs."""

    first: int
    last: int
    missing: list[str]
    added: list[str]


class Template:
    """A notice that blocks of text are compared with."""

    def __init__(self, license: str, text: str, plain: zstandard.ZstdCompressor):
        self.license, self.plain = license, plain
        words = WORD.findall(text)
        self.words = [word.lower() for word in words]
        self.names = {word.lower() for word in words[1:] if word[0].isupper() or any(map(str.isdigit, word))}
        self.most_changes = (len(words) + 1) // 4
        self.reach = len(words) + self.most_changes
        dictionary = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False)
        self.most_saved = self.saved(text.encode())

    def saved(self, block: bytes, alone: int | None = None) -> int:
        """Bytes that knowing the template saves when ``block`` is compressed; ``alone`` is its size without."""
        return (alone or len(self.plain.compress(block))) - len(self.compressor.compress(block))

    def fit(self, words: list[str]) -> Notice | None:
        """The part of ``words`` that differs least from the template, if it differs in few words and in no name."""
        matches = SequenceMatcher(None, self.words, words, autojunk=False).get_matching_blocks()[:-1]
        best, gain, first, end = (0, 0, 0), 0, 0, 0
        for _, start, size in matches:
            gain -= start - end
            if gain <= 0:
                gain, first = 0, start
            gain, end = gain + size, start + size
            best = max(best, (gain, -first, end))
        first, last = -best[1], best[2]
        missing, added = [], []
        for kind, a, b, c, d in SequenceMatcher(None, self.words, words[first:last], autojunk=False).get_opcodes():
            if kind != "equal":
                missing += self.words[a:b]
                added += words[first + c:first + d]
        if len(missing) + len(added) <= self.most_changes and self.names <= set(words[first:last]):
            return Notice(first, last, missing, added)


def templates_of(notices: dict[str, list[str]]) -> list[Template]:
    plain = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
    return [Template(license, text, plain) for license, texts in notices.items() for text in texts]


def scan(text: str | None, templates: list[Template]) -> list[tuple]:
    """The notices of one text, by line: the template that fits best, its saving and the exact differences."""
    lowered = (text or "").lower()
    if not any(cue in lowered for cue in CUE_TEXTS):  # much faster than the pattern
        return []
    cues = [m.start() for m in CUES.finditer(text)]
    spans = [m.span() for m in WORD.finditer(text)]
    words = [text[start:end].lower() for start, end in spans]
    ends = [end for _, end in spans]
    lines = [0, *(m.end() for m in re.finditer("\n", text))]

    def block(first: int, last: int) -> bytes:
        return text[spans[first][0]:ends[last - 1]].encode("utf-8", "replace")

    found, free = [], 0
    for cue in (bisect_right(ends, start) for start in cues):
        if cue < free:
            continue
        ranked, alone = [], {}
        for template in templates:
            first, last = max(free, cue - template.reach + 1), min(cue + template.reach, len(words))
            around = block(first, last)
            alone[first, last] = alone.get((first, last)) or len(template.plain.compress(around))
            saved = template.saved(around, alone[first, last])
            if saved >= LEAST_SAVING * template.most_saved:
                ranked.append((saved, first, last, template))
        confirmed = []
        for saved, first, last, template in sorted(ranked, key=lambda r: -r[0]):
            if confirmed and saved < LIKE_SAVING * confirmed[0][0]:
                break
            notice = template.fit(words[first:last])
            if notice and first + notice.first <= cue < first + notice.last:
                confirmed.append((saved, first, template, notice))
        if confirmed:
            _, first, template, notice = min(confirmed, key=lambda c: len(c[3].missing) + len(c[3].added))
            start, free = first + notice.first, first + notice.last
            own = block(start, free)
            found.append((bisect_right(lines, spans[start][0]), template.license, template.saved(own) / len(template.plain.compress(own)),
                          not notice.missing and not notice.added, " ".join(notice.missing), " ".join(notice.added)))
    return found


def license_notices(docs: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the array ``notices`` of what was found.

    An entry has the line (from 1), the licence, the share by which its template
    reduced the compressed size, whether the wording is exact but for case,
    punctuation and line breaks, and the missing and added words. A block that
    differs from every template in more than a quarter of its words, or lacks a
    name or number of it, is none. Null and empty texts have no notices; rows and
    repeated rows are kept.
    """
    @F.pandas_udf(FOUND)
    def find(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        templates = templates_of(notices)
        for texts in frames:
            yield pd.Series([[dict(zip(("line", "license", "reduction", "exact", "missing", "added"), n))
                              for n in scan(text, templates)] for text in texts])

    return docs.select("doc_id", find("text").alias("notices"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document of a folder of tables."""
    return license_notices(documents(spark, folder))
