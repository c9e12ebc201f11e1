"""Removing passages that occur earlier in a corpus, byte by byte.

Every string of ``LENGTH`` bytes that also starts earlier is to go. Strings are
handled in *runs*: neighbouring starts whose strings have the same anchor, the
least hash among their shorter substrings. Anchors depend on content only, so
copies of a passage fall into the same runs wherever they stand.

* Tasks sort the runs of a block of documents as suffixes, comparing them by
  prefix hashes, and check the bytes of those that come out equal.
* Across blocks, runs meet by their anchor. Where all runs of an anchor are equal,
  every run but the first goes. Where they differ, as at the ends of a copied
  passage, their strings are looked at one by one.

What a block has several times is sent on once, so a passage that very many
documents share does not gather in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxsales.llm.corpus import Workspace, documents
from fxsales.llm.suffix_order import HashedText, suffix_order

LENGTH = 100
ANCHOR = 32
"""Bytes of the substrings whose hashes choose anchors."""
BLOCK = 1 << 22
"""Bytes of text that a task sorts at a time; longer texts are cut, with an overlap."""

RUN = "key long, digest long, doc long, row long, start int, end int, copy boolean, mixed boolean"
STRING = "key long, digest int, doc long, row long, start int, copy boolean"


def _blocks(frames: Iterator[pd.DataFrame]) -> Iterator[list[tuple]]:
    """Pieces ``(doc, row, offset, bytes, ...)`` of bounded total size, in the order of the corpus."""
    pieces, size = [], 0
    for frame in frames:
        for doc, row, text, *rest in frame.itertuples(index=False, name=None):
            data = (text or "").encode("utf-8", "replace")
            for at in range(0, max(1, len(data) - LENGTH + 1), BLOCK):
                piece = data[at:at + BLOCK + LENGTH - 1]
                if size + len(piece) > BLOCK and pieces:
                    yield sorted(pieces, key=lambda p: p[:3])
                    pieces, size = [], 0
                pieces.append((doc, row, at, piece, *rest))
                size += len(piece)
    if pieces:
        yield sorted(pieces, key=lambda p: p[:3])


def _runs(text: HashedText, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of each run, and its anchor's hash; ``piece`` numbers each byte's document."""
    hashes = text.window_hashes(ANCHOR)
    places = np.uint64((1 << 24) - 1)
    least = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)
    span, width = LENGTH - ANCHOR + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[:width - span], least[span - width:])
    starts = np.flatnonzero(piece[:len(least)] == piece[LENGTH - 1:])
    anchors = (least[starts] & places).astype(np.int64)
    new = np.flatnonzero(np.concatenate(([True], (np.diff(anchors) != 0) | (np.diff(starts) != 1))))
    return starts[new], starts[np.append(new[1:], len(starts)) - 1], hashes[anchors[new]].view(np.int64)


def _equal_to_earlier(text: HashedText, data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which strings have an equal one before them, by suffix order and then by their bytes."""
    order = suffix_order(text, starts, lengths)
    a, b = order[:-1], order[1:]
    same = lengths[a] == lengths[b]
    same[same] = text.equal(starts[a[same]], starts[b[same]], lengths[a[same]])
    found = np.zeros(len(starts), dtype=bool)
    for x, y in zip(a[same].tolist(), b[same].tolist()):
        found[y] = data[starts[x]:starts[x] + lengths[x]] == data[starts[y]:starts[y] + lengths[y]]
    return found


def _join(pieces: list[tuple]) -> tuple[bytes, HashedText, np.ndarray, np.ndarray]:
    data = b"".join(p[3] for p in pieces)
    sizes = np.array([len(p[3]) for p in pieces])
    return data, HashedText(np.frombuffer(data, dtype=np.uint8)), np.repeat(np.arange(len(pieces)), sizes), np.cumsum(sizes) - sizes


def _digests(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), ends.tolist())],
                    dtype=np.uint64).view(np.int64)


def _rows(pieces: list[tuple], piece: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray,
          **columns: np.ndarray) -> pd.DataFrame:
    """Places in a block as places in documents."""
    at = piece[starts]
    shift = np.array([p[2] for p in pieces])[at] - offsets[at]
    return pd.DataFrame({"doc": np.array([p[0] for p in pieces])[at], "row": np.array([p[1] for p in pieces])[at],
                         "start": starts + shift, "end": ends + shift, **columns})


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _find_runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pieces in _blocks(frames):
        data, text, piece, offsets = _join(pieces)
        if len(data) < LENGTH or not (piece[:1 - LENGTH] == piece[LENGTH - 1:]).any():
            continue
        first, last, anchor = _runs(text, piece)
        ends = last + LENGTH
        copy = _equal_to_earlier(text, data, first, ends - first)
        # an anchor with several different runs here is known to be mixed; two of them tell other blocks
        own = pd.Series(anchor).where(~copy)
        mixed = (own.groupby(own).transform("size") > 1).to_numpy()
        spare = copy | (own.groupby(own).cumcount() > 1).to_numpy()
        rows = _rows(pieces, piece, offsets, first, ends, digest=_digests(data, first, ends), copy=copy,
                     mixed=mixed & ~copy, key=np.where(spare, anchor + first, anchor))
        # copies that follow each other become one row
        region = (~copy | np.concatenate(([True], ~copy[:-1] | (first[1:] > ends[:-1]) | (np.diff(piece[first]) != 0)))).cumsum()
        rows["end"] = rows["end"].groupby(region).transform("max")
        yield rows[~pd.Series(region).duplicated()][_names(RUN)]


def _find_strings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every string of the mixed runs of a document, with two hashes; ``copy`` if it is in the block before."""
    for pieces in _blocks(frames):
        data, text, piece, offsets = _join(pieces)
        found = [np.empty(0, dtype=np.int64)]
        for (_, _, at, held, runs), offset in zip(pieces, offsets):
            for run in runs:
                low, high = max(run["start"], at), min(run["end"], at + len(held)) - LENGTH
                found.append(np.arange(low, high + 1) - at + offset)
        starts = np.unique(np.concatenate(found))
        if len(starts):
            key, digest = text.window_hashes(LENGTH)[starts].view(np.int64), _digests(data, starts, starts + LENGTH).astype(np.int32)
            copy = pd.DataFrame({"key": key, "digest": digest}).duplicated().to_numpy()
            yield _rows(pieces, piece, offsets, starts, starts + LENGTH, digest=digest, copy=copy,
                        key=np.where(copy, key + starts, key))[_names(STRING)]


def _cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(texts, spans):
        data = (text or "").encode("utf-8", "replace")
        kept, at, removed, count = [], 0, 0, 0
        end = -1
        for span in sorted((s["start"], s["end"]) for s in found) if found is not None else ():
            if span[0] > end:
                kept.append(data[max(at, end):span[0]])
                count += 1
                removed += span[1] - span[0]
            else:
                removed += max(0, span[1] - end)
            end = max(end, span[1])
        kept.append(data[max(0, end):])
        rest = b"".join(kept)
        rows.append((len(data), removed, count, hashlib.sha256(rest).hexdigest(), rest))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def without_repeated_passages(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): what is left of its text, as UTF-8 bytes.

    Each byte goes that is covered by a string of :data:`LENGTH` bytes which also
    starts earlier: in a document of smaller ``doc_id``, or earlier in the same
    one. Strings never cross documents and are judged on the input. Returns
    ``doc_id, n_bytes, n_removed, n_spans`` (removed runs), ``kept_sha256`` and
    ``kept``. A null text is empty; a null ``doc_id`` comes before all others;
    rows that repeat a ``doc_id`` count as one after the other. Other columns are
    not read.
    """
    work = Workspace(spark, "repeated-passages")
    texts = docs.select(F.coalesce("doc_id", F.lit(-1 << 63)).alias("doc"), F.lit(0).cast("long").alias("row"), "text")
    if not texts.groupBy("doc").count().where("count > 1").isEmpty():
        texts = work.store(texts.withColumn("row", F.monotonically_increasing_id()), "numbered")

    by_key = Window.partitionBy("key")
    first = F.row_number().over(Window.partitionBy("key", "digest").orderBy("doc", "row", "start")) == 1
    runs = (texts.mapInPandas(_find_runs, RUN)
            .withColumn("copy", F.col("copy") | ~first)
            .withColumn("mixed", F.col("mixed") | (F.min("digest").over(by_key) != F.max("digest").over(by_key)))
            .where("copy OR mixed").select("doc", "row", "start", "end", "copy"))
    runs = work.store(runs, "runs")
    work.free_shuffles()
    mixed = runs.where("NOT copy").groupBy("doc", "row").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    strings = (texts.join(mixed, ["doc", "row"]).select("doc", "row", "text", "runs").mapInPandas(_find_strings, STRING)
               .withColumn("copy", F.col("copy") | ~first).where("copy"))
    strings = work.store(strings.select("doc", "row", "start", (F.col("start") + LENGTH).alias("end")), "strings")
    work.free_shuffles()
    spans = (runs.where("copy").select("doc", "row", "start", "end").union(strings)
             .groupBy("doc", "row").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    cut = F.pandas_udf(_cut, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return (texts.join(spans, ["doc", "row"], "left").select("doc", cut("text", "spans").alias("cut"))
            .select(F.when(F.col("doc") != -1 << 63, F.col("doc")).alias("doc_id"), "cut.*"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What repeats in the documents of a folder of tables, without the remaining text itself."""
    return without_repeated_passages(spark, documents(spark, folder)).drop("kept")
