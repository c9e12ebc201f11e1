"""SentencePiece tokenization on the ``tokenizers`` library.

The model file is parsed and rebuilt as a tokenizer: its character normaliser,
the mark that stands for a space, its scored pieces (a unigram model, or merges in
the order of the pieces' scores) and the fallback to bytes. Batches are encoded by
several threads. Where no piece goes on after a space, a word always gives the same
tokens, so each distinct word of a batch is encoded once, in a line with others. It is also
encoded by the ``sentencepiece`` library, which shows whether both agree, and decoded again.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from fxsales.llm.corpus import columns_but, documents, unused_name

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
THREADS = 2
_BATCH = 1 << 18  # characters encoded at a time
_WORDS = 1 << 11  # distinct words encoded at a time
_LINE = 1 << 5  # words put together into one text to encode
_KEPT = 1 << 18  # words whose tokens are kept for later batches


def _merges(pieces: dict[str, int], scores: dict[str, float]) -> list[tuple[str, str]]:
    """Every way to put a piece together from two others, best piece first."""
    found = []
    for piece, score in scores.items():
        for at in range(1, len(piece)):
            left, right = piece[:at], piece[at:]
            if left in pieces and right in pieces:
                found.append((-score, pieces[left], pieces[right], left, right))
    return [(left, right) for *_, left, right in sorted(found)]


def _words_stand_alone(proto: sentencepiece_model_pb2.ModelProto) -> bool:
    """Whether no piece goes on after the space that ends a word."""
    return not any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces if p.type == p.NORMAL)


def rebuild(model: bytes) -> Tokenizer:
    """A tokenizer that works as the given SentencePiece model."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    trainer, rules = proto.trainer_spec, proto.normalizer_spec
    pieces = {p.piece: i for i, p in enumerate(proto.pieces)}
    ordinary = {p.piece: p.score for p in proto.pieces if p.type == p.NORMAL}
    if trainer.model_type == trainer.UNIGRAM:
        core = models.Unigram([(p.piece, p.score) for p in proto.pieces], trainer.unk_id, trainer.byte_fallback)
    elif trainer.model_type == trainer.BPE:
        core = models.BPE(pieces, _merges(pieces, ordinary), unk_token=proto.pieces[trainer.unk_id].piece,
                          fuse_unk=True, byte_fallback=trainer.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    if _words_stand_alone(proto):
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}*[^{SPACE}]+|{SPACE}+"), "isolated")
    tokenizer.decoder = decoders.Sequence([
        decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(),
        *([decoders.Strip(" ", 1, 0)] if rules.add_dummy_prefix else [])])
    return tokenizer


class _Encoder:
    """Encodes batches of texts by their distinct words."""

    def __init__(self, tokenizer: str, model: bytes, threads: int):
        os.environ |= {"TOKENIZERS_PARALLELISM": "true", "RAYON_NUM_THREADS": str(threads)}
        self.tokenizer, self.threads = Tokenizer.from_str(tokenizer), threads
        self.reference = SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        unchanged = rules.add_dummy_prefix and not rules.remove_extra_whitespaces and not rules.precompiled_charsmap
        self.by_word = unchanged and _words_stand_alone(proto)
        self.starts_word = np.array([p.piece.startswith(SPACE) for p in proto.pieces])
        self.known: dict[str, bytes] = {}
        """The ids of words as 32-bit integers."""
        self.differing: set[str] = set()
        """Words whose ids differ between the libraries."""
        self.changed: set[str] = set()
        """Words that their ids do not give again."""

    def _words(self, text: str) -> list[str]:
        """The parts to encode, each after one more space than the library gets to see, as it adds one itself."""
        if not text:
            return []
        return re.findall(" *[^ ]+| +", f" {text}") if self.by_word and SPACE not in text else [f" {text}"]

    def _both(self, bare: list[str]) -> tuple[list[list[int]], list[list[int]], list[str]]:
        """The ids of each text, those that the ``sentencepiece`` library gives, and the text decoded again."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(bare, add_special_tokens=False)]
        return ids, self.reference.encode(bare, num_threads=self.threads), self.tokenizer.decode_batch(ids)

    def _learn_lines(self, words: list[str]) -> list[str]:
        """Learn words of one space and other characters by lines of several; returns those of lines with any difference.

        In such a line just the first token of each word starts with a space, which shows where its ids begin.
        """
        left = []
        for at in range(0, len(words), _WORDS):
            lines = [words[i:i + _LINE] for i in range(at, min(at + _WORDS, len(words)), _LINE)]
            bare = ["".join(line)[1:] for line in lines]
            for line, text, ids, right, decoded in zip(lines, bare, *self._both(bare)):
                tokens = np.array(ids, dtype=np.int32)
                starts = np.flatnonzero(self.starts_word[tokens])
                if ids != right or decoded != text or len(starts) != len(line):
                    left += line
                    continue
                found = tokens.tobytes()
                self.known.update(zip(line, (found[a:b] for a, b in pairwise([*(starts * 4).tolist(), len(found)]))))
        return left

    def _learn(self, words: list[str]) -> None:
        if self.by_word:
            plain = [w for w in words if len(w) > 1 and w.rfind(" ") == 0 and SPACE not in w]
            words = [*set(words).difference(plain), *self._learn_lines(plain)]
        for at in range(0, len(words), _WORDS):
            part = words[at:at + _WORDS]
            bare = [w[1:] for w in part]
            ids, right, decoded = self._both(bare)
            self.known.update(zip(part, (array("i", i).tobytes() for i in ids)))
            if ids != right:
                self.differing.update(w for w, i, r in zip(part, ids, right) if i != r)
            if decoded != bare:
                self.changed.update(w for w, b, d in zip(part, bare, decoded) if b != d)
        if " " in words:  # the space at the end of a text; alone it is an empty text to both libraries
            space = self.tokenizer.token_to_id(SPACE)
            self.known[" "] = array("i", [space]).tobytes()
            if space != self.reference.piece_to_id(SPACE):
                self.differing.add(" ")

    def encode(self, texts: list[str]) -> pa.StructArray:
        parts = [self._words(t) for t in texts]
        words = set(chain.from_iterable(parts))
        if len(self.known) + len(words) > _KEPT:
            self.known = {w: self.known[w] for w in words if w in self.known}
            self.differing &= words
            self.changed &= words
        self._learn([w for w in words if w not in self.known])
        ids = [b"".join(map(self.known.__getitem__, p)) for p in parts]
        starts = np.cumsum([0, *map(len, ids)]) // 4
        tokens = pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), tokens), pa.array(np.diff(starts), pa.int32()),
             *(pa.array([flagged.isdisjoint(p) if flagged else True for p in parts], pa.bool_()) for flagged in (self.differing, self.changed))],
            names=["token_ids", "n_tokens", "agrees", "round_trip"])


def _batches(texts: pa.Array) -> Iterator[list[str]]:
    """Runs of texts of a bounded total length; a longer text stands alone."""
    batch, size = [], 0
    for text in texts:
        text = text.as_py() or ""
        if batch and size + len(text) > _BATCH:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def tokenize(texts: DataFrame, model: bytes, threads: int = THREADS) -> DataFrame:
    """``texts`` with the column ``text`` replaced by its tokens.

    Adds ``token_ids``, ``n_tokens``, ``agrees`` (whether the ``sentencepiece`` library
    gives the same ids) and ``round_trip`` (whether the ids decode to the very text;
    texts that the model normalises do not). Columns that already have these names are
    replaced. A null or empty text has no tokens. Whole texts are encoded, without begin
    or end marks; rows are kept as they are.
    """
    rebuilt = rebuild(model).to_str()

    @F.arrow_udf("token_ids array<int>, n_tokens int, agrees boolean, round_trip boolean")
    def encode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(rebuilt, model, threads)
        for texts in arrays:
            for batch in _batches(texts):
                yield encoder.encode(batch)

    others = columns_but(texts, "text", "token_ids", "n_tokens", "agrees", "round_trip")
    tokens = unused_name(texts, "tokens")
    return texts.select(*others, encode("text").alias(tokens)).select(*others, f"{tokens}.*")


def detokenize(tokens: DataFrame, model: bytes) -> DataFrame:
    """``tokens`` with the column ``token_ids`` replaced by ``text``; null or no ids give an empty text."""
    rebuilt = rebuild(model).to_str()

    @F.arrow_udf("string")
    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(rebuilt)
        for ids in arrays:
            yield pa.array([tokenizer.decode(i.as_py() or []) for i in ids], pa.string())

    return tokens.select(*columns_but(tokens, "token_ids", "text"), decode("token_ids").alias("text"))


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file; by default the one named :data:`MODEL` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize every document of a folder of tables."""
    return tokenize(documents(spark, folder).select("doc_id", "text"), read_model())
