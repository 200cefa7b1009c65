"""Encoding of texts as word pieces and back.

All pieces of a vocabulary stand in one Aho-Corasick automaton. A single pass
over a text gives, for each position, every piece that ends there; each of them
extends the best segmentation of what comes before it, so the pass ends with
the segmentation of the highest total score. Characters that no piece covers
are written as bytes, so decoding gives back exactly the text.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlens.llm.common import batch_of, read_table, rows

SPACE = "▁"
CACHED_WORDS = 1 << 19


def load_pieces(path: str) -> list[tuple[str, float]]:
    """(piece, score) in order of ids from a SentencePiece model file with byte pieces.

    Scores add up over a text, so they must be log-probabilities. Models built
    by merging pairs have negative ranks instead, all whole numbers; a piece's
    probability is then taken to fall with its rank, as word frequencies do.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
    scores = [model.get_score(i) for i in range(model.get_piece_size())]
    if all(score <= 0 and score == int(score) for score in scores):
        scores = [-math.log(2 - score) for score in scores]
    return [("" if special(i) else model.id_to_piece(i), score) for i, score in enumerate(scores)]


class Pieces:
    """Encoder and decoder of a vocabulary; special pieces are empty and never used."""

    def __init__(self, pieces: list[tuple[str, float]]):
        byte = re.compile("<0x([0-9A-F]{2})>")
        self.bytes = [bytes.fromhex(m[1]) if (m := byte.fullmatch(p)) else p.replace(SPACE, " ").encode() for p, _ in pieces]
        self.byte_ids = {self.bytes[i][0]: i for i, (p, _) in enumerate(pieces) if byte.fullmatch(p)}
        self.worst = min((score for i, (p, score) in enumerate(pieces) if p and i not in self.byte_ids.values()), default=0) - 10
        self.automaton = ahocorasick.Automaton()
        whole = [(p, score, i) for i, (p, score) in enumerate(pieces) if p and not byte.fullmatch(p)]
        for piece, score, i in whole:
            self.automaton.add_word(piece, (len(piece), score, i))
        self.automaton.make_automaton()
        # No piece reaches across the start of a word or a line break, so these part a text without loss.
        crossing = any(SPACE in p.lstrip(SPACE) for p, _, _ in whole) or any("\n" in p for p, _, _ in whole)
        self.units = re.compile("(?s).+" if crossing else f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")
        self.known: dict[str, array] = {}

    def best(self, unit: str) -> array:
        """The ids of the segmentation of ``unit`` with the highest total score."""
        n, at = len(unit), 0
        score: list[float | None] = [0.0] + [None] * n
        last: list[tuple[int, int]] = [(0, -1)] * (n + 1)

        def settle(to: int) -> None:
            """Reach places at which no piece ends by bytes."""
            nonlocal at
            while at < to:
                at += 1
                if score[at] is None:
                    score[at], last[at] = score[at - 1] + self.worst * len(unit[at - 1].encode()), (at - 1, -1)

        for end, (length, value, piece) in self.automaton.iter(unit) if len(self.automaton) else ():
            settle(end)
            total = score[end + 1 - length] + value
            if score[end + 1] is None or total > score[end + 1]:
                score[end + 1], last[end + 1] = total, (end + 1 - length, piece)
        settle(n)
        ids = []
        while n:
            start, piece = last[n]
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(unit[start:n].encode())]
            n = start
        return array("i", reversed(ids))

    def encode(self, text: str) -> array:
        """The ids of a text; its first word is treated like those after a blank."""
        out = array("i")
        # The sign that stands for a blank is written as bytes where the text itself has it.
        for k, part in enumerate(text.split(SPACE) if text else ()):
            if k:
                out.extend(self.byte_ids[b] for b in SPACE.encode())
            for unit in self.units.findall((" " * (k == 0) + part).replace(" ", SPACE)):
                ids = self.known.get(unit)
                if ids is None:
                    ids = self.best(unit)
                    if len(self.known) < CACHED_WORDS and len(unit) < 40:
                        self.known[unit] = ids
                out.extend(ids)
        return out

    def decode(self, ids: list[int]) -> str:
        return b"".join([self.bytes[i] for i in ids]).decode("utf-8", "replace")[1:]


def encode(docs: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """(doc_id, text, pieces): the ids of every text; null stays null, an empty text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("pieces", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Pieces(shared.value)
        for batch in batches:
            ids, ends = array("i"), [0]
            text = batch.column("text")
            for (t,) in rows(batch, "text"):
                ids.extend(coder.encode(t or ""))
                ends.append(len(ids))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32) if ids else [], pa.int32()), mask=text.is_null())
            yield batch_of(schema, batch.column("doc_id"), text.cast(pa.string()), lists)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, text string, pieces array<int>")


def decode(encoded: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """``encoded`` with ``decoded``, the text that ``pieces`` stand for; null for null."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Pieces(shared.value)
        for batch in batches:
            # Document by document, as numbers take many times the memory as Python objects.
            lists = batch.column("pieces")
            ids, ends = lists.values.to_numpy(), lists.offsets.to_pylist()
            texts = [coder.decode(ids[a:b].tolist()) if some else None for a, b, some in zip(ends, ends[1:], lists.is_valid().to_pylist())]
            yield batch.append_column("decoded", pa.array(texts, pa.string()))

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.StringType())]))


def piece_encoding(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """The pieces of every document of ``documents``, and whether they decode to its text.

    ``model`` is a SentencePiece model file, by default ``piece_bpe_32k.model``
    in the folder that TOKENIZER_DIR names.
    """
    pieces = load_pieces(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    coded = decode(encode(read_table(spark, root, "documents"), pieces), pieces)
    return coded.select("doc_id", F.coalesce(F.size("pieces"), F.lit(0)).cast("bigint").alias("n_pieces"), "pieces",
                        F.col("decoded").eqNullSafe(F.col("text")).alias("exact"))
