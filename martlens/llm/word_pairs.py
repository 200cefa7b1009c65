"""Encoding of texts by merging pairs within words, and back.

White space always parts words, so texts are encoded stretch by stretch, and a
stretch seen before is looked up. A word too long for that, which nothing
splits, is encoded as a tree: its halves are encoded as rows of their own, in
parallel, and neighbours are joined by encoding a window of pieces around the
join again, which grows until it starts and ends with the pieces that both
sides have there. In a vocabulary whose merges build on earlier ones, pieces
that are right for every two neighbours are right for the whole word.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from martlens.llm.common import batch_of, read_table, rows, stored, texts

LONG = 1000
CACHED_STRETCHES = 1 << 19


class Stretches(dict):
    """The ids of text without white space, four bytes each; texts are encoded when first looked up."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, text: bytes) -> bytes:
        word = text.rstrip(b".,:;!?")
        if word.isalpha():  # Only ASCII letters, so the word is a word of the vocabulary once in lower case.
            key = word.lower()
            if key != text:
                return self[key] + self[text[len(word):]] if len(word) < len(text) else self[key]
            ids = [t.id for t in self.tokenizer.model.tokenize(key.decode())]
        else:
            ids = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
        packed = np.array(ids, "<u4").tobytes()
        if len(self) < CACHED_STRETCHES:
            self[text] = packed
        return packed


class WordPairs:
    """Encoder and decoder of a tokenizer file of the pair-merging kind with word ends."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(definition)
        model = parts["model"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        # Pieces inside a word have no word end.
        self.inner = models.BPE(vocab=model["vocab"], merges=merges)
        self.names = {i: name.encode() for name, i in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.parting = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else re.compile("(?!)")
        self.stretches = Stretches(self.tokenizer)

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.stretches.__getitem__, text.split()))

    def decode(self, ids: bytes) -> bytes:
        return b" ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def words(self, text: bytes) -> Iterator[tuple[bytes, str]]:
        """The words of a stretch: (ids, '') of a special token, or (b'', word) in the letters of the vocabulary."""
        for part in self.parting.split(text.decode("utf-8", "replace")):
            if part in self.special:
                yield np.array([self.special[part]], "<u4").tobytes(), ""
            elif part:
                for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(part)):
                    yield b"", word

    def piece(self, word: str, last: bool) -> list[int]:
        """The ids of part of a word, its end included if it is the ``last``."""
        return [t.id for t in (self.tokenizer.model if last else self.inner).tokenize(word)] if word else []

    def joined(self, left: list[int], right: list[int], last: bool) -> list[int]:
        """The ids of two neighbouring parts of a word as one."""
        k = 1
        while True:
            a, b = left[-k:], right[:k]
            word = b"".join(self.names[i] for i in a + b).decode()
            ends = last and k >= len(right)
            window = self.piece(word.removesuffix(self.end) if ends else word, ends)
            if (k >= len(left) or window[0] == a[0]) and (k >= len(right) or window[-1] == b[-1]):
                return left[:-k] + window + right[k:]
            k *= 2


@functools.lru_cache(1)
def _coder(definition: str) -> WordPairs:
    """One coder for all tasks of a worker, with the stretches it has seen."""
    return WordPairs(definition)


def halves(word: str, longest: int) -> list[str]:
    """The word cut in halves until none is longer than ``longest``."""
    if len(word) <= longest:
        return [word]
    middle = len(word) // 2
    return halves(word[:middle], longest) + halves(word[middle:], longest)


def _in_parts(docs: DataFrame, definition: str, longest: int) -> DataFrame:
    """(row, doc_id, ids) of documents with long words, which are encoded in parts."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    fields = [("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int64()), ("word", pa.int64()), ("last", pa.bool_()), ("ids", pa.binary()), ("piece", pa.string())]
    schema, types = pa.schema(fields), "row bigint, doc_id bigint, part bigint, word bigint, last boolean, ids binary, piece string"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            for row, doc_id, text in rows(batch, "row", "doc_id", "text"):
                out, plain = [], []

                def flush() -> None:
                    out.append((row, doc_id, len(out), -1, False, b"".join(plain), None))
                    plain.clear()

                for text in text.split():
                    if len(text) <= longest:
                        plain.append(coder.stretches[text])
                        continue
                    for ids, word in coder.words(text):
                        if len(word) <= longest:
                            plain.append(ids or np.array(coder.piece(word, True), "<u4").tobytes())
                            continue
                        flush()
                        pieces, number = halves(word, longest), len(out)
                        out += [(row, doc_id, number + i, number, i == len(pieces) - 1, None, p) for i, p in enumerate(pieces)]
                flush()
                yield batch_of(schema, *zip(*out))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            ids = [ids if piece is None else np.array(coder.piece(piece, last), "<u4").tobytes() for ids, piece, last in rows(batch, "ids", "piece", "last")]
            yield batch.select(schema.names[:5]).append_column("ids", pa.array(ids, pa.binary()))

    def join(table: pa.Table) -> pa.Table:
        coder, table = _coder(shared.value), table.sort_by("part")
        words: list[list[tuple[list[int], bool]]] = []
        previous = -1
        for word, last, ids in zip(*(table[c].to_pylist() for c in ("word", "last", "ids"))):
            if word < 0 or word != previous:
                words.append([])
            words[-1].append((np.frombuffer(ids, "<u4").tolist(), last))
            previous = word
        out = []
        for parts in words:
            while len(parts) > 1:
                pairs = [(coder.joined(a, b, last), last) for (a, _), (b, last) in zip(parts[::2], parts[1::2])]
                parts = pairs + parts[len(parts) // 2 * 2:]
            out += parts[0][0]
        return pa.table({"row": table["row"][:1], "doc_id": table["doc_id"][:1], "ids": pa.array([np.array(out, "<u4").tobytes()], pa.binary())})

    numbered = stored(docs.withColumn("row", F.monotonically_increasing_id()))
    parts = stored(numbered.mapInArrow(cut, types))
    spread = parts.repartition("row", "part").mapInArrow(encode, types.removesuffix(", piece string"))
    return spread.groupBy("row").applyInArrow(join, "row bigint, doc_id bigint, ids binary")


def encode(docs: DataFrame, definition: str, longest: int = LONG) -> DataFrame:
    """(doc_id, ids, decoded), one row per document: its ids, four bytes each, and what they decode to.

    ``definition`` is the content of the tokenizer file. Special tokens are only
    found where the text has them. Null and empty texts have no ids. Texts are
    encoded whole whatever their length; words of more than ``longest`` letters
    are encoded in parts. Rows that share a doc_id are encoded each on their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            ids = list(map(coder.encode, batch.column("text").to_pylist()))
            yield batch_of(schema, batch.column("doc_id"), ids, map(coder.decode, ids))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            yield batch_of(schema, batch.column("doc_id"), batch.column("ids"), map(coder.decode, batch.column("ids").to_pylist()))

    types = "doc_id bigint, ids binary, decoded binary"
    unsplit = F.coalesce(F.col("text").rlike(rf"\S{{{longest // 4}}}"), F.lit(False))
    long = _in_parts(texts(docs.where(unsplit)), definition, longest)
    return texts(docs.where(~unsplit)).mapInArrow(run, types).union(long.select("doc_id", "ids").mapInArrow(decode, types))


def word_pair_encoding(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """How many pieces every document of ``documents`` has, with digests of their ids and of the decoded text.

    ``tokenizer`` is a tokenizer file, by default ``word_bpe_49k.json`` in the
    folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        coded = encode(read_table(spark, root, "documents"), file.read())
    return coded.select("doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
