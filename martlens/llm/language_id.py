"""Language identification with bit-sliced Bloom filters of byte n-grams.

One filter serves all languages: a slot holds a bit per language, so looking up
an n-gram gives every language that has it at once. A language has the n-grams
found in at least a given share of its documents, which bounds the filter by
the length of a text, not by the size of the corpus. A text gets the language
with the most of its n-grams, after taking off the hits expected by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.common import batch_of, read_table, rows

SIZE = 4
HASHES = 3
UNKNOWN = "und"

#: Bytes as they are compared: A-Z in lower case, all other ASCII but letters as blanks.
PLAIN = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in bytes(range(256)).lower())


def grams(text: bytes) -> np.ndarray:
    """The n-grams of the text's words, repeats included."""
    plain = b" " + b" ".join(text.translate(PLAIN).split()) + b"  "
    data = np.frombuffer(plain, np.uint8).astype(np.uint32)
    return data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]


def slots(gram: np.ndarray, bits: int) -> list[np.ndarray]:
    """The filter slots of every n-gram, one array for each hash."""
    mixed = gram.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return [(mixed >> np.uint64(shift) & np.uint64((1 << bits) - 1)).astype(np.int64) for shift in (0, 21, 42)]


class LanguageFilter:
    """Language names, the most frequent first, and per slot and 64 languages a number with their bits."""

    def __init__(self, names: list[str], table: np.ndarray, bits: int):
        self.names, self.table, self.bits = names, table, bits
        filled = np.array([(table[k // 64] >> np.uint64(k % 64) & np.uint64(1)).mean() for k in range(len(names))])
        self.chance = filled**HASHES

    def predict(self, text: bytes) -> tuple[str, float]:
        """The language and its share of all languages' n-gram hits."""
        if not self.names or not any(map(str.isalpha, text.decode("utf-8", "replace"))):
            return UNKNOWN, 0.0
        gram = grams(text)
        at = slots(gram, self.bits)
        found = [part[at[0]] & part[at[1]] & part[at[2]] for part in self.table]
        hits = np.array([np.count_nonzero(found[k // 64] & np.uint64(1 << k % 64)) for k in range(len(self.names))])
        sure = np.maximum(0, (hits - self.chance * len(gram)) / np.maximum(1e-9, 1 - self.chance))
        best = int(sure.argmax())
        return self.names[best], float(sure[best] / sure.sum()) if sure.sum() else 0.0


def learn(docs: DataFrame, least_share: float = 0.02, bits: int = 20) -> LanguageFilter:
    """The filter of all languages in ``lang``, from all documents that have one.

    ``least_share`` is the share of a language's documents that an n-gram needs.
    Only slots reach the driver, at most two to the power of ``bits`` for each 64
    languages.
    """
    schema = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("docs", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_lang: dict[str, list[np.ndarray]] = {}
            for lang, text in rows(batch, "lang", "text"):
                by_lang.setdefault(lang, []).append(np.unique(grams(text)))
            for lang, found in by_lang.items():
                gram, n = np.unique(np.concatenate(found), return_counts=True)
                yield batch_of(schema, [lang] * len(gram), pa.array(gram.astype(np.int64)), pa.array(n))

    known = docs.where("lang IS NOT NULL").select("lang", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    sizes = sorted((tuple(r) for r in known.groupBy("lang").count().collect()), key=lambda r: (-r[1], r[0]))
    names = [lang for lang, _ in sizes]
    table = np.zeros((-(-len(names) // 64), 1 << bits), np.uint64)
    if names:
        langs = docs.sparkSession.createDataFrame([(lang, n, k) for k, (lang, n) in enumerate(sizes)], "lang string, of bigint, k int")
        frequent = (
            known.mapInArrow(run, "lang string, gram bigint, docs bigint").groupBy("lang", "gram").agg(F.sum("docs").alias("docs"))
            .join(langs, "lang").where(F.col("docs") >= F.col("of") * least_share).select("k", "gram")
        )
        slot = pa.schema([("part", pa.int32()), ("slot", pa.int32()), ("mask", pa.int64())])

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                k = np.tile(batch.column("k").to_numpy(), HASHES)
                at = np.concatenate(slots(batch.column("gram").to_numpy(), bits))
                yield batch_of(slot, pa.array((k // 64).astype(np.int32)), pa.array(at.astype(np.int32)),
                               pa.array((np.uint64(1) << (k % 64).astype(np.uint64)).view(np.int64)))

        filled = frequent.mapInArrow(place, "part int, slot int, mask bigint").groupBy("part", "slot").agg(F.bit_or("mask").alias("mask")).toArrow()
        table[filled["part"].to_numpy(), filled["slot"].to_numpy()] = filled["mask"].to_numpy().view(np.uint64)
    return LanguageFilter(names, table, bits)


def identify(docs: DataFrame, languages: LanguageFilter) -> DataFrame:
    """(doc_id, lang_pred, score), from the text alone.

    Null texts, texts without a letter, and all texts if no language was
    learned are ``und`` with score 0. A text none of whose n-grams is known
    gets the most frequent language, with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(languages)
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text) for (text,) in rows(batch, "text")]
            yield batch_of(schema, batch.column("doc_id"), *(zip(*found) if found else [[]] * 2))

    text = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    return docs.select("doc_id", text).mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def language_id(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document of ``documents``, learned from two thirds of them."""
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify(docs, learn(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
