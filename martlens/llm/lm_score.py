"""Log-likelihood of documents under a recurrent language model and under word counts.

The probability of a word is that of its class, which a gated recurrent network
predicts from the text so far, times that of the word within its class, which the network
predicts too. The most frequent words are classes of their own; the others are
classed by their last letters. The rare words of a class are predicted as one
and share its probability by their counts. Word counts cover the whole training corpus. The network sees all of
it too: every task trains on its own documents, and the weights are averaged.
"""

from __future__ import annotations

import copy
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.common import batch_of, read_table, rows, stored
from martlens.llm.recurrent import Network

END = b""
OWN = 95
ENDINGS = 32
FREQUENT = 1 << 16
PREDICTED = 1 << 12
TOKENS_AT_ONCE = 1 << 21


def word_keys(words: pa.BinaryArray) -> np.ndarray:
    """A negative 64-bit key of every word, whose lowest bits are the class of its ending."""
    ends = pc.binary_slice(words, -2, np.iinfo(np.int64).max).dictionary_encode()
    ending = np.array([zlib.crc32(end) % ENDINGS for end in ends.dictionary.to_pylist()], np.uint64)[ends.indices.to_numpy()]
    key = np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))
    return (key >> np.uint64(6) << np.uint64(5) | ending | np.uint64(1 << 63)).view(np.int64)


def _places(frequent: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of every key in ``frequent``, or after its end the place for all other words with the same ending."""
    order = np.argsort(frequent)
    at = np.searchsorted(frequent, keys, sorter=order)
    place = np.append(order, 0)[at]
    return np.where(np.append(frequent, 0)[place] == keys, place, len(frequent) + keys % ENDINGS)


def _members(classes: np.ndarray, own: int, predicted: int) -> tuple[np.ndarray, np.ndarray]:
    """The network's member for every place, and the class of every member.

    Places up to ``predicted`` are members of their own; the others of a class are one.
    """
    class_of = np.concatenate([np.arange(own), own + np.arange(ENDINGS), classes[own:predicted]])
    order = np.argsort(class_of, kind="stable")
    member = np.argsort(order)
    rare = member[own:own + ENDINGS]
    return np.concatenate([member[:own], member[own + ENDINGS:], rare[classes[predicted:] - own]]), class_of[order]


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys of the different words of all texts, which of them each token is, and where each text's tokens start.

    The space that closes every text leaves an empty word at its end, the end token.
    """
    text = pc.ascii_lower(pc.ascii_ltrim_whitespace(batch.column("text").cast(pa.binary()).view(pa.string())))
    words = pc.ascii_split_whitespace(text)
    tokens = words.flatten().view(pa.binary()).dictionary_encode()
    return word_keys(tokens.dictionary), tokens.indices.to_numpy(), words.offsets.to_numpy()


def _counts(docs: DataFrame) -> DataFrame:
    """(key, n): how often every word occurs."""
    schema = pa.schema([("key", pa.int64()), ("n", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, token, _ = _words(batch)
            yield batch_of(schema, keys, np.bincount(token, minlength=len(keys)))

    return docs.select("text").mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def _chunks(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple[list[np.ndarray], list[tuple]]]:
    """Words as members and the columns ``names`` of documents, about ``TOKENS_AT_ONCE`` tokens at a time."""
    found, others, size = [], [], 0
    for batch in batches:
        for members, *other in rows(batch, "members", *names):
            found.append(np.frombuffer(members, np.uint16))
            others.append(other)
            size += len(found[-1])
            if size >= TOKENS_AT_ONCE:
                yield found, others
                found, others, size = [], [], 0
    if found:
        yield found, others


def _trained(docs: DataFrame, network: Network) -> list[np.ndarray]:
    """The weights after a pass over the documents, averaged over tasks by their tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    schema = pa.schema([("weights", pa.binary()), ("tokens", pa.int64())])
    sizes = [w.size for w in network.weights]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, tokens = copy.deepcopy(shared.value), 0
        for found, _ in _chunks(batches):
            network.train(found)
            tokens += sum(map(len, found))
        if tokens:
            yield batch_of(schema, [np.concatenate([w.ravel() for w in network.weights]).tobytes()], [tokens])

    def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, tokens = np.zeros(sum(sizes)), 0
        for batch in batches:
            for weights, n in rows(batch, "weights", "tokens"):
                total += np.frombuffer(weights, np.float32) * float(n)
                tokens += n
        if tokens:
            yield batch_of(schema, [(total / tokens).astype(np.float32).tobytes()], [tokens])

    types = "weights binary, tokens bigint"
    parts = docs.select("members").mapInArrow(run, types).repartition(16).mapInArrow(mean, types).collect()
    if not parts:
        return network.weights
    flat = np.average([np.frombuffer(p["weights"], np.float32) for p in parts], axis=0, weights=[p["tokens"] for p in parts])
    return [x.reshape(w.shape).astype(np.float32) for x, w in zip(np.split(flat, np.cumsum(sizes)[:-1]), network.weights)]


def _classed(docs: DataFrame, frequent: np.ndarray, member: np.ndarray, known: np.ndarray, base_part: np.ndarray, word_part: np.ndarray) -> DataFrame:
    """Every document as the network's members for its words, two bytes each, with what word counts add to its scores.

    Stored, so that training and scoring need not split the texts again.
    """
    shared = docs.sparkSession.sparkContext.broadcast((frequent, member.astype(np.uint16), known, base_part, word_part))
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("training", pa.bool_()), ("members", pa.binary()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                        ("base_score", pa.float64()), ("score", pa.float64()), ("rare", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, *parts = shared.value
        for batch in batches:
            keys, token, starts = _words(batch)
            if not len(token):
                continue
            place = _places(frequent, keys)
            member, known, base_part, word_part = (part[place] for part in parts)
            add = lambda part: np.add.reduceat(part[token], starts[:-1])
            is_rare = (place >= len(frequent))[token]
            n_rare = np.append(0, np.cumsum(is_rare))[starts]
            members = pa.Array.from_buffers(pa.binary(), len(batch), [None, pa.py_buffer(2 * starts), pa.py_buffer(member[token])])
            rare = pa.ListArray.from_arrays(pa.array(n_rare, pa.int32()), pa.array(keys[token[is_rare]]))
            yield batch_of(schema, *(batch.column(name) for name in ("row", "doc_id", "training")), members,
                           np.diff(starts), add(known.astype(np.int64)), add(base_part), add(word_part), rare)

    return stored(docs.mapInArrow(run, "row bigint, doc_id bigint, training boolean, members binary, n_tokens bigint, n_known bigint, "
                                       "base_score double, score double, rare array<bigint>"))


def _scored(read: DataFrame, network: Network) -> DataFrame:
    """Adds the log10 probability that the network gives every document to its score."""
    shared = read.sparkSession.sparkContext.broadcast(network)
    schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, others in _chunks(batches, *schema.names):
            *same, score = zip(*others)
            yield batch_of(schema, *same, shared.value.score(found) + score)

    return stored(read.select("members", *schema.names).mapInArrow(run, "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"))


def score_documents(docs: DataFrame, training: Column, rounds: int = 2) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score), one row per document.

    Learns from the documents for which ``training`` holds. Tokens are words in
    lower case (A-Z) and one end token; a null text is just the end.
    ``base_score`` sums log10((c + 0.5) / (N + 0.5 (V + 1))) over tokens, c
    being the token's count, N all tokens and V different ones in training.
    ``score`` is the log10 probability under the model. ``rounds`` is the number
    of shares in which the network sees the training documents, with the weights
    averaged after each. Rows that share a doc_id are scored each on their own.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(F.coalesce(F.col("text").cast("binary"), F.lit(b"")), F.lit(b" ")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    learned = docs.where("training")
    counts = stored(_counts(learned))
    ending = F.pmod("key", F.lit(ENDINGS)).cast("int")
    n_all, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = counts.orderBy(F.desc("n"), "key").limit(FREQUENT).collect()
    frequent = np.array([r["key"] for r in top], np.int64)
    own = min(OWN, len(frequent))
    # The class of every place: own classes first, then those of endings, and at last all other words of each ending.
    classes = np.concatenate([np.arange(own), own + frequent[own:] % ENDINGS, own + np.arange(ENDINGS)]).astype(np.int32)
    # What is in the classes by ending: all words but those with classes of their own.
    of_class = np.zeros((ENDINGS, 2))
    for r in counts.groupBy(ending.alias("e")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        of_class[r["e"]] = r["n"], r["words"]
    for r in top[:own]:
        of_class[r["key"] % ENDINGS] -= r["n"], 1
    # Of these, what the network does not predict word by word.
    predicted = max(own, min(PREDICTED, len(frequent)))
    rare = of_class.copy()
    for r in top[own:predicted]:
        rare[r["key"] % ENDINGS] -= r["n"], 1
    class_log = np.log10(rare[:, 0] + 0.5 * (rare[:, 1] + 1))
    all_log = float(np.log10(n_all + 0.5 * (n_words + 1)))

    times = np.log10(np.array([r["n"] for r in top] + [1] * ENDINGS) + 0.5)
    known = np.arange(len(classes)) < len(frequent)
    base_part = np.where(known, times - all_log, 0)
    word_part = np.where(known & (np.arange(len(classes)) >= predicted), times - class_log[np.maximum(classes - own, 0)], 0)
    member, class_of = _members(classes, own, predicted)
    read = _classed(docs, frequent, member, known, base_part, word_part)

    share = np.concatenate([[r["n"] for r in top[:own]], of_class[:, 0]]) + 0.5
    end = _places(frequent, word_keys(pa.array([END])))[0]
    part = np.zeros(len(class_of))
    part[member[:predicted]] = [r["n"] for r in top[:predicted]]
    part[member[len(frequent):]] = rare[:, 0]
    network = Network(share / share.sum(), end=int(classes[end]), class_of=class_of, part=part + 0.5)
    for k in range(rounds):
        network.weights = _trained(read.where(F.col("training") & (F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == k)), network)
    scored = _scored(read, network)
    # Rare words, which no task can hold all counts of, are looked up by a join.
    n = F.coalesce("n", F.lit(0))
    in_class = F.element_at(F.lit(class_log.tolist()), F.pmod("key", F.lit(ENDINGS)).cast("int") + 1)
    looked_up = (
        read.select("row", F.explode("rare").alias("key")).join(counts, "key", "left").groupBy("row")
        .agg(F.count("n").alias("more_known"), F.sum(F.log10(n + 0.5) - all_log).alias("more_base"), F.sum(F.log10(n + 0.5) - in_class).alias("more_score"))
    )
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "more_known"), F.lit(n_all).cast("bigint").alias("train_tokens"),
        plus("base_score", "more_base"), plus("score", "more_score"))


def lm_score(spark: SparkSession, root: str) -> DataFrame:
    """The likelihood of every document of ``documents``, learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = score_documents(read_table(spark, root, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
