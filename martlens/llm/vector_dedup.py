"""Near-duplicate vectors through an index of pivot permutations.

A few vectors serve as pivots. Every vector is described by its nearest pivots
in order, and stands in the inverted list of each of them. Similar vectors have
similar descriptions: pairs that share enough pivots are retrieved from the
lists, and their cosine is then computed exactly. No two pivots are themselves
similar: with many pivots inside a tight group of vectors, small differences
would decide which of them are nearest to a member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.common import batch_of, read_table, stars, stored
from martlens.llm.components import connected_components

PIVOT_NUMBERS = 1 << 22
CANDIDATES = 4
AT_ONCE = 1024


def _unit(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """List values as rows of length 1, shorter lists filled with zeros."""
    out = np.zeros((len(column), size))
    for row, values in zip(out, column.to_pylist()):
        row[:len(values)] = values
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _apart(candidates: np.ndarray, cosine: float, most: int) -> np.ndarray:
    """The first ``most`` candidates whose cosine with all those taken before them is below ``cosine``."""
    taken = candidates[:0]
    for at in range(0, len(candidates), AT_ONCE):
        part = candidates[at:at + AT_ONCE]
        part = part[(part @ taken.T < cosine).all(1)]
        near, free = part @ part.T >= cosine, np.ones(len(part), bool)
        for i in range(len(part)):
            if free[i]:
                free[i + 1:] &= ~near[i, i + 1:]
        taken = np.concatenate([taken, part[free]])
        if len(taken) >= most:
            break
    return taken[:most]


def _described(vectors: DataFrame, pivots: np.ndarray, nearest: int) -> DataFrame:
    """(pivot, node, copies, nearest, embedding): a row for every list that a vector stands in."""
    k, size = min(nearest, len(pivots)), pivots.shape[1]
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)
    types = "node bigint, copies bigint, nearest array<int>, embedding array<float>"
    schema = pa.schema([("node", pa.int64()), ("copies", pa.int64()), ("nearest", pa.list_(pa.int32())), ("embedding", pa.list_(pa.float32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            near = _unit(batch.column("embedding"), size) @ shared.value.T
            order = np.argsort(-near, axis=1, kind="stable")[:, :k].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, order.size + 1, k, dtype=np.int32)), pa.array(order.ravel()))
            yield batch_of(schema, batch.column("node"), batch.column("copies"), lists, batch.column("embedding").cast(schema.field("embedding").type))

    return vectors.mapInArrow(run, types).withColumn("pivot", F.explode("nearest"))


def _compared(lists: DataFrame, size: int, cosine: float, shared: int, tile_rows: int) -> DataFrame:
    """Links found in the lists: rows (node, other) that connect, and rows (node, links) that count."""
    tiles = lists.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / tile_rows).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    dealt = (
        lists.join(tiles, "pivot").withColumn("tile", tile).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumns({"low": F.least("tile", "with"), "high": F.greatest("tile", "with")}).drop("with", "tiles")
    )
    schema = pa.schema([("node", pa.int64()), ("other", pa.int64()), ("links", pa.int64())])

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        pivot, low, high = (k.as_py() for k in key)
        node, copies, tile = (table.column(c).to_numpy() for c in ("node", "copies", "tile"))
        vector = _unit(table.column("embedding"), size)
        near = np.array(table.column("nearest").to_pylist())
        ids, place = np.unique(near, return_inverse=True)
        has = np.zeros((len(node), len(ids)), np.float32)
        np.put_along_axis(has, place.reshape(near.shape), 1, axis=1)
        a = np.flatnonzero(tile == low)
        b = a if low == high else np.flatnonzero(tile == high)
        common = has[a] @ has[b].T >= shared
        # A pair stands in the list of every pivot it shares; only the first one counts it.
        first = int(np.searchsorted(ids, pivot))
        common &= has[a, :first] @ has[b, :first].T == 0
        if low == high:
            common = np.triu(common, 1)
        linked = common & (vector[a] @ vector[b].T >= cosine)
        i, j = np.nonzero(linked)
        links = np.zeros(len(node), np.int64)
        np.add.at(links, a[i], copies[b[j]])
        np.add.at(links, b[j], copies[a[i]])
        x, y = stars(node[a[i]], node[b[j]])
        some = np.flatnonzero(links)
        return pa.table([
            pa.array(np.concatenate([x, node[some]])), pa.array([*y.tolist(), *[None] * len(some)], pa.int64()),
            pa.array(np.concatenate([np.zeros(len(x), np.int64), links[some]]))], schema=schema)

    return dealt.groupBy("pivot", "low", "high").applyInArrow(compare, "node bigint, other bigint, links bigint")


def similar_vectors(vectors: DataFrame, cosine: float = 0.95, nearest: int = 8, shared: int = 3, tile_rows: int = 2048) -> DataFrame:
    """(vec_id, n_links, component_id, kept), one row per vector.

    Vectors are linked if their cosine is at least ``cosine`` and they share at
    least ``shared`` of their ``nearest`` pivots; pairs that share fewer are not
    found. ``n_links`` counts linked vectors, ``component_id`` is the smallest
    vec_id that links reach, and ``kept`` marks the vectors that are their own.
    Vectors that are null, empty or zero or hold null, NaN or infinite
    components have no links. Shorter vectors count as if filled with zeros.

    Equal vectors are compared once. There are up to twice as many pivots as the
    square root of the number of different vectors, so lists grow more slowly
    than the input unless many vectors are similar; long lists are cut into
    tiles that are compared in pairs. No two pivots are linked by their cosine.
    """
    source = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    valid = source.where(F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    distinct = stored(valid.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")))
    n, size = distinct.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    wanted = max(nearest, min(int(2 * n**0.5), PIVOT_NUMBERS // size))
    candidates = distinct.orderBy(F.xxhash64("node"), "node").limit(CANDIDATES * wanted).select("embedding").toArrow()["embedding"]
    links = distinct.sparkSession.createDataFrame([], "node bigint, other bigint, links bigint")
    if n:
        pivots = _apart(_unit(candidates, size), cosine, wanted)
        links = stored(_compared(_described(distinct, pivots, nearest), size, cosine, min(shared, len(pivots)), tile_rows))
    groups = connected_components(links.where("other IS NOT NULL").select("node", "other"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    classes = stored(
        distinct.join(counts, "node", "left").join(groups, "node", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    return source.join(classes, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_near_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all vectors of ``embeddings``."""
    return similar_vectors(read_table(spark, root, "embeddings"))
