"""A hash tree over a table, which proves that a row is part of it unchanged.

Rows stand in runs, say one for each language. In a run every two neighbours
are hashed into one node until a single one is left, and the last nodes of all
runs are joined into the root in the same way. Nodes are kept in aligned
blocks, each level of a block as one string of digests: what a node is hashed
from, and what stands beside a node, are substrings at fixed places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlens.llm.common import read_table, stored
from martlens.operators.ranking import global_row_number, group_row_number

DIGEST = 64
STEPS = 8
BLOCK = 1 << STEPS


def digest(*parts: Column) -> Column:
    """SHA-256 of texts or digests one after the other, as lowercase hex."""
    return F.sha2(F.concat(*(p.cast("binary") for p in parts)), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row's values: '-' for null, else the bytes as text after their number and ':'."""
    texts = [v.cast("string") for v in values]
    return digest(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts))


def _levels(level: Column, size: Column) -> Column:
    """All levels of a block of a run of ``size`` nodes, from the nodes upwards.

    A run of more than one block takes all steps, so that each block ends as one node of the next run.
    """
    steps = F.when(size > 1, F.least(F.lit(STEPS), F.length(F.bin(size - 1)))).otherwise(0)

    def hashed(level: Column) -> Column:
        pairs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (2 * DIGEST)))
        return F.array_join(F.transform(pairs, lambda i: F.sha2(F.substring(level, i.cast("int") * 2 * DIGEST + 1, 2 * DIGEST), 256)), "")

    one_each = F.slice(F.array(*map(F.lit, range(STEPS))), 1, steps)
    return F.reduce(one_each, F.array(level), lambda levels, _: F.concat(levels, F.array(hashed(F.element_at(levels, -1)))))


def _beside(levels: Column, place: Column) -> Column:
    """For every step up from a node of a block: the digest before it and the one after it, one or both empty."""

    def step(level: Column, up: Column) -> Column:
        at = F.floor((place % BLOCK) / F.pow(F.lit(2), up)).cast("int")
        before = F.when(at % 2 == 1, F.substring(level, (at - 1) * DIGEST + 1, F.lit(DIGEST))).otherwise("")
        after = F.when(at % 2 == 0, F.substring(level, (at + 1) * DIGEST + 1, F.lit(DIGEST))).otherwise("")
        return F.struct(before.alias("before"), after.alias("after"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), step)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.reduce(proof, leaf, lambda node, side: F.sha2(F.concat(side["before"], node, side["after"]), 256))


def proof_text(proof: Column) -> Column:
    """All digests of a proof, in order."""
    return F.array_join(F.transform(proof, lambda side: F.concat(side["before"], side["after"])), "")


def _tree(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of (run, place, size, node, row), then of the blocks' last nodes, and so on; and each run's last node."""
    tables: list[DataFrame] = []
    while True:
        found = F.array_sort(F.collect_list(F.struct("place", "node", "row")))
        blocks = nodes.groupBy("run", F.floor(F.col("place") / BLOCK).alias("block"), "size").agg(found.alias("nodes"))
        tables.append(stored(blocks.withColumn("levels", _levels(F.array_join("nodes.node", ""), F.col("size")))))
        nodes = tables[-1].select("run", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"),
                                  F.element_at("levels", -1).alias("node"), F.lit(None).cast("int").alias("row"))
        if (tables[-1].agg(F.max("size")).first()[0] or 0) <= BLOCK:
            return tables, nodes


def _with_proofs(tables: list[DataFrame], above: DataFrame, *same: str) -> DataFrame:
    """(run, place, node, row, proof, *same) of the nodes of the first table; ``above`` has each run's own proof and ``same``."""
    for blocks in reversed(tables):
        node = F.transform("nodes", lambda n: F.struct(n["place"].alias("place"), n["node"].alias("node"), n["row"].alias("row"),
                                                       F.concat(_beside(F.col("levels"), n["place"]), F.col("proof")).alias("proof")))
        above = blocks.join(above.select("run", F.col("place").alias("block"), "proof", *same), ["run", "block"]).select("run", F.inline(node), *same)
    return above


def manifest(rows: DataFrame, run: str, order: str, leaf: str) -> DataFrame:
    """(row, leaf, subroot, root, proof): ``rows``, each as a struct, with what proves its digest ``leaf``.

    Rows with the same value of ``run`` form a run, in ascending ``order``; rows
    equal in that are ordered by their digests. Runs are ordered by their names,
    null first. ``proof`` has, for every step from the leaf to the root, the
    digest ``before`` and the one ``after`` the node, empty where there is none;
    see :func:`folded`. An empty table has no rows and no root.
    """
    # Null sorts first and is a run like any other.
    name = F.coalesce(F.concat(F.lit("+"), F.col(run).cast("string")), F.lit(""))
    leaves = rows.select(name.alias("run"), F.col(order).alias("in_run"), F.col(leaf).alias("node"), F.struct(*rows.columns).alias("row"))
    numbered = group_row_number(leaves, "run", ["in_run", "node"], name="place").withColumn("place", F.col("place") - 1)
    sizes = numbered.groupBy("run").agg(F.count(F.lit(1)).alias("size"))
    tables, tops = _tree(numbered.join(sizes, "run").select("run", "place", "size", "node", "row"))

    tops = global_row_number(tops.select("run", "node"), "run", name="place")
    n_runs = tops.agg(F.count(F.lit(1)).alias("size"))
    top_tables, root = _tree(tops.crossJoin(F.broadcast(n_runs)).select(F.lit("").alias("run"), F.col("place") - 1, "size", "node", F.struct("run").alias("row"))
                             .toDF("run", "place", "size", "node", "row"))
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    found = _with_proofs(top_tables, root.select("run", "place", nothing.alias("proof"), F.col("node").alias("root")), "root")
    runs = found.select(F.col("row.run").alias("run"), F.lit(0).cast("bigint").alias("place"), "proof", F.col("node").alias("subroot"), "root")
    return _with_proofs(tables, runs, "subroot", "root").select("row", F.col("node").alias("leaf"), "subroot", "root", "proof")


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The hash tree of ``documents`` by language, and a trial of it: every seventh or so document has its length changed, which must show."""
    fields = lambda n_chars: row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    tried = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    docs = read_table(spark, root, "documents").select(
        "doc_id", "lang", fields(F.col("n_chars")).alias("leaf"), F.when(tried, fields(F.col("n_chars") + 1)).alias("changed"))
    proved = manifest(docs, "lang", "doc_id", "leaf").withColumn("folded_root", folded(F.coalesce("row.changed", "leaf"), F.col("proof")))
    return proved.select("row.doc_id", "leaf", "subroot", "root", F.sha2(proof_text(F.col("proof")), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
