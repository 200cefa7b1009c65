"""The hash tree against one built node by node."""

import hashlib
import zlib
from collections import defaultdict

import pytest

from martlens.llm import merkle
from martlens.llm.merkle import dataset_manifest
from tests.llm.corpus import COLUMNS, documents, frame


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, more=0):
    doc_id, text, lang, source, n_chars = row
    values = [doc_id, source, lang, None if n_chars is None else n_chars + more, text]
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The last node, and for every first node the steps (before, after)."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            steps[i].append((nodes[k - 1], "") if k % 2 else ("", nodes[k + 1] if k + 1 < len(nodes) else ""))
        nodes, at = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], [k // 2 for k in at]
    return nodes[0], steps


def expected(rows):
    runs = defaultdict(list)
    for row in rows:
        runs[row[2]].append(row)
    names = sorted(runs, key=lambda x: (x is not None, (x or "").encode()))
    trees = {name: climb([leaf(r) for r in sorted(runs[name], key=lambda r: (r[0], leaf(r)))]) for name in names}
    root, tops = climb([trees[name][0] for name in names])
    out = []
    for name, top in zip(names, tops):
        for row, steps in zip(sorted(runs[name], key=lambda r: (r[0], leaf(r))), trees[name][1]):
            node = leaf(row, zlib.crc32(str(row[0]).encode()) % 7 == 0)
            for before, after in steps + top:
                node = h(before, node, after)
            out.append((row[0], leaf(row), trees[name][0], root, h(*(b + a for b, a in steps + top)), node, node == root))
    return sorted(out)


@pytest.mark.parametrize("n", [1, 2, 9, 70])
@pytest.mark.parametrize("steps", [1, 2, 8])
def test_equals_plain_tree(spark, tmp_path, monkeypatch, n, steps):
    monkeypatch.setattr(merkle, "STEPS", steps)
    monkeypatch.setattr(merkle, "BLOCK", 1 << steps)
    rows = documents(n, 70)[:n]
    rows += rows[:n // 9]  # repeated rows
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    got = dataset_manifest(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == expected(rows)


def test_whole_table(spark, sf001):
    rows = [tuple(r[c] for c in ("doc_id", "text", "lang", "source", "n_chars")) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = sorted(map(tuple, dataset_manifest(spark, sf001).collect()))
    assert got == expected(rows)
    changed = {r[0] for r in rows if r[4] is not None and zlib.crc32(str(r[0]).encode()) % 7 == 0}
    assert {r[0] for r in got if not r[6]} == changed


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert dataset_manifest(spark, str(tmp_path)).count() == 0
