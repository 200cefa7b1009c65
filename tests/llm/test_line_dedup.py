"""Line removal against a direct computation over all lines."""

import hashlib
from collections import defaultdict

import pytest

from martlens.llm.line_dedup import LineRuns, dedup_lines
from tests.llm.corpus import COLUMNS, documents, frame

BLANKS = " \t\n\v\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, least=20, min_docs=3):
    split = {d: (t or "").split("\n") for d, t, *_ in rows}
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    held = defaultdict(set)
    for d, lines in split.items():
        for line in lines:
            held[key(line)].add(d)
    gone = {k: max(v) for k, v in held.items() if len(k) >= least and len(v) >= min_docs}
    out = {}
    for d, lines in split.items():
        kept = [x for x in lines if gone.get(key(x), d) == d]
        text = "\n".join(kept)
        out[d] = (len(lines), len(lines) - len(kept), text, hashlib.sha256(text.encode()).hexdigest())
    return out


@pytest.mark.parametrize("seed,batches", [(0, 4), (1, 1), (2, 9)])
def test_matches_direct_computation(spark, seed, batches):
    rows = documents(seed)
    got = {r[0]: tuple(r[1:]) for r in dedup_lines(frame(spark, rows), batches=batches).collect()}
    want = expected(rows)
    assert got == want
    assert sum(v[1] for v in want.values()) > 20


def test_empty_table(spark):
    assert dedup_lines(spark.createDataFrame([], COLUMNS)).count() == 0


def test_merged_runs_hold_every_line_once(spark):
    docs = frame(spark, [(i, "a line that every document has\n" + f"and one that three have {i // 3}", None, None, 1) for i in range(60)])
    index = LineRuns(spark, fanout=2)
    for low in range(50, -1, -10):
        index.add(docs.where(f"doc_id BETWEEN {low} AND {low + 9}"))
    assert [len(level) for level in index.levels] == [0, 1, 1]
    for run in index.runs():
        lines = spark.read.parquet(run)
        assert lines.count() == lines.select("line").distinct().count()
    assert index.repeated().count() == 21
