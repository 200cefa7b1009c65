"""Segmentations against all possible ones, and exact round trips."""

import itertools
import os
import random

from martlens.llm.pieces import SPACE, Pieces, decode, encode, load_pieces
from tests.llm.corpus import COLUMNS, documents, frame

BYTES = [(f"<0x{i:02X}>", 0.0) for i in range(256)]


def test_best_of_all_segmentations():
    rng = random.Random(0)
    for _ in range(60):
        words = {"".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(12)} | {"a", "b", "c"}
        vocabulary = BYTES + [(w, -rng.random() * 9) for w in sorted(words)]
        score, coder = dict(vocabulary), Pieces(vocabulary)
        text = "".join(rng.choices("abc", k=9))
        best = max(
            sum(score[p] for p in parts)
            for cuts in itertools.product([0, 1], repeat=8)
            for parts in [[text[a:b] for a, b in itertools.pairwise([0, *(i + 1 for i, c in enumerate(cuts) if c), 9])]]
            if all(p in words for p in parts)
        )
        got = [vocabulary[i][0] for i in coder.best(text)]
        assert "".join(got) == text and abs(sum(map(score.get, got)) - best) < 1e-9


def test_round_trip(spark):
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = documents(0) + [(10**6 + i, t, None, None, None) for i, t in enumerate([f"a{SPACE} {SPACE}b", "  two  blanks ", "\x00\ttab", "<0x41> <s>", "漢字🙂"])]
    got = decode(encode(frame(spark, rows), pieces), pieces).collect()
    assert {r["doc_id"]: r["decoded"] for r in got} == {r[0]: r[1] for r in rows}
    by_text = {r["text"]: r["pieces"] for r in got}
    assert by_text[None] is None and by_text[""] == []
    assert [pieces[i][0] for i in by_text["word"]] == [f"{SPACE}word"]


def test_empty_table(spark):
    assert decode(encode(spark.createDataFrame([], COLUMNS), BYTES), BYTES).count() == 0
