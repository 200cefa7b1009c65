"""Ids and decoded texts against the tokenizers library, also for words encoded in parts."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from martlens.llm.word_pairs import WordPairs, encode, halves, word_pair_encoding
from tests.llm.corpus import COLUMNS, documents, frame

# Made-up texts: contractions, marks that combine, special tokens whole and broken, odd blanks, words nothing splits.
ODD = ["It's we'll !!'s x'd", "ÉÉ İi̇ H̱ẖ ẖ ﬁ", "a<|endoftext|>b <|ENDOFTEXT|> <|endof text|>", "a b c\x85d\x1ce",
       "<|startoftext|>", "漢字" * 900, "x" * 5000, "=" * 3001 + "'s", "12345" * 700, "ab" * 800 + "<|endoftext|>" + "cd" * 900 + " tail", "Été, été. ÉTÉ;", "한글한"]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_parts_of_a_word_join_exactly(definition):
    coder, rng = WordPairs(definition), random.Random(4)
    for k in range(600):
        word = "".join(rng.choices("aaax" if k % 3 == 0 else "abcdeinth", k=rng.randint(2, 90)))
        pieces = halves(word, rng.randint(1, 9))
        parts = [coder.piece(p, i == len(pieces) - 1) for i, p in enumerate(pieces)]
        while len(parts) > 1:
            parts = [coder.joined(a, b, i + 2 >= len(parts)) for i, (a, b) in zip(range(0, len(parts), 2), zip(parts[::2], parts[1::2]))] + parts[len(parts) // 2 * 2:]
        assert parts[0] == coder.tokenizer.encode(word, add_special_tokens=False).ids


@pytest.mark.parametrize("longest", [8, 1000])
def test_equals_the_library(spark, definition, longest):
    rows = documents(3) + [(10**6 + i, t, None, None, None) for i, t in enumerate(ODD)]
    rows += [(10**6, "same id", None, None, None)]
    library = Tokenizer.from_str(definition)
    want = []
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, ids, library.decode(ids, skip_special_tokens=False)))
    got = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist(), r["decoded"].decode()) for r in encode(frame(spark, rows), definition, longest).collect()]
    assert sorted(got) == sorted(want)


def test_empty_table_and_whole_table(spark, definition, sf001):
    assert encode(spark.createDataFrame([], COLUMNS), definition).count() == 0
    library = Tokenizer.from_str(definition)
    want = {r["doc_id"]: len(library.encode(r["text"] or "", add_special_tokens=False).ids) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    assert {r["doc_id"]: r["n_tokens"] for r in word_pair_encoding(spark, sf001).collect()} == want
