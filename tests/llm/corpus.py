"""Small made-up documents for the corpus tests, odd rows included."""

from __future__ import annotations

import random

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

ODD_TEXTS = [None, "", " ", "\n\n\t", "word", "x" * 5000, "é" * 30 + "\n" + "É" * 30, "a b c\r\nd e f\x0b\x0c", "😀 12 34"]


def documents(seed: int = 0, n: int = 60) -> list[tuple]:
    """Rows of a documents table: odd texts, random ones, copies and texts sharing passages and lines."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 8))) for _ in range(60)]
    lines = [" ".join(rng.choices(words, k=rng.randint(1, 12))) for _ in range(25)]
    passage = " ".join(rng.choices(words, k=130))
    texts = list(ODD_TEXTS)
    while len(texts) < n:
        kind = rng.random()
        if kind < 0.2:
            texts.append(rng.choice(texts))
        elif kind < 0.4:
            at = rng.randint(0, 300)
            texts.append(" ".join(rng.choices(words, k=20)) + passage[at:at + 500] + " ".join(rng.choices(words, k=20)))
        else:
            some = [rng.choice(lines) if rng.random() < 0.6 else " ".join(rng.choices(words, k=9)) for _ in range(rng.randint(1, 9))]
            texts.append("\n".join(x.upper() if rng.random() < 0.2 else f" {x}\t" if rng.random() < 0.2 else x for x in some))
    ids = rng.sample(range(10 * n), n)
    langs = [None, "en", "fr"]
    return [(i, t, rng.choice(langs), rng.choice(["a", "a", "b", None]), None if t is None else len(t)) for i, t in zip(ids, texts)]


def frame(spark, rows):
    """The documents as a DataFrame, with extra columns whose names the operations use themselves."""
    from pyspark.sql import functions as F

    df = spark.createDataFrame(rows, COLUMNS)
    return df.select("*", F.lit("x").alias("line"), F.lit(7).alias("node"), F.lit(None).cast("int").alias("key"))


def components(n: int, linked) -> list[int]:
    """The smallest position that each of n items reaches by links."""
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            for j in range(i):
                if root[i] != root[j] and linked(i, j):
                    low, high = sorted((root[i], root[j]))
                    root = [low if r == high else r for r in root]
                    changed = True
    return root
