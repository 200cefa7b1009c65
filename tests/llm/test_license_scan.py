"""Notices, inheritance from folders, and odd files."""

import math
import re
from collections import Counter

from martlens.llm.license_scan import FULL_TEXTS, NOTICES, match_notices, scan_licenses

COLUMNS = "doc_id bigint, path string, text string"


def cosine(a, b):
    split = lambda t: Counter(re.findall(r"[a-z0-9]+(?:[.-][a-z0-9]+)*", t.lower()))
    notices = [split(t) for _, t in NOTICES]
    weight = lambda w: math.log((len(notices) + 1) / (sum(w in n for n in notices) + 1)) + 1
    x, y = ({w: n * weight(w) for w, n in split(t).items()} for t in (a, b))
    return sum(x[w] * y.get(w, 0) for w in x) / math.hypot(*x.values()) / math.hypot(*y.values())


def test_cosine_matches_direct_computation(spark):
    lines = ["Licensed under CC BY-NC 4.0.", "some license", "// released under the MIT license by us", "LICENSE: GNU General Public License version 3", "license"]
    got = {r["line"]: (r["license"], r["cosine"]) for r in match_notices(spark.createDataFrame([(x,) for x in lines * 2], "line string"), 0.01).collect()}
    for line in lines:
        best = max((round(cosine(line, text), 6), name) for name, text in NOTICES)
        assert math.isclose(got[line][1], best[0], abs_tol=2e-6)
    assert got[lines[0]][0] == "CC-BY-NC-4.0" and got[lines[2]][0] == "MIT" and got[lines[3]][0] == "GPL-3.0"


def test_nearest_folder_decides(spark):
    mit, apache = "x\nReleased under the MIT License.\ny", "Licensed under the Apache License, Version 2.0."
    files = [
        (1, "LICENSE", mit), (2, "a/b/COPYING.txt", apache), (3, "a/b/c/d.py", "code"), (4, "a/x.py", None), (5, "a/b/c/e.py", mit),
        (6, None, "text"), (7, "a/b", ""), (8, "ab/license", "no words of one"), (9, None, apache), (10, "a/b/c/d.py", "code"),
    ]
    got = {r["doc_id"]: (r["license"], r["origin"]) for r in scan_licenses(spark.createDataFrame(files, COLUMNS)).collect()}
    assert got == {
        1: ("MIT", "notice"), 2: ("Apache-2.0", "notice"), 3: ("Apache-2.0", "folder"), 4: ("MIT", "folder"), 5: ("MIT", "notice"),
        6: (None, None), 7: ("MIT", "folder"), 8: ("MIT", "folder"), 9: ("Apache-2.0", "notice"), 10: ("Apache-2.0", "folder"),
    }


def test_headers_and_full_texts(spark):
    gpl = """# Made for the test.
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version.

import os
"""
    full = {file.stem: file.read_text("utf-8") for file in FULL_TEXTS.glob("*.txt")}
    bsd = "BSD 3-Clause License\n\nCopyright (c) 2020, Somebody\n\n" + full["BSD-3-Clause"].split("\n", 3)[3]
    files = [(1, "a/x.py", gpl.format(3)), (2, "a/y.py", gpl.format(2)), (3, "b/LICENSE", bsd), (4, "b/c/z.c", "int x;"),
             (5, "c/m.c", "/*\n" + full["BSD-2-Clause"] + "*/\nint y;\n" * 50), (6, "d/n.py", "x = 1\n" * 50)]
    files += [(10 + i, f"{name}/COPYING", text) for i, (name, text) in enumerate(full.items())]
    got = {r["doc_id"]: (r["license"], r["origin"]) for r in scan_licenses(spark.createDataFrame(files, COLUMNS)).collect()}
    assert got == {
        1: ("GPL-3.0", "notice"), 2: ("GPL-2.0", "notice"), 3: ("BSD-3-Clause", "notice"), 4: ("BSD-3-Clause", "folder"),
        5: ("BSD-2-Clause", "notice"), 6: (None, None), **{10 + i: (name, "notice") for i, name in enumerate(full)},
    }


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], COLUMNS)).count() == 0
