"""Licences of the files of a source tree.

Lines that may be licence notices are compared with the wording of known
notices by the cosine of their weighted terms. Paragraphs, the comment that a
file begins with and the whole of licence files are compared in the same way
with standard headers and full licence texts, however their lines are wrapped.
A file without a notice of its
own takes the licence of the nearest folder above it that has a licence file.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Usual short notices of each licence.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This program is free software under the terms of the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD 3-clause license."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
]
_GNU = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} Public License as published by "
    "the Free Software Foundation, either version {2} of the License, or (at your option) any later version."
)
#: Standard headers of source files.
HEADERS = [
    ("GPL-2.0", _GNU.format("program", "General", "2")),
    ("GPL-3.0", _GNU.format("program", "General", "3")),
    ("LGPL-2.1", _GNU.format("library", "Lesser General", "2.1")),
    ("LGPL-3.0", _GNU.format("library", "Lesser General", "3")),
    ("AGPL-3.0", _GNU.format("program", "Affero General", "3")),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
                   "writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either "
                   "express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
                "this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
]
#: Full licence texts, a file each.
FULL_TEXTS = Path(__file__).parent / "licenses"
NOTICE_LINE = r"(?i)licen[cs]e|permission is hereby|public domain|free software|CC BY"
#: Every header and full text has one of these.
NOTICE_TEXT = NOTICE_LINE + "|redistribution and use"
BLANK_LINE = r"\n[\s#*/;%-]*\n"
#: A comment in brackets, or else all lines before the first that is no comment.
COMMENT = r"""\A(?:#![^\n]*\n)?\s*(/\*[\s\S]*?\*/|<!--[\s\S]*?-->|\"{3}[\s\S]*?\"{3}|'{3}[\s\S]*?'{3})"""
COMMENT_LINES = r"(?m)\A([\s\S]*?)(?:^(?![ \t\r]*(?:#|//|--|;|%|$)).|\z)"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[a-z]+)?$"


def _terms(text: Column) -> Column:
    """Words in lower case, with version numbers and hyphened names as one."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9]+(?:[.-][a-z0-9]+)*"), F.lit(0))


def _folder(path: Column) -> Column:
    """The folder of a path, empty at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def match_notices(lines: DataFrame, least: float = 0.6) -> DataFrame:
    """(line, license, cosine): the best match of every distinct ``line`` that has one.

    A term weighs more the fewer of the known notices have it. Ties go to the
    licence whose name comes last.
    """
    return _matched(lines.select("line", F.col("line").alias("words")).distinct(), NOTICES, least)


def _matched(lines: DataFrame, notices: list[tuple[str, str]], least: float) -> DataFrame:
    """The best match among ``notices`` of the ``words`` of every ``line``, which can be any key."""
    known = lines.sparkSession.createDataFrame(notices, "license string, notice string")
    n = len(notices)
    known = known.select("license", F.xxhash64("notice").alias("notice"), F.explode(_terms(F.col("notice"))).alias("term"))
    terms = known.groupBy("license", "notice", "term").count()
    weights = terms.groupBy("term").agg((F.log((n + 1) / (F.count(F.lit(1)) + 1)) + 1).alias("weight"))
    rarest = F.lit(n + 1.0)

    def weighed(counted: DataFrame) -> DataFrame:
        return counted.join(F.broadcast(weights), "term", "left").withColumn("w", F.col("count") * F.coalesce("weight", F.log(rarest) + 1))

    length = F.sqrt(F.sum(F.col("w") * F.col("w")))
    notices = weighed(terms)
    notices = notices.join(notices.groupBy("notice").agg(length.alias("length")), "notice").select("license", "notice", "term", (F.col("w") / F.col("length")).alias("share"))
    found = weighed(lines.select("line", F.explode(_terms(F.col("words"))).alias("term")).groupBy("line", "term").count())
    lengths = found.groupBy("line").agg(length.alias("length"))
    # The notices come with this module, so they fit in every task.
    dots = found.join(F.broadcast(notices), "term").groupBy("line", "license", "notice").agg(F.sum(F.col("w") * F.col("share")).alias("dot"))
    return (
        dots.join(lengths, "line").withColumn("cosine", F.round(F.col("dot") / F.col("length"), 6)).where(F.col("cosine") >= least)
        .groupBy("line").agg(F.max(F.struct("cosine", "license")).alias("best")).select("line", "best.license", "best.cosine")
    )


def _texts(files: DataFrame) -> DataFrame:
    """(doc_id, line, words): paragraphs, first comments and whole licence files, with a hash of each as ``line``."""
    text = F.col("text")
    bracketed = F.regexp_extract(text, COMMENT, 1)
    comment = F.when(bracketed != "", bracketed).otherwise(F.regexp_extract(text, COMMENT_LINES, 1))
    whole = F.when(F.col("path").rlike(LICENSE_FILE), text)
    parts = F.concat(F.split(text, BLANK_LINE), F.array(comment, whole))
    found = files.where(text.rlike(NOTICE_TEXT)).select("doc_id", F.explode(F.array_distinct(F.filter(parts, lambda part: part.rlike(NOTICE_TEXT)))).alias("words"))
    return found.select("doc_id", F.md5("words").alias("line"), "words")


def scan_licenses(files: DataFrame, least: float = 0.6) -> DataFrame:
    """(doc_id, path, license, cosine, origin), one row per file of (doc_id, path, text).

    ``origin`` is ``notice`` if the file has a notice, ``folder`` if it takes
    its folder's licence, and null with the licence if there is none. Of several
    notices the closest match counts, for files as for folders. A null path lies
    in no folder, and a null text has no notice.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(NOTICE_LINE))
    candidates = files.where(F.col("text").rlike(NOTICE_LINE)).select("doc_id", F.explode(lines).alias("line"))
    texts = _texts(files)
    full = [(file.stem, file.read_text("utf-8")) for file in sorted(FULL_TEXTS.glob("*.txt"))]
    matched = _matched(texts.groupBy("line").agg(F.first("words").alias("words")), HEADERS + full, least)
    own = (
        candidates.join(match_notices(candidates, least), "line").select("doc_id", "cosine", "license")
        .union(texts.select("doc_id", "line").join(matched, "line").select("doc_id", "cosine", "license")).groupBy("doc_id")
        .agg(F.max(F.struct("cosine", "license")).alias("own"))
    )
    found = files.select("doc_id", "path", _folder(F.col("path")).alias("folder")).join(own, "doc_id", "left")
    folders = (
        found.where(F.col("path").rlike(LICENSE_FILE) & F.col("own").isNotNull()).groupBy(F.col("folder").alias("above"))
        .agg(F.max("own").alias("inherited"))
    )
    # Every folder is looked up once, along the path to the top, however many files it has.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    nearest = (
        found.select("folder").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above")).join(folders, "above")
        .groupBy("folder").agg(F.max_by("inherited", F.length("above")).alias("inherited"))
    )
    return found.join(nearest, "folder", "left").select(
        "doc_id", "path", F.coalesce("own", "inherited")["license"].alias("license"), F.coalesce("own", "inherited")["cosine"].alias("cosine"),
        F.when(F.col("own").isNotNull(), "notice").when(F.col("inherited").isNotNull(), "folder").alias("origin"))
