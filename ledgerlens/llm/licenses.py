"""Find license notices in texts, with DataFrame operations only.

A notice is found in two steps.  MinHash bands over overlapping windows of a
text's word shingles retrieve templates that have a window with the same
smallest hash.  Windows start at every shingle, so an unchanged stretch as
long as a template's window is always retrieved, and a changed one with
probability 1 - (1 - s)^bands at similarity s: above 0.99 from s = 0.7.  Then
the share of the template's shingles near that place is computed exactly.
Where several notices match in one place, the most complete one counts: many
differ from each other by a word or a version.  Notices of fewer than five
words are looked up as one whole sequence.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.storage import materialise

SHINGLE = 5
BANDS = 4

_GNU = ("This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General Public "
        "License as published by the Free Software Foundation")
_LATER = ", either version {0} of the License, or (at your option) any later version"
_WORK = "This work is licensed under the GNU {0}General Public License, version {1}"
_CC = "This work is licensed under a Creative Commons Attribution{0} 4.0 International License"
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met")
_BSD_CLAUSES = (
    ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution. ")
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission. ")
_BSD_END = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
_ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted")

# Standard notices and openings of license texts, by SPDX identifier; "-text" marks a second wording of a license.
NOTICES = {
    "AGPL-3.0": _WORK.format("Affero ", 3),
    "AGPL-3.0-or-later": _GNU.format("program", "Affero ") + _LATER.format(3),
    "AGPL-3.0-text": "GNU Affero General Public License Version 3, 19 November 2007",
    "All-rights-reserved": "All rights reserved",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0-text": "Apache License Version 2.0, January 2004",
    "BSD": _BSD,
    "BSD-2-Clause": _BSD + _BSD_CLAUSES + _BSD_END,
    "BSD-3-Clause": _BSD + _BSD_CLAUSES + _BSD_NAMES + _BSD_END,
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0",
    "CC-BY-4.0": _CC.format(""),
    "CC-BY-4.0-text": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-NC-4.0-text": _CC.format("-NonCommercial"),
    "CC-BY-NC-ND-4.0": _CC.format("-NonCommercial-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _CC.format("-NonCommercial-ShareAlike"),
    "CC-BY-ND-4.0": _CC.format("-NoDerivatives"),
    "CC-BY-SA-4.0": _CC.format("-ShareAlike"),
    "CC-BY-SA-4.0-text": "Licensed under CC BY-SA 4.0",
    "CC0-1.0": "has waived all copyright and related or neighboring rights to",
    "CC0-1.0-text": "CC0 1.0 Universal",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "GPL": _GNU.format("program", ""),
    "GPL-2.0": _WORK.format("", 2),
    "GPL-2.0-or-later": _GNU.format("program", "") + _LATER.format(2),
    "GPL-2.0-text": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": _WORK.format("", 3),
    "GPL-3.0-or-later": _GNU.format("program", "") + _LATER.format(3),
    "GPL-3.0-text": "GNU General Public License Version 3, 29 June 2007",
    "ISC": _ISC + ", provided that the above copyright notice and this permission notice appear in all copies",
    "0BSD": _ISC + ". The software is provided \"as is\" and the author disclaims all warranties",
    "LGPL-2.1": _WORK.format("Lesser ", 2.1),
    "LGPL-2.1-or-later": _GNU.format("library", "Lesser ") + _LATER.format(2.1),
    "LGPL-2.1-text": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": _WORK.format("Lesser ", 3),
    "LGPL-3.0-or-later": _GNU.format("program", "Lesser ") + _LATER.format(3),
    "LGPL-3.0-text": "GNU Lesser General Public License Version 3, 29 June 2007",
    "MIT": "Released under the MIT License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
            "liable for any damages arising from the use of this software",
}


def _words(text: str) -> list[str]:
    return [w for w in re.split(r"[^\w]+", text.lower()) if w]


def telling_words(notices: dict[str, str], containment: float) -> list[str]:
    """Words of which every sufficiently complete copy of a notice must hold at least one.

    The chosen words touch more than ``1 - containment`` of each notice's
    shingles, so a copy without any of them misses too many shingles.
    """
    chosen: set[str] = set()
    for text in notices.values():
        words = _words(text)
        shingles = [set(s) for s in {tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))}]
        while sum(not s & chosen for s in shingles) >= containment * len(shingles) - 1e-9:
            open_words = {w for s in shingles if not s & chosen for w in s}
            chosen.add(max(open_words, key=lambda w: (len(w), w)))
    return sorted(chosen)


def _shingles(words: Column) -> Column:
    last = F.size(words) - SHINGLE
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                                         lambda i: F.xxhash64(F.slice(words, i + 1, F.lit(SHINGLE)))))


def _window_minima(shingles: Column, band: int, doublings: int) -> Column:
    """Smallest hash of the band in the window of ``2 ** doublings`` shingles that starts at each shingle."""
    low = F.transform(shingles, lambda s: F.xxhash64(s, F.lit(band)))
    for k in range(doublings):
        # one array element binds the value of ``low``, which is used twice, so that it is computed once
        low = F.transform(F.array(low), lambda a: F.zip_with(
            a, F.slice(a, F.lit(2**k + 1), F.greatest(F.size(a), F.lit(1))), lambda x, y: F.least(x, F.coalesce(y, x))))[0]
    return low


def _minima(rows: DataFrame, key: str, sizes: list[int]) -> DataFrame:
    """One row per window: its key, place, size (as doublings), band and smallest hash."""
    every = F.array(*[F.struct(F.lit(d).alias("doublings"), F.lit(b).alias("band"),
                               _window_minima(F.col("shingles"), b, d).alias("low"))
                      for d in sizes for b in range(BANDS if d else 1)])  # equal single shingles need one band
    return (rows.select(key, F.explode(every).alias("w"))
            .select(key, "w.doublings", "w.band", F.posexplode("w.low").alias("place", "low")))


def _whole(words: Column, notices: dict[str, str]) -> Column:
    """Notices that the words hold as one sequence, with the position of the first."""
    text = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    found = []
    for name, notice in notices.items():
        at = F.instr(text, f" {' '.join(_words(notice))} ")
        before = F.substring(text, F.lit(1), at - 1)
        found.append(F.when(at > 0, F.struct(F.lit(name).alias("license"), (
            F.length(before) - F.length(F.replace(before, F.lit(" "), F.lit("")))).cast("int").alias("first_word"))))
    return F.array_compact(F.array(*found)) if found else F.array().cast("array<struct<license:string,first_word:int>>")


def _most_complete(matches: DataFrame) -> DataFrame:
    """Matches without those that overlap a match of more shingles, or of as many from a shorter notice."""
    reach = 512  # words; more than any match spans beyond its neighbours
    near = F.floor(F.col("first_word") / reach)
    rivals = matches.select(
        F.col("doc_id").alias("o_doc"), F.col("first_word").alias("o_first"), F.col("last_word").alias("o_last"),
        F.struct("matched", "containment").alias("o_rank"), F.explode(F.array(near - 1, near, near + 1)).alias("o_near"))
    beaten = ((F.col("doc_id") == F.col("o_doc")) & (near == F.col("o_near")) & (F.col("first_word") <= F.col("o_last"))
              & (F.col("o_first") <= F.col("last_word")) & (F.struct("matched", "containment") < F.col("o_rank")))
    return matches.join(rivals, beaten, "left_anti")


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None, containment: float = 0.75) -> DataFrame:
    """License notices of every whole text: one row per document and license.

    Returns ``doc_id``, ``license``, ``containment`` (largest share of the
    notice's five-word shingles found in one place) and ``first_word``
    (position of that place in the text's words).  Case and punctuation do
    not matter.  A notice of fewer than five words must be there unchanged.

    Null and empty texts and rows without a doc_id have no notices.  Repeated
    documents give one row.  Other columns are ignored.
    """
    spark, notices = docs.sparkSession, notices or NOTICES
    short = {name: text for name, text in notices.items() if len(_words(text)) < SHINGLE}
    if not all(map(_words, short.values())):
        raise ValueError("a notice needs at least one word")
    lengths = {name: len(_words(text)) - SHINGLE + 1 for name, text in notices.items() if name not in short}
    doublings = {name: min(3, max(0, (n // 2).bit_length() - 1)) for name, n in lengths.items()}  # half a notice or less
    templates = spark.createDataFrame(
        [(name, _words(text), lengths[name], doublings[name]) for name, text in notices.items() if name in lengths],
        "license string, words array<string>, n int, own int").withColumn("shingles", _shingles(F.col("words")))
    sizes = sorted(set(doublings.values()))

    holds = F.lit(False)
    lower = F.lower("text")
    for word in telling_words(notices, containment):
        holds = holds | lower.contains(word)
    texts = materialise(docs.where(F.col("doc_id").isNotNull() & holds)
             .select(F.col("doc_id").cast("long").alias("doc_id"),
                     F.filter(F.split(lower, r"(?U)[^\w]+"), lambda w: w != "").alias("words"))
             .select("doc_id", _shingles(F.col("words")).alias("shingles"), _whole(F.col("words"), short).alias("whole"))
             .where("shingles is not null or size(whole) > 0"), "license-texts")
    whole = texts.select("doc_id", F.inline("whole")).groupBy("doc_id", "license").agg(
        F.lit(1.0).alias("containment"), F.min("first_word").alias("first_word"))
    if not lengths:
        return whole

    wanted = (_minima(templates, "license", sizes).join(templates.select("license", "own", "n"), "license")
              .where("doublings = own and place <= n - shiftleft(1, own)")
              .select("license", "n", "doublings", "band", "low").distinct())
    near = (_minima(texts, "doc_id", sizes).join(F.broadcast(wanted), ["doublings", "band", "low"])  # the notices' own windows
            .select("doc_id", "license", "n", "place").distinct())
    parts = templates.select("license", F.size(F.array_distinct("shingles")).alias("different"),
                             F.explode("shingles").alias("shingle")).distinct()
    hits = (texts.select("doc_id", F.posexplode("shingles").alias("at", "shingle"))
            .join(F.broadcast(parts), "shingle").select("doc_id", "license", "different", "at", "shingle"))
    found = (near.join(hits, ["doc_id", "license"]).where("at between place - n and place + 2 * n")
             .groupBy("doc_id", "license", "n", "place")
             .agg(F.count_distinct("shingle").alias("matched"), F.min("at").alias("first_word"), F.max("at").alias("last_word"),
                  F.first("different").alias("different"))
             .withColumn("containment", F.col("matched") / F.col("different")).where(F.col("containment") >= containment))
    matches = materialise(found.groupBy("doc_id", "license", "first_word", "last_word").agg(
        F.max("matched").alias("matched"), F.max("containment").alias("containment")), "license-matches")
    return _most_complete(matches).groupBy("doc_id", "license").agg(
        F.max("containment").alias("containment"),
        F.min_by("first_word", F.struct(-F.col("containment"), "first_word")).alias("first_word")).unionByName(whole)
