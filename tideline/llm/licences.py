"""Licence notices in texts, by word-bigram overlap with templates.

Every line, paragraph and whole text is compared with licence templates by the Dice
coefficient: twice the distinct shared word pairs over all word pairs of both.  Two texts can
only be that similar if their sizes are, so most passages are dismissed by counting
their words.  Notices within a longer line are sought around the word pairs of which every
match holds one: in their sentence, and in as many words as the template has.

Covered are Apache 2.0, BSD, CC BY, CC BY-NC and CC BY-SA 4.0, CC0 1.0, the GNU licences AGPL 3, GPL 2
and 3 and LGPL 2.1 and 3, ISC, MIT, MPL 2.0, the Unlicense, and notices that reserve all rights.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Short notices and opening paragraphs by which common licences are declared.
TEMPLATES = {
    "AGPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
        "Licensed under the GNU Affero General Public License, version 3.",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Licensed under the BSD License.",
        "Licensed under the BSD 2-Clause License.",
        "Licensed under the BSD 3-Clause License.",
    ),
    "CC-BY-4.0": ("This work is licensed under a Creative Commons Attribution 4.0 International License.",
                  "Licensed under CC BY 4.0."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",),
    "CC0-1.0": (
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work.",
        "This work is marked with CC0 1.0 Universal.",
        "Licensed under CC0 1.0.",
    ),
    "GPL-2.0": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
        "This work is licensed under the GNU General Public License, version 2.",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Licensed under the ISC License.",
    ),
    "LGPL-2.1": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at "
        "your option) any later version.",
        "Licensed under the GNU Lesser General Public License, version 2.1.",
    ),
    "LGPL-3.0": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
        "Licensed under the GNU Lesser General Public License, version 3.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "all rights reserved": (
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
}
LEAST_DICE = 0.8
# Words too common to tell a notice from other text.
COMMON_WORDS = frozenset("a an and any by for from in is of on or that the this to under with work you".split())


def _marked(text: Column) -> Column:
    """Lower-case letters and digits, and one space for anything else but line ends; a bar
    follows the last word of a sentence."""
    ends = F.regexp_replace(F.translate(text, "|", " "), r"[.!?][\"')\]]*(?=\s|$)", "|")
    plain = F.regexp_replace(F.regexp_replace(ends, r"\r\n?", "\n"), r"[^\p{L}\p{N}\n|]+", " ")
    return F.lower(F.replace(plain, F.lit(" |"), F.lit("|")))


def _plain(marked: Column) -> Column:
    return F.replace(marked, F.lit("|"), F.lit(""))


def _joined(marked: Column) -> Column:
    return F.trim(F.regexp_replace(_plain(marked), r"[ \n]+", " "))


def _size(passage: Column) -> Column:
    """Number of word pairs: that of the spaces."""
    return F.length(passage) - F.length(F.replace(passage, F.lit(" "), F.lit("")))


def _pairs(passage: Column) -> Column:
    words = F.split(passage, " ")
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(1))),
                      lambda a, b: F.when(b.isNotNull(), F.concat_ws(" ", a, b)).otherwise(""))


def _passages(plain: Column) -> Column:
    """The distinct lines, paragraphs and whole of a plain text."""
    def joined(passage: Column) -> Column:
        return F.trim(F.regexp_replace(passage, r"[ \n]+", " "))

    paragraphs = F.split(plain, r"\n ?\n[ \n]*")
    return F.array_distinct(F.concat(F.transform(F.split(plain, "\n"), lambda line: F.trim(line)), F.transform(paragraphs, joined),
                                     F.array(joined(plain))))


def _anchors(pairs: list[str], least_dice: float) -> set[str]:
    """Words of a template of which every match holds one.

    A match shares so many pairs that it can't lack all pairs of these words."""
    size = len(pairs)
    spare = size - least_dice * (size + size * least_dice / (2 - least_dice)) / 2
    chosen: set[str] = set()
    for word in sorted({w for pair in pairs for w in pair.split()}, key=lambda w: (w in COMMON_WORDS, -len(w), w)):
        if sum(not chosen.isdisjoint(pair.split()) for pair in pairs) > spare:
            break
        chosen.add(word)
    return chosen


def _rest(marked: Column, found: Column) -> Column:
    """The words outside the passages found; a lone bar stands for each of those."""
    def line(text: Column) -> Column:
        return F.when(F.array_contains(found, _joined(text)), " | ").otherwise(text)

    paragraphs = F.transform(F.split(marked, r"\n ?\n[ \n]*"), lambda p: F.when(
        F.array_contains(found, _joined(p)), " | ").otherwise(F.array_join(F.transform(F.split(p, "\n"), line), " ")))
    words = F.filter(F.split(F.array_join(paragraphs, "| "), " +"), lambda w: w != "")
    return F.when(F.array_contains(found, _joined(marked)), F.array().cast("array<string>")).otherwise(words)


def _windows(words: Column, ends: Column, places: dict[str, set[tuple[int, int]]]) -> Column:
    """Word ranges that may hold a notice: around each word pair of ``places`` its sentence, and
    the ranges in which it stands where it does in a template."""
    known = F.create_map(*[x for pair, own in sorted(places.items()) for x in (F.lit(pair), F.array(*[
        F.struct(F.lit(at).alias("at"), F.lit(size).alias("size")) for at, size in sorted(own)]))])

    def around(x: Column) -> Column:
        first = F.coalesce(F.array_max(F.filter(ends, lambda e: e < x["at"])) + 1, F.lit(0))
        last = F.coalesce(F.array_min(F.filter(ends, lambda e: e >= x["at"])), F.size(words) - 1)
        return F.array_append(F.transform(F.element_at(known, x["pair"]), lambda t: F.struct(
            F.greatest(x["at"] - t["at"], F.lit(0)).alias("start"), t["size"].alias("words"))),
            F.struct(first.alias("start"), (last - first + 1).alias("words")))

    placed = F.transform(_pairs(_plain(F.array_join(words, " "))), lambda p, i: F.struct(i.alias("at"), p.alias("pair")))
    return F.array_distinct(F.flatten(F.transform(F.filter(placed, lambda x: x["pair"].isin(*places)), around)))


def _apart(windows: Column) -> Column:
    """The best of the windows that overlap; of equals the longest, then the first."""
    ranked = F.array_sort(F.transform(windows, lambda w: F.struct(
        w["best"]["score"].alias("score"), (-w["words"]).alias("longest"), w["start"].alias("start"), w.alias("window"))))
    return F.aggregate(F.transform(ranked, lambda r: r["window"]), F.filter(windows, lambda w: F.lit(False)),
                       lambda kept, w: F.when(F.exists(kept, lambda k: (k["start"] < w["start"] + w["words"]) & (
                           w["start"] < k["start"] + k["words"])), kept).otherwise(F.array_append(kept, w)))


def licence_notices(docs: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES,
                    least_dice: float = LEAST_DICE) -> DataFrame:
    """``doc_id`` and ``notices`` of every text: passages that match a template, each with its
    ``passage`` (normalised), ``licence`` and ``dice``.

    Null and empty texts have none.  A passage that occurs twice is listed once; of
    equally good templates the first by name counts.  Rows are scanned one by one and
    nothing is shuffled, so repeated rows get equal results."""
    rows = [(name, text) for name, notices in templates.items() for text in notices]
    plain = docs.sparkSession.createDataFrame(rows, "licence string, text string").withColumn(
        "plain", _joined(_marked(F.col("text"))))
    read = plain.select("licence", "plain", _size(F.col("plain")).alias("size"),
                        F.array_distinct(_pairs(F.col("plain"))).alias("pairs")).collect()
    known = [(row["licence"], row["size"], [p for p in row["pairs"] if p]) for row in read]
    places: dict[str, set[tuple[int, int]]] = {}
    anchors: set[str] = set()
    for row, (_, _, own) in zip(read, known):
        words, telling = row["plain"].split(), _anchors(own, least_dice)
        anchors |= telling
        for at, pair in enumerate(zip(words, words[1:])):
            if not telling.isdisjoint(pair):
                places.setdefault(" ".join(pair), set()).add((at, len(words)))
    # A passage of n pairs and a template of m reach 2 * min(n, m) / (n + m) at best.
    room = (2 - least_dice) / least_dice

    def fits(size: Column) -> Column:
        return F.exists(F.array(*[F.lit(m) for m in sorted({m for _, m, _ in known})]),
                        lambda m: (size >= m / room) & (size <= m * room))

    def scored(passage: Column) -> Column:
        size = passage["size"]
        scores = [F.when((size >= m / room) & (size <= m * room), F.struct(
            (-2 * F.size(F.array_intersect(passage["pairs"], F.array(*map(F.lit, own)))) / (size + m)).alias("score"),
            F.lit(name).alias("licence"))) for name, m, own in known]
        return F.array_min(F.array(*scores))

    def matching(passages: Column) -> Column:
        """Passages with their best template, if that is similar enough."""
        paired = F.transform(F.filter(passages, lambda p: fits(_size(p["passage"]))), lambda p: p.withField(
            "size", _size(p["passage"])).withField("pairs", _pairs(p["passage"])))
        tested = F.transform(paired, lambda p: F.struct(
            p["passage"].alias("passage"), p["start"].alias("start"), p["words"].alias("words"), scored(p).alias("best")))
        return F.filter(tested, lambda p: p["best"]["score"] <= -least_dice)

    # Most texts hold none of a few long words and are done after one look.
    tests = [F.contains("lower", F.lit(word)) for word in sorted(anchors) if len(word) > 3]
    if short := [word for word in sorted(anchors) if len(word) <= 3]:
        tests.append(F.col("lower").rlike(rf"(?<![a-z0-9])(?:{'|'.join(short)})(?![a-z0-9])"))
    possible = functools.reduce(lambda a, b: a | b, tests)
    marked = docs.select("doc_id", "text", F.lower("text").alias("lower")).select(
        "doc_id", _marked(F.when(possible, F.col("text")).otherwise("")).alias("marked"))
    found = marked.withColumn("found", matching(F.transform(_passages(_plain(F.col("marked"))), lambda p: F.struct(
        p.alias("passage"), F.lit(0).alias("start"), F.lit(0).alias("words")))))
    rest = found.withColumn("rest", _rest(F.col("marked"), F.col("found.passage"))).withColumn(
        "ends", F.filter(F.transform("rest", lambda w, i: F.when(w.endswith("|"), i)), lambda i: i.isNotNull()))
    windows = F.transform(_windows(F.col("rest"), F.col("ends"), places), lambda w: F.struct(
        F.array_join(F.slice("rest", w["start"] + 1, w["words"]), " ").alias("passage"), w["start"].alias("start"),
        w["words"].alias("words")))
    # None reaches into a passage found before.
    free = F.transform(F.filter(windows, lambda w: ~F.concat(F.lit(" "), w["passage"]).contains(" |")),
                       lambda w: w.withField("passage", _plain(w["passage"])))
    within = rest.select("doc_id", "found", matching(free).alias("within"))
    return within.select("doc_id", F.array_distinct(F.transform(F.concat("found", _apart(F.col("within"))), lambda p: F.struct(
        p["passage"].alias("passage"), p["best"]["licence"].alias("licence"),
        (-p["best"]["score"]).alias("dice")))).alias("notices"))


def licence_report(spark: SparkSession, root: str) -> DataFrame:
    """Licences declared in all documents: their sorted names and the notices."""
    notices = licence_notices(spark.read.parquet(f"{root}/documents.parquet"))
    names = F.array_sort(F.array_distinct(F.col("notices.licence")))
    return notices.select("doc_id", F.size("notices").alias("n_notices"), names.alias("licences"), "notices")
