"""Finds licence notices in texts by comparing their lines and runs of words with templates.

A text's lines, and a short text as a whole, are normalised to lower-case words and compared
with each template by the Dice coefficient of their sets of word pairs: twice the shared
pairs over the sum of both sizes.  A coefficient of ``least`` or more is possible only if the
sizes differ by less than a factor (2 - least) / least.  So each template is listed under every size
that it can match, and a plain equality join on the size leaves only those candidates.

**Notices within text.**  Every run of as many words as a template has is compared with it too,
across line ends and inside long lines.  A match shares at least least / (2 - least) of the
template's pairs, so only runs around that many of them are looked at.  Shorter runs aren't
compared: without its first words, a GPL notice is as good as one of the LGPL.

**Similar licences.**  Many notices differ in a name or a number only.  So a match must hold the same
``MARKS`` as its template, and gives way to a better match of another licence that overlaps it.

**Odd rows.**  Null, empty and one-word texts match nothing.  Rows that share an id are
one document with all their lines; rows with a null id are one document too.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.llm.staging import staged

_GNU = ("{0} is free software{2} you can redistribute it and/or modify it under the terms of the GNU "
        "{1}General Public License as published by the Free Software Foundation{3} either version {4} "
        "of the License, or (at your option) any later version.")
_GNU_TITLE = ("GNU {0}GENERAL PUBLIC LICENSE Version {1} Copyright (C) {2} Free Software Foundation, "
              "Inc. Everyone is permitted to copy and distribute verbatim copies of this license "
              "document, but changing it is not allowed.")
_BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are "
              "permitted provided that the following conditions are met: 1. Redistributions of source "
              "code must retain the above copyright notice, this list of conditions and the following "
              "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
              "this list of conditions and the following disclaimer in the documentation and/or other "
              "materials provided with the distribution. ")
_BSD_NAME = ("3. Neither the name of the copyright holder nor the names of its contributors may be used "
             "to endorse or promote products derived from this software without specific prior written "
             "permission. ")
_BSD_END = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS "
            "OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
            "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.")
#: Notices by the licence's SPDX identifier.  Long licences are told by how their text begins.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not '
                   "use this file except in compliance with the License.",
                   "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND "
                   "CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"],
    "MIT": ["Released under the MIT License.", "This project is licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the Software '
            "without restriction, including without limitation the rights to use, copy, modify, "
            "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
            "permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions:"],
    "ISC": ["Licensed under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                _GNU.format("This program", "", ":", ",", "3"),
                _GNU_TITLE.format("", "3, 29 June 2007", "2007")],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                _GNU.format("This program", "", ";", ";", "2"),
                _GNU_TITLE.format("", "2, June 1991", "1989, 1991")],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3.",
                 _GNU.format("This library", "Lesser ", ":", ",", "3"),
                 _GNU_TITLE.format("LESSER ", "3, 29 June 2007", "2007")],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1.",
                 _GNU.format("This library", "Lesser ", ";", ";", "2.1"),
                 _GNU_TITLE.format("LESSER ", "2.1, February 1999", "1991, 1999")],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3.",
                 _GNU.format("This program", "Affero ", ":", ",", "3"),
                 _GNU_TITLE.format("AFFERO ", "3, 19 November 2007", "2007")],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", _BSD_START + _BSD_END],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", _BSD_START + _BSD_NAME + _BSD_END],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons "
                  "Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons "
                     "Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons "
                     "Attribution-NonCommercial 4.0 International License."],
    "CC0-1.0": ["This work is dedicated to the public domain under CC0 1.0."],
}
#: Word pairs that tell licences of one family apart.  A match has those of its template, no others.
MARKS = ("gnu general", "gnu lesser", "gnu affero", "gnu library", "version 1", "version 2", "version 3",
         "2 1", "v 1", "v 2", "v 3", "bsd 2", "bsd 3", "bsd 4", "by 4", "by 3", "by sa", "by nc", "by nd",
         "nc sa", "nc nd", "attribution 4", "attribution 3", "attribution sharealike",
         "attribution noncommercial", "attribution noderivatives", "noncommercial sharealike",
         "noncommercial noderivatives")
#: Least coefficient of a match.
LEAST = 0.8
#: What parts words.
BETWEEN_WORDS = r"[^\p{L}\p{N}]+"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), BETWEEN_WORDS), lambda w: w != "")


def _all_pairs(words: Column) -> Column:
    first = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    rest = F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(first, rest, lambda a, b: F.concat_ws(" ", a, b))


def _pairs(words: Column) -> Column:
    return F.array_distinct(_all_pairs(words))


def telling_words(templates: Mapping[str, list[str]], least: float) -> list[str]:
    """Words of which every match has at least one.

    A match shares at least least / (2 - least) of a template's pairs.  So it can't
    lack all pairs of a few words, the longest here, that together stand in more than the rest.
    """
    telling = set()
    for text in (t for texts in templates.values() for t in texts):
        words = re.findall(r"[^\W_]+", text.lower())
        pairs = set(zip(words, words[1:], strict=False))
        missing = len(pairs) * (1 - least / (2 - least)) + 1e-6
        covered: set[tuple[str, str]] = set()
        for word in sorted(set(words), key=lambda w: (w not in telling, -len(w), w)):
            if len(covered) > missing:
                break
            covered |= {p for p in pairs if word in p}
            telling.add(word)
    return sorted(telling)


def _template_pairs(spark: SparkSession, templates: Mapping[str, list[str]]) -> DataFrame:
    """``license, template_pairs, reach``: distinct word pairs, and how many there are with repeats."""
    rows = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(t).alias("notice"))
                     for name, texts in templates.items() for t in texts])
    words = _words(F.col("notice"))
    return spark.range(1).select(F.inline(rows)).select(
        "license", _pairs(words).alias("template_pairs"), (F.size(words) - 1).alias("reach"))


def _sized_templates(spark: SparkSession, templates: Mapping[str, list[str]],
                     least: float) -> DataFrame:
    """Templates as word pairs, once for each number of pairs that a match can have."""
    size = F.size("template_pairs")
    # A little wider, so that rounding excludes no size that is just possible.
    sizes = F.sequence(F.ceil(size * least / (2 - least) - 1e-6).cast("int"),
                       F.floor(size * (2 - least) / least + 1e-6).cast("int"))
    return _template_pairs(spark, templates).drop("reach").withColumn("size", F.explode(sizes))


def _runs(lines: DataFrame, templates: Mapping[str, list[str]], least: float) -> DataFrame:
    """``key, line, first, words, pairs, license, template_pairs``: runs that share enough pairs with a
    template to match it, if they lie close together; ``line`` is -1 for a run across line ends."""
    known = _template_pairs(lines.sparkSession, templates)
    every = F.broadcast(known.select(F.explode("template_pairs").alias("pair"))
                        .agg(F.collect_set("pair").alias("every")))
    telling = F.array(*map(F.lit, telling_words(templates, least)))
    texts = (lines.withColumn("words", F.flatten("lines"))
             .where((F.size("words") > 1) & F.arrays_overlap("words", telling))
             .select("key", "lines", _all_pairs(F.col("words")).alias("all_pairs"))
             .crossJoin(every).withColumn("common", F.array_intersect("all_pairs", "every"))
             .where(F.size("common") > 0).drop("every"))
    needed = F.ceil(F.size("template_pairs") * least / (2 - least) - 1e-6).cast("int")
    likely = texts.join(F.broadcast(known.withColumn("needed", needed)),
                        F.size(F.array_intersect("common", "template_pairs")) >= F.col("needed"))
    hits = F.filter(F.sequence(F.lit(1), F.size("all_pairs")), lambda i: F.array_contains(
        F.col("template_pairs"), F.get("all_pairs", i - 1)))

    def starts(hit: Column, i: Column) -> Column:
        """Where runs begin that hold this pair of the template and the next ones needed."""
        low = F.greatest(F.lit(1), F.get("hits", i + F.col("needed") - 1) - F.col("reach") + 1)
        high = F.least(hit, F.size("all_pairs") - F.col("reach") + 1)
        return F.when(F.get("hits", i + F.col("needed") - 1).isNotNull() & (low <= high),
                      F.sequence(low, F.greatest(low, high)))

    def run(start: Column) -> Column:
        first, last = F.get("line_of", start - 1), F.get("line_of", start - 1 + F.col("reach"))
        return F.struct(F.when(first == last, first).otherwise(-1).alias("line"),
                        (start - 1).alias("first"), (F.col("reach") + 1).alias("words"),
                        F.array_distinct(F.slice("all_pairs", start, F.col("reach"))).alias("pairs"))

    line_of = F.flatten(F.transform("lines", lambda words, i: F.array_repeat(i, F.size(words))))
    return (likely.withColumns({"hits": hits, "line_of": line_of})
            .withColumn("starts", F.array_distinct(F.flatten(F.array_compact(
                F.transform("hits", starts)))))
            .select("key", "license", "template_pairs", F.inline(F.transform("starts", run))))


def _best_of_overlapping(matches: DataFrame) -> DataFrame:
    """Leaves out matches that overlap a better one of another licence."""
    # Runs that begin close together show the same notice; the best one stands for them.
    matches = (matches.groupBy("key", "license", F.floor(F.col("first") / F.col("words")).alias("cell"))
               .agg(F.max_by(F.struct("similarity", "shared", "line", "first", "words"),
                             F.struct("similarity", "shared", -F.col("first"))).alias("m"))
               .select("key", "license", "m.*"))
    longest = matches.agg(F.max("words")).first()[0] or 0
    near = Window.partitionBy("key").orderBy("first").rangeBetween(-longest, longest)
    rank = F.struct("similarity", "shared", "license")
    others = F.collect_list(F.struct("first", "words", "license", rank.alias("rank"))).over(near)
    beaten = F.exists("near", lambda o: (o["license"] != F.col("license")) & (o["rank"] > rank)
                      & (o["first"] < F.col("first") + F.col("words"))
                      & (F.col("first") < o["first"] + o["words"]))
    return matches.withColumn("near", others).where(~beaten).drop("near")


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: Mapping[str, list[str]] = TEMPLATES,
                  least: float = LEAST) -> DataFrame:
    """``id, licenses, license, similarity, line``: all licences found and the best match.

    Every document has a row; without a match its list is empty and the rest null.
    ``line`` counts from 0; -1 is the text as a whole, or a notice across line ends.
    """
    own = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    key = F.struct("id", F.xxhash64("text").alias("text"), F.char_length("text").alias("length"))
    lines = own.select(key.alias("key"), F.transform(F.split("text", r"\R"), _words).alias("lines"))
    before = F.aggregate(F.slice("lines", 1, F.col("line")), F.lit(0), lambda n, w: n + F.size(w))
    # A text of one line is that line; else the whole text comes after its lines.
    parts = F.when(F.size("lines") > 1, F.concat("lines", F.array(F.flatten("lines")))
                   ).otherwise(F.col("lines"))
    telling = F.array(*map(F.lit, telling_words(templates, least)))
    inner = F.col("line") < F.size("lines")
    pairs = (lines.select("key", "lines", F.posexplode(parts).alias("line", "part"))
             .where((F.size("part") > 1) & F.arrays_overlap("part", telling))
             .select("key", F.when(inner, F.col("line")).otherwise(-1).alias("line"),
                     F.when(inner, before).otherwise(0).alias("first"), F.size("part").alias("words"),
                     _pairs(F.col("part")).alias("pairs"))
             .withColumn("size", F.size("pairs")))
    # A few hundred rows, whatever the documents.
    candidates = F.broadcast(_sized_templates(docs.sparkSession, templates, least))
    compared = pairs.join(candidates, "size").drop("size").unionByName(_runs(lines, templates, least))
    marks = F.array(*map(F.lit, MARKS))

    def marked(held: str) -> Column:
        return F.array_sort(F.array_intersect(held, marks))

    matches = staged(
        compared.withColumn("shared", F.size(F.array_intersect("pairs", "template_pairs")))
        .withColumn("similarity", 2 * F.col("shared") / (F.size("pairs") + F.size("template_pairs")))
        .where((F.col("similarity") >= least) & (marked("pairs") == marked("template_pairs")))
        .drop("pairs", "template_pairs"))
    best = F.max(F.struct("similarity", (-F.col("line")).alias("up"), "license"))
    found = (_best_of_overlapping(matches).groupBy(F.col("key.id").alias("found_id"))
             .agg(F.array_sort(F.collect_set("license")).alias("licenses"), best.alias("best")))
    return (own.select("id").join(found, F.col("id").eqNullSafe(F.col("found_id")), "left")
            .select("id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
                    "best.license", "best.similarity", (-F.col("best.up")).alias("line")))
