"""Licence notices in documents, by the Dice coefficient over word bigrams.

Texts and templates are normalised to lower-case words without punctuation.  A
notice is a stretch of words whose bigrams agree with those of a template.
Stretches begin and end with a bigram of the template, and only those are
compared whose size can reach the least coefficient at all.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter, OrderedDict, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.tables import read_table

MIN_DICE = 0.8

# Relatives differ in a few words only, so their notices are given whole.
GNU_NOTICE = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
              "Public License as published by the Free Software Foundation, either version {} of the License, or "
              "(at your option) any later version.")
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution. ")
BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
             "promote products derived from this software without specific prior written permission. ")
BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
    "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
    "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
    "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
    "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")

# Usual notices of public licences, by SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
                   "file except in compliance with the License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", GNU_NOTICE.format("program", "General", "2")),
    ("GPL-3.0", GNU_NOTICE.format("program", "General", "3")),
    ("LGPL-2.0", GNU_NOTICE.format("library", "Library General", "2")),
    ("LGPL-2.1", GNU_NOTICE.format("library", "Lesser General", "2.1")),
    ("LGPL-3.0", GNU_NOTICE.format("program", "Lesser General", "3")),
    ("AGPL-3.0", GNU_NOTICE.format("program", "Affero General", "3")),
    ("BSD-2-Clause", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
)

WORD = re.compile(r"[^\W_]+")


def bigrams(text: str) -> list[tuple[str, str]]:
    words = WORD.findall(text.lower())
    return list(zip(words, words[1:]))


class Scanner:
    """Finds the notices of a list of templates in texts."""

    def __init__(self, templates: tuple[tuple[str, str], ...], least: float):
        self.least = least
        self.templates = [(name, frozenset(bigrams(text))) for name, text in templates]
        self.by_bigram: dict[tuple[str, str], list[int]] = defaultdict(list)
        for i, (_, own) in enumerate(self.templates):
            for bigram in own:
                self.by_bigram[bigram].append(i)
        # Of n and m bigrams at most the smaller number agree, so the coefficient
        # can reach the least value only for sizes between these.
        self.sizes = [(len(own) * least / (2 - least) - 1e-9, len(own) * (2 - least) / least + 1e-9)
                      for _, own in self.templates]
        # A notice lacks so few bigrams that it has one of any larger choice of
        # them; the choice with the longest words spares most texts a closer look.
        self.marks = {max(bigram, key=len) for (_, own), (low, _) in zip(self.templates, self.sizes)
                      for bigram in sorted(own, key=lambda b: (-max(map(len, b)), b))[:len(own) - math.ceil(low) + 1]}

    def stretches(self, found: list[tuple[str, str]], hits: dict[tuple[str, str], list[int]]) -> Iterator[tuple]:
        """Coefficient and ends of every stretch of bigrams that can pass for one of its templates.

        ``hits`` has the templates to look for by bigram.  Texts are read backwards,
        with the bigrams in the order in which they come next.  A stretch that ends
        with a repeated bigram is no better than one that ends before, so each start
        takes as long as its template, however often a text repeats itself.
        """
        coming: OrderedDict[tuple[str, str], int] = OrderedDict()
        for start in range(len(found) - 1, -1, -1):
            coming[found[start]] = start
            coming.move_to_end(found[start])
            for i in hits.get(found[start], ()):
                (name, own), high, agreed = self.templates[i], self.sizes[i][1], 0
                for seen, bigram in enumerate(reversed(coming), 1):
                    if seen > high or agreed == len(own):
                        break
                    if bigram in own:
                        agreed += 1
                        if (dice := 2 * agreed / (len(own) + seen)) >= self.least:
                            yield -dice, -len(own), start, coming[bigram] + 1, name

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """(licence, coefficient, begin, end) of the notices in ``text``, best first where they overlap."""
        lower = text.lower()
        if len(lower) != len(text):  # a few capitals have longer small letters
            lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
        if not any(mark in lower for mark in self.marks):
            return []
        words = list(WORD.finditer(lower))
        found = [(a.group(), b.group()) for a, b in zip(words, words[1:])]
        counts = Counter(i for bigram in found for i in self.by_bigram.get(bigram, ()))
        likely = {i for i, count in counts.items() if count >= self.sizes[i][0]}
        if not likely:
            return []
        hits = {bigram: [i for i in own if i in likely] for bigram, own in self.by_bigram.items()}
        begins, ends, notices = [], [], []  # those taken, in order of the text
        for dice, _, start, end, name in sorted(self.stretches(found, hits)):
            at = bisect_right(begins, end)
            if not at or ends[at - 1] < start:
                begins.insert(at, start)
                ends.insert(at, end)
                notices.append((name, -dice, words[start].start(), words[end].end()))
        return notices


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  least: float = MIN_DICE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence notice: (id, license, dice, begin, end), positions in characters.

    Texts without a notice, empty and NULL ones among them, give no row.  NULL
    and repeated ids are kept as they come; other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(templates, least)
        for batch in batches:
            rows = [(key, *notice) for key, text in zip(batch["id"], batch["text"])
                    for notice in scanner.scan(text)]
            yield pd.DataFrame(rows, columns=["id", "license", "dice", "begin", "end"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
            .mapInPandas(run, f"id {kind}, license string, dice double, begin int, end int")
            .withColumnRenamed("id", id_col))


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence notices in every document."""
    return find_licenses(read_table(spark, source_dir, "documents"))
