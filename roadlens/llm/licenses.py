"""Licences of files: from notices in their text, or from the nearest folder with a licence file.

An SPDX tag counts first.  Otherwise each line that may belong to a notice is
compared, together with the lines after it, with known notices by the cosine of
sparse TF-IDF vectors, as a whole and passage by passage, so that names, years
and line breaks make no difference.  Sentences that deny a licence don't count.  Licence files are searched as one text, for the titles of full
licence texts too.  A file without a notice inherits the licence
of the nearest folder above it that holds a licence file.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored

SIMILAR = 0.6
LICENSE_FILES = r"(?i)(^|/)(licen[cs]e|copying|unlicense)([.-][^/]*)?$"

# Usual notices by licence.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 terms and conditions for use, reproduction, and distribution"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Released under CC0 1.0 Universal public domain dedication"),
    *[(name, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the {license} "
             f"as published by the Free Software Foundation, either version {version} of the License")
      for name, work, license, version in [
          ("GPL-2.0", "program", "GNU General Public License", "2"),
          ("GPL-3.0", "program", "GNU General Public License", "3"),
          ("LGPL-2.1", "library", "GNU Lesser General Public License", "2.1"),
          ("LGPL-3.0", "library", "GNU Lesser General Public License", "3"),
          ("AGPL-3.0", "program", "GNU Affero General Public License", "3")]],
]
NOTICE_LINES = 6            # lines over which a notice may run
# Clauses by which licences with the same first words differ.
MORE_CLAUSES = {"BSD-2-Clause": [("BSD-4-Clause", r"(?i)all\W+advertising\W+materials\W+mentioning"),
                                 ("BSD-3-Clause", r"(?i)endorse\W+or\W+promote\W+products")]}
SPDX_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+() -]*[\w.+)])")
DENIED = re.compile(r"(?i)(?:\b(?:not|never|no longer|cannot be)|n't)\s+(?:\w+\s+){0,3}?"
                    r"(?:licen[cs]ed|released|distributed|covered|available)\b[^.\n]*")

# Titles of full licence texts, which also name other licences further down.
TITLES = [
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-1.0", "GNU General Public License Version 1, February 1989"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-2.0", "GNU Library General Public License Version 2, June 1991"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC0-1.0", "CC0 1.0 Universal"),
]


def terms(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


VOCABULARY = sorted({term for _, notice in NOTICES + TITLES for term in terms(notice)})


def _inverse_frequencies(files: DataFrame) -> tuple[dict[str, float], float]:
    """Weight of each term of the notices over all files, and of any other term."""
    words = F.array_distinct(F.split(F.lower("text"), "[^a-z0-9]+"))
    known = F.array_intersect(words, F.array(*map(F.lit, VOCABULARY)))
    found = {r.term: r.n for r in files.select(F.explode(known).alias("term"))
             .groupBy("term").agg(F.count("*").alias("n")).collect()}     # one row per term of the notices
    total = files.count()
    weights = {t: float(np.log((total + 1) / (found.get(t, 0) + 1)) + 1) for t in VOCABULARY}
    return weights, float(np.log(total + 1) + 1)


def _likeness(words: list[str], notice: dict[str, float], length: int, weights: dict[str, float], other: float) -> float:
    """Largest cosine of ``notice`` with a passage of ``length`` words, or with all ``words``."""
    counts, dot, size, best = Counter(), 0.0, 0.0, 0.0
    for k, word in enumerate(words):
        weight = weights.get(word, other)
        size += weight**2 * (2 * counts[word] + 1)
        counts[word] += 1
        dot += weight * notice.get(word, 0)
        if k >= length:
            gone = words[k - length]
            weight = weights.get(gone, other)
            counts[gone] -= 1
            size -= weight**2 * (2 * counts[gone] + 1)
            dot -= weight * notice.get(gone, 0)
        if k >= length - 1:
            best = max(best, dot / np.sqrt(size))
    whole = {t: n * weights.get(t, other) for t, n in Counter(words).items()}
    return max(best, sum(v * notice.get(t, 0) for t, v in whole.items()) / np.sqrt(sum(v * v for v in whole.values())))


def matched(text: Column, whole: Column, weights: dict[str, float], other: float) -> Column:
    """``license`` and ``similarity`` of the notice most like a line, or like a passage of the ``whole`` text."""

    def known(notices: list[tuple[str, str]]) -> list[tuple[str, dict[str, float], int]]:
        found = []
        for name, notice in notices:
            vector = {t: n * weights[t] for t, n in Counter(terms(notice)).items()}
            size = np.sqrt(sum(v * v for v in vector.values()))
            found.append((name, {t: v / size for t, v in vector.items()}, len(terms(notice))))
        return found

    notices, titles = known(NOTICES), known(TITLES)
    signs = re.compile(r"(?i)licen[cs]e|permi|redistribut|released|\bcc")

    @F.arrow_udf("license string, similarity double")
    def match(texts: pa.Array, wholes: pa.Array) -> pa.Array:
        rows = []
        for value, all_of_it in zip(texts, wholes):
            value, all_of_it, best = value.as_py() or "", all_of_it.as_py(), (0.0, None)
            if tag := SPDX_TAG.search(value):
                rows.append({"license": tag[1], "similarity": 1.0})
                continue
            # Every notice has one of these signs, and no line without one comes near it.
            if signs.search(value):
                value = DENIED.sub("", value)
                lines = value.split("\n")
                parts = {" ".join(lines[k:k + NOTICE_LINES]) for k, line in enumerate(lines) if signs.search(line)}
                for line in {value} if all_of_it else parts:
                    if signs.search(line):
                        words = terms(line)
                        there = set(words)
                        for name, notice, length in titles + notices if all_of_it else notices:
                            # No passage is more like a notice than the share of it that the line has.
                            if sum(v * v for t, v in notice.items() if t in there) >= SIMILAR**2:
                                found = round(_likeness(words, notice, length, weights, other), 9)
                                best = max(best, (found, name), key=lambda x: x[0])
            near = best[0] >= SIMILAR
            name = next((other for other, clause in MORE_CLAUSES.get(best[1], []) if re.search(clause, value)), best[1])
            rows.append({"license": name if near else None, "similarity": float(best[0]) if near else None})
        return pa.array(rows, pa.struct([("license", pa.string()), ("similarity", pa.float64())]))

    return match(text, whole)


def scan(files: DataFrame) -> DataFrame:
    """``files`` (``path``, ``text``, any others but text) with ``license``, ``similarity`` and ``inherited_from``.

    ``inherited_from`` is the folder whose licence file counts, null for a
    notice of the file's own.  Files without either have nulls throughout, and
    so have null texts without a folder.  Repeated rows are all kept.
    """
    weights, other = _inverse_frequencies(files)
    rest = [c for c in files.columns if c != "text"]
    own = stored(files.select(F.struct(*rest).alias("row"), "path", F.regexp_replace(F.coalesce("path", F.lit("")), "/?[^/]*$", "").alias("_folder"),
                              matched(F.col("text"), F.coalesce(F.col("path").rlike(LICENSE_FILES), F.lit(False)), weights, other).alias("_m")))
    given = (own.where(F.col("path").rlike(LICENSE_FILES) & F.col("_m.license").isNotNull())
             .groupBy(F.col("_folder").alias("above"))
             .agg(F.max_by("_m.license", F.struct("_m.similarity", "_m.license")).alias("license")))
    # Every folder meets the folders above it: as many rows as the path has parts.
    parts = F.split("_folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    # Stored, so that the join with it can split a folder that holds very many files.
    inherited = stored(own.select("_folder").distinct().select("_folder", F.explode(F.array_distinct(above)).alias("above"))
                 .join(given, "above").groupBy("_folder")
                 .agg(F.max_by(F.struct("above", "license"), F.length("above")).alias("_from")))
    has_own = F.col("_m.license").isNotNull()
    return (own.join(inherited, "_folder", "left")
            .select("row.*",
                    F.coalesce("_m.license", "_from.license").alias("license"),
                    F.col("_m.similarity").alias("similarity"),
                    F.when(~has_own, F.col("_from.above")).alias("inherited_from")))
