"""Licences of files, from notices and licence texts in them and from the directories above.

Each line of a file that speaks of a licence, and each run of a few lines around it, is
compared with known notices by the cosine of sparse TF-IDF vectors.  Words that tell
licences, versions and variants apart must agree.  Whole licence texts are known by the
runs of three words that they share with a file.  A file without a notice of its own
inherits that of the licence file in its nearest ancestor directory that has one.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.llm import rolling

# Names of licences, by SPDX identifier.
NAMES = {
    "MIT": ["MIT License"], "ISC": ["ISC License"], "BSL-1.0": ["Boost Software License, Version 1.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"], "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"], "Apache-1.1": ["Apache Software License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0"], "MPL-1.1": ["Mozilla Public License, Version 1.1"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons CC0 1.0 Universal"],
    "GPL-1.0-or-later": ["GNU General Public License", "GNU GPL"],  # no version named: any will do
    "LGPL-2.0-or-later": ["GNU Lesser General Public License", "GNU LGPL"],
}
for _kind, _long, _versions in (("GPL", "General", "1 2 3"), ("LGPL", "Lesser General", "2.1 3"), ("LGPL", "Library General", "2"), ("AGPL", "Affero General", "3")):
    for _v in _versions.split():
        NAMES[f"{_kind}-{_v if '.' in _v else _v + '.0'}"] = [
            f"GNU {_long} Public License, version {_v}", f"GNU {_long} Public License v{_v}", f"GNU {_kind} version {_v}", f"{_kind}v{_v} license"]
for _short, _long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_short}-{_v}"] = [f"CC {_short} {_v}", f"Creative Commons {_long} {_v}", f"Creative Commons {_long} {_v} International License"]
_FREE = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by "
         "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
# Usual notices, by SPDX identifier.
NOTICES = [
    *[(key, f.format(name)) for key, names in NAMES.items() for name in names
      for f in ("{}", "Licensed under {}", "Licensed under the {}", "Released under the {}", "This work is licensed under the {}", "This work is licensed under a {}")],
    *[(key, f"SPDX-License-Identifier: {key}{end}") for key in NAMES for end in (("", "-only", "-or-later") if "GPL" in key and "later" not in key else ("",))],
    *[(key, f"GNU {name} Public License Version {version}") for key, name, version in (
        ("GPL-1.0", "General", "1, February 1989"), ("GPL-2.0", "General", "2, June 1991"), ("GPL-3.0", "General", "3, 29 June 2007"),
        ("LGPL-2.0", "Library General", "2, June 1991"), ("LGPL-2.1", "Lesser General", "2.1, February 1999"),
        ("LGPL-3.0", "Lesser General", "3, 29 June 2007"), ("AGPL-3.0", "Affero General", "3, 19 November 2007"))],
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
                "with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("GPL-2.0", _FREE.format("General", 2)), ("GPL-3.0", _FREE.format("General", 3)), ("LGPL-2.1", _FREE.format("Lesser General", 2.1)),
    ("LGPL-2.0", _FREE.format("Library General", 2)), ("LGPL-3.0", _FREE.format("Lesser General", 3)), ("AGPL-3.0", _FREE.format("Affero General", 3)),
]
TEXTS = Path(__file__).with_name("licence_texts")  # whole licences, each named by its SPDX identifier
# Every notice and licence text has one of these words.
SIGNS = "license licence licensed commons cc cc0 gpl lgpl agpl permission redistribution"
# A notice applies only where all its words among these occur, and no other variant's.
FAMILIES = "mit isc boost bsd apache mozilla gnu gpl lgpl agpl gplv1 gplv2 gplv3 lgplv2 lgplv3 agplv3 creative cc cc0"
VERSIONS = "0 1 2 3 4 5 v1 v2 v3"
VARIANTS = "nc noncommercial commercial nd noderivatives noderivs sa sharealike lesser library affero"
LINES = 8  # the most lines over which a notice is wrapped
LICENCE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying)(?:\.[a-z]+)?$"
# Words end at ASCII white space or punctuation; A-Z count as a-z.  Line breaks stay.
PLAIN = bytes.maketrans((string.ascii_uppercase + string.punctuation).encode(),
                        (string.ascii_lowercase + " " * len(string.punctuation)).encode())


def line_words(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word and the number of its line."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(PLAIN)
    starts, _, hashes = rolling.words(data)
    return hashes.view(np.int64), np.searchsorted(np.flatnonzero(np.frombuffer(data, np.uint8) == 10), starts)


def _known(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Index of each word in the sorted vocabulary, or its length."""
    at = np.searchsorted(vocabulary, hashes)
    return np.where(vocabulary[np.minimum(at, len(vocabulary) - 1)] == hashes, at, len(vocabulary))


def line_weights(files: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Inverse frequency, over all lines of all files, of each vocabulary word; last that of a word seen once."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines, seen = 0, np.zeros(len(vocabulary) + 1, dtype=np.int64)
        for rows in batches:
            for text in rows["text"]:
                hashes, line = line_words(text)
                lines += len(np.unique(line))
                known = _known(hashes, vocabulary)
                pairs = np.unique(line[known < len(vocabulary)] * len(vocabulary) + known[known < len(vocabulary)])
                seen += np.bincount(pairs % len(vocabulary), minlength=len(seen))
        seen[-1] = lines
        yield pd.DataFrame({"word": np.arange(len(seen)), "n": seen})

    counts = dict(files.select("text").mapInPandas(count, "word int, n long").groupBy("word").agg(F.sum("n")).collect())
    seen = np.array([counts.get(i, 0) for i in range(len(vocabulary))] + [0])
    return np.log((1 + counts.get(len(vocabulary), 0)) / (1 + seen)) + 1


def _hashes(words: str) -> np.ndarray:
    return np.unique(line_words(words)[0])


def _triples(hashes: np.ndarray) -> np.ndarray:
    """A hash of each run of three words, once."""
    return np.unique(rolling.grams(hashes.view(np.uint64), 3)) if len(hashes) > 2 else np.zeros(0, np.uint64)


class Texts:
    """Whole licence texts.  A title names the version, so all of it must occur."""

    def __init__(self, texts: dict[str, str]):
        self.names = list(texts)
        triples = [_triples(line_words(t)[0]) for t in texts.values()]
        self.sizes = np.array([len(t) for t in triples])
        self.triples, self.owner = np.concatenate(triples), np.repeat(np.arange(len(triples)), self.sizes)
        heads = [line_words("\n".join([x for x in t.splitlines() if x.strip()][:2]))[0] for t in texts.values()]
        self.titles = [_triples(h if len(h) <= 12 else h[:0]) for h in heads]

    def best(self, hashes: np.ndarray, least: float) -> tuple[str | None, float | None]:
        """The text that shares most with a file, of those it has at least the share ``least`` of."""
        own = _triples(hashes)
        if len(own) < least * self.sizes.min():
            return None, None
        shared = np.bincount(self.owner[np.isin(self.triples, own)], minlength=len(self.names))
        fit = [(n, n / size, name) for n, size, name, title in zip(shared, self.sizes, self.names, self.titles)
               if n >= least * size and np.isin(title, own).all()]
        return (max(fit)[2], float(max(fit)[1])) if fit else (None, None)


def own_licences(files: DataFrame, notices: list[tuple[str, str]], least: float) -> DataFrame:
    """``files`` with ``(licence, score)`` of the licence text or notice most like a part of it, NULL below ``least``."""
    words = [line_words(text)[0] for _, text in notices]
    signs, versions, variants = _hashes(SIGNS), _hashes(VERSIONS), _hashes(VARIANTS)
    marks = np.concatenate([_hashes(FAMILIES), versions, variants])
    vocabulary = np.unique(np.concatenate([*words, marks]))
    weights = line_weights(files, vocabulary)
    templates = np.array([np.bincount(_known(w, vocabulary), minlength=len(weights)) for w in words]) * weights
    templates /= np.linalg.norm(templates, axis=1, keepdims=True)
    needed = np.array([np.isin(marks, w) for w in words])
    open_version = np.array([name.endswith("-or-later") for name, _ in notices])
    barred = ~needed & (np.isin(marks, variants) | (open_version[:, None] & np.isin(marks, versions)))
    marks = np.searchsorted(vocabulary, marks)
    texts = Texts({f.stem: f.read_text("utf-8") for f in sorted(TEXTS.glob("*.txt"))})

    def best(text: str | None) -> tuple[str | None, float | None]:
        hashes, line = line_words(text)
        sign = np.isin(hashes, signs)
        if not sign.any():
            return None, None
        whole = texts.best(hashes, least)
        if whole[0]:
            return whole
        near = np.unique(np.unique(line[sign])[:, None] + np.arange(1 - LINES, LINES))
        keep = np.isin(line, near)
        hashes, line = hashes[keep], line[keep]
        known, found = _known(hashes, vocabulary), (0, 0.0, None)
        lines, row = np.unique(line, return_inverse=True)
        for height in range(1, min(LINES, len(lines)) + 1):
            # Passage i is made of the lines from i on.
            passage = np.concatenate([row - i for i in range(height)])
            inside = (passage >= 0) & (passage <= len(lines) - height)
            passage, term, word = passage[inside], np.tile(known, height)[inside], np.tile(hashes, height)[inside]
            count = len(lines) - height + 1
            other = term == len(vocabulary)
            # Each unknown word is a coordinate of its own: it adds to the length of the vector only.
            terms, times = np.unique(np.stack([passage[other], word[other]]), axis=1, return_counts=True)
            length = np.zeros(count) + np.bincount(terms[0], (times * weights[-1]) ** 2, minlength=count)
            cell, times = np.unique(passage[~other] * len(weights) + term[~other], return_counts=True)
            at, term = cell // len(weights), cell % len(weights)
            value = times * weights[term]
            inner = np.bincount(at, value**2, minlength=count)
            length += inner
            likely = np.flatnonzero((inner >= least**2 * length) & (length > 0))  # no other can reach ``least``
            for i in likely:
                part = slice(*np.searchsorted(at, [i, i + 1]))
                has = np.isin(marks, term[part])
                scores = templates[:, term[part]] @ value[part] / np.sqrt(length[i])
                scores[(needed & ~has).any(axis=1) | (barred & has).any(axis=1)] = 0
                # A notice that names its version counts for more than one that leaves it open.
                for kind in (open_version, ~open_version):
                    top = int(np.where(kind, scores, -1).argmax())
                    if kind[top] and scores[top] >= least:
                        found = max(found, (int(not open_version[top]), round(float(scores[top]), 9), notices[top][0]))
        return (found[2], found[1]) if found[2] else (None, None)

    @F.pandas_udf("licence string, score double")
    def found(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best(t) for t in texts], columns=["licence", "score"]).astype({"score": float, "licence": object})

    return files.withColumn("own", found("text"))


def scan(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = 0.8) -> DataFrame:
    """``doc_id, path, licence, score, licensed_by`` for every row of ``files``.

    ``files`` has ``doc_id, path, text``.  ``licensed_by`` is the directory whose licence
    file applies (``""`` for the root), or NULL where the file has a notice itself or no
    licence is found.  Of several licence files in a directory the best match counts.  A
    file without a path inherits nothing; a NULL or empty text has no notice.
    """
    folder = F.when(F.col("path").contains("/"), F.regexp_replace("path", "/[^/]*$", "")).when(F.col("path").isNotNull(), "")
    rows = own_licences(files.select("doc_id", "path", "text"), notices, least).select("doc_id", "path", "own", folder.alias("folder"))
    licensed = rows.where(F.col("path").rlike(LICENCE_FILE) & F.col("own.licence").isNotNull()).groupBy(F.col("folder").alias("above")).agg(
        F.max_by("own.licence", F.struct("own.score", "own.licence")).alias("inherited"))
    # Ancestors are looked up once per directory, however many files it has.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    folders = rows.where("folder IS NOT NULL").select("folder").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = folders.join(licensed, "above").groupBy("folder").agg(F.max_by(F.struct("above", "inherited"), F.length("above")).alias("near"))
    own = F.col("own.licence").isNotNull()
    return rows.join(nearest, "folder", "left").select(
        "doc_id", "path", F.coalesce("own.licence", "near.inherited").alias("licence"), "own.score", F.when(~own, F.col("near.above")).alias("licensed_by"))
