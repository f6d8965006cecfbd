"""License notices in documents, found by patience alignment with templates."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.common import read_table
from paddock.llm.decontaminate import words_of

#: Notices to look for, by SPDX name; several texts of one license are told apart by what follows the space.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MIT text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "ISC text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies"
    ),
    "BSD text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "Apache-2.0 notice": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at"
    ),
    "MPL-2.0 notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0",
    "BSD": "Released under the BSD License",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License",
    "ISC": "Released under the ISC License",
    "CC0-1.0": "Licensed under CC0 1.0",
}
for _name, _kind, _versions in (("GPL", "", ("2", "3")), ("LGPL", "Lesser ", ("2.1", "3")), ("LGPL", "Library ", ("2",)), ("AGPL", "Affero ", ("3",))):
    for _version in _versions:
        _license = f"{_name}-{_version if '.' in _version else _version + '.0'}"
        NOTICES[_license] = f"licensed under the GNU {_kind}General Public License, version {_version}"
        NOTICES[f"{_license} notice"] = (
            f"is free software: you can redistribute it and/or modify it under the terms of the GNU {_kind}General Public License as published by "
            f"the Free Software Foundation, either version {_version} of the License, or (at your option) any later version")
for _code, _title in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version in ("3.0", "4.0"):
        NOTICES[f"CC-{_code}-{_version}"] = f"Licensed under CC {_code} {_version}"
        NOTICES[f"CC-{_code}-{_version} notice"] = f"licensed under a Creative Commons {_title} {_version}"
NOTICES |= {f"{path.stem} whole": path.read_text("utf-8") for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}

#: Words that tell a license from its relatives: a notice must have those of its template, and numbers if it is short.
TELLING = set(words_of("MIT BSD ISC Apache Mozilla Lesser Library Affero CC0 BY NC ND SA Attribution NonCommercial NoDerivatives ShareAlike endorse"))
#: Words that make another license of one with the first word, wherever they are put in.
CHANGING = {b"gnu": set(words_of("Lesser Library Affero")), b"cc": set(words_of("NC ND SA")),
            b"creative": set(words_of("NonCommercial NoDerivatives ShareAlike"))}
#: Words of a notice that counts as short.
SHORT = 100


def align(text: list, template: list) -> list[tuple[int, int]]:
    """Matching places (in text, in template), both rising, by patience alignment.

    Words that stand once in either side are anchors if they lie on the longest
    rising subsequence; the gaps between them are aligned in the same way.
    Equal words at a gap's ends match as well, which also serves gaps without
    any unique word.
    """
    found, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        once = [{w for w, n in Counter(side).items() if n == 1} for side in (text[a:b], template[c:d])]
        place = {w: i for i, w in enumerate(template[c:d], c) if w in once[0] and w in once[1]}
        pairs = [(i, place[w]) for i, w in enumerate(text[a:b], a) if w in place]
        anchors = rising(pairs)
        found += anchors
        if anchors:
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(found)


def rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest part of ``pairs``, sorted by their first number, whose second numbers rise too."""
    tails, ends, before = [], [], {}
    for at, (_, value) in enumerate(pairs):
        i = bisect_left(tails, value)
        tails[i:i + 1], ends[i:i + 1] = [value], [at]
        before[at] = ends[i - 1] if i else None
    chain, at = [], ends[-1] if ends else None
    while at is not None:
        chain.append(pairs[at])
        at = before[at]
    return chain[::-1]


def whole_notice(words: list, template: list, matches: list[tuple[int, int]], first: int) -> list[tuple[int, int]]:
    """``matches``, or a better alignment with the words around the place where most of them put the template."""
    place, slack = sorted(i - j for i, j in matches)[len(matches) // 2], len(template) // 4
    low = max(first, place - slack)
    again = [(low + i, j) for i, j in align(words[low:place + len(template) + slack], template)]
    return max(matches, again, key=lambda m: (len(m), m[0][0] - m[-1][0]) if m else (0, 0))


class Templates:
    def __init__(self, notices: dict[str, str], least: float):
        self.words = {name: words_of(text) for name, text in notices.items()}
        self.least = least
        self.number = {w: i for i, w in enumerate(sorted({w for words in self.words.values() for w in words}))}
        self.copies = {name: np.bincount([self.number[w] for w in words], minlength=len(self.number) + 1) for name, words in self.words.items()}
        self.telling = {name: {w for w in words if w in TELLING or w.isdigit() and len(words) <= SHORT} for name, words in self.words.items()}
        self.needed = {name: np.array([self.number[w] for w in words], np.int64) for name, words in self.telling.items()}
        self.changing = {name: set().union(*(more for word, more in CHANGING.items() if word in words)) for name, words in self.words.items()}

    def starts(self, name: str, codes: np.ndarray, known: np.ndarray, reach: int) -> list[int]:
        """Places from which ``reach`` words hold enough of the template's, each as often as it stands there at most."""
        copies, need = self.copies[name], self.least * len(self.words[name])
        at = known[copies[codes[known]] > 0]
        near = np.searchsorted(at, at + reach) - np.arange(len(at)) >= need
        if not near.any():
            return []
        order = np.argsort(codes[at], kind="stable")
        word = codes[at][order]
        back = np.arange(len(at)) - copies[word]
        full = (back >= 0) & (word[back] == word)
        # a word counts from every start that is in reach and has not yet met all its copies
        low = np.maximum(np.where(full, at[order][back], -1), at[order] - reach) + 1
        size = len(codes) + 2
        held = np.cumsum(np.bincount(np.maximum(low, 0), minlength=size) - np.bincount(at + 1, minlength=size))
        return at[near & (held[at] >= need)].tolist()

    def fits(self, name: str, words: list, matches: list[tuple[int, int]]) -> bool:
        """Whether the aligned words are enough, and are this license's and no relative's."""
        template = self.words[name]
        if len(matches) < self.least * len(template) or not self.telling[name] <= {template[j] for _, j in matches}:
            return False
        aligned = {i for i, _ in matches}
        return not any(words[i] in self.changing[name] and i not in aligned for i in range(matches[0][0], matches[-1][0]))

    def find(self, text: str | None) -> list[dict]:
        """The best notice at each place of the text, with its coverage and its first and last word's places."""
        words = words_of(text)
        codes = np.fromiter((self.number.get(w, len(self.number)) for w in words), np.int64, len(words))
        known = np.flatnonzero(codes < len(self.number))
        present = np.bincount(codes, minlength=len(self.number) + 1) > 0
        found = []
        for name, template in self.words.items():
            if len(known) < self.least * len(template) or not present[self.needed[name]].all():
                continue
            reach = len(template) + len(template) // 4
            done, next_ = -1, 0
            for start in self.starts(name, codes, known, reach):
                if start <= done or start < next_:
                    continue
                # a long notice lies in the reach of many starts
                next_ = start + max(1, len(template) // 50)
                matches = [(start + i, j) for i, j in align(words[start:start + reach], template)]
                if len(matches) >= self.least * len(template):
                    matches = whole_notice(words, template, matches, done + 1)
                if self.fits(name, words, matches):
                    done = matches[-1][0]
                    found.append((len(matches), {"license": name.split()[0], "coverage": len(matches) / len(template), "first_word": matches[0][0], "last_word": done}))
        best = []
        for _, x in sorted(found, key=lambda f: (-f[0], -f[1]["coverage"], f[1]["license"])):
            if all(x["last_word"] < y["first_word"] or x["first_word"] > y["last_word"] for y in best):
                best.append(x)
        return sorted(best, key=lambda x: x["first_word"])


def find_licenses(docs: DataFrame, notices: dict[str, str] = NOTICES, least: float = 0.8) -> DataFrame:
    """``docs`` with licenses: an array of (license, coverage, first_word, last_word) for each text.

    A notice is found where at least ``least`` of its words, and all that tell
    it from its relatives, align with the text; of notices that overlap, the one
    with most words stays.  Words are compared without case and punctuation and
    counted from 0.  NULL, empty and unlicensed texts get an
    empty array.  Other columns and repeated rows stay; an earlier column named
    licenses is replaced.
    """
    templates = Templates(notices, least)

    @F.pandas_udf("array<struct<license: string, coverage: double, first_word: int, last_word: int>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([templates.find(t) for t in texts], dtype=object)

    return docs.withColumn("licenses", find("text"))


def license_job(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document."""
    return find_licenses(read_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", F.size("licenses").alias("n_licenses"), "licenses")
