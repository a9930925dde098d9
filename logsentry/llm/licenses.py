"""License texts in documents, aligned with templates by patience alignment.

Words that occur once in a stretch of text and once in the template are anchors.  The longest
run of anchors in the same order in both is kept, and the gaps between them are aligned in the
same way, down to gaps without anchors.  The aligned share of the template is its coverage.

Words in double brackets identify the license (its name, variant and version).  A text must
have them, unbroken, whatever else it covers; so one license is not taken for another.

A template is tried around each occurrence of its rarest words; a text that covers enough of
it must contain one of them.  A null text counts as empty.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsentry.llm.license_texts import FULL_TEXTS
from logsentry.llm.work import text_of
from logsentry.session import ship_package

COVERAGE = 0.8
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
IDENTITY = re.compile(r"(\[\[.+?\]\])", re.S)
VERSION = re.compile(r"v?([0-9]+(?:\.[1-9][0-9]*)?)(?:\.0)?")

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution. {}")
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to [[endorse or promote "
    "products]] derived from this software without specific prior written permission.")
_GNU = [
    ("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"), ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"), ("AGPL-3.0", "GNU Affero General Public License", "3")]
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the [[{}]] as published "
    "by the Free Software Foundation, either [[version {}]] of the License, or (at your option) any later version.")
_GNU_ONLY_HEADER = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the [[{}]] [[version {}]] "
    "as published by the Free Software Foundation.")
_SHORT_NAMES = [("GPL-2.0", "GPL v2"), ("GPL-3.0", "GPL v3"), ("LGPL-2.1", "LGPL v2.1"), ("LGPL-3.0", "LGPL v3"), ("AGPL-3.0", "AGPL v3")]
_CC_TITLES = [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]

#: Short names by which source files and package descriptions give their license.
SPDX_NAMES = (
    "MIT", "MIT-0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "0BSD", "Unlicense", "MPL-2.0", "CC0-1.0", "Zlib",
    "GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later", "LGPL-2.1", "LGPL-2.1-only",
    "LGPL-2.1-or-later", "LGPL-3.0", "LGPL-3.0-only", "LGPL-3.0-or-later", "AGPL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later")

#: Notices by which texts name their license, headers of source files, and licenses in full.
TEMPLATES = {
    "MIT-notice": "Released under the [[MIT]] License.",
    "Apache-2.0-notice": "Licensed under the [[Apache]] License, Version [[2.0]].",
    "GPL-3.0-notice": "This work is licensed under the [[GNU General Public License]], version [[3]].",
    "CC-BY-NC-4.0-notice": "Licensed under CC [[BY-NC 4.0]].",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software."),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "Apache-2.0-header": (
        "Licensed under the [[Apache]] License, Version [[2.0]] (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at"),
    "MIT-0": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is [[furnished to do so. THE SOFTWARE]] IS PROVIDED"),
    "0BSD": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "[[hereby granted. THE SOFTWARE]] IS PROVIDED \"AS IS\""),
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(_BSD_NAMES),
    "BSD-4-Clause": _BSD.format(
        "[[All advertising materials]] mentioning features or use of this software must display the following "
        "acknowledgement: This product includes software developed by the organization. " + _BSD_NAMES),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means."),
    "MPL-2.0-header": (
        "This Source Code Form is subject to the terms of the [[Mozilla Public License]], v. [[2.0]]. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"),
    # The section that the GNU GPL does not have.
    "AGPL-3.0": (
        "Notwithstanding any other provision of this License, if you modify the Program, your modified version must "
        "prominently offer all users [[interacting with it remotely through a computer network]] (if your version "
        "supports such interaction) an opportunity to receive the Corresponding Source of your version by providing "
        "access to the Corresponding Source from a network server at no charge"),
    **{f"{name}-header": _GNU_HEADER.format(title, version) for name, title, version in _GNU},
    **{f"{name}-only-header": _GNU_ONLY_HEADER.format(title, version) for name, title, version in _GNU},
    **{f"{name}-notice": f"Licensed under the [[{title}]], version [[{version}]]." for name, title, version in _GNU if name != "GPL-3.0"},
    **{f"{name}-short-notice": f"Licensed under the [[{short}]]." for name, short in _SHORT_NAMES},
    **{f"CC-{kind}-{version}-notice": f"Licensed under CC [[{kind} {version}]]."
       for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND") for version in ("2.0", "2.5", "3.0", "4.0")},
    **{f"CC-{kind}-{version}-long-notice": f"Licensed under a Creative Commons [[{title} {version}]] International License."
       for kind, title in _CC_TITLES for version in ("3.0", "4.0")},
    **{f"{name}-{kind}": text.format(name) for name in SPDX_NAMES for kind, text in (
        ("identifier", "SPDX-License-Identifier: [[{}]]"), ("field", "License: [[{}]]"), ("short-name-notice", "Licensed under the [[{}]] license."))},
    "BSD-notice": "Released under the [[BSD]] License.",
    "BSD-2-Clause-notice": "Released under the BSD [[2-Clause]] License.",
    "BSD-3-Clause-notice": "Released under the BSD [[3-Clause]] License.",
    "ISC-notice": "Released under the [[ISC]] License.",
    "MPL-2.0-notice": "Licensed under the [[Mozilla Public License]], version [[2.0]].",
    "CC0-1.0-notice": "Released under [[CC0 1.0]] Universal.",
    "Unlicense-notice": "Released under the [[Unlicense]].",
    **FULL_TEXTS,
}


def plain_word(word: str) -> str:
    """Lower case, and ``3`` for ``v3`` and ``3.0``."""
    version = VERSION.fullmatch(word := word.lower())
    return version[1] if version else word


def increasing(values: list[int]) -> list[int]:
    """Indices of a longest strictly increasing subsequence."""
    tops, ends, before = [], [], []
    for i, value in enumerate(values):
        k = bisect_left(tops, value)
        before.append(ends[k - 1] if k else -1)
        tops[k:k + 1], ends[k:k + 1] = [value], [i]
    chain, i = [], ends[-1] if ends else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of equal words ``(text position, template position)``, both increasing."""
    pairs, open_gaps = [], [(0, len(text), 0, len(template))]
    while open_gaps:
        a, b, c, d = open_gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        once = {w for w, n in Counter(template[c:d]).items() if n == 1}
        here = Counter(w for w in text[a:b] if w in once)
        where = {template[j]: j for j in range(c, d)}
        anchors = [(i, where[text[i]]) for i in range(a, b) if here.get(text[i]) == 1]
        if not anchors:
            continue
        i, j = a, c
        for k in increasing([y for _, y in anchors]):
            x, y = anchors[k]
            pairs.append((x, y))
            open_gaps.append((i, x, j, y))
            i, j = x + 1, y + 1
        open_gaps.append((i, b, j, d))
    return sorted(pairs)


class LicenseScanner:
    """Finds the templates in texts; built once for each task."""

    def __init__(self, templates: Mapping[str, str], coverage: float = COVERAGE):
        self.coverage = coverage
        self.templates: dict[str, list[str]] = {}
        self.identity: dict[str, list[range]] = {}
        for name, text in templates.items():
            words, marked = self.templates.setdefault(name, []), self.identity.setdefault(name, [])
            for part in IDENTITY.split(text):
                start = len(words)
                words += map(plain_word, WORD.findall(part))
                if part.startswith("[["):
                    marked.append(range(start, len(words)))
        self.counts = {name: Counter(words) for name, words in self.templates.items()}
        spread = Counter(w for words in self.templates.values() for w in set(words))
        self.by_word: dict[str, list[tuple[str, int]]] = {}
        for name, words in self.templates.items():
            # Leaving out all of these positions would cost more than the coverage allows.
            need = len(words) - int(-(-coverage * len(words) // 1)) + 1
            rare = sorted(range(len(words)), key=lambda i: (-len(words[i]), spread[words[i]], i))[:need]
            if self.identity[name]:
                every = [i for marked in self.identity[name] for i in marked]
                rare = [min(every, key=lambda i: (self.counts[name][words[i]], -len(words[i])))]
            for i in rare:
                self.by_word.setdefault(words[i], []).append((name, i))

    def _identified(self, name: str, pairs: list[tuple[int, int]]) -> bool:
        """Whether the identifying words are aligned, with no other word between them."""
        where = {j: i for i, j in pairs}
        return all(where.get(j) is not None and where[j] - j == where.get(marked[0], -1) - marked[0]
                   for marked in self.identity[name] for j in marked)

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """``(template, coverage, start, end)`` of each match, best first where they overlap."""
        lower = text.lower()
        if not any(word in lower for word in self.by_word):
            return []
        spans = [m.span() for m in WORD.finditer(text)]
        words = [plain_word(text[a:b]) for a, b in spans]
        found = {}
        for at, word in enumerate(words):
            for name, offset in self.by_word.get(word, ()):
                template = self.templates[name]
                if len(words) < self.coverage * len(template):
                    continue
                slack = 2 + len(template) // 4
                first = max(0, at - offset - slack)
                stretch = words[first:at - offset + len(template) + slack]
                if (Counter(stretch) & self.counts[name]).total() < self.coverage * len(template):
                    continue
                pairs = align(stretch, template)
                share = len(pairs) / len(template)
                if share >= self.coverage and self._identified(name, pairs):
                    span = spans[first + pairs[0][0]][0], spans[first + pairs[-1][0]][1]
                    found[(name, *span)] = share
        kept: list[tuple[str, float, int, int]] = []
        size = lambda item: (len(self.templates[item[0][0]]) * item[1], item[0])
        for (name, start, end), share in sorted(found.items(), key=size, reverse=True):
            if all(end <= a or b <= start for _, _, a, b in kept):
                kept.append((name, share, start, end))
        return sorted(kept, key=lambda x: x[2])


def find_licenses(docs: DataFrame, text: str, templates: Mapping[str, str] = TEMPLATES, coverage: float = COVERAGE,
                  into: str = "licenses") -> DataFrame:
    """Add ``into``: an array of ``license, coverage, start, end``, in text order; spans count characters."""
    templates = dict(templates)

    @F.pandas_udf("found array<struct<license: string, coverage: double, start: long, end: long>>")
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = LicenseScanner(templates, coverage)
        for texts in batches:
            names = ("license", "coverage", "start", "end")
            yield pd.DataFrame({"found": [[dict(zip(names, x)) for x in scanner.scan(t)] for t in texts]})

    ship_package(docs.sparkSession)
    return docs.withColumn(into, scanned(text_of(text))["found"])
