"""Find license notices in texts by patience alignment.

A notice rarely stands word for word: names are filled in, lines are wrapped, words added.  Patience alignment anchors
on words that occur once in the text and once in the template, keeps the longest chain of anchors in the same order,
and aligns the gaps between them the same way.  The share of the template's words that is aligned is its coverage.

Whole texts are searched.  A window about as long as the template is aligned wherever it holds enough of the
template's words; a window that doesn't can't reach the coverage asked for.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from voltaic.llm.common import documents

WORD = re.compile(r"\w+(?:[.-]\w+)*")
COVERAGE = 0.8


def gnu(kind: str, version: str, program: str = "program") -> list[str]:
    """File headers and short notices of a GNU license."""
    name = f"GNU *{kind}* Public License"
    grant = f"This {program} is free software: you can redistribute it and/or modify it under the terms of the {name}"
    numbers = [version] if "." in version else [version, f"{version}.0"]
    spelled = [f"version *{n}*" for n in numbers] + [f"*v{n}*" for n in numbers]
    return [
        f"{grant} as published by the Free Software Foundation, either version *{version}* of the License, or (at your "
        "option) any later version.",
        f"{grant} version *{version}* as published by the Free Software Foundation.",
        *(f"This work is licensed under the {name}, {v}." for v in spelled),
        *(f"Licensed under the {name}, {v}." for v in spelled),
    ]


def creative_commons(kind: str, name: str, version: str) -> list[str]:
    """Short notices of a Creative Commons license."""
    return [
        f"Licensed under *CC {kind} {version}*.",
        f"Licensed under *Creative Commons {kind} {version}*.",
        f"This work is licensed under a Creative Commons *{name} {version}* International License.",
    ]


BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
    "distribution."
)
CC_KINDS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Wording of the notices, by license.  Words between asterisks tell the license from others and must all be there.
NOTICES = {
    "AGPL-3.0": gnu("Affero General", "3"),
    "Apache-2.0": [f"Licensed under the *Apache* License, Version *{v}*." for v in ("2.0", "2")],
    "BSD-2-Clause": [BSD, "Licensed under the *BSD 2-Clause* License."],
    "BSD-3-Clause": [
        f"{BSD} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
        "promote products derived from this software without specific prior written permission.",
        "Licensed under the *BSD 3-Clause* License.",
    ],
    **{f"CC-{kind}-{v}": creative_commons(kind, name, v) for kind, name in CC_KINDS.items() for v in ("3.0", "4.0")},
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work.",
        "Licensed under *CC0* 1.0 Universal.",
        "Licensed under *CC0*.",
    ],
    "GPL-2.0": gnu("General", "2"),
    "GPL-3.0": gnu("General", "3"),
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "Released under the *ISC* License.",
    ],
    "LGPL-2.1": gnu("Lesser General", "2.1", "library"),
    "LGPL-3.0": gnu("Lesser General", "3"),
    "MIT": [
        "Released under the *MIT* License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the *Mozilla* Public License, v. *2.0*.",
        "Licensed under the *Mozilla* Public License, version *2.0*.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means.",
        "Released under the *Unlicense*.",
    ],
}


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def template_of(notice: str) -> tuple[list[str], set[int]]:
    """Words of a notice, and the positions of those between asterisks."""
    words, marked = [], set()
    for k, part in enumerate(notice.split("*")):
        new = words_of(part)
        marked |= set(range(len(words), len(words) + len(new))) if k % 2 else set()
        words += new
    return words, marked


def longest_rising(values: list[int]) -> list[int]:
    """Positions of a longest increasing subsequence."""
    ends, tops, before = [], [], []
    for i, v in enumerate(values):
        k = bisect_left(tops, v)
        before.append(ends[k - 1] if k else -1)
        ends[k:k + 1], tops[k:k + 1] = [i], [v]
    chain, i = [], ends[-1] if ends else -1
    while i >= 0:
        chain.append(i)
        i = before[i]
    return chain[::-1]


def align(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words in ``a`` and ``b``, rising in both."""
    pairs, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        i, j, k, m = gaps.pop()
        while i < j and k < m and a[i] == b[k]:
            pairs.append((i, k))
            i, k = i + 1, k + 1
        while i < j and k < m and a[j - 1] == b[m - 1]:
            j, m = j - 1, m - 1
            pairs.append((j, m))
        in_a, in_b = Counter(a[i:j]), Counter(b[k:m])
        where = {w: n for n, w in enumerate(b[k:m], k) if in_b[w] == 1}
        anchors = [(n, where[w]) for n, w in enumerate(a[i:j], i) if in_a[w] == 1 and w in where]
        anchors = [anchors[n] for n in longest_rising([y for _, y in anchors])]
        if anchors:
            pairs += anchors
            edges = [(i - 1, k - 1), *anchors, (j, m)]
            gaps += [(x + 1, u, y + 1, v) for (x, y), (u, v) in zip(edges, edges[1:]) if x + 1 < u and y + 1 < v]
    return sorted(pairs)


def least_aligned(size: int, coverage: float) -> int:
    """Fewest words of a template of ``size`` words that reach ``coverage``."""
    return int(np.ceil(coverage * size - 1e-9))


def find_notices(words: list[str], template: list[str], marked: set[int] = frozenset(),
                 coverage: float = COVERAGE) -> list[list[int]]:
    """Places of ``template`` in ``words``: for each the positions of the aligned words, in order.

    At least ``coverage`` of the template is aligned, with all its ``marked`` positions.  Of places that overlap the
    one with most words counts, of equally good ones the first.
    """
    known, size = set(template), len(template)
    need = least_aligned(size, coverage)
    hits = np.cumsum([0, *(w in known for w in words)])
    reach = size + size // 2
    start = np.arange(len(words))
    held = hits[np.minimum(start + reach, len(words))] - hits[start]
    found = []
    for i in np.flatnonzero((held >= need) & (np.diff(hits) > 0)).tolist():
        if found and len(found[-1]) == size and i <= found[-1][-1]:
            continue
        pairs = align(words[i:i + reach], template)
        if len(pairs) < need or not marked <= {k for _, k in pairs}:
            continue
        place = [i + n for n, _ in pairs]
        if not found or place[0] > found[-1][-1]:
            found.append(place)
        elif len(place) > len(found[-1]):
            found[-1] = place
    return found


def licenses_in(words: list[str], templates: list[tuple], coverage: float = COVERAGE) -> dict[str, tuple[float, int, int]]:
    """Coverage, first and end word of the best place of each license in ``words``.

    Licenses share wording: one's header can hold all words of another's.  So where notices share most of their
    words, the one with most words aligned counts, then the one with the highest coverage.
    """
    own, places = set(words), []
    for name, template, marked, times, spare in templates:
        absent = times.keys() - own
        if len(absent) <= spare and sum(times[w] for w in absent) <= spare and all(template[k] in own for k in marked):
            places += [(-len(p), -len(p) / len(template), p, name) for p in find_notices(words, template, marked, coverage)]
    taken, top = set(), {}
    for _, share, place, name in sorted(places):
        if 2 * len(taken.intersection(place)) <= len(place):
            taken.update(place)
            top[name] = min(top.get(name, (0,)), (share, place[0], place[-1] + 1))
    return {name: (-share, i, j) for name, (share, i, j) in sorted(top.items())}


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, coverage: float = COVERAGE) -> DataFrame:
    """Licenses found in ``docs(doc_id, text)``: ``doc_id, license, coverage, first_word, end_word, notice``.

    One row for each license of a document, with its best place, counted in words, and the words there.  Documents
    without a notice, and null texts, have no row.
    """
    templates = [(name, *template_of(t)) for name, texts in notices.items() for t in texts]

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = [(name, t, marked, Counter(t), len(t) - least_aligned(len(t), coverage)) for name, t, marked in templates]
        for rows in batches:
            out = []
            for doc_id, text in zip(rows["doc_id"].array, rows["text"].fillna("")):
                words = words_of(text)
                out += [(doc_id, name, c, i, j, " ".join(words[i:j])) for name, (c, i, j) in licenses_in(words, known, coverage).items()]
            yield pd.DataFrame(out, columns=["doc_id", "license", "coverage", "first_word", "end_word", "notice"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(
        scanned, "doc_id long, license string, coverage double, first_word long, end_word long, notice string")


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(documents(spark, data_dir))
