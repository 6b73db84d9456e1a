"""URL rules against a plain reading of them, and license notices in altered texts."""

from __future__ import annotations

import pytest
from rows import no_documents, odd_documents, words

from voltaic.llm import licenses, urls

URLS = [
    None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/x", "https://example.com/en/", "https://example.com/en", "a://b.net/es/?q#f",
    "x://net/fr/1", "http://examplecom/en/", "http://a.b.example.com/en/?x=http://c.net/es/", "http://sub.net/de/", "http://x.com", "http://x.com?/en/",
    "http://x.com/en/", "http://x.com/en/", "line\nhttp://www.example.com/en/",
]


def judged(url: str | None) -> tuple:
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in urls.RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_longest_rule_decides(spark):
    pages = spark.createDataFrame([(u,) for u in URLS], "url string").select(urls.host_of("url").alias("host"), urls.path_of("url").alias("path"))
    rules = spark.createDataFrame(urls.RULES, "host string, path string, verdict string")
    found = {(r.host, r.path): (r.rule, r.verdict) for r in urls.fitting_rules(pages, rules).collect()}
    places = [(r.host, r.path) for r in pages.collect()]
    assert [(*p, *found.get(p, (None, None))) for p in places] == [judged(u) for u in URLS]
    assert urls.fitting_rules(pages, rules.limit(0)).count() == 0
    assert urls.fitting_rules(pages.limit(0), rules).count() == 0


@pytest.mark.parametrize("change, found", [
    (lambda t: t, True),
    (lambda t: t.upper().replace(" ", "\n"), True),
    (lambda t: t.replace("software", "program"), True),
    (lambda t: t + " " + t, True),
    (lambda t: " ".join(t.split()[::-1]), False),
    (lambda t: t[: len(t) // 2], False),
])
def test_notice_in_a_long_text(spark, change, found):
    text = f"{words(1, 3000)} {change(licenses.NOTICES['MIT'][1])} {words(2, 3000)}"
    got = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [r.license for r in got] == ["MIT"] * found
    assert all(r.coverage >= 0.8 and r.first_word >= 2990 for r in got)


@pytest.mark.parametrize("notice, license", [
    ("Distributed under the MIT License.", "MIT"), ("Available under CC BY-NC 4.0.", "CC-BY-NC-4.0")])
def test_short_notice_with_one_word_changed(spark, notice, license):
    docs = spark.createDataFrame([(1, f"{words(1, 50)} {notice} {words(2, 50)}")], "doc_id long, text string")
    assert [(r.license, r.coverage) for r in licenses.scan_licenses(docs).collect()] == [(license, 0.8)]


GNU_HEADER = (
    "This {} is free software{} you can redistribute it and/or modify\n# it under the terms of the GNU {} Public License as "
    "published by\n# the Free Software Foundation{} either version {} of the License, or\n# (at your option) any later version.")


@pytest.mark.parametrize("notice, license", [
    (GNU_HEADER.format("program", ":", "General", ",", "3"), "GPL-3.0"),
    (GNU_HEADER.format("program", ";", "General", ";", "2"), "GPL-2.0"),
    (GNU_HEADER.format("library", ";", "Lesser General", ";", "2.1"), "LGPL-2.1"),
    (GNU_HEADER.format("program", ":", "Lesser General", ",", "3"), "LGPL-3.0"),
    (GNU_HEADER.format("program", ":", "Affero General", ",", "3"), "AGPL-3.0"),
    ("Released under the GNU General Public License v2.", "GPL-2.0"),
    (licenses.BSD.replace("Redistributions", "* Redistributions"), "BSD-2-Clause"),
    (licenses.BSD + " 3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote "
     "products derived from this software without specific prior written permission.", "BSD-3-Clause"),
    ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy", "MPL-2.0"),
    ("Text is available under CC BY 4.0.", "CC-BY-4.0"),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", "CC-BY-SA-3.0"),
    ("To the extent possible under law, Example Inc. has waived all copyright and related or neighboring rights to this work.", "CC0-1.0"),
    ("This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, publish, use, "
     "compile, sell, or\ndistribute this software, either in source code form or as a compiled\nbinary, for any purpose, "
     "commercial or non-commercial, and by any\nmeans.", "Unlicense"),
    ("Released under the Example License.", None),
    ("Licensed under the Example License, Version 2.0.", None),
])
def test_common_notices_are_told_apart(spark, notice, license):
    docs = spark.createDataFrame([(1, f"{words(1, 50)} {notice} {words(2, 50)}")], "doc_id long, text string")
    assert [r.license for r in licenses.scan_licenses(docs).collect()] == [license] * bool(license)


def test_each_license_of_a_text_has_a_row(spark):
    lesser, general = (GNU_HEADER.format("program", ":", kind, ",", "3") for kind in ("Lesser General", "General"))
    docs = spark.createDataFrame([(1, f"{lesser} {words(1, 90)} {general} {words(2, 9)} {general}")], "doc_id long, text string")
    found = {r.license: (r.coverage, r.first_word) for r in licenses.scan_licenses(docs).collect()}
    size = len(licenses.words_of(lesser))
    assert found == {"LGPL-3.0": (1, 0), "GPL-3.0": (1, size + 90)}


def test_texts_without_a_notice(spark):
    assert licenses.scan_licenses(odd_documents(spark)).count() == 0
    assert licenses.scan_licenses(no_documents(spark)).count() == 0


def test_longest_rising():
    assert [[5, 1, 4, 2, 3][i] for i in licenses.longest_rising([5, 1, 4, 2, 3])] == [1, 2, 3]
    assert licenses.longest_rising([]) == []
