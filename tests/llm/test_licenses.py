"""Licence matches against a plain comparison of every line and run of words with every template."""

import re
import textwrap

from paddock.llm import licenses as L

TEXTS = [
    None, "", "word", "Some prose here.\nReleased under the MIT license", "a b\r\nc d",
    "licensed under the APACHE license version 2.0\nReleased under the MIT License.",
    L.TEMPLATES["MIT"][2].replace("subject to", "subject\nto").replace(" of charge, to", "\nto"),
    "prose " * 4000 + "\nLicensed under CC BY-NC 4.0.", "Licensed under CC BY-NC 4.0. And more " * 3,
    "This work is licensed under the GNU General Public License, version 3.",
    "Some prose. " * 300 + L.TEMPLATES["MIT"][2] + " More prose." * 300,
]
#: Long notices wrapped within longer documents.
WRAPPED = {name: "A program.\n" * 90 + textwrap.fill(L.TEMPLATES[name][-1], 76) + "\nIts manual." * 90
           for name in L.TEMPLATES}


def _words(text):
    return re.findall(r"[^\W_]+", text.lower())


def _pairs(text):
    words = _words(text) if isinstance(text, str) else text
    return set(zip(words, words[1:], strict=False))


def _expected(text):
    """The best similarity of each licence, from every line and run that no better one overlaps."""
    lines, words = (text or "").splitlines(), _words(text or "")
    parts, at = [(0, words)], 0
    for line in lines:
        parts.append((at, _words(line)))
        at += len(parts[-1][1])
    matches = []
    for name, templates in L.TEMPLATES.items():
        for template in templates:
            n, b = len(_words(template)), _pairs(template)
            for first, part in parts + [(i, words[i:i + n]) for i in range(len(words) - n + 1)]:
                a = _pairs(part)
                value = 2 * len(a & b) / max(1, len(a) + len(b))
                if value >= L.LEAST and {" ".join(p) for p in a ^ b}.isdisjoint(L.MARKS):
                    matches.append((value, len(a & b), name, first, first + len(part)))
    found = {}
    for value, shared, name, first, end in matches:
        if not any((v, s, o) > (value, shared, name) and o != name and f < end and first < e
                   for v, s, o, f, e in matches):
            found[name] = max(value, found.get(name, 0))
    return found


def test_matches(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, TEXTS[3], "y")],
                                 "doc_id long, text string, size string")
    rows = L.find_licenses(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        expected = _expected(TEXTS[3 if r.id is None else r.id])
        assert r.licenses == sorted(expected)
        if expected:
            assert abs(r.similarity - max(expected.values())) < 1e-9
            assert expected[r.license] == max(expected.values())
        else:
            assert r.license is None and r.line is None
    assert {r.id: r.line for r in rows}[6] == -1
    assert L.find_licenses(docs.limit(0)).count() == 0


def test_notices_within_longer_texts(spark):
    texts = WRAPPED | {"CC-BY-4.0": "See below. Licensed under CC BY 4.0. All other rights are reserved."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    rows = {r.id: r for r in L.find_licenses(docs).collect()}
    assert {k: (r.licenses, r.similarity) for k, r in rows.items()} == {k: ([k], 1.0) for k in texts}
    assert rows["MIT"].line == -1 and rows["CC-BY-4.0"].line == 0


def test_similar_licences_are_told_apart(spark):
    gnu = ("This {} is free software; you can redistribute it and/or modify\nit under the terms of the GNU "
           "{}General Public License as published by\nthe Free Software Foundation; either version {} of "
           "the License, or\n(at your option) any later version.")
    bsd = L.TEMPLATES["BSD-2-Clause"][1]
    texts = {
        "GPL-2.0": [gnu.format("program", "", "2"), "Licensed under the GNU General Public License, version 2"],
        "GPL-3.0": [gnu.format("program", "", "3"), gnu.format("file", "", 3)],
        "LGPL-2.1": [gnu.format("library", "Lesser ", "2.1"), gnu.format("program", "Lesser ", "2.1")],
        "LGPL-3.0": [gnu.format("library", "Lesser ", "3")],
        "AGPL-3.0": [gnu.format("program", "Affero ", "3")],
        "BSD-2-Clause": [bsd, "Copyright (c) 2020 A. Writer\n\n" + bsd, textwrap.fill(bsd, 70)],
        "BSD-3-Clause": [L.TEMPLATES["BSD-3-Clause"][1], "BSD 3-Clause License\n\nCopyright\n"
                         + textwrap.fill(L.TEMPLATES["BSD-3-Clause"][1], 60)],
        "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0"], "CC-BY-4.0": ["Licensed under CC BY 4.0"],
        None: ["Licensed under CC BY-ND 4.0.", "Licensed under the BSD 4-Clause License.",
               gnu.format("program", "", "1")],
    }
    rows = [(name or "none", t) for name, some in texts.items() for t in some]
    docs = spark.createDataFrame([(f"{n} {i}", t) for i, (n, t) in enumerate(rows)],
                                 "doc_id string, text string")
    found = {r.id: r.licenses for r in L.find_licenses(docs).collect()}
    assert found == {i: [] if i.startswith("none") else [i.split()[0]] for i in found}
