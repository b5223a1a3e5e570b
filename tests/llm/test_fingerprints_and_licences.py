"""Fingerprints against plain Python, licence digests on varied copies."""

import hashlib
import random
from importlib import resources

from shiftaudit.llm.fingerprints import fingerprint_documents, fingerprints_under_edits, matching_fingerprints
from shiftaudit.llm.licences import KNOWN_TEXTS, find_licences


def test_every_document_meets_the_next_one(spark):
    rng = random.Random(4)
    rows = [(i * 8 % 1001, "".join(rng.choice(["the ", "of ", "é", "word ", "\n", "x "]) for _ in range(rng.randrange(80)))) for i in range(300)]
    rows += [(5000, None), (5001, "")]
    df = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, text string, is_next boolean").repartition(6)
    got = {r.doc_id: r for r in fingerprints_under_edits(df).collect()}
    rows.sort()
    assert len(got) == len(rows)
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        text, after, r = text or "", after or "", got[doc_id]
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert (r.near_edited == 1) >= (text == edited)


def test_one_row_and_no_row(spark):
    one = spark.createDataFrame([(3, "ab")], "doc_id long, text string")
    assert [(r.doc_id, r.near_next) for r in fingerprints_under_edits(one).collect()] == [(3, 1.0)]
    assert fingerprints_under_edits(one.limit(0)).count() == 0


def test_matches_equal_all_pairs(spark):
    rng = random.Random(6)
    base = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(40):
        words = base[:rng.choice([40, 42, 300])]
        for _ in range(rng.randrange(6)):
            words = [*words]
            words[rng.randrange(len(words))] = f"n{rng.randrange(10**6)}"
        rows.append((i, " the ".join(words)))
    prints = fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    sets = {f: {f[i:i + 8] for i in range(0, len(f), 8)} for f in {r.fingerprint for r in prints.collect()}}
    wanted = {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert {(r.a, r.b) for r in matching_fingerprints(prints).collect()} == wanted and wanted


def test_licences_are_found_in_any_dress(spark):
    mit = KNOWN_TEXTS[0][1]
    varied = "Copyright (c) 2019 Some Body\n\n" + mit.lower().replace("\n", "\n * ").replace("sublicense", "sublicence").replace(",", " ,")
    rows = [(1, varied), (2, "Some prose.\nLicensed under the Apache Licence, version 2.0\nMore."), (3, mit + " And more."), (4, None), (5, "..."), (5, "...")]
    got = sorted((r.doc_id, r.licence, r.notices) for r in find_licences(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, id int")).collect())
    assert got[0] == (1, "MIT", []) and got[1] == (2, None, ["Apache-2.0"])
    assert got[2:] == [(3, None, []), (4, None, []), (5, None, []), (5, None, [])]


def test_whole_licences_are_found_with_and_without_headings(spark):
    texts = resources.files("shiftaudit.llm") / "licence_texts"
    apache, gpl, bsd = ((texts / f"{n}.txt").read_text() for n in ("Apache-2.0", "GPL-3.0-only", "BSD-3-Clause"))
    mit = KNOWN_TEXTS[0][1].removeprefix("MIT License")
    # Owners are made up for the test.
    owned = bsd.replace("The Regents of the University of California", "2020, Some Body").replace("the University", "Some Body").replace("THE REGENTS", "SOME BODY")
    cases = [
        ("Apache-2.0", apache), ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2021 Some Body")),
        ("Apache-2.0", apache[:apache.index("   APPENDIX")]), ("GPL-3.0-only", gpl), ("GPL-3.0-only", gpl[gpl.index("Preamble"):]),
        ("BSD-3-Clause", bsd), ("BSD-3-Clause", "BSD 3-Clause License\n\n" + owned), ("BSD-3-Clause", owned.replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* ")),
        ("MIT", "Copyright (c) 2020 Some Body\n" + mit), ("MIT", "The MIT License (MIT)\n\nCopyright (c) 2020 Some Body\n" + mit), (None, apache[:5000]),
    ]
    cases += [(f.name.removesuffix(".txt"), f.read_text()) for f in texts.iterdir()]
    found = find_licences(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string"))
    assert {r.doc_id: r.licence for r in found.collect()} == {i: name for i, (name, _) in enumerate(cases)}


def test_the_usual_header_lines_are_notices(spark):
    header = '# Copyright 2020 Some Body\n#\n# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file'
    rows = [(1, header), (2, "// SPDX-License-Identifier: MPL-2.0\ncode"), (3, "Licensed under nothing.")]
    found = find_licences(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.notices for r in found.collect()} == {1: ["Apache-2.0"], 2: ["MPL-2.0"], 3: []}
