"""Known licence texts, found by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, spelling and
copyright lines.  The canonical form has none of these, so that equal licences
have equal digests, and a hash join finds them.  Headings and appendices, which
many copies leave out, make further known texts.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that mean the same in a licence.
SAME_SPELLING = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense", "sub license": "sublicense",
    "organisation": "organization", "favour": "favor", "authorised": "authorized", "acknowledgement": "acknowledgment",
    "merchantibility": "merchantability", "non infringement": "noninfringement", "copyright holder": "copyright owner",
    "copyright holders": "copyright owners", "https": "http",
    # Postal addresses of the publisher of the GNU licences, which moved.
    "51 franklin street fifth floor boston ma 02110 1301 usa": "", "51 franklin st fifth floor boston ma 02110 1301 usa": "",
    "59 temple place suite 330 boston ma 02111 1307 usa": "", "675 mass ave cambridge ma 02139 usa": "",
}

# Words of the BSD licences around the name of the owner, which each copy fills in.
OWNER_BETWEEN = [("neither the name of", "nor the names of"), ("software is provided by", "and contributors"), ("in no event shall", "or contributors be liable")]

_NO_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES
OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the
"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
""" + _NO_WARRANTY
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
""" + _ISC_WARRANTY
_0BSD = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.
""" + _ISC_WARRANTY

# Headings that copies of the short licences carry.
HEADINGS = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)", "The ISC License (ISC)"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "Simplified BSD License", "BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "New BSD License",
                     "Modified BSD License", "BSD License", "The BSD License"),
    "Zlib": ("zlib License", "The zlib License", "zlib/libpng License", "The zlib/libpng License"),
}
# Where a long licence begins without its heading, and where what follows its terms begins.
_BEGINS = re.compile(r"^[ \t]*(TERMS AND CONDITIONS FOR USE|Everyone is permitted|(0\. )?P(reamble|REAMBLE)|1\. Definitions|This version of the GNU"
                     r"|CC0 1\.0 Universal|CREATIVE COMMONS CORPORATION IS|Statement of Purpose|Redistribution and use)", re.M)
_ENDS = re.compile(r"^[ \t]*(END OF TERMS AND|A(PPENDIX|ppendix): How|How to Apply These|ADDENDUM: How|E(XHIBIT|xhibit) A -)", re.M)

# What a notice calls a licence, and how it begins.
NAMES = {
    "MIT": ("MIT License", "MIT", "MIT License (MIT)"),
    "ISC": ("ISC License",),
    "Apache-2.0": ("Apache License, Version 2.0", 'Apache License, Version 2.0 (the "License")', "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
    "GPL-2.0-only": ("GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPL v2", "GPLv2"),
    "GPL-3.0-only": ("GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPL v3", "GPLv3"),
    "LGPL-2.1-only": ("GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPL v2.1", "LGPL v2.1", "LGPLv2.1"),
    "LGPL-3.0-only": ("GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "GNU LGPL v3", "LGPL v3", "LGPLv3"),
    "AGPL-3.0-only": ("GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "GNU AGPL v3", "AGPL v3", "AGPLv3"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"),
}
OPENINGS = [f"{start} under{article}" for start in ("Licensed", "Released", "Distributed", "Published", "This work is licensed", "This project is licensed",
                                                   "This software is licensed", "This file is licensed") for article in ("", " the", " a")]


def _short_forms(name: str, body: str) -> list[tuple[str, str]]:
    """A short licence under each of its headings and without one, with and without numbers before its conditions."""
    bodies = dict.fromkeys([body, re.sub(r"(?m)^\s*\d\. ", "", body)])
    return [(name, f"{heading}\n{rights}\n{b}") for heading in (*HEADINGS[name], "") for rights in ("", "All rights reserved.") for b in bodies]


def _long_forms(name: str, text: str) -> list[tuple[str, str]]:
    """A licence as published, and without its heading or what follows its terms."""
    begins = [0, *(m.start() for m in _BEGINS.finditer(text, 0, 4000))]
    ends = [len(text), *(m.start() for m in _ENDS.finditer(text))]
    return [(name, text[a:b]) for a in begins for b in ends]


def _known_texts() -> list[tuple[str, str]]:
    found = [*_short_forms("MIT", _MIT), *_short_forms("ISC", _ISC), *_short_forms("0BSD", _0BSD)]
    for file in sorted(resources.files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        found += _long_forms(name, text)
        if name in HEADINGS:
            found += _short_forms(name, text[text.find("Redistribution and use"):] if "BSD" in name else text)
    found += [(name, f"{opening} {called}") for name, names in NAMES.items() for called in names for opening in OPENINGS]
    return found + [(name, f"SPDX-License-Identifier: {name}") for name in dict.fromkeys(name for name, _ in found)]


# Licence texts and the notices that stand for a licence, by SPDX identifier.
KNOWN_TEXTS = _known_texts()


def canonical(text: Column) -> Column:
    """Lower case words of letters and digits, one space apart, in one spelling, without copyright lines and names of their owners."""
    plain = F.regexp_replace(F.lower(text), r"(?m)^[^\p{L}\p{N}\n]*(copyright\b|\(c\)|©)[^\n]*(\d{4}|\byyyy\b|<year>|\[year\])[^\n]*$", "")
    plain = F.concat(F.lit(" "), F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for spelling, usual in SAME_SPELLING.items():
        plain = F.replace(plain, F.lit(f" {spelling} "), F.lit(f" {usual} " if usual else " "))
    for before, after in OWNER_BETWEEN:
        plain = F.regexp_replace(plain, f" {before} .{{1,120}}? {after} ", f" {before} {after} ")
    return F.trim(plain)


def text_digest(text: Column) -> Column:
    """SHA-256 of the canonical form."""
    return F.sha2(canonical(text), 256)


def find_licences(docs: DataFrame, known: list[tuple[str, str]] = KNOWN_TEXTS) -> DataFrame:
    """``doc_id, text`` -> ``doc_id, licence, notices``, one row per input row.

    ``licence`` is the identifier of the known text that the whole document is,
    else null; ``notices`` the sorted identifiers of known texts that make up
    one of its lines.  Texts that are null, empty or only punctuation match
    nothing.  Other columns are ignored.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame(known, "id string, body string").select("id", text_digest(F.col("body")).alias("digest"))
    digests = {r.digest: r.id for r in table.collect()}
    table = spark.createDataFrame([*digests.items()], "digest string, licence string")
    # Lines are looked up within the scan: in a hash set first, as hardly any line is a known text.
    lookup = F.map_from_arrays(*(F.split(F.lit("\n".join(x)), "\n") for x in (digests, digests.values())))
    lines = F.filter(F.split("text", "[\\n\\r]+"), lambda line: F.length(line) > 0)
    found = F.transform(F.filter(F.transform(lines, text_digest), lambda d: d.isin([*digests])), lambda d: lookup[d])
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    read = docs.select("doc_id", text_digest(F.col("text")).alias("digest"),
                       F.coalesce(F.array_sort(F.array_distinct(found)), F.array().cast("array<string>")).alias("notices"))
    return read.join(F.broadcast(table), "digest", "left").select("doc_id", "licence", "notices")


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence that each document is or names."""
    return find_licences(spark.read.parquet(f"{base_dir}/documents.parquet"))
