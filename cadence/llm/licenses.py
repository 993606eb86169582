"""Licence scan: texts that equal a known licence or notice once both are normalised.

Normalising removes what does not change a licence: letter case, punctuation, copyright
lines, white space and spellings that count as the same. The digest of the whole normalised
text is looked up among the digests of the known ones.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from cadence.llm.corpus import text_or_empty

#: Spellings that count as the same word, after punctuation has become spaces.
SAME_WORDS = {"licence": "license", "licenced": "licensed", "sub license": "sublicense", "non commercial": "noncommercial",
              "acknowledgement": "acknowledgment", "favour": "favor", "honour": "honor", "organisation": "organization",
              "whilst": "while", "copyright owner": "copyright holder", "https": "http",
              "v2": "version 2", "v3": "version 3", "version 2 0": "version 2"}

_GRANT_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
_NOTICE_MIT = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software."""
_WARRANTY_MIT = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_WARRANTY_ISC = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE."""

#: Short licence texts, without their copyright lines. Those of the folder license_texts come on top.
TEXTS = {
    "MIT": f"{_GRANT_MIT}\n\n{_NOTICE_MIT}\n\n{_WARRANTY_MIT}",
    "MIT-0": f"{_GRANT_MIT.rsplit(',', 1)[0]}.\n\n{_WARRANTY_MIT}",
    "ISC": f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

{_WARRANTY_ISC}""",
    "0BSD": f"""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted.

{_WARRANTY_ISC}""",
}

#: Names under which notices mention a licence.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"],
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL v3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    **{f"CC-{kind}-4.0": [f"CC {kind} 4.0"] for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")},
    "CC0-1.0": ["CC0 1.0"],
}

#: Sentences that put a work under the licence they name.
NOTICES = [f"{subject}{verb} under {the}{{}}."
           for subject in ("", "This work is ", "This software is ", "This project is ", "This file is ")
           for verb in ("licensed", "released", "distributed") for the in ("", "the ", "the terms of the ")]

#: Standard headers of source files, whole or by the line that names the licence.
HEADERS = {
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License")',
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with'
        " the License. You may obtain a copy of the License at",
        "The ASF licenses this file to You under the Apache License, Version 2.0",
        'to you under the Apache License, Version 2.0 (the "License")', "to you under the Apache License, Version 2.0 (the"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
        f" distributed with this file, You can obtain one at {site}://mozilla.org/MPL/2.0/." for site in ("http", "https")],
    **{f"{key}-{version}.0": [
        f"{subject} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} Public License"
        f" {terms.format(version)}" for subject in ("This program", "This library", "This file", "This software")
        for terms in ("as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.",
                      "as published by the Free Software Foundation, version {}.",
                      "version {} as published by the Free Software Foundation.",
                      "as published by the Free Software Foundation; version {} of the License.")]
       for key, name, version in (("GPL", "General", 2), ("GPL", "General", 3), ("LGPL", "Lesser General", 3), ("AGPL", "Affero General", 3))},
}


def normalized(text: Column) -> Column:
    """``text`` without copyright lines, in lower case, words parted by single spaces, with
    equivalent spellings made equal."""
    text = F.regexp_replace(text, r"(?im)^[^\p{L}\n]*((copyright|\(c\)|©)[^\n]*(\d{4}|yyyy|\(c\)|©|all rights reserved)[^\n]*"
                                  r"|all rights reserved[^\p{L}\n]*)$", "")
    text = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for spelling, usual in SAME_WORDS.items():
        text = F.replace(text, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(text)


def whole_texts() -> list[tuple[str, str]]:
    """Licence and text of every whole licence, in the forms in which they are common: with and
    without a title, list numbers, and what follows the terms."""
    files = [f for f in (resources.files("cadence.llm") / "license_texts").iterdir() if f.name.endswith(".txt")]
    found = []
    for key, text in [*TEXTS.items(), *((f.name.removesuffix(".txt").split("_")[0], f.read_text("utf-8")) for f in files)]:
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        forms = {text, terms, terms + end}
        if len(text) < 3000:
            forms |= {re.sub(r"(?m)^\s*\d\.\s", "* ", text)}
            titles = [f"{the}{name}{short}" for name in NAMES.get(key, [f"{key} License"]) for the in ("", "The ") for short in ("", f" ({key})")]
            forms |= {f"{title}\n\n{form}" for title in titles for form in forms}
        found += [(key, form) for form in sorted(forms)]
    return found


def known_texts(spark: SparkSession) -> DataFrame:
    """The licences that this module knows: license_id and text, whole texts and notices."""
    notices = [(key, notice.format(name)) for key, names in NAMES.items() for name in names for notice in NOTICES]
    notices += [(key, header) for key, headers in HEADERS.items() for header in headers]
    notices += [(key, f"SPDX-License-Identifier: {key}{later}") for key in {**TEXTS, **NAMES}
                for later in ("", *(("-only", "-or-later") if "GPL" in key else ()))]
    return spark.createDataFrame([*whole_texts(), *notices], "license_id string, text string")


def scan(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Known licences in every document.

    documents: columns ``doc_id`` and ``text`` (null: empty); others are ignored and rows that
    repeat an id share one result. known: ``license_id`` and ``text``; of equal texts the
    smallest id counts. The whole text, each paragraph and each line are looked up as whole
    texts of their own; lines without letters and digits part paragraphs, too. Returns doc_id, whole_text (the licence that the document is, else
    null) and notices (the licences of its lines and paragraphs, ascending).
    """
    digest = F.sha2(normalized(text_or_empty()), 256)
    table = known.where(normalized(text_or_empty()) != "").groupBy(digest.alias("digest")).agg(F.min("license_id").alias("license_id"))
    text = text_or_empty()
    # A licence or notice always names rights or a licence; other lines need no digest.
    parts = F.array_distinct(F.filter(F.concat(F.split(text, r"\n"), F.split(text, r"\n\s*\n"), F.split(text, r"\n[^\p{L}\p{N}\n]*\n")),
                                      lambda x: x.rlike(r"(?i)licen[sc]|released|distribut|permission")))
    whole = documents.select("doc_id", F.lit(True).alias("is_whole"), text.alias("text"))
    lines = documents.select("doc_id", F.lit(False).alias("is_whole"), F.explode(parts).alias("text"))
    found = whole.unionByName(lines).select("doc_id", "is_whole", digest.alias("digest")).join(table, "digest", "left")
    return found.groupBy("doc_id").agg(
        F.min(F.when(F.col("is_whole"), F.col("license_id"))).alias("whole_text"),
        F.array_sort(F.collect_set(F.when(~F.col("is_whole"), F.col("license_id")))).alias("notices"))
