"""Recognise licence texts and notices by the digest of their canonical form."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
_MIT_NOTICE = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software."""
_MIT_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE."""

_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE,
EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Whole licence texts and one-line notices, by SPDX identifier.  The long texts are files named by it.
KNOWN_TEXTS = [
    ("MIT", f"MIT License\n\n{_MIT_GRANT}\n\n{_MIT_NOTICE}\n\n{_MIT_WARRANTY}"),
    ("MIT", f"{_MIT_GRANT}\n\n{_MIT_NOTICE}\n\n{_MIT_WARRANTY}"),
    ("ISC", f"{_ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies."
            f"\n\n{_ISC_WARRANTY}"),
    ("0BSD", f"{_ISC_GRANT}.\n\n{_ISC_WARRANTY}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *((name, re.sub(r"(?m)^\d\. ", item, f"{title}{text}\n\n{_BSD_WARRANTY}"))
      for name, text in (("BSD-2-Clause", _BSD_START), ("BSD-3-Clause", f"{_BSD_START}\n\n{_BSD_NAMES}"))
      for title in ("", f"{name.replace('-', ' ', 1)} License\n\n") for item in (r"\g<0>", "* ")),
    *((path.stem, path.read_text("utf-8")) for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))),
]

KNOWN_TEXTS += [(name, f"SPDX-License-Identifier: {name}") for name in dict.fromkeys(name for name, _ in KNOWN_TEXTS)]

# Spellings that count as one; the second is the canonical one.  Texts are lower-case, and without signs and
# line breaks, by then.
SPELLINGS = [("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"),
             ("merchantibility", "merchantability"), ("copyright owner", "copyright holder"),
             ("gnu gpl", "gnu general public license"), ("creative commons attribution", "cc by")]

# What may stand at the beginning of a copyright notice; licence texts also begin lines with "copyright notice".
_SIGNS = r"[^\p{L}\n]*"
_NOTICE_LINE = rf"(?im)^{_SIGNS}(?:copyright\b{_SIGNS}(?:\(c\)|©|\d{{4}}|[<\[{{]).*|\(c\){_SIGNS}\d{{4}}.*|©.*)$"
_NOTICE_START = rf"(?i)^{_SIGNS}(?:copyright\b|\(c\){_SIGNS}\d{{4}}|©)"


def canonical(text: Column) -> Column:
    """Lower case, one spelling, and one space for each run of signs and white space."""
    text = F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    for other, usual in SPELLINGS:
        text = F.replace(text, F.lit(other), F.lit(usual))
    return text


def forms(text: Column) -> list[Column]:
    """The digests of a text as it is, without the lines of its copyright notices, and without their paragraphs.

    Notices differ in every copy of a licence.  One may stand right above the
    licence, so that only its line may go; or the text was wrapped anew, so that
    only paragraphs still begin where they did.  The last two digests are null
    for a text without a notice.
    """
    def digest(words: Column) -> Column:
        return F.when(words != "", F.sha2(words, 256))

    noticed = text.rlike(r"(?i)copyright|\(c\)|©")
    paragraphs = F.filter(F.split(text, r"\n[ \t\r]*\n"), lambda p: ~p.rlike(_NOTICE_START))
    return [digest(canonical(text)), F.when(noticed, digest(canonical(F.regexp_replace(text, _NOTICE_LINE, " ")))),
            F.when(noticed, digest(canonical(F.array_join(paragraphs, " "))))]


def license_scan(docs: DataFrame, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """Which licence each document states: doc_id, license, notices.

    ``license`` is set if the document as a whole is a known text, ``notices``
    lists the licences that a line of it states, each once and sorted.  Both
    compare digests of canonical texts (see :func:`canonical`), so a changed
    word is no match, but line breaks, signs and copyright notices may differ
    (see :func:`forms`).  ``known`` lists (identifier, text); of texts with one
    canonical form the first counts.  Null, empty and unknown texts give null and
    an empty list.  Rows are neither merged nor dropped.

    Whole texts meet the known digests in broadcast hash joins; the known
    list is short and fixed.  Lines are looked up in the same list inside
    the row, so no line leaves its document.
    """
    known = known or KNOWN_TEXTS
    # Worked out once, so that no plan holds the long texts.
    found = docs.sparkSession.range(1).select(F.array(*[F.array(*forms(F.lit(text))) for _, text in known])).first()[0]
    names = {}
    for (name, _), digests in zip(known, found):
        for digest in digests:
            if digest:
                names.setdefault(digest, name)
    listed = F.create_map(*[F.lit(c) for pair in names.items() for c in pair])
    lines = F.transform(F.split("text", "\n"), lambda line: F.sha2(canonical(line), 256))
    stated = F.array_intersect(lines, F.array(*map(F.lit, names)))
    notices = F.array_sort(F.array_distinct(F.transform(stated, lambda d: F.try_element_at(listed, d))))
    scanned = docs.select("doc_id", *(form.alias(f"form_{i}") for i, form in enumerate(forms(F.col("text")))),
                          F.coalesce(notices, F.array().cast("array<string>")).alias("notices"))
    table = docs.sparkSession.range(1).select(F.explode(listed).alias("digest", "name"))
    for i in range(3):
        scanned = scanned.join(F.broadcast(table.toDF(f"form_{i}", f"name_{i}")), f"form_{i}", "left")
    return scanned.select("doc_id", F.coalesce("name_0", "name_1", "name_2").alias("license"), "notices")
