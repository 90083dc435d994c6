"""Recognise licences by their sentences.

A text is cut at the ends of sentences and lines. Runs of neighbouring pieces are normalised
(lower case, single spaces, no punctuation at the ends) and looked up among known licence
sentences, which may wrap over lines or hold a full stop or colon themselves. The sequence of
identifiers is then matched against ordered rules: a rule names the sentences that must
follow one another, others may lie between, and longer rules go first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# Licence names as notices write them, with their SPDX identifiers.
NAMES = {
    "mit license": "MIT",
    "apache license, version 2.0": "Apache-2.0",
    "apache license 2.0": "Apache-2.0",
    "gnu general public license, version 2": "GPL-2.0-only",
    "gnu general public license, version 3": "GPL-3.0-only",
    "gnu lesser general public license, version 2.1": "LGPL-2.1-only",
    "gnu lesser general public license, version 3": "LGPL-3.0-only",
    "gnu affero general public license, version 3": "AGPL-3.0-only",
    "mozilla public license, version 2.0": "MPL-2.0",
    "bsd 2-clause license": "BSD-2-Clause",
    "bsd 3-clause license": "BSD-3-Clause",
    "isc license": "ISC",
    "cc0 1.0": "CC0-1.0",
    "cc by 4.0": "CC-BY-4.0",
    "cc by-sa 4.0": "CC-BY-SA-4.0",
    "cc by-nc 4.0": "CC-BY-NC-4.0",
    "cc by-nd 4.0": "CC-BY-ND-4.0",
    "cc by-nc-sa 4.0": "CC-BY-NC-SA-4.0",
}
# How a one-sentence notice introduces the name.
NOTICES = ("licensed under", "released under", "distributed under", "available under", "this work is licensed under",
           "this file is licensed under", "this software is licensed under", "this project is licensed under",
           "this software is released under", "spdx-license-identifier:")

# Sentences of licence texts and headers, by identifier.
SENTENCES = {
    "mit-grant": "permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"software\"), to deal in the software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the software, and to permit persons to whom the software is "
                 "furnished to do so, subject to the following conditions:",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the software",
    "isc-grant": "permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                 "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                 "in all copies",
    "bsd-conditions": "redistribution and use in source and binary forms, with or without modification, are permitted "
                      "provided that the following conditions are met:",
    "bsd-source": "redistributions of source code must retain the above copyright notice, this list of conditions "
                  "and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                   "or promote products derived from this software without specific prior written permission",
    "apache-header": "licensed under the apache license, version 2.0 (the \"license\"); you may not use this file "
                     "except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "gpl-free": "this program is free software: you can redistribute it and/or modify it under the terms of the gnu "
                "general public license as published by the free software foundation, either version 3 of the "
                "license, or (at your option) any later version",
    "gpl-hope": "this program is distributed in the hope that it will be useful, but without any warranty; without "
                "even the implied warranty of merchantability or fitness for a particular purpose",
    "mpl-header": "this source code form is subject to the terms of the mozilla public license, v. 2.0",
}
# Ordered sentence identifiers and the licence they show.
RULES = (
    (("bsd-conditions", "bsd-source", "bsd-binary", "bsd-endorse"), "BSD-3-Clause"),
    (("bsd-conditions", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("mit-grant", "mit-notice"), "MIT"),
    (("apache-header", "apache-copy"), "Apache-2.0"),
    (("gpl-free", "gpl-hope"), "GPL-3.0-or-later"),
    (("isc-grant",), "ISC"),
    (("apache-header",), "Apache-2.0"),
    (("gpl-free",), "GPL-3.0-or-later"),
    (("mpl-header",), "MPL-2.0"),
)

_PIECE = re.compile(r"\S.*?(?:[.!?:](?=\s|$)|$)", re.MULTILINE)
_MARKS = " \t\r\n\f\v.,;:*#/-"


def normalised(sentence: str) -> str:
    """Lower case, one space between words, no comment marks or punctuation at the ends."""
    return " ".join(w for w in sentence.lower().replace("“", '"').replace("”", '"').split()
                    if w.strip("*#/<>!%;-")).strip(_MARKS)


def known_sentences() -> dict[str, str]:
    """Normalised sentence to identifier; a notice's identifier is the licence it names."""
    known = {normalised(text): name for name, text in SENTENCES.items()}
    for name, license_id in NAMES.items():
        for notice in NOTICES:
            for article in ("", "the "):
                known[normalised(f"{notice} {article}{name}")] = license_id
    for license_id in {*NAMES.values()}:
        known[normalised(f"spdx-license-identifier: {license_id}")] = license_id
    return known


def recognise(found: list[tuple[str, int, int]]) -> list[tuple[str, list[str], int, int]]:
    """(licence, sentence identifiers, start, end) for identified sentences (identifier, start, end) in order.

    A sentence serves one licence; rules take the earliest sentences that fit.
    """
    out, free = [], list(found)
    for order, license_id in (*RULES, *(((x,), x) for x in dict.fromkeys(NAMES.values()))):
        while True:
            picked = []
            for k, (name, _, _) in enumerate(free):
                if len(picked) < len(order) and name == order[len(picked)]:
                    picked.append(k)
            if len(picked) < len(order):
                break
            out.append((license_id, list(order), free[picked[0]][1], free[picked[-1]][2]))
            free = [x for k, x in enumerate(free) if k not in picked]
    return sorted(out, key=lambda x: (x[2], x[3], x[0]))


def beginnings(known: dict[str, str]) -> set[str]:
    """The first words of every known sentence, for each number of words."""
    return {normalised(" ".join(words[:k])) for words in map(str.split, known) for k in range(1, len(words) + 1)}


def hints(known: dict[str, str]) -> list[str]:
    """Words of which every known sentence holds at least one: its longest."""
    longest = {max((w.strip(_MARKS) for w in sentence.split()), key=len) for sentence in known}
    return sorted(w for w in longest if not any(x in w for x in longest - {w}))


def identified(text: str, known: dict[str, str], begun: set[str], hinting: list[str]) -> Iterator[tuple[str, int, int]]:
    """(identifier, start, end) of the known sentences in ``text``, the longest from each place."""
    for paragraph in re.finditer(r"(?:[^\n]+\n?)+", text):
        lower = paragraph[0].lower()
        if not any(word in lower for word in hinting):
            continue
        pieces = [m.span() for m in _PIECE.finditer(text, *paragraph.span())]
        k = 0
        while k < len(pieces):
            start, best, after = pieces[k][0], None, k + 1
            for j in range(k, len(pieces)):
                words = normalised(text[start:pieces[j][1]])
                if words not in begun:
                    break
                # A piece of comment marks alone adds no words and does not belong to the sentence.
                if words in known and (best is None or known[words] != best[0]):
                    best, after = (known[words], start, pieces[j][1]), j + 1
            if best:
                yield best
            k = after


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row (doc_id, license, sentences, start, end) for every licence found in a whole text.

    ``sentences`` lists the matched identifiers; positions count characters. Null and empty
    texts give no rows; repeated rows are scanned each.
    """
    known = known_sentences()
    begun, hinting = beginnings(known), hints(known)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = list(identified(text.as_py() or "", known, begun, hinting))
                rows += [(doc, *x) for x in recognise(found)]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.list_(pa.string()), pa.int64(), pa.int64()))],
                ["doc_id", "license", "sentences", "start", "end"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, license string, sentences array<string>, start long, end long")
