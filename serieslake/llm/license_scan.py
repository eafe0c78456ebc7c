"""Licence notices in documents, found by conditional compression.

A block of text that repeats a licence's wording compresses far better when
the licence is the dictionary. The words around each marker word, also across
line breaks and comment marks, are compressed alone and with each template. The
licence that saves most wins, and a comparison word by word confirms it or
lists what differs, and tells where the notice ends.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.llm.tables import ready_for_texts


_GNU = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General Public License as "
    "published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution."
)

#: Notices by SPDX identifier, as their authors word them.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights '
        "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to "
        "whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this "
        "permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", _GNU.format("program", "", "3")],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", _GNU.format("program", "", "2")],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3.", _GNU.format("library", "Lesser ", "3")],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
        _BSD + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
    ],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", _BSD],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC0-1.0": ["Released under CC0 1.0, dedicated to the public domain."],
}

#: Words that each template has at least one of; only text around one is compressed.
MARKERS = r"(?i)licen[cs]e|permission is hereby|redistribution and use|public domain|CC0"
LEAST_SAVING = 0.4
MOST_CHANGED = 0.2

_WORD = re.compile(r"[\w.+-]*\w")
_MARKER = re.compile(MARKERS)
#: A changed word of this kind means another licence.
_TERMS = re.compile(r".*\d.*|by|nc|sa|nd|by-.*|mit|bsd|gnu|lesser|affero|apache|mozilla|cc0?")
#: A list item's number, which some copies of a text have and others lack; it follows the end of a sentence or clause.
_ITEM = re.compile(r"\d[.)]\s")
_BEFORE_ITEM = re.compile(r"[.:;]\s[\s*#/%;(-]*$")


def _words(text: str) -> tuple[list[str], list[int], list[int]]:
    """The words of ``text`` in lower case, where each begins, and which of them begin with a marker."""
    found = [m for m in _WORD.finditer(text) if not (_ITEM.match(text, m.start()) and _BEFORE_ITEM.search(text[max(0, m.start() - 20) : m.start()]))]
    starts = [m.start() for m in found]
    marked = {bisect_right(starts, m.start()) - 1 for m in _MARKER.finditer(text)}
    return [m[0].lower() for m in found], starts, sorted(k for k in marked if k >= 0)


class LicenceMatcher:
    """The templates as compression dictionaries, ready to be tried on words around a marker."""

    def __init__(self, templates: dict[str, list[str]]):
        self.alone = zstandard.ZstdCompressor(level=3)
        self.options = []
        for name, wordings in templates.items():
            for wording in wordings:
                words, _, marked = _words(wording)
                plain = " ".join(words).encode()
                data = zstandard.ZstdCompressionDict(plain, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                packed = zstandard.ZstdCompressor(level=3, dict_data=data)
                most = len(self.alone.compress(plain)) - len(packed.compress(plain))
                self.options += [(name, words, k, packed, most) for k in marked]

    def best(self, words: list[str], marker: int, after: int) -> tuple[int, int, tuple[str, float, int, list[str]]] | None:
        """The notice around the word ``marker`` that begins at ``after`` or later; None if no wording fits.

        Returns its first word, the word behind it, and the licence's name,
        share of the possible saving, number of changed words and what they are.
        """
        saved = []
        for k, (_, wanted, place, packed, most) in enumerate(self.options):
            if wanted[place][:5] == words[marker][:5]:
                slack = int(MOST_CHANGED * len(wanted))
                begin, end = max(after, marker - place - slack), marker - place + len(wanted) + slack
                data = " ".join(words[begin:end]).encode()
                saving = len(self.alone.compress(data)) - len(packed.compress(data))
                if saving >= LEAST_SAVING * most:
                    saved.append((-saving, k, begin, end))
        for saving, k, begin, end in sorted(saved):
            name, wanted, _, _, most = self.options[k]
            first, last, changes, strict = _differences(wanted, words[begin:end])
            if not strict and len(changes) <= MOST_CHANGED * len(wanted) and begin + first <= marker < begin + last:
                return begin + first, begin + last, (name, -saving / most, len(changes), changes)
        return None


def _differences(wanted: list[str], words: list[str]) -> tuple[int, int, list[str], bool]:
    """Where the passage of ``words`` that follows ``wanted`` begins and ends, what it words differently, and whether that changes its terms."""
    steps = SequenceMatcher(None, wanted, words, autojunk=False).get_opcodes()
    equal = [s for s in steps if s[0] == "equal"]
    if not equal:
        return 0, 0, wanted, True
    first, last = equal[0][3], equal[-1][4]
    changes, strict = [], False
    for kind, a, b, c, d in steps:
        if kind != "equal":
            c, d = max(c, first), min(d, last)
            changed = words[c:d]
            changes += [f"{' '.join(wanted[a:b])} -> {' '.join(changed)}"] * max(b - a, len(changed))
            strict |= any(_TERMS.fullmatch(w) for w in wanted[a:b] + changed)
    return first, last, changes, strict


def scan_licences(docs: DataFrame, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """Licence notices: doc_id, line (from 0), start (character in the line), licence, saving, n_changed, changes.

    One row per notice, placed where it begins; it may go on over several
    lines. Null and empty texts have none; repeated rows report alike.
    """
    ready_for_texts(docs.sparkSession)
    templates = templates or TEMPLATES

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenceMatcher(templates)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words, starts, marked = _words(text)
                after = 0
                for marker in marked:
                    found = matcher.best(words, marker, after) if marker >= after else None
                    if found:
                        first, after, notice = found
                        start = starts[first]
                        rows.append((doc_id, text.count("\n", 0, start), start - text.rfind("\n", 0, start) - 1, *notice))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.list_(pa.string())]
                names = ["doc_id", "line", "start", "licence", "saving", "n_changed", "changes"]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    marked = docs.where(F.col("text").rlike(MARKERS)).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return marked.mapInArrow(scan, "doc_id long, line long, start long, licence string, saving double, n_changed long, changes array<string>")
