"""Find license notices in texts by how well a known notice helps to compress them.

A passage that repeats a notice shrinks once the compressor may copy from that
notice. The words around each cue, wherever lines break, are compressed with
every notice as a raw zstandard dictionary. The notices that save most are then
compared word by word, since one number or word can make it another license.
The best one that stands the comparison is cut out, and what is left of the
passage is judged again, until no notice is found.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from framewise.llm.common import Memo, read_table

# Notices by SPDX identifier, as their authors word them. Where the words fit several licenses, a LicenseRef names them.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache 2.0 license"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This work is subject to the terms of the Mozilla Public License, version 2.0."),
    ("EPL-2.0", "made available under the Eclipse Public License 2.0"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("LicenseRef-BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "Released under the Unlicense"),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ("LicenseRef-CC-BY-SA", "Text is available under the Creative Commons Attribution-ShareAlike License"),
)
GNU = {
    "GPL-2.0": "General Public License, version 2", "GPL-3.0": "General Public License, version 3",
    "LGPL-2.1": "Lesser General Public License, version 2.1", "LGPL-3.0": "Lesser General Public License, version 3",
    "AGPL-3.0": "Affero General Public License, version 3",
}
for _name, _title in GNU.items():
    _short, _version = _name.split("-")
    NOTICES += (
        (_name, f"This work is licensed under the GNU {_title}."),
        (_name, f"under the terms of the GNU {_title.split(',')[0]} as published by the Free Software Foundation, either version {_version} of the License"),
        (_name, f"License: {_short} {_version}"),
    )
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _short, _title in CREATIVE_COMMONS.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NOTICES += (
            (f"CC-{_short}-{_version}", f"Licensed under CC {_short} {_version}."),
            (f"CC-{_short}-{_version}", f"licensed under a Creative Commons {_title} {_version} License"),
            (f"CC-{_short}-{_version}", f"creativecommons.org/licenses/{_short}/{_version}"),
        )
NOTICES += tuple((name, f"SPDX-License-Identifier: {name}") for name in dict.fromkeys(name for name, _ in NOTICES) if "Ref" not in name)
CUE = re.compile(r"licen[cs]|permission|redistribut|public ?domain|contributors|\bcc0?\b|creative commons|\b[al]?gpl", re.IGNORECASE)
CUE_PARTS = ("licen", "permission", "redistribut", "public", "contributors", "cc", "creative commons", "gpl")  # each cue holds one
WORD = re.compile(r"share[\s-]alike|non[\s-]commercial|no[\s-]deriv[a-z]+|[a-z]+|\d+(?:\.\d+)*")
FILLER = frozenset("a an and any are as at be by for is in it its of on or our terms the this that to under with work works code text document program software file released license licensed distributed available made published subject version v public either international unported generic universal".split())
OTHER_SENSE = frozenset("plate plates fee fees key keys number numbers holder holders exam".split())  # after "license"
LEAST_SHARE = 0.4  # of a notice's words that a place must have in order, besides all its telling ones
CANDIDATES = 30  # notices that save most, which are then compared word by word
REACH, SPACING = 40, 10  # words looked at on each side of a cue; cues closer than SPACING share them
LEVEL = 13  # of compression: only a thorough search for matches ranks short notices rightly
CUT = "-"  # stands for a word of a notice that was found


def plain(word: str) -> str:
    """One spelling: 2.0 is 2, licence is license, GPLv is GPL and Share-Alike is ShareAlike."""
    word = re.sub(r"(\.0)+$|[\s-]", "", word).replace("licence", "license").replace("derivs", "derivatives")
    return word[:-1] if word.endswith("gplv") else word


def notice_words(text: str) -> list[str]:
    """Lower-case words and numbers; the license of a license plate is another word."""
    return in_sense([plain(w) for w in WORD.findall(text.lower())])


def in_sense(words: list[str]) -> list[str]:
    return [f"other{w}" if w == "license" and after in OTHER_SENSE else w for w, after in zip(words, [*words[1:], ""])]


class LicenseScanner:
    def __init__(self, notices: tuple[tuple[str, str], ...] = NOTICES):
        import zstandard

        self.notices = [(name, notice_words(text)) for name, text in notices]
        self.sizes = [len(" ".join(notice)) for _, notice in self.notices]
        self.telling = [[w for w in notice if w not in FILLER] for _, notice in self.notices]
        self.telling_sets = {frozenset(telling) for telling in self.telling}
        self.plain = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
        self.given = [
            zstandard.ZstdCompressor(
                level=LEVEL, write_content_size=False, write_dict_id=False,
                dict_data=zstandard.ZstdCompressionDict(" ".join(notice).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            )
            for _, notice in self.notices
        ]
        self.blocks = Memo(self._block, limit=100_000)

    def _may_hold_notice(self, words: list[str]) -> bool:
        """Whether all telling words of some notice are there; otherwise none can stand the comparison."""
        return any(map(set(words).issuperset, self.telling_sets))

    def _ranked(self, words: list[str]) -> list[tuple[int, int]]:
        """The CANDIDATES notices that help most to compress the words: number, bytes saved.

        Savings count by how much of the notice they cover, so that a long one
        does not win by common phrases, nor a short one by a single word.
        """
        raw = " ".join(words).encode()
        alone = len(self.plain.compress(raw))
        saved = [alone - len(given.compress(raw)) for given in self.given]
        best = sorted(range(len(saved)), key=lambda n: -saved[n] * max(saved[n], 0) / self.sizes[n])
        return [(n, saved[n]) for n in best[:CANDIDATES] if saved[n] > 0]

    @staticmethod
    def _steps(notice: list[str], words: list[str], first: int) -> list[tuple[str, int, int, int, int]]:
        """How the notice turns into the words, as difflib tells it; the first telling word, at `first`, always meets its like.

        Otherwise filler after it, which may look more like the notice, could be taken for the notice.
        """
        steps = SequenceMatcher(None, notice, words, autojunk=False).get_opcodes()
        if any(kind == "equal" and a <= first < b for kind, _, _, a, b in steps):
            return steps
        told = notice.index(words[first])
        edges = [(0, 0), (told, first), (told + 1, first + 1), (len(notice), len(words))]
        return [
            (kind, a + n, b + n, c + w, d + w)
            for (n, w), (to_n, to_w) in zip(edges, edges[1:])
            for kind, a, b, c, d in SequenceMatcher(None, notice[n:to_n], words[w:to_w], autojunk=False).get_opcodes()
        ]

    def _place(self, words: list[str], number: int) -> tuple[int, int, list[str], list[str]] | None:
        """Where a notice stands: its first word, last telling word, and the words that it lacks or adds there."""
        (name, notice), telling = self.notices[number], self.telling[number]
        at = [i for i, w in enumerate(words) if w not in FILLER]
        told = [words[i] for i in at]
        for i in range(len(told) - len(telling) + 1):
            if told[i : i + len(telling)] != telling:
                continue
            # Only filler lies between the telling words; that around them may belong to the notice.
            last, after = at[i + len(telling) - 1], at[i + len(telling)] if i + len(telling) < len(at) else len(words)
            if name.startswith("LicenseRef") and words[after : after + 1] and words[after][0].isdigit():
                continue  # a version makes it a license of its own
            low, high = max(at[i - 1] + 1 if i else 0, at[i] - len(notice)), min(after, last + 1 + len(notice))
            steps = self._steps(notice, words[low:high], at[i] - low)
            lacks = [w for kind, a, b, _, _ in steps if kind != "equal" for w in notice[a:b]]
            first = low + next(a for kind, _, _, a, _ in steps if kind == "equal")
            inside = steps[steps[0][0] == "insert" : len(steps) - (steps[-1][0] == "insert")]
            adds = [w for kind, _, _, a, b in inside if kind != "equal" for w in words[low + a : low + b]]
            if len(lacks) <= (1 - LEAST_SHARE) * len(notice):
                return first, last, lacks, adds
        return None

    def _block(self, block: str) -> list[tuple[int, int, str, int, list[str], list[str]]]:
        """Notices in a run of words: first word, last telling word, license, bytes saved, and the notice's words it lacks or adds."""
        words, found = block.split(" "), []
        while self._may_hold_notice(words):
            for number, saved in self._ranked(words):
                place = self._place(words, number)
                if place:
                    first, last, lacks, adds = place
                    found.append((first, last, self.notices[number][0], saved, lacks, adds))
                    words[first : last + 1] = [CUT] * (last + 1 - first)
                    break
            else:
                break
        return found

    def scan(self, text: str) -> Iterator[tuple]:
        """Line, license, bytes saved, words lacking and words added of each notice."""
        text = text.lower()
        cues = [m.start() for m in CUE.finditer(text)] if any(part in text for part in CUE_PARTS) else []
        if not cues:
            return
        spans = [(m.start(), plain(m.group())) for m in WORD.finditer(text)]
        starts, words = [s for s, _ in spans], in_sense([w for _, w in spans])
        best: dict[tuple[int, str], tuple] = {}
        after = 0
        for cue in cues:
            here = bisect_right(starts, cue) - 1
            if here < after:
                continue
            after, low = here + SPACING, max(0, here - REACH)
            for first, last, name, saved, lacks, adds in self.blocks[" ".join(words[low : here + REACH])]:
                # Neighbouring blocks and other wordings may show a place again; the fullest view counts.
                fit = (last - first - len(lacks) - len(adds), saved)
                key = low + last, name
                if key not in best or fit > best[key][0]:
                    best[key] = fit, low + first, saved, lacks, adds
        line, seen = 0, 0
        for (_, name), (_, first, saved, lacks, adds) in sorted(best.items(), key=lambda b: (b[1][1], b[0])):
            line, seen = line + text.count("\n", seen, starts[first]), starts[first]
            yield line, name, saved, lacks, adds


@lru_cache(maxsize=1)
def scanner() -> LicenseScanner:
    return LicenseScanner()


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row for each license notice in a text, also where it runs over several lines.

    Columns: doc_id, line (from 0) where it begins, license (SPDX identifier, or a
    LicenseRef where the words fit several), saved_bytes, and the notice's words that
    the text lacks or adds. Null and empty texts give no rows; repeated documents and
    null ids each give theirs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = scanner()
        types = [pa.int32(), pa.string(), pa.int32(), pa.list_(pa.string()), pa.list_(pa.string())]
        for batch in batches:
            own.blocks.trim()
            rows, found = [], []
            for row, text in enumerate(batch.column("text")):
                for notice in own.scan(text.as_py() or ""):
                    rows.append(row)
                    found.append(notice)
            columns = list(zip(*found)) or [()] * len(types)
            ids = batch.column("doc_id").take(pa.array(rows, pa.int64()))
            yield pa.record_batch([ids, *map(pa.array, map(list, columns), types)], ["doc_id", "line", "license", "saved_bytes", "lacks", "adds"])

    slim = docs.select("doc_id", "text")
    kind = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(run, f"doc_id {kind}, line int, license string, saved_bytes int, lacks array<string>, adds array<string>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the documents."""
    return scan_licenses(read_table(spark, folder, "documents"))
