"""Detection of licence notices by how well a template helps to compress a passage."""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsentry.session import ship_package

_FREE_SOFTWARE = "free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution.")
# GNU licences: SPDX identifier, name, version, date in the title of the licence text.
_GNU = [
    ("GPL-2.0", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
    ("LGPL-2.0", "Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
]
# Creative Commons licences but CC0: name in short and in full; versions with the scope they are named with.
_CC = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-ND", "Attribution-NoDerivs"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs"),
]
_CC_VERSIONS = [("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")]
# Wordings of common licence notices, by SPDX identifier: short phrases, the notices that the licences
# themselves recommend, and what tells a licence text, which is its title or, if it is short, its conditions.
# They leave out the name of the work, which differs.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
            "persons to whom the Software is furnished to do so, subject to the following conditions:"),
    *[(i, f"This work is licensed under the GNU {name}, version {v}.") for i, name, v, _ in _GNU],
    *[(i, f"licensed under the GNU {name}, version {v}.") for i, name, v, _ in _GNU],
    *[(i, f"{_FREE_SOFTWARE.format(name)}; either version {v} of the License, or (at your option) any later version.")
      for i, name, v, _ in _GNU],
    *[(i, f"{_FREE_SOFTWARE.format(name)}; version {v} of the License.") for i, name, v, _ in _GNU],
    *[(i, f"{_FREE_SOFTWARE.format(f'{name} version {v}')}.") for i, name, v, _ in _GNU],
    *[(i, f"GNU {name} Version {v}, {date}") for i, name, v, date in _GNU],
    ("MPL-2.0", "This work is subject to the terms of the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met."),
    ("BSD-2-Clause", _BSD_CONDITIONS),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written permission."),
    *[(f"CC-{short}-{v}", f"Licensed under CC {short} {v}.") for short in dict(_CC) for v, _ in _CC_VERSIONS],
    *[(f"CC-{short}-{v}", f"licensed under a Creative Commons {name} {v} {scope} License.")
      for short, name in _CC for v, scope in _CC_VERSIONS],
    *[(f"CC-{short}-{v}", f"licensed under the Creative Commons {name} {v} License.") for short, name in _CC for v, _ in _CC_VERSIONS],
    *[(f"CC-{short}-4.0", f"Creative Commons {name} 4.0 International Public License") for short, name in _CC],
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
]
# Words that every notice holds, long ones again and again; only passages around them are candidates.
CUES = (r"licen[cs]e|hereby\W+granted|redistribution\W+and\W+use|redistributions\W+(?:of|in)\W|endorse\W+or\W+promote"
        r"|public\W+domain|waived\W+all\W+copyright|legal\W+code")
# Words of context on both sides of a cue; cues this close together belong to one passage.
CONTEXT = 30
# Words that a notice may lack or add, as shares of the template's words.
MAX_MISSING = 0.05
MAX_ADDED = 0.1
# Words that make another licence of a notice. It may neither lack nor add one, nor lack a number.
VARIANTS = {"affero", "lesser", "library", "noncommercial", "noderivatives", "noderivs", "sharealike"}

_CUE = re.compile(CUES, re.IGNORECASE)
_WORD = re.compile(r"\w+(?:[.-]\w+)*")
_TEMPLATE_WORDS = [[w.lower() for w in _WORD.findall(t)] for _, t in TEMPLATES]
_TEMPLATE_COUNTS = [Counter(words) for words in _TEMPLATE_WORDS]
MIN_WORDS = min(map(len, _TEMPLATE_WORDS))
# Words that the longest notice can have, and words of a long passage that are searched at once.
LONGEST = int((1 + MAX_ADDED) * max(map(len, _TEMPLATE_WORDS))) + 1
WINDOW = 3 * LONGEST
# Added words that no notice can have; more than any text has words.
_NEVER = 1 << 31


@lru_cache(maxsize=1)
def _compressors() -> list[zstandard.ZstdCompressor]:
    options = zstandard.ZstdCompressionParameters.from_level(
        19, format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_dict_id=False)
    raw = zstandard.DICT_TYPE_RAWCONTENT
    return [zstandard.ZstdCompressor(compression_params=options)] + [
        zstandard.ZstdCompressor(compression_params=options, dict_data=zstandard.ZstdCompressionDict(t.encode(), dict_type=raw))
        for _, t in TEMPLATES]


def _passages(words: list[re.Match], cues: list[int]) -> Iterator[tuple[int, int]]:
    """Word ranges around the cues (word numbers); ranges that meet are one."""
    start = end = None
    for cue in cues:
        if end is not None and cue - CONTEXT > end:
            yield start, end
            start = None
        start = max(0, cue - CONTEXT) if start is None else start
        end = min(len(words), cue + CONTEXT + 1)
    if end is not None:
        yield start, end


def _fewest_added(template: list[str], passage: list[str], missing: int) -> Iterator[np.ndarray]:
    """For each start of the template, from none of it to all: the fewest words added to it by its place in the passage.

    Row m is for m missing words, column j for places that end before word j of the passage.
    """
    where: dict[str, list[int]] = {}
    for k, word in enumerate(passage):
        where.setdefault(word, []).append(k)
    cost = np.cumsum([0] + [_NEVER if w in VARIANTS else 1 for w in passage])
    added = np.full((missing + 1, len(passage) + 1), _NEVER)
    added[0] = 0
    yield added
    for n, word in enumerate(template, 1):
        before, added = added, np.full_like(added, _NEVER)
        if word in where:
            at = np.array(where[word])
            added[:, at + 1] = before[:, at]
        if not _is_telling(word):
            added[1:] = np.minimum(added[1:], before[:-1])
        if n < len(template):
            added = np.minimum(np.minimum.accumulate(added - cost, axis=1) + cost, _NEVER)
        yield added


def _is_telling(word: str) -> bool:
    return word in VARIANTS or any(c.isdigit() for c in word)


def _wording(template: list[str], passage: list[str]) -> tuple[int, int, list[str], list[str]] | None:
    """Where a passage holds a template with the fewest differences, and the words it lacks and adds there.

    None if it lacks or adds too many words everywhere.
    """
    missing, most = int(MAX_MISSING * len(template)), int(MAX_ADDED * len(template))
    last = deque(_fewest_added(template, passage, missing), maxlen=1).pop()
    differences = np.where(last <= most, last + np.arange(missing + 1)[:, None], _NEVER)
    m, end = (int(k) for k in np.unravel_index(differences.argmin(), differences.shape))
    if differences[m, end] == _NEVER:
        return None
    # Steps are kept only for the words that the place can cover.
    first = max(0, end - len(template) - most)
    steps = list(_fewest_added(template, passage[first:end], missing))
    n, j, lacks, adds = len(template), end - first, [], []
    while n:
        count, word = steps[n][m, j], template[n - 1]
        if j and passage[first + j - 1] == word and steps[n - 1][m, j - 1] == count:
            n, j = n - 1, j - 1
        elif m and not _is_telling(word) and steps[n - 1][m - 1, j] == count:
            n, m = n - 1, m - 1
            lacks.append(word)
        else:
            j -= 1
            adds.append(passage[first + j])
    return first + j, end, lacks[::-1], adds[::-1]


def notices(text: str) -> Iterator[tuple[int, int, str, float, list[str], list[str]]]:
    """The notices of one text: start and end in it, licence, saved share of bytes, words missing and added."""
    words = list(_WORD.finditer(text))
    starts = [w.start() for w in words]
    cues, k = [], 0
    for cue in _CUE.finditer(text):
        while k < len(starts) and starts[k] < cue.end():
            k += 1
        cues.append(max(0, k - 1))
    for first, last in _passages(words, cues):
        while first < last:
            end = min(last, first + WINDOW)
            # A notice that begins later may go on behind the window; the next one has it whole.
            limit = last if end == last else end - LONGEST
            found = [n for n in _notices_between(text, words, first, end) if n[0] < limit]
            yield from ((words[a].start(), words[b - 1].end(), *rest) for a, b, *rest in found)
            first = max([limit, *(n[1] for n in found)])


def _notices_between(text: str, words: list[re.Match], first: int, last: int) -> list[tuple]:
    """The notices in a range of words, in order: first word, word after the last, and the rest of `notices`."""
    found, parts = [], [(first, last)]
    while parts:
        first, last = parts.pop()
        if match := _best_notice(text, words[first:last]):
            start, end, *rest = match
            found.append((first + start, first + end, *rest))
            # What lies before and after may hold other notices.
            parts += [(a, b) for a, b in ((first, first + start), (first + end, last)) if b - a >= MIN_WORDS]
    return sorted(found)


def _best_notice(text: str, words: list[re.Match]) -> tuple | None:
    """The confirmed template that saves most in a passage, with its word range there.

    A template with too many words that occur nowhere in the passage can't be confirmed, so it is not compressed with.
    """
    passage = [w.group().lower() for w in words]
    there = Counter(passage)
    possible = [n for n, counts in enumerate(_TEMPLATE_COUNTS)
                if sum(max(0, k - there[w]) for w, k in counts.items()) <= MAX_MISSING * len(_TEMPLATE_WORDS[n])]
    if not possible:
        return None
    data = text[words[0].start() : words[-1].end()].encode()
    plain, *guided = _compressors()
    size = len(plain.compress(data))
    for gain, n in sorted(((1 - len(guided[n].compress(data)) / size, n) for n in possible), reverse=True):
        if match := _wording(_TEMPLATE_WORDS[n], passage):
            return match[0], match[1], TEMPLATES[n][0], gain, match[2], match[3]
    return None


def find_notices(docs: DataFrame) -> DataFrame:
    """Find licence notices in the column text: one row per notice, in the order of the text.

    Passages around telling words are compressed with zstandard once plainly and once with each
    template whose words they hold as raw dictionary. These templates are then compared word by word,
    those that save most first, ignoring case and punctuation, until one lacks and adds few enough
    words: that is the notice. What lies before and after it is searched in the same way. Long passages are
    searched in overlapping windows, so the work grows in proportion to the text.
    Short notices must have every word of the template, all notices its version number.

    Returns doc_id, start and end (characters of the text), license, saved (share of the compressed
    bytes that the template spares), missing and added (differing words). A document may have
    several rows or none; null and empty texts have none, repeated rows each have their own.
    """
    ship_package(docs.sparkSession)

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["doc_id", "start", "end", "license", "saved", "missing", "added"]
        for frame in frames:
            yield pd.DataFrame([(i, *n) for i, t in zip(frame["doc_id"], frame["text"]) for n in notices(t)], columns=columns)

    candidates = docs.select("doc_id", "text").where(F.col("text").rlike(f"(?i){CUES}"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return candidates.mapInPandas(scan, f"doc_id {id_type}, start long, end long, license string, saved double, "
                                        "missing array<string>, added array<string>")
