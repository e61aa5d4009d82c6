"""License notices found in texts by patience alignment.

Texts are searched for three words in a row of any notice, or fewer where a notice is so
short that a copy with a word changed has no three in a row. Around such places, text
and notice are aligned: words that occur once in both are anchors, of which the
longest ascending sequence is kept, and the gaps between anchors are aligned in the
same way. Coverage is the share of the notice's words that the alignment matches.
Words that tell licenses apart, such as names and version numbers, must be matched.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagstats.llm.columns import with_computed
from tagstats.llm.words import alphanumeric, contains, ngram_hashes, word_slices

LONGEST_SEED = 3
LEAST_COVERAGE = 0.8
ADDED = "licenses array<struct<name:string,coverage:double,start:int,end:int>>"

#: Words that tell licenses apart, besides numbers. A notice that has one is found only with it.
TELLING = """advertising affero apache artistic attribution boost bsd cc cc0 eclipse endorse eupl gnu isc lesser library mit
mozilla mpl nc nd noncommercial noderivatives noderivs sa sharealike unencumbered unlicense waived zero zlib""".split()

#: Licenses by SPDX name, as sentences name them.
TITLES = {
    "0BSD": "BSD Zero Clause License", "AGPL-3.0": "GNU Affero General Public License, version 3", "Apache-2.0": "Apache License, Version 2.0",
    "Artistic-2.0": "Artistic License 2.0", "BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License",
    "BSD-4-Clause": "BSD 4-Clause License", "BSL-1.0": "Boost Software License, Version 1.0", "CC0-1.0": "Creative Commons Zero 1.0 Universal License",
    "EPL-1.0": "Eclipse Public License 1.0", "EPL-2.0": "Eclipse Public License 2.0", "EUPL-1.2": "EUPL, Version 1.2",
    "GPL-2.0": "GNU General Public License, version 2", "GPL-3.0": "GNU General Public License, version 3", "ISC": "ISC License",
    "LGPL-2.0": "GNU Library General Public License, version 2", "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3", "MIT": "MIT License", "MPL-1.1": "Mozilla Public License, version 1.1",
    "MPL-2.0": "Mozilla Public License, version 2.0", "Unlicense": "Unlicense", "Zlib": "zlib License",
}
#: Creative Commons licenses: the name's part, and the title's.
COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
FREE_SOFTWARE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_ADVERTISING = """ All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by"""
BSD_NAMES = """ Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""


def _commons() -> list[tuple[str, str]]:
    found = []
    for part, title in COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            name = f"CC-{part}-{version}"
            title_then = title if version == "4.0" else title.replace("NoDerivatives", "NoDerivs")
            found += [
                (name, f"Licensed under CC {part} {version}."), (name, f"SPDX-License-Identifier: {name}"),
                (name, f"This work is licensed under a Creative Commons {title_then} {version} International License."),
            ]
    return found


#: Notices by the license they state, with SPDX names.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    *_commons(),
    *((name, f"Licensed under the {title}.") for name, title in TITLES.items()),
    *((name, f"This work is licensed under the {title}.") for name, title in TITLES.items() if "GPL" in name),
    *((name, f"SPDX-License-Identifier: {name}") for name in TITLES),
    *((name, FREE_SOFTWARE.format(kind, version)) for name, kind, version in [
        ("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.0", "Library ", "2"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"),
        ("AGPL-3.0", "Affero ", "3"),
    ]),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + BSD_NAMES),
    ("BSD-4-Clause", BSD + BSD_ADVERTISING + BSD_NAMES),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", """To the extent possible under law, the author has waived all copyright and related or neighboring rights to
this work."""),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("MIT", "Released under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so"""),
]


def _ascending(places: list[int]) -> list[int]:
    """The indexes of a longest ascending subsequence: each card goes on the leftmost
    pile that it fits on, and remembers the top of the pile before."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int | None] = []
    for i, place in enumerate(places):
        pile = bisect_left(tops, place)
        before.append(piles[pile - 1] if pile else None)
        tops[pile : pile + 1] = [place]
        piles[pile : pile + 1] = [i]
    result, at = [], piles[-1] if piles else None
    while at is not None:
        result.append(at)
        at = before[at]
    return result[::-1]


def align(text: list[int], notice: list[int]) -> list[tuple[int, int]]:
    """Pairs of places, ascending in both lists, that hold equal words.

    Equal words next to an anchor are matched at once. The ends of the text are no
    anchors, as the notice may be anywhere in it; without any anchor, the first place
    of the notice's first word is taken for one.
    """
    pairs: list[tuple[int, int]] = []
    todo = [(0, len(text), 0, len(notice), False, False)]
    while todo:
        a, b, c, d, after, before = todo.pop()
        while after and a < b and c < d and text[a] == notice[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while before and a < b and c < d and text[b - 1] == notice[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        here, there = Counter(text[a:b]), Counter(notice[c:d])
        place = {word: i for i, word in enumerate(notice[c:d], c) if there[word] == 1}
        common = [(i, place[word]) for i, word in enumerate(text[a:b], a) if here[word] == 1 and word in place]
        anchors = [common[i] for i in _ascending([j for _, j in common])]
        pairs += anchors
        if anchors:
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            last = len(anchors)
            todo += [
                (i + 1, k, j + 1, m, after or n > 0, before or n < last)
                for n, ((i, j), (k, m)) in enumerate(zip(edges, edges[1:])) if k > i + 1 and m > j + 1
            ]
        elif not after and not before and notice and notice[0] in here:
            todo.append((text.index(notice[0]), b, 0, d, True, False))
    return sorted(pairs)


def _hashes(words: list[str]) -> set[int]:
    return {int(x) for part in word_slices(pa.array(words), alphanumeric, lower=True) for x in part.hashes()}


def _same_license(words: list[int], notice: list[int], pairs: list[tuple[int, int]], telling: set[int], numbers: set[int]) -> bool:
    """Whether all telling words of the notice are matched, and its numbers without passing over others."""
    if not telling <= {notice[j] for _, j in pairs}:
        return False
    steps = zip(pairs, pairs[1:])
    return not any(notice[j] in numbers and not numbers.isdisjoint(words[before + 1 : i]) for (before, _), (i, j) in steps)


def _seed_size(size: int, coverage: float) -> int:
    """How many words in a row every copy has that matches ``coverage`` of ``size`` words,
    whichever they are; ``LONGEST_SEED`` at most."""
    matched = max(1, math.ceil(coverage * size - 1e-9))
    return min(LONGEST_SEED, -(-matched // max(1, size - matched + 1)))


def _places(words: np.ndarray, notice: np.ndarray, seeds: np.ndarray, least: float, telling: set[int], numbers: set[int]) -> Iterator[list[tuple[int, int]]]:
    """The alignments of every copy of a notice that holds ``least`` words of it.

    ``seeds`` are the words from which some of the notice's runs begin. The text
    is aligned around the first seed, then from the end of what was found; where nothing
    was, from half a notice further on, as a copy that begins there has later seeds too.
    """
    reach, free = len(notice), 0
    while len(seeds):
        seed = int(seeds[0])
        begin = max(free, seed - reach)
        near = words[begin : seed + 3 * reach].tolist()
        pairs = align(near, notice.tolist())
        if len(pairs) >= least and _same_license(near, notice.tolist(), pairs, telling, numbers):
            pairs = [(begin + i, j) for i, j in pairs]
            yield pairs
            free = pairs[-1][0] + 1
            seeds = seeds[np.searchsorted(seeds, free) :]
        else:
            seeds = seeds[np.searchsorted(seeds, seed + reach // 2, side="right") :]


def _apart(places: list[tuple]) -> list[dict]:
    """Of (matched words, name, coverage, start, end) that overlap, those with most matched words, closest together."""
    kept: list[dict] = []
    for _, name, coverage, start, end in sorted(places, key=lambda x: (-x[0], -x[2], x[4] - x[3], x[3], x[1])):
        at = bisect_left(kept, start, key=lambda x: x["start"])
        if (at == 0 or kept[at - 1]["end"] <= start) and (at == len(kept) or kept[at]["start"] >= end):
            kept.insert(at, {"name": name, "coverage": coverage, "start": start, "end": end})
    return kept


def scan_licenses(documents: DataFrame, notices: list[tuple[str, str]] = NOTICES, text: str = "text",
                  least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """The documents with ``licenses``: each place where ``least_coverage`` of a notice is
    found, all words that tell licenses apart among it, with the license's name, the
    coverage, and its first word and the one after its last.

    Words are runs of ASCII letters, digits and non-ASCII characters, in lower case for
    A-Z. Of notices that overlap in the text, the one with most matched words is kept.
    Null and empty texts have none. Notices need a word at least.
    """
    known = []
    for part in word_slices(pa.array([notice for _, notice in notices]), alphanumeric, lower=True):
        words = part.hashes()
        known += [words[a:b] for a, b in zip(part.bounds, part.bounds[1:])]
    names = [name for name, _ in notices]
    sizes = [_seed_size(len(words), least_coverage) for words in known]
    seeds = [np.unique(ngram_hashes(words, size)) for words, size in zip(known, sizes)]
    numbers = _hashes([str(i) for i in range(10)])
    telling = [(_hashes(TELLING) | numbers) & set(words.tolist()) for words in known]
    marks = np.array(sorted(set().union(*telling)), np.uint64)
    every = {size: np.unique(np.concatenate([own for own, n in zip(seeds, sizes) if n == size])) for size in set(sizes)}

    def found(words: np.ndarray, grams: dict[int, np.ndarray]) -> list[dict]:
        places, here = [], set(words[contains(marks, words)].tolist())
        for name, notice, own, size, needed in zip(names, known, seeds, sizes, telling):
            if not needed <= here:
                continue
            for pairs in _places(words, notice, np.flatnonzero(contains(own, grams[size])), least_coverage * len(notice), needed, numbers):
                places.append((len(pairs), name, len(pairs) / len(notice), pairs[0][0], pairs[-1][0] + 1))
        return _apart(places)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        result: list[list[dict]] = [[] for _ in range(len(batch))]
        for part in word_slices(batch.column(text), alphanumeric, lower=True):
            words = part.hashes()
            grams = {size: ngram_hashes(words, size) for size in every}
            hits = [np.flatnonzero(contains(every[size], grams[size])) for size in every]
            for row in np.unique(np.searchsorted(part.bounds, np.concatenate([np.zeros(0, np.int64), *hits]), side="right") - 1).tolist():
                a, b = part.bounds[row], part.bounds[row + 1]
                result[part.first + row] = found(words[a:b], {size: own[a : max(a, b - size + 1)] for size, own in grams.items()})
        kind = pa.struct([("name", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())])
        return [pa.array(result, pa.list_(kind))]

    return with_computed(documents, ADDED, compute)
