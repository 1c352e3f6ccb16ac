"""Finding licence notices in texts.

Each notice is a template of word shingles; punctuation around words does not count.
Notices of one shingle are looked up as they are. For the others, a text is cut into overlapping windows
about twice to four times as long as the notice, so an occurrence lies whole in
one of them. The MinHash values of a window are each a band of their own, and their
number is set so that a window that holds a notice shares a value with it almost
surely. Windows that do are verified: the share of the notice's shingles that the
window holds must reach the threshold. Where notices of two licences have most of their
wording in common, the window must also hold what tells them apart.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpeer.llm.tokens import (
    BASE, FOLDED, gram, mix, prefix_sums, text_slices, word_ranges,
)

SLICE_BYTES = 1 << 20
#: A window that holds a notice shares no band with it with at most this probability.
MISS = 1e-5
#: Letters, digits and all bytes beyond ASCII.
SOLID = np.array([i > 127 or chr(i).isalnum() for i in range(256)])

#: Public licence notices as they are usually written, and how the full texts begin.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License, Version 2.0",
        "Licensed under the Apache License 2.0",
        "Licensed under the Apache 2.0 license",
        "Released under the Apache 2.0 license",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR "
        "USE, REPRODUCTION, AND DISTRIBUTION",
    ),
    "MIT": (
        "Licensed under the MIT License",
        "Released under the MIT License",
        "Distributed under the MIT License",
        "Available under the MIT License",
        "under the terms of the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "ISC": (
        "Licensed under the ISC License",
        "Released under the ISC License",
        "Distributed under the ISC License",
        "Available under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
        "copies.",
    ),
    "BSD": (
        "Licensed under the BSD License",
        "Released under the BSD License",
        "Distributed under the BSD License",
        "Available under the BSD License",
        "Licensed under the BSD 3-Clause License",
        "Licensed under the BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met:",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License",
        "Released under the Mozilla Public License",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
        "the MPL was not distributed with this file, You can obtain one at",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "is licensed under the GPLv2",
        "released under the GPLv2 license",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 2 of the License",
        "under the terms of the GNU General Public License version 2 as published by the Free Software "
        "Foundation",
        "GNU General Public License Version 2, June 1991",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "is licensed under the GPLv3",
        "released under the GPLv3 license",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
        "under the terms of the GNU General Public License version 3 as published by the Free Software "
        "Foundation",
        "GNU General Public License Version 3, 29 June 2007",
    ),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "is licensed under the LGPLv2.1",
        "released under the LGPLv2.1 license",
        "under the terms of the GNU Lesser General Public License as published by the Free Software "
        "Foundation, either version 2.1 of the License",
        "under the terms of the GNU Lesser General Public License version 2.1 as published by the Free "
        "Software Foundation",
        "GNU Lesser General Public License Version 2.1, February 1999",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "is licensed under the LGPLv3",
        "released under the LGPLv3 license",
        "under the terms of the GNU Lesser General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
        "under the terms of the GNU Lesser General Public License version 3 as published by the Free Software "
        "Foundation",
        "GNU Lesser General Public License Version 3, 29 June 2007",
    ),
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "is licensed under the AGPLv3",
        "released under the AGPLv3 license",
        "under the terms of the GNU Affero General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
        "under the terms of the GNU Affero General Public License version 3 as published by the Free Software "
        "Foundation",
        "GNU Affero General Public License Version 3, 19 November 2007",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "Released under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Creative Commons Attribution 4.0 International",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "Released under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "Released under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC0-1.0": (
        "Released under CC0 1.0 Universal",
        "Licensed under CC0 1.0 Universal",
        "CC0 1.0 Universal Public Domain Dedication",
        "To the extent possible under law, the author has waived all copyright and related or neighboring "
        "rights to this work",
    ),
}


def plain_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first) of words without the punctuation around them; words of nothing else are left out."""
    starts, ends, first = word_ranges(data, bounds)
    solid = np.flatnonzero(SOLID[data])
    low, high = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    some = low < high
    hashes = gram(prefix_sums(FOLDED[data]), solid[low[some]], solid[high[some] - 1] + 1)
    return hashes, np.concatenate(([0], np.cumsum(some)))[first]


def _factors(count: int) -> np.ndarray:
    return mix(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)


def templates(notices: dict[str, tuple[str, ...]], width: int, percent: int) -> dict[int, tuple]:
    """Notices by stride: {stride: (bands, names, shingle sets, band values, telling shingles)}.

    For each notice of another licence that holds half of a notice's shingles, the
    others of its shingles tell the two apart.
    """
    groups: dict[int, list] = {}
    for name, texts in notices.items():
        for text in texts:
            raw = np.frombuffer(text.encode(), np.uint8)
            words, _ = plain_words(raw, np.array([0, len(raw)]))
            if not len(words):
                raise ValueError(f"a notice of {name} has no words")
            start = np.arange(max(1, len(words) - width + 1))
            shingles = np.unique(gram(prefix_sums(words), start, np.minimum(start + width, len(words))))
            groups.setdefault(1 << (len(shingles) - 1).bit_length(), []).append((name, shingles))
    out, every = {}, [notice for own in groups.values() for notice in own]
    for stride, own in groups.items():
        telling = [[rest for other, theirs in every if other != name
                    and 0 < len(rest := np.setdiff1d(s, theirs)) <= len(s) / 2] for name, s in own]
        # The smallest similarity of a notice to a window of two strides that holds enough of it.
        least = min(percent / 100 * len(s) / (2 * stride + len(s)) for _, s in own)
        bands = math.ceil(math.log(MISS) / math.log(1 - least))
        values = np.array([[(s * f).min() for f in _factors(bands)] for _, s in own])
        out[stride] = (bands, [n for n, _ in own], [s for _, s in own], values, telling)
    return out


def licence_notices(docs: DataFrame, notices: dict[str, tuple[str, ...]] | None = None,
                    percent: int = 75, width: int = 5, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document and licence found in it.

    Columns: doc_id, licence, containment (largest share of a notice's
    `width`-word shingles found in one window) and first_word (where the first
    such window starts). notices maps a licence to its notices; texts are
    compared with A-Z as a-z and without punctuation around words. A notice shorter than `width` words only matches
    a text that consists of it. Null and empty texts hold no notice; rows
    that share an id are reported together, rows without one are left out.
    """
    wanted = templates(notices or NOTICES, width, percent)
    _, names, sets, *_ = wanted.pop(1, (0, (), ()))
    single = list(zip(names, sets))

    def found(parts):
        for part in parts:
            ids, hits = part["doc_id"].to_numpy(), []
            for at, bounds, data in text_slices(part["text"], SLICE_BYTES):
                words, first = plain_words(data, bounds)
                count = np.diff(first)
                size = np.where(count > 0, np.maximum(count - width + 1, 1), 0)
                begin = np.concatenate(([0], np.cumsum(size)))
                row = np.repeat(np.arange(len(size)), size)
                start = first[row] + np.arange(len(row)) - begin[row]
                shingles = gram(prefix_sums(words), start, start + np.minimum(count, width)[row])
                for name, notice in single:
                    places = np.flatnonzero(shingles == notice[0])
                    hits += [(int(ids[at + row[k]]), name, 1.0, int(k - begin[row[k]])) for k in places]
                for stride, notices_of_stride in wanted.items():
                    hits += _matches(shingles, begin, stride, *notices_of_stride, percent, ids[at:at + len(size)])
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                zip(*hits) if hits else ([],) * 4, (pa.int64(), pa.string(), pa.float64(), pa.int64()))],
                ["doc_id", "licence", "containment", "first_word"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                        F.col(text_col).alias("text")).where("doc_id is not null")
    return (texts.mapInArrow(found, "doc_id bigint, licence string, containment double, first_word bigint")
            .groupBy("doc_id", "licence").agg(F.max("containment").alias("containment"),
                                              F.min("first_word").alias("first_word")))


def _matches(shingles, begin, stride, bands, names, sets, values, telling, percent, ids):
    # Blocks of one stride within each text; a window is a block and the next one of its text.
    size = np.diff(begin)
    blocks = -(-size // stride)
    edge = np.concatenate(([0], np.cumsum(blocks)))
    if not edge[-1]:
        return []
    row = np.repeat(np.arange(len(size)), blocks)
    start = begin[row] + (np.arange(edge[-1]) - edge[row]) * stride
    follows = np.append(row[1:] == row[:-1], False)
    hit = np.zeros((len(names), len(start)), bool)
    for band, factor in enumerate(_factors(bands)):
        low = np.minimum.reduceat(shingles * factor, start)
        window = np.where(follows, np.minimum(low, np.append(low[1:], low[-1])), low)
        for i in range(len(names)):
            hit[i] |= window == values[i, band]
    out = []
    for i, k in zip(*np.nonzero(hit)):
        a, text = int(start[k]), int(row[k])
        window = shingles[a:min(a + 2 * stride, int(begin[text + 1]))]
        held = np.isin(sets[i], window).sum()
        if 100 * held >= percent * len(sets[i]) and all(np.isin(t, window).mean() >= 0.5 for t in telling[i]):
            out.append((int(ids[text]), names[i], float(held / len(sets[i])), a - int(begin[text])))
    return out
