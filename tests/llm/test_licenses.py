"""Licence notices planted in made-up texts."""

from __future__ import annotations

import random

from rxpeer.llm.licenses import NOTICES, licence_notices
from tests.llm.texts import prose


def test_planted_notices_are_found_and_nothing_else(spark, documents):
    rng = random.Random(9)
    rows, planted = [], set()
    for i in range(300):
        text = prose(rng, rng.randrange(0, 300))
        if i % 3 == 0:
            name = rng.choice(list(NOTICES))
            notice = rng.choice(NOTICES[name])
            words = notice.split()
            if len(words) > 40:  # a changed word breaks five shingles of a long notice
                words[len(words) // 2] = "changed"
            text += "\n" + " ".join(words).upper() + "\n" + prose(rng, rng.randrange(0, 100))
            planted.add((i, name))
        rows.append((i, text))
    rows += [(900, None), (901, ""), (902, "MIT License"), (None, NOTICES["MIT"][0])]
    found = licence_notices(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {(r.doc_id, r.licence) for r in found} == planted
    assert all(0.75 <= r.containment <= 1 for r in found)
    assert licence_notices(documents).count() == 0


def test_usual_wordings_are_told_apart(spark):
    gnu = ("# it under the terms of the GNU {}General Public License as published by\n# the Free Software "
           "Foundation; either version {} of the License, or\n# (at your option) any later version.")
    texts = {
        "This code is released under the MIT License, see LICENSE": "MIT",
        "Text: (licensed under CC BY-NC 4.0)": "CC-BY-NC-4.0", "Licensed under CC BY-SA 4.0!": "CC-BY-SA-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "CC-BY-4.0",
        gnu.format("", 2): "GPL-2.0", gnu.format("", 3): "GPL-3.0", gnu.format("Lesser ", "2.1"): "LGPL-2.1",
        gnu.format("Lesser ", 3): "LGPL-3.0", gnu.format("Affero ", 3): "AGPL-3.0",
        "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of "
        "the MPL was not distributed with this\n * file, You can obtain one at": "MPL-2.0",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all "
        "copies.": "ISC",
        "Released under CC0 1.0 Universal.": "CC0-1.0",
    }
    found = licence_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licence) for r in found) == list(enumerate(texts.values()))
