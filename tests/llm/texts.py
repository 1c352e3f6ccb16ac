"""Small corpora made up for the tests, with repeats, odd rows and other awkward cases."""

from __future__ import annotations

import random

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "vo", "sa") for b in ("n", "rd", "x", "é", "")]


def prose(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice((" ", " ", " ", "  ", "\n", "\t")) for _ in range(n))


def corpus(seed: int = 1) -> list[tuple[int, str | None]]:
    """(doc_id, text) rows: shared passages, exact and near copies, empty, null and long texts."""
    rng = random.Random(seed)
    shared = [prose(rng, n) for n in (60, 90, 25, 140)]
    rows: list[tuple[int, str | None]] = []
    for i in range(60):
        text = prose(rng, rng.choice((0, 3, 20, 80, 200)))
        if i % 3 == 0:
            text += rng.choice(shared) + prose(rng, 15)
        rows.append((i * 7 - 20, text))
    for i in range(12):  # near copies of one text: a few words changed
        words = rows[3][1].split(" ")
        for _ in range(i // 2):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        rows.append((1000 + i, " ".join(words)))
    rows += [(2000, None), (2001, ""), (2002, " \n\t "), (2003, "one"), (2004, "a b c d"),
             (2005, "x " * 400), (2006, "x " * 150), (2007, "abababab" * 90), (2008, "Ünïcödé 漢字 " * 60),
             (2009, prose(rng, 6000)), (2010, shared[3] + shared[3]), (2011, "a b\xa0c\x1cd e")]
    rng.shuffle(rows)
    return rows
