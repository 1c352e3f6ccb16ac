"""Removal of repeated and similar lines, against brute force."""

from __future__ import annotations

import random
import re
import time

from rxpeer.llm import lines as line_module
from rxpeer.llm.lines import candidates, without_repeated_lines
from tests.llm.texts import WORDS


def normal(line):
    return re.sub("[0-9]", "0", re.sub(r"[\W_]+", " ", line.lower())).strip()


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_repeated_lines_go_and_the_first_one_stays(spark):
    rng = random.Random(6)
    shared = [" ".join(rng.choice(WORDS) for _ in range(70)) for _ in range(6)]
    rows = []
    for i in range(80):
        lines = [" ".join(rng.choice(WORDS) for _ in range(rng.randrange(0, 30))) for _ in range(4)]
        line = rng.choice(shared)
        lines.insert(rng.randrange(5), rng.choice((line, line.upper() + "!", line + " 7", line + " 8")))
        rows.append((i, "\n".join(lines)))
    rows += [(900, None), (901, ""), (902, "\n\n"), (903, "short line\nshort line"), (904, rows[5][1])]
    got = {r.doc_id: r for r in without_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    assert set(got) == {i for i, _ in rows}
    kept, exact = [], set()
    for i, text in rows:
        if text is None:
            assert got[i].text is None and got[i].n_lines == 0
            continue
        lines, left = text.split("\n"), got[i].text.split("\n") if got[i].n_removed < got[i].n_lines else []
        assert got[i].n_lines == len(lines) and len(left) == len(lines) - got[i].n_removed
        for line in lines:
            norm = normal(line)
            if left and line == left[0]:
                left.pop(0)
                assert not norm or norm not in exact, (i, line)
                if len(norm.split()) >= 5:
                    kept.append(norm)
            else:  # a removed line has an equal or similar one before it
                assert norm in exact or any(
                    distance(norm, k) <= 0.1 * max(len(norm), len(k)) for k in kept), (i, line)
            exact.add(norm)
        assert not left
    assert sum(r.n_removed for r in got.values()) >= 75
    assert got[902].text == "\n\n"
    assert got[903].text == "short line"


def test_similar_lines_of_normal_length_are_found(spark):
    # Made-up lines, and copies of them with up to a tenth of the characters changed.
    rng = random.Random(4)
    rows, similar = [], []
    for i in range(600):
        line = " ".join("".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randrange(2, 9)))
                        for _ in range(rng.randrange(5, 31)))
        copy = list(line)
        for _ in range(rng.randrange(1, max(2, len(line) // 10 + 1))):
            copy[rng.randrange(len(copy))] = rng.choice("aeiou")
        copy = "".join(copy)
        rows += [(i, line), (1000 + i, copy)]
        if distance(normal(line), normal(copy)) <= 0.1 * max(len(normal(line)), len(normal(copy))):
            similar.append(1000 + i)
    gone = {r.doc_id for r in without_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).where("n_removed > 0").collect()}
    assert len(similar) > 500 and gone <= set(similar)
    assert len(gone) >= 0.95 * len(similar)


def test_similar_long_lines_are_found(spark):
    # Made-up lines, and copies of them in which up to a tenth of the characters are drawn anew.
    rng = random.Random(8)
    rows = []
    for i in range(300):
        line = " ".join("".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randrange(2, 9)))
                        for _ in range(rng.randrange(30, 120)))
        copy = list(line)
        for at in rng.sample(range(len(copy)), rng.randrange(1, len(copy) // 10 + 1)):
            copy[at] = rng.choice("aeiou")
        rows += [(i, line), (1000 + i, "".join(copy))]
    gone = {r.doc_id for r in without_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).where("n_removed > 0").collect()}
    assert min(gone) >= 1000 and len(gone) >= 0.95 * 300


def test_all_lines_of_a_crowded_cell_are_compared(spark, monkeypatch):
    monkeypatch.setattr(line_module, "BLOCK_LINES", 7)
    # Lines 0 to 39 share cell 1 and occur twice; line 40 shares a cell with line 5 only, line 41 is too long.
    cells = {**{i: [1, 100 + i] for i in range(40)}, 40: [105], 41: [1]}
    rows = [(i, c, 80 if i == 41 else 60, 0, 0, 0) for i, c in cells.items()] * 2
    lines = spark.createDataFrame(rows, "line long, cells array<long>, size int, " + ", ".join(
        f"`{letters}` long" for letters in line_module.COUNTED))
    pairs = [(r.a, r.b) for r in candidates(lines, 0.9).collect()]
    assert sorted(pairs) == sorted([(a, b) for a in range(40) for b in range(a)] + [(40, 5)])


def test_empty_table(no_documents):
    assert without_repeated_lines(no_documents).count() == 0


def test_lines_linked_already_make_no_pairs(spark):
    # Line 9 shares cell 1 with the linked lines 0 to 7; cell 2 holds linked lines only.
    rows = [(i, [1, 2] if i < 8 else [1], 60, 0, 0, 0) for i in (*range(8), 9)]
    lines = spark.createDataFrame(rows, "line long, cells array<long>, size int, " + ", ".join(
        f"`{letters}` long" for letters in line_module.COUNTED))
    groups = spark.createDataFrame([(i, 0) for i in range(8)], "node long, component long")
    assert sorted(map(tuple, candidates(lines, 0.9, groups).collect())) == [(9, b) for b in range(8)]
    first = sorted(map(tuple, line_module.first_candidates(lines, 0.9).collect()))
    assert first == [(a, 0) for a in (*range(1, 8), 9)]


def test_edit_similarity_is_exact(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        a = "".join(rng.choice("abcdé ") for _ in range(rng.randrange(1, 120)))
        b = list(a)
        for _ in range(rng.randrange(0, len(a) // 5 + 2)):
            at = rng.randrange(len(b) + 1)
            b[at:at + rng.randrange(2)] = rng.choice(("", "x", "é"))
        rows.append((a, "".join(b)))
    got = spark.createDataFrame(rows, "a string, b string").select(
        "a", "b", line_module.edit_similar("a", "b", 0.9).alias("near")).collect()
    near = [10 * distance(r.a, r.b) <= max(len(r.a), len(r.b)) for r in got]
    assert [r.near for r in got] == near and 50 < sum(near) < 350


def test_steps_leave_no_shuffle_files(spark):
    def shuffle_files():
        manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {f.name() for f in map(manager.getAllBlocks().apply, range(manager.getAllBlocks().size()))
                if f.name().startswith("shuffle_")}

    docs = spark.createDataFrame([(i, f"the same line in all texts\nand number {i} of its own") for i in range(50)],
                                 "doc_id long, text string")
    before = shuffle_files()
    gone = line_module.repeated_line_numbers(docs)
    end = time.monotonic() + 10  # files are deleted in the background
    while (left := shuffle_files() - before) and time.monotonic() < end:
        time.sleep(0.1)
    assert not left
    assert gone.count() == 49


def test_pairs_are_verified_in_steps(spark, monkeypatch):
    monkeypatch.setattr(line_module, "STEP_PAIRS", 1)
    # Made-up texts of one line, each with one letter changed.
    line = "several words that all of these texts have in common with each other"
    docs = spark.createDataFrame([(i, line[:i] + "x" + line[i + 1:]) for i in range(40)], "doc_id long, text string")
    gone = line_module.repeated_line_numbers(docs)
    assert sorted(r.doc_id for r in gone.collect()) == list(range(1, 40))
