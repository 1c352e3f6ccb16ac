"""Removal of repeated passages and strings, against brute force."""

from __future__ import annotations

from collections import defaultdict

from rxpeer.llm.substrings import without_repeated_passages
from rxpeer.llm.suffixes import without_repeated_strings


def removed_items(texts, length, later_only):
    """Brute force: {doc_id: flags} of the items covered by a repeated window."""
    places = defaultdict(list)
    for i, items in sorted(texts.items()):
        for p in range(len(items) - length + 1):
            places[tuple(items[p:p + length])].append((i, p))
    flags = {i: [False] * len(items) for i, items in texts.items()}
    for found in places.values():
        for i, p in found[1:] if later_only else found if len(found) > 1 else ():
            flags[i][p:p + length] = [True] * length
    return flags


def runs_of(flags):
    edges = [i for i, (a, b) in enumerate(zip([False, *flags], [*flags, False])) if a != b]
    return list(zip(edges[::2], edges[1::2]))


def test_repeated_passages_match_brute_force(documents, texts):
    words = {i: (t or "").encode().split() for i, t in texts}
    flags = removed_items(words, 20, later_only=True)
    got = {r.doc_id: r for r in without_repeated_passages(documents, 20).collect()}
    assert set(got) == set(words)
    assert any(map(any, flags.values()))
    for i, row in got.items():
        kept = b" ".join(w for w, gone in zip(words[i], flags[i]) if not gone).decode()
        assert (row.n_words, row.n_removed, row.text) == (len(words[i]), sum(flags[i]), kept), i
        assert [tuple(s) for s in row.spans] == runs_of(flags[i])


def test_repeated_strings_match_brute_force(documents, texts):
    data = {i: (t or "").encode() for i, t in texts}
    for length, q in ((200, 48), (61, 8)):
        flags = removed_items(data, length, later_only=False)
        got = {r.doc_id: r for r in without_repeated_strings(documents, length, q).collect()}
        assert set(got) == set(data)
        for i, row in got.items():
            kept = bytes(b for b, gone in zip(data[i], flags[i]) if not gone)
            assert (row.n_bytes, row.n_removed, bytes(row.kept)) == (
                len(data[i]), sum(flags[i]), kept), (length, i)
            assert [tuple(s) for s in row.spans] == runs_of(flags[i])


def test_a_repeated_row_is_one_occurrence(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id int, text string")
    for row in without_repeated_passages(rows).collect():
        assert (row.doc_id, row.n_removed) == (1, 0)
    for row in without_repeated_strings(rows).collect():
        assert (row.doc_id, row.n_removed) == (1, 0)


def test_empty_tables(no_documents):
    assert without_repeated_passages(no_documents).count() == 0
    assert without_repeated_strings(no_documents).count() == 0
