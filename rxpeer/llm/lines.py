"""Removing repeated lines, also when they differ a little.

Lines are compared in a normal form: lower case, words of letters and digits, every
digit the same. Equal lines are settled by their hash. Two lines with a small edit
distance have runs of characters in common, wherever the edits lie, so each line
is filed under its runs of smallest hash. Each line is then compared with all others
of every cell it is filed under, crowded cells in several tasks, unless they are linked
already: the first line of each cell is compared first, which links most copies of a line.
Pairs whose lengths, letter counts or pieces rule out a small edit distance are dropped, the
others are verified by it, and one occurrence of each connected group of lines stays.

Everything is made of column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxpeer.llm.components import connected_components
from rxpeer.llm.repeats import bucket_count
from rxpeer.workspace import brief_shuffles, reused

#: Lines of at least so many bytes are filed under runs that match this pattern's group. Longer lines keep longer
#: runs through their edits, and need them, since more lines share a run by chance.
RUNS = ((0, "(?=(.{6}))"), (40, "(?=(.{12}))"), (100, "(?=(.{13}))"), (240, "(?:^| )(?=(.{19}))"))
#: Runs that a line is filed under.
KEPT_RUNS = 14
#: Similar lines differ in length by less than this factor. Lines so near to a limit of RUNS have the runs of both sides.
NEAR = 1.12
#: Letters are counted in lines of fewer bytes.
LONG_LINE = 240
#: Characters that are counted in shorter lines, eight to a number.
COUNTED = ("etaoinsr", "hldcumfp", "gywbvk0 ")
#: Lines of a crowded cell that one task compares with the others.
BLOCK_LINES = 1000
#: Pieces that lines are cut into have so many characters.
PIECE = 6
#: Pairs that each task of a step verifies, on average at most.
STEP_PAIRS = 10_000
#: ASCII characters other than letters, digits and the newline.
_GAPS = "".join(c for c in map(chr, range(128)) if not c.isalnum() and c != "\n")


def normal_text(text: Column) -> Column:
    """The lines of a text in normal form, words joined by one space. Other ASCII characters go.

    Characters beyond ASCII count as letters.
    """
    spaced = F.translate(F.lower(text), _GAPS + "123456789", " " * len(_GAPS) + "0" * 9)
    words = F.regexp_replace(spaced, " {2,}", " ")
    for edge in (" \n", "\n "):
        words = F.replace(words, F.lit(edge), F.lit("\n"))
    return F.btrim(words, F.lit(" "))


def placed_lines(texts: DataFrame) -> DataFrame:
    """doc_id, line_no (from 0), norm (the normal form) and line (its hash) of lines with a word."""
    # The normal form comes before the lines are split, since functions of each character read it. For a plain
    # explode, Spark first filters by the array's size and so computes it several times.
    return (texts.select("doc_id", F.posexplode_outer(F.split(normal_text(F.col("text")), "\n")).alias("line_no", "norm"))
            .where("norm <> ''")
            .withColumn("line", F.xxhash64("norm")))


def filed_lines(lines: DataFrame, min_words: int) -> DataFrame:
    """Adds cells: where each line of at least min_words words is filed; none for others."""
    size, kinds = F.octet_length("norm"), []
    for (least, pattern), (end, _) in zip(RUNS, (*RUNS[1:], (1 << 31, ""))):
        # Lines that share a run by chance often differ in length. Lengths are cut into steps of a
        # quarter, at places that differ from run to run.
        hashes = F.transform(F.regexp_extract_all("norm", F.lit(pattern), F.lit(1)), lambda run: F.xxhash64(run))
        kept = F.slice(F.sort_array(F.array_distinct(hashes)), 1, KEPT_RUNS)
        cells = F.transform(kept, lambda run: F.xxhash64(run, F.floor(F.ln(size) * 4 + run.bitwiseAND(7) / 8)))
        kinds.append(F.when((size * NEAR >= least) & (size < end * NEAR), cells).otherwise(F.array()))
    long_enough = F.size(F.split("norm", " ", min_words)) >= min_words
    return lines.withColumn("cells", F.when(long_enough, F.concat(*kinds)))


def shared_cells(filed: DataFrame) -> DataFrame:
    """(line, cells): the cells of each line that hold other lines too, where there are any."""
    cell = Window.partitionBy("cell")
    return (filed.select("line", F.explode_outer("cells").alias("cell")).where("cell is not null")
            .select("line", "cell", F.min("line").over(cell).alias("low"), F.max("line").over(cell).alias("high"))
            .where("low < high").groupBy("line").agg(F.collect_set("cell").alias("cells")))


def letter_counts(letters: str) -> Column:
    """How often each of eight characters occurs in a shorter line, in eight bits each; null for longer lines."""
    size = F.octet_length("norm")
    counts = (F.shiftleft((size - F.octet_length(F.replace("norm", F.lit(c), F.lit("")))).cast("bigint"), 8 * i)
              for i, c in enumerate(letters))
    return F.when(size < LONG_LINE, reduce(Column.bitwiseOR, counts))


def _may_be_near(a: str, b: str, similarity: float) -> Column:
    # Whether the lengths and letter counts of two lines allow an edit similarity of `similarity`.
    def count(side: str, letters: str, i: int) -> Column:
        return F.shiftrightunsigned(F.col(f"{side}.{letters}"), 8 * i).bitwiseAND(255)

    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    edits = (1 - similarity) * F.greatest(size_a, size_b) + 1e-6
    # One edit changes the length by one and the letter counts by two at most, so no similar pair is dropped.
    apart = reduce(Column.__add__, (F.abs(count(a, x, i) - count(b, x, i)) for x in COUNTED for i in range(8)))
    return (F.abs(size_a - size_b) <= edits) & (F.coalesce(apart, F.lit(0)) <= 2 * edits)


def _filed_rows(lines: DataFrame, *more: str) -> DataFrame:
    # (cell, a) for each different line a and cell it is filed under.
    known = ["line", "size", *COUNTED, *more]
    filed = lines.where("cells is not null").select("cells", *known).dropDuplicates(["line"])
    return filed.select(F.explode("cells").alias("cell"), F.struct(*known).alias("a"))


def first_candidates(lines: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) of `candidates` in which b is the smallest line of a shared cell."""
    rows = _filed_rows(lines)
    return (rows.join(rows.groupBy("cell").agg(F.min("a").alias("b")), "cell")
            .where("a.line > b.line").where(_may_be_near("a", "b", similarity))
            .select(F.col("a.line").alias("a"), F.col("b.line").alias("b")).distinct())


def candidates(lines: DataFrame, similarity: float, groups: DataFrame | None = None) -> DataFrame:
    """All pairs (a, b) of different lines that share a cell and may have an edit similarity of `similarity`.

    Lines of one component of `groups` (node, component) are linked already and make no pairs. The lines
    of a crowded cell are cut into blocks, each of which meets the whole cell in a task of its own.
    """
    if groups is None:
        lines = lines.withColumn("component", F.col("line"))
    else:
        lines = lines.join(groups, F.col("line") == F.col("node"), "left").withColumn(
            "component", F.coalesce("component", "line"))
    rows = _filed_rows(lines, "component")
    cells = rows.groupBy("cell").agg(
        F.ceil(F.count("*") / BLOCK_LINES).alias("blocks"), F.min("a.component").alias("low"),
        F.max("a.component").alias("high")).where("low < high").select("cell", "blocks")
    members = rows.join(cells, "cell")
    # Few bytes make many comparisons, so the number of tasks is not left to the size of the rows.
    left = members.select("cell", F.expr("pmod(a.line, blocks)").alias("block"), "a").repartition(
        bucket_count(lines.sparkSession), "cell", "block")
    right = members.select("cell", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"), F.col("a").alias("b"))
    return (left.join(right, ["cell", "block"]).where("a.line > b.line and a.component <> b.component")
            .where(_may_be_near("a", "b", similarity))
            .select(F.col("a.line").alias("a"), F.col("b.line").alias("b")).distinct())


def edit_similar(a: str, b: str, similarity: float) -> Column:
    """Whether the edit distance of two text columns is at most 1 - similarity of the longer one's length."""
    limit = F.floor(F.greatest(F.length(a), F.length(b)) * (1 - similarity) + 1e-9).cast("int")

    def within(edits: Column) -> Column:
        # With a limit, the distance takes time in proportion to it and is -1 beyond.
        return F.call_function("levenshtein", F.col(a), F.col(b), edits) >= 0

    # An edit breaks one piece of a at most, and b holds all others.
    pieces = F.regexp_extract_all(a, F.lit(f".{{{PIECE}}}"), F.lit(0))
    broken = F.size(F.filter(pieces, lambda piece: ~F.contains(F.col(b), piece)))
    # Most similar lines differ little, so a small limit is tried first.
    return within(F.floor(limit / 8).cast("int")) | ((broken <= limit) & within(limit))


def verified(pairs: DataFrame, texts: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The pairs with an edit similarity (1 - distance / length of the longer line) of at least `similarity`."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    # Each line is read from one place only.
    places = lines.join(wanted, "line").groupBy("line").agg(F.min(F.struct("doc_id", "line_no")).alias("at")).select(
        "line", "at.*")
    # Normalising keeps newlines, so lines have the same numbers before it.
    raw = texts.select("doc_id", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "raw"))
    norms = reused(raw.join(places, ["doc_id", "line_no"]).dropDuplicates(["line"])
                   .select("line", normal_text(F.col("raw")).alias("norm")))
    buckets, near = bucket_count(lines.sparkSession), []
    # A line's text is copied for each of its pairs, so many pairs are verified in several steps.
    steps = 1 + pairs.count() // (STEP_PAIRS * buckets)
    for step in range(steps):
        sides = pairs.where(F.pmod(F.xxhash64("a", "b"), F.lit(steps)) == step).join(
            norms.select(F.col("line").alias("a"), F.col("norm").alias("a_norm")), "a").repartition(buckets, "b").join(
            norms.select(F.col("line").alias("b"), F.col("norm").alias("b_norm")), "b")
        near.append(reused(sides.where(edit_similar("a_norm", "b_norm", similarity)).select("a", "b")))
    return reduce(DataFrame.unionAll, near)


def repeated_line_numbers(docs: DataFrame, min_words: int = 5, similarity: float = 0.9,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, gone): the numbers, from 0, of the lines that repeat an earlier one, where there are any.

    Of each group of equal or similar lines, the occurrence with the smallest (doc_id, line
    number) stays. Lines of fewer than `min_words` words must be equal in their normal form,
    and lines without a word stay. Two longer lines are linked if their edit similarity
    reaches `similarity` and they meet in a cell.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                        F.col(text_col).alias("text")).where("doc_id is not null")
    with brief_shuffles(docs.sparkSession):
        placed = placed_lines(texts)
        lines = reused(placed.select("doc_id", "line_no", "line", F.length("norm").alias("size"),
                                     *(letter_counts(x).alias(x) for x in COUNTED)))
        # Most cells hold one line. They are not kept, so texts are normalised twice.
        cells = shared_cells(filed_lines(placed, min_words))
        filed = reused(lines.select("line", "size", *COUNTED).join(cells, "line").dropDuplicates(["line"]))
        first = reused(first_candidates(filed, similarity))
        near = verified(first, texts, lines, similarity)
        others = reused(candidates(filed, similarity, connected_components(near)).join(first, ["a", "b"], "left_anti"))
        near = near.unionAll(verified(others, texts, lines, similarity))
        groups = connected_components(near).withColumnRenamed("node", "line")
        # The numbers of documents and lines order occurrences; a group's first one stays.
        placed = lines.select("doc_id", "line_no", "line").join(groups, "line", "left").select(
            "doc_id", "line_no", F.coalesce("component", "line").alias("line"))
        first = placed.groupBy("line").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("count")).where("count > 1")
        repeated = reused(placed.join(first, "line").drop("count"))
        starts = repeated.where("doc_id = first_doc").groupBy("line").agg(F.min("line_no").alias("first_line"))
    return (repeated.join(starts, "line").where("doc_id <> first_doc or line_no <> first_line")
            .groupBy("doc_id").agg(F.collect_set("line_no").alias("gone")))


def without_lines(text: Column, gone: Column) -> Column:
    """The text without the lines of these numbers; all of it where gone is null."""
    left = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains(gone, i))
    return F.when(gone.isNull(), text).otherwise(F.concat_ws("\n", left))


def line_count(text: Column) -> Column:
    """Lines of a text, the last one included; 0 for null."""
    return F.coalesce(F.size(F.split(text, "\n")), F.lit(0)).cast("bigint")


def without_repeated_lines(docs: DataFrame, min_words: int = 5, similarity: float = 0.9,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the text that is left after removing repeated lines.

    Columns: doc_id, n_lines, n_removed and text (the lines kept, joined by newlines; null
    stays null). `repeated_line_numbers` tells which lines go. Rows that repeat an id with the
    same text count as one document and each get the same result; rows without an id are left out.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                        F.col(text_col).alias("text")).where("doc_id is not null")
    gone = repeated_line_numbers(texts, min_words, similarity)
    return texts.join(gone, "doc_id", "left").select(
        "doc_id", line_count(F.col("text")).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("bigint").alias("n_removed"),
        without_lines(F.col("text"), F.col("gone")).alias("text"))
