"""Parsing raw CSV text held one physical line per row.

Release files and register snapshots arrive as text lines keyed by
(file_name, line_no). Splitting, unquoting and typing are native column
expressions, so parsing runs in generated code on the executors; the header
of each file is a one-row-per-file table joined back onto its lines by
file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxpeer.operators.joins import bounded_broadcast
from rxpeer.schemas import REGISTER_COLUMNS, RELEASE_FIELD_TYPES
from rxpeer.workspace import reused

# A comma followed by an even number of double quotes up to the end of the
# line lies outside any quoted field.
_OUTSIDE_QUOTES_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

NUMERIC_FIELDS = tuple(c for c, t in RELEASE_FIELD_TYPES.items() if not isinstance(t, T.StringType))

# Columns a release header must name for the file to be loadable.
REQUIRED_RELEASE_COLUMNS = ("practice", "year", "month", "bnf_code", "total_items",
                            "total_quantity", "actual_cost")


def without_cr(line: str | Column = "line") -> Column:
    """The line with one trailing carriage return removed (a suffix test, not a regex)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def split_fields(text: Column) -> Column:
    """Raw fields of a CSV line: split on commas outside double quotes, quotes kept.

    Most lines hold no quote at all and take a plain comma split; only lines
    with a quote pay for the quote-aware regular expression.
    """
    return F.when(F.instr(text, '"') == 0, F.split(text, ",", -1)).otherwise(
        F.split(text, _OUTSIDE_QUOTES_COMMA, -1))


def is_quoted(field: Column) -> Column:
    return (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and turn "" into "; other text is kept verbatim."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(is_quoted(field), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def field_value(field: Column, na_is_null: bool) -> Column:
    """Text of one raw field: null when empty (or an unquoted NA, if asked), else unquoted.

    Unquoted fields, by far the most common, pass through after two
    comparisons; only a field that starts with a quote is unquoted.
    """
    empty = field.isNull() | (field == "")
    if na_is_null:
        empty = empty | (field == "NA")
    quoted = field.startswith('"')
    return (F.when(empty, F.lit(None).cast("string"))
            .when(quoted, F.when(field != '""', unquote(field)))
            .otherwise(field))


def header_name(field: Column) -> Column:
    """A header field as a column name: case, surrounding spaces and quotes ignored."""
    return F.lower(F.trim(F.regexp_replace(F.trim(field), '"', "")))


def _classified(lines: DataFrame) -> DataFrame:
    text = without_cr("line")
    return lines.select(
        "file_name", "line_no", text.alias("text"),
        (text == "").alias("is_blank"), (F.col("line_no") == 1).alias("is_header"))


def release_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header as an array of normalised column names."""
    head = _classified(lines).filter("is_header")
    return head.select(
        "file_name", F.transform(split_fields(F.col("text")), header_name).alias("header"))


def _header_positions(lines: DataFrame) -> DataFrame:
    """One row per file: its header and, per prescribing column, its 1-based position (0 if absent)."""
    heads = release_headers(lines)
    return heads.select(
        "file_name", "header",
        *[F.coalesce(F.array_position(F.col("header"), F.lit(n)), F.lit(0)).cast("int")
          .alias(f"pos_{n}") for n in RELEASE_FIELD_TYPES])


def parse_release_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank data line with its typed fields, a good flag and the reason it is bad.

    Columns are matched to the file's header by name; columns the header
    lacks are null and unknown ones are ignored. A line is bad when its field
    count differs from the header's or a numeric field does not parse as a
    number of its type. Months outside 1-12 are kept as read.

    Column positions are worked out once per file on the header table, which
    is broadcast when its file count is within bounds. Each
    line is split once and all its fields are unquoted in one array
    transform, so the per-line code stays small; a projection holding the
    unquoting logic of every field would compile into a method too large for
    the JVM to optimise.
    """
    data = _classified(lines).filter(~F.col("is_header") & ~F.col("is_blank"))
    return _parsed(data, reused(_header_positions(lines))).drop("is_header", "is_blank")


def _parsed(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """Classified lines with their typed fields, by the header positions of their files."""
    rows = rows.join(bounded_broadcast(headers), "file_name", "left")
    kept = ("file_name", "line_no", "text", "is_header", "is_blank")
    names = list(RELEASE_FIELD_TYPES)
    fields = split_fields(F.col("text"))
    staged = rows.select(
        *kept,
        F.when(F.col("header").isNotNull(), F.size("header")).alias("header_size"),
        *[f"pos_{n}" for n in names], F.size(fields).alias("field_count"),
        F.transform(fields, lambda f: field_value(f, na_is_null=True)).alias("values"))
    texts = {n: F.when(F.col(f"pos_{n}") > 0, F.try_element_at(F.col("values"), F.col(f"pos_{n}")))
             for n in names}
    staged = staged.select(*kept, "header_size", "field_count",
                           *[t.alias(f"txt_{n}") for n, t in texts.items()])
    staged = staged.select(*staged.columns, *[_cast(n).alias(n) for n in names])
    # concat_ws skips nulls, so this lists the fields that failed to parse.
    bad_numbers = F.concat_ws(",", *[
        F.when(F.col(f"txt_{n}").isNotNull() & F.col(n).isNull(), F.lit(n))
        for n in NUMERIC_FIELDS])
    count_ok = F.col("header_size").isNotNull() & (F.col("field_count") == F.col("header_size"))
    reason = (F.when(F.col("header_size").isNull(), F.lit("no header"))
              .when(~count_ok, F.concat(F.lit("field count "), F.col("field_count").cast("string"),
                                        F.lit(" != "), F.col("header_size").cast("string")))
              .when(bad_numbers != "", F.concat(F.lit("not a number: "), bad_numbers)))
    return _settled(staged.select(*kept, *names, reason.alias("reason")))


def _cast(name: str) -> Column:
    dtype = RELEASE_FIELD_TYPES[name]
    text = F.col(f"txt_{name}")
    return text if isinstance(dtype, T.StringType) else text.try_cast(dtype)


def _settled(df: DataFrame) -> DataFrame:
    """Add is_good and pass each row through a one-row inline.

    A filter on is_good would otherwise be pushed down through the staged
    projections, and Catalyst would substitute every stage into it, repeating
    the regular-expression split and the casts many times per line. A filter
    cannot pass a generator, so the parse above runs once per line.
    """
    row = F.struct(*[F.col(c) for c in df.columns], F.col("reason").isNull().alias("is_good"))
    return df.select(F.inline(F.array(row)))


RELEASE_OUTPUT_COLUMNS = ("file_name", "line_no", *RELEASE_FIELD_TYPES)


def good_release_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter("is_good").select(*RELEASE_OUTPUT_COLUMNS)


def bad_release_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("is_good")).select(
        "file_name", "line_no", F.col("text").alias("line"), "reason")


def release_file_validation(lines: DataFrame) -> DataFrame:
    """Per file: data, blank, bad and good line counts and whether the header is usable.

    One pass over the lines, after one over the headers, counts everything.
    """
    headers = reused(_header_positions(lines))
    is_data = ~F.col("is_header") & ~F.col("is_blank")
    counts = _parsed(_classified(lines), headers).groupBy("file_name").agg(
        F.count_if(is_data).alias("data_lines"),
        F.count_if(F.col("is_blank")).alias("blank_lines"),
        F.count_if(is_data & ~F.col("is_good")).alias("bad_lines"),
        F.count_if(is_data & F.col("is_good")).alias("good_lines"))
    usable = headers.select("file_name", F.forall(
        F.array(*[F.lit(c) for c in REQUIRED_RELEASE_COLUMNS]),
        lambda c: F.array_contains(F.col("header"), c)).alias("header_ok"))
    return counts.join(usable, "file_name", "left").withColumn(
        "header_ok", F.coalesce(F.col("header_ok"), F.lit(False)))


def parse_register_lines(lines: DataFrame) -> DataFrame:
    """Register snapshot lines (after the header) with their fields, a good flag and a reason."""
    rows = _classified(lines).filter(~F.col("is_header") & ~F.col("is_blank"))
    rows = rows.withColumn("fields", split_fields(F.col("text")))
    values = {name: field_value(F.try_element_at(F.col("fields"), F.lit(i + 1)), na_is_null=False)
              for i, name in enumerate(REGISTER_COLUMNS)}
    n = len(REGISTER_COLUMNS)
    prac_no = values["PracNo"].try_cast(T.LongType())
    reason = (F.when(F.size("fields") != n,
                     F.concat(F.lit("field count "), F.size("fields").cast("string"),
                              F.lit(f" != {n}")))
              .when(prac_no.isNull(), F.lit("PracNo is not an integer")))
    safe = {k: F.when(F.size("fields") == n, v) for k, v in values.items()}
    safe["PracNo"] = F.when(F.size("fields") == n, prac_no)
    return _settled(rows.select("file_name", "line_no", "text",
                                *[c.alias(k) for k, c in safe.items()], reason.alias("reason")))


def register_snapshot(parsed: DataFrame) -> DataFrame:
    """One row per PracNo from the good lines: the one with the highest line_no wins.

    max_by per PracNo is an aggregate, so a number listed many times is
    reduced map-side rather than sorted in one task.
    """
    good = parsed.filter("is_good")
    order = F.struct(F.col("line_no"), F.col("file_name"))
    picked = good.groupBy("PracNo").agg(
        F.max_by(F.struct(*[F.col(c) for c in REGISTER_COLUMNS[1:]]), order).alias("r"))
    return picked.select("PracNo", *[F.col(f"r.{c}").alias(c) for c in REGISTER_COLUMNS[1:]])


def bad_register_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("is_good")).select(
        "file_name", "line_no", F.col("text").alias("line"), "reason")


RESEND_SUFFIX = "_resend.csv"


def resent_file_check(lines: DataFrame) -> DataFrame:
    """Each resent file matched to its original, and whether their lines are identical.

    Files are compared by one fingerprint each of their set of (line_no, text without one
    trailing CR): 128 bits of every distinct line, added up in any order. Only hashes
    are shuffled, and only for resent files and names that a resent file may stand for.
    """
    suffix = len(RESEND_SUFFIX)
    is_resent = F.col("file_name").endswith(RESEND_SUFFIX)
    original = F.concat(F.expr(f"left(file_name, length(file_name) - {suffix})"), F.lit(".csv"))
    wanted = lines.where(is_resent).select("file_name").distinct().select(
        F.explode(F.array("file_name", original)).alias("file_name")).distinct()
    text = without_cr("line")
    prints = (lines.join(bounded_broadcast(wanted), "file_name", "left_semi")
              .groupBy("file_name", "line_no", F.xxhash64("line_no", text).alias("a"),
                       F.xxhash64(F.lit(1), "line_no", text).alias("b")).agg(F.count(F.lit(1)).alias("copies"))
              .groupBy("file_name").agg(
                  F.sum("copies").alias("lines"),
                  F.struct(F.count(F.lit(1)), F.bit_xor("a"), F.bit_xor("b"),
                           F.sum(F.col("a").cast("decimal(38,0)"))).alias("print")))
    originals = prints.select(F.col("file_name").alias("original_file"), F.col("print").alias("original_print"))
    return (prints.where(is_resent).withColumn("original_file", original)
            .join(originals, "original_file", "left")
            .select("file_name", "original_file", F.col("original_print").isNotNull().alias("original_present"),
                    F.coalesce(F.col("print") == F.col("original_print"), F.lit(False)).alias("identical"), "lines"))
