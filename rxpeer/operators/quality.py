"""Data-quality checks on the facts and the register, run before any measure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxpeer.functions.aggregates import lenient_sum, strict_sum
from rxpeer.functions.dates import month_date
from rxpeer.operators.extract import dated
from rxpeer.operators.joins import fits_broadcast
from rxpeer.schemas import PRESCRIBING_COLUMNS, REGISTER_COLUMNS
from rxpeer.workspace import reused

TEXT_COLUMNS = ("bnf_code", "bnf_name", "vmp_nm", "amp_nm")
AMOUNT_COLUMNS = ("total_items", "total_quantity", "actual_cost")

# Text values that stand for a missing value in published files.
SENTINELS = ("NULL", "NA")

# The five regions of the register, as they should be spelled.
KNOWN_REGIONS = ("Belfast", "Northern", "Southern", "Western", "South Eastern")


def invalid_month_rows(facts: DataFrame) -> DataFrame:
    """Fact rows whose year or month is null or whose month is outside 1-12."""
    y, m = F.col("year"), F.col("month")
    return facts.filter(y.isNull() | m.isNull() | ~m.between(1, 12)).select(*PRESCRIBING_COLUMNS)


def code_hierarchy_mismatch(facts: DataFrame) -> DataFrame:
    """Fact rows whose stored hierarchy levels disagree with the levels their code encodes."""
    code = F.col("bnf_code")
    head = F.substring(code, 1, 7)
    digits = head.rlike("^[0-9]{7}$")
    encoded = {
        "bnf_chapter": F.substring(code, 1, 2),
        "bnf_section": F.substring(code, 3, 2),
        "bnf_paragraph": F.substring(code, 5, 2),
        "bnf_subparagraph": F.substring(code, 7, 1),
    }
    differs = None
    for level, text in encoded.items():
        stored = F.col(level)
        term = stored.isNotNull() & (stored != text.cast("int"))
        differs = term if differs is None else (differs | term)
    bad_head = (F.length(code) < 7) | ~digits
    # The level comparison only runs on well-formed heads (CASE guards the cast).
    cond = code.isNotNull() & F.when(bad_head, F.lit(True)).otherwise(differs)
    return facts.filter(cond).select(*PRESCRIBING_COLUMNS)


def exact_duplicate_rows(facts: DataFrame, max_hashes: int = 4_000_000) -> DataFrame:
    """Distinct fact rows that occur more than once, with their number of copies.

    Few rows repeat, so hashes are counted first and only rows whose hash repeats
    are shuffled whole and compared on all columns. With more than `max_hashes`
    repeated hashes, too many to broadcast, all rows are.
    """
    row_hash = F.xxhash64(*PRESCRIBING_COLUMNS)
    repeated = reused(facts.groupBy(row_hash.alias("row_hash")).agg(F.count(F.lit(1)).alias("copies"))
                      .filter(F.col("copies") > 1).select("row_hash"))
    if fits_broadcast(repeated, max_hashes):
        facts = facts.withColumn("row_hash", row_hash).join(F.broadcast(repeated), "row_hash", "left_semi")
    counts = facts.groupBy(*PRESCRIBING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counts.filter(F.col("copies") > 1)


def facts_quality_profile(facts: DataFrame) -> DataFrame:
    """Null, sentinel and out-of-range counts for every fact column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in PRESCRIBING_COLUMNS:
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"nulls_{c}"))
        if c in TEXT_COLUMNS:
            aggs.append(F.count_if(col.isin(*SENTINELS)).alias(f"sentinels_{c}"))
        if c == "month":
            aggs.append(F.count_if(~col.between(1, 12)).alias(f"range_{c}"))
        elif c in AMOUNT_COLUMNS:
            aggs.append(F.count_if(col < 0).alias(f"range_{c}"))
    wide = facts.agg(*aggs)
    zero = F.lit(0).cast("bigint")
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("rows").alias("rows"),
            F.col(f"nulls_{c}").alias("nulls"),
            (F.col(f"sentinels_{c}") if c in TEXT_COLUMNS else zero).alias("sentinels"),
            (F.col(f"range_{c}") if c == "month" or c in AMOUNT_COLUMNS else zero)
            .alias("out_of_range"))
        for c in PRESCRIBING_COLUMNS
    ]
    return wide.select(F.inline(F.array(*rows)))


def fold_case(text: Column) -> Column:
    """Trim surrounding white space and case-fold.

    lower() plus the folds that lower-casing misses in drug names: the micro
    sign folds to Greek mu (upper-casing turns it into a capital mu), sharp s
    to 'ss', final sigma to sigma and long s to s.
    """
    t = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    t = F.lower(t)
    t = F.translate(t, "µςſ", "μσs")
    return F.replace(t, F.lit("ß"), F.lit("ss"))


def presentation_name_variants(facts: DataFrame) -> DataFrame:
    """Codes published under more than one exact name, with the most used spelling.

    Names are first counted per (code, name) with partial aggregation; the
    per-code step then sees one row per spelling.
    """
    named = facts.filter(F.col("bnf_code").isNotNull() & F.col("bnf_name").isNotNull())
    spellings = named.groupBy("bnf_code", "bnf_name").agg(F.count(F.lit(1)).alias("n"))
    per_code = spellings.groupBy("bnf_code").agg(
        F.count(F.lit(1)).alias("variants"),
        F.count_distinct(fold_case(F.col("bnf_name"))).alias("normalised"),
        F.min_by("bnf_name", F.struct((-F.col("n")).alias("k"), F.col("bnf_name"))).alias("canonical"))
    return per_code.filter(F.col("variants") >= 2)


def register_quality_report(practices_df: DataFrame) -> DataFrame:
    """Register rows with blank, sentinel or malformed values, and which issues apply."""
    lcg = F.col("LCG")
    text_cols = REGISTER_COLUMNS[1:]
    leading = None
    for c in text_cols:
        term = F.coalesce(F.col(c).startswith(" "), F.lit(False))
        leading = term if leading is None else (leading | term)
    checks = [
        ("null_name", F.col("PracticeName").isNull() | (F.col("PracticeName") == "NULL")),
        ("blank_address3", F.col("Address3").isNull() | (F.col("Address3") == "")),
        ("leading_space", leading),
        ("lcg_unknown", lcg.isNull() | ~F.trim(lcg).isin(*KNOWN_REGIONS)),
        ("lcg_untrimmed", lcg.isNotNull() & (lcg != F.trim(lcg))),
    ]
    issues = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda x: x.isNotNull())
    out = practices_df.select("PracNo", issues.alias("issues"))
    return out.filter(F.size("issues") > 0)


def practice_month_totals(facts: DataFrame) -> DataFrame:
    """Rows, items, quantity and cost per (practice, date); a missing amount makes its sum null."""
    return dated(facts).groupBy("practice", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        strict_sum("total_items").alias("total_items"),
        strict_sum("total_quantity").alias("total_quantity"),
        strict_sum("actual_cost").alias("actual_cost"))


def approx_distinct_presentations(facts: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Rows and an estimate of distinct presentation codes per (practice, date).

    HyperLogLog++ with relative standard deviation `rsd`; each group's sketch
    has a fixed size, so a practice with many rows costs no more memory.
    """
    return dated(facts).groupBy("practice", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("bnf_code", rsd).alias("presentations"))


def practice_lifecycle(facts: DataFrame, practices_df: DataFrame) -> DataFrame:
    """First and last month of each prescribing practice, and whether it is registered."""
    months = (dated(facts).filter(F.col("practice").isNotNull())
              .groupBy("practice", "date").agg(F.count(F.lit(1)).alias("n")))
    per_practice = months.groupBy("practice").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("months"))
    span = months.select(F.min("date").alias("lo"), F.max("date").alias("hi"))
    lo = span.select("lo").scalar()
    hi = span.select("hi").scalar()
    reg = practices_df.select(F.col("PracNo").alias("practice"), F.lit(True).alias("reg"))
    out = per_practice.join(reg, "practice", "left")
    return out.select(
        "practice", "first_date", "last_date", "months",
        F.coalesce(F.col("reg"), F.lit(False)).alias("registered"),
        (F.col("first_date") > lo).alias("open_in_span"),
        (F.col("last_date") < hi).alias("closed_in_span"))


def unregistered_practice_activity(facts: DataFrame, practices_df: DataFrame) -> DataFrame:
    """Prescribing by practice numbers (null included) that match no register row."""
    per_month = facts.withColumn("date", month_date()).groupBy("practice", "date").agg(
        F.count(F.lit(1)).alias("rows"),
        lenient_sum("total_items").alias("total_items"),
        lenient_sum("actual_cost").alias("actual_cost"))
    per_practice = per_month.groupBy("practice").agg(
        F.sum("rows").alias("rows"),
        F.count("date").alias("months"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.sum("total_items").alias("total_items"),
        F.sum("actual_cost").cast("decimal(28,2)").alias("actual_cost"))
    reg = practices_df.select("PracNo")
    return per_practice.join(reg, per_practice["practice"] == reg["PracNo"], "left_anti")
