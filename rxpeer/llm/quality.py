"""Quality rules whose cut-offs limit how many good documents they reject.

Each rule compares one share of a text with a cut-off. The cut-offs are chosen
on labelled documents, for each stratum by itself, along one fixed sequence of
steps from loose to strict. An exact binomial test checks at each step that all
rules together reject no more than the allowed share of good documents. The
sequence ends at the first step that fails, so its tests share one error level
and only the strata divide it (Bonferroni). With an allowed share of 2%, some 220
good documents suffice in each of four strata. A stratum with too few labelled
documents for any guarantee rejects nothing by these rules.

Everything here is built from column functions; no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxpeer.operators.joins import bounded_broadcast
from rxpeer.workspace import reused

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
RULES = ("symbol_share", "shout_share", "dup_line_share", "repeat_word_share")
COARSE = (0.9, 0.8, 0.7, 0.6, 0.5, 0.4)
FINE = (0.3, 0.2, 0.12, 0.08, 0.05, 0.03, 0.02, 0.01, 0.005)
#: Cut-offs in the order of RULES, loosest first. Prose repeats itself more often than it holds
#: symbols, so the first two rules become strict before the last two do.
STEPS = (*((c,) * 4 for c in COARSE), *((c, c, COARSE[-1], COARSE[-1]) for c in FINE),
         *((FINE[-1], FINE[-1], c, c) for c in FINE))


def let(value: Column, then) -> Column:
    """then(value), with the value worked out once however often it is used."""
    return F.transform(F.array(value), then)[0]


def words(text: Column) -> Column:
    """The text's words: runs of anything but space and the control characters 9 to 13."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(F.coalesce(F.length(trimmed), F.lit(0)) == 0, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "[ \\t-\\r]+"))


def _without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def _covered(tokens: Column) -> Column:
    # Words in 3-word windows that occur twice or more. A window's hash and place share one
    # number, so sorting the numbers puts equal windows side by side.
    count = F.size(tokens)
    bits = F.ceil(F.log2(count + F.lit(1.0))).cast("int")

    def of_sorted(keys: Column, mask: Column) -> Column:
        def window(key: Column) -> Column:
            return F.slice(tokens, (key.bitwiseAND(mask) + 1).cast("int"), 3)

        def equal(key: Column, i: Column) -> Column:
            before, after = F.get(keys, i - 1), F.get(keys, i + 1)
            return ((F.coalesce(key.bitwiseXOR(before).bitwiseAND(F.bitwise_not(mask)) == 0, F.lit(False))
                     & (window(key) == window(before)))
                    | (F.coalesce(key.bitwiseXOR(after).bitwiseAND(F.bitwise_not(mask)) == 0, F.lit(False))
                       & (window(key) == window(after))))

        places = F.array_sort(F.transform(F.filter(keys, equal), lambda key: key.bitwiseAND(mask)))
        start = F.struct(F.lit(-3).cast("bigint").alias("last"), F.lit(0).cast("bigint").alias("total"))
        return F.aggregate(places, start, lambda s, p: F.struct(
            p.alias("last"), (s["total"] + F.least(F.lit(3).cast("bigint"), p - s["last"])).alias("total")))["total"]

    keys = let(F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1, lambda mask: let(
        F.sort_array(F.transform(F.sequence(F.lit(0), count - 3), lambda i: F.xxhash64(
            F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)).bitwiseAND(
                F.bitwise_not(mask)).bitwiseOR(i.cast("bigint")))),
        lambda sorted_: of_sorted(sorted_, mask)))
    return F.when(count < 3, F.lit(0).cast("bigint")).otherwise(keys)


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds `measures`, a struct of counts of the text; a null text counts as empty.

    n_words, word_chars (code points in words), n_symbols (characters of
    #*$%&|<>), n_shouts (exclamation marks), n_lines (lines with a word),
    n_dup_lines (such lines that equal an earlier one) and n_repeat_words
    (words in 3-word windows that occur twice or more in the text).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACE))) > 0)

    def big(value: Column, name: str) -> Column:
        return value.cast("bigint").alias(name)

    size = F.char_length(text)
    return docs.withColumn("measures", let(words(text), lambda w: let(lines, lambda x: F.struct(
        big(F.size(w), "n_words"), big(_without(text, SPACE), "word_chars"),
        big(size - _without(text, SYMBOLS), "n_symbols"), big(size - _without(text, "!"), "n_shouts"),
        big(F.size(x), "n_lines"), big(F.size(x) - F.size(F.array_distinct(x)), "n_dup_lines"),
        big(_covered(w), "n_repeat_words")))))


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.try_divide(F.col(f"measures.{part}"), F.col(f"measures.{whole}")), F.lit(0.0))


def shares() -> dict[str, Column]:
    """The share that each rule compares with its cut-off; more is worse."""
    return dict(zip(RULES, (_share("n_symbols", "word_chars"), _share("n_shouts", "n_words"),
                            _share("n_dup_lines", "n_lines"), _share("n_repeat_words", "n_words"))))


def binomial_tail(rejected: Column, count: Column, rate: float) -> Column:
    """Probability of at most `rejected` of `count` draws at the rate, summed exactly."""
    first = count * F.log1p(F.lit(-rate))
    step = F.lit(rate / (1 - rate))
    total = F.aggregate(
        F.when(rejected > 0, F.sequence(F.lit(1).cast("bigint"), rejected)).otherwise(
            F.array().cast("array<bigint>")),
        F.struct(first.alias("log"), F.exp(first).alias("sum")),
        lambda s, i: let(s["log"] + F.log(step * (count - i + 1) / i),
                         lambda term: F.struct(term.alias("log"), (s["sum"] + F.exp(term)).alias("sum"))))
    return total["sum"]


def safe_cutoffs(good: DataFrame, stratum: str, false_rejection: float, error: float) -> DataFrame:
    """(stratum, cutoffs): the rules' cut-offs at the strictest safe step, or null.

    good holds measured documents known to be good. All rules together reject
    at most the share false_rejection of each stratum's good documents, with
    probability 1 - error.
    """
    def rejects(step: tuple[float, ...]) -> Column:
        return reduce(Column.__or__, (share > c for share, c in zip(shares().values(), step)))

    counts = reused(good.groupBy(F.col(stratum).alias("stratum")).agg(
        F.count("*").alias("n"), F.array(*(F.count_if(rejects(step)) for step in STEPS)).alias("rejected")))
    level = error / max(1, counts.count())
    # A stricter step rejects no fewer documents, so the safe steps are those before the first failure.
    # More than the allowed share among the labelled documents cannot be safe.
    safe = F.filter("rejected", lambda k: F.when(k > F.col("n") * false_rejection, False).otherwise(
        binomial_tail(k, F.col("n"), false_rejection) <= level))
    steps = F.array(*(F.struct(*(F.lit(c).alias(rule) for rule, c in zip(RULES, step))) for step in STEPS))
    return counts.select("stratum", F.get(steps, F.size(safe) - 1).alias("cutoffs"))


def quality_verdicts(docs: DataFrame, labels: DataFrame, min_words: int = 50,
                     max_repeat_percent: int = 50, false_rejection: float = 0.02,
                     error: float = 0.05, id_col: str = "doc_id", text_col: str = "text",
                     stratum_col: str = "lang") -> DataFrame:
    """One row per document with its measures and whether it is kept.

    Columns: doc_id, the counts of `measured`, base_failed (too few words, or
    too many of them in repeated windows), failed_rules (names of the learned
    rules that reject it) and kept. labels has (doc_id, quality), quality 1
    for good documents; documents that fail the base rules do not take part in
    the calibration. A null stratum is a stratum of its own. Repeated rows each
    get their verdict.
    """
    texts = measured(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                                 F.col(stratum_col).alias("stratum"))).drop("text")
    failed = (F.col("measures.n_words") < min_words) | (
        100 * F.col("measures.n_repeat_words") > max_repeat_percent * F.col("measures.n_words"))
    texts = reused(texts.withColumn("base_failed", failed))
    good = labels.where("quality = 1").select(F.col("doc_id").alias("_labelled")).distinct()
    cutoffs = reused(safe_cutoffs(
        texts.where("not base_failed").join(good, F.col("doc_id") == F.col("_labelled"), "left_semi"),
        "stratum", false_rejection, error))
    rejected = F.array_compact(F.array(*(
        F.when(share > F.col(f"cutoffs.{rule}"), F.lit(rule)) for rule, share in shares().items())))
    limits = bounded_broadcast(cutoffs.withColumnRenamed("stratum", "_stratum"))
    return (texts.join(limits, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
            .withColumn("failed_rules", rejected)
            .select("doc_id", "measures.*", "base_failed", "failed_rules",
                    (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept")))
