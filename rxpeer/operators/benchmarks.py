"""Peer benchmarks: exact monthly deciles and practices set against them.

Exact deciles use Spark's `percentile`, which keeps a count per distinct value
of each group. A measure rounded to 3 places within 0-100 has at most 100,001
distinct values, so a month's state stays bounded however many practices or
fact rows there are; all nine quantiles come from one aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Quantile levels of the benchmark and the stat label of each.
DECILE_LEVELS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
DECILE_STATS = (
    "percentile10", "percentile20", "percentile30", "percentile40", "median",
    "percentile60", "percentile70", "percentile80", "percentile90",
)


def _long_form(wide: DataFrame, keys: list[str], value_name: str) -> DataFrame:
    # DataFrame.unpivot keeps null values, unlike SQL UNPIVOT.
    return wide.unpivot(keys, list(DECILE_STATS), "stat", value_name)


def quantile_table(df: DataFrame, keys: list[str], value: str = "measure",
                   value_name: str = "measure") -> DataFrame:
    """Nine quantiles of `value` per group, in long form (keys, stat, value_name).

    Exact type-7 interpolation. Null values are skipped and a group of nulls
    gives nine null rows.
    """
    agg = df.groupBy(*keys).agg(
        F.percentile(F.col(value).cast(T.DoubleType()), list(DECILE_LEVELS)).alias("q"))
    wide = agg.select(*keys, *[F.col("q")[i].alias(s) for i, s in enumerate(DECILE_STATS)])
    return _long_form(wide, keys, value_name)


def deciles(registered: DataFrame) -> DataFrame:
    """Monthly deciles across all registered practices: (date, stat, measure)."""
    return quantile_table(registered, ["date"])


def region_deciles(registered: DataFrame) -> DataFrame:
    """Monthly deciles within each region (LCG as exact text): (LCG, date, stat, measure)."""
    return quantile_table(registered, ["LCG", "date"]).select("LCG", "date", "stat", "measure")


#: Levels that the sketch of a month is asked for, evenly spaced from 0 to 1.
SKETCH_LEVELS = 400


def approx_deciles(registered: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Monthly deciles from a quantile sketch, for practice counts too large to keep exactly.

    Each value is one of the month's n measures. For decile p it is the one whose rank is
    nearest to (n - 1) p while n is below SKETCH_LEVELS; beyond, the rank is off by
    at most n / (2 SKETCH_LEVELS) + n / accuracy + 1. The sketch takes constant levels only,
    so it is asked for many and the month's count selects among them.
    """
    levels = [i / SKETCH_LEVELS for i in range(SKETCH_LEVELS + 1)]
    x = F.col("measure").cast(T.DoubleType())
    months = registered.groupBy("date").agg(
        F.count("measure").alias("n"), F.percentile_approx(x, levels, accuracy).alias("q"))

    def at(decile: int) -> Column:
        # The middle of the levels that all stand for the nearest rank.
        rank = F.expr(f"(2 * (n - 1) * {decile} + 10) div 20")
        return F.get("q", F.round((rank + 0.5) / F.col("n") * SKETCH_LEVELS).cast("int"))

    wide = months.select("date", *(
        F.when(F.col("n") > 0, at(i)).alias(stat) for i, stat in enumerate(DECILE_STATS, 1)))
    return _long_form(wide, ["date"], "measure")


def _member_months(members: DataFrame, decile_df: DataFrame) -> DataFrame:
    """Each member paired with every month that has deciles.

    The month range comes in as a scalar subquery and each member row is
    expanded over it, then an equi-join on date keeps the months that have
    deciles; the output is members × months, which is what a panel holds.
    """
    span = decile_df.select(F.min("date").alias("lo"), F.max("date").alias("hi"))
    lo = span.select("lo").scalar()
    hi = span.select("hi").scalar()
    months = F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH")))
    return members.withColumn("date", months)


def panel(registered: DataFrame, decile_df: DataFrame, region: str | None = None,
          keep_region: bool = False, keys: tuple[str, ...] = ()) -> DataFrame:
    """Each member practice's own monthly measure stacked with all months' decile lines.

    Members are practices of `registered` whose LCG equals `region` exactly,
    or every practice when region is None. A member's own rows carry stat
    'measure' and series 'Measure'; it also gets, for every row of the
    all-region deciles, that date, stat and value with series 'Quantiles'.
    keys (such as a measure name) are columns of both inputs: a member is a
    (keys, practice) and meets the decile rows of its own keys only.
    """
    own = registered
    if region is not None:
        own = own.filter(F.col("LCG") == F.lit(region))
    region_cols = [*keys, "LCG"] if keep_region else list(keys)
    own_rows = own.select(
        *region_cols, "practice", "date", F.lit("measure").alias("stat"),
        F.lit("Measure").alias("series"), F.col("measure").cast(T.DoubleType()).alias("value"))
    members = own.select(*region_cols, "practice").distinct()
    grid = _member_months(members, decile_df)
    bench = decile_df.select(*keys, "date", "stat", F.col("measure").alias("value"))
    bench_rows = grid.join(bench, [*keys, "date"]).select(
        *region_cols, "practice", "date", "stat", F.lit("Quantiles").alias("series"), "value")
    return own_rows.unionByName(bench_rows)


def _median_of(decile_df: DataFrame, name: str = "median") -> DataFrame:
    return decile_df.filter(F.col("stat") == "median").select("date", F.col("measure").alias(name))


def percentile_rank(registered: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Each practice-month's rank among the month's non-null measures.

    rank = 1 + rows with a strictly smaller measure; percent_rank = (rank-1)/(n-1),
    0 when n = 1. Counted on distinct (date, measure) values, a group bounded
    by the 100,001 possible measures, then joined back, so no task has to sort
    a whole month of practices. keys (such as a measure name) rank each key's
    practices separately.
    """
    group = [*keys, "date"]
    vals = (registered.filter(F.col("measure").isNotNull())
            .groupBy(*group, "measure").agg(F.count(F.lit(1)).alias("ties")))
    w = Window.partitionBy(*group).orderBy("measure").rowsBetween(Window.unboundedPreceding, -1)
    wn = Window.partitionBy(*group)
    ranks = vals.select(
        *group, "measure",
        (F.coalesce(F.sum("ties").over(w), F.lit(0)) + 1).alias("rank"),
        F.sum("ties").over(wn).alias("n"))
    ranks = ranks.withColumn(
        "percent_rank",
        F.when(F.col("n") == 1, F.lit(0.0))
        .otherwise((F.col("rank") - 1).cast("double") / (F.col("n") - 1).cast("double")))
    out = registered.join(ranks, [*group, "measure"], "left")
    return out.select(*keys, "practice", "date", "measure",
                      F.col("rank").cast("bigint").alias("rank"), "percent_rank")


def decile_band(registered: DataFrame, decile_df: DataFrame) -> DataFrame:
    """Band 1-10: one plus the number of the month's quantiles strictly below the measure."""
    wide = decile_df.groupBy("date").agg(
        F.collect_list(F.col("measure")).alias("qs"))
    joined = registered.join(wide, "date", "left")
    below = F.aggregate(
        F.coalesce(F.col("qs"), F.array().cast("array<double>")), F.lit(0),
        lambda acc, q: acc + F.when(q.isNotNull() & (F.round(q, 6) < F.col("measure")), 1).otherwise(0))
    band = F.when(F.col("measure").isNotNull(), below + 1)
    out = joined.select("practice", "date", "LCG", "measure", band.cast("int").alias("band"))
    return out.withColumn("in_top_band", F.when(F.col("band").isNotNull(), F.col("band") == 10))


def gap_to_median(registered: DataFrame, decile_df: DataFrame) -> DataFrame:
    """Distance of each practice-month from the month's median measure."""
    joined = registered.join(_median_of(decile_df), "date", "left")
    # The difference is taken in decimals: the median of 3-place measures has
    # at most 4 places, so a gap such as -4.7255 is an exact tie and rounds to
    # even, which a binary difference would miss.
    exact = T.DecimalType(24, 6)
    gap_value = F.bround(F.col("measure").cast(exact) - F.col("median").cast(exact), 3).cast(
        T.DoubleType())
    return joined.select(
        "practice", "date", "measure", "median",
        gap_value.alias("gap"), "denominator_items")


def anomaly_flags(registered: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Practice-months far from the month's median by a robust (MAD) score.

    score = (measure - median) / (1.4826 × MAD), null when MAD is 0; rows with
    |score| above the threshold are returned. Both medians are exact.
    """
    rows = registered.filter(F.col("measure").isNotNull()).select("practice", "date", "measure")
    med = rows.groupBy("date").agg(F.median("measure").alias("median"))
    with_med = rows.join(med, "date")
    mad = (with_med.groupBy("date")
           .agg(F.median(F.abs(F.col("measure") - F.col("median"))).alias("mad")))
    scored = with_med.join(mad, "date").withColumn(
        "score", F.try_divide(F.col("measure") - F.col("median"), F.lit(1.4826) * F.col("mad")))
    flagged = scored.filter(F.abs(F.col("score")) > threshold)
    return flagged.select(
        "practice", "date", "measure", "median", "mad", "score",
        F.when(F.col("score") > 0, "high").otherwise("low").alias("direction"))


def persistent_high_outliers(registered: DataFrame, decile_df: DataFrame,
                             min_months: int = 3) -> DataFrame:
    """Runs of consecutive calendar months above the month's 90th percentile.

    Gaps-and-islands: within a practice, month index minus the row number of
    its high months is constant along a run of consecutive months.
    """
    p90 = decile_df.filter(F.col("stat") == "percentile90").select(
        "date", F.col("measure").alias("p90"))
    high = (registered.join(p90, "date")
            .filter(F.col("measure").isNotNull() & F.col("p90").isNotNull()
                    & (F.col("measure") > F.col("p90")))
            .select("practice", "date", (F.year("date") * 12 + F.month("date")).alias("mi")))
    w = Window.partitionBy("practice").orderBy("mi")
    runs = high.withColumn("run", F.col("mi") - F.row_number().over(w))
    out = runs.groupBy("practice", "run").agg(
        F.min("date").alias("run_start"), F.max("date").alias("run_end"),
        F.count(F.lit(1)).cast("int").alias("months"))
    return out.filter(F.col("months") >= min_months).select(
        "practice", "run_start", "run_end", "months")



def wilson_interval(k: Column, n: Column, z: float) -> tuple[Column, Column]:
    """Wilson score interval of the proportion k / n, in percent; null unless 0 <= k <= n and n > 0."""
    kd, nd = k.cast(T.DoubleType()), n.cast(T.DoubleType())
    ok = k.isNotNull() & n.isNotNull() & (n > 0) & (k >= 0) & (k <= n)
    p = kd / nd
    z2 = z * z
    scale = F.lit(1.0) + F.lit(z2) / nd
    centre = (p + F.lit(z2 / 2.0) / nd) / scale
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / nd + F.lit(z2 / 4.0) / (nd * nd)) / scale
    lower = F.when(ok, F.bround(F.greatest(centre - half, F.lit(0.0)) * 100.0, 3))
    upper = F.when(ok, F.bround(F.least(centre + half, F.lit(1.0)) * 100.0, 3))
    return lower, upper


def share_interval(registered: DataFrame, decile_df: DataFrame, z: float = 1.96,
                   keys: tuple[str, ...] = ()) -> DataFrame:
    """Each practice-month's item share with its Wilson interval, read against the decile lines.

    reading is 'above_p90' when the whole interval lies above the month's 90th
    percentile, 'below_p10' when it lies below the 10th, 'within' otherwise,
    and null without an interval; a small denominator widens the interval and
    so keeps a practice from being flagged on a handful of items. keys (such
    as a measure name) are columns of both inputs, each read against its own
    deciles.
    """
    group = [*keys, "date"]
    lines = decile_df.groupBy(*group).agg(
        F.max(F.when(F.col("stat") == "percentile10", F.col("measure"))).alias("percentile10"),
        F.max(F.when(F.col("stat") == "percentile90", F.col("measure"))).alias("percentile90"))
    lower, upper = wilson_interval(F.col("numerator_items"), F.col("denominator_items"), z)
    rows = registered.select(*keys, "practice", "date", "LCG", "numerator_items",
                             "denominator_items", "measure", lower.alias("lower"),
                             upper.alias("upper"))
    out = rows.join(lines, group, "left")
    reading = (F.when(F.col("lower").isNull(), F.lit(None).cast(T.StringType()))
               .when(F.col("lower") > F.col("percentile90"), F.lit("above_p90"))
               .when(F.col("upper") < F.col("percentile10"), F.lit("below_p10"))
               .otherwise(F.lit("within")))
    return out.select(*keys, "practice", "date", "LCG", "numerator_items", "denominator_items",
                      "measure", "lower", "upper", "percentile10", "percentile90",
                      reading.alias("reading"))
