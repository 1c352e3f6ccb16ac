"""How each practice's measure moves over time.

The windows here are partitioned by practice and ordered by month, so a
group holds one row per month of the span, whatever the fact volume.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxpeer.operators.benchmarks import DECILE_STATS


def month_index(col: str = "date"):
    """Whole months since year 0 of a first-of-month date."""
    return F.year(col) * 12 + F.month(col)


def month_over_month(registered: DataFrame) -> DataFrame:
    """Change of each practice's measure since its previous reported month."""
    w = Window.partitionBy("practice").orderBy("date")
    prev = registered.select(
        "practice", "date", "measure",
        F.lag("date").over(w).alias("previous_date"),
        F.lag("measure").over(w).alias("previous_measure"))
    return prev.select(
        "practice", "date", "measure", "previous_date", "previous_measure",
        F.bround(F.col("measure") - F.col("previous_measure"), 3).alias("change"),
        (month_index("date") - month_index("previous_date")).cast("int").alias("months_since"))


def trend_slope(registered: DataFrame, origin: datetime.date = datetime.date(2013, 6, 1),
                min_points: int = 3) -> DataFrame:
    """Least-squares line of measure on whole months since the origin, per practice."""
    rows = registered.filter(F.col("measure").isNotNull())
    x = (month_index("date") - F.lit(origin.year * 12 + origin.month)).cast("double")
    y = F.col("measure")
    fit = rows.groupBy("practice").agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        (F.min(x) < F.max(x)).alias("x_varies"))
    fit = fit.filter(F.col("points") >= min_points)
    return fit.select(
        "practice", "points",
        F.when(F.col("x_varies"), F.col("slope")).alias("slope"),
        F.when(F.col("x_varies"), F.col("intercept")).alias("intercept"))


def switch_month(registered: DataFrame, high: float = 50.0, low: float = 10.0) -> DataFrame:
    """The first month a practice's measure fell below `low` after reaching `high` earlier."""
    rows = registered.filter(F.col("measure").isNotNull()).select("practice", "date", "measure")
    w = (Window.partitionBy("practice").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, -1))
    prior = rows.withColumn("peak_before", F.max("measure").over(w))
    hits = prior.filter((F.col("measure") < low) & (F.col("peak_before") >= high))
    first = hits.groupBy("practice").agg(
        F.min_by(F.struct("date", "peak_before", "measure"), "date").alias("s"))
    return first.select("practice", F.col("s.date").alias("switch_date"),
                        F.col("s.peak_before").alias("peak_before"),
                        F.col("s.measure").alias("measure_at_switch"))


def month_gaps(registered: DataFrame) -> DataFrame:
    """Practices with months missing between their first and last month, and which ones."""
    per = registered.groupBy("practice").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("date").alias("present"),
        F.collect_set("date").alias("seen"))
    expected = (month_index("last_date") - month_index("first_date") + 1).cast("bigint")
    full = F.sequence(F.col("first_date"), F.col("last_date"), F.expr("INTERVAL 1 MONTH"))
    out = per.select(
        "practice", "first_date", "last_date", "present", expected.alias("expected"),
        F.array_sort(F.array_except(full, F.col("seen"))).alias("missing_dates"))
    out = out.withColumn("missing", F.col("expected") - F.col("present"))
    return out.filter(F.col("missing") > 0).select(
        "practice", "first_date", "last_date", "present", "expected", "missing", "missing_dates")


def cross_measure_correlation(first: DataFrame, second: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Pearson correlation per practice of two measures over the months both are known.

    It is null where a measure never varies. There the sum of squares is 0, which
    `corr` would divide by and fail.
    """
    a = first.filter(F.col("measure").isNotNull()).select("practice", "date", F.col("measure").alias("x"))
    b = second.filter(F.col("measure").isNotNull()).select("practice", "date", F.col("measure").alias("y"))
    pairs = a.join(b, ["practice", "date"])
    per = pairs.groupBy("practice").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.try_divide(F.regr_sxy("y", "x"), F.sqrt(F.regr_sxx("y", "x") * F.regr_syy("y", "x"))).alias("r"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("both_vary"))
    return per.filter(F.col("pairs") >= min_pairs).select(
        "practice", "pairs", F.when(F.col("both_vary"), F.col("r")).alias("correlation"))


def forecast_next_month(registered: DataFrame, decile_df: DataFrame, recent: int = 3,
                        prior_weight: float = 2.0) -> DataFrame:
    """Next-month measure per practice: its recent level shrunk toward the peer median.

    level is the mean of the practice's last `recent` known measures and
    peer_median the median of all practices in its last month. With n known
    months the forecast is (n × level + prior_weight × peer_median) / (n +
    prior_weight): short histories lean on the peers, long ones on the
    practice itself. The forecast is for the month after its last month.
    """
    rows = registered.filter(F.col("measure").isNotNull()).select("practice", "date", "measure")
    w = Window.partitionBy("practice").orderBy(F.col("date").desc())
    ranked = rows.withColumn("k", F.row_number().over(w))
    per = ranked.groupBy("practice").agg(
        F.count(F.lit(1)).alias("history_months"),
        F.max("date").alias("last_date"),
        F.avg(F.when(F.col("k") <= recent, F.col("measure"))).alias("level"))
    median = decile_df.filter(F.col("stat") == DECILE_STATS[4]).select(
        F.col("date").alias("last_date"), F.col("measure").alias("peer_median"))
    out = per.join(median, "last_date", "left")
    n = F.col("history_months").cast("double")
    blended = F.when(
        F.col("peer_median").isNotNull(),
        (n * F.col("level") + F.lit(prior_weight) * F.col("peer_median")) / (n + F.lit(prior_weight))
    ).otherwise(F.col("level"))
    return out.select(
        "practice", "last_date", F.add_months("last_date", 1).alias("forecast_date"),
        "history_months", F.col("level").alias("recent_level"), "peer_median",
        F.bround(blended, 3).alias("forecast"))
