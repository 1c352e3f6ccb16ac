"""Jobs on prices, product codes and unusual prescribing, each over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxpeer.operators import code_repair, favourites, library, prices
from rxpeer.operators.extract import extract
from rxpeer.operators.revisions import latest_revision
from rxpeer.sources import tables
from rxpeer.sources.reports import write_and_read, write_table
from rxpeer.spec import STATIN, STATIN_DOCUMENTED
from rxpeer.workspace import output_dir


def _registered(spark: SparkSession, tables_dir: str, facts: DataFrame) -> DataFrame:
    register = tables.practices(spark, tables_dir).select("PracNo")
    return facts.join(register, facts["practice"] == register["PracNo"], "left_semi")


def statin_high_cost_proposal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statin codes above the widest price gap since January 2016, against the lists in use."""
    rows = extract(tables.prescribing(spark, tables_dir), STATIN).where(F.col("date") >= STATIN.unit_cost_since)
    return prices.price_break_classes(rows, {"coded": STATIN.numerator_prefixes,
                                             "documented": STATIN_DOCUMENTED.numerator_prefixes})


def missing_code_repair(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Product names without a code and the code found for each; writes the repaired facts."""
    out = output_dir(spark, "missing_code_repair", out_dir, tables_dir)
    facts = tables.prescribing(spark, tables_dir)
    found = write_and_read(spark, code_repair.missing_codes(facts), os.path.join(out, "names"))
    write_table(code_repair.with_found_codes(facts, found), os.path.join(out, "prescribing"))
    return found


def practice_drug_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five drugs that each practice favours most compared with its peers, per year."""
    facts = latest_revision(tables.prescribing(spark, tables_dir))
    return favourites.favoured_drugs(_registered(spark, tables_dir, facts))


def measure_library_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every library measure stood system-wide after each release of a month."""
    return library.measure_vintages(_registered(spark, tables_dir, tables.prescribing(spark, tables_dir)),
                                    tables.measure_prefixes(spark, tables_dir))


def price_savings_full_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What practices would save on each drug at the cheapest tenth's price; writes totals as well."""
    out = output_dir(spark, "price_savings_full_run", out_dir, tables_dir)
    facts = _registered(spark, tables_dir, latest_revision(tables.prescribing(spark, tables_dir)))
    savings = write_and_read(spark, prices.target_price_savings(facts), os.path.join(out, "savings"))
    register = tables.practices(spark, tables_dir).select(F.col("PracNo").alias("practice"), "LCG")
    practice = write_and_read(spark, savings.groupBy("practice", "date").agg(
        F.sum("saving").alias("saving"), F.sum("cost").alias("cost")), os.path.join(out, "by_practice"))
    write_table(savings.groupBy("drug", "date").agg(F.sum("saving").alias("saving"), F.sum("cost").alias("cost")),
                os.path.join(out, "by_drug"))
    write_table(practice.join(register, "practice").groupBy("LCG", "date").agg(
        F.sum("saving").alias("saving"), F.sum("cost").alias("cost")), os.path.join(out, "by_region"))
    return savings
