"""Refreshing the practice register from a new snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpeer.schemas import REGISTER_COLUMNS

TEXT_COLUMNS = REGISTER_COLUMNS[1:]


def refresh_merge(current: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Upsert the snapshot into the register and say what happened to each practice.

    change: 'inserted' (only in the snapshot), 'kept' (only in the register;
    practices are never deleted), 'updated' (in both, any text column differs,
    null equal to null) or 'unchanged'. Values come from the snapshot when the
    practice is in it. Both sides hold one row per PracNo, so a full outer
    equi-join on PracNo does the work.
    """
    old = current.select(*[F.col(c).alias(f"old_{c}") for c in REGISTER_COLUMNS])
    new = snapshot.select(*[F.col(c).alias(f"new_{c}") for c in REGISTER_COLUMNS])
    j = old.join(new, old["old_PracNo"] == new["new_PracNo"], "full_outer")
    in_old, in_new = F.col("old_PracNo").isNotNull(), F.col("new_PracNo").isNotNull()
    differs = None
    for c in TEXT_COLUMNS:
        term = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        differs = term if differs is None else (differs | term)
    change = (F.when(in_old & in_new, F.when(differs, "updated").otherwise("unchanged"))
              .when(in_new, "inserted").otherwise("kept"))
    values = [F.when(in_new, F.col(f"new_{c}")).otherwise(F.col(f"old_{c}")).alias(c)
              for c in REGISTER_COLUMNS]
    return j.select(*values, change.alias("change"))


def region_reassignment(current: DataFrame, snapshot: DataFrame, facts: DataFrame) -> DataFrame:
    """Practices whose trimmed region differs between register and snapshot, with their items."""
    old = current.select("PracNo", F.trim(F.col("LCG")).alias("old_lcg"))
    new = snapshot.select("PracNo", F.trim(F.col("LCG")).alias("new_lcg"))
    moved = old.join(new, "PracNo").filter(~F.col("old_lcg").eqNullSafe(F.col("new_lcg")))
    items = (facts.filter(F.col("practice").isNotNull()).groupBy("practice")
             .agg(F.sum("total_items").alias("items")))
    out = moved.join(items, moved["PracNo"] == items["practice"], "left")
    return out.select("PracNo", "old_lcg", "new_lcg",
                      F.coalesce(F.col("items"), F.lit(0)).cast("bigint").alias("items"))
