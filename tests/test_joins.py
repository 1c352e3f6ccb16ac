"""Broadcasting a derived table only after its size is checked."""

from __future__ import annotations

from rxpeer.operators.joins import bounded_broadcast, fits_broadcast


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_bounded_broadcast_only_within_the_bound(spark, capsys):
    facts = spark.range(1000).withColumnRenamed("id", "k")
    keys = spark.range(10).withColumnRenamed("id", "k")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert fits_broadcast(keys, 10) and not fits_broadcast(keys, 9)
        within = facts.join(bounded_broadcast(keys, 10), "k", "left_semi")
        beyond = facts.join(bounded_broadcast(keys, 9), "k", "left_semi")
        assert "BroadcastHashJoin" in _plan(within, capsys)
        assert "BroadcastHashJoin" not in _plan(beyond, capsys)
        assert within.count() == beyond.count() == 10
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
