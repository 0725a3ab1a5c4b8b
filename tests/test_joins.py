"""The checked broadcast: small dimensions are broadcast, larger ones are not."""

from __future__ import annotations

from roadflow.operators.joins import small_side


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_side_broadcasts_only_under_the_bound(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        facts = spark.range(1000).withColumnRenamed("id", "k")
        dim = spark.range(10).withColumnRenamed("id", "k")
        small = facts.join(small_side(dim, max_rows=10), "k")
        large = facts.join(small_side(dim, max_rows=9), "k")
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large)
        assert small.count() == large.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
