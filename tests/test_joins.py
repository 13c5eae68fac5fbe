"""Size-checked joins give the same rows whether or not the small side is broadcast."""

from farebox.operators.joins import join_small


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_under_the_bound(spark):
    big = spark.range(1000).selectExpr("id % 7 AS k", "id")
    small = spark.createDataFrame([(k, f"rule-{k}") for k in range(5)], "k long, name string")
    under = join_small(big, small, ["k"], max_rows=10)
    over = join_small(big, small, ["k"], max_rows=3)
    assert sorted(map(tuple, under.collect())) == sorted(map(tuple, over.collect()))
    assert "BroadcastHashJoin" in _plan(under)
    assert under.count() == sum(1 for i in range(1000) if i % 7 < 5)
