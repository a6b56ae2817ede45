"""Broadcast hints follow the size of a table, not its number of rows."""

from alphaloom.session import broadcast_if_small


def hinted(df):
    return "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()


def test_broadcast_depends_on_bytes(spark):
    short = spark.range(500).selectExpr("id", "'x' text")
    long = spark.range(5).selectExpr("id", "repeat('x', 10000) text")
    assert hinted(broadcast_if_small(short, 20_000))
    assert not hinted(broadcast_if_small(long, 20_000))
    assert hinted(broadcast_if_small(long.limit(0), 20_000))
