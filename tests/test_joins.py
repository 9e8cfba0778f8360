"""Size-checked broadcasts and code filters keep what a join needs."""

import contextlib
import io

from ticklake.operators import joins


def physical(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_bounded_broadcast_respects_its_limit(spark):
    large = spark.range(0, 50_000).withColumnRenamed("id", "k")
    small = spark.range(0, 100).withColumnRenamed("id", "k")
    under = large.join(joins.bounded_broadcast(small, row_limit=1000), "k")
    over = large.join(joins.bounded_broadcast(small, row_limit=10), "k")
    assert "BroadcastHashJoin" in physical(under)
    # Beyond the limit no hint is given; the statistics of a written table keep it a shuffle join
    # unless the session's own threshold allows otherwise.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in physical(over)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert under.count() == over.count() == 100


def test_restrict_to_codes_keeps_the_range_of_wanted_codes(spark):
    large = spark.createDataFrame([(s, i) for i, s in enumerate("ABCDEFGH")], "symbol string, v long")
    wanted = spark.createDataFrame([("B",), ("D",), (None,)], "symbol string")
    kept = joins.restrict_to_codes(large, wanted)
    assert sorted(r["symbol"] for r in kept.collect()) == ["B", "C", "D"]
    assert joins.restrict_to_codes(large, wanted.where("symbol IS NULL")).count() == 0
