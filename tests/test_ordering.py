"""Positions computed in buckets agree with a plain row_number()."""

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ticklake.operators.ordering import with_global_position, with_position


def test_with_position_matches_row_number(spark):
    # One hot group with most rows, several small ones, and an empty bucket in between.
    rows = [(g, v) for g in range(5) for v in range(3)] + [(9, v) for v in range(500)]
    df = spark.createDataFrame(rows, "g long, v long").repartition(7)
    got = with_position(df, ["g"], ["v"], (F.col("v") / 37).cast("long"))
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy("v")))
    assert sorted(got.select("g", "v", "position").collect()) == sorted(want.collect())


def test_with_global_position_matches_row_number(spark):
    rows = [(f"s{i % 13:03d}", f"x{i % 3}", i) for i in range(300)]
    df = spark.createDataFrame(rows, "a string, b string, c long").repartition(5)
    got = with_global_position(df, ["a", "b", "c"])
    want = df.withColumn("position", F.row_number().over(Window.orderBy("a", "b", "c")))
    assert sorted(got.collect()) == sorted(want.collect())
    empty = with_global_position(df.limit(0), ["a"])
    assert empty.count() == 0
