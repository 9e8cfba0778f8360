"""Time-zone conversions do not depend on the session zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ticklake.functions.times import from_utc, partition_of, to_utc, utc_literal

D = dt.datetime

CASES = [
    ("Asia/Shanghai", D(2024, 2, 1, 0, 0), D(2024, 1, 31, 16, 0)),
    ("America/New_York", D(2024, 3, 10, 2, 30), D(2024, 3, 10, 7, 30)),  # skipped hour
    ("America/New_York", D(2024, 11, 3, 1, 30), D(2024, 11, 3, 5, 30)),  # repeated hour, earlier
    ("UTC", D(2024, 1, 1, 0, 0, 0, 1), D(2024, 1, 1, 0, 0, 0, 1)),
]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Tokyo"])
@pytest.mark.parametrize("zone,wall,utc", CASES)
def test_to_utc(spark, session_zone, zone, wall, utc):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        df = spark.createDataFrame([(wall.isoformat(sep=" "),)], "w string").select(
            F.col("w").cast("timestamp_ntz").alias("w")
        )
        row = df.select(to_utc("w", zone).alias("u"), utc_literal(wall, zone).alias("lit")).first()
        assert row["u"] == utc
        assert row["lit"] == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_from_utc_and_partitions(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ '2024-01-31 16:00:00' AS u, CAST(NULL AS TIMESTAMP_NTZ) AS n")
    row = df.select(
        from_utc("u", "Asia/Shanghai").alias("wall"),
        from_utc("n", "Asia/Shanghai").alias("none"),
        partition_of("u", "month").alias("month"),
        partition_of("u", "day").alias("day"),
    ).first()
    assert row["wall"] == D(2024, 2, 1)
    assert row["none"] is None
    assert row["month"] == dt.date(2024, 1, 1)
    assert row["day"] == dt.date(2024, 1, 31)
    aware = D(2024, 1, 1, 8, tzinfo=dt.timezone(dt.timedelta(hours=8)))
    bound = spark.range(1).select(utc_literal(aware, "America/New_York").alias("t")).first()["t"]
    assert bound == D(2024, 1, 1)
