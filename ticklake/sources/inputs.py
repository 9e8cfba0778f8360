"""Readers for the input tables, always with an explicit schema.

An explicit schema keeps codes such as ``000123`` as strings and makes an empty folder readable.
Every reader takes the folder that holds the tables; nothing here names a fixed location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ticklake.tables import TableSpec

EXCHANGE_CODES_SCHEMA = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("time_zone", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

SERIES_DELETES_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("interval", T.StringType()),
    ]
)

LOAD_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("start_time", T.TimestampNTZType()),
        T.StructField("end_time", T.TimestampNTZType()),
    ]
)


TRADING_CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("exchange", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_arrivals(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Incoming records of ``spec`` as delivered: ``bar_arrivals`` or ``tick_arrivals``."""
    return read_table(spark, folder, f"{spec.name}_arrivals", spec.arrival_schema)


def read_given_store(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """A store handed over as one table (``bar_store`` or ``tick_store``), times in UTC."""
    return read_table(spark, folder, f"{spec.name}_store", spec.store_schema)


def read_series_deletes(spark: SparkSession, folder: str, spec: TableSpec | None = None) -> DataFrame:
    df = read_table(spark, folder, "series_deletes", SERIES_DELETES_SCHEMA)
    return df if spec is None else df.where(df.table_name == spec.name)


def read_load_requests(spark: SparkSession, folder: str, spec: TableSpec | None = None) -> DataFrame:
    df = read_table(spark, folder, "load_requests", LOAD_REQUESTS_SCHEMA)
    return df if spec is None else df.where(df.table_name == spec.name)


def read_exchange_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "exchange_codes", EXCHANGE_CODES_SCHEMA)


def read_trading_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """When a bar of each exchange and interval is due, as wall clock in the database zone."""
    return read_table(spark, folder, "trading_calendar", TRADING_CALENDAR_SCHEMA)
