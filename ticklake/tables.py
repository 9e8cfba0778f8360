"""Descriptions of the two market-data tables: candlestick bars and five-level quote ticks.

Both tables hold one row per key. A *series* is the group of code columns that names one
instrument feed; the row key is the series plus ``datetime``. Every operator in the package is
written once against a :class:`TableSpec`, so bars and ticks differ only in the description below.

Stored times are ``TIMESTAMP_NTZ`` values holding UTC. The store is laid out in directories by a
``part`` column of type ``DATE``: the first day of the UTC month for bars and the UTC date for
ticks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

PART = "part"

# On disk only: the save batch that last wrote a row, kept by streams of saves and deletes so that a delete
# that arrives late spares rows saved after it. Null means older than any batch of the stream.
SAVED_BY = "saved_by"
GATEWAY_NAME = "DB"

# Order-book columns of a tick: bid and ask prices, then bid and ask sizes, levels 1 to 5.
BOOK_COLUMNS = tuple(
    [f"bid_price_{i}" for i in range(1, 6)]
    + [f"ask_price_{i}" for i in range(1, 6)]
    + [f"bid_volume_{i}" for i in range(1, 6)]
    + [f"ask_volume_{i}" for i in range(1, 6)]
)


@dataclass(frozen=True)
class TableSpec:
    """What distinguishes the bar table from the tick table."""

    name: str
    series: tuple[str, ...]
    texts: tuple[str, ...]
    measures: tuple[str, ...]
    optional_times: tuple[str, ...]
    unit: str

    @property
    def key(self) -> tuple[str, ...]:
        return self.series + ("datetime",)

    @property
    def values(self) -> tuple[str, ...]:
        """Stored columns that an upsert replaces: everything but the key and the flag."""
        return self.texts + self.measures + self.optional_times

    @property
    def columns(self) -> tuple[str, ...]:
        """Stored columns in table order."""
        return self.key + self.values + ("deleted",)

    @property
    def times(self) -> tuple[str, ...]:
        return ("datetime",) + self.optional_times

    def _field(self, column: str) -> T.StructField:
        if column in self.measures:
            return T.StructField(column, T.DoubleType())
        if column in self.times:
            return T.StructField(column, T.TimestampNTZType())
        if column == "deleted":
            return T.StructField(column, T.BooleanType())
        return T.StructField(column, T.StringType())

    @property
    def store_schema(self) -> T.StructType:
        return T.StructType([self._field(c) for c in self.columns])

    @property
    def partitioned_schema(self) -> T.StructType:
        """Schema of the on-disk store: the stored columns, the batch that saved the row, and the partition."""
        more = [T.StructField(SAVED_BY, T.LongType()), T.StructField(PART, T.DateType())]
        return T.StructType(list(self.store_schema.fields) + more)

    @property
    def arrival_schema(self) -> T.StructType:
        """Schema of incoming records: arrival order, save batch, the row, and its source."""
        fields = [T.StructField("seq", T.LongType()), T.StructField("batch_id", T.LongType())]
        fields += [self._field(c) for c in self.key + self.values]
        fields.append(T.StructField("gateway_name", T.StringType()))
        return T.StructType(fields)

    @property
    def record_columns(self) -> tuple[str, ...]:
        """Columns of a loaded record, before ``gateway_name``."""
        return self.series + ("datetime", "datetime_utc") + self.values


BAR = TableSpec(
    name="bar",
    series=("symbol", "exchange", "interval"),
    texts=(),
    measures=(
        "volume",
        "turnover",
        "open_interest",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
    ),
    optional_times=(),
    unit="month",
)

TICK = TableSpec(
    name="tick",
    series=("symbol", "exchange"),
    texts=("name",),
    measures=(
        "volume",
        "turnover",
        "open_interest",
        "last_price",
        "last_volume",
        "limit_up",
        "limit_down",
        "open_price",
        "high_price",
        "low_price",
        "pre_close",
    )
    + BOOK_COLUMNS,
    optional_times=("localtime",),
    unit="day",
)

SPECS = {BAR.name: BAR, TICK.name: TICK}
