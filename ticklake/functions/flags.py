"""Row flags as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def live() -> Column:
    """True for a row that is not soft-deleted."""
    return ~F.col("deleted")
