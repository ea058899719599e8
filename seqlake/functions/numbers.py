"""Ratios and means that are deterministic regardless of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, try_divide


def percent(count: Column, total: Column, decimals: int) -> Column:
    """Return ``100 * count / total``, rounded half up, or null when ``total`` is 0."""
    return F.round(try_divide(count * 100.0, total), decimals)


def exact_mean(value: Column, decimals: int) -> Column:
    """Return the mean, rounded half up. Decimal sums keep rounding independent of row order."""
    return F.round(avg(value.try_cast("decimal(28, 17)")), decimals).cast("double")
