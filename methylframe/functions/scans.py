"""Running maxima and sums along the genome without one task per sample or contig.

Rows are cut into bins of their position.  Each bin is scanned on its own, and
a small table with one row per bin supplies what lies before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BIN = 1 << 20


def _running(df: DataFrame, keys, position: str, value: Column, name: str, total, joined, last_row: int, bin_size: int) -> DataFrame:
    binned = df.withColumns({"_value": value, "_bin": F.floor(F.col(position) / bin_size)})
    bins = binned.groupBy(*keys, "_bin").agg(total("_value").alias("_value"))
    earlier = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    carried = bins.select(*keys, "_bin", total("_value").over(earlier).alias("_carried"))
    within = Window.partitionBy(*keys, "_bin").orderBy(position).rowsBetween(Window.unboundedPreceding, last_row)
    scanned = binned.withColumn("_local", total("_value").over(within)).join(carried, [*keys, "_bin"])
    return scanned.select(*df.columns, joined("_local", "_carried").alias(name))


def max_before(df: DataFrame, keys, position: str, value: Column, name: str, bin_size: int = BIN) -> DataFrame:
    """Add ``name``: the greatest ``value`` of the rows before each row of its ``keys``, NULL if there is none.

    Keys and positions are never NULL, and a position occurs once.
    """
    return _running(df, keys, position, value, name, F.max, F.greatest, -1, bin_size)


def max_until(df: DataFrame, keys, position: str, value: Column, name: str, bin_size: int = BIN) -> DataFrame:
    """The same with each row itself included."""
    return _running(df, keys, position, value, name, F.max, F.greatest, 0, bin_size)


def sum_until(df: DataFrame, keys, position: str, value: Column, name: str, bin_size: int = BIN) -> DataFrame:
    """Add ``name``: the sum of ``value`` over each row and those before it."""
    return _running(df, keys, position, value, name, F.sum, lambda a, b: F.col(a) + F.coalesce(b, F.lit(0)), 0, bin_size)
