"""Sets of whole numbers kept as ranges, such as the offsets read from a topic."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.versions import latest_version

Totals = Mapping[str, Callable[[str], Column]]
CHUNK = 1 << 16  # numbers that are put together in one task


def merge_ranges(ranges: DataFrame, keys: Sequence[str], totals: Totals = {}) -> DataFrame:
    """Join the ranges ``first`` to ``last`` of each key where they overlap or touch.

    ``totals`` names further columns and the aggregate that joins each.
    """
    order = Window.partitionBy(*keys).orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = ranges.withColumn("_starts", F.coalesce((F.col("first") > reach + 1).cast("int"), F.lit(1)))
    numbered = marked.withColumn("_range", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = [how(name).alias(name) for name, how in {"first": F.min, "last": F.max, **totals}.items()]
    merged = numbered.groupBy(*keys, "_range").agg(*joined)
    return merged.drop("_range")


def ranges_of(rows: DataFrame, keys: Sequence[str], number: str, totals: Totals = {}) -> DataFrame:
    """The numbers of each key as ranges; a key with very many is put together in chunks first."""
    chunk = F.floor(F.col(number) / CHUNK)
    single = rows.select(*keys, F.col(number).alias("first"), F.col(number).alias("last"), chunk.alias("_chunk"), *totals)
    return merge_ranges(merge_ranges(single, [*keys, "_chunk"], totals).drop("_chunk"), keys, totals)


def outside_ranges(rows: DataFrame, ranges: DataFrame, keys: Sequence[str], number: str) -> DataFrame:
    """The rows whose number lies in none of their key's ranges, which must not overlap."""
    starts = ranges.select(*keys, F.col("first").alias(number), "last")
    found = latest_version(rows, starts, keys, number, ["last"], "_range", CHUNK)
    return found.where(F.col("_range").isNull() | (F.col("_range.last") < F.col(number))).drop("_range")
