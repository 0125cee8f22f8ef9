"""Running totals over a sorted table, for keys of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.storage import written


def running_total_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same key that come earlier in ``order``.

    Rows are range-partitioned by key and order, so a key that holds most rows
    is spread over many tasks.  Each partition sums its own rows; one row per
    partition and key carries the totals of the partitions before it.  The
    sorted rows are written out because range bounds come from a sample: both
    passes must see the same layout.  Null keys count as one key.
    """
    sort = [*keys, *order]
    laid = df.repartitionByRange(*sort).sortWithinPartitions(*sort)
    laid = laid.withColumns({"_at": F.monotonically_increasing_id(), "_part": F.spark_partition_id()})
    laid = written(laid, "sorted-rows")
    earlier = Window.partitionBy("_part", *keys).orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    local = laid.withColumn("_local", F.coalesce(F.sum(value).over(earlier), F.lit(0)))
    parts = laid.groupBy("_part", *keys).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        F.col("_part").alias("_o_part"),
        *[F.col(k).alias(f"_o_{k}") for k in keys],
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"),
    )
    same = F.col("_part") == F.col("_o_part")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_o_{k}"))
    return local.join(offsets, same).select(*df.columns, (F.col("_offset") + F.col("_local")).alias(out))
