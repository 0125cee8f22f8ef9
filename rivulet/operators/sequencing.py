"""Order-dependent computations that stay parallel when one key holds most rows.

A window ``partitionBy(key).orderBy(seq)`` sends every row of a key to one task,
and an unpartitioned window sends the whole table to one task.  The helpers
here cut the ordering column into ranges ("chunks"), solve each
``(key, chunk)`` independently, and combine them through a small table of
per-chunk summaries (counts, sums or maxima) whose size is the number of
chunks, not the number of rows.  A hot key is thereby split across as many
tasks as it has chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root

DEFAULT_CHUNK_WIDTH = 1 << 20


def _as_cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def _key_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` that treats null keys as equal."""
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    joined = left.join(right, cond, "inner")
    return joined.select(left["*"], *[right[c] for c in right.columns if c not in keys])


def _chunked(df: DataFrame, order_col: str, width: int) -> DataFrame:
    return df.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(width)).cast("bigint"))


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    out: str = "row_no",
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
) -> DataFrame:
    """Add ``out`` = 1-based position of each row within its key, in ``order``.

    ``order[0]`` must be numeric (or a timestamp cast to a number by the caller)
    and non-decreasing along ``order``; it defines the chunks.
    """
    keys = list(keys)
    order = list(order)
    c = _chunked(df, order[0], chunk_width)
    counts = c.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_chunk", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    local = F.row_number().over(Window.partitionBy(*keys, "_chunk").orderBy(*_as_cols(order)))
    numbered = c.withColumn("_local", local)
    joined = _key_join(numbered, offsets, keys + ["_chunk"])
    return joined.withColumn(out, F.col("_off") + F.col("_local")).drop("_chunk", "_local", "_off")


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the key's rows up to and including this one.

    Null values add nothing; the running total starts at 0.
    """
    keys = list(keys)
    order = list(order)
    c = _chunked(df, order[0], chunk_width).withColumn("_v", F.coalesce(F.col(value).cast("bigint"), F.lit(0)))
    totals = c.groupBy(*keys, "_chunk").agg(F.sum("_v").alias("_t"))
    w = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_chunk", F.coalesce(F.sum("_t").over(w), F.lit(0)).alias("_off"))
    wl = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(*_as_cols(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = c.withColumn("_local", F.sum("_v").over(wl))
    joined = _key_join(local, offsets, keys + ["_chunk"])
    return joined.withColumn(out, (F.col("_off") + F.col("_local")).cast("bigint")).drop(
        "_chunk", "_local", "_off", "_v"
    )


def running_max(
    df: DataFrame,
    order: Sequence[str],
    value: str,
    out: str,
    inclusive: bool = True,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
) -> DataFrame:
    """Add ``out`` = largest ``value`` over all rows before this one in ``order`` (table-wide).

    With ``inclusive`` the row itself counts.  The result is null for the first
    row when ``inclusive`` is false.  The prefix over chunks runs on a table
    with one row per chunk; rows are only ever grouped by chunk.
    """
    order = list(order)
    c = _chunked(df, order[0], chunk_width)
    maxima = c.groupBy("_chunk").agg(F.max(value).alias("_m"))
    w = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = maxima.select("_chunk", F.max("_m").over(w).alias("_carry"))
    frame_end = Window.currentRow if inclusive else -1
    wl = Window.partitionBy("_chunk").orderBy(*_as_cols(order)).rowsBetween(Window.unboundedPreceding, frame_end)
    local = c.withColumn("_local", F.max(value).over(wl))
    joined = local.join(carried, "_chunk", "inner")
    return joined.withColumn(out, F.greatest(F.col("_carry"), F.col("_local"))).drop("_chunk", "_local", "_carry")


def global_row_number(df: DataFrame, order: Sequence[Column], out: str = "pos") -> DataFrame:
    """Add ``out`` = 1-based position of each row in a total order over the whole table.

    Rows are range-partitioned and sorted, each partition numbers its own rows,
    and a table with one count per partition supplies the offsets.  The sorted
    and numbered rows are checkpointed so both passes see the same layout.
    """
    checkpoint_root(df.sparkSession)
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    joined = tagged.join(F.broadcast(offsets), "_pid", "inner")
    return joined.withColumn(out, F.col("_off") + F.col("_local") + 1).drop("_pid", "_local", "_off")
