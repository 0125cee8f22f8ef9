"""Looking up the version of a record that was in force at a given time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time: str,
    values: Sequence[str],
    out: str,
    chunk_width: int,
) -> DataFrame:
    """Add ``out`` = struct of ``values`` of the key's latest version not after the fact's ``time``.

    ``out`` is null where the key has no such version.  ``time`` is an integer
    column of both tables, and ``versions`` has one row per key and time.
    Facts and versions are sorted together in chunks of ``chunk_width`` time
    units, and the version in force at the start of a chunk is carried in from
    the chunks before it.  A hot key is thus split over its chunks, and no fact
    is compared with versions other than its own.
    """
    keys = list(keys)
    known = versions.where(F.col(time).isNotNull()).dropna(subset=keys)
    rows = (
        known.select(*keys, F.col(time).alias("_time"), F.struct(*values).alias("_version"))
        .unionByName(
            facts.select(*keys, F.col(time).alias("_time"), F.struct(*facts.columns).alias("_fact")),
            allowMissingColumns=True,
        )
        .withColumn("_chunk", F.floor(F.col("_time") / F.lit(chunk_width)))
    )
    version_time = F.when(F.col("_version").isNotNull(), F.col("_time"))
    chunks = rows.groupBy(*keys, "_chunk").agg(F.max_by("_version", version_time).alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.select(
        *[F.col(k).alias(f"_key_{k}") for k in keys],
        F.col("_chunk").alias("_key_chunk"),
        F.last("_last", ignorenulls=True).over(before).alias("_carried"),
    )
    # At equal times the version comes first, so it already holds for the fact.
    so_far = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy("_time", F.col("_fact").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = rows.withColumn("_own", F.last("_version", ignorenulls=True).over(so_far)).where(F.col("_fact").isNotNull())
    same_chunk = F.col("_chunk").eqNullSafe(F.col("_key_chunk"))
    for k in keys:
        same_chunk = same_chunk & F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    joined = found.join(carried, same_chunk, "inner")
    return joined.select("_fact.*", F.coalesce("_own", "_carried").alias(out))
