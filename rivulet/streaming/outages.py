"""Report stations whose calls keep failing while the call topic is read.

An outage shows up with its fifth failed call and is completed when the station
recovers.  The state holds the calls of the last minutes, since late records may
still fall between them, and one row per station for the failures before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.plans import topics
from rivulet.streaming.runner import CarriedTable, all_batches, batch_path, run_stream


def _under_way(spark: SparkSession, out: str) -> CarriedTable:
    return CarriedTable(spark, f"{out}/under_way", topics.OUTAGE_SCHEMA)


def _carried_calls(numbered: DataFrame, settled_until: dt.datetime) -> DataFrame:
    """Later calls as they are, and the failures that still go on at ``settled_until`` as one row per station."""
    settled = F.col("at") <= F.lit(settled_until)
    runs = numbered.where(settled).groupBy("station_id", "run").agg(
        F.min(F.struct("at", "partition", "offset")).alias("first"),
        F.sum("failed").alias("failed"),
        F.min("failed").alias("least"),
    )
    going_on = runs.where(F.col("least") > 0).select("station_id", "first.*", "failed")
    return numbered.where(~settled).drop("run").unionByName(going_on)


def outage_stream(
    records: DataFrame,
    out: str,
    checkpoint: str,
    least: int = topics.LEAST_FAILURES,
    late_minutes: float = 10,
    every: float | None = None,
):
    """Keep the reports of outages of at least ``least`` failed calls under ``out``.

    ``out/under_way`` holds, as of the last batch, the outages that may still
    change; ``out/outages`` gets each once it is settled.  Records may arrive up to
    ``late_minutes`` after the newest one of earlier batches; those that come
    later, repeated ones included, change nothing.
    """
    spark = records.sparkSession
    calls = CarriedTable(spark, f"{out}/calls", topics.OUTCOME_SCHEMA)
    clock = CarriedTable(spark, f"{out}/clock", "settled_until timestamp")
    under_way = _under_way(spark, out)

    def advance(batch: DataFrame, batch_id: int) -> None:
        new = topics.call_outcomes(batch)
        last = clock.before(batch_id).first()
        if last:
            new = new.where(F.col("at") > F.lit(last["settled_until"]))
        rows = calls.before(batch_id).unionByName(new).dropDuplicates(["partition", "offset"])
        numbered = topics.number_runs(rows).persist()
        try:
            newest = numbered.agg(F.max("at")).first()[0]
            if newest is None:
                return
            settled_until = newest - dt.timedelta(minutes=late_minutes)
            if last:
                settled_until = max(settled_until, last["settled_until"])
            found = topics.outages(numbered, least)
            settled = F.coalesce(F.col("recovered_at") <= F.lit(settled_until), F.lit(False))
            found.where(settled).write.mode("overwrite").parquet(batch_path(f"{out}/outages", batch_id))
            under_way.save(found.where(~settled), batch_id)
            calls.save(_carried_calls(numbered, settled_until), batch_id)
            clock.save(spark.createDataFrame([(settled_until,)], "settled_until timestamp"), batch_id)
        finally:
            numbered.unpersist()

    return run_stream(records, checkpoint, advance, every=every)


def read_outages(spark: SparkSession, out: str) -> DataFrame:
    """All outages so far, those under way included."""
    settled = all_batches(spark, f"{out}/outages", StructType.fromDDL(topics.OUTAGE_SCHEMA))
    return settled.unionByName(_under_way(spark, out).latest())
