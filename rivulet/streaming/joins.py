"""Joins of live streams: offers with items, and events with a table that is refreshed meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.plans import goods, users
from rivulet.streaming.jobs import RefreshedTable
from rivulet.streaming.runner import CarriedTable, batch_path, run_stream, snapshot_writer

DELAY = "2 minutes"  # how late offers and items may come


def goods_window_join_stream(
    offers: DataFrame, items: DataFrame, out: str, checkpoint: str, delay: str = DELAY, every: float | None = None
):
    """Price each item by the offers of its good in the same five seconds, as soon as both have arrived.

    Rows of a window are kept until both streams are ``delay`` past it; a row
    that comes later finds no partner.
    """
    return run_stream(goods.window_join(offers, items, delay=delay), checkpoint, snapshot_writer(out), every=every)


def goods_interval_join_stream(
    offers: DataFrame, items: DataFrame, out: str, checkpoint: str, delay: str = DELAY, every: float | None = None
):
    """Price each item by the offers of its good from one second before it to two seconds after it.

    Rows are kept until both streams are ``delay`` past the times that match them.
    """
    return run_stream(goods.interval_join(offers, items, delay=delay), checkpoint, snapshot_writer(out), every=every)


def event_enrichment_stream(
    events: DataFrame,
    profiles: RefreshedTable,
    out: str,
    checkpoint: str,
    keep_unmatched: bool = False,
    every: float | None = None,
):
    """Add the user's name and age to each event while ``profiles`` is refreshed.

    A micro-batch is tied to one refresh before it starts, so a batch that is
    repeated after a failure sees the profiles that it saw the first time.
    """
    spark = events.sparkSession
    ties = CarriedTable(spark, f"{out}/profile-versions", "batch_id bigint, path string")

    def enrich(batch: DataFrame, batch_id: int) -> None:
        tie = ties.before(batch_id + 1).where(F.col("batch_id") == batch_id).first()
        with profiles.pinned(tie and tie["path"]) as path:
            if tie is None:
                ties.save(spark.createDataFrame([(batch_id, path)], ties.schema), batch_id)
            batch.persist()
            try:
                enriched = users.enrich_events(batch, spark.read.parquet(path), keep_unmatched)
                enriched.write.mode("overwrite").parquet(batch_path(f"{out}/events", batch_id))
            finally:
                batch.unpersist()

    return run_stream(events, checkpoint, enrich, every=every)
