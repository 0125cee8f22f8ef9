"""Results that build on all earlier rows of a key, computed on a stream.

A batch gets from the batches before it only what it needs to go on: the total
or the count of each key, or its last few rows.  So running totals, count
windows and changelogs come out the same wherever batches are cut.  Rows must
reach the stream in their order; within a batch it does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.relational import top_k_per_group
from rivulet.operators.sequencing import number_rows
from rivulet.operators.windows import in_count_windows
from rivulet.plans import orders, users
from rivulet.streaming.runner import CarriedTable, batch_path, run_stream


def _with_known(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """``rows`` with the other columns of ``known``, which has a row per key; null where there is none."""
    known = known.withColumnRenamed(key, "_key")
    return rows.join(known, F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")


def running_money_stream(rows: DataFrame, out: str, checkpoint: str, every: float | None = None):
    """Each order with its user's money up to and including it (``out/orders``)."""
    totals = CarriedTable(rows.sparkSession, f"{out}/totals", "user_id bigint, total bigint")

    def add(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            known = totals.before(batch_id)
            found = _with_known(orders.running_money(batch), known, "user_id")
            found = found.withColumn("running_money", F.col("running_money") + F.coalesce("total", F.lit(0))).drop("total")
            found.write.mode("overwrite").parquet(batch_path(f"{out}/orders", batch_id))
            merged = known.unionByName(orders.money_per_user(batch)).groupBy("user_id").agg(F.sum("total").alias("total"))
            totals.save(merged, batch_id)
        finally:
            batch.unpersist()

    return run_stream(rows, checkpoint, add, every=every)


def count_window_stream(
    rows: DataFrame, out: str, checkpoint: str, size: int = 5, slide: int | None = None, every: float | None = None
):
    """Money of a user's windows of ``size`` orders (``out/windows``), each when its last order arrives.

    A user's last orders, one fewer than a window holds, wait for the next batch.
    """
    last_rows = CarriedTable(rows.sparkSession, f"{out}/last", "user_id bigint, arrival_seq bigint, money int, row_no bigint")

    def fire(batch: DataFrame, batch_id: int) -> None:
        known = last_rows.before(batch_id)
        seen = known.groupBy("user_id").agg(F.max("row_no").alias("seen"))
        new = number_rows(batch.select("user_id", "arrival_seq", "money"), ["user_id"], ["arrival_seq"])
        new = _with_known(new, seen, "user_id").withColumn("seen", F.coalesce("seen", F.lit(0)))
        new = new.withColumn("row_no", F.col("row_no") + F.col("seen"))
        both = _with_known(known, seen, "user_id").unionByName(new).persist()
        try:
            due = in_count_windows(both, size, slide).where(F.col("window_no") * (slide or size) > F.col("seen"))
            sums = orders.full_window_sums(due, size) if slide is None else orders.fired_window_sums(due, slide)
            sums.write.mode("overwrite").parquet(batch_path(f"{out}/windows", batch_id))
            kept = top_k_per_group(both.drop("seen"), ["user_id"], max(1, size - 1), [F.desc("row_no")])
            last_rows.save(kept.drop("rank"), batch_id)
        finally:
            both.unpersist()

    return run_stream(rows, checkpoint, fire, every=every)


def changelog_stream(events: DataFrame, out: str, checkpoint: str, every: float | None = None):
    """Events per type as a changelog (``out/changes``): the last count is taken back before the next is given."""
    counts = CarriedTable(events.sparkSession, f"{out}/counts", "event_type string, count bigint")

    def log(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            known = counts.before(batch_id)
            changes = users.count_changelog(batch, counted=known)
            changes.write.mode("overwrite").parquet(batch_path(f"{out}/changes", batch_id))
            merged = known.unionByName(batch.groupBy("event_type").count())
            counts.save(merged.groupBy("event_type").agg(F.sum("count").alias("count")), batch_id)
        finally:
            batch.unpersist()

    return run_stream(events, checkpoint, log, every=every)
