"""Event-time windows on a stream of orders, exact to the row.

Spark moves its own watermark once per micro-batch, so which rows are late would
depend on where batches are cut.  Here every row is judged by the latest event
time among the rows that arrived before it, in whatever batch.  Open windows and
that clock are handed on from batch to batch: a window is published once the
watermark passes its end, again whenever a late row corrects it, and let go of
when no row can correct it any more.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.operators.windows import TOO_LATE, classify_lateness
from rivulet.plans import orders
from rivulet.streaming.runner import CarriedTable, all_batches, batch_path, run_stream

WINDOW = ["user_id", "window_start", "window_end"]
WINDOW_SCHEMA = "user_id bigint, window_start bigint, window_end bigint"


@dataclass(frozen=True)
class WindowJob:
    """What to keep of a user's window, and when it ends.

    ``totals`` aggregates rows per user and window; ``columns`` gives the type
    of each total and the function that joins totals of several batches.
    """

    totals: Callable[[DataFrame], DataFrame]
    columns: dict[str, tuple[str, Callable[[str], Column]]]
    size_ms: int = 5000
    delay_ms: int = 3000
    lateness_ms: int = 0

    @property
    def schema(self) -> str:
        return ", ".join([WINDOW_SCHEMA, *(f"{name} {kind}" for name, (kind, _) in self.columns.items())])


def _window_stats(rows: DataFrame) -> DataFrame:
    found = orders.window_stats(rows)
    return found.withColumns({name: F.unix_millis(name) for name in ("window_start", "window_end")})


MONEY_WITH_LATE_ROWS = WindowJob(
    orders.window_totals,
    {"money_sum": ("bigint", F.sum), "orders": ("bigint", F.sum), "late_counted": ("bigint", F.sum)},
    lateness_ms=3000,
)
ORDER_STATS = WindowJob(
    _window_stats,
    {"order_count": ("bigint", F.sum), "max_money": ("int", F.max), "min_money": ("int", F.min)},
    delay_ms=5000,
)


def _open_windows(spark: SparkSession, out: str, job: WindowJob) -> CarriedTable:
    return CarriedTable(spark, f"{out}/open", f"{job.schema}, published boolean")


def window_stream(rows: DataFrame, out: str, checkpoint: str, job: WindowJob, every: float | None = None):
    """Publish the windows of a stream of orders under ``out``.

    ``out/windows`` gets each window when the watermark passes its end and
    whenever it changes afterwards; ``out/late`` gets the rows that came too late
    for theirs, unchanged.  Rows must reach the stream in order of
    ``arrival_seq``; within a batch their order does not matter.
    """
    spark = rows.sparkSession
    open_windows = _open_windows(spark, out, job)
    clock = CarriedTable(spark, f"{out}/clock", "seen_ms bigint")

    def advance(batch: DataFrame, batch_id: int) -> None:
        last = clock.before(batch_id).first()
        seen = last["seen_ms"] if last else None
        tagged = classify_lateness(batch, "arrival_seq", "event_ms", job.size_ms, job.delay_ms, job.lateness_ms, seen)
        tagged.persist()
        try:
            newest = tagged.agg(F.max("event_ms")).first()[0]
            if newest is None:
                return
            now = newest if seen is None else max(newest, seen)
            too_late = F.col("lateness") == TOO_LATE
            late = tagged.where(too_late).select(*batch.columns, "window_start", "window_end")
            late.write.mode("overwrite").parquet(batch_path(f"{out}/late", batch_id))
            changed = job.totals(tagged.where(~too_late)).withColumns({"published": F.lit(False), "changed": F.lit(True)})
            known = open_windows.before(batch_id).withColumn("changed", F.lit(False))
            merged = known.unionByName(changed).groupBy(*WINDOW).agg(
                *[merge(name).alias(name) for name, (_, merge) in job.columns.items()],
                F.max("published").alias("published"),
                F.max("changed").alias("changed"),
            )
            merged.persist()
            try:
                passed = F.col("window_end") + job.delay_ms <= now
                due = merged.where(passed & (F.col("changed") | ~F.col("published")))
                due.select(*WINDOW, *job.columns).write.mode("overwrite").parquet(batch_path(f"{out}/windows", batch_id))
                kept = merged.where(F.col("window_end") + job.delay_ms + job.lateness_ms > now)
                open_windows.save(kept.withColumn("published", passed).drop("changed"), batch_id)
            finally:
                merged.unpersist()
            clock.save(spark.createDataFrame([(now,)], "seen_ms bigint"), batch_id)
        finally:
            tagged.unpersist()

    return run_stream(rows, checkpoint, advance, every=every)


def read_windows(spark: SparkSession, out: str, job: WindowJob, with_open: bool = False) -> DataFrame:
    """Every published window as last corrected; ``with_open`` adds those still waiting for the watermark."""
    versions = StructType.fromDDL(f"{job.schema}, batch bigint")
    published = spark.createDataFrame([], versions)
    if all_batches(spark, f"{out}/windows", StructType.fromDDL(job.schema)).take(1):
        published = spark.read.schema(versions).parquet(f"{out}/windows")
    last = published.groupBy(*WINDOW).agg(F.max_by(F.struct(*job.columns), "batch").alias("last")).select(*WINDOW, "last.*")
    if not with_open:
        return last
    waiting = _open_windows(spark, out, job).latest().where(~F.col("published"))
    return last.unionByName(waiting.drop("published"))


def read_too_late(spark: SparkSession, out: str, rows: StructType) -> DataFrame:
    """The rows that came too late for their windows, with the bounds of these."""
    bounds = StructType.fromDDL("window_start bigint, window_end bigint")
    return all_batches(spark, f"{out}/late", StructType([*rows.fields, *bounds.fields]))
